"""Erase people from fetched responses and stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.raw import RawTables
from marquee.sources.store import CatalogStore

# The stored tables that hold people, and where.
PEOPLE = {"person_data": "person_id", "actor_data": "actor_id", "director_data": "director_id", "movie_cast": "person_id"}


def erase_people(raw: RawTables, store: CatalogStore, person_ids: Iterable[str], folder: str, run_id: str) -> DataFrame:
    """Write credit lists and person responses without these people to
    ``folder``, and take their rows out of the stored tables.

    Credits keep their place and role but lose the person, so a load from the
    written responses stores the same catalogue. Returns per table: table_name,
    erased (credits changed, rows deleted) and rows (held afterwards). People
    named in the quarantine are erased there, too. All stored tables change in
    one commit. IDs are compared exactly; unknown ones have no effect.
    """
    spark = raw.spark
    ids = sorted(set(person_ids))

    def named(column: Column) -> Column:
        return F.coalesce(column.isin(ids), F.lit(False))

    role = F.col("results.roles")
    found = F.coalesce(F.size(F.filter(role, lambda r: named(r["actor"]["imdb_id"]))), F.lit(0))
    without = F.transform(role, lambda r: F.when(named(r["actor"]["imdb_id"]), r.withField("actor", F.lit(None).cast(
        "struct<imdb_id:string>"))).otherwise(r))
    credits = raw.credit_lists
    cleaned = credits.withColumn("results", F.when(found > 0, F.col("results").withField("roles", without)).otherwise(F.col("results")))
    cleaned.write.parquet(f"{folder}/credit_lists.parquet")
    persons = raw.person_details
    persons.where(~named(F.col("person_id"))).write.parquet(f"{folder}/person_details.parquet")
    counts = [("credit_lists", *credits.agg(F.coalesce(F.sum(F.greatest(found, F.lit(0))), F.lit(0)), F.count("*")).first()),
              ("person_details", *persons.agg(F.count_if(named(F.col("person_id"))), F.count_if(~named(F.col("person_id")))).first())]
    for table, column in PEOPLE.items():
        rows = store.table(table)
        erased, kept = rows.agg(F.count_if(named(F.col(column))), F.count_if(~named(F.col(column)))).first()
        counts.append((table, erased, kept))
        if erased:
            store.merge(table, rows.limit(0), rows.where(named(F.col(column))), run_id)
    store.publish("erase", run_id, store.covered())
    quarantined = store.table("quarantine")
    if not quarantined.where(named(F.col("id"))).isEmpty():
        store.append("erase", "quarantine", quarantined.where(~named(F.col("id"))), run_id, replace=True)
    return spark.createDataFrame(counts, "table_name string, erased bigint, rows bigint")
