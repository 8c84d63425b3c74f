"""Bring a stored catalogue up to date with the responses that have landed since.

A load only adds rows with new keys. A refresh also changes rows whose
responses were fetched again and removes rows that the responses no longer
support, so that the catalogue equals a fresh load. It starts from the movies
and people that new responses are about. Only their responses are sorted, and
only their rows are compared, written and indexed.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import (
    ACTOR_CREDIT_CAP, LOAD_STEPS, actor_rows, award_rows, cast_rows, description_postings, description_rows,
    director_rows, discover_actor_ids, discover_director_ids, listed_award_entries, listed_award_pages, load_catalog,
    movie_award_rows, movie_rows, person_rows, quarantine_new)
from marquee.session import work_dir
from marquee.sources.raw import RAW_TABLES, RawTables, latest_per_key, listed_movies
from marquee.sources.store import CATALOG_TABLES, PRIMARY_KEYS, CatalogStore

AWARD_TABLES = ("awards", "movies_awards")


def days_before_last_landing(raw: RawTables, days: int) -> Column:
    """00:00 UTC ``days`` days before the UTC date of the last landed response."""
    landed = reduce(DataFrame.unionAll, [raw.table(t).select("landed_at") for t in RAW_TABLES])
    last = landed.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    day = 86_400_000_000
    return F.timestamp_micros(F.lit(((last or 0) // day - days) * day))


class Merges:
    """Merges fresh rows into the tables of a store and counts the changes."""

    def __init__(self, store: CatalogStore, run_id: str):
        self.store, self.run_id = store, run_id
        self.changes = {t: [0, 0, 0] for t in CATALOG_TABLES}

    def merge(self, table: str, fresh: DataFrame, scope: DataFrame | None = None) -> DataFrame:
        """Make the stored rows with keys in ``scope``, or all rows, equal ``fresh``.

        Returns the keys of the rows that differed, with ``old`` and ``new``.
        """
        keys = list(PRIMARY_KEYS[table])
        stored = self.store.table(table)
        if scope is not None:
            stored = stored.join(scope, scope.columns, "left_semi")
        # The constant makes a struct of tables that are all key.
        row = F.struct(F.lit(True).alias("held"), *[c for c in stored.columns if c not in keys])
        differ = (stored.select(*keys, row.alias("old")).join(fresh.select(*stored.columns).select(*keys, row.alias("new")), keys, "full")
                  .where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint())
        old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
        counts = differ.agg(F.count_if(~old), F.count_if(old & new), F.count_if(~new)).first()
        if any(counts):
            self.store.merge(table, differ.where(new).select(*keys, "new.*"), differ.where(old), self.run_id)
        if table in self.changes:
            self.changes[table] = [a + b for a, b in zip(self.changes[table], counts)]
        return differ


def _ids(parts: list[DataFrame], name: str) -> DataFrame:
    """Distinct non-null IDs of one-column tables."""
    every = reduce(DataFrame.unionAll, parts).toDF(name)
    return every.where(F.col(name).isNotNull()).distinct().checkpoint()


def refresh_catalog(spark: SparkSession, raw: RawTables, store: CatalogStore, run_id: str, per_year: int | None = None,
                    keep_award_ids: bool = True, as_of_year: int = 2022) -> DataFrame:
    """Make every table of ``store`` equal a fresh load of ``raw``.

    Returns per table: table_name, inserted, updated, deleted and rows (held
    afterwards). All changes appear in one commit, together with the landing
    time they cover, so a refresh that was cut off has changed nothing. The
    next one starts at that time; later files must not hold earlier landings.
    Awards already stored keep their IDs, and new ones continue from the
    greatest. Without ``keep_award_ids`` awards are numbered anew by first
    appearance, which reads all award pages. An empty store is loaded in full.
    """
    work_dir(spark)
    if not store.finished(LOAD_STEPS):
        load_catalog(spark, raw, store, per_year=per_year, run_id=store.unfinished_run() or run_id, as_of_year=as_of_year)
        return store.row_counts().select("table_name", F.col("rows").alias("inserted"), F.lit(0).cast("long").alias("updated"),
                                         F.lit(0).cast("long").alias("deleted"), "rows")
    since, until = store.covered(), raw.last_landing()
    if since is None:
        since = spark.sql("SELECT timestamp_micros(0)").first()[0]
    merges = Merges(store, run_id)
    listed = listed_movies(raw, per_year=per_year).persist(StorageLevel.MEMORY_AND_DISK)
    relisted = listed.select("movie_id").limit(0)
    if not raw.landed_since("listing_pages", since).isEmpty():
        before = listed_movies(RawTables(spark, raw.root, F.lit(since)), per_year=per_year).select("movie_id")
        relisted = before.exceptAll(listed.select("movie_id")).unionAll(listed.select("movie_id").exceptAll(before)).checkpoint()

    def new(table: str, key: str) -> DataFrame:
        return raw.landed_since(table, since).select(key)

    # The movies that new responses are about, the people in any of their
    # credit lists, and all movies that credit these people.
    recredited = _ids([new("credit_lists", "movie_id"), relisted], "movie_id")
    movies = _ids([new("movie_details", "movie_id"), recredited], "movie_id")
    credited = raw.credit_lists.select("movie_id", F.explode(F.slice("results.roles", 1, ACTOR_CREDIT_CAP)).alias("r")).select(
        "movie_id", F.col("r.actor.imdb_id").alias("person_id"))
    people = _ids([new("person_details", "person_id"),
                   credited.join(recredited, "movie_id", "left_semi").select("person_id")], "person_id")
    linked = _ids([movies, credited.join(people, "person_id", "left_semi").select("movie_id")], "movie_id")

    def current(table: str, key: str, ids: DataFrame) -> DataFrame:
        return latest_per_key(raw.table(table).join(ids, key, "left_semi"), key, columns=("fetched_at", "results")).persist(
            StorageLevel.MEMORY_AND_DISK)

    details, credits = current("movie_details", "movie_id", movies), current("credit_lists", "movie_id", linked)
    persons = current("person_details", "person_id", people)
    actor_ids = discover_actor_ids(credits, listed).join(people, "person_id", "left_semi")
    director_ids = discover_director_ids(credits, listed).join(
        people.withColumnRenamed("person_id", "director_id"), "director_id", "left_semi")

    kept, rejects = movie_rows(details, listed)
    merges.merge("movie_data", kept, movies)
    moved = merges.merge("person_data", person_rows(actor_ids, director_ids), people)
    kept, more = actor_rows(persons, actor_ids, as_of_year)
    merges.merge("actor_data", kept, people.withColumnRenamed("person_id", "actor_id"))
    rejects = rejects.unionByName(more)
    kept, more = director_rows(persons, director_ids)
    merges.merge("director_data", kept, people.withColumnRenamed("person_id", "director_id"))
    rejects = rejects.unionByName(more)
    # People who came or went also change the cast of their other movies.
    recast = _ids([movies, credited.join(moved, "person_id", "left_semi").select("movie_id")], "movie_id")
    kept, more = cast_rows(credits.join(recast, "movie_id", "left_semi"), store.table("movie_data"), store.table("person_data"))
    merges.merge("movie_cast", kept, recast)
    rejects = rejects.unionByName(more)
    kept, more = description_rows(details, store.table("movie_data"))
    reworded = merges.merge("movie_description", kept, movies)
    rejects = rejects.unionByName(more)
    texts = reworded.where(F.col("new").isNotNull()).select("movie_id", "new.description")
    merges.merge("description_postings", description_postings(texts), reworded.select("movie_id"))

    reawarded = _ids([new("award_pages", "movie_id"), relisted], "movie_id")
    if keep_award_ids or reawarded.isEmpty():
        pages = raw.award_pages.join(reawarded, "movie_id", "left_semi")
        entries, more = listed_award_entries(listed_award_pages(pages, listed))
        _merge_awards(merges, entries, reawarded)
        quarantine_new(store, rejects.unionByName(more), run_id)
    else:
        quarantine_new(store, rejects, run_id)
        fresh = CatalogStore(spark, f"{store.root}/refreshes/{run_id}")
        load_catalog(spark, raw, fresh, per_year=per_year, run_id=run_id, steps=AWARD_TABLES)
        for table in AWARD_TABLES:
            merges.merge(table, fresh.table(table))
    store.publish("refresh", run_id, until)
    for df in (listed, details, credits, persons):
        df.unpersist()
    counts = [(t, *merges.changes[t]) for t in CATALOG_TABLES]
    return spark.createDataFrame(counts, "table_name string, inserted bigint, updated bigint, deleted bigint").join(
        store.row_counts(), "table_name")


def _merge_awards(merges: Merges, entries: DataFrame, movies: DataFrame) -> None:
    """Merge the award entries of ``movies``: new awards, links, and awards without links."""
    store = merges.store
    top = store.table("awards").agg(F.max("award_id")).first()[0]
    fresh = award_rows(entries, store.table("awards"), 0 if top is None else top + 1)
    merges.merge("awards", fresh, fresh.select("award_id").limit(0))
    links = merges.merge("movies_awards", movie_award_rows(entries, store.table("awards")), movies)
    unlinked = links.where(F.col("new").isNull()).select("award_id").distinct().join(
        store.table("movies_awards").select("award_id"), "award_id", "left_anti")
    merges.merge("awards", store.table("awards").limit(0), unlinked)
