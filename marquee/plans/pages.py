"""Documents that a web application shows: one per stored movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import fold

PEOPLE = "array<struct<person_id:string,full_name:string,role:string>>"
AWARDS = "array<struct<award_id:bigint,event_name:string,award:string,outcome:string>>"


def _or_empty(c: str, kind: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(kind)).alias(c)


def movie_pages(t) -> DataFrame:
    """Each stored movie with its description, directors, other cast and awards.

    People are in order of person_id and awards in order of award_id. A movie
    without any has an empty list. A person in neither name table has a null
    full_name.
    """
    directors = t.table("director_data").select(F.col("director_id").alias("person_id"), F.col("full_name").alias("_d"))
    actors = t.table("actor_data").select(F.col("actor_id").alias("person_id"), F.col("full_name").alias("_a"))
    entry = F.struct("person_id", F.coalesce("_d", "_a").alias("full_name"), "role")
    directs = F.coalesce(fold("role") == "director", F.lit(False))
    people = (t.table("movie_cast").join(directors, "person_id", "left").join(actors, "person_id", "left")
              .groupBy("movie_id").agg(F.array_sort(F.collect_list(F.when(directs, entry))).alias("directors"),
                                       F.array_sort(F.collect_list(F.when(~directs, entry))).alias("cast_members")))
    movies = t.table("movie_data")
    awards = (t.table("movies_awards").join(movies.select("movie_id"), "movie_id", "left_semi")
              .join(t.table("awards"), "award_id").groupBy("movie_id")
              .agg(F.array_sort(F.collect_list(F.struct("award_id", "event_name", "award", "outcome"))).alias("awards")))
    return (movies.join(t.table("movie_description"), "movie_id", "left")
            .join(people, "movie_id", "left").join(awards, "movie_id", "left")
            .select(*movies.columns, "description", _or_empty("directors", PEOPLE),
                    _or_empty("cast_members", PEOPLE), _or_empty("awards", AWARDS)))


def _digests(pages: DataFrame) -> DataFrame:
    """A digest of each column; award IDs and the order of awards don't count."""
    awards = F.array_sort(F.transform("awards", lambda a: F.struct(a["event_name"], a["award"], a["outcome"])))
    fields = sorted(c for c in pages.columns if c != "movie_id")
    return pages.withColumn("awards", awards).select("movie_id", F.array(*[
        F.struct(F.lit(c).alias("field"), F.md5(F.to_json(F.struct(c))).alias("digest")) for c in fields]).alias("fields"))


def changed_pages(published: DataFrame, pages: DataFrame) -> DataFrame:
    """How ``pages`` differ from the documents published before.

    One row per movie: movie_id, change (new, removed or changed) and
    changed_fields (in alphabetical order, of changed documents only).
    """
    before, after = _digests(published).withColumnRenamed("fields", "before"), _digests(pages).withColumnRenamed("fields", "after")
    differ = F.transform(F.array_except("after", "before"), lambda f: f["field"])
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return (before.join(after, "movie_id", "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select("movie_id", "change", F.when(F.col("change") == "changed", differ).otherwise(
                F.array().cast("array<string>")).alias("changed_fields")))


def publish_changes(published: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Write the new and changed documents, and the list of changes, to ``folder``; return the list."""
    spark = pages.sparkSession
    changed_pages(published, pages).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    pages.join(changes.where(F.col("change") != "removed"), "movie_id", "left_semi").write.parquet(f"{folder}/documents")
    return changes
