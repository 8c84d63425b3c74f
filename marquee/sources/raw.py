"""Landed responses of the movie service, as stored before any load runs.

Each raw table holds one row per fetched response with the body already
decoded into nested columns. ``RawTables`` reads them by name from a
folder; the helpers pick the current response per entity and flatten the
per-year movie listing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

RAW_TABLES = (
    "listing_pages",
    "movie_details",
    "credit_lists",
    "award_pages",
    "person_details",
)

# The fetched entity of each raw table: one key per request.
FETCH_KEYS = {
    "listing_pages": "url",
    "movie_details": "movie_id",
    "credit_lists": "movie_id",
    "award_pages": "url",
    "person_details": "person_id",
}

# Schemas of the landed responses; streaming sources need them up front.
RAW_SCHEMAS = {
    "listing_pages": "fetch_id bigint, year int, page int, url string, fetched_at timestamp, "
                     "landed_at timestamp, results array<struct<imdb_id: string>>",
    "movie_details": "movie_id string, fetched_at timestamp, landed_at timestamp, "
                     "results struct<title: string, gen: array<struct<genre: string>>, year: int, "
                     "movie_length: int, rating: double, description: string>",
    "credit_lists": "movie_id string, fetched_at timestamp, landed_at timestamp, "
                    "results struct<roles: array<struct<role: string, actor: struct<imdb_id: string>>>>",
    "award_pages": "fetch_id bigint, movie_id string, url string, next string, count int, fetched_at timestamp, "
                   "results array<struct<event_name: string, award: string, type: string>>, landed_at timestamp",
    "person_details": "person_id string, fetched_at timestamp, landed_at timestamp, "
                      "results struct<name: string, birth_date: string>",
    "search_terms": "term_id bigint, request_id bigint, pos int, keyword string, requested_at timestamp",
}

FIRST_YEAR = 2010
LAST_YEAR = 2021


@dataclass
class RawTables:
    """The raw response tables under one folder, read lazily.

    With ``landed_before``, a timestamp column, only responses that landed earlier.
    """

    spark: SparkSession
    root: str
    landed_before: Column | None = None

    def table(self, name: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        if self.landed_before is None or name not in RAW_TABLES:
            return rows
        return rows.where(F.col("landed_at") < self.landed_before)

    def landed_since(self, name: str, time: datetime) -> DataFrame:
        """Responses of one table that landed at ``time`` or later."""
        return self.table(name).where(F.col("landed_at") >= F.lit(time))

    def last_landing(self) -> datetime | None:
        """When the last response landed."""
        landed = reduce(DataFrame.unionAll, [self.table(t).agg(F.max("landed_at")) for t in RAW_TABLES])
        return landed.agg(F.max(landed.columns[0])).first()[0]

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def movie_details(self) -> DataFrame:
        return self.table("movie_details")

    @property
    def credit_lists(self) -> DataFrame:
        return self.table("credit_lists")

    @property
    def award_pages(self) -> DataFrame:
        return self.table("award_pages")

    @property
    def person_details(self) -> DataFrame:
        return self.table("person_details")

    @property
    def search_terms(self) -> DataFrame:
        return self.table("search_terms")


def latest_per_key(df: DataFrame, key: str, order: tuple[str, ...] = ("fetched_at",),
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order``.

    Uses a grouped ``max_by`` so each map task keeps one row per key before
    the shuffle; a key refetched millions of times costs one row per task.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    ordering = F.struct(*order) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), ordering).alias("_latest"))
    return picked.select(key, *[F.col("_latest")[c].alias(c) for c in cols])


# Refetched keys whose newest fetch is sent to every task; some 60 MB.
MOST_REFETCHED = 1_000_000


def without_outdated(df: DataFrame, key: str) -> DataFrame:
    """``df`` without most rows that a later fetch of the same key replaces.

    Keys and times alone tell which fetch is the newest. Where the refetched
    keys fit a broadcast, outdated rows are left out as they are read, and
    their wide columns are never shuffled. Beyond that, all rows stay.
    """
    work_dir(df.sparkSession)
    newest = F.max("fetched_at").alias("_newest")
    refetched = df.groupBy(key).agg(newest, F.min("fetched_at").alias("_oldest")).where("_oldest < _newest").drop("_oldest").checkpoint()
    if refetched.count() > MOST_REFETCHED:
        return df
    return df.join(F.broadcast(refetched), key, "left").where(
        F.col("_newest").isNull() | (F.col("fetched_at") == F.col("_newest"))).drop("_newest")


def current_movie_responses(raw: RawTables) -> DataFrame:
    """Latest movie detail response per movie: movie_id, fetched_at, results."""
    return latest_per_key(without_outdated(raw.movie_details, "movie_id"), "movie_id", columns=("fetched_at", "results"))


def current_credit_responses(raw: RawTables, first: int | None = None) -> DataFrame:
    """Latest credit list per movie: movie_id, fetched_at, results.

    For readers of the ``first`` credits alone, the others are left out as the
    lists are read, and are never shuffled.
    """
    lists = raw.credit_lists
    if first is not None:
        head = F.struct(F.slice("results.roles", 1, first).alias("roles"))
        lists = lists.withColumn("results", F.when(F.col("results").isNotNull(), head))
    return latest_per_key(lists, "movie_id", columns=("fetched_at", "results"))


def current_person_responses(raw: RawTables) -> DataFrame:
    """Latest person response per person: person_id, fetched_at, results."""
    return latest_per_key(raw.person_details, "person_id", columns=("fetched_at", "results"))


def listed_entries(raw: RawTables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                   per_year: int | None = None) -> DataFrame:
    """Listed movie IDs per year in listing order: year, pos, movie_id.

    A page fetched twice counts once (by url). Null entries and null IDs are
    skipped; repeated IDs are kept. ``pos`` is the 0-based position among
    the year's kept entries, ordered by page then array position, and only
    ``pos < per_year`` is kept unless ``per_year`` is None.

    Positions come from per-page offsets: a window runs over one narrow row
    per page, and entries are exploded only after that, so no task ever
    holds a whole year of entries.
    """
    pages = raw.listing_pages.where(F.col("year").between(first_year, last_year))
    pages = latest_per_key(pages, "url", order=("fetched_at", "fetch_id"),
                           columns=("year", "page", "results"))
    kept = F.filter("results", lambda e: e.isNotNull() & e["imdb_id"].isNotNull())
    pages = pages.select("url", "year", "page", F.transform(kept, lambda e: e["imdb_id"]).alias("ids"))
    before = Window.partitionBy("year").orderBy("page", "url").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pages.select("url", F.size("ids").alias("n"), "year", "page").select(
        "url", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    pages = pages.join(offsets, "url")
    if per_year is not None:
        pages = pages.where(F.col("offset") < per_year)
    entries = pages.select("year", "offset", F.posexplode("ids").alias("i", "movie_id"))
    entries = entries.select("year", (F.col("offset") + F.col("i")).cast("int").alias("pos"), "movie_id")
    if per_year is not None:
        entries = entries.where(F.col("pos") < per_year)
    return entries


def listed_movies(raw: RawTables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                  per_year: int | None = None) -> DataFrame:
    """Distinct listed movies with their first listing: movie_id, list_year, list_pos."""
    entries = listed_entries(raw, first_year, last_year, per_year)
    first = entries.groupBy("movie_id").agg(F.min(F.struct("year", "pos")).alias("first"))
    return first.select("movie_id", F.col("first.year").alias("list_year"),
                        F.col("first.pos").alias("list_pos"))
