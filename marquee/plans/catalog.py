"""Load jobs: landed responses → the eight catalogue tables.

The load lists movies per year, finds actors and directors in their credit
lists, and builds movie_data, person_data, actor_data, director_data,
movie_cast, movie_description (with its word index), awards and
movies_awards. Every builder returns the rows it would store plus the
rows it rejects with a reason; ``load_catalog`` appends only rows whose
keys are not stored yet, so running it again adds nothing, and a run
restarted under the same run ID finishes the steps that did not commit.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from importlib.resources import files

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    age_from_birth_date,
    first_field,
    too_long,
    too_many_bytes,
    words,
)
from marquee.functions.text import words_sql
from marquee.operators.chains import follow_links
from marquee.operators.ids import sequential_ids
from marquee.session import work_dir
from marquee.sources.raw import (
    FIRST_YEAR,
    LAST_YEAR,
    RawTables,
    current_credit_responses,
    current_movie_responses,
    current_person_responses,
    latest_per_key,
    listed_entries,
    listed_movies,
)
from marquee.sources.store import CATALOG_TABLES, PRIMARY_KEYS, CatalogStore

ACTOR_CREDIT_CAP = 8
DIRECTOR_CREDIT_CAP = 3
CAST_CREDIT_CAP = 8
RATING_ABOVE = 6
BLOCKED_AWARD_WORD = "worst"


def _reject_rows(df: DataFrame, target: str, id_col: str) -> DataFrame:
    return df.where(F.col("_reason").isNotNull() & (F.col("_reason") != "skip")).select(
        F.lit(target).alias("target"), F.col(id_col).alias("id"), F.col("_reason").alias("reason"))


# --------------------------------------------------------------------------
# Discovery
# --------------------------------------------------------------------------

def discover_movie_ids(raw: RawTables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                       per_year: int | None = 50) -> DataFrame:
    """Listed movie IDs per year in listing order: year, pos, movie_id."""
    return listed_entries(raw, first_year, last_year, per_year)


def _listed_credits(credits: DataFrame, listed: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` credits of each listed movie: movie_id, pos, role, person_id."""
    roles = credits.join(listed.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", F.slice(F.col("results.roles"), 1, cap).alias("roles"))
    exploded = roles.select("movie_id", F.posexplode("roles").alias("pos", "credit"))
    return exploded.select("movie_id", "pos", F.col("credit.role").alias("role"),
                           F.col("credit.actor.imdb_id").alias("person_id"))


def discover_actor_ids(credits: DataFrame, listed: DataFrame, cap: int = ACTOR_CREDIT_CAP) -> DataFrame:
    """People credited other than as exactly Writer or Director among the first
    ``cap`` credits of a listed movie: person_id."""
    c = _listed_credits(credits, listed, cap)
    acting = F.col("role").isNull() | ~F.col("role").isin("Writer", "Director")
    return c.where(acting & F.col("person_id").isNotNull()).select("person_id").distinct()


def discover_director_ids(credits: DataFrame, listed: DataFrame, cap: int = DIRECTOR_CREDIT_CAP,
                          use_first_credit: bool = True) -> DataFrame:
    """Directors found in the first ``cap`` credits of each listed movie: director_id.

    With ``use_first_credit`` a Director credit names the movie's first
    credited person, as the original loader does; otherwise it names the
    person of that credit.
    """
    roles = credits.join(listed.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", F.col("results.roles").alias("roles"))
    head = F.slice("roles", 1, cap)
    if use_first_credit:
        has_director = F.exists(head, lambda r: r["role"] == F.lit("Director"))
        ids = roles.where(F.coalesce(has_director, F.lit(False))).select(
            first_field("roles", "actor")["imdb_id"].alias("director_id"))
    else:
        ids = roles.select(F.explode(F.filter(head, lambda r: r["role"] == F.lit("Director"))).alias("r")).select(
            F.col("r.actor.imdb_id").alias("director_id"))
    return ids.where(F.col("director_id").isNotNull()).distinct()


# --------------------------------------------------------------------------
# Table builders: (rows to store, rejects)
# --------------------------------------------------------------------------

def movie_rows(movies: DataFrame, listed: DataFrame, rating_above: float = RATING_ABOVE):
    """movie_data rows for listed movies rated above ``rating_above``.

    Rejects: null results, null rating, empty genre list, null or over-long
    title. Movies rated ``rating_above`` or less are skipped, not rejected.
    """
    r = F.col("results")
    reason = (F.when(r.isNull(), "null_results")
              .when(r["rating"].isNull(), "null_rating")
              .when(r["rating"] <= rating_above, "skip")
              .when(F.coalesce(F.size(r["gen"]), F.lit(-1)) <= 0, "empty_genre")
              .when(r["title"].isNull(), "null_title")
              .when(too_long(r["title"]), "title_too_long"))
    checked = movies.join(listed.select("movie_id"), "movie_id", "left_semi").withColumn("_reason", reason)
    kept = checked.where(F.col("_reason").isNull()).select(
        "movie_id",
        r["title"].alias("title"),
        first_field(r["gen"], "genre").alias("genre"),
        r["year"].alias("year"),
        r["movie_length"].alias("length"),
        r["rating"].cast("decimal(3,1)").alias("rating"),
    )
    return kept, _reject_rows(checked, "movie_data", "movie_id")


def person_rows(actor_ids: DataFrame, director_ids: DataFrame) -> DataFrame:
    """person_data: every discovered actor and director once."""
    return actor_ids.select("person_id").unionByName(
        director_ids.select(F.col("director_id").alias("person_id"))).distinct()


def _person_checks(persons: DataFrame, ids: DataFrame, id_col: str, target: str):
    r = F.col("results")
    reason = (F.when(r.isNull(), "null_results")
              .when(r["name"].isNull(), "null_name")
              .when(too_long(r["name"]), "name_too_long"))
    checked = (ids.join(persons.withColumnRenamed("person_id", id_col), id_col)
               .withColumn("_reason", reason))
    return checked, _reject_rows(checked, target, id_col)


def actor_rows(persons: DataFrame, actor_ids: DataFrame, as_of_year: int = 2022):
    """actor_data rows: ID, name as sent and age in ``as_of_year``."""
    checked, rejects = _person_checks(persons, actor_ids.withColumnRenamed("person_id", "actor_id"),
                                      "actor_id", "actor_data")
    kept = checked.where(F.col("_reason").isNull()).select(
        "actor_id", F.col("results.name").alias("full_name"),
        age_from_birth_date(F.col("results.birth_date"), as_of_year).alias("age"))
    return kept, rejects


def director_rows(persons: DataFrame, director_ids: DataFrame):
    """director_data rows: ID and name as sent."""
    checked, rejects = _person_checks(persons, director_ids, "director_id", "director_data")
    kept = checked.where(F.col("_reason").isNull()).select(
        "director_id", F.col("results.name").alias("full_name"))
    return kept, rejects


def cast_rows(credits: DataFrame, stored_movies: DataFrame, stored_persons: DataFrame,
              cap: int = CAST_CREDIT_CAP):
    """movie_cast rows: first ``cap`` credits of stored movies without Writers.

    Credits of people not stored are dropped; over-long roles are rejected
    before a person's first remaining credit in a movie claims the key.
    """
    c = _listed_credits(credits, stored_movies, cap)
    c = c.where((F.col("role").isNull() | (F.col("role") != "Writer")) & F.col("person_id").isNotNull())
    c = c.join(stored_persons.select("person_id"), "person_id", "left_semi")
    c = c.withColumn("_reason", F.when(too_long("role"), "role_too_long"))
    kept = (c.where(F.col("_reason").isNull())
            .groupBy("person_id", "movie_id").agg(F.min(F.struct("pos", "role")).alias("first"))
            .select("person_id", "movie_id", F.col("first.role").alias("role")))
    return kept, _reject_rows(c, "movie_cast", "movie_id")


def description_rows(movies: DataFrame, stored_movies: DataFrame):
    """movie_description rows for stored movies; over-long texts are rejected."""
    d = movies.join(stored_movies.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", F.col("results.description").alias("description"))
    d = d.withColumn("_reason", F.when(too_many_bytes("description"), "description_too_long"))
    return d.where(F.col("_reason").isNull()).select("movie_id", "description"), \
        _reject_rows(d, "movie_description", "movie_id")


def description_postings(descriptions: DataFrame) -> DataFrame:
    """Word index: one row per distinct (token, movie_id) of non-null descriptions.

    ``descriptions`` holds one row per movie (its primary key), and the words
    of one description are already distinct, so no shuffle is needed to
    de-duplicate the index.
    """
    return (descriptions.where(F.col("description").isNotNull())
            .select(F.explode(words("description")).alias("token"), "movie_id"))


# --------------------------------------------------------------------------
# Award pages
# --------------------------------------------------------------------------

def current_award_pages(award_pages: DataFrame) -> DataFrame:
    """Latest fetch of each award page url: url, movie_id, next, count, results."""
    return latest_per_key(award_pages, "url", order=("fetched_at", "fetch_id"),
                          columns=("movie_id", "next", "count", "results"))


def is_first_page(url_col: str = "url"):
    return ~F.col(url_col).rlike(r"[?&]page=")


def reached_award_pages(award_pages: DataFrame) -> DataFrame:
    """The pages along each movie's chain from its first page: movie_id, chain, page_no, url, expected.

    ``chain`` is the url of the first page, which has ``page_no`` 1, and
    ``expected`` the count it reports. Links are followed by page numbers,
    without the award entries; only the pages reached need those.
    """
    work_dir(award_pages.sparkSession)
    # Stored before use, so that pages keep their numbers.
    pages = latest_per_key(award_pages, "url", order=("fetched_at", "fetch_id"), columns=("movie_id", "next", "count")).withColumn(
        "page", F.monotonically_increasing_id()).checkpoint()
    linked = pages.select(F.col("url").alias("next"), F.col("page").alias("next_page"))
    links = pages.select("page", "next").join(linked, "next").select("page", "next_page")
    ends = pages.select("page", F.lit(None).cast("bigint").alias("next_page"))
    firsts = pages.where(is_first_page()).select(F.col("page").alias("chain"), "page", "next")
    # Most lists fit one page. Only the others have links to follow.
    alone = firsts.where("next is null").select("chain", "page", F.lit(1).alias("step"))
    chains = follow_links(links.unionByName(ends), firsts.where("next is not null"), node="page", link="next_page").unionByName(alone)
    first_info = pages.select(F.col("page").alias("chain"), F.col("url").alias("first_url"), "movie_id", F.col("count").alias("expected"))
    return (chains.join(first_info, "chain").join(pages.select("page", "url"), "page")
            .select("movie_id", F.col("first_url").alias("chain"), F.col("step").alias("page_no"), "url", "expected"))


def follow_award_pages(award_pages: DataFrame) -> DataFrame:
    """``reached_award_pages`` with the award entries of each page as ``results``.

    Pages not reachable from a first page give no rows; refetched pages count once.
    """
    return reached_award_pages(award_pages).join(current_award_pages(award_pages).select("url", "results"), "url")


def listed_award_pages(award_pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Pages of listed movies whose first page reports awards: movie_id, page_no, list_year, list_pos, results."""
    reached = reached_award_pages(award_pages).where(F.col("expected") > 0).join(
        listed.select("movie_id", "list_year", "list_pos"), "movie_id")
    return reached.join(current_award_pages(award_pages).select("url", "results"), "url").select(
        "movie_id", "page_no", "list_year", "list_pos", "results")


def listed_award_entries(pages: DataFrame):
    """Award entries of ``listed_award_pages``.

    Returns (kept entries with first-listing order, rejects). Awards whose
    lower-cased name contains 'worst' are skipped; null awards are rejected.
    """
    e = pages.select("movie_id", "page_no", "list_year", "list_pos", F.posexplode("results").alias("pos", "e"))
    e = e.select("movie_id", "page_no", "pos", F.col("e.event_name").alias("event_name"), F.col("e.award").alias("award"),
                 F.col("e.type").alias("outcome"), "list_year", "list_pos")
    e = e.withColumn("_reason", F.when(F.col("award").isNull(), "null_award")
                     .when(F.lower("award").contains(BLOCKED_AWARD_WORD), "skip"))
    return e.where(F.col("_reason").isNull()).drop("_reason"), _reject_rows(e, "awards", "movie_id")


_TRIPLE = ("event_name", "award", "outcome")


def _same_triple(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in _TRIPLE]


def award_rows(entries: DataFrame, stored_awards: DataFrame, start: int) -> DataFrame:
    """New award triples with IDs from ``start`` in order of first appearance.

    Triples compare exactly, nulls equal to nulls; stored triples keep the
    IDs they have.
    """
    first = entries.groupBy(*_TRIPLE).agg(
        F.min(F.struct("list_year", "list_pos", "page_no", "pos")).alias("first"))
    new = first.join(stored_awards, _same_triple(first, stored_awards), "left_anti")
    new = new.select(*_TRIPLE, F.col("first.list_year").alias("o1"), F.col("first.list_pos").alias("o2"),
                     F.col("first.page_no").alias("o3"), F.col("first.pos").alias("o4"))
    numbered = sequential_ids(new, ["o1", "o2", "o3", "o4"], "award_id", start)
    return numbered.select("award_id", *_TRIPLE)


def movie_award_rows(entries: DataFrame, awards: DataFrame) -> DataFrame:
    """Distinct (movie_id, award_id) links of the entries."""
    linked = entries.join(awards, _same_triple(entries, awards))
    return linked.select(entries["movie_id"], awards["award_id"]).distinct()


# --------------------------------------------------------------------------
# The full load
# --------------------------------------------------------------------------

@dataclass
class LoadInputs:
    """Shared, persisted inputs of one load: listed movies and current responses."""

    listed: DataFrame
    movies: DataFrame
    credits: DataFrame
    persons: DataFrame
    award_pages: DataFrame
    _cached: list = field(default_factory=list)

    @classmethod
    def from_raw(cls, raw: RawTables, per_year: int | None = 50) -> "LoadInputs":
        level = StorageLevel.MEMORY_AND_DISK
        listed = listed_movies(raw, per_year=per_year).persist(level)
        movies = current_movie_responses(raw).persist(level)
        most = max(ACTOR_CREDIT_CAP, DIRECTOR_CREDIT_CAP, CAST_CREDIT_CAP)
        credits = current_credit_responses(raw, first=most).persist(level)
        persons = current_person_responses(raw).persist(level)
        return cls(listed, movies, credits, persons, raw.award_pages, [listed, movies, credits, persons])

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def _new_rows(df: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    return df.join(stored.select(*PRIMARY_KEYS[table]), list(PRIMARY_KEYS[table]), "left_anti")


LOAD_STEPS = ("movie_data", "person_data", "actor_data", "director_data", "movie_cast",
              "movie_description", "description_postings", "awards", "movies_awards", "quarantine")


def load_catalog(spark: SparkSession, raw: RawTables, store: CatalogStore, per_year: int | None = 50,
                 run_id: str | None = None, as_of_year: int = 2022,
                 steps: tuple[str, ...] = LOAD_STEPS) -> DataFrame:
    """Run the full load into ``store``; returns table_name, rows after the load.

    Steps run in an order that keeps foreign keys satisfied: movies,
    persons, actors, directors, cast, descriptions (and their word index),
    awards, movie-award links. Each step reads the parents as stored and
    adds only rows with new keys. A last step writes the rejected items that
    ``quarantine`` does not hold yet, with their reasons, in one batch.
    Restarting with the same ``run_id`` skips committed steps; ``steps``
    runs only some of them (a later call with all steps finishes the run).
    The first load records which responses the tables cover; a later load
    leaves stored rows as they are, so it covers no more.
    """
    run_id = run_id or uuid.uuid4().hex[:16]
    if not store.started():
        store.publish("responses", run_id, raw.last_landing())
    inputs = LoadInputs.from_raw(raw, per_year)
    actor_ids = director_ids = None

    def ids():
        nonlocal actor_ids, director_ids
        if actor_ids is None:
            actor_ids = discover_actor_ids(inputs.credits, inputs.listed).persist(StorageLevel.MEMORY_AND_DISK)
            director_ids = discover_director_ids(inputs.credits, inputs.listed).persist(StorageLevel.MEMORY_AND_DISK)
            held.extend([actor_ids, director_ids])
        return actor_ids, director_ids

    award_entries_and_rejects = None
    held = []

    def award_inputs():
        nonlocal award_entries_and_rejects
        if award_entries_and_rejects is None:
            pages = listed_award_pages(inputs.award_pages, inputs.listed).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(pages)
            award_entries_and_rejects = listed_award_entries(pages)
        return award_entries_and_rejects

    def write(table: str, rows: DataFrame) -> None:
        # A table without rows is not compared: its first rows are all new.
        store.append(table, table, _new_rows(rows, store.table(table), table) if store.holds_rows(table) else rows, run_id)

    def person_parent(column: str) -> DataFrame:
        return store.table("person_data").withColumnRenamed("person_id", column)

    try:
        for step in LOAD_STEPS:
            if step not in steps or store.done(step, run_id):
                continue
            if step == "movie_data":
                write(step, movie_rows(inputs.movies, inputs.listed)[0])
            elif step == "person_data":
                write(step, person_rows(*ids()))
            elif step == "actor_data":
                kept = actor_rows(inputs.persons, ids()[0], as_of_year)[0]
                write(step, kept.join(person_parent("actor_id"), "actor_id", "left_semi"))
            elif step == "director_data":
                kept = director_rows(inputs.persons, ids()[1])[0]
                write(step, kept.join(person_parent("director_id"), "director_id", "left_semi"))
            elif step == "movie_cast":
                write(step, cast_rows(inputs.credits, store.table("movie_data"), store.table("person_data"))[0])
            elif step == "movie_description":
                write(step, description_rows(inputs.movies, store.table("movie_data"))[0])
            elif step == "description_postings":
                # Descriptions of finished runs have their words in the index. Each
                # movie has one description, so words of the others are all new.
                unindexed = store.runs("movie_description") - store.runs(step)
                texts = store.table("movie_description", *unindexed)
                # Sorting reads the rows twice: first to cut them into ranges.
                postings = description_postings(texts if unindexed else texts.limit(0)).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(postings)
                store.append(step, step, postings, run_id)
            elif step == "awards":
                stored = store.table("awards")
                top = stored.agg(F.max("award_id")).first()[0]
                write(step, award_rows(award_inputs()[0], stored, 0 if top is None else top + 1))
            elif step == "movies_awards":
                write(step, movie_award_rows(award_inputs()[0], store.table("awards")))
            elif step == "quarantine":
                rejects = [
                    movie_rows(inputs.movies, inputs.listed)[1],
                    actor_rows(inputs.persons, ids()[0], as_of_year)[1],
                    director_rows(inputs.persons, ids()[1])[1],
                    cast_rows(inputs.credits, store.table("movie_data"), store.table("person_data"))[1],
                    description_rows(inputs.movies, store.table("movie_data"))[1],
                    award_inputs()[1],
                ]
                everything = rejects[0]
                for part in rejects[1:]:
                    everything = everything.unionByName(part)
                quarantine_new(store, everything, run_id)
    finally:
        inputs.release()
        for df in held:
            df.unpersist()
    return store.row_counts()


def added_rows(store: CatalogStore, run_id: str) -> DataFrame:
    """Rows each table gained in ``run_id``: table_name, added."""
    return store.row_counts(run_id).withColumnRenamed("rows", "added")


def quarantine_new(store: CatalogStore, rejects: DataFrame, run_id: str) -> None:
    """Add the rejected items (target, id, reason) that earlier runs have not added."""
    fresh = rejects.exceptAll(quarantine(store))
    store.append("quarantine", "quarantine", fresh.withColumn("run_id", F.lit(run_id)), run_id)


def quarantine(store: CatalogStore, run_id: str | None = None) -> DataFrame:
    """Rejected items of the catalogue tables: target, id, reason (added by one run, or by all)."""
    q = store.table("quarantine").where(F.col("target").isin(*CATALOG_TABLES))
    if run_id is not None:
        q = q.where(F.col("run_id") == run_id)
    return q.select("target", "id", "reason")


def catalog_tables_sql(per_year: int | None = None) -> str:
    """WITH prelude that states the catalogue tables in SQL (see catalog_tables.sql)."""
    text = (files("marquee.plans") / "catalog_tables.sql").read_text()
    cap = "TRUE" if per_year is None else f"pos < {int(per_year)}"
    return text.replace("{listing_cap}", cap).replace("{words_of_description}", words_sql("description"))


_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("movie_data", "movie_description", "awards", "movies_awards", "movie_cast",
              "director_data", "actor_data", "person_data"))

# The catalogue tables, row counts and rejects stated in SQL (DuckDB).
CAPPED_CATALOG_COUNTS_SQL = catalog_tables_sql(50) + _TABLE_COUNTS
CATALOG_COUNTS_SQL = catalog_tables_sql(None) + _TABLE_COUNTS
RELOAD_ADDS_NOTHING_SQL = catalog_tables_sql(None) + _TABLE_COUNTS.replace(
    "count(*) AS rows", "CAST(count(*) * 0 AS BIGINT) AS added")
FIRST_50_LISTED_SQL = catalog_tables_sql(None) + "SELECT year, pos, movie_id FROM listed_entries WHERE pos < 50"
ACTOR_IDS_SQL = catalog_tables_sql(None) + "SELECT person_id FROM actor_ids"
DIRECTOR_IDS_SQL = catalog_tables_sql(None) + "SELECT director_id FROM director_ids"
REJECTS_SQL = catalog_tables_sql(None) + "SELECT target, id, reason FROM rejects"


def stored_table_sql(table: str) -> str:
    """SQL for one stored catalogue table of the uncapped load."""
    return catalog_tables_sql(None) + f"SELECT * FROM {table}"
