"""Data-quality views of landed responses and stored tables.

Refetching, empty bodies, landing delays, content history, award page
chains and gaps, lookups still missing, orphans and spelling variants.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import fold, normalize_name
from marquee.functions.text import fold_sql
from marquee.plans.catalog import catalog_tables_sql
from marquee.plans.catalog import current_award_pages, follow_award_pages, is_first_page, listed_movies
from marquee.plans.catalog import discover_actor_ids, discover_director_ids, person_rows
from marquee.sources.raw import (
    FETCH_KEYS,
    RAW_TABLES,
    RawTables,
    current_credit_responses,
    current_movie_responses,
    current_person_responses,
    latest_per_key,
)

LATE_AFTER_SECONDS = 3600


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def _empty_body(table: str):
    r = F.col("results")
    if table == "listing_pages" or table == "award_pages":
        return r.isNull() | (F.size(r) == 0)
    if table == "credit_lists":
        return r.isNull() | r["roles"].isNull() | (F.size(r["roles"]) == 0)
    return r.isNull()


def response_decode_check(raw: RawTables) -> DataFrame:
    """Per raw table: responses, responses with no usable body, distinct fetched keys."""
    parts = []
    for name in RAW_TABLES:
        df = raw.table(name)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(_empty_body(name), 1)).alias("empty_bodies"),
            F.countDistinct(FETCH_KEYS[name]).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_fetches(raw: RawTables) -> DataFrame:
    """Per raw table: rows, keys, keys fetched twice or more, rows repeating earlier content.

    Rows are grouped by key and content: every row fetched later than the
    group's first fetch repeats content; copies of the first fetch itself do
    not. Contents are compared by a 128-bit digest, so no body is shuffled;
    nulls are equal, at any depth.
    """
    content = F.md5(F.to_json("results", {"ignoreNullFields": "false"})).alias("content")
    parts = []
    for name in RAW_TABLES:
        key = FETCH_KEYS[name]
        fetches = raw.table(name).select(key, "fetched_at", content)
        per_fetch = fetches.groupBy(key, "content", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
        per_content = per_fetch.groupBy(key, "content").agg(
            F.sum("n").alias("n"), F.min(F.struct("fetched_at", "n"))["n"].alias("first"))
        per_key = per_content.groupBy(key).agg(F.sum("n").alias("n"), F.sum(F.col("n") - F.col("first")).alias("same"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("n") >= 2, 1)).alias("refetched_keys"),
            F.coalesce(F.sum("same"), F.lit(0)).cast("bigint").alias("same_content_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def landing_lag_report(raw: RawTables, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per raw table and fetch day (UTC): rows, late rows, largest delay in seconds."""
    parts = []
    for name in RAW_TABLES:
        df = raw.table(name).select("fetched_at", "landed_at")
        lag = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
        parts.append(df.groupBy(utc_day("fetched_at").alias("day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag > late_after_seconds * 1_000_000, 1)).alias("late_rows"),
            F.floor(F.max(lag) / 1_000_000).cast("bigint").alias("max_lag_seconds"),
        ).select(F.lit(name).alias("table_name"), "day", "rows", "late_rows", "max_lag_seconds"))
    return reduce(DataFrame.unionByName, parts)


def current_movie_details(raw: RawTables) -> DataFrame:
    """The latest detail response of each movie, flattened."""
    cur = current_movie_responses(raw)
    r = F.col("results")
    return cur.select(
        "movie_id", "fetched_at", r["title"].alias("title"),
        F.transform(r["gen"], lambda g: g["genre"]).alias("genres"),
        r["year"].alias("year"), r["movie_length"].alias("movie_length"),
        r["rating"].alias("rating"), r["description"].alias("description"))


def movie_detail_history(raw: RawTables) -> DataFrame:
    """One row per run of equal content in each movie's fetches, with its validity interval."""
    df = raw.movie_details.select("movie_id", "fetched_at", "results").dropDuplicates(["movie_id", "fetched_at"])
    content = F.struct(F.col("results").isNull().alias("none"), "results.title", "results.gen", "results.year",
                       "results.movie_length", "results.rating", "results.description")
    w = Window.partitionBy("movie_id").orderBy("fetched_at")
    df = df.withColumn("_c", content).withColumn("_prev", F.lag("_c").over(w))
    starts = df.where(~F.coalesce(F.col("_prev").eqNullSafe(F.col("_c")), F.lit(False)))
    return starts.select(
        "movie_id", F.row_number().over(w).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(w).alias("valid_to"),
        F.col("results.rating").alias("rating"), F.col("results.title").alias("title"))


def rating_revisions(raw: RawTables) -> DataFrame:
    """Movies whose non-null rating changed between fetches: first, last, changes, delta."""
    df = (raw.movie_details.select("movie_id", "fetched_at", F.col("results.rating").alias("rating"))
          .where(F.col("rating").isNotNull()).dropDuplicates(["movie_id", "fetched_at"]))
    w = Window.partitionBy("movie_id").orderBy("fetched_at")
    df = df.withColumn("_chg", F.coalesce((F.lag("rating").over(w) != F.col("rating")).cast("int"), F.lit(0)))
    per = df.groupBy("movie_id").agg(
        F.min_by("rating", "fetched_at").alias("first_rating"),
        F.max_by("rating", "fetched_at").alias("last_rating"),
        F.sum("_chg").cast("int").alias("changes"),
        F.countDistinct("rating").alias("_distinct"))
    return per.where(F.col("_distinct") >= 2).select(
        "movie_id", "first_rating", "last_rating", "changes",
        F.round(F.col("last_rating") - F.col("first_rating"), 1).alias("delta"))


def stale_responses(raw: RawTables, max_age_days: int = 21, as_of: datetime | None = None) -> DataFrame:
    """Lookups whose current response is over ``max_age_days`` old: kind, id, fetched_at.

    Age is counted at ``as_of``, by default the newest fetch of all; later
    fetches are ignored. An award list is as old as the oldest of the pages
    that its chain reaches.
    """
    tables = {"movie": raw.movie_details, "credits": raw.credit_lists, "person": raw.person_details,
              "awards": raw.award_pages}
    if as_of is None:
        newest = [table.agg(F.max("fetched_at").alias("at")) for table in tables.values()]
        as_of = reduce(DataFrame.unionByName, newest).agg(F.max("at")).first()[0]
    now = F.lit(as_of).cast("timestamp")
    tables = {kind: table.where(F.col("fetched_at") <= now) for kind, table in tables.items()}
    parts = [tables[kind].groupBy(F.col(key).alias("id")).agg(F.max("fetched_at").alias("fetched_at"))
             .select(F.lit(kind).alias("kind"), "id", "fetched_at")
             for kind, key in (("movie", "movie_id"), ("credits", "movie_id"), ("person", "person_id"))]
    fetched = tables["awards"].groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    parts.append(follow_award_pages(tables["awards"]).select("movie_id", "url").join(fetched, "url")
                 .groupBy(F.col("movie_id").alias("id")).agg(F.min("fetched_at").alias("fetched_at"))
                 .select(F.lit("awards").alias("kind"), "id", "fetched_at"))
    age = F.unix_micros(now) - F.unix_micros("fetched_at")
    return reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull() & (age > max_age_days * 86_400_000_000))


def follow_award_pages_report(raw: RawTables) -> DataFrame:
    """Each movie's award entries along its page chain: movie_id, page_no, pos, event_name, award, outcome."""
    reached = follow_award_pages(raw.award_pages)
    e = reached.select("movie_id", "page_no", F.posexplode("results").alias("pos", "e"))
    return e.select("movie_id", F.col("page_no").cast("int").alias("page_no"), F.col("pos").cast("int").alias("pos"),
                    F.col("e.event_name").alias("event_name"), F.col("e.award").alias("award"),
                    F.col("e.type").alias("outcome"))


def award_chain_gaps(raw: RawTables) -> DataFrame:
    """Movies whose reachable award pages hold fewer entries than the count reported."""
    pages = current_award_pages(raw.award_pages)
    reached = follow_award_pages(raw.award_pages)
    per = reached.groupBy("movie_id", "chain").agg(
        F.first("expected").alias("expected"),
        F.sum(F.coalesce(F.size("results"), F.lit(0))).alias("reached"),
        F.count(F.lit(1)).alias("pages_reached"))
    all_urls = pages.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_urls"))
    return (per.where((F.col("expected") > 0) & (F.col("reached") < F.col("expected")))
            .join(all_urls, "movie_id")
            .select("movie_id", F.col("expected").cast("int").alias("expected"),
                    F.col("reached").cast("bigint").alias("reached"), "pages_reached",
                    (F.col("_urls") - F.col("pages_reached")).alias("unreachable_pages")))


def award_page_crawl_frontier(raw: RawTables) -> DataFrame:
    """Movies whose award chain stops at a linked page that has not landed yet."""
    pages = current_award_pages(raw.award_pages)
    reached = follow_award_pages(raw.award_pages)
    last = reached.groupBy("movie_id", "chain").agg(
        F.max_by("url", "page_no").alias("url"), F.count(F.lit(1)).alias("pages_reached"))
    tail = last.join(pages.select("url", F.col("next").alias("missing_url")), "url")
    missing = tail.where(F.col("missing_url").isNotNull()).join(
        pages.select(F.col("url").alias("missing_url")), "missing_url", "left_anti")
    return missing.select("movie_id", "missing_url", "pages_reached")


def plan_missing_requests(raw: RawTables) -> DataFrame:
    """Lookups still needed: kind ('movie', 'credits', 'awards', 'person') and entity id."""
    listed = listed_movies(raw).select("movie_id")
    movie = listed.join(raw.movie_details.select("movie_id"), "movie_id", "left_anti")
    credits = listed.join(raw.credit_lists.select("movie_id"), "movie_id", "left_anti")
    firsts = raw.award_pages.where(is_first_page()).select("movie_id")
    awards = listed.join(firsts, "movie_id", "left_anti")
    cur_credits = current_credit_responses(raw)
    persons = person_rows(discover_actor_ids(cur_credits, listed), discover_director_ids(cur_credits, listed))
    person = persons.join(raw.person_details.select("person_id"), "person_id", "left_anti")
    return reduce(DataFrame.unionByName, [
        movie.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id")),
        credits.select(F.lit("credits").alias("kind"), F.col("movie_id").alias("id")),
        awards.select(F.lit("awards").alias("kind"), F.col("movie_id").alias("id")),
        person.select(F.lit("person").alias("kind"), F.col("person_id").alias("id")),
    ])


ORPHAN_RELATIONS = (
    ("movies_awards.movie_id", "movies_awards", "movie_id", "movie_data", "movie_id"),
    ("movies_awards.award_id", "movies_awards", "award_id", "awards", "award_id"),
    ("movie_cast.movie_id", "movie_cast", "movie_id", "movie_data", "movie_id"),
    ("movie_cast.person_id", "movie_cast", "person_id", "person_data", "person_id"),
    ("movie_description.movie_id", "movie_description", "movie_id", "movie_data", "movie_id"),
    ("actor_data.actor_id", "actor_data", "actor_id", "person_data", "person_id"),
    ("director_data.director_id", "director_data", "director_id", "person_data", "person_id"),
)


def orphan_links(t) -> DataFrame:
    """Per relation: stored child rows whose parent key is not stored."""
    parts = []
    for relation, child, col, parent, key in ORPHAN_RELATIONS:
        orphans = t.table(child).select(F.col(col).alias("_k")).join(
            t.table(parent).select(F.col(key).alias("_k")), "_k", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
            F.lit(relation).alias("relation"), "orphans"))
    return reduce(DataFrame.unionByName, parts)


def namesake_groups(raw: RawTables) -> DataFrame:
    """Normalised names held by two or more people, with their sorted IDs."""
    cur = current_person_responses(raw).select("person_id", F.col("results.name").alias("name"))
    named = cur.where(F.col("name").isNotNull()).select("person_id", normalize_name("name").alias("name_norm"))
    g = named.groupBy("name_norm").agg(F.count(F.lit(1)).alias("people"),
                                        F.array_sort(F.collect_list("person_id")).alias("person_ids"))
    return g.where(F.col("people") >= 2)


def genre_spellings(raw: RawTables) -> DataFrame:
    """Each genre spelling as sent, grouped by folded form: movies using it, movies listing it first."""
    genres = raw.movie_details.select("movie_id", "fetched_at", F.col("results.gen").alias("gen"))
    cur = latest_per_key(genres, "movie_id", columns=("gen",)).select("movie_id", F.posexplode("gen").alias("i", "g"))
    g = cur.select("movie_id", "i", F.col("g.genre").alias("spelling")).where(F.col("spelling").isNotNull())
    return g.groupBy(fold("spelling").alias("genre_folded"), "spelling").agg(
        F.countDistinct("movie_id").alias("movies"),
        F.countDistinct(F.when(F.col("i") == 0, F.col("movie_id"))).alias("as_first"))


# --------------------------------------------------------------------------
# The same views restated in plain SQL over the raw tables (DuckDB).
# --------------------------------------------------------------------------

_CATALOG = catalog_tables_sql(None)
_RAW_KEYS = (("listing_pages", "url"), ("movie_details", "movie_id"), ("credit_lists", "movie_id"),
             ("award_pages", "url"), ("person_details", "person_id"))
_EMPTY = {
    "listing_pages": "results IS NULL OR len(results) = 0",
    "movie_details": "results IS NULL",
    "credit_lists": "results IS NULL OR results.roles IS NULL OR len(results.roles) = 0",
    "award_pages": "results IS NULL OR len(results) = 0",
    "person_details": "results IS NULL",
}

RESPONSE_DECODE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS responses, count(*) FILTER (WHERE {_EMPTY[t]}) AS empty_bodies, "
    f"count(DISTINCT {k}) AS distinct_keys FROM {t}" for t, k in _RAW_KEYS)

DUPLICATE_FETCHES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE n >= 2) AS refetched_keys, CAST(sum(same) AS BIGINT) AS same_content_rows
FROM (SELECT {k}, sum(n) AS n, sum(n - first) AS same
      FROM (SELECT {k}, results, sum(n) AS n, arg_min(n, fetched_at) AS first
            FROM (SELECT {k}, results, fetched_at, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k}, results)
      GROUP BY {k})"""
    for t, k in _RAW_KEYS)

LANDING_LAG_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM {t} GROUP BY 2""" for t, _ in _RAW_KEYS)

LATE_ROWS_PER_DAY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late_rows
FROM {t} GROUP BY 2""" for t, _ in _RAW_KEYS)

CURRENT_MOVIE_DETAILS_SQL = _CATALOG.replace(
    "SELECT movie_id, results FROM (\n        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC)"
    " AS rn FROM movie_details)",
    "SELECT movie_id, fetched_at, results FROM (\n        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY"
    " fetched_at DESC) AS rn FROM movie_details)") + """
SELECT movie_id, fetched_at, results.title AS title, list_transform(results.gen, lambda g: g.genre) AS genres,
       results.year AS year, results.movie_length AS movie_length, results.rating AS rating,
       results.description AS description
FROM movies_cur"""

MOVIE_DETAIL_HISTORY_SQL = """
WITH fetches AS (
    SELECT DISTINCT ON (movie_id, fetched_at) movie_id, fetched_at, results FROM movie_details
),
content AS (
    SELECT *, {'none': results IS NULL, 'title': results.title, 'gen': results.gen, 'year': results.year,
               'movie_length': results.movie_length, 'rating': results.rating,
               'description': results.description} AS c
    FROM fetches
),
marked AS (SELECT *, lag(c) OVER (PARTITION BY movie_id ORDER BY fetched_at) AS prev FROM content),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM c)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, results.rating AS rating, results.title AS title
FROM starts WINDOW w AS (PARTITION BY movie_id ORDER BY fetched_at)"""

RATING_REVISIONS_SQL = """
WITH rated AS (
    SELECT DISTINCT movie_id, fetched_at, results.rating AS rating FROM movie_details WHERE results.rating IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(rating) OVER (PARTITION BY movie_id ORDER BY fetched_at) <> rating THEN 1 ELSE 0 END
        AS chg
    FROM rated
)
SELECT movie_id, arg_min(rating, fetched_at) AS first_rating, arg_max(rating, fetched_at) AS last_rating,
       CAST(sum(chg) AS INTEGER) AS changes,
       round(arg_max(rating, fetched_at) - arg_min(rating, fetched_at), 1) AS delta
FROM marked GROUP BY movie_id HAVING count(DISTINCT rating) >= 2"""

FOLLOWED_AWARD_PAGES_SQL = _CATALOG + """
SELECT movie_id, page_no, pos, event_name, award, outcome FROM award_entries"""

AWARD_CHAIN_GAPS_SQL = _CATALOG + """,
per_chain AS (
    SELECT movie_id, chain, any_value(expected) AS expected, sum(coalesce(len(results), 0)) AS reached,
           count(*) AS pages_reached
    FROM reached_pages GROUP BY movie_id, chain
),
urls AS (SELECT movie_id, count(*) AS n FROM pages_cur GROUP BY movie_id)
SELECT p.movie_id, CAST(p.expected AS INTEGER) AS expected, CAST(p.reached AS BIGINT) AS reached, p.pages_reached,
       u.n - p.pages_reached AS unreachable_pages
FROM per_chain p JOIN urls u ON u.movie_id = p.movie_id
WHERE p.expected > 0 AND p.reached < p.expected"""

AWARD_CRAWL_FRONTIER_SQL = _CATALOG + """,
tails AS (
    SELECT f.movie_id, w.chain, arg_max(w.url, w.step) AS url, count(*) AS pages_reached
    FROM walk w JOIN pages_cur f ON f.url = w.chain GROUP BY f.movie_id, w.chain
)
SELECT t.movie_id, p.next AS missing_url, t.pages_reached
FROM tails t JOIN pages_cur p ON p.url = t.url
WHERE p.next IS NOT NULL AND p.next NOT IN (SELECT url FROM pages_cur)"""

MISSING_REQUESTS_SQL = _CATALOG + """
SELECT 'movie' AS kind, movie_id AS id FROM listed WHERE movie_id NOT IN (SELECT movie_id FROM movie_details)
UNION ALL
SELECT 'credits', movie_id FROM listed WHERE movie_id NOT IN (SELECT movie_id FROM credit_lists)
UNION ALL
SELECT 'awards', movie_id FROM listed
WHERE movie_id NOT IN (SELECT movie_id FROM award_pages WHERE NOT regexp_matches(url, '[?&]page='))
UNION ALL
SELECT 'person', person_id FROM person_data WHERE person_id NOT IN (SELECT person_id FROM person_details)"""

ORPHAN_LINKS_SQL = _CATALOG + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, count(*) AS orphans FROM {child} "
    f"WHERE {col} NOT IN (SELECT {key} FROM {parent})"
    for rel, child, col, parent, key in ORPHAN_RELATIONS)

NAMESAKE_GROUPS_SQL = _CATALOG + r"""
SELECT name_norm, count(*) AS people, list_sort(list(person_id)) AS person_ids
FROM (SELECT person_id, trim(regexp_replace(lower(results.name), '\s+', ' ', 'g')) AS name_norm
      FROM persons_cur WHERE results.name IS NOT NULL)
GROUP BY name_norm HAVING count(*) >= 2"""

GENRE_SPELLINGS_SQL = _CATALOG + f"""
SELECT {fold_sql('g.genre')} AS genre_folded, g.genre AS spelling, count(DISTINCT movie_id) AS movies,
       count(DISTINCT movie_id) FILTER (WHERE i = 1) AS as_first
FROM (SELECT movie_id, unnest(results.gen) AS g, generate_subscripts(results.gen, 1) AS i FROM movies_cur)
WHERE g.genre IS NOT NULL GROUP BY 1, 2"""
