"""Lists that visitors of the web application page through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import fold
from marquee.functions.text import fold_sql
from marquee.operators.ids import sequential_ids
from marquee.plans.catalog import catalog_tables_sql


def browse_pages(t, page_size: int = 10) -> DataFrame:
    """All stored movies by title, as one list and as one list per genre.

    list ('all' or 'genre'), genre (its smallest spelling; null in 'all' and
    for movies without one), page from 1, pos from 0 within the page, movie_id,
    title and pages (of the list). Genres that differ in case or accents only
    share a list. Every movie is numbered once over all lists, so no task sorts
    a whole list.
    """
    movies = t.table("movie_data").select("movie_id", "title", "genre", fold("title").alias("by"))
    lists = movies.select(F.lit("all").alias("list"), F.lit(None).cast("string").alias("folded"), F.lit(None).cast("string")
                          .alias("genre"), "by", "title", "movie_id").unionByName(
        movies.select(F.lit("genre").alias("list"), fold("genre").alias("folded"), "genre", "by", "title", "movie_id"))
    placed = sequential_ids(lists, ["list", "folded", "by", "title", "movie_id"], "place")
    about = placed.groupBy(F.col("list").alias("of"), F.col("folded").alias("named")).agg(
        F.min("place").alias("first"), F.count("*").alias("movies"), F.min("genre").alias("spelling"))
    same = (F.col("list") == F.col("of")) & F.col("folded").eqNullSafe(F.col("named"))
    before, size = F.col("place") - F.col("first"), F.lit(page_size)
    return placed.join(about, same).select(
        "list", F.col("spelling").alias("genre"), (F.floor(before / size) + 1).alias("page"),
        (before % size).cast("int").alias("pos"), "movie_id", "title", F.ceil(F.col("movies") / size).alias("pages"))


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write browse pages so that any one is read without the others."""
    order = ["list", "genre", "page", "pos"]
    pages.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def read_page(pages: DataFrame, page: int, genre: str | None = None) -> DataFrame:
    """One page of the list of all movies, or of one genre in any spelling."""
    chosen = F.col("list") == "all" if genre is None else (F.col("list") == "genre") & (fold("genre") == fold(F.lit(genre)))
    return pages.where(chosen & (F.col("page") == page)).orderBy("pos")


_FOLDED = fold_sql("genre")
# The pages of ten movies each, in plain SQL over the raw tables (DuckDB).
BROWSE_PAGES_SQL = catalog_tables_sql(None) + f""",
lists AS (
    SELECT 'all' AS list, CAST(NULL AS VARCHAR) AS folded, CAST(NULL AS VARCHAR) AS genre, movie_id, title
    FROM movie_data
    UNION ALL SELECT 'genre', {_FOLDED}, genre, movie_id, title FROM movie_data
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY list, folded ORDER BY {fold_sql('title')}, title, movie_id) - 1 AS place,
           count(*) OVER (PARTITION BY list, folded) AS movies, min(genre) OVER (PARTITION BY list, folded) AS spelling
    FROM lists
)
SELECT list, spelling AS genre, place // 10 + 1 AS page, CAST(place % 10 AS INTEGER) AS pos, movie_id, title,
       (movies + 9) // 10 AS pages
FROM placed"""
