"""The seven catalogue reports, over stored catalogue tables.

``t`` is anything with ``table(name) -> DataFrame`` (a ``CatalogStore``).
Parameters are checked against the same allow-lists the interactive
reports offered; a bad value raises ``ValueError``. Every sort ends with a
key so ties come out the same on every run.
"""

from __future__ import annotations

import numbers

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import fold, rounded_mean
from marquee.functions.text import fold_sql
from marquee.plans.catalog import catalog_tables_sql

# Genres and events the reports accept as parameters.
GENRES = ("Adventure", "Family", "Fantasy", "Crime", "Drama", "Comedy", "Thriller")
EVENTS = ("Golden Globes, USA", "BAFTA Awards", "Academy Awards, USA", "Kids' Choice Awards, USA")

WELL_RATED = 7


def _is_win() -> Column:
    return fold("outcome") == F.lit("winner")


def wins_per_movie(t, event: str | None = None) -> DataFrame:
    """movie_id, wins: links to awards won, optionally at one event (folded)."""
    won = t.table("awards").where(_is_win())
    if event is not None:
        won = won.where(fold("event_name") == fold(F.lit(event)))
    return (t.table("movies_awards").join(won.select("award_id"), "award_id", "left_semi")
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("wins")))


def top_genres(t, min_year: int = 2017, min_rating: float = WELL_RATED, k: int = 3) -> DataFrame:
    """The k genres (case and accents ignored) with most well-rated movies since min_year."""
    m = t.table("movie_data").where((F.col("year") >= min_year) & (F.col("rating") >= min_rating))
    g = m.groupBy(fold("genre").alias("_g")).agg(
        F.min("genre").alias("genre"), F.count(F.lit(1)).alias("number_of_movies"))
    return (g.orderBy(F.desc("number_of_movies"), F.asc_nulls_last("_g")).limit(k)
            .select("genre", "number_of_movies"))


def award_winners_in_genre(t, genre: str, min_rating: float = WELL_RATED, min_wins: int = 3,
                           k: int = 10, page: int = 1) -> DataFrame:
    """Up to k well-rated movies of one genre with at least min_wins wins, by title.

    Later pages go on where the one before ended.
    """
    if genre not in GENRES:
        raise ValueError(f"genre must be one of {', '.join(GENRES)}")
    winners = wins_per_movie(t).where(F.col("wins") >= min_wins)
    m = (t.table("movie_data")
         .where((fold("genre") == fold(F.lit(genre))) & (F.col("rating") >= min_rating))
         .join(winners.select("movie_id"), "movie_id", "left_semi"))
    return m.orderBy(fold("title"), "title", "movie_id").offset((page - 1) * k).limit(k).select("title", "movie_id")


def avg_length_by_genre(t, min_rating: float = WELL_RATED, min_links: int = 3) -> DataFrame:
    """Mean length per genre of well-rated movies with at least min_links award links."""
    linked = (t.table("movies_awards").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_links))
    m = t.table("movie_data").where(F.col("rating") >= min_rating).join(linked, "movie_id", "left_semi")
    g = m.groupBy(fold("genre").alias("_g")).agg(
        F.min("genre").alias("genre"),
        rounded_mean(F.sum("length"), F.count("length")).alias("average_movie_length_in_minutes"))
    return g.orderBy(F.asc_nulls_last("_g")).select("genre", "average_movie_length_in_minutes")


def rank_directors(t, min_credits: int = 5, k: int = 5, descending: bool = False) -> DataFrame:
    """Directors with at least min_credits credits in any role, by the mean rating of
    the movies they directed (lowest first unless ``descending``)."""
    cast = t.table("movie_cast").withColumn("_directs", fold("role") == F.lit("director"))
    eligible = (cast.groupBy("person_id")
                .agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.coalesce("_directs", F.lit(False))).alias("d"))
                .where((F.col("n") >= min_credits) & F.col("d")))
    directed = (cast.where(F.col("_directs")).join(t.table("movie_data").select("movie_id", "rating"), "movie_id")
                .groupBy("person_id").agg(rounded_mean(F.sum("rating"), F.count("rating")).alias("avg_rating")))
    d = (t.table("director_data").join(eligible.select(F.col("person_id").alias("director_id")), "director_id",
                                       "left_semi")
         .join(directed.withColumnRenamed("person_id", "director_id"), "director_id"))
    order = F.desc_nulls_last("avg_rating") if descending else F.asc_nulls_last("avg_rating")
    return d.orderBy(order, "director_id").limit(k).select("full_name", "director_id", "avg_rating")


def _check_age(name: str, value) -> float:
    if isinstance(value, bool) or not isinstance(value, numbers.Real) or not 1 <= float(value) <= 120:
        raise ValueError(f"{name} must be a number from 1 to 120")
    return float(value)


def actors_by_age(t, min_age: float, max_age: float, min_wins: int = 3, k: int = 20) -> DataFrame:
    """Up to k actors aged min_age..max_age whose movies have min_wins wins in total.

    A movie's wins count once for every cast row the actor has in it, in
    any role, whoever won.
    """
    lo, hi = _check_age("min_age", min_age), _check_age("max_age", max_age)
    per_person = (t.table("movie_cast").join(wins_per_movie(t), "movie_id")
                  .groupBy("person_id").agg(F.sum("wins").alias("wins"))
                  .where(F.col("wins") >= min_wins))
    a = (t.table("actor_data").where(F.col("age").between(lo, hi))
         .join(per_person.withColumnRenamed("person_id", "actor_id"), "actor_id"))
    return a.orderBy(F.desc("wins"), "actor_id").limit(k).select("full_name", "actor_id", "wins")


def event_winners(t, event: str, k: int = 5) -> DataFrame:
    """The k stored movies with most wins at one event."""
    if event not in EVENTS:
        raise ValueError(f"event must be one of {', '.join(EVENTS)}")
    m = t.table("movie_data").join(wins_per_movie(t, event), "movie_id").where(F.col("wins") >= 1)
    return (m.orderBy(F.desc("wins"), "movie_id").limit(k)
            .select(F.col("title").alias("movie_name"), "movie_id", "wins"))


# --------------------------------------------------------------------------
# The reports restated in plain SQL over the raw tables (DuckDB dialect),
# with the parameters the scheduled jobs use. Tests compare them with the
# Spark reports.
# --------------------------------------------------------------------------

_F = fold_sql
_CATALOG = catalog_tables_sql(None)
_WINS = f""",
wins AS (
    SELECT ma.movie_id, count(*) AS wins FROM movies_awards ma JOIN awards a ON a.award_id = ma.award_id
    WHERE {_F('a.outcome')} = 'winner' GROUP BY ma.movie_id
)"""

TOP_GENRES_SQL = _CATALOG + f"""
SELECT genre, number_of_movies FROM (
    SELECT {_F('genre')} AS g, min(genre) AS genre, count(*) AS number_of_movies
    FROM movie_data WHERE year >= 2017 AND rating >= 7 GROUP BY 1)
ORDER BY number_of_movies DESC, g ASC NULLS LAST LIMIT 3"""

AWARD_WINNERS_IN_DRAMA_SQL = _CATALOG + _WINS + f"""
SELECT title, movie_id FROM movie_data
WHERE {_F('genre')} = {_F("'Drama'")} AND rating >= 7
  AND movie_id IN (SELECT movie_id FROM wins WHERE wins >= 3)
ORDER BY {_F('title')}, title, movie_id LIMIT 10"""

AVG_LENGTH_BY_GENRE_SQL = _CATALOG + f"""
SELECT genre, average_movie_length_in_minutes FROM (
    SELECT {_F('genre')} AS g, min(genre) AS genre,
           CASE WHEN count(length) > 0 THEN round(CAST(sum(length) AS DOUBLE) / count(length), 4) END
               AS average_movie_length_in_minutes
    FROM movie_data
    WHERE rating >= 7 AND movie_id IN (SELECT movie_id FROM movies_awards GROUP BY movie_id HAVING count(*) >= 3)
    GROUP BY 1)
ORDER BY g ASC NULLS LAST"""

RANK_DIRECTORS_SQL = _CATALOG + f""",
eligible AS (
    SELECT person_id FROM movie_cast GROUP BY person_id
    HAVING count(*) >= 5 AND bool_or(coalesce({_F('role')} = 'director', false))
),
directed AS (
    SELECT c.person_id, round(CAST(sum(m.rating) AS DOUBLE) / count(m.rating), 4) AS avg_rating
    FROM movie_cast c JOIN movie_data m ON m.movie_id = c.movie_id
    WHERE {_F('c.role')} = 'director' GROUP BY c.person_id
)
SELECT d.full_name, d.director_id, x.avg_rating
FROM director_data d JOIN directed x ON x.person_id = d.director_id
WHERE d.director_id IN (SELECT person_id FROM eligible)
ORDER BY x.avg_rating ASC NULLS LAST, d.director_id LIMIT 5"""

ACTORS_AGED_30_TO_50_SQL = _CATALOG + _WINS + """,
per_person AS (
    SELECT c.person_id, CAST(sum(w.wins) AS BIGINT) AS wins
    FROM movie_cast c JOIN wins w ON w.movie_id = c.movie_id GROUP BY c.person_id HAVING sum(w.wins) >= 3
)
SELECT a.full_name, a.actor_id, p.wins FROM actor_data a JOIN per_person p ON p.person_id = a.actor_id
WHERE a.age BETWEEN 30 AND 50
ORDER BY p.wins DESC, a.actor_id LIMIT 20"""

BAFTA_WINNERS_SQL = _CATALOG + f""",
event_wins AS (
    SELECT ma.movie_id, count(*) AS wins FROM movies_awards ma JOIN awards a ON a.award_id = ma.award_id
    WHERE {_F('a.event_name')} = {_F("'BAFTA Awards'")} AND {_F('a.outcome')} = 'winner'
    GROUP BY ma.movie_id
)
SELECT m.title AS movie_name, m.movie_id, w.wins FROM movie_data m JOIN event_wins w ON w.movie_id = m.movie_id
WHERE w.wins >= 1 ORDER BY w.wins DESC, m.movie_id LIMIT 5"""
