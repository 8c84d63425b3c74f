"""Column functions and report rules on small hand-built tables (made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.functions import age_from_birth_date, fold, words
from marquee.plans import reports
from marquee.plans.catalog import description_postings
from marquee.sources.store import TABLE_SCHEMAS


class Tables:
    """Catalogue tables held in memory, for report rules."""

    def __init__(self, spark, **rows):
        self.frames = {name: spark.createDataFrame(rows.get(name, []), schema)
                       for name, schema in TABLE_SCHEMAS.items()}
        descriptions = self.frames["movie_description"]
        self.frames["description_postings"] = description_postings(descriptions)

    def table(self, name):
        return self.frames[name]


def test_fold_and_words(spark):
    df = spark.createDataFrame([("Éte WAR. post-war été x_y ab the 123",)], "t string")
    got = df.select(fold("t").alias("f"), words("t").alias("w")).first()
    assert got.f == "ete war. post-war ete x_y ab the 123"
    assert got.w == ["ete", "war", "post", "x_y", "123"]


def test_age_function(spark):
    df = spark.createDataFrame([("1980-12-31",), ("1980",), ("1980-00-00",), ("-",), ("",), (None,),
                                ("unknown",), ("12.05.1980",)], "b string")
    assert [r.a for r in df.select(age_from_birth_date("b").alias("a")).collect()] == \
        [42, 42, 42, None, None, None, None, None]


def _movie(mid, genre="Drama", year=2018, length=100, rating=8.0, title=None):
    return (mid, title or f"Title {mid}", genre, year, length, None if rating is None else Decimal(str(rating)))


def test_top_genres_threshold_and_folding(spark):
    t = Tables(spark, movie_data=[
        _movie("m1", "Drama", 2017, rating=7.0), _movie("m2", "Drama", 2016, rating=9.0),
        _movie("m3", "drama", 2020, rating=6.9), _movie("m4", "drama", 2020, rating=10.0),
        _movie("m5", "Crime", 2019), _movie("m6", None, 2019), _movie("m7", None, 2019),
    ])
    got = [tuple(r) for r in reports.top_genres(t).collect()]
    assert got == [("Drama", 2), (None, 2), ("Crime", 1)]


def _awards_for(movie_id, wins, nominations, start):
    awards, links = [], []
    for i in range(wins + nominations):
        outcome = "Winner" if i < wins else "Nominee"
        awards.append((start + i, "Fest", f"Award {start + i}", outcome))
        links.append((movie_id, start + i))
    return awards, links


def test_wins_versus_links(spark):
    awards, links = _awards_for("m1", 2, 1, 0)
    t = Tables(spark, movie_data=[_movie("m1", rating=8.0)], awards=awards, movies_awards=links)
    assert reports.award_winners_in_genre(t, "Drama").count() == 0
    assert [tuple(r) for r in reports.avg_length_by_genre(t).collect()] == [("Drama", 100.0)]
    with pytest.raises(ValueError):
        reports.award_winners_in_genre(t, "Western")


def test_rank_directors_rules(spark):
    movies = [_movie(f"m{i}", rating=r) for i, r in enumerate([6.5, 9.0, 7.0, 7.0, 7.0, 7.0, 5.0, 9.0])]
    cast = ([("d1", "m0", "Director")] + [("d1", f"m{i}", "Hero") for i in (2, 3, 4, 5)]
            + [("d2", "m1", "director")] + [("d2", f"m{i}", "Hero") for i in (2, 3, 4, 5)]
            + [("d3", "m6", "Director"), ("d3", "m7", "Director")])
    t = Tables(spark, movie_data=movies, movie_cast=cast,
               director_data=[("d1", "Same Name"), ("d2", "Same Name"), ("d3", "Few Credits")])
    got = [tuple(r) for r in reports.rank_directors(t).collect()]
    assert got == [("Same Name", "d1", 6.5), ("Same Name", "d2", 9.0)]
    assert [r.director_id for r in reports.rank_directors(t, descending=True).collect()] == ["d2", "d1"]


def test_actors_by_age_rules(spark):
    awards, links = _awards_for("m1", 3, 0, 0)
    t = Tables(spark, movie_data=[_movie("m1")], awards=awards, movies_awards=links,
               movie_cast=[(p, "m1", "Hero") for p in ("a30", "a50", "a51", "anull")],
               actor_data=[("a30", "A", 30), ("a50", "B", 50), ("a51", "C", 51), ("anull", "D", None)])
    assert [r.actor_id for r in reports.actors_by_age(t, 30, 50).collect()] == ["a30", "a50"]
    assert reports.actors_by_age(t, 50, 30).count() == 0
    for bad in ((0, 50), (30, 121), ("30", 50)):
        with pytest.raises(ValueError):
            reports.actors_by_age(t, *bad)


def test_event_winners_only_stored_movies(spark):
    t = Tables(spark, movie_data=[_movie("m1"), _movie("m2")],
               awards=[(0, "BAFTA Awards", "Best", "Winner"), (1, "bafta awards", "Other", "winner"),
                       (2, "BAFTA Awards", "Best", "Nominee")],
               movies_awards=[("m1", 0), ("m1", 1), ("m2", 0), ("m2", 2), ("m3", 0)])
    got = [tuple(r) for r in reports.event_winners(t, "BAFTA Awards").collect()]
    assert got == [("Title m1", "m1", 2), ("Title m2", "m2", 1)]
    with pytest.raises(ValueError):
        reports.event_winners(t, "Other Awards")
