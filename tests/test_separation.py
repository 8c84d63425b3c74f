"""Distances in the co-credit graph. The cast is made up."""

from __future__ import annotations

from marquee.plans.graph import separation_degrees
from tests.test_browse_fetches_and_upkeep import Tables


def test_search_passes_each_person_and_movie_once(spark, monkeypatch):
    kind, sizes = type(spark.range(1)), []
    checkpoint = kind.checkpoint

    def noted(df, *args, **options):
        out = checkpoint(df, *args, **options)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(kind, "checkpoint", noted)
    # A row of people, each in one movie with the next; the last two share two.
    cast = [(f"nm{i + j}", f"tt{i}", None) for i in range(8) for j in (0, 1)]
    cast += [("nm7", "more", None), ("nm8", "more", None), ("nm0", "alone", None)]
    found = {r.person_id: (r.distance, r.movies_via) for r in separation_degrees(Tables(spark, movie_cast=cast), "nm0").collect()}
    assert found == {f"nm{i}": (i, min(i, 1) + (i == 8)) for i in range(9)}
    people, movies = 9, 10
    assert sum(sizes) == people + movies


def test_search_stops_at_the_greatest_distance(spark):
    cast = [(f"nm{i + j}", f"tt{i}", None) for i in range(4) for j in (0, 1)]
    found = separation_degrees(Tables(spark, movie_cast=cast), "nm0", max_distance=2)
    assert {r.person_id: r.distance for r in found.collect()} == {"nm0": 0, "nm1": 1, "nm2": 2}
