"""Views of refetched responses, with expected rows worked out by hand. All responses are made up."""

from __future__ import annotations

from marquee.plans import quality
from marquee.sources.raw import RawTables
from tests.rawdata import at, movie, write_raw


def test_histories_of_refetched_movies(spark, scratch_dir):
    """tt1 is fetched three times, the last fetch landed twice; tt2 once."""
    raw = RawTables(spark, write_raw(spark, scratch_dir, movie_details=[
        movie("tt1", rating=7.0), movie("tt1", rating=7.0, minute=5), movie("tt1", rating=8.0, minute=9),
        movie("tt1", rating=8.0, minute=9), movie("tt2", genres=("drama", "War"), rating=None)]))
    history = [tuple(r)[:5] for r in quality.movie_detail_history(raw).orderBy("movie_id", "version").collect()]
    assert history == [("tt1", 1, at(0), at(9), 7.0), ("tt1", 2, at(9), None, 8.0), ("tt2", 1, at(0), None, None)]
    assert [tuple(r) for r in quality.rating_revisions(raw).collect()] == [("tt1", 7.0, 8.0, 1, 1.0)]
    repeats = {r.table_name: tuple(r)[1:] for r in quality.duplicate_fetches(raw).collect()}
    assert repeats["movie_details"] == (5, 2, 1, 1) and repeats["person_details"] == (0, 0, 0, 0)
    assert {tuple(r) for r in quality.genre_spellings(raw).collect()} == {
        ("drama", "Drama", 1, 1), ("drama", "drama", 1, 1), ("war", "War", 1, 0)}
    current = {r.movie_id: (r.fetched_at, r.rating, r.genres) for r in quality.current_movie_details(raw).collect()}
    assert current == {"tt1": (at(9), 8.0, ["Drama"]), "tt2": (at(0), None, ["drama", "War"])}
