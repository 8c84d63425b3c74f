"""Movie documents and stale responses on small hand-worked tables."""

from __future__ import annotations

from marquee.plans.pages import movie_pages
from marquee.plans.quality import stale_responses
from marquee.sources.raw import RawTables
from tests import rawdata as r
from tests.test_functions_and_reports import Tables, _movie

DAY = 24 * 60


def test_movie_pages(spark):
    t = Tables(spark, movie_data=[_movie("m1"), _movie("m2")], movie_description=[("m1", "a tale")],
               movie_cast=[("p3", "m1", "Hero"), ("p2", "m1", "director"), ("p1", "m1", None), ("p4", "m1", "Director")],
               director_data=[("p2", "Dee"), ("p3", "Both D")], actor_data=[("p3", "Both A", 40), ("p1", "Act", 30)],
               awards=[(0, "Ev", "Best", "Winner"), (1, None, "Worthy", None)],
               movies_awards=[("m1", 1), ("m1", 0), ("gone", 0)])
    pages = {p.movie_id: p for p in movie_pages(t).collect()}
    assert set(pages) == {"m1", "m2"}
    assert [tuple(p) for p in pages["m1"].directors] == [("p2", "Dee", "director"), ("p4", None, "Director")]
    assert [tuple(p) for p in pages["m1"].cast_members] == [("p1", "Act", None), ("p3", "Both D", "Hero")]
    assert [tuple(a) for a in pages["m1"].awards] == [(0, "Ev", "Best", "Winner"), (1, None, "Worthy", None)]
    assert pages["m1"].description == "a tale"
    bare = pages["m2"]
    assert (bare.description, bare.directors, bare.cast_members, bare.awards) == (None, [], [], [])


def test_stale_responses(spark, tmp_path):
    won = [("Ev", "Best", "Winner")]
    folder = r.write_raw(
        spark, str(tmp_path),
        movie_details=[r.movie("old"), r.movie("renewed"), r.movie("renewed", minute=5 * DAY, null_results=True),
                       r.movie("edge", minute=DAY), r.movie("newest", minute=22 * DAY)],
        credit_lists=[r.credits("c", [("Self", "p")])], person_details=[r.person("p", minute=21 * DAY)],
        award_pages=[r.award_page("a", won, next_page=2, minute=20 * DAY), r.award_page("a", [], page=2, minute=10),
                     r.award_page("b", won, minute=20 * DAY), r.award_page("lost", won, page=3)])
    found = {(s.kind, s.id): s.fetched_at for s in stale_responses(RawTables(spark, folder)).collect()}
    assert set(found) == {("movie", "old"), ("credits", "c"), ("awards", "a")}
    assert {s.id for s in stale_responses(RawTables(spark, folder), as_of=r.at(21 * DAY + 1)).collect()} == {"old", "c"}
