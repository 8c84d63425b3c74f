"""What a load takes from credit lists and award pages (made up for the tests)."""

from __future__ import annotations

from marquee.plans import catalog
from marquee.sources.raw import RawTables
from tests.rawdata import award_page, credits, write_raw


def test_load_takes_only_the_credits_it_reads(spark, scratch_dir):
    roles = [("Actor", f"nm{i:02}") for i in range(30)]
    lists = [credits("tt1", roles[:2]), credits("tt1", roles, minute=5), credits("tt2", [], null_results=True)]
    inputs = catalog.LoadInputs.from_raw(RawTables(spark, write_raw(spark, scratch_dir, credit_lists=lists)))
    held = {r.movie_id: r.results for r in inputs.credits.collect()}
    inputs.release()
    assert [(c.role, c.actor.imdb_id) for c in held["tt1"].roles] == roles[:8]
    assert held["tt2"] is None


def test_links_are_followed_only_from_lists_of_several_pages(spark, scratch_dir, monkeypatch):
    entry = [("Fest", "Award", "Winner")]
    pages = [award_page("tt1", entry), award_page("tt2", entry, next_page=2), award_page("tt2", entry, page=2),
             award_page("tt3", entry, next_page=2)]
    follow, starts = catalog.follow_links, []

    def noted(nodes, first, **options):
        starts.append(first.count())
        return follow(nodes, first, **options)

    monkeypatch.setattr(catalog, "follow_links", noted)
    raw = RawTables(spark, write_raw(spark, scratch_dir, award_pages=pages))
    reached = sorted((r.movie_id, r.page_no) for r in catalog.reached_award_pages(raw.award_pages).collect())
    assert reached == [("tt1", 1), ("tt2", 1), ("tt2", 2), ("tt3", 1)]
    assert starts == [2]
