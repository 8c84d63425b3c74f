"""Award page chains with gaps, cycles and stray pages (pages made up for the tests)."""

from __future__ import annotations

import pytest

from marquee.operators.chains import follow_links
from marquee.plans.catalog import reached_award_pages
from marquee.plans import quality
from marquee.sources.raw import RawTables
from tests.rawdata import award_page, write_raw


def _entries(n, tag):
    return [(f"Fest {tag}", f"Award {tag}{i}", "Winner" if i % 2 else "Nominee") for i in range(n)]


def test_gaps_cycles_and_frontier(spark, scratch_dir):
    pages = [
        # ttA: 1 -> 2 -> 3, page 3 never landed; count says 9.
        award_page("ttA", _entries(3, "a"), next_page=2, count=9, fetch_id=1),
        award_page("ttA", _entries(3, "b"), page=2, next_page=3, count=9, fetch_id=2),
        # ttB: 1 -> 2 -> 1, a cycle; a stray page 7 links nowhere.
        award_page("ttB", _entries(2, "c"), next_page=2, count=4, fetch_id=3),
        award_page("ttB", _entries(2, "d"), page=2, next_page=1, count=4, fetch_id=4),
        award_page("ttB", _entries(5, "e"), page=7, count=4, fetch_id=5),
        # ttC: complete single page, refetched later with one more entry.
        award_page("ttC", _entries(1, "f"), count=1, fetch_id=6, minute=0),
        award_page("ttC", _entries(2, "g"), count=2, fetch_id=7, minute=10),
    ]
    # Page 2 of ttB links back to its first page, whose url has no page parameter.
    pages[3]["next"] = pages[2]["url"]
    raw = RawTables(spark, write_raw(spark, scratch_dir, award_pages=pages))

    followed = sorted((r.movie_id, r.page_no, r.pos, r.award)
                      for r in quality.follow_award_pages_report(raw).collect())
    assert [f for f in followed if f[0] == "ttA"] == [("ttA", 1, i, f"Award a{i}") for i in range(3)] + \
        [("ttA", 2, i, f"Award b{i}") for i in range(3)]
    assert [f[1] for f in followed if f[0] == "ttB"] == [1, 1, 2, 2]
    assert [f[3] for f in followed if f[0] == "ttC"] == ["Award g0", "Award g1"]

    gaps = {r.movie_id: (r.expected, r.reached, r.pages_reached, r.unreachable_pages)
            for r in quality.award_chain_gaps(raw).collect()}
    assert gaps == {"ttA": (9, 6, 2, 0)}

    frontier = [(r.movie_id, r.missing_url, r.pages_reached) for r in quality.award_page_crawl_frontier(raw).collect()]
    assert frontier == [("ttA", "https://api.example.test/movie/id/ttA/awards/?page=3", 2)]


def test_long_chains_take_few_rounds(spark):
    """A chain of 1,000 pages, a cycle of 100 that a tail of 50 leads into, and two chains that join."""
    links = [(f"a{i}", f"a{i + 1}") for i in range(1, 1_000)] + [("a1000", None)]
    links += [(f"b{i}", f"b{i + 1}") for i in range(1, 150)] + [("b150", "b51")]
    links += [("c1", "d2"), ("d1", "d2"), ("d2", "gone")]
    nodes = spark.createDataFrame(links, "url string, next string")
    starts = spark.createDataFrame([(s, s) for s in ("a1", "b1", "c1", "d1")], "chain string, url string")
    found = {(r.chain, r.url): r.step for r in follow_links(nodes, starts, most_rounds=12).collect()}
    expected = {("a1", f"a{i}"): i for i in range(1, 1_001)} | {("b1", f"b{i}"): i for i in range(1, 151)}
    assert found == expected | {("c1", "c1"): 1, ("c1", "d2"): 2, ("d1", "d1"): 1, ("d1", "d2"): 2}
    with pytest.raises(RuntimeError):
        follow_links(nodes, starts, most_rounds=10)


def test_chains_are_followed_without_award_entries(spark, scratch_dir):
    raw = RawTables(spark, write_raw(spark, scratch_dir, award_pages=[
        award_page("ttA", _entries(3, "a"), next_page=2, count=4, fetch_id=1),
        award_page("ttA", _entries(1, "b"), page=2, count=4, fetch_id=2)]))
    pages = reached_award_pages(raw.award_pages.drop("results"))
    assert sorted((r.movie_id, r.page_no, r.expected) for r in pages.collect()) == [("ttA", 1, 4), ("ttA", 2, 4)]
