"""Award links by the run that added them, and decoding of JSON texts, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

from marquee.plans.history import award_link_history
from marquee.sources.responses import decode_responses
from marquee.sources.store import CatalogStore
from tests.rawdata import at, award_page, listing, write_raw

DAY = 24 * 60


def test_links_keep_the_run_that_added_them(spark, scratch_dir):
    """A nomination becomes a win on day 8, and the nomination comes back on day 15."""
    song, win = ("Fest", "Best Song", "Nominee"), ("Fest", "Best Song", "Winner")
    folder = write_raw(spark, os.path.join(scratch_dir, "raw"), listing_pages=[listing(2016, ["tt1"])], award_pages=[
        award_page("tt1", [song], fetch_id=1), award_page("tt1", [win], fetch_id=2, minute=8 * DAY),
        award_page("tt1", [song], fetch_id=3, minute=15 * DAY)])
    store = CatalogStore(spark, os.path.join(scratch_dir, "catalog"))
    found = award_link_history(spark, folder, store).orderBy("award_id").collect()
    first = dt.datetime.combine(at(0).date(), dt.time())
    assert [(r.run_at, r.movie_id, r.award_id, r.outcome) for r in found] == [
        (first + dt.timedelta(days=7), "tt1", 0, "Nominee"), (first + dt.timedelta(days=14), "tt1", 1, "Winner")]


def test_texts_decode_and_broken_ones_are_set_aside(spark, scratch_dir):
    """Made-up bodies; some are cut off on purpose."""
    bodies = [("movie_details", '{"extra": 1, "results": {"rating": 7.1, "title": " \u00c9 ", "gen": [{"genre": null}, null]}}'),
              ("movie_details", '{"results": {"title": "A'), ("credit_lists", '{"results": []}'), ("person_details", None),
              ("award_pages", '{"next": null, "count": 2, "results": [{"award": "Best Song"}]}')]
    rows = [(table, str(n), at(0), at(1), body) for n, (table, body) in enumerate(bodies)]
    texts = spark.createDataFrame(
        rows, "table_name string, response_key string, fetched_at timestamp, landed_at timestamp, body string")
    found = {r.response_key: r for r in decode_responses(texts, f"{scratch_dir}/unreadable").collect()}
    assert (found["0"].movie.title, found["0"].movie.rating, found["0"].movie.year) == (" \u00c9 ", 7.1, None)
    assert [g and g.genre for g in found["0"].movie.gen] == [None, None] and found["0"].movie.gen[1] is None
    assert [found[str(n)].unreadable for n in range(5)] == [False, True, False, True, False]
    assert found["2"].credits is None and found["1"].movie is None
    assert (found["4"].award_count, found["4"].next, found["4"].awards[0].award) == (2, None, "Best Song")
    assert sorted(r.response_key for r in spark.read.parquet(f"{scratch_dir}/unreadable").collect()) == ["1", "3"]
