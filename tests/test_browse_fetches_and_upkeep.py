"""Browse pages, the fetcher's work list, lost values and compaction, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from marquee.plans import browse, fetching, reports, upkeep
from marquee.sources.raw import RawTables
from marquee.sources.responses import lost_values
from marquee.sources.store import CATALOG_TABLES, TABLE_SCHEMAS, CatalogStore
from tests.rawdata import at, award_page, credits, listing, movie, person, write_raw


class Tables:
    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def table(self, name):
        return self.spark.createDataFrame(self.rows.get(name, []), TABLE_SCHEMAS[name])


def test_pages_neither_overlap_nor_leave_gaps(spark, scratch_dir):
    titles = ["Zoo", "élan", "Elan", "Alpha", "zoo", "Beta", "Alpha"]
    genres = ["Drama", "drama", None, "War", "DRAMA", None, "Drama"]
    t = Tables(spark, movie_data=[(f"tt{i}", title, genre, 2015, 100, None) for i, (title, genre) in enumerate(zip(titles, genres))])
    pages = browse.write_pages(browse.browse_pages(t, page_size=3), os.path.join(scratch_dir, "pages"))
    read = [[r.movie_id for r in browse.read_page(pages, page).collect()] for page in (1, 2, 3, 4)]
    assert read == [["tt3", "tt6", "tt5"], ["tt2", "tt1", "tt0"], ["tt4"], []]
    drama = [[(r.movie_id, r.genre, r.pos, r.pages) for r in browse.read_page(pages, page, "Dráma").collect()] for page in (1, 2)]
    assert drama == [[("tt6", "DRAMA", 0, 2), ("tt1", "DRAMA", 1, 2), ("tt0", "DRAMA", 2, 2)], [("tt4", "DRAMA", 0, 2)]]
    none = pages.where("list = 'genre' and genre is null").orderBy("pos").collect()
    assert [r.movie_id for r in none] == ["tt5", "tt2"]
    assert browse.browse_pages(Tables(spark)).count() == 0


def test_a_report_returns_its_next_page(spark):
    movies = [(f"tt{i}", f"Title {9 - i}", "Drama", 2018, 100, 8) for i in range(5)]
    movies = [(*m[:5], __import__("decimal").Decimal(m[5])) for m in movies]
    t = Tables(spark, movie_data=movies, awards=[(i, "Fest", f"Award {i}", "Winner") for i in range(3)],
               movies_awards=[(m[0], i) for m in movies for i in range(3)])
    pages = [[r.movie_id for r in reports.award_winners_in_genre(t, "Drama", k=2, page=page).collect()] for page in (1, 2, 3, 4)]
    assert pages == [["tt4", "tt3"], ["tt2", "tt1"], ["tt0"], []]


def test_every_kind_of_request_is_planned(spark, scratch_dir):
    day = 24 * 60
    raw = RawTables(spark, write_raw(
        spark, scratch_dir,
        listing_pages=[listing(year, ["tt1", "tt2"] if year == 2015 else []) for year in range(2010, 2021)],
        movie_details=[movie("tt1"), movie("tt1", minute=30 * day)],
        credit_lists=[credits("tt1", [("Hero", "nm1"), ("Friend", "nm2")])],
        award_pages=[award_page("tt1", [("Fest", "Best Song", "Winner")], next_page=2)],
        person_details=[person("nm1", minute=9 * day)]))
    found = sorted(map(tuple, fetching.plan_fetches(raw, "http://service.test").collect()))
    base = "http://service.test"
    assert found == sorted([
        ("listing", "2021", "missing", f"{base}/movie/byYear/2021/?page_size=50&page=1"),
        ("movie", "tt2", "missing", f"{base}/movie/id/tt2/"), ("credits", "tt2", "missing", f"{base}/movie/id/tt2/cast/"),
        ("awards", "tt2", "missing", f"{base}/movie/id/tt2/awards/"), ("person", "nm2", "missing", f"{base}/actor/id/nm2/"),
        ("awards", "tt1", "missing", "https://api.example.test/movie/id/tt1/awards/?page=2"),
        ("awards", "tt1", "stale", f"{base}/movie/id/tt1/awards/"), ("credits", "tt1", "stale", f"{base}/movie/id/tt1/cast/")])


def test_values_lost_in_decoding(spark):
    def body(**results):
        return json.dumps({"results": results})
    time = dt.datetime(2026, 3, 1)
    rows = [("movie_details", "tt1", body(year="n/a", rating="7.5", gen=[], movie_length=True)),
            ("movie_details", "tt2", body(year=None, gen="Drama", rating=[1])), ("movie_details", "tt3", '{"results": {"ye'),
            ("movie_details", "tt4", body()), ("movie_details", "tt1", body(year="n/a", gen=None)),
            ("person_details", "nm1", body(birth_date="12.05.1980")), ("person_details", "nm2", body(birth_date="-")),
            ("person_details", "nm3", body(birth_date="1980")), ("credit_lists", "tt1", body(year="n/a")), ("movie_details", "tt5", None)]
    responses = spark.createDataFrame([(t, k, time, time, b) for t, k, b in rows],
                                      "table_name string, response_key string, fetched_at timestamp, landed_at timestamp, body string")
    assert {(r.kind, r.id, r.field, r.sent) for r in lost_values(responses).collect()} >= {
        ("movie", "tt1", "year", "n/a"), ("movie", "tt2", "gen", "Drama"), ("movie", "tt2", "rating", "[1]"),
        ("person", "nm1", "birth_date", "12.05.1980")}
    assert {r.id for r in lost_values(responses).collect()} == {"tt1", "tt2", "nm1"}


def test_compaction_keeps_rows_and_drops_removed_ones(spark, scratch_dir):
    store = CatalogStore(spark, os.path.join(scratch_dir, "catalog"))
    schema = TABLE_SCHEMAS["actor_data"]
    for batch in range(3):
        rows = [(f"nm{batch}{i}", None if i else "Ann", i * 10 + batch) for i in range(6)]
        store.merge("actor_data", spark.createDataFrame(rows, schema), None, f"load-{batch}")
    store.merge("actor_data", spark.createDataFrame([("nm10", "Bea", 99)], schema),
                spark.createDataFrame([("nm10",), ("nm25",)], "actor_id string"), "change")
    assert CatalogStore(spark, store.root).table("actor_data").count() == 0
    store.publish("loaded", "all", at(0))
    reader = CatalogStore(spark, store.root)
    before = sorted(map(str, reader.table("actor_data").collect()))
    assert len(before) == 17 and "full_name='Bea', age=99" in "".join(before)
    found = {r.table_name: r for r in upkeep.compact_catalog(store, "compact").collect()}
    assert found["actor_data"].rows == 17 and found["actor_data"].files_after == 1 < found["actor_data"].files_before
    assert set(found) == set(CATALOG_TABLES)
    assert sorted(map(str, CatalogStore(spark, store.root).table("actor_data").collect())) == before
    # Readers that began earlier still see the old version.
    assert sorted(map(str, reader.table("actor_data").collect())) == before
    again = {r.table_name: tuple(r)[1:] for r in upkeep.compact_catalog(store, "again").collect()}
    assert again["actor_data"] == (17, 1, 1)
