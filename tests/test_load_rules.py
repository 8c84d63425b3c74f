"""Load rules on small hand-built responses (all data made up for the tests)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog
from marquee.sources.raw import RawTables, current_credit_responses, listed_movies
from marquee.sources.store import CatalogStore
from tests.rawdata import award_page, credits, listing, movie, person, write_raw


def load(spark, folder, per_year=None, run_id="r1"):
    store = CatalogStore(spark, os.path.join(folder, "catalog"))
    catalog.load_catalog(spark, RawTables(spark, folder), store, per_year=per_year, run_id=run_id)
    return store


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    """One listing year with movies that exercise the movie, credit and award rules."""
    folder = str(tmp_path_factory.mktemp("scenario"))
    ids = ["tt01", "tt02", "tt03", "tt04", "tt05", "tt06", "tt07", "tt08", "tt09"]
    long_title = "x" * 256
    write_raw(
        spark, folder,
        listing_pages=[listing(2018, [ids[0], None, ids[1], ids[1]] + ids[2:]),
                       listing(2018, [ids[0], None, ids[1], ids[1]] + ids[2:], fetch_id=9999, minute=5)],
        movie_details=[
            movie("tt01", rating=6.0), movie("tt02", rating=6.1, genres=("Crime", "Drama")),
            movie("tt03", rating=None), movie("tt04", genres=()), movie("tt05", title="y" * 255),
            movie("tt06", title=long_title), movie("tt07", rating=5.0),
            movie("tt08", rating=8.0, minute=0), movie("tt08", rating=8.2, minute=60),
            movie("tt09", null_results=True),
        ],
        credit_lists=[
            # Director, two Writers, then seven actors: the cap of eight applies first.
            credits("tt02", [("Director", "nm00"), ("Writer", "nm01"), ("Writer", "nm02")]
                    + [(f"Part {i}", f"nm1{i}") for i in range(7)]),
            # A director credited second: the first credited person is taken.
            credits("tt05", [("Hero", "nmA"), ("Director", "nmB"), ("Writer", "nmC")]),
            # Two roles of one person, and a Writer who also directs.
            credits("tt08", [("Writer", "nmW"), ("Director", "nmW"), ("Hero", "nmH"), ("Director", "nmH")]),
            # A low-rated movie still contributes people.
            credits("tt07", [("Villain", "nmV")]),
            credits("tt01", [], minute=0),
            credits("tt03", [], null_results=True),
        ],
        award_pages=[
            award_page("tt07", [("Fest", "Best Picture", "Winner")]),
            award_page("tt08", [("Fest", "Best Actor", "Winner"), ("Fest", "Best Actor", "Winner"),
                                ("Fest", "WORST Actor", "Winner")], next_page=2, count=7, fetch_id=2),
            award_page("tt08", [("Worst Fest", "Best Actor", "Nominee"), ("Fest", None, "Winner")],
                       page=2, next_page=3, count=7, fetch_id=3),
            award_page("tt08", [("Fest", "Best Actor", "Nominee")], page=3, count=7, fetch_id=4),
            # Not linked from any page of its movie.
            award_page("tt08", [("Lost Fest", "Best Song", "Winner")], page=9, count=7, fetch_id=5),
            award_page("tt02", [], count=0, fetch_id=6),
        ],
        person_details=[person(p) for p in
                        ["nm00", "nm01", "nm02"] + [f"nm1{i}" for i in range(7)]
                        + ["nmA", "nmB", "nmC", "nmW", "nmH", "nmV"]],
    )
    return folder, load(spark, folder)


def test_listing_repeats_and_nulls(spark, scenario):
    folder, _ = scenario
    got = rows(catalog.discover_movie_ids(RawTables(spark, folder), per_year=None), "pos", "movie_id")
    assert got == [(0, "tt01"), (1, "tt02"), (2, "tt02")] + [(i, f"tt0{i}") for i in range(3, 10)]


def test_movie_threshold_genre_and_title_rules(scenario):
    _, store = scenario
    movies = dict((r.movie_id, r) for r in store.table("movie_data").collect())
    assert set(movies) == {"tt02", "tt05", "tt08"}
    assert movies["tt02"].genre == "Crime"
    assert float(movies["tt08"].rating) == pytest.approx(8.2)
    rejects = {(r.target, r.id): r.reason for r in catalog.quarantine(store, "r1").collect()}
    assert rejects[("movie_data", "tt03")] == "null_rating"
    assert rejects[("movie_data", "tt04")] == "empty_genre"
    assert rejects[("movie_data", "tt06")] == "title_too_long"
    assert rejects[("movie_data", "tt09")] == "null_results"
    assert ("movie_data", "tt01") not in rejects and ("movie_data", "tt07") not in rejects


def test_people_discovery(spark, scenario):
    folder, store = scenario
    raw = RawTables(spark, folder)
    cur, listed = current_credit_responses(raw), listed_movies(raw)
    actors = {r.person_id for r in catalog.discover_actor_ids(cur, listed).collect()}
    assert actors == {f"nm1{i}" for i in range(5)} | {"nmA", "nmH", "nmV"}
    directors = {r.director_id for r in catalog.discover_director_ids(cur, listed).collect()}
    assert directors == {"nm00", "nmA", "nmW"}
    exact = {r.director_id for r in catalog.discover_director_ids(cur, listed, use_first_credit=False).collect()}
    assert exact == {"nm00", "nmB", "nmW"}


def test_cast_rules(scenario):
    _, store = scenario
    cast = rows(store.table("movie_cast"), "movie_id", "person_id", "role")
    assert [c for c in cast if c[0] == "tt02"] == sorted(
        [("tt02", "nm00", "Director")] + [("tt02", f"nm1{i}", f"Part {i}") for i in range(5)])
    # The person credited as director but not first is not a stored person.
    assert [c for c in cast if c[0] == "tt05"] == [("tt05", "nmA", "Hero")]
    # First remaining credit wins; Writer credits never claim the key.
    assert [c for c in cast if c[0] == "tt08"] == [("tt08", "nmH", "Hero"), ("tt08", "nmW", "Director")]
    # Low-rated movies have no cast rows, but their people are stored.
    assert not [c for c in cast if c[0] == "tt07"]
    assert "nmV" in {r.person_id for r in store.table("person_data").collect()}


def test_awards_paging_blocklist_and_identity(scenario):
    _, store = scenario
    awards = rows(store.table("awards"), "award_id", "event_name", "award", "outcome")
    assert awards == [
        (0, "Fest", "Best Picture", "Winner"),
        (1, "Fest", "Best Actor", "Winner"),
        (2, "Worst Fest", "Best Actor", "Nominee"),
        (3, "Fest", "Best Actor", "Nominee"),
    ]
    links = rows(store.table("movies_awards"), "movie_id", "award_id")
    assert links == [("tt07", 0), ("tt08", 1), ("tt08", 2), ("tt08", 3)]
    rejects = [r for r in catalog.quarantine(store, "r1").collect() if r.target == "awards"]
    assert [(r.id, r.reason) for r in rejects] == [("tt08", "null_award")]


def test_reload_adds_nothing_and_keeps_ids(spark, scenario):
    folder, store = scenario
    before = {t: store.table(t).count() for t in catalog.LOAD_STEPS if t != "quarantine"}
    catalog.load_catalog(spark, RawTables(spark, folder), store, per_year=None, run_id="r2")
    assert {r.table_name: r.added for r in catalog.added_rows(store, "r2").collect()} == {
        t: 0 for t in ("movie_data", "movie_description", "awards", "movies_awards", "movie_cast",
                       "director_data", "actor_data", "person_data")}
    assert {t: store.table(t).count() for t in before} == before


def test_age_rules(spark, scratch_dir):
    folder = write_raw(
        spark, scratch_dir,
        listing_pages=[listing(2015, ["tt1"])],
        credit_lists=[credits("tt1", [(f"Part {i}", f"nm{i}") for i in range(8)])],
        person_details=[person("nm0", birth_date="1980-12-31"), person("nm1", birth_date="1980"),
                        person("nm2", birth_date="-"), person("nm3", birth_date=""),
                        person("nm4", birth_date=None), person("nm5", birth_date="unknown"),
                        person("nm6", birth_date="12.05.1980"), person("nm7", name=None)],
    )
    store = load(spark, folder)
    ages = dict(rows(store.table("actor_data"), "actor_id", "age"))
    assert ages == {"nm0": 42, "nm1": 42, "nm2": None, "nm3": None, "nm4": None, "nm5": None, "nm6": None}
    assert rows(catalog.quarantine(store, "r1"), "target", "id", "reason") == [("actor_data", "nm7", "null_name")]


def test_listing_cap_per_year(spark, scratch_dir):
    folder = write_raw(spark, scratch_dir, listing_pages=[
        listing(2012, [f"tt{i:03d}" for i in range(30)]),
        listing(2012, [f"tt{i:03d}" for i in range(30, 51)], page=2),
        listing(2013, ["tt900", "tt901", "tt902"]),
        listing(2009, ["tt999"]),
    ])
    got = catalog.discover_movie_ids(RawTables(spark, folder), per_year=50)
    counts = dict(rows(got.groupBy("year").count(), "year", "count"))
    assert counts == {2012: 50, 2013: 3}
    assert got.where(F.col("year") == 2012).agg(F.max("pos")).first()[0] == 49


def test_interrupted_load_resumes_to_the_same_tables(spark, scenario, scratch_dir):
    folder, full = scenario
    store = CatalogStore(spark, os.path.join(scratch_dir, "catalog"))
    raw = RawTables(spark, folder)
    catalog.load_catalog(spark, raw, store, per_year=None, run_id="x", steps=catalog.LOAD_STEPS[:5])
    # A write cut off half way leaves files but no commit record.
    stray = spark.createDataFrame([("tt99", "Ghost", "Drama", 2020, 90, 9.9)],
                                  "movie_id string, title string, genre string, year int, length int, rating double")
    stray.write.parquet(os.path.join(store.root, "movie_description", "x-movie_description-partial"))
    catalog.load_catalog(spark, raw, store, per_year=None, run_id="x")
    for table in ("movie_data", "movie_description", "awards", "movies_awards", "movie_cast",
                  "director_data", "actor_data", "person_data"):
        assert rows(store.table(table), *store.table(table).columns) == \
            rows(full.table(table), *full.table(table).columns), table


def test_reload_over_grown_input_keeps_ids_and_rows(spark, scratch_dir):
    first = os.path.join(scratch_dir, "first")
    write_raw(spark, first,
              listing_pages=[listing(2016, ["tt1"])],
              movie_details=[movie("tt1", rating=7.0)],
              award_pages=[award_page("tt1", [("Fest", "Best Picture", "Winner"), ("Fest", "Best Song", "Nominee")])])
    store = CatalogStore(spark, os.path.join(scratch_dir, "catalog"))
    catalog.load_catalog(spark, RawTables(spark, first), store, per_year=None, run_id="one")
    # Later input: tt1 refetched with another rating, a new movie and a new award.
    grown = os.path.join(scratch_dir, "grown")
    write_raw(spark, grown,
              listing_pages=[listing(2016, ["tt2", "tt1"])],
              movie_details=[movie("tt1", rating=7.0), movie("tt1", rating=9.0, minute=30), movie("tt2", rating=8.0)],
              award_pages=[award_page("tt1", [("Fest", "Best Picture", "Winner"), ("Fest", "Best Song", "Nominee")]),
                           award_page("tt2", [("Other Fest", "Best Cast", "Winner"),
                                              ("Fest", "Best Picture", "Winner")], fetch_id=2)])
    catalog.load_catalog(spark, RawTables(spark, grown), store, per_year=None, run_id="two")
    assert rows(store.table("awards"), "award_id", "event_name", "award", "outcome") == [
        (0, "Fest", "Best Picture", "Winner"), (1, "Fest", "Best Song", "Nominee"),
        (2, "Other Fest", "Best Cast", "Winner")]
    assert rows(store.table("movies_awards"), "movie_id", "award_id") == [
        ("tt1", 0), ("tt1", 1), ("tt2", 0), ("tt2", 2)]
    ratings = {r.movie_id: float(r.rating) for r in store.table("movie_data").collect()}
    assert ratings == {"tt1": 7.0, "tt2": 8.0}
    added = {r.table_name: r.added for r in catalog.added_rows(store, "two").collect()}
    assert added["movie_data"] == 1 and added["awards"] == 1 and added["movies_awards"] == 2
