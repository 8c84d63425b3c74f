"""Refreshing a stored catalogue, on hand-built responses."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import catalog
from marquee.plans.refresh import refresh_catalog
from marquee.plans.workspace import catalog_for
from marquee.sources.raw import RAW_SCHEMAS, RawTables
from marquee.sources.store import CATALOG_TABLES, CatalogStore
from tests.rawdata import at, award_page, credits, listing, movie, person, write_raw


@pytest.fixture()
def landed(spark, scratch_dir):
    """After minute 20: tt1 is rated anew, tt2 falls below the limit, tt3 is
    listed, nm1 is renamed, and an older fetch of nm2 lands late."""
    late = person("nm2", name="Old Name", minute=0) | {"landed_at": at(40)}
    return write_raw(
        spark, os.path.join(scratch_dir, "raw"),
        listing_pages=[listing(2016, ["tt1", "tt2"]), listing(2017, ["tt3"], minute=30)],
        movie_details=[movie("tt1", rating=7.0), movie("tt1", rating=9.0, minute=30), movie("tt2"),
                       movie("tt2", rating=5.0, minute=30), movie("tt3", minute=30), movie("tt4", title=None)],
        credit_lists=[credits("tt1", [("Hero", "nm1"), ("Friend", "nm2")]), credits("tt2", [("Hero", "nm1")])],
        award_pages=[award_page("tt2", [("Fest", "Best Song", "Nominee")], fetch_id=1),
                     award_page("tt2", [("Fest", "Best Song", "Winner")], fetch_id=2, minute=30)],
        person_details=[person("nm1"), person("nm1", name="New Name", minute=30), person("nm2", minute=5), late])


def contents(store, table):
    return sorted(map(str, store.table(table).collect()))


def test_refresh_inserts_changes_and_removes_rows(spark, scratch_dir, landed):
    store, raw = CatalogStore(spark, os.path.join(scratch_dir, "catalog")), RawTables(spark, landed)
    catalog.load_catalog(spark, RawTables(spark, landed, F.lit(at(20))), store, per_year=None, run_id="first")
    assert store.table("movie_data").count() == 2
    found = {r.table_name: tuple(r)[1:] for r in refresh_catalog(spark, raw, store, "second").collect()}
    assert found == {
        "movie_data": (1, 1, 1, 2), "movie_description": (1, 0, 1, 2), "movie_cast": (0, 0, 1, 2),
        "awards": (1, 0, 1, 1), "movies_awards": (1, 0, 1, 1), "person_data": (0, 0, 0, 2),
        "actor_data": (0, 1, 0, 2), "director_data": (0, 0, 0, 0)}
    assert [r.award_id for r in store.table("awards").collect()] == [1]
    fresh = CatalogStore(spark, os.path.join(scratch_dir, "fresh"))
    catalog.load_catalog(spark, raw, fresh, per_year=None, run_id="fresh")
    for table in (*CATALOG_TABLES, "description_postings"):
        if table not in ("awards", "movies_awards"):
            assert contents(store, table) == contents(fresh, table), table
    again = refresh_catalog(spark, raw, store, "third").collect()
    assert all(r.inserted == r.updated == r.deleted == 0 for r in again)
    assert {r.table_name: r.rows for r in again} == {t: store.table(t).count() for t in CATALOG_TABLES}


def test_reports_follow_refetched_data(spark, scratch_dir):
    """Readers see a new rating without another load, and only the touched movie is written."""
    folder = write_raw(spark, os.path.join(scratch_dir, "raw"), listing_pages=[listing(2018, ["tt1", "tt2", "tt3"])],
                       movie_details=[movie("tt1", rating=9.0), movie("tt2", rating=8.0, genres=["War"]), movie("tt3", rating=8.0)])
    assert {r.movie_id: float(r.rating) for r in jobs.load_movies(spark, folder).collect()} == {"tt1": 9, "tt2": 8, "tt3": 8}
    refetched = spark.createDataFrame([movie("tt1", rating=5.0, minute=60), movie("tt2", rating=6.5, genres=["War"], minute=60)],
                                      RAW_SCHEMAS["movie_details"])
    refetched.write.mode("append").parquet(f"{folder}/movie_details.parquet")
    assert {r.movie_id: float(r.rating) for r in jobs.load_movies(spark, folder).collect()} == {"tt2": 6.5, "tt3": 8}
    assert [tuple(r) for r in jobs.top_genres(spark, folder).collect()] == [("Drama", 1)]
    store = catalog_for(spark, folder)
    merges = [r for r in store.commits().collect() if r.step == "merge" and r.table == "movie_data"]
    assert [(r.rows, r.removed_rows) for r in merges] == [(1, 2)]
    assert len(store.commits().where("step = 'refresh'").collect()) == 1
