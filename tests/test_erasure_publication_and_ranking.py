"""Erasing people, publishing changed pages and ranking search results, on made-up rows."""

from __future__ import annotations

import os

import duckdb

from marquee.plans import catalog, erasure, pages
from marquee.plans.workspace import catalog_for
from marquee.sources.raw import RAW_TABLES, RawTables
from marquee.sources.store import CATALOG_TABLES, TABLE_SCHEMAS, CatalogStore
from tests.rawdata import award_page, credits, listing, movie, person, write_raw


def test_erased_people_stay_away(spark, scratch_dir):
    """nm1 goes everywhere, with the quarantined response; the namesake nm2 and the credit's place stay."""
    folder = write_raw(
        spark, os.path.join(scratch_dir, "raw"), listing_pages=[listing(2018, ["tt1", "tt2"])],
        movie_details=[movie("tt1"), movie("tt2")],
        credit_lists=[credits("tt1", [("Hero", "nm1"), ("Friend", "nm2"), ("Crowd", None)]),
                      credits("tt1", [("Hero", "nm1"), ("Friend", "nm2"), ("Hero again", "nm1")], minute=5),
                      credits("tt2", [("Director", "nm3")]), credits("tt3", [], null_results=True)],
        award_pages=[award_page("tt1", [("Fest", "Best Song", "Winner")])],
        person_details=[person("nm1", name=None), person("nm2"), person("nm3"), person("nm1", name=None, minute=5)])
    store = CatalogStore(spark, os.path.join(scratch_dir, "catalog"))
    catalog.load_catalog(spark, RawTables(spark, folder), store, per_year=None, run_id="load")
    assert "nm1" in {r.id for r in catalog.quarantine(store).collect()}
    cleaned = os.path.join(scratch_dir, "cleaned")
    found = {r.table_name: (r.erased, r.rows) for r in
             erasure.erase_people(RawTables(spark, folder), store, ["nm1", "nm1", "nm999"], cleaned, "erase").collect()}
    assert found == {"credit_lists": (3, 4), "person_details": (2, 2), "person_data": (1, 2), "actor_data": (0, 1),
                     "director_data": (0, 1), "movie_cast": (1, 2)}
    assert "nm1" not in {r.id for r in catalog.quarantine(store).collect()}
    for table in set(RAW_TABLES) - {"credit_lists", "person_details"}:
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{cleaned}/{table}.parquet")
    fresh = CatalogStore(spark, os.path.join(scratch_dir, "fresh"))
    catalog.load_catalog(spark, RawTables(spark, cleaned), fresh, per_year=None, run_id="load")
    for table in CATALOG_TABLES:
        assert sorted(map(str, store.table(table).collect())) == sorted(map(str, fresh.table(table).collect())), table
    again = erasure.erase_people(RawTables(spark, cleaned), store, ["nm1"], os.path.join(scratch_dir, "again"), "again")
    assert {r.erased for r in again.collect()} == {0}


class Tables:
    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def table(self, name):
        return self.spark.createDataFrame(self.rows.get(name, []), TABLE_SCHEMAS[name])


def test_only_changed_pages_are_published(spark, scratch_dir):
    """A person's new name changes all their pages; new award IDs and an equal page change nothing."""
    def documents(name, awards, *movies):
        return pages.movie_pages(Tables(
            spark, movie_data=[(m, "Title", None, 2018, None, None) for m in movies], actor_data=[("nm1", name, 40)],
            movie_cast=[("nm1", "tt1", "Hero"), ("nm1", "tt2", "Director")], movie_description=[("tt1", None)],
            awards=awards, movies_awards=[("tt3", a[0]) for a in awards]))
    awards = [("Fest", "Best Song", "Winner"), ("Fest", None, "Winner")]
    before = documents("Ann", [(i, *a) for i, a in enumerate(awards)], "tt1", "tt2", "tt3", "tt4")
    after = documents("Anna", [(9 - i, *a) for i, a in enumerate(awards)], "tt1", "tt2", "tt3", "tt5")
    changes = pages.publish_changes(before, after, os.path.join(scratch_dir, "published"))
    assert {r.movie_id: (r.change, r.changed_fields) for r in changes.collect()} == {
        "tt1": ("changed", ["cast_members"]), "tt2": ("changed", ["directors"]), "tt4": ("removed", []), "tt5": ("new", [])}
    written = spark.read.parquet(os.path.join(scratch_dir, "published", "documents"))
    assert {r.movie_id for r in written.collect()} == {"tt1", "tt2", "tt5"}
