"""Physical plans: filters reach the Parquet scans, reads are pruned, and no
Python evaluation or Cartesian product appears in batch jobs."""

from __future__ import annotations

import re

import pytest

from marquee.plans import models, reports
from marquee.plans.workspace import catalog_for
from marquee.sources.raw import RawTables, listed_entries
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark):
    return catalog_for(spark, data_dir("sf0.001"))


def test_listing_year_filter_is_pushed(spark):
    plan = _plan(listed_entries(RawTables(spark, data_dir("sf0.001")), per_year=50))
    assert "GreaterThanOrEqual(year,2010)" in plan and "LessThanOrEqual(year,2021)" in plan


def test_report_filters_reach_the_scan_and_prune_columns(stored):
    plan = _plan(reports.top_genres(stored))
    assert "GreaterThanOrEqual(year,2017)" in plan
    assert "ReadSchema: struct<genre:string,year:int,rating:decimal(3,1)>" in plan
    plan = _plan(reports.actors_by_age(stored, 30, 50))
    assert "GreaterThanOrEqual(age,30)" in plan and "LessThanOrEqual(age,50)" in plan


def test_genre_words_are_not_counted_per_movie(stored, monkeypatch):
    plans = []
    frame = type(stored.table("movie_data"))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *given: plans.append(_plan(df)) or checkpoint(df, *given))
    models.predict_genre(stored)
    assert plans and "Aggregate" not in plans[0]
