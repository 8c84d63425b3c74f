"""Which movie-award links each periodic load added."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import load_catalog
from marquee.sources.raw import RawTables
from marquee.sources.store import CatalogStore

AWARD_STEPS = ("awards", "movies_awards")


def load_dates(raw: RawTables, days: int) -> list[dt.date]:
    """UTC dates at whose start a load runs: every ``days`` days after the
    first landing, until a load has read every response."""
    landed = raw.listing_pages.select("landed_at").unionAll(raw.award_pages.select("landed_at"))
    first, last = landed.select(F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
                                .alias("day")).agg(F.min("day"), F.max("day")).first()
    if first is None:
        return []
    return [first + dt.timedelta(days=days * n) for n in range(1, (last - first).days // days + 2)]


def award_link_history(spark: SparkSession, raw_root: str, store: CatalogStore, days: int = 7) -> DataFrame:
    """Load awards and their links every ``days`` days; list what each run added.

    Returns run_at, movie_id, award_id, event_name, award and outcome, one row
    per link. A run reads what had landed by then and adds to ``store``; links
    and awards stored earlier stay, so a link keeps the run that found it first.
    A history that was cut off and starts again skips the runs it has finished.
    """
    added = [store.table("movies_awards", "none").select(F.lit(None).cast("timestamp").alias("run_at"), "*")]
    for day in load_dates(RawTables(spark, raw_root), days):
        micros = (day - dt.date(1970, 1, 1)).days * 86_400_000_000
        run_at, run_id = F.timestamp_micros(F.lit(micros)), f"awards-{day}"
        load_catalog(spark, RawTables(spark, raw_root, run_at), store, per_year=None, run_id=run_id, steps=AWARD_STEPS)
        added.append(store.table("movies_awards", run_id).select(run_at.alias("run_at"), "*"))
    return reduce(DataFrame.unionAll, added).join(store.table("awards"), "award_id").select(
        "run_at", "movie_id", "award_id", "event_name", "award", "outcome")
