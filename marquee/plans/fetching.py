"""What the fetcher should request next."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.quality import award_page_crawl_frontier, plan_missing_requests, stale_responses
from marquee.sources.raw import FIRST_YEAR, LAST_YEAR, RawTables

# Where the service answers each kind of request.
PATHS = {
    "listing": "/movie/byYear/{}/?page_size=50&page=1",
    "movie": "/movie/id/{}/",
    "credits": "/movie/id/{}/cast/",
    "awards": "/movie/id/{}/awards/",
    "person": "/actor/id/{}/",
}


def plan_fetches(raw: RawTables, base: str, max_age_days: int = 21, as_of: datetime | None = None) -> DataFrame:
    """Every request that is due: kind, id, reason and url.

    Reason 'missing' covers years without a listing, listed movies and
    discovered people without a response, and award lists that break off (with
    the URL of the page that lacks). Reason 'stale' covers responses older than
    ``max_age_days`` at ``as_of``, by default the newest fetch. An award list
    can be both.
    """
    spark = raw.spark
    years = spark.range(FIRST_YEAR, LAST_YEAR + 1).select(F.col("id").cast("int").alias("year"))
    unlisted = years.join(raw.listing_pages.select("year"), "year", "left_anti").select(
        F.lit("listing").alias("kind"), F.col("year").cast("string").alias("id"))
    none = F.lit(None).cast("string").alias("url")
    missing = unlisted.unionByName(plan_missing_requests(raw)).select("kind", "id", F.lit("missing").alias("reason"), none)
    cut_off = award_page_crawl_frontier(raw).select(
        F.lit("awards").alias("kind"), F.col("movie_id").alias("id"), F.lit("missing").alias("reason"), F.col("missing_url").alias("url"))
    stale = stale_responses(raw, max_age_days, as_of).select("kind", "id", F.lit("stale").alias("reason"), none)
    url = reduce(lambda rest, kind: F.when(F.col("kind") == kind, F.concat(
        F.lit(base + PATHS[kind].split("{}")[0]), "id", F.lit(PATHS[kind].split("{}")[1]))).otherwise(rest), PATHS, F.lit(None))
    return reduce(DataFrame.unionByName, [missing, cut_off, stale]).withColumn("url", F.coalesce("url", url))
