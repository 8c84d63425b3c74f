"""Runnable jobs: each takes a session and the folder of landed raw tables.

These are the entry points a scheduler calls. Jobs over the catalogue
use the stored catalogue of that folder (see ``plans.workspace``), loading
it first if needed; jobs over raw responses read the folder directly.
Report parameters that are not fixed by the job (the keywords searched, the
person distances are measured from) are chosen from the data, so every job
runs on the whole input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import (
    analytics, browse, catalog, erasure, fetching, graph, history, models, pages, quality, refresh, reports, search, similar)
from marquee.plans.workspace import catalog_for, catalog_root
from marquee.streaming import jobs as streams
from marquee.functions import is_single_keyword
from marquee.sources.raw import RawTables, current_credit_responses, listed_movies
from marquee.sources.store import TABLE_SCHEMAS, CatalogStore

# Parameters the reports are run with.
REPORT_GENRE = "Drama"
REPORT_EVENT = "BAFTA Awards"
REPORT_MIN_AGE, REPORT_MAX_AGE = 30, 50
SEARCH_KEYWORD_COUNT = 5
# People who asked to be erased.
ERASED_PEOPLE = ("nm00007001", "nm00007002")
# Where the movie service answers requests.
SERVICE = "https://api.filmdata.example.test"
SEARCH_TERMS_RUN = "search-terms"


def _raw(spark: SparkSession, raw_root: str) -> RawTables:
    return RawTables(spark, raw_root)


# -- load ---------------------------------------------------------------------

def load_catalog(spark: SparkSession, raw_root: str, per_year: int | None = 50) -> DataFrame:
    """Full load with the listing cap (50 movies per year by default): rows per table."""
    return catalog_for(spark, raw_root, per_year=per_year, purpose="capped").row_counts()


def reload_catalog(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the load again over a stored catalogue: rows each table gained."""
    store = catalog_for(spark, raw_root, purpose="reload")
    run_id = f"reload-{uuid.uuid4().hex[:12]}"
    catalog.load_catalog(spark, _raw(spark, raw_root), store, per_year=None, run_id=run_id)
    return catalog.added_rows(store, run_id)


def resume_interrupted_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """A load stopped after its first four steps, then restarted: rows per table."""
    store = CatalogStore(spark, catalog_root(spark, raw_root, None, f"resume-{uuid.uuid4().hex[:12]}"))
    raw = _raw(spark, raw_root)
    catalog.load_catalog(spark, raw, store, per_year=None, run_id="resumed", steps=catalog.LOAD_STEPS[:4])
    return catalog.load_catalog(spark, raw, store, per_year=None, run_id="resumed")


def refresh_catalog(spark: SparkSession, raw_root: str, days: int = 7) -> DataFrame:
    """A catalogue that lacks the last ``days`` days of responses, brought up
    to date: rows inserted, updated, deleted and held per table."""
    raw = _raw(spark, raw_root)
    earlier = RawTables(spark, raw_root, refresh.days_before_last_landing(raw, days))
    store = CatalogStore(spark, catalog_root(spark, raw_root, None, f"refresh-{uuid.uuid4().hex[:12]}"))
    catalog.load_catalog(spark, earlier, store, per_year=None, run_id="earlier")
    return refresh.refresh_catalog(spark, raw, store, run_id="refreshed")


def award_link_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """The movie-award links that each weekly load added."""
    store = CatalogStore(spark, catalog_root(spark, raw_root, None, f"award-history-{uuid.uuid4().hex[:12]}"))
    return history.award_link_history(spark, raw_root, store)


def discover_movie_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    """First 50 listed movie IDs per year: year, pos, movie_id."""
    return catalog.discover_movie_ids(_raw(spark, raw_root), per_year=50)


def discover_actor_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    """People credited as actors in the first eight credits of every listed movie."""
    raw = _raw(spark, raw_root)
    return catalog.discover_actor_ids(current_credit_responses(raw), listed_movies(raw))


def discover_director_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    """Directors found in the first three credits of every listed movie."""
    raw = _raw(spark, raw_root)
    return catalog.discover_director_ids(current_credit_responses(raw), listed_movies(raw))


def _stored(table: str):
    def job(spark: SparkSession, raw_root: str) -> DataFrame:
        return catalog_for(spark, raw_root).table(table)
    job.__name__ = f"load_{table}"
    job.__doc__ = f"The stored {table} table of the uncapped load."
    return job


load_movies = _stored("movie_data")
load_descriptions = _stored("movie_description")
load_awards = _stored("awards")
load_movie_awards = _stored("movies_awards")
load_cast = _stored("movie_cast")
load_persons = _stored("person_data")
load_actors = _stored("actor_data")
load_directors = _stored("director_data")


def build_postings(spark: SparkSession, raw_root: str) -> DataFrame:
    return search.build_postings(catalog_for(spark, raw_root))


def quarantine_rejects(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every item that uncapped loads rejected: target, id, reason."""
    return catalog.quarantine(catalog_for(spark, raw_root))


def plan_missing_requests(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.plan_missing_requests(_raw(spark, raw_root))


def publish_page_changes(spark: SparkSession, raw_root: str, days: int = 7) -> DataFrame:
    """What changed on the movie pages in the last ``days`` days; new and changed documents are written."""
    raw = _raw(spark, raw_root)
    root = catalog_root(spark, raw_root, None, f"publish-{uuid.uuid4().hex[:12]}")
    store = CatalogStore(spark, f"{root}/catalog")
    earlier = RawTables(spark, raw_root, refresh.days_before_last_landing(raw, days))
    catalog.load_catalog(spark, earlier, store, per_year=None, run_id="earlier")
    pages.movie_pages(store).write.parquet(f"{root}/published")
    return pages.publish_changes(spark.read.parquet(f"{root}/published"), pages.movie_pages(catalog_for(spark, raw_root)),
                                 f"{root}/changes")


def erase_people(spark: SparkSession, raw_root: str, person_ids: tuple[str, ...] = ERASED_PEOPLE) -> DataFrame:
    """Erase people from copies of the responses and of the stored tables: entries erased and held per table."""
    root = catalog_root(spark, raw_root, None, f"erase-{uuid.uuid4().hex[:12]}")
    store = CatalogStore(spark, f"{root}/catalog")
    store.adopt(catalog_for(spark, raw_root), TABLE_SCHEMAS, "copy")
    return erasure.erase_people(_raw(spark, raw_root), store, person_ids, f"{root}/responses", "erase")


def plan_fetches(spark: SparkSession, raw_root: str, base: str = SERVICE) -> DataFrame:
    """Write the fetcher's work list, and return it."""
    folder = f"{catalog_root(spark, raw_root, None, 'fetches')}/{uuid.uuid4().hex}"
    fetching.plan_fetches(_raw(spark, raw_root), base).write.parquet(folder)
    return spark.read.parquet(folder)


def stale_responses(spark: SparkSession, raw_root: str) -> DataFrame:
    """Movies, credits, people and award lists due for another fetch."""
    return quality.stale_responses(_raw(spark, raw_root))


def build_movie_pages(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write one document per stored movie for the web application, and return them."""
    folder = f"{catalog_root(spark, raw_root, None, 'movie-pages')}/{uuid.uuid4().hex}"
    pages.movie_pages(catalog_for(spark, raw_root)).write.parquet(folder)
    return spark.read.parquet(folder)


def build_browse_pages(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the lists of movies that visitors page through, and return them."""
    folder = f"{catalog_root(spark, raw_root, None, 'browse-pages')}/{uuid.uuid4().hex}"
    return browse.write_pages(browse.browse_pages(catalog_for(spark, raw_root)), folder)


def follow_award_pages(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.follow_award_pages_report(_raw(spark, raw_root))


# -- reports ------------------------------------------------------------------

def top_genres(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.top_genres(catalog_for(spark, raw_root))


def award_winners_in_genre(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.award_winners_in_genre(catalog_for(spark, raw_root), REPORT_GENRE)


def avg_length_by_genre(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.avg_length_by_genre(catalog_for(spark, raw_root))


def rank_directors(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.rank_directors(catalog_for(spark, raw_root))


def actors_by_age(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.actors_by_age(catalog_for(spark, raw_root), REPORT_MIN_AGE, REPORT_MAX_AGE)


def event_winners(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.event_winners(catalog_for(spark, raw_root), REPORT_EVENT)


def popular_search_keywords(spark: SparkSession, raw_root: str, n: int = SEARCH_KEYWORD_COUNT) -> list[str]:
    """The n valid keywords with most distinct requests (ties by keyword)."""
    st = _raw(spark, raw_root).search_terms.where(is_single_keyword("keyword"))
    top = (st.groupBy("keyword").agg(F.countDistinct("request_id").alias("n"))
           .orderBy(F.desc("n"), "keyword").limit(n))
    return [r.keyword for r in top.collect()]


def search_descriptions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Description search for the most requested keywords."""
    t = catalog_for(spark, raw_root)
    return search.search_descriptions(spark, t, popular_search_keywords(spark, raw_root))


def validate_search_terms(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keyword checks; invalid keywords are added to a quarantine of their own, each once."""
    terms = _raw(spark, raw_root).search_terms
    store = CatalogStore(spark, catalog_root(spark, raw_root, None, SEARCH_TERMS_RUN))
    known = store.table("quarantine").where(F.col("run_id").startswith(SEARCH_TERMS_RUN)).select("target", "id")
    fresh = search.invalid_search_terms(terms).join(known, ["target", "id"], "left_anti")
    if not fresh.isEmpty():
        run_id = f"{SEARCH_TERMS_RUN}-{uuid.uuid4().hex[:12]}"
        store.append("quarantine/search_terms", "quarantine", fresh.withColumn("run_id", F.lit(run_id)), run_id)
    return search.validate_search_terms(terms)


def search_requests(spark: SparkSession, raw_root: str) -> DataFrame:
    return search.search_requests(catalog_for(spark, raw_root), _raw(spark, raw_root).search_terms)


def rank_search_results(spark: SparkSession, raw_root: str) -> DataFrame:
    return search.rank_search_results(catalog_for(spark, raw_root), _raw(spark, raw_root).search_terms)


def keyword_hit_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    return search.keyword_hit_counts(catalog_for(spark, raw_root), _raw(spark, raw_root).search_terms)


def popular_keywords(spark: SparkSession, raw_root: str) -> DataFrame:
    return search.popular_keywords(_raw(spark, raw_root).search_terms)


# -- analytics ----------------------------------------------------------------

def award_counts_per_movie(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.award_counts_per_movie(catalog_for(spark, raw_root))


def event_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.event_summary(catalog_for(spark, raw_root))


def genre_year_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.genre_year_rollup(catalog_for(spark, raw_root))


def top_credited_people(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.top_credited_people(_raw(spark, raw_root))


def dual_role_people(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.dual_role_people(catalog_for(spark, raw_root))


def director_filmography(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.director_filmography(catalog_for(spark, raw_root))


def co_credit_pairs(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.co_credit_pairs(catalog_for(spark, raw_root))


def actor_age_bands(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.actor_age_bands(catalog_for(spark, raw_root))


def approx_distinct_people_by_year(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.approx_distinct_people_by_year(_raw(spark, raw_root))


def approx_rating_quantiles_by_genre(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.approx_rating_quantiles_by_genre(catalog_for(spark, raw_root))


def approx_top_description_words(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.approx_top_description_words(catalog_for(spark, raw_root))


def sampled_catalog_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.sampled_catalog_profile(_raw(spark, raw_root))


# -- data quality -------------------------------------------------------------

def response_decode_check(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.response_decode_check(_raw(spark, raw_root))


def current_movie_details(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.current_movie_details(_raw(spark, raw_root))


def movie_detail_history(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.movie_detail_history(_raw(spark, raw_root))


def rating_revisions(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.rating_revisions(_raw(spark, raw_root))


def duplicate_fetches(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.duplicate_fetches(_raw(spark, raw_root))


def award_chain_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.award_chain_gaps(_raw(spark, raw_root))


def award_page_crawl_frontier(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.award_page_crawl_frontier(_raw(spark, raw_root))


def landing_lag_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.landing_lag_report(_raw(spark, raw_root))


def orphan_links(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.orphan_links(catalog_for(spark, raw_root))


def namesake_groups(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.namesake_groups(_raw(spark, raw_root))


def genre_spellings(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.genre_spellings(_raw(spark, raw_root))


# -- graph --------------------------------------------------------------------

def collaboration_components(spark: SparkSession, raw_root: str) -> DataFrame:
    return graph.collaboration_components(catalog_for(spark, raw_root))


def most_credited_person(spark: SparkSession, raw_root: str) -> str | None:
    """The person with most cast rows (ties by smallest ID)."""
    top = (catalog_for(spark, raw_root).table("movie_cast").groupBy("person_id").count()
           .orderBy(F.desc("count"), "person_id").limit(1).collect())
    return top[0].person_id if top else None


def separation_degrees(spark: SparkSession, raw_root: str) -> DataFrame:
    """Co-credit distances from the most credited person."""
    return graph.separation_degrees(catalog_for(spark, raw_root), most_credited_person(spark, raw_root))


def person_rank(spark: SparkSession, raw_root: str) -> DataFrame:
    return graph.person_rank(catalog_for(spark, raw_root))


# -- models -------------------------------------------------------------------

def predict_genre(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.predict_genre(catalog_for(spark, raw_root))


def predict_rating(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.predict_rating(catalog_for(spark, raw_root))


def predict_award_win(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.predict_award_win(catalog_for(spark, raw_root))


def description_topics(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.description_topics(catalog_for(spark, raw_root))


def near_duplicate_descriptions(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.near_duplicate_descriptions(catalog_for(spark, raw_root))


def similar_movies(spark: SparkSession, raw_root: str) -> DataFrame:
    return similar.similar_movies(catalog_for(spark, raw_root))


# -- streaming ----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, raw_root: str, name: str) -> tuple[str, str]:
    """Sink and checkpoint folders of one streaming job over one raw folder."""
    base = catalog_root(spark, raw_root, None, f"stream-{name}")
    return f"{base}/sink", f"{base}/checkpoint"


def stream_wins_by_event(spark: SparkSession, raw_root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, raw_root, "wins-by-event")
    return streams.run_wins_by_event(spark, raw_root, sink, ckpt)


def stream_keyword_counts_hourly(spark: SparkSession, raw_root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, raw_root, "keyword-hours")
    return streams.run_keyword_counts_hourly(spark, raw_root, sink, ckpt, complete=True)


def stream_late_arrivals(spark: SparkSession, raw_root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, raw_root, "late-arrivals")
    return streams.run_late_arrivals(spark, raw_root, sink, ckpt)


def stream_rating_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, raw_root, "rating-changes")
    return streams.run_rating_changes(spark, raw_root, sink, ckpt)


def stream_person_upserts(spark: SparkSession, raw_root: str) -> DataFrame:
    """actor_data kept current from landing person responses."""
    sink, ckpt = _stream_dirs(spark, raw_root, "person-upserts")
    store = CatalogStore(spark, f"{catalog_root(spark, raw_root, None, 'stream-person-upserts')}/tables")
    streams.run_person_upserts(spark, raw_root, sink, ckpt, store)
    return store.table("actor_data")


def stream_search_answers(spark: SparkSession, raw_root: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, raw_root, "keyword-answers")
    postings = catalog_for(spark, raw_root).table("description_postings")
    return streams.run_search_answers(spark, raw_root, postings, sink, ckpt)


def stream_ingest_responses(spark: SparkSession, raw_root: str) -> DataFrame:
    """Responses landed through streams, then the catalogue brought up to date: rows per table."""
    base = catalog_root(spark, raw_root, None, "stream-ingest")
    return streams.run_ingest(spark, raw_root, f"{base}/landed", f"{base}/checkpoints", f"{base}/catalog")
