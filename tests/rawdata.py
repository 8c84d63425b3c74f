"""Builders of small raw response tables for tests.

All IDs, titles, names and awards built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from marquee.sources.raw import RAW_SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def listing(year, ids, page=1, fetch_id=None, minute=0):
    url = f"https://api.example.test/movie/byYear/{year}/?page_size=50&page={page}"
    results = [None if i is None else {"imdb_id": i} for i in ids]
    return {"fetch_id": fetch_id or year * 100 + page, "year": year, "page": page, "url": url,
            "fetched_at": at(minute), "landed_at": at(minute + 1), "results": results}


def movie(movie_id, title="A Film", genres=("Drama",), year=2018, length=100, rating=7.5,
          description="a plain story", minute=0, null_results=False):
    results = None if null_results else {
        "title": title, "gen": None if genres is None else [{"genre": g} for g in genres],
        "year": year, "movie_length": length, "rating": rating, "description": description}
    return {"movie_id": movie_id, "fetched_at": at(minute), "landed_at": at(minute + 1), "results": results}


def credits(movie_id, roles, minute=0, null_results=False):
    """roles: list of (role, person_id)."""
    results = None if null_results else {
        "roles": [{"role": r, "actor": None if p is None else {"imdb_id": p}} for r, p in roles]}
    return {"movie_id": movie_id, "fetched_at": at(minute), "landed_at": at(minute + 1), "results": results}


def award_page(movie_id, entries, page=None, next_page=None, count=None, fetch_id=1, minute=0):
    """entries: list of (event_name, award, type)."""
    base = f"https://api.example.test/movie/id/{movie_id}/awards/"
    url = base if page is None else f"{base}?page={page}"
    nxt = None if next_page is None else f"{base}?page={next_page}"
    results = [{"event_name": e, "award": a, "type": t} for e, a, t in entries]
    return {"fetch_id": fetch_id, "movie_id": movie_id, "url": url, "next": nxt,
            "count": len(entries) if count is None else count, "fetched_at": at(minute),
            "results": results, "landed_at": at(minute + 1)}


def person(person_id, name="Some Person", birth_date="1980-01-01", minute=0, null_results=False):
    results = None if null_results else {"name": name, "birth_date": birth_date}
    return {"person_id": person_id, "fetched_at": at(minute), "landed_at": at(minute + 1), "results": results}


def term(term_id, request_id, pos, keyword, minute=0):
    return {"term_id": term_id, "request_id": request_id, "pos": pos, "keyword": keyword,
            "requested_at": at(minute)}


def write_raw(spark, folder: str, **tables) -> str:
    """Write the given raw tables (lists of dict rows) as Parquet; missing ones are empty."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
