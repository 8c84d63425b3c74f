"""Where loaded catalogues live, and loading one on first use.

Reports, search, graph and model jobs read the stored catalogue of a raw
folder. ``catalog_for`` keeps one catalogue per raw folder and listing cap
under the shared work folder (``spark.checkpoint.dir``); the first call
runs the load, and later calls refresh it when responses have landed since.
A call after an interrupted load finishes that load. The key includes a
fingerprint of the load code, so a changed load starts afresh.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from datetime import datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import LOAD_STEPS
from marquee.plans.refresh import refresh_catalog
from marquee.session import work_dir
from marquee.sources.raw import RAW_TABLES, RawTables
from marquee.sources.store import CatalogStore


# One load at a time per catalogue folder within this process.
_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


def _load_code_version() -> str:
    """Fingerprint of the code that decides what the load stores.

    A catalogue built by other load code is never reused.
    """
    digest = hashlib.sha1()
    package = Path(__file__).resolve().parents[1]
    for part in ("plans/catalog.py", "sources/raw.py", "sources/store.py",
                 "functions/text.py", "functions/values.py", "operators/chains.py", "operators/ids.py"):
        digest.update((package / part).read_bytes())
    return digest.hexdigest()[:12]


LOAD_CODE_VERSION = _load_code_version()


def catalog_root(spark: SparkSession, raw_root: str, per_year: int | None = None, purpose: str = "catalog") -> str:
    key = hashlib.sha1(f"{raw_root.rstrip('/')}|{per_year}|{purpose}|{LOAD_CODE_VERSION}".encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/marquee/{purpose}-{key}"


def catalog_for(spark: SparkSession, raw_root: str, per_year: int | None = None,
                purpose: str = "catalog") -> CatalogStore:
    """The catalogue of ``raw_root`` (no listing cap by default), up to date.

    The first call loads it. Later calls take in what has landed since, so
    that readers see changed ratings and names. ``purpose`` keeps catalogues
    that a job modifies apart from the shared one.
    """
    root = catalog_root(spark, raw_root, per_year, purpose)
    with _lock_for(root):
        store, raw = CatalogStore(spark, root), RawTables(spark, raw_root)
        if not store.finished(LOAD_STEPS) or landed_after(raw, store.covered()):
            refresh_catalog(spark, raw, store, f"refresh-{uuid.uuid4().hex[:12]}", per_year=per_year)
    return CatalogStore(spark, root)


def landed_after(raw: RawTables, covered: datetime | None) -> bool:
    """Whether responses have landed after ``covered``.

    Parquet statistics rule out files that hold earlier landings only.
    """
    parts = [raw.table(t).select("landed_at") for t in RAW_TABLES]
    landed = reduce(DataFrame.unionAll, parts)
    return not (landed if covered is None else landed.where(F.col("landed_at") > F.lit(covered))).isEmpty()
