"""Upkeep of stored catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.sources.store import CATALOG_TABLES, CatalogStore


def compact_catalog(store: CatalogStore, run_id: str) -> DataFrame:
    """Write each stored table as one clustered version.

    After many small loads, every batch spans the whole range of the columns
    that reports filter by, and each filter reads all of them. Returns per
    table: table_name, rows, files_before and files_after. Rows don't change.
    """
    before = store.file_counts()
    store.compact((*CATALOG_TABLES, "description_postings"), run_id)
    after = store.file_counts()
    files = store.spark.createDataFrame([(t, before[t], after[t]) for t in CATALOG_TABLES],
                                        "table_name string, files_before bigint, files_after bigint")
    return store.row_counts().join(files, "table_name").select("table_name", "rows", "files_before", "files_after")
