"""The eight catalogue tables as stored Parquet.

Each write of a table is one Spark job into a fresh batch folder. Only
after that job has committed does the store append a one-row record to
``_commits`` (table, step, run, folder, rows, version). Readers read exactly
the committed folders of a table's latest version, so a write cut off half
way is never seen, and a load restarted with the same run ID skips the steps
it has already committed. Folders of earlier versions stay where they are, for
readers that still use them.

A merge writes only what it changes: a batch of new rows, and the keys of the
earlier rows that they replace or that are gone. Readers leave these out. Once
many batches have come together, ``compact`` writes a table as one version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "movie_data": "movie_id string, title string, genre string, year int, length int, rating decimal(3,1)",
    "movie_description": "movie_id string, description string",
    "awards": "award_id bigint, event_name string, award string, outcome string",
    "movies_awards": "movie_id string, award_id bigint",
    "movie_cast": "person_id string, movie_id string, role string",
    "director_data": "director_id string, full_name string",
    "actor_data": "actor_id string, full_name string, age int",
    "person_data": "person_id string",
    "description_postings": "token string, movie_id string",
    "quarantine": "target string, id string, reason string, run_id string",
}

PRIMARY_KEYS = {
    "movie_data": ("movie_id",),
    "movie_description": ("movie_id",),
    "awards": ("award_id",),
    "movies_awards": ("movie_id", "award_id"),
    "movie_cast": ("person_id", "movie_id"),
    "director_data": ("director_id",),
    "actor_data": ("actor_id",),
    "person_data": ("person_id",),
    "description_postings": ("token", "movie_id"),
}

# Columns each table is range-clustered on when written, so filters on
# them skip whole files by their min/max statistics.
CLUSTER_COLUMNS = {
    "movie_data": ("rating",),
    "awards": ("event_name", "outcome"),
    "movie_cast": ("role",),
    "actor_data": ("age",),
    "description_postings": ("token",),
}

CATALOG_TABLES = (
    "movie_data",
    "movie_description",
    "awards",
    "movies_awards",
    "movie_cast",
    "director_data",
    "actor_data",
    "person_data",
)

# Rows that a compacted table holds per file.
FILE_ROWS = 2_000_000

_COMMIT_SCHEMA = "step string, table string, run_id string, path string, rows bigint, committed_at timestamp, " \
                 "version int, position int, removed string, removed_rows bigint, covers timestamp"


def _record(step: str, table: str, run_id: str, path: str | None, rows: int, version: int, position: int = 0,
            removed: str | None = None, removed_rows: int = 0, covers: _dt.datetime | None = None) -> Row:
    return Row(step=step, table=table, run_id=run_id, path=path, rows=rows,
               committed_at=_dt.datetime.now(_dt.timezone.utc), version=version, position=position,
               removed=removed, removed_rows=removed_rows, covers=covers)


class CatalogStore:
    """Versioned tables under ``root``, with a commit record per write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list | None = None
        self._merged: list[Row] = []

    # -- commit records -------------------------------------------------
    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def _commit_rows(self) -> list:
        # Commit records are metadata: one row per table write. This object
        # is the only writer, so it re-reads them only after its own appends.
        if self._known is None:
            self._known = self.commits().collect()
        return self._known + self._merged

    def done(self, step: str, run_id: str) -> bool:
        return any(r.step == step and r.run_id == run_id for r in self._commit_rows())

    def _commit(self, records: list[Row]) -> None:
        # One file, so readers see all of the records or none.
        self.spark.createDataFrame(records, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits")
        if self._known is not None:
            self._known = self._known + records

    def _version(self, table: str) -> int:
        return max((r.version for r in self._commit_rows() if r.table == table), default=0)

    def _batches(self, table: str) -> list:
        """Commit records of the latest version of ``table``, oldest first."""
        version = self._version(table)
        return sorted((r for r in self._commit_rows() if r.table == table and r.version == version),
                      key=lambda r: (r.position, r.path or ""))

    def _next_position(self, table: str) -> int:
        return max((r.position for r in self._commit_rows() if r.table == table), default=-1) + 1

    # -- reading ----------------------------------------------------------
    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(*sorted(paths)) if paths else self.spark.createDataFrame([], schema)

    def table(self, name: str, *run_ids: str) -> DataFrame:
        """The rows of a table, of all runs or only those that ``run_ids`` added."""
        batches = self._batches(name)
        if run_ids:
            return self._read(name, [r.path for r in batches if r.rows > 0 and r.run_id in run_ids])
        # Rows between two merges lack the keys that all later merges removed.
        parts, paths, removed = [], [], None
        for batch in reversed(batches):
            if batch.rows > 0:
                paths.append(batch.path)
            if batch.removed:
                parts.append((paths, removed))
                keys = self.spark.read.parquet(batch.removed)
                paths, removed = [], keys if removed is None else removed.unionByName(keys)
        parts.append((paths, removed))
        rows = [self._read(name, paths) if removed is None else
                self._read(name, paths).join(removed, list(PRIMARY_KEYS[name]), "left_anti")
                for paths, removed in parts if paths]
        return reduce(DataFrame.unionByName, rows) if rows else self._read(name, [])

    def holds_rows(self, table: str) -> bool:
        """Whether any batch of the table has rows."""
        return any(r.rows > 0 for r in self._batches(table))

    def row_counts(self, run_id: str | None = None) -> DataFrame:
        """Rows held per catalogue table, or rows that ``run_id`` added."""
        counts = [(t, sum(r.rows - (r.removed_rows or 0) for r in self._batches(t)) if run_id is None else
                   sum(r.rows for r in self._batches(t) if r.run_id == run_id)) for t in CATALOG_TABLES]
        return self.spark.createDataFrame(counts, "table_name string, rows bigint")

    def file_counts(self) -> dict[str, int]:
        """Files that hold the current rows of each catalogue table."""
        return {t: len(self._read(t, [r.path for r in self._batches(t) if r.rows > 0]).inputFiles()) for t in CATALOG_TABLES}

    def started(self) -> bool:
        return bool(self._commit_rows())

    def runs(self, step: str) -> set[str]:
        """The runs that have committed ``step``."""
        return {r.run_id for r in self._commit_rows() if r.step == step}

    def unfinished_run(self) -> str | None:
        """The run that began the first load, as long as no other has written."""
        return next((r.run_id for r in self._commit_rows()), None)

    def finished(self, steps: Iterable[str]) -> bool:
        """Whether some run has committed each of ``steps``."""
        return set(steps) <= {r.step for r in self._commit_rows()}

    def covered(self) -> _dt.datetime | None:
        """The landing time up to which the tables follow from all responses."""
        return max((r.covers for r in self._commit_rows() if r.covers), default=None)

    # -- writing ----------------------------------------------------------
    def append(self, step: str, table: str, df: DataFrame, run_id: str, replace: bool = False) -> int:
        """Write ``df`` as a new batch of ``table`` and commit it under ``step``.

        With ``replace``, the batch begins a new version of the table.
        """
        path, rows = self._write(table, df, f"{run_id}-{step.replace('/', '_')}")
        self._commit([_record(step, table, run_id, path, rows, self._version(table) + replace, self._next_position(table))])
        return rows

    def _write(self, table: str, df: DataFrame, name: str, files: int | None = None) -> tuple[str, int]:
        schema = self.spark.createDataFrame([], TABLE_SCHEMAS[table]).schema
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        cluster = CLUSTER_COLUMNS.get(table, ())
        if cluster or files:
            # Without a file count, adaptive execution sizes the range partitions.
            # The key as last columns lets one frequent value span several tasks.
            order = [*cluster, *(c for c in PRIMARY_KEYS[table] if c not in cluster)]
            out = out.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
        path = f"{self.root}/{table}/{name}-{uuid.uuid4().hex[:12]}"
        out.write.mode("errorifexists").parquet(path)
        # Counting the written files reads only their Parquet footers.
        return path, self.spark.read.schema(schema).parquet(path).count()

    def merge(self, table: str, rows: DataFrame, removed: DataFrame | None, run_id: str) -> None:
        """Add ``rows`` and take out the stored rows whose keys are in ``removed``, if given.

        This object reads the result at once; others see all merges together
        after ``publish``.
        """
        path, added = self._write(table, rows, f"{run_id}-merge")
        keys, gone = f"{self.root}/{table}/{run_id}-removed-{uuid.uuid4().hex[:12]}", 0
        if removed is not None:
            removed.select(*PRIMARY_KEYS[table]).write.mode("errorifexists").parquet(keys)
            gone = self.spark.read.parquet(keys).count()
        self._merged.append(_record("merge", table, run_id, path, added, self._version(table), self._next_position(table),
                                    keys if gone else None, gone))

    def publish(self, step: str, run_id: str, covers: _dt.datetime | None) -> None:
        """Commit all merges since the last call, with the landing time that the tables now cover."""
        merged, self._merged = self._merged, []
        self._commit([*merged, _record(step, "", run_id, None, 0, 0, covers=covers)])

    def compact(self, tables: Iterable[str], run_id: str) -> None:
        """Write each table's current rows as one new version, clustered as a whole.

        The versions take the place of the old ones all at once.
        """
        records = []
        for table in tables:
            rows = self.table(table)
            files = max(1, min(len(rows.inputFiles()), rows.count() // FILE_ROWS + 1))
            path, rows = self._write(table, rows, f"{run_id}-compact", files)
            records.append(_record(f"compact/{table}", table, run_id, path, rows, self._version(table) + 1,
                                   self._next_position(table)))
        self._commit(records)

    def adopt(self, other: CatalogStore, tables: Iterable[str], run_id: str) -> None:
        """Make the tables of ``other`` the new versions of the same tables here, all at once.

        The files stay where ``other`` wrote them.
        """
        records = [_record(f"adopt/{table}", table, run_id, batch.path, batch.rows, self._version(table) + 1, batch.position,
                           batch.removed, batch.removed_rows) for table in tables for batch in other._batches(table)]
        if records:
            self._commit(records)
