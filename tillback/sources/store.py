"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is ever overwritten or deleted. A job's writes
become visible when it publishes the next commit marker, a small JSON file that lists the
folders of each table::

    <root>/_commits/0000000007.json
    <root>/<table>/store_version=7/store_attempt=<random>/part-*.parquet

A job that stops before committing leaves only unreferenced folders. A store supports one writer
at a time; a job whose version number is already committed fails instead of publishing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillback.sources.files import Folder
from tillback.sources.scratch import new_scratch_path

_VERSION_COLUMN = "store_version"
_ATTEMPT_COLUMN = "store_attempt"


class StoreConflictError(RuntimeError):
    """Raised when the store has advanced past the state that a job is based on."""


@dataclass(frozen=True)
class TableFiles:
    """A table's folders and layout. In a keyed table, the latest row for each key wins."""

    folders: list[str]
    schema: dict[str, Any]
    partition_by: list[str]
    key: list[str]


@dataclass(frozen=True)
class StoreVersion:
    """A snapshot of the store at one commit: its tables and each job's last committed step."""

    store: Store
    number: int
    tables: dict[str, TableFiles]
    jobs: dict[str, int]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self.tables

    def finished(self, job: str, step: int = 0) -> bool:
        """Return whether a job's step, such as a streaming batch ID, is already committed."""
        return self.jobs.get(job, -1) >= step

    def read(self, table: str, predicate: Column | None = None) -> DataFrame:
        """Read a table at this version.

        ``predicate`` is applied to the file scan, before upserts are resolved. If it matches a
        superseded row, it must also match all later rows with the same key.
        """
        if not self.has(table):
            raise KeyError(f"{self.store.root} has no table {table!r}")
        return _read_table_files(self.store, table, self.tables[table], predicate)

    def read_existing(self, *tables: str) -> list[DataFrame]:
        """Read the given tables, skipping any that do not exist."""
        return [self.read(table) for table in tables if self.has(table)]


class Store:
    """A folder of versioned tables on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.root

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the shared checkpoint folder, for trial runs."""
        return cls(spark, new_scratch_path(spark, label))

    def latest(self) -> StoreVersion:
        """Return the latest committed version, which remains readable after later commits."""
        marker_name = self.folder.last("_commits/*.json")
        if marker_name is None:
            return StoreVersion(self, 0, {}, {})
        version_number = int(marker_name.removesuffix(".json"))
        marker = self.folder.read_json(_commit_marker_path(version_number))
        tables = {name: TableFiles(**files) for name, files in marker["tables"].items()}
        return StoreVersion(self, version_number, tables, marker["jobs"])

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.latest().read(table)

    def draft(self, resume_key: str | None = None) -> Transaction:
        """Begin a transaction for the next version. See :class:`Transaction` for ``resume_key``."""
        return Transaction(self.latest(), resume_key)

    def compact(self, table: str) -> None:
        """Rewrite a table fragmented by appends or upserts into a single folder."""
        txn = self.draft()
        df = txn.base.read(table)
        files = txn.base.tables[table]
        txn.replace(table, df, files.partition_by, files.key)
        txn.commit()

    def superseded_folders(self) -> list[str]:
        """List folders that neither the latest version nor a transaction based on it can need.

        They can be deleted once all readers of earlier versions have finished.
        """
        latest = self.latest()
        referenced = {
            f"{name}/{folder}"
            for name, files in latest.tables.items()
            for folder in files.folders
        }
        return [
            self.folder.path(name)
            for name in self.folder.names(f"*/{_VERSION_COLUMN}=*/{_ATTEMPT_COLUMN}=*")
            if name not in referenced
            and int(re.search(rf"{_VERSION_COLUMN}=(\d+)", name)[1]) <= latest.number
        ]


class Transaction:
    """Writes staged on a base version, at most one per table, invisible to readers until ``commit``.

    With a ``resume_key``, each completed write is recorded in a receipt file. A later transaction
    with the same key and base version can recover those writes, so a restarted job can skip them.
    """

    def __init__(self, base: StoreVersion, resume_key: str | None = None) -> None:
        self.base = base
        self.number = base.number + 1
        self._store = base.store
        self._resume_key = resume_key
        self._writes: dict[str, tuple[TableFiles, bool]] = {}

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        return self._write(table, df, partition_by, (), replaces=False)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert rows, superseding stored rows with the same key. ``df`` must be unique by ``key``."""
        return self._write(table, df, (), key, replaces=False)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df``, leaving the files of earlier versions in place."""
        return self._write(table, df, partition_by, key, replaces=True)

    def holds(self, table: str) -> bool:
        """Return whether this transaction, or the interrupted one it resumes, wrote to the table."""
        if table not in self._writes and self._resume_key is not None:
            if self._store.folder.exists(self._receipt_name(table)):
                receipt = self._store.folder.read_json(self._receipt_name(table))
                self._writes[table] = (
                    TableFiles(**receipt["files"]),
                    receipt["replaces"],
                )
        return table in self._writes

    def written(self, table: str) -> DataFrame:
        """Read the rows that this transaction has staged for a table."""
        files, _ = self._writes[table]
        return _read_table_files(self._store, table, files)

    def commit(self, job: str | None = None, step: int = 0) -> None:
        """Publish all writes atomically and, if ``job`` is given, record its step as finished."""
        tables = dict(self.base.tables)
        for table, (files, replaces) in self._writes.items():
            retained_folders = (
                [] if replaces or table not in tables else tables[table].folders
            )
            tables[table] = replace(files, folders=retained_folders + files.folders)
        marker = {
            "tables": {name: asdict(files) for name, files in tables.items()},
            "jobs": self.base.jobs if job is None else {**self.base.jobs, job: step},
        }
        try:
            self._store.folder.publish_json(_commit_marker_path(self.number), marker)
        except FileExistsError as exc:
            raise StoreConflictError(
                f"{self._store.root} changed during this job"
            ) from exc

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        key: Sequence[str],
        replaces: bool,
    ) -> DataFrame:
        folder = f"{_VERSION_COLUMN}={self.number}/{_ATTEMPT_COLUMN}={uuid4().hex}"
        files = TableFiles(
            [folder], df.schema.jsonValue(), list(partition_by), list(key)
        )
        if not replaces and self.base.has(table):
            _check_schema_match(table, self.base.tables[table], files)
        df.write.partitionBy(*partition_by).parquet(
            self._store.folder.path(f"{table}/{folder}")
        )
        if self._resume_key is not None:
            receipt = {"files": asdict(files), "replaces": replaces}
            self._store.folder.publish_json(self._receipt_name(table), receipt)
        self._writes[table] = (files, replaces)
        return self.written(table)

    def _receipt_name(self, table: str) -> str:
        digest = hashlib.sha256(self._resume_key.encode()).hexdigest()
        return f"_drafts/{self.number}-{digest}/{table}.json"


def _commit_marker_path(version_number: int) -> str:
    return f"_commits/{version_number:010d}.json"


def _check_schema_match(table: str, existing: TableFiles, incoming: TableFiles) -> None:
    def describe_layout(files: TableFiles) -> str:
        schema_str = StructType.fromJson(files.schema).simpleString()
        return f"{schema_str} partitioned by {files.partition_by} with key {files.key}"

    if describe_layout(existing) != describe_layout(incoming):
        raise ValueError(
            f"{table} holds {describe_layout(existing)}; cannot add {describe_layout(incoming)}"
        )


def _read_table_files(
    store: Store, table: str, files: TableFiles, predicate: Column | None = None
) -> DataFrame:
    base_path = store.folder.path(table)
    schema = StructType.fromJson(files.schema)
    columns = [f"`{name}`" for name in schema.names]
    reader = store.spark.read.schema(
        schema.add(_VERSION_COLUMN, LongType()).add(_ATTEMPT_COLUMN, StringType())
    )
    df = reader.option("basePath", base_path).parquet(
        *(f"{base_path}/{name}" for name in files.folders)
    )
    if predicate is not None:
        df = df.filter(predicate)
    if files.key and len(files.folders) > 1:
        value_columns = [name for name in columns if name.strip("`") not in files.key]
        latest_values = F.max_by(F.struct(*value_columns), _VERSION_COLUMN).alias(
            "newest"
        )
        df = df.groupBy(*files.key).agg(latest_values).select(*files.key, "newest.*")
    return df.selectExpr(*columns)
