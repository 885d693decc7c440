"""Parquet tables with atomic writes.

Each write goes to its own folder and is committed once Spark writes the ``_SUCCESS`` marker
there::

    <table>/commit=0000000000-000-full/
    <table>/commit=0000000001-000-append/

A table consists of its latest completed ``full`` commit and all later completed ``append``
commits. Files are never renamed, overwritten or deleted, so a job can safely fail at any point
and readers get snapshot isolation. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.errors import StaleVersionError, TableExistsError, TableNotFoundError
from lintel.operators.picks import last_per_key
from lintel.sources import filesystem
from lintel.sources.parquet import conform_to_schema, parquet_writer

_COMMIT_FOLDER = re.compile(r"commit=(\d+)-(\d+)-(full|append)")


class Commit(NamedTuple):
    """A single write. Rewriting a version increments ``attempt``; only one attempt is read."""

    version: int
    attempt: int
    kind: str

    @property
    def folder(self) -> str:
        return f"commit={self.version:010d}-{self.attempt:03d}-{self.kind}"


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at a path.

    Batch jobs let the table assign versions. Streaming jobs pass their batch id as ``version``
    when writing and as ``before`` when reading, which makes replaying a batch idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(map(self._is_finished, reversed(self._started())))

    def next_version(self) -> int:
        """Return the default version for the next write."""
        return max((commit.version + 1 for commit in self._started()), default=0)

    def commits(self, before: int | None = None, since: int = 0) -> list[Commit]:
        """Return the live commits, oldest first. Versions before ``since`` are not checked."""
        live_commits: list[Commit] = []
        for commit in takewhile(
            lambda c: c.version >= since, reversed(self._started())
        ):
            if (before is None or commit.version < before) and self._is_finished(
                commit
            ):
                live_commits.append(commit)
                before = commit.version
                if commit.kind == "full":
                    break
        return live_commits[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self.scan(self.commits(before)).drop("commit")

    def read_or_empty(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but treat a missing table as empty. Requires a declared schema."""
        if commits := self.commits(before):
            return self.scan(commits).drop("commit")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, adding a ``commit`` column that sorts in write order."""
        if not commits:
            raise TableNotFoundError(f"no table at {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*map(self._folder, commits))

    def create(self, rows: DataFrame) -> Commit:
        """Create the table from ``rows``. Raises :class:`TableExistsError` if it already exists."""
        if self.exists():
            raise TableExistsError(f"a table already exists at {self.path}")
        return self.replace(rows)

    def append(self, rows: DataFrame, version: int | None = None) -> Commit:
        """Append ``rows`` to the table, creating it if necessary."""
        return self._write(rows, "append", version)

    def replace(self, rows: DataFrame, version: int | None = None) -> Commit:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(rows, "full", version)

    def size_bytes(self) -> int:
        """Return the total storage size of the live commits."""
        folders = map(self._folder, self.commits())
        return sum(filesystem.size_bytes(self.spark, folder) for folder in folders)

    def expired_folders(self) -> list[str]:
        """Return superseded and abandoned commit folders, safe to delete once no job reads them."""
        live_commits = self.commits()
        older_commits = {
            commit
            for commit in self._started()
            if live_commits and commit < live_commits[-1]
        }
        return [
            self._folder(commit) for commit in sorted(older_commits - set(live_commits))
        ]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _started(self) -> list[Commit]:
        folder_names = filesystem.glob_paths(self.spark, self.path, "commit=*")
        matches = filter(None, map(_COMMIT_FOLDER.fullmatch, folder_names))
        return sorted(
            Commit(int(match[1]), int(match[2]), match[3]) for match in matches
        )

    def _is_finished(self, commit: Commit) -> bool:
        return filesystem.is_file(self.spark, f"{self._folder(commit)}/_SUCCESS")

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> Commit:
        last_commit = max(self._started(), default=Commit(-1, 0, kind))
        version = last_commit.version + 1 if version is None else version
        if version < last_commit.version:
            raise StaleVersionError(
                f"{self.path} is at version {last_commit.version}, past {version}"
            )
        commit = Commit(
            version,
            last_commit.attempt + 1 if version == last_commit.version else 0,
            kind,
        )
        rows = rows if self.schema is None else conform_to_schema(rows, self.schema)
        parquet_writer(rows).partitionBy(*self.partition_by).parquet(
            self._folder(commit)
        )
        return commit


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a scan of the written data."""
    table = Table(rows.sparkSession, path, rows.schema)
    return table.scan([table.replace(rows)]).drop("commit")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert appends only the changed rows, and reads select the latest row per key. The table is
    compacted once it exceeds ``fold_after`` commits, which bounds the read cost. With no limit
    set, upserts never read earlier commits and the caller is responsible for compaction.
    """

    table: Table
    keys: Sequence[str]
    fold_after: int | None = 16

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally prior to version ``before``."""
        commits = self.table.commits(before)
        if not commits:
            return self.table.read_or_empty(before)
        versions_df = self.table.scan(commits)
        if len(commits) == 1:
            return versions_df.drop("commit")
        value_columns = [
            name for name in versions_df.columns if name not in (*self.keys, "commit")
        ]
        return last_per_key(versions_df, self.keys, ["commit"], value_columns)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``updates_df``, which must contain at most one row per key."""
        self.table.append(updates_df, version)
        if self.fold_after and len(self.table.commits()) > self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Compact the table into a single commit, reusing its latest version."""
        if len(self.table.commits()) > 1:
            self.table.replace(self.read(), self.table.next_version() - 1)
