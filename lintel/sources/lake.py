"""The lake table: listing history, with one row per listing and asking price."""

import hashlib
import logging
import math
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, zeroifnull

from lintel.errors import TableExistsError
from lintel.operators.merge import (
    ON_FINGER_PRINT,
    prefilter_target,
    unmatched_in_date_order,
    unmatched_rows,
)
from lintel.schema import STORED_COLUMNS, listing_ddl
from lintel.sources import filesystem
from lintel.sources.tables import Commit, Table

BATCH_DATE = "batch_date"
TARGET_FILE_BYTES = 128 * 2**20
# At or above this size, a merge prefilters the target by its batch to try to avoid a full shuffle.
LARGE_TABLE_BYTES = 2**30

_SCHEMA = f"{listing_ddl()}, {BATCH_DATE} date"
_TOTALS_SCHEMA = (
    f"{BATCH_DATE} date, n_rows bigint, price_sum decimal(38,0), growth bigint"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Compaction:
    """Row counts before and after a compaction."""

    rows_before: int
    rows_after: int


class Lake:
    """The lake table at a path. All writes are atomic.

    Data files contain the eleven stored columns and are partitioned by ``batch_date``, so the
    rows added on a date can be read without a full scan. Externally written tables (plain
    Parquet, or Delta if the session has the connector) are read-only and must be copied before
    they can be modified.

    ``origin`` is the DDL for additional provenance columns. They are null in rows written
    without them, and are not exposed when the lake is opened without them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        large_table_bytes: int = LARGE_TABLE_BYTES,
        origin: str = "",
    ):
        self.spark = spark
        self.path = path
        self.large_bytes = large_table_bytes
        self._origin = origin.split(", ") if origin else []
        schema = ", ".join([listing_ddl(), *self._origin, f"{BATCH_DATE} date"])
        self.table = Table(spark, path, schema, partition_by=[BATCH_DATE])
        self._folded_totals = Table(spark, f"{path}/_batch_totals", _TOTALS_SCHEMA)

    def exists(self) -> bool:
        """Return whether the table exists. A failed check raises instead of returning False."""
        return self.table.exists() or self._is_foreign()

    def read(self) -> DataFrame:
        """Read the current table. Raises :class:`TableNotFoundError` if it does not exist."""
        return self.read_with_dates().drop(BATCH_DATE)

    def read_with_dates(self) -> DataFrame:
        """Read the table including ``batch_date``, which is null for rows written without one."""
        commits = self.table.commits()
        if commits or not self._is_foreign():
            return self.table.scan(commits).drop("commit")
        # A Delta folder retains files removed from its log, so it cannot be read as plain Parquet.
        if filesystem.is_folder(self.spark, f"{self.path}/_delta_log"):
            delta_df = self.spark.read.format("delta").load(self.path)
            return _prepare_for_write(delta_df.select(*STORED_COLUMNS))
        parquet_df = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return parquet_df.select(*STORED_COLUMNS, BATCH_DATE)

    def with_all_origins(self) -> "Lake":
        """Return this lake with the origin columns of all jobs, so a rewrite preserves them."""
        stored_columns = map(
            unquote, filesystem.glob_paths(self.spark, f"{self.path}/_origin", "*")
        )
        origin = ", ".join(dict.fromkeys([*self._origin, *stored_columns]))
        return Lake(self.spark, self.path, self.large_bytes, origin)

    def edition(self) -> str:
        """Return a hash that changes whenever the rows do. A no-op merge leaves it unchanged."""
        nonempty_folders = filesystem.glob_paths(
            self.spark, self.path, f"commit=*/{BATCH_DATE}=*"
        )
        nonempty_folders = {folder.partition("/")[0] for folder in nonempty_folders}
        live_folders = [
            commit.folder
            for commit in self.table.commits()
            if commit.folder in nonempty_folders
        ]
        sizes = [
            filesystem.size_bytes(self.spark, f"{self.path}/{folder}")
            for folder in live_folders[-1:]
        ]
        return hashlib.sha256(
            repr((self.path, live_folders, sizes)).encode()
        ).hexdigest()[:32]

    def batch_totals(self) -> DataFrame:
        """Return ``n_rows`` and ``price_sum`` for the rows inserted on each ``batch_date``.

        Totals are preserved across compactions. ``growth`` is ``n_rows`` minus the duplicates
        removed by compaction since the previous date, so it sums to the table's row count.
        """
        row_metrics = [BATCH_DATE, lit(1), col("price").cast("decimal(38,0)"), lit(1)]
        metrics_df = self.read_with_dates().select(*row_metrics)
        commits = self.table.commits()
        totals_commits = commits and self._folded_totals.commits(
            before=commits[0].version + 1
        )
        if totals_commits and totals_commits[-1].version == commits[0].version:
            metrics_df = self._folded_totals.scan(totals_commits).drop("commit")
            dropped_count = (
                zeroifnull(F.sum("growth")) - self.table.scan(commits[:1]).count()
            )
            next_date = date_add(F.max(BATCH_DATE), 1)
            metrics_df = metrics_df.union(
                metrics_df.agg(next_date, lit(0), lit(0), -dropped_count)
            )
            if commits[1:]:
                metrics_df = metrics_df.union(
                    self.table.scan(commits[1:]).select(*row_metrics)
                )
        metric_columns = ("n_rows", "price_sum", "growth")
        by_date = metrics_df.toDF(BATCH_DATE, *metric_columns).groupBy(BATCH_DATE)
        return by_date.agg(*[F.sum(name).alias(name) for name in metric_columns])

    def create(self, rows: DataFrame) -> "Lake":
        """Create the table from ``rows``. Raises :class:`TableExistsError` if it already exists."""
        self._prepare_write()
        self.table.create(_prepare_for_write(rows))
        return self

    def insert(self, rows: DataFrame) -> Commit:
        """Append rows known to be new without reading the table, creating it if necessary."""
        self._prepare_write()
        return self.table.append(_prepare_for_write(rows))

    def replace(self, rows: DataFrame) -> Commit:
        """Overwrite the table. ``rows`` must include ``batch_date`` and may be read from it."""
        self._prepare_write()
        return self.table.replace(rows)

    def merge(self, source_df: DataFrame, condition: str = ON_FINGER_PRINT) -> Commit:
        """Insert the source rows that match no target row on ``condition``."""
        target_df = (
            self._target_for(source_df) if condition == ON_FINGER_PRINT else self.read()
        )
        return self.insert(unmatched_rows(source_df, target_df, condition))

    def merge_in_date_order(self, batches_df: DataFrame) -> Commit:
        """Merge on the fingerprint in one pass, as if batches arrived in ``batch_date`` order."""
        return self.insert(
            unmatched_in_date_order(
                batches_df, self._target_for(batches_df), BATCH_DATE
            )
        )

    def inserted_by(self, *commits: Commit) -> DataFrame:
        """Read the rows inserted by the given merge commits."""
        return (
            self.table.scan(commits).select(*STORED_COLUMNS)
            if commits
            else self.read().limit(0)
        )

    def before(self, commit: Commit) -> DataFrame:
        """Read the table as it was before the given commit."""
        return self.table.read(before=commit.version).select(*STORED_COLUMNS)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Compaction:
        """Deduplicate the table and rewrite it as files of about ``file_bytes``.

        Batch dates are cleared because partitioning by date is what causes small files. Per-date
        totals are saved first for :meth:`batch_totals`.
        """
        self._prepare_write()
        full_lake = self.with_all_origins()
        df = full_lake.read()
        table_bytes = self.table.size_bytes()
        num_cores = self.spark.sparkContext.defaultParallelism
        # Allow files as small as 1/16 of the target size to keep all cores busy.
        num_files = max(
            math.ceil(table_bytes / file_bytes),
            min(num_cores, 16 * table_bytes // file_bytes),
            1,
        )
        # Each task deduplicates before the shuffle, so heavily duplicated rows do not cause skew.
        deduplicated_df = df.distinct()
        if num_files > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            deduplicated_df = deduplicated_df.repartition(num_files)
        version = self.table.next_version()
        self._folded_totals.replace(self.batch_totals(), version)
        full_lake.table.replace(
            _prepare_for_write(deduplicated_df.coalesce(num_files)), version
        )
        result = Compaction(df.count(), self.read().count())
        logger.info(
            "compacted %s from %d to %d rows",
            self.path,
            result.rows_before,
            result.rows_after,
        )
        return result

    def _target_for(self, source_df: DataFrame) -> DataFrame:
        """Return the target rows for a fingerprint merge, prefiltered if the table is large."""
        target_df = self.read()
        if self.table.size_bytes() < self.large_bytes:
            return target_df
        return prefilter_target(target_df, source_df)

    def _is_foreign(self) -> bool:
        if filesystem.is_file(self.spark, self.path):
            return True
        entries = filesystem.glob_paths(self.spark, self.path, "[!._]*")
        return any(not entry.startswith("commit=") for entry in entries)

    def _prepare_write(self) -> None:
        if self._is_foreign():
            raise TableExistsError(
                f"{self.path} holds data that this library did not write; "
                "create a lake from it at another path"
            )
        for column in self._origin:
            filesystem.make_folder(
                self.spark, f"{self.path}/_origin/{quote(column, safe=' ')}"
            )


def _prepare_for_write(rows: DataFrame) -> DataFrame:
    if BATCH_DATE not in rows.columns:
        return rows.withColumn(BATCH_DATE, lit(None).cast("date"))
    # Rebalance to avoid writing one file per task per date. Large partitions are still split.
    return rows.hint("rebalance", BATCH_DATE)
