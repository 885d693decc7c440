"""Date-partitioned Parquet datasets in which a rerun replaces only its own partitions.

Each write creates a ``run`` folder inside every partition it writes to::

    <path>/snapshot_date=2024-02-05/area=north/run=<id>/

A small index table that maps each partition to its current run is updated afterwards, so all
partitions in a write are committed atomically and a bad rerun never destroys existing data.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    input_file_name,
    lit,
    regexp_replace,
)

from lintel.errors import ColumnMismatchError
from lintel.sources import filesystem
from lintel.sources.parquet import conform_to_schema, parquet_writer
from lintel.sources.tables import KeyedTable, Table

# Spark writes empty-string partition values to the Hive default partition.
_EMPTY_PARTITION_REPLACEMENT = (r"\A\z", "__HIVE_DEFAULT_PARTITION__")


class DatedPartitions:
    """A dataset with the given ``columns``, partitioned by a date and optional string keys."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self._key_schema = ", ".join(
            [f"{keys[0]} date", *[f"{key} string" for key in keys[1:]]]
        )
        self._schema = f"{columns}, {self._key_schema}, run string"
        # The index name includes the partition keys, since mismatched keys would hide every run.
        index_name = "-".join(["_current", *keys])
        if other_indexes := set(filesystem.glob_paths(spark, path, "_current-*")) - {
            index_name
        }:
            raise ColumnMismatchError(
                f"{path} is partitioned by {min(other_indexes).split('-')[1:]}"
            )
        index_table = Table(
            spark, f"{path}/{index_name}", f"{self._key_schema}, run string"
        )
        self._current = KeyedTable(index_table, keys)

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``dates`` without listing the others' files."""
        return self._all_runs(dates).filter(self._is_current(dates)).drop("run")

    def write(self, df: DataFrame, covering: Iterable[Sequence] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        ``covering`` lists the keys of the partitions this run is responsible for. Any with no rows
        in ``df`` are cleared, so an empty rerun leaves no stale data.
        """
        keys = list(map(tuple, covering))
        self._write(
            df, self.spark.createDataFrame(keys, self._key_schema) if keys else None
        )

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite all partitions for ``dates``, clearing those that have no rows in ``df``."""
        self._write(df, self._current_runs(dates).select(*self.keys))

    def current_folders(self) -> DataFrame:
        """Return the relative, unescaped ``folder`` of each partition's current run."""
        segments = [
            concat(
                lit(f"{name}="),
                regexp_replace(col(name).cast("string"), *_EMPTY_PARTITION_REPLACEMENT),
            )
            for name in (*self.keys, "run")
        ]
        return self._current.read().select(concat_ws("/", *segments).alias("folder"))

    def expired_folders(self) -> Iterator[str]:
        """Return the folders of superseded and abandoned runs. Do not call during a write."""
        folder = regexp_replace(input_file_name(), "/[^/]*$", "")
        expired_df = (
            self._all_runs().filter(~self._is_current()).select(folder).distinct()
        )
        return (unquote(uri) for (uri,) in expired_df.orderBy(1).toLocalIterator())

    def _write(self, df: DataFrame, covered_keys_df: DataFrame | None) -> None:
        run_id = lit(uuid.uuid4().hex)
        df = conform_to_schema(df.withColumn("run", run_id), self._schema).fillna(
            "", list(self.keys)
        )
        # Rebalance so that small partitions get one file each and large ones span several tasks.
        writer = parquet_writer(df.hint("rebalance", *self.keys))
        writer.parquet(self.path, mode="append", partitionBy=[*self.keys, "run"])

        keys_df = df.select(*self.keys)
        keys_df = keys_df if covered_keys_df is None else keys_df.union(covered_keys_df)
        self._current.upsert(keys_df.distinct().withColumn("run", run_id))

    def _all_runs(self, dates: Sequence[date] | None = None) -> DataFrame:
        folders = [self.path]
        if dates is not None:
            requested = {f"{self.keys[0]}={day}" for day in dates}
            existing = filesystem.glob_paths(self.spark, self.path, f"{self.keys[0]}=*")
            folders = [f"{self.path}/{name}" for name in existing if name in requested]
        if not folders:
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        # Empty-string keys are stored in the default partition and read back as null.
        return reader.parquet(*folders).fillna("", list(self.keys))

    def _current_runs(self, dates: Sequence[date] | None) -> DataFrame:
        runs_df = self._current.read()
        return (
            runs_df
            if dates is None
            else runs_df.filter(col(self.keys[0]).isin(list(dates)))
        )

    def _is_current(self, dates: Sequence[date] | None = None) -> Column:
        """Build a partition filter, with one value per partition, that prunes superseded runs."""
        run_key = concat_ws("/", "run", *self.keys)
        return run_key.isin(
            [value for (value,) in self._current_runs(dates).select(run_key).collect()]
        )
