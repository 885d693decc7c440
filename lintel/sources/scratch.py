"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lintel.errors import NoSharedFolderError
from lintel.sources.filesystem import TemporaryFolder
from lintel.sources.parquet import parquet_writer


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lintel-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that lasts for the lifetime of the application."""
    return _new_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch table, and return a scan of that table.

    This truncates the lineage like a reliable checkpoint. Using Parquet also enables column
    pruning downstream and gives the planner accurate size statistics.
    """
    return _store(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so streaming jobs do not accumulate files."""
    folder = _new_folder(rows.sparkSession, purpose)
    try:
        yield _store(rows, folder.path, compression)
    finally:
        folder.remove()


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder(spark), f"lintel-{purpose}")


def _store(rows: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    parquet_writer(rows).parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
