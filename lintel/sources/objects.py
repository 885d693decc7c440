"""List the objects under a storage folder on the executors, without opening them.

Spark's built-in file sources collect the full listing on the driver and skip empty files, which
an upload audit needs to detect.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from lintel.errors import UnreachableFolderError
from lintel.sources import filesystem
from lintel.sources.filesystem import open_store
from lintel.sources.scratch import materialize

_ENTRY_SCHEMA = "object_key string, is_folder boolean, size_bytes bigint, last_modified timestamp_ntz"
# Hadoop metadata files: job success markers, empty-folder markers and checksums.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|.*_\$folder\$|.*\.crc", re.DOTALL)
_BATCH_ENTRIES = 10_000


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``object_key``, ``prefix``, ``size_bytes`` and ``last_modified`` (UTC) for each file.

    The key is the path relative to ``folder``. The prefix is its first segment, or ``''`` for
    top-level files. The listing is recursive and excludes only Hadoop markers and checksums.
    Subfolders are repartitioned at each level to balance the work when the tree is skewed.
    """
    if not filesystem.is_folder(spark, folder):
        raise UnreachableFolderError(f"no folder at {folder}")
    root = filesystem.qualify_path(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = open_store(root)
        for batch in batches:
            for key in batch.column("object_key").to_pylist():
                yield from _list_entries(store, base_path, key)

    def list_children(folders_df: DataFrame) -> DataFrame:
        return materialize(
            folders_df.mapInArrow(list_folders, _ENTRY_SCHEMA), "listing"
        )

    level_dfs = [list_children(spark.sql("SELECT '' AS object_key"))]
    while not (
        subfolders_df := level_dfs[-1].filter("is_folder").select("object_key")
    ).isEmpty():
        level_dfs.append(
            list_children(
                subfolders_df.repartition(spark.sparkContext.defaultParallelism)
            )
        )

    files_df = reduce(DataFrame.unionByName, level_dfs).filter(~col("is_folder"))
    prefix = regexp_extract("object_key", r"\A([^/]*)/", 1)
    return files_df.select(
        "object_key", prefix.alias("prefix"), "size_bytes", "last_modified"
    )


def _list_entries(
    store: arrow_fs.FileSystem, base_path: str, key: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the files and subfolders directly inside one folder."""
    file_infos = store.get_file_info(
        arrow_fs.FileSelector(f"{base_path}/{key}" if key else base_path)
    )
    for start in range(0, len(file_infos), _BATCH_ENTRIES):
        entries = [
            entry
            for entry in file_infos[start : start + _BATCH_ENTRIES]
            if not (entry.is_file and _METADATA_FILE_PATTERN.fullmatch(entry.base_name))
        ]
        keys = [
            f"{key}/{entry.base_name}" if key else entry.base_name for entry in entries
        ]
        is_folder = [entry.type == arrow_fs.FileType.Directory for entry in entries]
        yield pa.record_batch(
            {
                "object_key": pa.array(keys, pa.string()),
                "is_folder": pa.array(is_folder, pa.bool_()),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
                "last_modified": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us")
                ),
            }
        )


def repartition_by_size(files_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition a file inventory so that each task reads about ``bytes_per_task``."""
    num_tasks = math.ceil(
        (files_df.agg(F.sum("size_bytes")).first()[0] or 0) / bytes_per_task
    )
    return files_df.repartition(
        max(num_tasks, files_df.sparkSession.sparkContext.defaultParallelism)
    )
