"""List the live data files under a prefix, excluding metadata and files superseded by reruns."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from lintel.errors import AmbiguousFolderError
from lintel.sources.objects import list_objects
from lintel.sources.partitions import DatedPartitions
from lintel.sources.tables import Table

_PARENT = r"(?s)\A((?:.*/)?)"
_COMMIT = r"commit=\d+-\d+-(?:full|append)/"
_RUN = r"run=[0-9a-f]{32}/"
# Hidden folders (in-progress writes and indexes) and Parquet's two summary metadata files.
_NOT_DATA = r"(\A|/)([._][^/]*/|_(common_)?metadata\z)"
# Transaction logs that Delta tables and Spark's streaming file sink use to track live files.
_FOREIGN_LOG = r"(\A|/)(_delta_log|_spark_metadata)/"


def list_live_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Return an inventory of the files that contain current data.

    For the library's own tables and snapshots, these are the files visible to a table reader.
    Raises :class:`AmbiguousFolderError` if the live files cannot be determined.
    """
    inventory_df = list_objects(spark, prefix)
    key = col("object_key")
    for file in inventory_df.filter(key.rlike(_FOREIGN_LOG)).take(1):
        raise AmbiguousFolderError(
            f"only the reader of {file.object_key} knows which files count"
        )
    files_df = inventory_df.filter(~key.rlike(_NOT_DATA))

    commit_folders = [
        (f"{table_path}{commit.folder}/",)
        for (table_path,) in _distinct_captures(files_df, _PARENT + _COMMIT, 1)
        for commit in Table(spark, f"{prefix}/{table_path}").commits()
    ]
    live_folders_df = spark.createDataFrame(commit_folders, "folder string")
    files_df = _filter_by_live_folders(files_df, _folder(key, _COMMIT), live_folders_df)

    indexes = _distinct_captures(inventory_df, _PARENT + r"_current-([^/]+)/", 2)
    is_indexed = reduce(
        operator.or_, [key.startswith(parent) for parent, _ in indexes], lit(False)
    )
    for file in files_df.filter(key.rlike(_RUN) & ~is_indexed).take(1):
        raise AmbiguousFolderError(
            f"{file.object_key} may be replaced; name its whole table"
        )
    run_folder_dfs = [
        DatedPartitions(spark, f"{prefix}/{parent}", "", partition_keys.split("-"))
        .current_folders()
        .select(concat(_unescape_path(lit(parent)), "folder", lit("/")))
        for parent, partition_keys in indexes
    ]
    live_folders_df = reduce(DataFrame.union, run_folder_dfs, live_folders_df.limit(0))
    return _filter_by_live_folders(
        files_df, _unescape_path(_folder(key, _RUN)), live_folders_df
    )


def _distinct_captures(
    files_df: DataFrame, pattern: str, num_groups: int
) -> list[tuple]:
    """Collect the distinct capture group values from matching object keys, one tuple per table."""
    captures = [regexp_extract("object_key", pattern, i + 1) for i in range(num_groups)]
    return (
        files_df.filter(col("object_key").rlike(pattern))
        .select(*captures)
        .distinct()
        .collect()
    )


def _folder(key: Column, folder_pattern: str) -> Column:
    """Extract the key up to and including the matching folder, or ``''`` if none matches."""
    return regexp_extract(key, _PARENT + folder_pattern, 0)


def _unescape_path(path: Column) -> Column:
    """Decode the percent-escapes that Spark applies to special characters in partition values."""
    path = regexp_replace(path, "%(?![0-7][0-9A-F])", "%25")
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _filter_by_live_folders(
    files_df: DataFrame, folder: Column, live_folders_df: DataFrame
) -> DataFrame:
    """Keep the files whose ``folder`` is ``''`` or appears in ``live_folders_df``."""
    matched_df = files_df.filter(folder != "").join(
        live_folders_df, folder == col("folder"), "left_semi"
    )
    return files_df.filter(folder == "").union(matched_df)
