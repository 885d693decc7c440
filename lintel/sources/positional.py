"""Read the Parquet files under a prefix by column position, like a warehouse bulk load.

Spark's reader resolves columns by name, skips certain file names, and collects all paths on the
driver. This reader lists files, validates footers and reads row groups on the executors.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.errors import ColumnMismatchError
from lintel.sources import filesystem
from lintel.sources.filesystem import open_store
from lintel.sources.live_files import list_live_files
from lintel.sources.objects import repartition_by_size
from lintel.sources.scratch import materialize

_ROW_GROUPS = "object_key string, row_group bigint, size_bytes bigint, fault string"
_TASK_BYTES = 256 * 2**20
_BATCH_ROWS = 10_000


def read_by_position(spark: SparkSession, prefix: str, schema: StructType) -> DataFrame:
    """Read every live file under the prefix, regardless of name, mapping columns by position.

    Raises :class:`ColumnMismatchError` before reading any rows if a file is not Parquet, has the
    wrong column count, or has a non-integer column where the schema has an integer or vice versa.
    """
    root = filesystem.qualify_path(spark, prefix)
    target_schema = to_arrow_schema(schema)
    row_groups_df = materialize(_row_groups(spark, root, target_schema), "footers")
    for file in (
        row_groups_df.where(col("fault").isNotNull()).orderBy("object_key").take(1)
    ):
        raise ColumnMismatchError(f"{file.object_key} {file.fault}")

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = open_store(root)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with parquet.ParquetFile(
                f"{base_path}/{split['object_key']}", filesystem=store
            ) as file:
                for data_batch in file.iter_batches(
                    _BATCH_ROWS, [split["row_group"]], use_threads=False
                ):
                    yield data_batch.rename_columns(target_schema.names).cast(
                        target_schema
                    )

    return repartition_by_size(row_groups_df, _TASK_BYTES).mapInArrow(read_rows, schema)


def _row_groups(spark: SparkSession, root: str, target_schema: pa.Schema) -> DataFrame:
    """Return one row per row group of each valid file, and one ``fault`` row per invalid file."""
    output_schema = to_arrow_schema(StructType.fromDDL(_ROW_GROUPS))

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = open_store(root)
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            with store.open_input_file(f"{base_path}/{key}") as file:
                rows = [
                    {"object_key": key, **info}
                    for info in _describe_row_groups(file, target_schema)
                ]
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    files_df = repartition_by_size(list_live_files(spark, root), _TASK_BYTES)
    return files_df.select("object_key").mapInArrow(read_footers, _ROW_GROUPS)


def _describe_row_groups(file: pa.NativeFile, target_schema: pa.Schema) -> list[dict]:
    try:
        footer = parquet.read_metadata(file)
    except pa.ArrowInvalid:
        return [{"fault": "is not a Parquet file"}]
    file_schema = footer.schema.to_arrow_schema()
    if len(file_schema) != len(target_schema):
        return [
            {
                "fault": f"has {len(file_schema)} columns, but the table has {len(target_schema)}"
            }
        ]
    for actual_type, field in zip(file_schema.types, target_schema):
        if (
            pa.types.is_integer(actual_type) != pa.types.is_integer(field.type)
            and actual_type != pa.null()
        ):
            return [{"fault": f"has {actual_type} where the table has {field.name}"}]
    sizes = [footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)]
    return [{"row_group": i, "size_bytes": size} for i, size in enumerate(sizes)]
