"""Shared helpers for writing Parquet."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

# A row group is the smallest unit a task can read. Listings compress so well that a default
# 128 MB row group would hold gigabytes of uncompressed data.
ROW_GROUP_ROWS = 100_000


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that limits row group size and writes a ``_SUCCESS`` marker on completion."""
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    return rows.write.options(**options)


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the schema's columns. Missing or incompatible ones fail before any write."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return rows.select(*schema.names).to(schema)
