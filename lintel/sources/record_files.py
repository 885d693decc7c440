"""Read listing records from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lintel.operators.records import type_records
from lintel.schema import LISTING_COLUMNS
from lintel.sources.scratch import materialize
from lintel.sources.tables import publish


def read_record_files(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Parse valid lines into the ten listing columns, without schema inference.

    Invalid non-blank lines are written to the quarantine table with their source file and error.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"), col("value").alias("payload")
    )
    parsed_df = type_records(lines_df.filter(col("payload").rlike(r"\S")))
    has_error = col("error").isNotNull()
    parsed_df = materialize(
        parsed_df.withColumn("payload", when(has_error, col("payload"))), "records"
    )
    publish(
        parsed_df.filter(has_error).select("file", "payload", "error"), quarantine_path
    )
    return parsed_df.filter(~has_error).select(*LISTING_COLUMNS)
