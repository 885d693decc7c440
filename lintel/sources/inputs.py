"""Read the input tables of a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lintel.schema import INPUT_SCHEMAS
from lintel.sources.lake import Lake
from lintel.sources.scratch import scratch_folder

# A task with this multiple of the average rows per core is a straggler that delays the scan.
_SKEW_FACTOR = 2


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, avoiding file reads for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``daily_listings``, which has one row per occurrence of a listing in a crawl."""
    return read_input(spark, data_dir, "daily_listings")


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``lake_listings`` table, raising :class:`TableNotFoundError` if missing."""
    return Lake(spark, input_path(data_dir, "lake_listings")).read()


def copy_of_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch copy of the lake table that a dry run can safely modify."""
    return Lake(spark, scratch_folder(spark, "lake")).create(read_lake(spark, data_dir))


def read_pages(
    spark: SparkSession, data_dir: str, name: str = "listing_pages"
) -> DataFrame:
    """Read a table of saved pages with enough partitions to parse on every core."""
    return repartition_scan(read_input(spark, data_dir, name))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that is skewed or has fewer partitions than cores.

    Partition count alone is misleading: row groups cannot be split and HTML compresses about
    30x, so a single partition can take minutes to parse. Rows are therefore counted per
    partition, which reads only the Parquet footers. A balanced scan is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions >= n_cores:
        partition_counts = df.groupBy(spark_partition_id()).count()
        max_rows, total_rows = partition_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        if not total_rows or max_rows < _SKEW_FACTOR * total_rows / n_cores:
            return df
    return df.repartition(max(n_partitions, n_cores))
