"""Standalone queries for each source and sink on a data folder. Sinks write to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lintel.operators.merge import with_finger_print
from lintel.sources.inputs import read_input, read_lake, read_sightings
from lintel.sources.lake import Lake
from lintel.sources.scratch import scratch_folder
from lintel.sources.snapshots import Snapshots
from lintel.sources.warehouse import scratch_warehouse


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full lake table. Raises :class:`TableNotFoundError` if it does not exist."""
    return read_lake(spark, data_dir)


def sink_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a lake table from all sightings in a single batch and read it back."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    return lake.create(with_finger_print(read_sightings(spark, data_dir))).read()


def sink_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each date's batch as received, then read back row counts and price sums by date."""
    snapshots = Snapshots(spark, scratch_folder(spark, "snapshots"), by_area=False)
    snapshots.write(read_sightings(spark, data_dir))
    aggregations = [count("*").alias("n_rows"), F.sum("price").alias("price_sum")]
    return snapshots.read().groupBy("snapshot_date").agg(*aggregations)


def sink_ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse listings into a newly created typed table and read them back.

    Rows that exceed the column length limits are quarantined instead.
    """
    with scratch_warehouse(spark) as warehouse:
        warehouse.ensure_table(warehouse.production)
        warehouse.insert(
            warehouse.production, read_input(spark, data_dir, "warehouse_listings")
        )
        return warehouse.read(warehouse.production)


def probe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake into the staging table and return the result of checking that table."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.load_staging(read_lake(spark, data_dir))
        return warehouse.check(warehouse.staging)
