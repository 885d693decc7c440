"""Reconcile stored snapshot files and warehouse tables against their sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    least,
    lit,
    when,
    zeroifnull,
)

from lintel.schema import STORED_COLUMNS


def snapshot_file_audit(
    objects: DataFrame, sightings: DataFrame, lake_prefix: str = "lake/"
) -> DataFrame:
    """Report ``missing`` or ``empty`` uploads, and ``unexpected`` objects outside the lake.

    Each crawl is expected at ``<snapshot_date>/<area>/<search_id>.parquet``.
    """
    crawl_keys = ["snapshot_date", "area", "search_id"]
    object_key = concat(concat_ws("/", *crawl_keys), lit(".parquet")).alias(
        "object_key"
    )
    expected = sightings.groupBy(*crawl_keys).count().select(object_key, "count")
    stored = objects.filter(~col("object_key").startswith(lake_prefix))
    problem = (
        when(col("size_bytes").isNull(), "missing")
        .when(col("count").isNull(), "unexpected")
        .when(col("size_bytes") == 0, "empty")
    )
    n_rows = zeroifnull("count").alias("n_rows")
    return (
        expected.join(stored, "object_key", "full")
        .select("object_key", problem.alias("problem"), "size_bytes", n_rows)
        .filter(col("problem").isNotNull())
    )


def warehouse_reconcile(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the fingerprints that differ between the warehouse and the lake, with a status.

    A fingerprint is ``missing`` (lake only), ``extra`` (warehouse only), ``different`` (row
    values differ) or ``copies`` (same rows, different duplicate counts). The tables are unioned
    and aggregated rather than joined, so heavily duplicated rows cause no join fan-out.
    """
    n_lake = col("n_lake")
    n_warehouse = col("n_warehouse")
    totals = [F.sum(n_lake).alias("n_lake"), F.sum(n_warehouse).alias("n_warehouse")]
    status = (
        when(n_warehouse == 0, "missing")
        .when(n_lake == 0, "extra")
        .when(col("one_sided"), "different")
        .when(n_lake != n_warehouse, "copies")
    )
    return (
        lake.select(
            *STORED_COLUMNS, lit(1).alias("n_lake"), lit(0).alias("n_warehouse")
        )
        .union(warehouse.select(*STORED_COLUMNS, lit(0), lit(1)))
        .groupBy(*STORED_COLUMNS)
        .agg(*totals)
        .groupBy("finger_print")
        .agg(*totals, bool_or(least(n_lake, n_warehouse) == 0).alias("one_sided"))
        .select("finger_print", status.alias("status"), n_lake, n_warehouse)
        .filter(col("status").isNotNull())
    )
