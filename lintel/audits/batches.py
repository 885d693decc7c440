"""Audit batches before loading for data quality issues and fingerprint merge conflicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    row_number,
    struct,
    when,
)

from lintel.functions.fields import finger_print
from lintel.operators.limits import is_too_long
from lintel.operators.merge import with_finger_print
from lintel.operators.profile import head_per_group
from lintel.operators.sightings import SIGHTING_ORDER
from lintel.schema import LISTING_COLUMNS, NUMBER_COLUMNS


def column_quality(sightings: DataFrame) -> DataFrame:
    """Count nulls, placeholders and oversized values per date and listing column in one pass."""

    def build_column_metrics(col_name: str) -> Column:
        is_text = col_name not in NUMBER_COLUMNS
        placeholder = "[]" if col_name == "terms" else "" if is_text else 0
        max_bytes = F.max(octet_length(col_name)) if is_text else lit(None)
        n_too_long = count_if(is_too_long(col_name)) if is_text else lit(0)
        return struct(
            lit(col_name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(col_name).isNull()).alias("n_null"),
            count_if(col(col_name) == placeholder).alias("n_default"),
            max_bytes.cast("bigint").alias("max_bytes"),
            n_too_long.cast("bigint").alias("n_too_long"),
        )

    column_metrics = array(*map(build_column_metrics, LISTING_COLUMNS)).alias("columns")
    daily_metrics = sightings.groupBy("snapshot_date").agg(column_metrics)
    return daily_metrics.select("snapshot_date", inline("columns"))


def find_fingerprint_collisions(sightings: DataFrame, lake: DataFrame) -> DataFrame:
    """Find distinct (id, price) pairs from either table that share a fingerprint."""
    pairs = (
        lake.select("id", "price", lit(True).alias("stored"))
        .union(sightings.select("id", "price", lit(False)))
        .groupBy("id", "price")
        .agg(
            bool_or("stored").alias("in_lake"),
            bool_or(~col("stored")).alias("in_daily"),
        )
    )
    # Window partitions stay small: a fingerprint has at most one pair per possible price length.
    n_pairs = count("*").over(Window.partitionBy("finger_print")).alias("n_pairs")
    return (
        with_finger_print(pairs)
        .select("finger_print", "id", "price", n_pairs, "in_lake", "in_daily")
        .filter(col("n_pairs") > 1)
    )


def find_changes_missed_by_merge(sightings: DataFrame) -> DataFrame:
    """Find listings whose latest state is not captured by the lake row for their fingerprint.

    The reason is a ``collision`` with another listing, a ``price_return`` to a previously
    stored price, or an ``edited`` listing with an unchanged price.
    """
    sort_key = struct(*SIGHTING_ORDER)
    content = struct(*LISTING_COLUMNS[1:])
    listing_prices = sightings.groupBy("price", "id").agg(
        F.min(sort_key).alias("first_at"),
        F.max(sort_key).alias("last_at"),
        (min_by(content, sort_key) != max_by(content, sort_key)).alias("edited"),
    )
    stored_row = F.min(struct("first_at", "id")).over(
        Window.partitionBy(finger_print())
    )
    listing_prices = listing_prices.withColumns(
        {"stored": stored_row, "stated": col("price") > 0}
    )

    # The two most recent positive prices are enough to detect an intervening price change.
    recent_prices = head_per_group(
        listing_prices, ["id", "stated"], [desc("last_at")], n=2
    )
    recency_window = Window.partitionBy("id").orderBy(desc("last_at"))
    older_rows_window = recency_window.rowsBetween(1, Window.unboundedFollowing)
    previous_price_at = F.max(when(col("stated"), col("last_at"))).over(
        older_rows_window
    )
    reason = (
        when(col("stored.id") != col("id"), "collision")
        .when(previous_price_at > col("first_at"), "price_return")
        .when(col("edited"), "edited")
    )
    return recent_prices.select(
        "id",
        when(row_number().over(recency_window) == 1, reason).alias("reason"),
        "price",
        col("stored.first_at.snapshot_date").alias("stored_date"),
        col("last_at.snapshot_date").alias("last_date"),
    ).filter(col("reason").isNotNull())
