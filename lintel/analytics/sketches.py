"""Approximate dashboard metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)

from lintel.functions.dates import week_start
from lintel.operators.sightings import filter_priced

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers take at most 16 KB, and give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of size k has a rank error below 3 / k with 99% confidence.
_RANK_ERROR = 3
# A frequent-items sketch that tracks m items has a count error below 3 / m of all rows.
_FREQUENCY_ERROR = 3
# Per-partition sketches are merged into this many groups before the final merge.
_SKETCH_MERGE_GROUPS = 256


def daily_id_sketches(sightings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of listing ids per area and date."""
    return sightings.groupBy("area", "snapshot_date").agg(
        count("*").alias("n_rows"), hll_sketch_agg("id", _REGISTER_BITS).alias("sketch")
    )


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct ids per area from sketches alone."""
    date_window = Window.partitionBy("area").orderBy(unix_date("snapshot_date"))
    sketch_union = hll_union_agg("sketch")
    return sketches.select(
        "area",
        "snapshot_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("n_day"),
        hll_sketch_estimate(sketch_union.over(date_window.rangeBetween(-6, 0))).alias(
            "n_week"
        ),
        hll_sketch_estimate(sketch_union.over(date_window)).alias("n_to_date"),
    )


def weekly_price_quantiles(
    sightings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of all priced sightings per area and week, within about ``rank_error``.

    The KLL sketch stores prices as integers, so each estimate is an actual asking price.
    """
    sketch = kll_sketch_agg_bigint("price", round(_RANK_ERROR / rank_error))
    estimates = kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values())))
    return (
        filter_priced(sightings)
        .groupBy("area", week_start("snapshot_date").alias("week_start"))
        .agg(
            count("*").alias("n_rows"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def find_promoted_listings(sightings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every id in at least ``min_share`` of rows, and none below half that.

    Each task aggregates its ids into a frequent-items sketch, so only sketches are shuffled.
    Estimates never undercount, and overcount by less than a quarter of ``min_share``.
    """
    max_items_tracked = round(4 * _FREQUENCY_ERROR / min_share)
    partial_sketches = (
        sightings.select(
            "id", pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)).alias("part")
        )
        .groupBy("part")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("id"), lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("n_rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_items_tracked)
    )
    estimates = merged.select(inline(top_items).alias("id", "n_estimate"), "n_total")
    return estimates.filter(col("n_estimate") / col("n_total") >= min_share)
