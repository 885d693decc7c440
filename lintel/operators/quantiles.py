"""Compute exact quantiles per group without loading or sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    floor,
    log1p,
    signum,
    try_divide,
    when,
)

from lintel.operators.lookup import lookup

# Bands are log-scale histogram buckets, each 0.2% wide. About 45,000 cover all 64-bit integers.
_BANDS_PER_LOG_UNIT = 512


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with ``n_rows``, ``n_values``, ``mean`` and each named quantile.

    For n sorted non-null values, quantile q is at position q * (n - 1), linearly interpolated
    between adjacent values. It is null for a group with no non-null values.

    Value counts are aggregated into narrow bands. Cumulative counts identify the bands that
    contain a target rank, and only those bands are sorted.
    """
    counts = df.withColumn("_value", _to_column(value)).groupBy(*keys, "_value").count()
    signed_log = signum("_value") * log1p(F.abs(col("_value").cast("double")))
    counts = counts.withColumn("_band", floor(signed_log * _BANDS_PER_LOG_UNIT))

    positions = {name: q * (col("n_values") - 1) for name, q in quantiles.items()}
    ranks = [
        round_func(pos) for pos in positions.values() for round_func in (floor, ceil)
    ]
    is_target = array_contains(array(*map(_contains_rank, ranks)), True) | (
        col("n_values") == 0
    )
    bands = _ranked_bands(counts, keys).filter(is_target).drop("count")

    band_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    ranked = lookup(counts, bands, [*keys, "_band"]).withColumn(
        "_below", col("_below") + F.sum("count").over(band_window) - col("count")
    )
    return ranked.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in ("n_rows", "n_values", "mean")],
        *[_interpolate(pos).alias(name) for name, pos in positions.items()],
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column | str, name: str
) -> DataFrame:
    """Run :func:`exact_quantiles` for the median only, returned in column ``name``."""
    return exact_quantiles(df, keys, value, {name: 0.5})


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _ranked_bands(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each band's value count, the cumulative count of lower bands, and group totals."""
    bands = counts.groupBy(*keys, "_band").agg(
        F.sum("count").alias("_rows"),
        F.sum(when(col("_value").isNotNull(), col("count")).otherwise(0)).alias(
            "count"
        ),
        F.sum(col("_value").cast("double") * col("count")).alias("_total"),
    )
    window = Window.partitionBy(*keys)
    return bands.select(
        *keys,
        "_band",
        "count",
        (F.sum("count").over(window.orderBy("_band")) - col("count")).alias("_below"),
        F.sum("_rows").over(window).alias("n_rows"),
        F.sum("count").over(window).alias("n_values"),
        try_divide(F.sum("_total").over(window), F.sum("count").over(window)).alias(
            "mean"
        ),
    )


def _contains_rank(rank: Column) -> Column:
    return (col("_below") <= rank) & (rank < col("_below") + col("count"))


def _interpolate(position: Column) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(when(_contains_rank(rank), col("_value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
