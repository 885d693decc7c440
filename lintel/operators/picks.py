"""Deduplicate to one row per key.

These functions use aggregations rather than windows: partial aggregation reduces each task's rows
to one per key before the shuffle, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, xxhash64


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return each key with ``columns`` from its first row by ``order``, plus any aggregates."""
    return _pick_per_key(min_by, rows, keys, order, columns, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return each key with ``columns`` from its last row by ``order``, plus any aggregates."""
    return _pick_per_key(max_by, rows, keys, order, columns, aggregates)


def _pick_per_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if len(order) == len(columns) == 1:
        # Avoiding structs lets numbers and dates use hash aggregation instead of sort aggregation.
        return rows.groupBy(*keys).agg(
            agg_func(*columns, *order).alias(*columns), *extra_aggs
        )
    # Lead with a hash: sorts compare an 8-byte prefix first, and all ids share the same prefix.
    grouped = rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    selected_row = agg_func(struct(*columns), struct(*order)).alias("_picked")
    return grouped.agg(selected_row, *extra_aggs).select(
        *keys, "_picked.*", *aggregates
    )
