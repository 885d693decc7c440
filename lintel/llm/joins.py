"""Join narrow lookup tables to wide DataFrames, broadcasting where possible to avoid a shuffle."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from lintel.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 100


def broadcast_if_small(table: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize the table and add a broadcast hint if it fits within ``BROADCAST_BYTES``.

    Row size is estimated as ``ROW_BYTES`` plus ``extra_bytes``, which must cover any values of
    unbounded length. Larger tables use a shuffle join, where AQE handles skewed keys.
    """
    materialized_df = materialize(table, "lookup")
    estimated_bytes = materialized_df.agg(
        F.sum(coalesce(lit(extra_bytes), lit(0)) + ROW_BYTES)
    ).first()[0]
    return (
        broadcast(materialized_df)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, on: str | Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``rows``, replacing any with the same name.

    ``on`` names a shared join key, or maps each key column of ``table`` to an expression
    over ``rows``. The join is null-safe.
    """
    join_keys = {on: col(on)} if isinstance(on, str) else on
    prefix = "_found_"
    while any(name.lower().startswith(prefix) for name in rows.columns):
        prefix += "_"
    lookup_df = table.toDF(*(prefix + name for name in table.columns))
    conditions = [
        expr.eqNullSafe(col(prefix + name)) for name, expr in join_keys.items()
    ]
    value_columns = {
        name: col(prefix + name) for name in table.columns if name not in join_keys
    }
    joined_df = rows.join(lookup_df, reduce(operator.and_, conditions), how)
    return joined_df.withColumns(value_columns).drop(*lookup_df.columns)


def partition_offsets(rows: DataFrame, part: str, size: Column, name: str) -> DataFrame:
    """Return each numbered partition's offset: the total ``size`` of all preceding partitions.

    Supports global row numbering with a window over one row per partition instead of every row.
    """
    partition_sizes = rows.groupBy(part).agg(F.sum(size).alias(name))
    offset = F.sum(name).over(Window.orderBy(part)) - col(name)
    return broadcast_if_small(partition_sizes.withColumn(name, offset))
