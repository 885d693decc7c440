"""Skew-tolerant lookup join, for data where one join key may hold a third of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which has a bounded number of rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise
    splits each skewed partition of ``df`` across tasks. However, AQE only splits a join that
    reads directly from two shuffles. A table just aggregated by the same keys would reuse its
    partitioning, leaving the hot key in one task. Null-safe equality hashes expressions other
    than the bare keys, which forces a shuffle on both sides and makes the split possible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*key_aliases.values())
