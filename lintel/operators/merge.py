"""Identify the rows of a batch that are not yet in the target table.

Merges are insert-only: matched rows are never updated. With the fingerprint as the merge key,
a row is inserted for each new listing and for each new asking price.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, struct, xxhash64

from lintel.functions.fields import finger_print
from lintel.operators.lookup import lookup

ON_FINGER_PRINT = "source.finger_print = target.finger_print"
ON_ID_AND_PRICE = "source.id = target.id AND source.price = target.price"

# Maximum number of 8-byte hashes to broadcast: about 250 MB as an in-memory hash table.
MAX_BROADCAST_KEYS = 5_000_000


def with_finger_print(listings: DataFrame) -> DataFrame:
    """Add or recompute ``finger_print``."""
    return listings.withColumn("finger_print", finger_print())


def prefilter_target(
    target: DataFrame, source: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter the target to a superset of the rows whose fingerprint appears in the source.

    A daily batch is much smaller than the full history. If it has at most ``max_keys`` rows, its
    fingerprint hashes are broadcast and the target is filtered without a shuffle. Otherwise the
    target is returned unfiltered, and the merge shuffles its fingerprints.
    """
    if source.count() > max_keys:
        return target
    key_hash = xxhash64("finger_print")
    source_hashes = broadcast(source.select(key_hash.alias("_hash")).distinct())
    return target.join(source_hashes, key_hash == col("_hash"), "left_semi")


def unmatched_rows(
    source: DataFrame, target: DataFrame, condition: str = ON_FINGER_PRINT
) -> DataFrame:
    """Return the source rows that match no target row, preserving duplicates.

    ``condition`` is a SQL expression over the aliases ``source`` and ``target``. It must be an
    equi-join condition; otherwise every pair of rows would be compared.
    """
    tokens = set(re.findall(r"\w+", condition.lower()))
    join_columns = [
        name for name in target.columns if name.lower() in tokens
    ] or target.columns
    # Deduplicate the target on the join columns before any shuffle. Grouping by a struct gives
    # the join its own shuffle, so that skewed source keys can be split (see lookup).
    target_keys = (
        target.select(struct(*join_columns).alias("key")).distinct().select("key.*")
    )
    if condition not in (ON_FINGER_PRINT, ON_ID_AND_PRICE):
        _require_equi_join(source, target_keys, condition)
    return _anti_join(source, target_keys, condition)


def _anti_join(source: DataFrame, target: DataFrame, condition: str) -> DataFrame:
    return source.alias("source").join(
        target.alias("target"), expr(condition), "left_anti"
    )


def _require_equi_join(source: DataFrame, target: DataFrame, condition: str) -> None:
    """Plan the join on empty DataFrames with the same schemas and reject a nested loop join."""
    empty_dfs = (
        df.sparkSession.createDataFrame([], df.schema) for df in (source, target)
    )
    plan = (
        _anti_join(*empty_dfs, condition)._jdf.queryExecution().sparkPlan().toString()
    )
    if "NestedLoopJoin" in plan:
        raise ValueError(f"no equality between source and target in: {condition}")


def unmatched_in_date_order(
    batches: DataFrame, target: DataFrame, date_col: str
) -> DataFrame:
    """Return the rows that merging the batches on fingerprint, in date order, would insert.

    For each fingerprint missing from the target, these are the rows from its earliest date.
    All dates are processed together, so the target is scanned only once.
    """
    # Target rows get a null date, so one aggregation finds both the earliest date of each
    # fingerprint and whether it already exists in the target.
    all_keys = batches.select("finger_print", date_col).unionByName(
        target.select("finger_print"), allowMissingColumns=True
    )
    new_keys = (
        all_keys.groupBy("finger_print")
        .agg(
            F.min(date_col).alias(date_col),
            bool_or(col(date_col).isNull()).alias("_held"),
        )
        .filter(~col("_held"))
    )
    return lookup(batches, new_keys, ["finger_print", date_col], "left_semi")
