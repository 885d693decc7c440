"""Explode rows into integer ranges that may be very large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, chunk: int = 10_000
) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive. Requires ``first <= last``.

    The first chunk, which nearly always covers the whole range, is exploded without a shuffle.
    Later chunks are repartitioned, so a huge range cannot overload a single array or task.
    """
    bounds = df.withColumns({"_from": first.cast("bigint"), "_to": last.cast("bigint")})
    start, end = col("_from"), col("_to")
    extra_chunks = (
        bounds.filter(end - start >= chunk)
        .withColumn("_from", explode(sequence(start + chunk, end, lit(chunk))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    values = sequence(start.cast("int"), least(start + (chunk - 1), end).cast("int"))
    return (
        bounds.unionByName(extra_chunks)
        .withColumn(name, explode(values))
        .drop("_from", "_to")
    )
