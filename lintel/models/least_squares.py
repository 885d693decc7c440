"""Grouped ordinary least squares regression on room counts.

A fit needs only a few sufficient statistics, which Spark aggregates in one pass. Room counts are
integers, so their sums are exact and singular systems are detected without a tolerance.
"""

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from lintel.schema import ROOM_COLUMNS

_TERMS = range(1 + len(ROOM_COLUMNS))
_PAIRS = tuple(combinations_with_replacement(_TERMS, 2))

SUMS = ("n", *[f"x{i}x{j}" for i, j in _PAIRS], *[f"x{i}y" for i in _TERMS])


def aggregate_by_room_counts(
    df: DataFrame, keys: Sequence[str], target: Column
) -> DataFrame:
    """Compute the target's count, mean and variance per group and combination of room counts."""
    return df.groupBy(*keys, *ROOM_COLUMNS).agg(
        count("*").alias("n"),
        avg(target).alias("mean"),
        var_pop(target).alias("variance"),
    )


def normal_equation_sums(room_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the :data:`SUMS` for each group. The sums are additive across groups."""
    terms = [lit(1), *map(col, ROOM_COLUMNS)]
    decimal_n = col("n").cast("decimal(38,0)")
    summands = [
        col("n"),
        *[decimal_n * terms[i] * terms[j] for i, j in _PAIRS],
        *[col("mean") * col("n") * term for term in terms],
    ]
    return room_stats.groupBy(*keys).agg(
        *[F.sum(expr).alias(name) for name, expr in zip(SUMS, summands)]
    )


def coefficients() -> Column:
    """Solve a row of :data:`SUMS` for the intercept and three slopes, or null if singular."""
    equations = [
        struct(
            array(*[f"x{min(i, j)}x{max(i, j)}" for j in _TERMS]).alias("left"),
            col(f"x{i}y").alias("right"),
        )
        for i in _TERMS
    ]
    solve_udf = arrow_udf(_solve_batch, ArrayType(DoubleType()))
    return solve_udf(when(col("n") > 0, array(*equations)))


def fitted_value(coeffs: Column) -> Column:
    """Compute a row's fitted value from its room counts and an array of :func:`coefficients`."""
    terms = [coeffs[i] * col(room) for i, room in enumerate(ROOM_COLUMNS, start=1)]
    return reduce(operator.add, terms, coeffs[0])


def _solve_batch(systems: pa.Array) -> pa.Array:
    solutions = [_solve(system) if system else None for system in systems.to_pylist()]
    return pa.array(solutions, pa.list_(pa.float64()))


def _solve(equations: list[dict]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination in exact fractions, returning None if singular.

    No row swaps are needed: in normal equations, a zero pivot implies linear dependence.
    """
    rows = [[*map(Fraction, eq["left"]), Fraction(eq["right"])] for eq in equations]
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return None
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in rows
        ]
        rows[i] = pivot_row
    return [float(row[-1]) for row in rows]
