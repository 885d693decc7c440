"""A monthly price index adjusted for the changing mix of listing locations and sizes.

The model is ln(price) = stratum effect + month effect, where a stratum is a place and a bedroom
count. The number of strata grows with the data, so their fixed effects are eliminated in Spark
by demeaning within each stratum. This leaves one equation per month, regardless of data volume.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, log, struct

from lintel.analytics.trends import dated_prices
from lintel.functions.text import place

_EQUATION_SCHEMA = "month date, other date, link double, n_rows double, excess double"


def mix_adjusted_index(listings: DataFrame) -> DataFrame:
    """Return each month's row count and price index, with the latest month as base 100.

    The index is null for a month not connected to the latest by a chain of shared strata.
    """
    equations = (
        _month_equations(dated_prices(listings).distinct()).toArrow().to_pydict()
    )
    months = sorted(set(equations["month"]))
    month_to_idx = {month: i for i, month in enumerate(months)}
    row_idx, col_idx = (
        [month_to_idx[month] for month in equations[name]]
        for name in ("month", "other")
    )

    adjacency = np.zeros((len(months), len(months)))
    adjacency[row_idx, col_idx] = equations["link"]
    counts, residual_sums = (
        np.bincount(row_idx, equations[name], len(months))
        for name in ("n_rows", "excess")
    )
    index_rows = [
        (month, int(count), None if np.isnan(effect) else float(100 * np.exp(effect)))
        for month, count, effect in zip(
            months, counts, _month_effects(adjacency, residual_sums)
        )
    ]
    schema = "month_start date, n_rows bigint, price_index double"
    return listings.sparkSession.createDataFrame(index_rows, schema)


def _month_equations(prices: DataFrame) -> DataFrame:
    """Build the normal equations for the month effects.

    ``link`` is the weight between two months from their shared strata. ``excess`` is the sum
    of a month's log price residuals from the stratum means.
    """
    cells = prices.groupBy(
        place(col("address")).alias("place"), "bedrooms", "month_start"
    ).agg(F.count("*").alias("n"), F.sum(log("price")).alias("total"))
    strata = cells.groupBy("place", "bedrooms").agg(
        collect_list(struct("month_start", "n", "total")).alias("cells")
    )
    return (
        strata.select("cells")
        .mapInArrow(_eliminate_strata, _EQUATION_SCHEMA)
        .groupBy("month", "other")
        .agg(*[F.sum(name).alias(name) for name in ("link", "n_rows", "excess")])
    )


def _eliminate_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's contribution to the month equations, computed as a matrix product."""
    for batch in batches:
        cells = batch.column("cells")
        month, n, total = map(np.asarray, cells.flatten().flatten())
        months, month_idx = np.unique(month, return_inverse=True)
        stratum_idx = cells.value_parent_indices().to_numpy()
        counts = np.zeros((len(cells), len(months)))
        counts[stratum_idx, month_idx] = n
        shares = counts / counts.sum(axis=1, keepdims=True)

        adjacency = shares.T @ counts
        residual_sums = (
            np.bincount(month_idx, total) - np.bincount(stratum_idx, total) @ shares
        )
        row_idx, col_idx = np.nonzero(adjacency)
        yield pa.record_batch(
            {
                "month": months[row_idx],
                "other": months[col_idx],
                "link": adjacency[row_idx, col_idx],
                "n_rows": np.where(row_idx == col_idx, counts.sum(axis=0)[row_idx], 0),
                "excess": np.where(row_idx == col_idx, residual_sums[row_idx], 0),
            }
        )


def _month_effects(adjacency: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
    """Solve for each month's effect relative to the last month, or NaN if not connected to it."""
    connected = np.arange(len(adjacency)) == len(adjacency) - 1
    while (frontier := adjacency[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    effects = np.where(connected, 0.0, np.nan)
    free_idx = np.flatnonzero(connected)[:-1]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], residual_sums[free_idx]
    )
    return effects
