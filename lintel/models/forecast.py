"""Forecast monthly median asking prices by bedroom count.

Each bedroom count has its own log-price intercept. Trend and annual seasonality are pooled across
bedroom counts, since most have too few listings per month to estimate them separately.
"""

import math
from collections.abc import Iterable
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    current_date,
    exp,
    explode,
    lit,
    log,
    median,
    months_between,
    row_number,
    sequence,
    sin,
    sqrt,
    trunc,
    zeroifnull,
)

from lintel.analytics.trends import monthly_prices
from lintel.functions.dates import month_number
from lintel.sources.scratch import materialize

# Prior standard deviations, in log price, of the annual trend and the two seasonal coefficients.
# Short or sparse histories shrink towards a flat forecast.
_PRIOR_STDDEVS = np.array([0.05, 0.02, 0.02])
# Prior standard deviation of a single listing's log price, weighted as one monthly observation.
_PRIOR_NOISE = 0.5
# Months below this fraction of the median monthly volume cannot be the default forecast origin.
_LOW_VOLUME_FRACTION = 0.1
# Age at which weights halve. Recent prices get full weight, and those dated 1970 almost none.
_DECAY_MONTHS = 120


def price_forecast(
    listings: DataFrame,
    months_ahead: int = 6,
    coverage: float = 0.8,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast the median price, prediction interval and trend per bedroom count and month.

    The model is fitted on all months up to and including that of ``as_of``, and the forecast
    starts the month after. ``n_after_as_of`` counts prices in later months across all bedroom
    counts. ``as_of`` defaults to the latest month up to today with at least 10% of the median
    monthly volume, so mistyped dates do not shift the forecast origin.

    The interval should contain the month's actual median with probability about ``coverage``. It
    is wider for rare bedroom counts and longer horizons.
    """
    medians = materialize(monthly_prices(listings), "history")
    last_month = trunc(lit(as_of or _latest_high_volume_month(medians)), "month")
    age = months_between(last_month, "month_start")
    weight = col("n_prices") / (1 + (age / _DECAY_MONTHS) ** 4)
    history = medians.filter(age >= 0).withColumns(
        {"y": log("median_price"), "weight": weight}
    )
    n_after_as_of = medians.filter(age < 0).agg(zeroifnull(F.sum("n_prices")))
    effects, covariance, noise_variance = _fit_shared_effects(history)

    bedroom_stats = history.groupBy("bedrooms").agg(
        F.sum("n_prices").alias("n_history"),
        count("*").alias("n_months"),
        _weighted_mean(col("y")).alias("level"),
        array(*map(_weighted_mean, _calendar_terms())).alias("centre"),
    )
    future = bedroom_stats.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(months_ahead)))
    )
    future = future.withColumn(
        "month_start", add_months(last_month, col("months_ahead"))
    )
    centred_terms = [
        term - col("centre")[i] for i, term in enumerate(_calendar_terms())
    ]
    log_forecast = col("level") + _dot_product(centred_terms, effects)
    sampling_variance = noise_variance * (col("n_months") + 1) / col("n_history")
    variance = sampling_variance + _dot_product(
        centred_terms, [_dot_product(centred_terms, row) for row in covariance]
    )
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * sqrt(variance)
    return future.select(
        "bedrooms",
        "month_start",
        "months_ahead",
        exp(log_forecast).alias("forecast_price"),
        exp(log_forecast - margin).alias("low_price"),
        exp(log_forecast + margin).alias("high_price"),
        lit(math.expm1(effects[0])).alias("annual_growth"),
        "n_history",
        n_after_as_of.scalar().alias("n_after_as_of"),
    )


def _latest_high_volume_month(medians: DataFrame) -> date:
    history = medians.filter(col("month_start") <= current_date())
    volumes = history.groupBy("month_start").agg(F.sum("n_prices").alias("n"))
    high_volume = volumes.filter(
        col("n") >= _LOW_VOLUME_FRACTION * volumes.agg(median("n")).scalar()
    )
    return high_volume.agg(coalesce(F.max("month_start"), current_date())).first()[0]


def _calendar_terms() -> list[Column]:
    years = month_number("month_start") / 12
    return [years, sin(math.tau * years), cos(math.tau * years)]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def _dot_product(
    columns: Iterable[Column], factors: Iterable[Column | float]
) -> Column:
    return sum((column * factor for column, factor in zip(columns, factors)), lit(0.0))


def _fit_shared_effects(
    history: DataFrame,
) -> tuple[list[float], list[list[float]], float]:
    """Estimate trend and seasonal coefficients, their covariance and per-listing noise variance.

    The fit runs on the driver from a 4x4 matrix of weighted cross-products.
    """
    bedroom_window = Window.partitionBy("bedrooms")
    weight = col("weight")
    values = [*_calendar_terms(), col("y")]
    group_weight = F.sum(weight).over(bedroom_window)
    centred = [
        value - F.sum(value * weight).over(bedroom_window) / group_weight
        for value in values
    ]
    centred_col = col("centred")
    indices = range(len(values))
    products = [
        zeroifnull(F.sum(weight * centred_col[i] * centred_col[j]))
        for i in indices
        for j in indices
    ]
    has_earlier = row_number().over(bedroom_window.orderBy("month_start")) > 1
    sums, degrees_of_freedom = (
        history.select(
            weight, array(*centred).alias("centred"), has_earlier.alias("has_earlier")
        )
        .agg(array(*products), count_if("has_earlier"))
        .first()
    )
    sums = np.reshape(sums, (len(values), len(values)))
    gram = sums[:-1, :-1]
    moments = sums[:-1, -1]
    total_ss = sums[-1, -1]

    residual_ss = max(total_ss - moments @ np.linalg.pinv(gram) @ moments, 0.0)
    noise_variance = (residual_ss + _PRIOR_NOISE**2) / (
        max(degrees_of_freedom - len(gram), 0) + 1
    )
    covariance = np.linalg.inv(gram / noise_variance + np.diag(_PRIOR_STDDEVS**-2))
    return (
        (covariance @ moments / noise_variance).tolist(),
        covariance.tolist(),
        float(noise_variance),
    )
