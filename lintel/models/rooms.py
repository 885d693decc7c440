"""The simple price model: asking price as a linear function of the room counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from lintel.analytics.trends import dated_prices
from lintel.models.least_squares import (
    SUMS,
    coefficients,
    fitted_value,
    normal_equation_sums,
    aggregate_by_room_counts,
)
from lintel.operators.lookup import lookup
from lintel.operators.sightings import latest_sightings, filter_priced
from lintel.schema import ROOM_COLUMNS
from lintel.sources.scratch import materialize
from lintel.sources.tables import Table, publish

COEFFICIENTS = ("intercept", "per_bedroom", "per_bathroom", "per_livingroom")


def fit_rooms_model(listings: DataFrame, path: str) -> DataFrame:
    """Fit the model to the distinct priced listings, and store it as a single-row table.

    The row also has ``n_rows``, ``rmse`` and ``r2``. The metrics are derived from the mean and
    variance per combination of room counts, so the listings are scanned only once.
    """
    room_stats = materialize(
        aggregate_by_room_counts(filter_priced(listings).distinct(), [], col("price")),
        "cells",
    )
    coeffs, mean = (
        normal_equation_sums(room_stats, [])
        .select(coefficients(), col("x0y") / col("n"))
        .first()
    )
    coeffs = lit(coeffs).cast("array<double>")

    def sum_squared_errors(prediction: Column) -> Column:
        return F.sum(col("n") * (col("variance") + F.pow(col("mean") - prediction, 2)))

    sse = sum_squared_errors(fitted_value(coeffs))
    model = room_stats.agg(
        zeroifnull(F.sum("n")).alias("n_rows"),
        *[coeffs[i].alias(name) for i, name in enumerate(COEFFICIENTS)],
        sqrt(sse / F.sum("n")).alias("rmse"),
        (1 - try_divide(sse, sum_squared_errors(lit(mean)))).alias("r2"),
    )
    return publish(model, path)


def score_with_rooms_model(
    spark: SparkSession, listings: DataFrame, path: str
) -> DataFrame:
    """Add ``expected_price`` using the model stored at ``path``."""
    coeffs = Table(spark, path).read().select(array(*COEFFICIENTS)).scalar()
    return listings.withColumn("expected_price", fitted_value(coeffs))


def expected_prices_by_area(sightings: DataFrame, min_train: int = 10) -> DataFrame:
    """Fit a log price model per area and score every listing, including unpriced ones."""
    listings = latest_sightings(sightings, ["area", "price", *ROOM_COLUMNS])
    sums = normal_equation_sums(
        aggregate_by_room_counts(filter_priced(listings), ["area"], log("price")),
        ["area"],
    )
    area_models = sums.select("area", "n", coefficients().alias("fit"))
    expected = when(col("n") >= min_train, exp(fitted_value(col("fit"))))
    return lookup(listings, area_models, ["area"], "left").select(
        "id",
        "area",
        "price",
        zeroifnull("n").alias("n_train"),
        expected.alias("expected_price"),
        when(col("price") > 0, try_divide("price", expected)).alias("price_ratio"),
    )


def backtest_rooms_model(listings: DataFrame, min_train: int = 100) -> DataFrame:
    """Return each month's errors for a model and a mean baseline fitted to all earlier months.

    Running totals of the monthly sums give every month's fit without rescanning the rows.
    """
    prices = (
        dated_prices(listings).distinct().select("month_start", "price", *ROOM_COLUMNS)
    )
    prices = materialize(prices, "backtest")
    monthly = normal_equation_sums(
        aggregate_by_room_counts(prices, ["month_start"], col("price")), ["month_start"]
    )
    # An unpartitioned window is safe here: there is only one row per month.
    prior_months = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    monthly_models = (
        monthly.select(
            "month_start",
            *[F.sum(name).over(prior_months).alias(name) for name in SUMS],
        )
        .filter(col("n") >= min_train)
        .select(
            "month_start",
            col("n").alias("n_train"),
            (col("x0y") / col("n")).alias("mean"),
            coefficients().alias("fit"),
        )
    )
    error = col("price") - fitted_value(col("fit"))
    return (
        lookup(prices, monthly_models, ["month_start"])
        .groupBy("month_start", "n_train")
        .agg(
            count("*").alias("n_test"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(col("price") - col("mean"))).alias("baseline_mae"),
        )
        .filter(col("mae").isNotNull())
    )
