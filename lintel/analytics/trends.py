"""Monthly and weekly price trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    first,
    lag,
    log,
    when,
    zeroifnull,
)

from lintel.functions.dates import month_number, month_start, strict_date, week_start
from lintel.operators.picks import last_per_key
from lintel.operators.quantiles import exact_median
from lintel.operators.sightings import SIGHTING_ORDER, filter_priced


def dated_prices(listings: DataFrame) -> DataFrame:
    """Filter to priced rows with a valid ``listed_date`` and add that date's ``month_start``."""
    month = month_start(strict_date(col("listed_date")))
    return (
        filter_priced(listings)
        .withColumn("month_start", month)
        .dropna(subset=["month_start"])
    )


def monthly_prices(listings: DataFrame) -> DataFrame:
    """Compute the count, mean and median of deduplicated asking prices per bedrooms and month."""
    deduped = dated_prices(
        listings.select("id", "price", "bedrooms", "listed_date")
    ).distinct()
    return exact_median(
        deduped, ["bedrooms", "month_start"], "price", "median_price"
    ).select(
        "bedrooms",
        "month_start",
        col("n_values").alias("n_prices"),
        col("mean").alias("mean_price"),
        "median_price",
    )


def monthly_price_trend(listings: DataFrame) -> DataFrame:
    """Return :func:`monthly_prices` with month-over-month and year-over-year median ratios."""
    month_window = Window.partitionBy("bedrooms").orderBy(month_number("month_start"))

    def compute_median_ratio(lag_months: int) -> Column:
        prior_median = first("median_price").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return col("median_price") / prior_median

    ratios = {
        "month_ratio": compute_median_ratio(1),
        "year_ratio": compute_median_ratio(12),
    }
    return monthly_prices(listings).withColumns(ratios)


def matched_price_index(sightings: DataFrame) -> DataFrame:
    """Compute a chained index (base 100) per area from listings priced in two consecutive weeks.

    Each listing is compared only with itself, so changes in the listing mix do not move the index.
    """
    weekly_prices = last_per_key(
        filter_priced(sightings).withColumn("week_start", week_start("snapshot_date")),
        ["area", "id", "week_start"],
        SIGHTING_ORDER,
        ["price"],
    )
    listing_window = Window.partitionBy("area", "id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(listing_window)) == 7
    log_change = when(
        is_consecutive, log(col("price") / lag("price").over(listing_window))
    )
    weekly_changes = (
        weekly_prices.withColumn("change", log_change)
        .groupBy("area", "week_start")
        .agg(count("change").alias("n_matched"), avg("change").alias("change"))
    )
    cumulative_change = F.sum(zeroifnull("change")).over(
        Window.partitionBy("area").orderBy("week_start")
    )
    index_cols = {
        "week_ratio": exp("change"),
        "price_index": 100 * exp(cumulative_change),
    }
    return weekly_changes.withColumns(index_cols).drop("change")
