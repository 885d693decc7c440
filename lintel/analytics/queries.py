"""Entry points that run each market report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lintel.analytics import (
    duplicates,
    history,
    prices,
    sketches,
    supply,
    trends,
    valuation,
)
from lintel.sources.inputs import read_input, read_lake, read_sightings
from lintel.sources.scratch import scratch_folder
from lintel.sources.tables import publish


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and mean asking price per bedroom count in the lake table."""
    return prices.price_stats(read_lake(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series of mean asking price by bedroom count."""
    return prices.chart_series(read_lake(spark, data_dir))


def first_seen_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per bedroom count, ordered by first appearance in the input."""
    return prices.price_stats_in_input_order(read_sightings(spark, data_dir))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of current asking prices per area and bedroom count."""
    return prices.price_percentiles(read_sightings(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per area and GBP 50,000 asking price band."""
    return prices.price_histogram(read_sightings(spark, data_dir))


def postcode_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each area's postcode districts by median asking price."""
    return prices.postcode_prices(read_sightings(spark, data_dir))


def tag_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium associated with each tag."""
    return prices.tag_prices(read_sightings(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard summary table of prices overall, per county and per area."""
    areas = read_input(spark, data_dir, "areas")
    summary = prices.dashboard_cube(read_sightings(spark, data_dir), areas)
    return publish(summary, scratch_folder(spark, "dashboard"))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prices by bedrooms, with month-over-month and year-over-year ratios."""
    return trends.monthly_price_trend(read_lake(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per area from same-listing price changes."""
    return trends.matched_price_index(read_sightings(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's asking prices with their validity intervals."""
    return history.price_history(read_sightings(spark, data_dir))


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings added, removed or repriced between consecutive crawls of a search."""
    return history.crawl_changes(read_sightings(spark, data_dir))


def price_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, timing and size of price reductions by area and bedrooms."""
    return history.price_reductions(read_sightings(spark, data_dir))


def market_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and median price of active listings per area as of each Sunday."""
    return supply.market_as_of(read_sightings(spark, data_dir))


def weekly_stock_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and removed listings per area and week."""
    return supply.weekly_stock_flow(read_sightings(spark, data_dir))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each area's listings still active, by days on market."""
    return supply.time_on_market_curve(read_sightings(spark, data_dir))


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten active listings with the lowest price per bedroom in each area."""
    return valuation.best_value_listings(read_sightings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asking prices that are outliers in their peer group and likely data entry errors."""
    return valuation.find_price_outliers(read_sightings(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each listing against comparable homes first seen in the preceding four weeks."""
    return valuation.comparable_listings(read_sightings(spark, data_dir))


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate listing pairs by fuzzy address matching."""
    return duplicates.find_similar_addresses(read_sightings(spark, data_dir))


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map listing ids to homes, with each home's first and last seen dates across relistings."""
    return duplicates.find_relisted_homes(read_sightings(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per area by day, week and to date, from persisted sketches."""
    daily_sketches = sketches.daily_id_sketches(read_sightings(spark, data_dir))
    return sketches.estimate_distinct_listings(
        publish(daily_sketches, scratch_folder(spark, "sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly price quantiles per area over all sightings."""
    return sketches.weekly_price_quantiles(read_sightings(spark, data_dir))


def approx_promoted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings estimated to account for at least 0.1% of all search results."""
    return sketches.find_promoted_listings(read_sightings(spark, data_dir))
