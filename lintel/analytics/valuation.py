"""Value individual listings against comparable homes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_date, when

from lintel.operators.lookup import lookup
from lintel.operators.profile import head_per_group
from lintel.operators.quantiles import exact_median
from lintel.operators.sightings import (
    current_prices,
    first_sightings,
    latest_sightings,
    filter_priced,
    with_on_offer,
)
from lintel.sources.scratch import materialize

# Agents enter small placeholder amounts for price-on-application listings.
MIN_VALID_PRICE = 1000


def best_value_listings(sightings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each area's ``top_n`` active listings by lowest price per bedroom, then by id."""
    detail_cols = ["address", "price", "bedrooms"]
    latest = latest_sightings(
        sightings, ["area", "search_id", "snapshot_date", *detail_cols]
    )
    candidates = (
        with_on_offer(latest, sightings)
        .filter(
            col("on_offer") & (col("bedrooms") > 0) & (col("price") >= MIN_VALID_PRICE)
        )
        .withColumn("price_per_bedroom", col("price") / col("bedrooms"))
    )
    top_listings = head_per_group(
        candidates, ["area"], ["price_per_bedroom", "id"], top_n, "place"
    )
    return top_listings.select("area", "place", "id", *detail_cols, "price_per_bedroom")


def find_price_outliers(
    sightings: DataFrame, max_mads: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find current prices more than ``max_mads`` median absolute deviations from the peer median.

    Peers share the same area and bedroom count. Medians are robust to the data entry errors
    being detected, which would distort a mean and standard deviation.
    """
    peer_keys = ["area", "bedrooms"]
    homes = materialize(current_prices(sightings, *peer_keys), "homes")
    medians = exact_median(homes, peer_keys, "price", "median_price")
    medians = medians.filter(col("n_values") >= min_peers).select(
        *peer_keys, "median_price"
    )
    homes = lookup(homes, materialize(medians, "medians"), peer_keys)
    deviation = col("price") - col("median_price")
    peer_mads = exact_median(homes, peer_keys, F.abs(deviation), "mad").filter(
        col("mad") > 0
    )
    direction = when(deviation > 0, "high").otherwise("low").alias("direction")
    return (
        lookup(homes, peer_mads.select(*peer_keys, "mad"), peer_keys)
        .filter(F.abs(deviation) > max_mads * col("mad"))
        .select("id", *peer_keys, "price", "median_price", "mad", direction)
    )


def comparable_listings(sightings: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Compare each listing's first price with the mean of recently listed comparable homes.

    To avoid a pairwise self-join, daily totals per peer group are summed over the lookback
    window, and each listing's own contribution is subtracted from the rolling total.
    """
    peer_keys = ["area", "bedrooms", "bathrooms"]
    homes = first_sightings(
        filter_priced(sightings), [*peer_keys, "snapshot_date", "price"]
    )
    homes = homes.withColumnRenamed("snapshot_date", "first_seen")
    date_window = Window.partitionBy(*peer_keys).orderBy(unix_date("first_seen"))
    lookback_window = date_window.rangeBetween(-lookback_days, 0)
    rolling_totals = homes.groupBy(*peer_keys, "first_seen").agg(
        (F.sum(count("*")).over(lookback_window) - 1).alias("n_comparables"),
        F.sum(F.sum(col("price").cast("decimal(38,0)")))
        .over(lookback_window)
        .alias("total"),
    )
    peer_mean = try_divide(
        (col("total") - col("price")).cast("double"), "n_comparables"
    )
    return lookup(homes, rolling_totals, [*peer_keys, "first_seen"]).select(
        "id",
        "first_seen",
        "price",
        "n_comparables",
        peer_mean.alias("comparable_price"),
        (col("price") / peer_mean).alias("price_ratio"),
    )
