"""Listing history: price changes, reductions, additions and removals.

Sightings are reduced to one row per listing and day before any window is applied. This limits
skew: even a promoted listing that appears in every crawl contributes at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    first,
    lag,
    lead,
    lit,
    row_number,
    stack,
    when,
)

from lintel.operators.lookup import lookup
from lintel.operators.picks import first_per_key, last_per_key
from lintel.operators.quantiles import exact_median
from lintel.operators.sightings import crawl_calendar, filter_priced
from lintel.sources.scratch import materialize


def price_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per listing, with each price valid until the next."""
    daily_prices = last_per_key(
        filter_priced(sightings), ["id", "snapshot_date"], ["row_id"], ["price"]
    )
    listing_window = Window.partitionBy("id").orderBy("snapshot_date")
    return (
        daily_prices.withColumn("previous_price", lag("price").over(listing_window))
        .filter(~col("price").eqNullSafe(col("previous_price")))
        .select(
            "id",
            row_number().over(listing_window).alias("version_no"),
            "price",
            "previous_price",
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(listing_window).alias("valid_to"),
        )
    )


def crawl_changes(sightings: DataFrame) -> DataFrame:
    """Return listings ``added``, ``removed`` or ``repriced`` since each search's previous crawl."""
    crawl_keys = ["search_id", "snapshot_date"]
    deduped = last_per_key(sightings, [*crawl_keys, "id"], ["row_id"], ["price"])
    # Emit each row twice: as the new side of its crawl's diff and the old side of the next one.
    diff_sides = stack(
        lit(2),
        *("snapshot_date", "previous_date", lit(None), "price"),
        *("next_date", "snapshot_date", "price", lit(None)),
    ).alias("snapshot_date", "previous_date", "old_price", "new_price")
    diff_keys = [*crawl_keys, "id", "previous_date"]
    old_price = F.max("old_price")
    new_price = F.max("new_price")
    change_type = (
        when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .when(old_price != new_price, "repriced")
    )
    return (
        lookup(deduped, crawl_calendar(sightings), crawl_keys)
        .select("search_id", "id", diff_sides)
        .dropna(subset=["snapshot_date", "previous_date"])
        .groupBy(*diff_keys)
        .agg(
            change_type.alias("change"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .filter(col("change").isNotNull())
    )


def price_reductions(sightings: DataFrame) -> DataFrame:
    """Summarize the count, size and timing of cuts from the first price, per area and bedrooms."""
    group_keys = ["area", "bedrooms"]
    daily_keys = ["id", "snapshot_date"]
    value_cols = [*group_keys, "price"]
    daily_prices = first_per_key(
        filter_priced(sightings), daily_keys, ["row_id"], value_cols, low=F.min("price")
    )
    first_price = first("price").over(Window.partitionBy("id").orderBy("snapshot_date"))
    listings = first_per_key(
        daily_prices.withColumn(
            "cut_date", when(col("low") < first_price, col("snapshot_date"))
        ),
        ["id"],
        ["snapshot_date"],
        value_cols,
        low=F.min("low"),
        wait=datediff(F.min("cut_date"), F.min("snapshot_date")),
    )
    cut_ratio = when(
        col("low") < col("price"), (col("price") - col("low")) / col("price")
    )
    listings = materialize(
        listings.select(*group_keys, "wait", cut_ratio.alias("cut")), "cuts"
    )
    mean_days_to_cut = listings.groupBy(*group_keys).agg(
        avg("wait").alias("mean_wait_days")
    )
    return (
        exact_median(listings, group_keys, "cut", "median_cut")
        .join(mean_days_to_cut, group_keys)
        .withColumnsRenamed({"n_rows": "n_listings", "n_values": "n_reduced"})
        .drop("mean")
    )
