"""Asking price statistics by bedroom count, location and tag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    pmod,
    rank,
    row_number,
    transform,
    trim,
    when,
)

from lintel.functions.terms import parse_terms
from lintel.functions.text import postcode_district
from lintel.operators.lookup import lookup
from lintel.operators.quantiles import exact_median, exact_quantiles
from lintel.operators.sightings import current_prices

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
UNKNOWN = "unknown"


def _price_stat_aggs() -> list[Column]:
    return [
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        avg("price").alias("mean"),
    ]


def _count_and_total_aggs() -> list[Column]:
    return [
        count("*").alias("n_listings"),
        F.sum(col("price").cast("double")).alias("total"),
    ]


def price_stats(listings: DataFrame) -> DataFrame:
    """Compute min, max and mean price per bedroom count over all rows, including unpriced ones."""
    return listings.groupBy("bedrooms").agg(*_price_stat_aggs())


def chart_series(listings: DataFrame) -> DataFrame:
    """Return the mean price per bedroom count for the bar chart."""
    return price_stats(listings).select("bedrooms", "mean")


def price_stats_in_input_order(sightings: DataFrame) -> DataFrame:
    """Compute :func:`price_stats` with groups numbered and sorted by their first ``row_id``."""
    stats = sightings.groupBy("bedrooms").agg(
        F.min("row_id").alias("first_row_id"), *_price_stat_aggs()
    )
    # An unpartitioned window is safe here: there is only one row per bedroom count.
    group_no = row_number().over(Window.orderBy("first_row_id")).alias("group_no")
    return stats.select("bedrooms", group_no, *stats.columns[1:]).orderBy("group_no")


def price_percentiles(sightings: DataFrame) -> DataFrame:
    """Compute exact percentiles of current prices per area and bedroom count."""
    group_keys = ["area", "bedrooms"]
    quantiles = exact_quantiles(
        current_prices(sightings, *group_keys), group_keys, "price", PERCENTILES
    )
    return quantiles.select(
        *group_keys, col("n_values").alias("n_listings"), *PERCENTILES
    )


def price_histogram(sightings: DataFrame, band_width: int = 50_000) -> DataFrame:
    """Count listings per area and current price band, with each band's cumulative share."""
    band_start = (col("price") - pmod("price", lit(band_width))).alias("band_start")
    bands = (
        current_prices(sightings, "area", "bedrooms")
        .groupBy("area", band_start)
        .agg(
            count("*").alias("n_listings"),
            avg(when(col("bedrooms") > 0, col("bedrooms"))).alias("mean_bedrooms"),
        )
    )
    area_window = Window.partitionBy("area")
    share = F.sum("n_listings").over(area_window.orderBy("band_start")) / F.sum(
        "n_listings"
    ).over(area_window)
    return bands.withColumn("cumulative_share", share)


def postcode_prices(sightings: DataFrame) -> DataFrame:
    """Rank postcode districts within each area by median current price, highest first."""
    homes = current_prices(sightings, "area", "address")
    homes = homes.withColumn("postcode", postcode_district(col("address")))
    has_postcode = col("postcode").isNotNull()
    rank_window = Window.partitionBy("area", has_postcode).orderBy(desc("median_price"))
    return (
        exact_median(homes, ["area", "postcode"], "price", "median_price")
        .select(
            "area",
            "postcode",
            col("n_values").alias("n_listings"),
            "median_price",
            when(has_postcode, rank().over(rank_window)).alias("price_rank"),
        )
        .fillna(UNKNOWN, ["postcode"])
    )


def tag_prices(sightings: DataFrame) -> DataFrame:
    """Compute each tag's ``premium``: the mean ratio of price to the area and bedrooms average."""
    peer_keys = ["area", "bedrooms"]
    subtotals = (
        current_prices(sightings, *peer_keys, "terms")
        .groupBy(*peer_keys, "terms")
        .agg(*_count_and_total_aggs())
    )
    peer_means = subtotals.groupBy(*peer_keys).agg(
        (F.sum("total") / F.sum("n_listings")).alias("peer_mean")
    )
    tags = transform(parse_terms(col("terms")), lambda tag: trim(lower(tag)))
    # Terms repeat heavily, so parse them once per group rather than once per listing.
    return (
        lookup(subtotals, peer_means, peer_keys)
        .withColumn("tag", explode(array_distinct(array_remove(tags, ""))))
        .groupBy("tag")
        .agg(
            F.sum("n_listings").alias("n_listings"),
            (F.sum(col("total") / col("peer_mean")) / F.sum("n_listings")).alias(
                "premium"
            ),
        )
    )


def dashboard_cube(sightings: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate current prices overall, per county and per area, each by bedrooms and in total."""
    subtotals = (
        current_prices(sightings, "area", "bedrooms")
        .groupBy("area", "bedrooms")
        .agg(*_count_and_total_aggs(), *_price_stat_aggs())
        .join(areas.select("area", "county"), "area", "left")
        .fillna(UNKNOWN, ["county"])
    )
    geo_levels = [[], ["county"], ["county", "area"]]
    grouping_sets = [
        [*geo_keys, *bedroom_keys]
        for geo_keys in geo_levels
        for bedroom_keys in ([], ["bedrooms"])
    ]
    level = (
        when(col("area").isNotNull(), "area")
        .when(col("county").isNotNull(), "county")
        .otherwise("all")
    )
    summary = subtotals.groupingSets(grouping_sets, "county", "area", "bedrooms").agg(
        F.sum("n_listings").alias("n_listings"),
        F.min("min").alias("min_price"),
        F.max("max").alias("max_price"),
        (F.sum("total") / F.sum("n_listings")).alias("mean_price"),
    )
    return summary.select(level.alias("level"), "*")
