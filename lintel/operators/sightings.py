"""Deduplicate sightings (observations of a listing by a crawl) to one row per listing.

Sightings are ordered by crawl date and then by input order. Arrival time is ignored, so a
late-arriving crawl never supersedes a newer one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead

from lintel.operators.lookup import lookup
from lintel.operators.picks import first_per_key, last_per_key

SIGHTING_ORDER = ("snapshot_date", "row_id")
ARRIVAL_ORDER = ("landed_at", "row_id")


def filter_priced(listings: DataFrame) -> DataFrame:
    """Keep rows with a positive price; 0 is the placeholder for a missing price."""
    return listings.filter(col("price") > 0)


def first_sightings(
    sightings: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``columns`` of the first sighting per ``id``, plus aggregates over all its rows."""
    return first_per_key(sightings, ["id"], SIGHTING_ORDER, columns, **aggregates)


def latest_sightings(
    sightings: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``columns`` of the latest sighting per ``id``, plus aggregates over all its rows."""
    return last_per_key(sightings, ["id"], SIGHTING_ORDER, columns, **aggregates)


def current_prices(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest known ``price`` per ``id``, with ``columns`` from the same sighting."""
    return latest_sightings(filter_priced(sightings), ["price", *columns])


def last_crawl_date(sightings: DataFrame) -> Column:
    """Return the latest crawl date across all searches, as a scalar subquery."""
    return sightings.agg(F.max("snapshot_date")).scalar()


def crawl_calendar(sightings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per crawl, with the previous and next crawl dates for the same search."""
    aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    crawls = sightings.groupBy("search_id", "snapshot_date").agg(
        count("*").alias("_n"), *aggs
    )
    window = Window.partitionBy("search_id").orderBy("snapshot_date")
    return crawls.drop("_n").withColumns(
        {
            "previous_date": lag("snapshot_date").over(window),
            "next_date": lead("snapshot_date").over(window),
        }
    )


def with_on_offer(latest: DataFrame, sightings: DataFrame) -> DataFrame:
    """Add ``on_offer``: whether a listing's latest sighting is in its search's latest crawl."""
    last_crawls = sightings.groupBy("search_id").agg(
        F.max("snapshot_date").alias("_last_crawl")
    )
    return (
        lookup(latest, last_crawls, ["search_id"])
        .withColumn("on_offer", col("snapshot_date") >= col("_last_crawl"))
        .drop("_last_crawl")
    )
