"""Audit searches for crawl freshness, page coverage, filter violations and overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from lintel.operators.crawls import crawl_status
from lintel.operators.lookup import lookup
from lintel.operators.picks import last_per_key
from lintel.operators.profile import head_per_group
from lintel.operators.sightings import SIGHTING_ORDER, crawl_calendar, last_crawl_date
from lintel.sources.scratch import materialize


def crawl_freshness(searches: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return each search's last crawl date, longest gap, and counts of late and rerun crawls."""
    crawls = crawl_calendar(
        sightings,
        late=F.min("landed_at").cast("date") > col("snapshot_date"),
        rerun=F.min("landed_at") != F.max("landed_at"),
    )
    search_stats = crawls.groupBy("search_id").agg(
        count("*").alias("n_crawls"),
        F.max("snapshot_date").alias("last_date"),
        F.max(datediff("snapshot_date", "previous_date")).alias("longest_gap"),
        count_if("late").alias("n_late"),
        count_if("rerun").alias("n_rerun"),
    )
    return searches.join(search_stats, "search_id", "left").select(
        "search_id",
        zeroifnull("n_crawls").alias("n_crawls"),
        "last_date",
        datediff(last_crawl_date(sightings), "last_date").alias("days_behind"),
        "longest_gap",
        zeroifnull("n_late").alias("n_late"),
        zeroifnull("n_rerun").alias("n_rerun"),
    )


def page_count_audit(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compare each search's estimated page count with the highest page any crawl reached.

    The URL manifest is built from the estimate, so ``too_few`` pages misses listings and
    ``too_many`` wastes fetches. Without a complete crawl, the verdict is ``unknown`` unless
    the estimate is already known to be too low.
    """
    crawl_stats = (
        crawl_status(fetches)
        .groupBy("search_id")
        .agg(
            count_if(col("status") == "complete").alias("n_complete"),
            F.max("end_page").alias("pages_needed"),
        )
    )
    planned_pages = greatest("n_pages", lit(1))
    verdict = (
        when(planned_pages < col("pages_needed"), "too_few")
        .when(col("n_complete") == 0, "unknown")
        .when(planned_pages > col("pages_needed"), "too_many")
        .otherwise("right")
    )
    return (
        searches.join(crawl_stats, "search_id", "left")
        .fillna(0, ["n_complete"])
        .select(
            "search_id",
            "n_pages",
            "n_complete",
            "pages_needed",
            verdict.alias("verdict"),
        )
    )


def search_filter_audit(searches: DataFrame, sightings: DataFrame) -> DataFrame:
    """Count the listings in each search that violate its filters."""
    latest = last_per_key(
        sightings, ["search_id", "id"], SIGHTING_ORDER, ["bedrooms", "terms"]
    )
    # Pre-aggregate so that only a few rows per search are joined, even for a whole city.
    category_counts = latest.groupBy(
        "search_id",
        "bedrooms",
        col("terms").rlike("(?i)retirement").alias("retirement"),
        col("terms").rlike("(?i)shared ownership").alias("shared"),
    ).count()
    too_small = (col("bedrooms") > 0) & (col("bedrooms") < col("minimum_beds"))
    conditions = {
        "n_listings": lit(True),
        "n_too_small": too_small,
        "n_retirement": col("retirement"),
        "n_shared": col("shared"),
        "n_wrong": too_small | col("retirement") | col("shared"),
    }
    counts = [
        zeroifnull(F.sum(when(condition, col("count")))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        searches.join(category_counts, "search_id", "left")
        .groupBy("search_id")
        .agg(*counts)
    )


def search_overlap(sightings: DataFrame, promoted_threshold: int = 20) -> DataFrame:
    """Return pairs of searches that share listings, with their overlap coefficient.

    An id in more than ``promoted_threshold`` searches is treated as a promoted advert. It says
    nothing about overlap, so it is excluded from every search. This also bounds the number of
    pairs per id.
    """
    search_hits = sightings.select("id", "search_id").distinct()
    # Keeping threshold + 1 searches per id is enough to detect a promoted advert.
    search_hits = head_per_group(
        search_hits, ["id"], ["search_id"], promoted_threshold + 1
    )
    combinations = (
        search_hits.groupBy("id")
        .agg(sort_array(collect_list("search_id")).alias("searches"))
        .filter(size("searches") <= promoted_threshold)
        .groupBy("searches")
        .count()
    )
    exploded = materialize(combinations, "overlap").withColumn(
        "search_a", explode("searches")
    )
    sizes = exploded.groupBy("search_a").agg(F.sum("count").alias("n_a"))
    shared = (
        exploded.withColumn("search_b", explode("searches"))
        .filter(col("search_a") < col("search_b"))
        .groupBy("search_a", "search_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    pairs = lookup(
        lookup(shared, sizes, ["search_a"]), sizes.toDF("search_b", "n_b"), ["search_b"]
    )
    overlap = (col("n_shared") / least("n_a", "n_b")).alias("overlap")
    return pairs.select("search_a", "search_b", "n_a", "n_b", "n_shared", overlap)
