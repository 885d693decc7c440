"""Housing supply metrics: active listings, weekly turnover and time on market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    get,
    lag,
    least,
    next_day,
    posexplode,
    product,
    sequence,
    sort_array,
    when,
)

from lintel.functions.dates import week_start
from lintel.operators.lookup import lookup
from lintel.operators.picks import last_per_key
from lintel.operators.quantiles import exact_median
from lintel.operators.sightings import (
    SIGHTING_ORDER,
    crawl_calendar,
    last_crawl_date,
    latest_sightings,
    with_on_offer,
)


def market_as_of(sightings: DataFrame, max_age_days: int = 13) -> DataFrame:
    """Summarize active listings per area using each search's latest crawl as of every Sunday.

    A crawl is valid until the next one or for ``max_age_days`` (at most two Sundays by default).
    Exploding those dates per crawl lets the sightings use an equi-join instead of a range join.
    """
    valid_until = least(
        date_sub("next_date", 1),
        date_add("snapshot_date", max_age_days),
        last_crawl_date(sightings),
    )
    first_sunday = next_day(date_sub("snapshot_date", 1), "Sun")
    as_of_dates = (
        crawl_calendar(sightings)
        .withColumn("until", valid_until)
        .filter(first_sunday <= col("until"))
        .select(
            "search_id",
            "snapshot_date",
            explode(sequence(first_sunday, "until", expr("INTERVAL 7 DAYS"))).alias(
                "as_of"
            ),
        )
    )
    as_of_sightings = lookup(sightings, as_of_dates, ["search_id", "snapshot_date"])
    homes = last_per_key(
        as_of_sightings, ["as_of", "area", "id"], SIGHTING_ORDER, ["price"]
    )
    valid_price = when(col("price") > 0, col("price"))
    return (
        exact_median(homes, ["as_of", "area"], valid_price, "median_price")
        .withColumnsRenamed({"n_rows": "n_listings", "n_values": "n_priced"})
        .drop("mean")
    )


def weekly_stock_flow(sightings: DataFrame) -> DataFrame:
    """Count active, new, returning and removed listings by area and week, including empty weeks."""
    week = week_start("snapshot_date")
    active_weeks = (
        sightings.groupBy("area", "id")
        .agg(sort_array(collect_set(week)).alias("weeks"))
        .select("area", "weeks", posexplode("weeks").alias("nth", "week_start"))
    )
    gap_days = datediff("week_start", get("weeks", col("nth") - 1))
    weekly_counts = active_weeks.groupBy("area", "week_start").agg(
        count("*").alias("n_active"),
        count_if(gap_days.isNull()).alias("n_new"),
        count_if(gap_days > 7).alias("n_returned"),
    )
    all_weeks = sightings.agg(
        sequence(F.min(week), F.max(week), expr("INTERVAL 7 DAYS"))
    )
    calendar = (
        sightings.select("area")
        .distinct()
        .withColumn("weeks", all_weeks.scalar())
        .select("area", explode("weeks").alias("week_start"))
    )
    n_previous = lag("n_active", 1, 0).over(
        Window.partitionBy("area").orderBy("week_start")
    )
    n_retained = col("n_active") - col("n_new") - col("n_returned")
    zero_filled = calendar.join(weekly_counts, ["area", "week_start"], "left").fillna(0)
    return zero_filled.withColumn("n_gone", n_previous - n_retained)


def time_on_market_curve(sightings: DataFrame) -> DataFrame:
    """Estimate each area's Kaplan-Meier survival curve for days on market.

    Listings present in their search's latest crawl are right-censored, not counted as removed.
    """
    listings = latest_sightings(
        sightings,
        ["area", "search_id", "snapshot_date"],
        days=datediff(F.max("snapshot_date"), F.min("snapshot_date")),
    )
    durations = (
        with_on_offer(listings, sightings)
        .groupBy("area", "days")
        .agg(
            count_if(~col("on_offer")).alias("n_left"),
            count_if("on_offer").alias("n_open"),
        )
    )
    area_window = Window.partitionBy("area")
    at_risk = F.sum(col("n_left") + col("n_open")).over(
        area_window.orderBy(desc("days"))
    )
    survival = product(1 - col("n_left") / col("n_at_risk")).over(
        area_window.orderBy("days")
    )
    risk_table = durations.select(
        "area", "days", at_risk.alias("n_at_risk"), "n_left", "n_open"
    )
    return risk_table.withColumn("survival", survival)
