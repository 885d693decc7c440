"""Daily pipeline: ingest pages, write snapshots, merge into the lake and reload staging."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from lintel.concurrency import run_concurrently
from lintel.operators.cards import fail_on_rejects
from lintel.operators.limits import fits_warehouse
from lintel.operators.lookup import lookup
from lintel.operators.profile import TableReport
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors
from lintel.plans.ingest import CARD_KEYS, read_crawls
from lintel.plans.store import as_batches, create_or_merge, report
from lintel.sources.lake import BATCH_DATE, Lake
from lintel.sources.snapshots import DatedRejects, Snapshots
from lintel.sources.warehouse import Warehouse

SINKS = ("snapshot", "lake", "staging", "too_long")
_METRIC_COLUMNS = ("n_rows", "n_ids", "price_sum")


@dataclass(frozen=True)
class Destinations:
    """Sinks for the daily load. ``quarantine`` stores rejected pages and cards."""

    snapshots: Snapshots
    lake: Lake
    warehouse: Warehouse
    quarantine: DatedRejects


@dataclass(frozen=True)
class LoadResult:
    """The shape and preview of each sink, and its totals as of each crawl date."""

    reports: list[TableReport]
    totals: DataFrame


def daily_load(
    pages: DataFrame,
    searches: DataFrame,
    destinations: Destinations,
    dates: Sequence[date] | None = None,
    site: SiteSelectors = DEFAULT_SITE,
    fail_fast: bool = False,
) -> LoadResult:
    """Load the given crawl dates, or all dates in ``pages``. The load is idempotent.

    Dates are applied in order but processed together, so a one-week backfill parses the
    pages, reads the lake and reloads staging once rather than seven times.

    Invalid pages and cards are quarantined individually. With ``fail_fast``, any invalid input
    raises :class:`RejectedInputError` instead and nothing is written.
    """
    spark = pages.sparkSession
    if dates is not None:
        pages = pages.filter(col("crawl_date").isin(list(dates)))
    ingested = read_crawls(pages, site)
    if fail_fast:
        fail_on_rejects(ingested.rejects, list(CARD_KEYS))
    # A date with no pages was not recrawled, so its existing snapshots are preserved.
    dates = sorted(
        day for (day,) in ingested.chains.select("crawl_date").distinct().collect()
    )
    destinations.quarantine.replace_dates(ingested.rejects, dates)
    listings = ingested.listings.withColumnRenamed("crawl_date", "snapshot_date")
    with_area = lookup(
        listings, searches.select("search_id", "area"), ["search_id"], "left"
    )
    destinations.snapshots.replace_dates(with_area.fillna("unknown", ["area"]), dates)

    # Each step reads the previous step's stored output to avoid recomputing it.
    snapshots = destinations.snapshots.read(dates)
    create_or_merge(destinations.lake, as_batches(snapshots))
    lake = destinations.lake.read_with_dates()
    destinations.warehouse.load_staging(lake, destinations.lake.edition())

    staging = destinations.warehouse.read(destinations.warehouse.staging)
    too_long = destinations.warehouse.quarantine(destinations.warehouse.staging)
    sink_dfs = (
        snapshots.drop(*destinations.snapshots.keys),
        lake.drop(BATCH_DATE),
        staging,
        too_long,
    )
    reports = run_concurrently(
        spark, *[partial(report, *sink) for sink in zip(SINKS, sink_dfs)]
    )
    return LoadResult(reports, sink_totals(snapshots, lake, staging, too_long, dates))


def sink_totals(
    snapshots: DataFrame,
    lake: DataFrame,
    staging: DataFrame,
    too_long: DataFrame,
    dates: list[date],
) -> DataFrame:
    """Return each sink's row count, distinct id count and price sum as of each date.

    Totals come from the ids and prices actually stored in each sink. Earlier dates are derived
    by subtracting lake rows from later batches; text columns are read only for those rows.
    """
    # Running totals are partitioned by sink, and for snapshots also by snapshot date.
    series_keys = ["sink", "snapshot_date"]
    warehouse_sink = when(fits_warehouse(), "staging").otherwise("too_long")
    later_rows = lake.filter(col(BATCH_DATE) > min(dates, default=date.max)).select(
        explode(array(lit("lake"), warehouse_sink)).alias("sink"),
        col(BATCH_DATE).alias("entered"),
        "id",
        "price",
    )
    sink_dfs = [
        df.select(
            lit(sink).alias("sink"), "id", "price", *set(series_keys) & set(df.columns)
        )
        for sink, df in zip(SINKS, (snapshots, lake, staging, too_long))
    ]
    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sink_dfs, later_rows
    )

    grouping_sets = [[*series_keys, "id"], [*series_keys, "entered"]]
    groups = rows.groupingSets(grouping_sets, *series_keys, "id", "entered").agg(
        (grouping("entered") == 1).alias("is_id"),
        (count("*") > 2 * count("entered")).alias("held_earlier"),
        F.min("entered").alias("day"),
        count("*").alias("n"),
        F.sum("price").alias("total"),
    )

    def build_delta(day: Column, *metrics: Column | int) -> Column:
        values = [
            lit(value).cast("bigint").alias(name)
            for name, value in zip(_METRIC_COLUMNS, metrics)
        ]
        return struct(day.alias("crawl_date"), *values)

    # Stored rows count towards a baseline with a null date. Later rows are moved from the baseline
    # to their batch date, and an id that has only later rows counts from its earliest batch date.
    baseline = lit(None).cast("date")
    day = col("day")
    n = col("n")
    total = col("total")
    delta_array = (
        when(col("is_id"), array(build_delta(when(~col("held_earlier"), day), 0, 1, 0)))
        .when(day.isNull(), array(build_delta(baseline, n, 0, total)))
        .otherwise(
            array(build_delta(baseline, -n, 0, -total), build_delta(day, n, 0, total))
        )
    )
    deltas = groups.select(*series_keys, inline(delta_array))
    date_spine = (
        lake.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(dates).cast("array<date>")).alias("crawl_date"))
        .withColumn("sink", explode(lit(list(SINKS))))
        .withColumn("snapshot_date", when(col("sink") == "snapshot", col("crawl_date")))
    )
    running_window = Window.partitionBy(*series_keys).orderBy("crawl_date")
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*series_keys, "crawl_date")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS])
        .select(
            "crawl_date",
            "sink",
            *[F.sum(name).over(running_window).alias(name) for name in _METRIC_COLUMNS]
        )
        .filter(col("crawl_date").isin(dates))
    )
