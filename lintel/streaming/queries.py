"""Queries that replay a data folder through each streaming job, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from lintel.sources.inputs import copy_of_lake, read_input
from lintel.sources.scratch import scratch_folder
from lintel.streaming.job import StreamJob
from lintel.streaming.listings import CurrentListings, LakeMerge, ListingSpells
from lintel.streaming.pages import CrawlStatus, PageIngest
from lintel.streaming.prices import PriceDropAlerts, PriceStats, RollingPrices
from lintel.streaming.records import RecordLoad
from lintel.streaming.replay import replay


def _replay(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    job = job_cls(spark, scratch_folder(spark, "stream"), **options)
    return replay(
        job, read_input(spark, data_dir, job.input_name), f"{job.folder}/inbox"
    )


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings from every valid page, appended as the pages arrived."""
    return _replay(PageIngest, spark, data_dir)


def stream_crawl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's status (complete, waiting or broken) after all its fetches arrive."""
    return _replay(CrawlStatus, spark, data_dir)


def stream_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed exactly once and return accepted and rejected record counts per hour."""
    return _replay(RecordLoad, spark, data_dir)


def stream_lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the stream inserts into the lake, one per new fingerprint."""
    lake = copy_of_lake(spark, data_dir)
    _replay(LakeMerge, spark, data_dir, lake=lake)
    return lake.inserted_by(*lake.table.commits()[1:])


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's current state, upserted as the crawls arrived."""
    return _replay(CurrentListings, spark, data_dir)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's on-market intervals, split at gaps of more than two weeks."""
    return _replay(ListingSpells, spark, data_dir)


def stream_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per bedroom count, counting each asking price of a listing once."""
    return _replay(PriceStats, spark, data_dir)


def stream_rolling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day price statistics per area, excluding crawls that arrive too late."""
    return _replay(RollingPrices, spark, data_dir)


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a listing reaches a new lowest price."""
    return _replay(PriceDropAlerts, spark, data_dir)
