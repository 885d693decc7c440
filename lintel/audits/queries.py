"""Entry points that run each audit against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lintel.audits import batches, searches, site_changes, storage
from lintel.operators.crawls import FETCH_COLUMNS
from lintel.operators.pages import check_pages, extract_cards
from lintel.sources.inputs import read_input, read_lake, read_pages, read_sightings


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, placeholders and oversized values per column in each daily batch."""
    return batches.column_quality(read_sightings(spark, data_dir))


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct listings that share a fingerprint and would be merged as duplicates."""
    sightings = read_sightings(spark, data_dir)
    return batches.find_fingerprint_collisions(sightings, read_lake(spark, data_dir))


def merge_hidden_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose current state is not recorded by a merge on fingerprints."""
    return batches.find_changes_missed_by_merge(read_sightings(spark, data_dir))


def crawl_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's data freshness, longest gap, and late and repeated crawls."""
    sightings = read_sightings(spark, data_dir)
    return searches.crawl_freshness(read_input(spark, data_dir, "searches"), sightings)


def page_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each search's estimated page count is too low, too high or correct."""
    fetches = check_pages(read_pages(spark, data_dir).select(*FETCH_COLUMNS, "html"))
    return searches.page_count_audit(read_input(spark, data_dir, "searches"), fetches)


def search_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings that violate their search's filters, by search and violation type."""
    sightings = read_sightings(spark, data_dir)
    return searches.search_filter_audit(
        read_input(spark, data_dir, "searches"), sightings
    )


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of searches with overlapping results, where one may be redundant."""
    return searches.search_overlap(read_sightings(spark, data_dir))


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot files that are missing from the bucket, empty, or have no matching crawl."""
    objects = read_input(spark, data_dir, "bucket_objects")
    return storage.snapshot_file_audit(objects, read_sightings(spark, data_dir))


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the production and lake tables, returning the fingerprints that differ."""
    production = read_input(spark, data_dir, "warehouse_listings")
    return storage.warehouse_reconcile(read_lake(spark, data_dir), production)


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card field's daily extraction rate and flag sudden drops."""
    cards = extract_cards(read_pages(spark, data_dir).select("crawl_date", "html"))
    return site_changes.selector_drift(cards)


def selector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover card fields missing after CSS class renames by inferring the new class names."""
    return site_changes.recover_missing(read_pages(spark, data_dir))
