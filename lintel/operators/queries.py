"""Standalone queries that each run one ingestion step against a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lintel.functions import fields, terms
from lintel.operators import crawls, manifests, pages, profile, records
from lintel.operators.cards import FREE_TEXT_COLUMNS
from lintel.operators.markup import extract
from lintel.operators.merge import with_finger_print
from lintel.operators.selectors import DEFAULT_SITE, Find, Selector, by_class
from lintel.schema import STORED_COLUMNS
from lintel.sources.inputs import input_path, read_input, read_pages, read_sightings
from lintel.sources.scratch import materialize


def _fetched_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir).select("fetch_id", "html")


def _checked_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = read_pages(spark, data_dir).select(*crawls.FETCH_COLUMNS, "html")
    return materialize(pages.check_pages(fetches), "fetches")


def _parsed_cards(
    spark: SparkSession, data_dir: str, value: Column, error_code: str
) -> DataFrame:
    """Return each card's parsed ``value``, setting ``error`` to ``error_code`` if parsing fails."""
    cards = read_input(spark, data_dir, "raw_cards").select(
        "card_id", value.alias("value")
    )
    return cards.withColumn("error", when(col("value").isNull(), error_code))


def search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL of each search."""
    searches = read_input(spark, data_dir, "searches")
    return manifests.with_search_url(searches).select("search_id", "url")


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL of every expected result page for each search."""
    return manifests.page_manifest(read_input(spark, data_dir, "searches"))


def refetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to refetch to complete failed and interrupted crawls."""
    searches = read_input(spark, data_dir, "searches")
    return manifests.refetch_manifest(_checked_fetches(spark, data_dir), searches)


def extract_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each page's listings container and pager."""
    test_ids = [DEFAULT_SITE.container.test_id, DEFAULT_SITE.pager.test_id]
    return pages.find_elements(_fetched_html(spark, data_dir), "div", test_ids)


def extract_other_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heading, first advert and menu of arbitrary web pages using custom selectors."""
    page_fields = {
        "heading": Find(Selector("h1")),
        "ad_text": Find(by_class("div", "ad")),
        "nav": Find(Selector("nav"), fields={"menu": Find(Selector("li"), every=True)}),
    }
    extracted = extract(
        read_pages(spark, data_dir, "pages").select("page_id", "html"), page_fields
    )
    return extracted.select("page_id", "heading", "ad_text", "nav.menu")


def page_has_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved page has a next page, or which required element is missing."""
    return pages.check_pages(_fetched_html(spark, data_dir))


def page_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page-number items in each saved page's pager."""
    return pages.count_page_links(_fetched_html(spark, data_dir))


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable from page 1 of each crawl, up to where it ends or fails."""
    return crawls.get_reachable_pages(_checked_fetches(spark, data_dir))


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card on each saved page, with its raw text fields."""
    return pages.extract_cards(_fetched_html(spark, data_dir))


def extract_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's id, title, description and address, filling missing text with ``''``."""
    cards = explode_cards(spark, data_dir).select(
        "fetch_id", "card_pos", "id", *FREE_TEXT_COLUMNS
    )
    return cards.fillna("", list(FREE_TEXT_COLUMNS))


def parse_listed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored card's date to ``yyyy-MM-dd``, flagging failures as ``bad_date``."""
    parsed = _parsed_cards(
        spark, data_dir, fields.listed_date(col("date_text")), "bad_date"
    )
    return parsed.withColumnRenamed("value", "listed_date")


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored card's price in whole pounds, flagging failures as ``bad_price``."""
    parsed = _parsed_cards(
        spark, data_dir, fields.price(col("price_text")), "bad_price"
    )
    return parsed.withColumnRenamed("value", "price")


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored card's three room counts, flagging failures as ``bad_rooms``."""
    parsed = _parsed_cards(spark, data_dir, fields.rooms(col("chips")), "bad_rooms")
    return parsed.select("card_id", "value.*", "error")


def format_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored card's tags to the list string used in the ``terms`` column."""
    cards = read_input(spark, data_dir, "raw_cards")
    return cards.select("card_id", terms.format_terms(col("tags")).alias("terms"))


def finger_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint used as each sighting's merge key."""
    return with_finger_print(
        read_sightings(spark, data_dir).select("row_id", "id", "price")
    )


def conform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and conform it to the stored schema; invalid records get an error."""
    feed = read_input(spark, data_dir, "listing_records").select("record_id", "payload")
    return records.conform_records(feed.distinct()).drop("payload")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and columns of the batch, lake and warehouse tables as stored."""
    table_names = ("daily_listings", "lake_listings", "warehouse_listings")
    return profile.profile_tables(
        {name: spark.read.parquet(input_path(data_dir, name)) for name in table_names}
    )


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows for each snapshot date and area."""
    batch_keys = ["snapshot_date", "area"]
    preview = profile.head_per_group(
        read_sightings(spark, data_dir), batch_keys, ["row_id"]
    )
    return with_finger_print(preview).select(*batch_keys, "row_no", *STORED_COLUMNS)
