"""Load pages, raw cards, JSON records and typed batches into a single lake table."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from lintel.concurrency import run_concurrently
from lintel.operators.cards import accepted_cards, parse_and_validate_cards, rejected
from lintel.operators.merge import with_finger_print
from lintel.operators.records import conform_records
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors
from lintel.plans.ingest import read_crawls
from lintel.plans.store import create_or_merge
from lintel.schema import STORED_COLUMNS
from lintel.sources.lake import BATCH_DATE, Lake
from lintel.sources.scratch import materialize
from lintel.sources.tables import publish

SOURCE_ORIGIN = "source string, search_id bigint"


def load_all_sources(
    lake: str,
    quarantine: str,
    pages: DataFrame,
    cards: DataFrame,
    records: DataFrame,
    typed: DataFrame,
    site: SiteSelectors = DEFAULT_SITE,
) -> DataFrame:
    """Validate every source, then merge all sightings into the lake, one batch per date seen.

    All sources have equal precedence, and the load is idempotent. Rejected rows are written to
    ``quarantine`` with their source, their location in it (``place``) and the error.
    Returns the lake rows that have a source.
    """
    spark = pages.sparkSession
    crawls, cards, records = run_concurrently(
        spark,
        partial(read_crawls, pages, site),
        partial(materialize, parse_and_validate_cards(cards), "cards"),
        partial(materialize, conform_records(records.distinct()), "records"),
    )

    def select_listings(df: DataFrame, source: str, date_col: str) -> DataFrame:
        return df.select(*_origin(source, date_col), *STORED_COLUMNS)

    def select_rejects(
        df: DataFrame, source: str, date_col: str, *location_cols: str
    ) -> DataFrame:
        location = to_json(struct(*location_cols)).alias("place")
        return rejected(df).select(*_origin(source, date_col), location, "error")

    rejected_dfs = [
        select_rejects(crawls.rejects, "pages", "crawl_date", "page_no", "card_pos"),
        select_rejects(cards, "cards", "crawl_date", "card_id"),
        select_rejects(records, "records", "received_at", "record_id"),
    ]
    valid_dfs = [
        select_listings(crawls.listings, "pages", "crawl_date"),
        select_listings(accepted_cards(cards), "cards", "crawl_date"),
        select_listings(
            records.filter(col("error").isNull()), "records", "received_at"
        ),
        select_listings(with_finger_print(typed), "typed", "snapshot_date"),
    ]
    publish(reduce(DataFrame.union, rejected_dfs), quarantine)
    table = Lake(spark, lake, origin=SOURCE_ORIGIN)
    create_or_merge(
        table,
        reduce(DataFrame.union, valid_dfs).withColumnRenamed("seen_date", BATCH_DATE),
    )
    inserted = table.read_with_dates().dropna(subset=[BATCH_DATE, "source"])
    seen_date = col(BATCH_DATE).alias("seen_date")
    return inserted.select("source", "search_id", seen_date, *STORED_COLUMNS)


def _origin(source: str, date_col: str) -> list[Column | str]:
    return [
        lit(source).alias("source"),
        "search_id",
        col(date_col).cast("date").alias("seen_date"),
    ]
