"""Parse saved result pages or raw cards into validated, fingerprinted listings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from lintel.operators.cards import (
    accepted_cards,
    fail_on_rejects,
    parse_and_validate_cards,
    rejected,
)
from lintel.operators.crawls import (
    CRAWL_KEYS,
    FETCH_COLUMNS,
    PAGE_KEYS,
    get_reachable_pages,
)
from lintel.operators.lookup import lookup
from lintel.operators.pages import explode_cards, parse_pages
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors
from lintel.schema import STORED_COLUMNS
from lintel.sources.scratch import materialize
from lintel.sources.tables import publish

CARD_KEYS = (*PAGE_KEYS, "card_pos")


@dataclass(frozen=True)
class IngestResult:
    """The reachable pages of each crawl and the cards parsed from them."""

    chains: DataFrame
    cards: DataFrame

    @property
    def listings(self) -> DataFrame:
        """The accepted cards, with their card keys and the eleven stored columns."""
        return accepted_cards(self.cards).select(*CARD_KEYS, *STORED_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        """The rejected pages and cards. ``card_pos`` and ``id`` are null for pages."""
        pages = rejected(self.chains).select(*PAGE_KEYS, "error")
        cards = rejected(self.cards).select(*CARD_KEYS, "id", "error")
        return cards.unionByName(pages, allowMissingColumns=True)

    def verdicts(self) -> DataFrame:
        """Return one row per crawl: ``ok`` with its totals, or ``failed`` with its first error.

        A ``price_sum`` that overflows 64 bits becomes null and does not affect other crawls.
        """
        cards_and_pages = self.cards.select(*CARD_KEYS, "price", "error").unionByName(
            self.chains.select(*PAGE_KEYS, "error"), allowMissingColumns=True
        )
        error_details = when(
            col("error").isNotNull(), struct("page_no", "card_pos", "error")
        )
        crawls = cards_and_pages.groupBy(*CRAWL_KEYS).agg(
            F.min(error_details).alias("fault"),
            count("price").alias("n_listings"),
            zeroifnull(F.sum(col("price").cast("decimal(38,0)"))).alias("price_sum"),
        )
        is_valid = col("fault").isNull()
        return crawls.select(
            *CRAWL_KEYS,
            when(is_valid, "ok").otherwise("failed").alias("status"),
            col("fault.error").alias("error"),
            col("fault.page_no").alias("error_page"),
            col("fault.card_pos").alias("error_pos"),
            when(is_valid, col("n_listings")).otherwise(0).alias("n_listings"),
            when(is_valid, col("price_sum").try_cast("bigint"))
            .otherwise(0)
            .alias("price_sum"),
        )


def read_crawls(pages: DataFrame, site: SiteSelectors = DEFAULT_SITE) -> IngestResult:
    """Parse and validate the pages, then follow each crawl's pagination from its first page."""
    return resolve_crawls(parse_and_validate_fetches(pages, site))


def parse_and_validate_fetches(
    pages: DataFrame, site: SiteSelectors = DEFAULT_SITE
) -> DataFrame:
    """Materialize one typed, validated row per fetched card, or one row for a fetch with no cards.

    Page parsing and card type conversion run in the scan tasks, so the HTML is read only once.
    """
    parsed = parse_pages(pages.select(*FETCH_COLUMNS, "html"), site)
    parsed = parsed.withColumnRenamed("error", "page_error")
    validated = parse_and_validate_cards(explode_cards(parsed, keep_empty=True))
    return materialize(
        validated.select(
            *FETCH_COLUMNS,
            "has_next",
            "page_error",
            "card_pos",
            *STORED_COLUMNS,
            "error",
        ),
        "cards",
    )


def resolve_crawls(validated: DataFrame) -> IngestResult:
    """Resolve each crawl's pagination over the given fetches, using only their metadata columns."""
    fetches = validated.filter(zeroifnull("card_pos") == 0).select(
        *FETCH_COLUMNS, "has_next", col("page_error").alias("error")
    )
    chains = materialize(get_reachable_pages(fetches), "chains")
    valid_fetches = chains.filter(col("error").isNull()).select("fetch_id")
    cards = validated.filter(col("card_pos").isNotNull()).join(
        valid_fetches, "fetch_id", "left_semi"
    )
    return IngestResult(chains, cards)


def ingest(
    pages: DataFrame, quarantine_path: str, site: SiteSelectors = DEFAULT_SITE
) -> DataFrame:
    """Return the listings on the pages, quarantining invalid pages and cards individually."""
    ingested = read_crawls(pages, site)
    publish(ingested.rejects, quarantine_path)
    return ingested.listings


def ingest_valid_crawls(
    pages: DataFrame,
    output_path: str,
    site: SiteSelectors = DEFAULT_SITE,
    fail_fast: bool = False,
) -> DataFrame:
    """Write listings from error-free crawls only, and return a verdict for every crawl.

    With ``fail_fast``, invalid input raises :class:`RejectedInputError` and nothing is written.
    """
    ingested = read_crawls(pages, site)
    if fail_fast:
        fail_on_rejects(ingested.rejects, list(CARD_KEYS))
    verdicts = materialize(ingested.verdicts(), "verdicts")
    valid_crawls = verdicts.filter(col("status") == "ok").select(*CRAWL_KEYS)
    publish(
        lookup(ingested.listings, valid_crawls, CRAWL_KEYS, "left_semi"), output_path
    )
    return verdicts


def validate_cards(
    cards: DataFrame, quarantine_path: str, fail_fast: bool = False
) -> DataFrame:
    """Validate raw cards and quarantine the rejects with all input columns and the error.

    Returns every card with its parsed columns and ``error``. With ``fail_fast``, any rejected
    card raises :class:`RejectedInputError` and nothing is written.
    """
    validated = materialize(parse_and_validate_cards(cards), "cards")
    rejects = rejected(validated).select(*cards.columns, "error")
    if fail_fast:
        fail_on_rejects(rejects, list(CARD_KEYS))
    publish(rejects, quarantine_path)
    return validated


def rebuild_listings(
    cards: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Rebuild and write listings from raw cards without their pages, e.g. after a parser fix."""
    listings = accepted_cards(validate_cards(cards, quarantine_path))
    return publish(listings.select("card_id", *STORED_COLUMNS), output_path)
