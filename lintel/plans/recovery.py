"""Recover crawls broken by a change to the site's CSS class names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lintel.audits.site_changes import infer_site_selectors
from lintel.concurrency import run_concurrently
from lintel.operators.crawls import CRAWL_KEYS
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors
from lintel.plans.ingest import read_crawls
from lintel.schema import ROOM_COLUMNS
from lintel.sources.tables import publish


def recover_crawls(
    pages: DataFrame,
    earlier_pages: DataFrame,
    output_path: str,
    quarantine_path: str,
    site: SiteSelectors = DEFAULT_SITE,
) -> DataFrame:
    """Ingest the pages with repaired selectors and compare each crawl to its result with ``site``.

    New CSS classes are inferred from listings and links that also appear in ``earlier_pages``.
    Recovered listings are written to ``output_path`` and remaining rejects to ``quarantine_path``.
    """
    before, after = run_concurrently(
        pages.sparkSession,
        lambda: read_crawls(pages, site),
        lambda: read_crawls(
            pages, infer_site_selectors(pages.unionByName(earlier_pages), site)
        ),
    )
    publish(after.rejects, quarantine_path)

    def count_populated(column: str, placeholder: str = "") -> Column:
        return count_if(col(column) != placeholder)

    recovered_totals = (
        publish(after.listings, output_path)
        .groupBy(*CRAWL_KEYS)
        .agg(
            count("*").alias("n_after"),
            count_populated("description").alias("n_descriptions"),
            count_populated("address").alias("n_addresses"),
            count_populated("listed_date").alias("n_dated"),
            count_populated("terms", "[]").alias("n_tagged"),
            F.sum("price").alias("price_sum"),
            F.sum(sum(map(col, ROOM_COLUMNS))).alias("rooms_sum"),
        )
    )
    # Only the last page of a pagination chain can have an error.
    return (
        before.chains.groupBy(*CRAWL_KEYS)
        .agg(F.max("error").alias("error_before"))
        .join(
            after.chains.groupBy(*CRAWL_KEYS).agg(F.max("error").alias("error_after")),
            list(CRAWL_KEYS),
        )
        .join(before.listings.groupBy(*CRAWL_KEYS).count(), list(CRAWL_KEYS), "left")
        .withColumnRenamed("count", "n_before")
        .join(recovered_totals, list(CRAWL_KEYS), "left")
        .fillna(0)
    )
