"""Determine which pages of a crawl are reachable from page 1 by following next links.

The input is a table of fetches with ``has_next`` and ``error``. Reachability is computed by
aggregation rather than sequential traversal, so the work stays distributed even when one crawl
holds most of the pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    min_by,
    posexplode,
    try_add,
    when,
    zeroifnull,
)

from lintel.operators.lookup import lookup
from lintel.operators.picks import last_per_key
from lintel.operators.ranges import explode_range

CRAWL_KEYS = ("search_id", "crawl_date")
PAGE_KEYS = (*CRAWL_KEYS, "page_no")
FETCH_COLUMNS = (*PAGE_KEYS, "fetch_id", "fetched_at")

MISSING_PAGE = "missing_page"


def get_candidate_pages(fetches: DataFrame) -> DataFrame:
    """Return one row per saved page or possible end page of a crawl, with its latest fetch.

    Besides saved pages, a crawl can only stop at page 1 or right after a page with a next
    link. Those get a ``missing_page`` placeholder row, which any real fetch overrides.
    """
    next_page = when(col("has_next"), try_add("page_no", lit(1)))
    candidates = fetches.select(
        "*", posexplode(array("page_no", lit(1), next_page)).alias("_nth", "_slot")
    ).filter(col("_slot").isNotNull())
    is_fetched = col("_nth") == 0
    fetch_columns = ("fetch_id", "fetched_at", "has_next")
    return last_per_key(
        candidates.select(
            *CRAWL_KEYS,
            col("_slot").alias("page_no"),
            *[when(is_fetched, col(name)).alias(name) for name in fetch_columns],
            when(is_fetched, col("error")).otherwise(MISSING_PAGE).alias("error"),
        ),
        PAGE_KEYS,
        order=["fetched_at", "fetch_id"],
        columns=["fetch_id", "has_next", "error"],
        n_fetches=count("fetch_id"),
    )


def summarize_crawls(pages: DataFrame) -> DataFrame:
    """Return each crawl's totals, ``end_page`` (the first with no next link) and ``end_error``."""
    is_terminal = (col("page_no") >= 1) & ~col("has_next").eqNullSafe(True)
    terminal_page = when(is_terminal, col("page_no"))
    saved_page = when(col("n_fetches") > 0, col("page_no"))
    return pages.groupBy(*CRAWL_KEYS).agg(
        F.sum("n_fetches").alias("n_fetches"),
        count(saved_page).alias("n_pages"),
        F.max(saved_page).alias("last_saved_page"),
        F.min(terminal_page).alias("end_page"),
        min_by("error", terminal_page).alias("end_error"),
    )


def get_reachable_pages(fetches: DataFrame) -> DataFrame:
    """Return pages 1 to n of each crawl. Only the last has an error or lacks a next link."""
    pages = get_candidate_pages(fetches)
    end_pages = summarize_crawls(pages).select(*CRAWL_KEYS, "end_page")
    return (
        lookup(pages, end_pages, CRAWL_KEYS)
        .filter(col("page_no").between(1, col("end_page")))
        .select(*PAGE_KEYS, "fetch_id", "has_next", "error")
    )


def status_from_error(end_error: Column) -> Column:
    """Classify a crawl as ``complete``, ``waiting`` (missing page) or ``broken`` (other error)."""
    return (
        when(end_error.isNull(), "complete")
        .when(end_error == MISSING_PAGE, "waiting")
        .otherwise("broken")
    )


def crawl_status(fetches: DataFrame) -> DataFrame:
    """Return each crawl's totals, end page and status (see :func:`status_from_error`)."""
    status = status_from_error(col("end_error")).alias("status")
    summaries = summarize_crawls(get_candidate_pages(fetches))
    return summaries.select(*CRAWL_KEYS, "n_fetches", "n_pages", "end_page", status)


def pages_to_refetch(fetches: DataFrame) -> DataFrame:
    """Return each failed crawl's missing and broken pages, from the failure to its last page."""
    pages = get_candidate_pages(fetches)
    failed = summarize_crawls(pages).filter(col("end_error").isNotNull())
    last_page = greatest("end_page", "last_saved_page")
    expected_pages = explode_range(
        failed, col("end_page"), last_page, "page_no"
    ).select(*PAGE_KEYS)
    reason = when(col("n_fetches").isNull(), MISSING_PAGE).otherwise(col("error"))
    return (
        expected_pages.join(pages, list(PAGE_KEYS), "left")
        .select(
            *PAGE_KEYS,
            reason.alias("reason"),
            zeroifnull("n_fetches").alias("n_fetches"),
        )
        .filter(col("reason").isNotNull())
    )
