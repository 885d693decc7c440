"""Build manifests of URLs for a crawler to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from lintel.functions.urls import DEFAULT_BASE_URL, page_url, search_url
from lintel.operators.crawls import pages_to_refetch
from lintel.operators.lookup import lookup
from lintel.operators.ranges import explode_range


def with_search_url(searches: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Add each search's ``url``."""
    return searches.withColumn(
        "url", search_url(col("location"), col("minimum_beds"), base_url)
    )


def page_manifest(searches: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Return the URL of every expected page of each search, always including page 1."""
    last_page = greatest("n_pages", lit(1))
    pages = explode_range(
        with_search_url(searches, base_url), lit(1), last_page, "page_no"
    )
    url = page_url(col("url"), col("page_no"))
    return pages.select("search_id", "page_no", url.alias("url"))


def refetch_manifest(
    fetches: DataFrame, searches: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return the pages needed to complete failed crawls. An unknown search has a null ``url``."""
    urls = with_search_url(searches, base_url).select("search_id", "url")
    pages = lookup(pages_to_refetch(fetches), urls, ["search_id"], "left")
    return pages.withColumn("url", page_url(col("url"), col("page_no")))
