"""Streaming jobs for search result pages, which arrive individually and in any order."""

from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    nvl2,
    pmod,
    reduce,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lintel.operators.cards import FREE_TEXT_COLUMNS, parse_and_validate_cards
from lintel.operators.crawls import (
    CRAWL_KEYS,
    FETCH_COLUMNS,
    MISSING_PAGE,
    status_from_error,
)
from lintel.operators.pages import check_pages, explode_cards, parse_pages
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors
from lintel.schema import listing_ddl
from lintel.streaming.job import AppendJob, StreamJob, UpsertJob
from lintel.streaming.state import fold_by_key


class PageJob(StreamJob):
    """Base class for jobs that read fetched pages."""

    input_name = "listing_pages"
    arrival_time = "fetched_at"

    def __init__(
        self, spark: SparkSession, folder: str, site: SiteSelectors = DEFAULT_SITE
    ):
        super().__init__(spark, folder)
        self.site = site

    def spread(self, pages: DataFrame) -> DataFrame:
        """Repartition the pages to use all cores, even when a batch has few files."""
        return pages.repartition(self.spark.sparkContext.defaultParallelism, "fetch_id")


class PageIngest(PageJob, AppendJob):
    """Appends each page's listings as it arrives, without waiting for its crawl to end.

    Each fetch is processed independently, so stale pages and repeated fetches are included.
    """

    schema = (
        f"fetch_id bigint, card_pos int, {listing_ddl()}, error string, outcome string"
    )
    partition_by = ("outcome",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        pages = parse_pages(
            self.spread(stream.select("fetch_id", "html")), self.site
        ).select(
            "fetch_id",
            col("error").alias("page_error"),
            when(col("error").isNull(), col("cards")).alias("cards"),
        )
        return (
            parse_and_validate_cards(explode_cards(pages, keep_empty=True))
            .filter(col("card_pos").isNotNull() | col("page_error").isNotNull())
            .fillna("", list(FREE_TEXT_COLUMNS))
            .withColumn("error", coalesce("page_error", "error"))
            .withColumn("outcome", nvl2("error", lit("rejected"), lit("accepted")))
        )

    def result(self) -> DataFrame:
        return self.stored().filter("outcome = 'accepted'").drop("error", "outcome")

    def quarantine(self) -> DataFrame:
        """Return the rejected pages and cards. Page rows have no ``card_pos`` or ``id``."""
        rejected = self.stored().filter("outcome = 'rejected'")
        return rejected.select("fetch_id", "card_pos", "id", "error")


class CrawlStatus(PageJob, UpsertJob):
    """Tracks each crawl's status, so that its load can start once it is complete.

    The latest validation result for each page is kept in state, so an arbitrarily late fetch can
    still fix or break a crawl. Pages are stored and evaluated in fixed-size ranges, which
    distributes even a very long crawl across tasks.
    """

    schema = (
        "search_id bigint, crawl_date date, first_page bigint, "
        "n_fetches bigint, n_pages bigint, end_page bigint, status string"
    )
    keys = (*CRAWL_KEYS, "first_page")
    stretch_pages = 1024

    def prepare(self, stream: DataFrame) -> DataFrame:
        page_no = col("page_no").cast("bigint")
        fetches = check_pages(
            self.spread(stream.select(*FETCH_COLUMNS, "html")), self.site
        ).withColumns(
            {
                "page_no": page_no,
                "first_page": page_no - pmod(page_no - 1, lit(self.stretch_pages)),
                "n_fetches": lit(1).cast("bigint"),
            }
        )
        pages = col("after")
        pages_with_next = F.filter(pages, lambda page: page["has_next"])["page_no"]
        expected_pages = array_prepend(
            transform(pages_with_next, lambda n: n + 1), col("first_page")
        )
        end_fetch = get(
            F.filter(pages, lambda page: page["page_no"] == col("end_page")), 0
        )
        return (
            fold_by_key(fetches, self.keys, _latest_fetches)
            .withColumn(
                "end_page", array_min(array_except(expected_pages, pages_with_next))
            )
            .withColumns(
                {
                    "n_fetches": reduce(
                        pages["n_fetches"], expr("0L"), lambda acc, x: acc + x
                    ),
                    "n_pages": size(pages),
                    "status": status_from_error(
                        nvl2(end_fetch, end_fetch["error"], lit(MISSING_PAGE))
                    ),
                }
            )
        )

    def result(self) -> DataFrame:
        def extend_if_contiguous(acc: Column, page_range: Column) -> Column:
            is_contiguous = acc["end_page"] == page_range["first_page"]
            return when(is_contiguous, page_range.dropFields("first_page")).otherwise(
                acc
            )

        initial = struct(expr("1L").alias("end_page"), lit("waiting").alias("status"))
        page_ranges = sort_array(
            collect_list(struct("first_page", "end_page", "status"))
        )
        crawls = (
            self.table.read()
            .groupBy(*CRAWL_KEYS)
            .agg(
                F.sum("n_fetches").alias("n_fetches"),
                F.sum("n_pages").alias("n_pages"),
                reduce(page_ranges, initial, extend_if_contiguous).alias("end"),
            )
        )
        end_page = col("end.end_page").cast("int").alias("end_page")
        return crawls.select(
            *CRAWL_KEYS, "n_fetches", "n_pages", end_page, "end.status"
        )


def _latest_fetches(fetches: list[dict]) -> list[dict]:
    """Return the latest fetch of each page, with ``n_fetches`` summed over all its fetches."""
    latest_by_page = {}
    for fetch in sorted(fetches, key=itemgetter("page_no", "fetched_at", "fetch_id")):
        fetch["n_fetches"] += latest_by_page.get(fetch["page_no"], {}).get(
            "n_fetches", 0
        )
        latest_by_page[fetch["page_no"]] = fetch
    return list(latest_by_page.values())
