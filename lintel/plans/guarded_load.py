"""Daily load that rejects crawls with invalid input and preserves data from successful runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from lintel.concurrency import run_concurrently
from lintel.operators.cards import fail_on_rejects
from lintel.operators.crawls import CRAWL_KEYS
from lintel.operators.lookup import lookup
from lintel.plans.ingest import CARD_KEYS, IngestResult
from lintel.plans.store import as_batches, create_or_merge
from lintel.schema import STORED_COLUMNS, listing_ddl
from lintel.sources.lake import Lake
from lintel.sources.partitions import DatedPartitions
from lintel.sources.scratch import materialized
from lintel.sources.warehouse import Warehouse

_VERDICT_SCHEMA = (
    "search_id bigint, status string, error string, error_page int, error_pos int, "
    "ever_passed boolean"
)


class GuardedLoad:
    """All-or-nothing crawl loader with date-partitioned ``snapshots`` and ``verdicts`` in ``folder``.

    A valid crawl overwrites its snapshot rows, even if it is empty. A failed crawl updates only
    its verdict, which records the first error and whether rows from an earlier run are retained.
    """

    def __init__(self, folder: str, lake: Lake, warehouse: Warehouse):
        self.lake, self.warehouse = lake, warehouse
        snapshot_schema = f"search_id bigint, {listing_ddl()}"
        self.snapshots = DatedPartitions(
            lake.spark, f"{folder}/snapshots", snapshot_schema, ["crawl_date"]
        )
        self.verdicts = DatedPartitions(
            lake.spark, f"{folder}/verdicts", _VERDICT_SCHEMA, ["crawl_date"]
        )

    def run(self, crawls: IngestResult, fail_fast: bool = False) -> DataFrame:
        """Load the valid crawls and return the :meth:`totals` for all input crawl dates.

        With ``fail_fast``, invalid input raises :class:`RejectedInputError` and nothing is written.
        """
        if fail_fast:
            fail_on_rejects(crawls.rejects, list(CARD_KEYS))
        with materialized(crawls.verdicts(), "verdicts") as verdicts:
            dates = sorted(
                day for (day,) in verdicts.select("crawl_date").distinct().collect()
            )
            valid_crawls = verdicts.filter(col("status") == "ok").select(*CRAWL_KEYS)
            new_rows = lookup(crawls.listings, valid_crawls, CRAWL_KEYS, "left_semi")
            retained_rows = lookup(
                self.snapshots.read(dates), valid_crawls, CRAWL_KEYS, "left_anti"
            )
            snapshot_rows = retained_rows.unionByName(
                new_rows.select(*CRAWL_KEYS, *STORED_COLUMNS)
            )
            self.snapshots.replace_dates(snapshot_rows, dates)
            run_concurrently(
                self.lake.spark,
                lambda: self._merge(new_rows),
                lambda: self._record(verdicts, dates),
            )
        return self.totals(dates)

    def totals(self, dates: Sequence[date]) -> DataFrame:
        """Return stored verdict and snapshot totals per date, with lake and staging row counts."""
        is_failed = col("status") == "failed"
        crawl_counts = (
            self.verdicts.read(dates)
            .groupBy("crawl_date")
            .agg(
                count_if(~is_failed).alias("n_passed"),
                count_if(is_failed).alias("n_failed"),
                count_if(is_failed & col("ever_passed")).alias("n_protected"),
            )
        )
        snapshot_totals = (
            self.snapshots.read(dates)
            .groupBy("crawl_date")
            .agg(
                count("*").alias("snapshot_rows"),
                F.sum("price").alias("snapshot_price_sum"),
            )
        )
        row_counts = {
            "lake_rows": self.lake.read(),
            "staging_rows": self.warehouse.read(self.warehouse.staging),
        }
        row_counts = {
            name: df.agg(count("*")).scalar() for name, df in row_counts.items()
        }
        return (
            crawl_counts.join(snapshot_totals, "crawl_date", "left")
            .fillna(0)
            .withColumns(row_counts)
        )

    def _merge(self, listings: DataFrame) -> None:
        create_or_merge(self.lake, as_batches(listings, "crawl_date"))
        self.warehouse.load_staging(self.lake.read(), self.lake.edition())

    def _record(self, verdicts: DataFrame, dates: Sequence[date]) -> None:
        existing = self.verdicts.read(dates)
        keys = list(CRAWL_KEYS)
        ever_passed = (col("status") == "ok") | coalesce("ever_passed", lit(False))
        updates = verdicts.join(existing.select(*keys, "ever_passed"), keys, "left")
        updates = updates.withColumn("ever_passed", ever_passed).select(
            *existing.columns
        )
        self.verdicts.write(
            updates.unionByName(existing.join(verdicts, keys, "left_anti"))
        )
