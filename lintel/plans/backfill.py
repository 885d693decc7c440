"""Resumable backfill of a long date range into the snapshots and the lake."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from lintel.plans.store import as_batches, create_or_merge
from lintel.sources.lake import BATCH_DATE, Lake
from lintel.sources.snapshots import Snapshots
from lintel.sources.tables import Table

_LEDGER_SCHEMA = (
    "snapshot_date date, snapshot_rows bigint, inserted_rows bigint, "
    "inserted_price_sum bigint, lake_rows bigint"
)

logger = logging.getLogger(__name__)


class Backfill:
    """A resumable backfill whose only state is a persisted ledger of completed dates.

    Each date is written before it is recorded. Writes are idempotent: rewriting a date replaces
    its snapshot and inserts nothing into the lake, so dates left unrecorded by an interrupted run
    are safely reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshots: str,
        lake: str,
        ledger: str,
        by_area: bool = False,
    ):
        self.snapshots = Snapshots(spark, snapshots, by_area)
        self.lake = Lake(spark, lake)
        self.ledger = Table(spark, ledger, _LEDGER_SCHEMA)

    def run(self, sightings: DataFrame, dates_per_step: int = 60) -> DataFrame:
        """Load every pending date, oldest first, and return the ledger.

        Each step reads the lake once for all its dates. An interruption loses at most one step.
        """
        pending = self.pending_dates(sightings)
        for start in range(0, len(pending), dates_per_step):
            dates = pending[start : start + dates_per_step]
            self.write(sightings, dates)
            self.record(dates)
        return self.ledger.read_or_empty()

    def pending_dates(self, sightings: DataFrame) -> list[date]:
        """Return the snapshot dates that are not yet in the ledger, in ascending order."""
        dates = sightings.select("snapshot_date").distinct()
        pending = dates.join(self.ledger.read_or_empty(), "snapshot_date", "left_anti")
        return sorted(row.snapshot_date for row in pending.collect())

    def write(self, sightings: DataFrame, dates: Sequence[date]) -> None:
        """Write the snapshots for ``dates`` and merge their rows into the lake."""
        batch = sightings.filter(col("snapshot_date").isin(list(dates)))
        self.snapshots.replace_dates(batch, dates)
        create_or_merge(self.lake, as_batches(batch))

    def record(self, dates: Sequence[date]) -> None:
        """Append completed dates to the ledger, with metrics computed from the stored data."""
        date_filter = col("snapshot_date").isin(list(dates))
        snapshot_counts = self.snapshots.read(dates).groupBy("snapshot_date").count()
        batch_totals = self.lake.batch_totals().withColumnRenamed(
            BATCH_DATE, "snapshot_date"
        )
        # One row per date. The lake's initial rows have a null date, so they sort first.
        daily_metrics = snapshot_counts.join(
            batch_totals, "snapshot_date", "full"
        ).select(
            "snapshot_date",
            zeroifnull("count").alias("snapshot_rows"),
            zeroifnull("n_rows").alias("inserted_rows"),
            zeroifnull("price_sum").try_cast("bigint").alias("inserted_price_sum"),
            F.sum("growth").over(Window.orderBy("snapshot_date")).alias("lake_rows"),
        )
        self.ledger.append(daily_metrics.filter(date_filter))
        logger.info("finished %d dates", len(dates))
