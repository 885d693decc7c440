"""Write typed batches to dated snapshots and the lake table."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lintel.operators.lookup import lookup
from lintel.operators.merge import ON_FINGER_PRINT, with_finger_print
from lintel.operators.picks import first_per_key
from lintel.operators.profile import TableReport, describe_table
from lintel.operators.sightings import SIGHTING_ORDER
from lintel.schema import LISTING_COLUMNS
from lintel.sources.lake import BATCH_DATE, Lake
from lintel.sources.snapshots import Snapshots

logger = logging.getLogger(__name__)


def report(name: str, rows: DataFrame) -> TableReport:
    """Log and return the shape and a preview of a table that was just written."""
    summary = describe_table(name, rows)
    logger.info("%s", summary)
    return summary


def get_latest_run_rows(sightings: DataFrame) -> DataFrame:
    """Return the rows from each crawl's latest run. A rerun supersedes earlier runs."""
    crawl_keys = ["snapshot_date", "area", "search_id"]
    latest_runs = sightings.groupBy(*crawl_keys).agg(
        F.max("landed_at").alias("landed_at")
    )
    return lookup(sightings, latest_runs, [*crawl_keys, "landed_at"], "left_semi")


def store_snapshots(
    sightings: DataFrame,
    snapshots: Snapshots,
    covered_partitions: Iterable[Sequence] = (),
) -> DataFrame:
    """Write each crawl's latest run to the snapshots and return all stored snapshots."""
    snapshots.write(get_latest_run_rows(sightings), covered_partitions)
    stored = snapshots.read()
    report("snapshots", stored.drop(*snapshots.keys))
    return stored


def as_batches(listings: DataFrame, date_column: str = "snapshot_date") -> DataFrame:
    """Fingerprint the listings and assign them to lake batches by ``date_column``."""
    return with_finger_print(
        listings.select(*LISTING_COLUMNS, col(date_column).alias(BATCH_DATE))
    )


def create_or_merge(lake: Lake, batches: DataFrame) -> None:
    """Load batches in date order, creating the lake table from the first batch if needed.

    Each batch inserts only rows whose fingerprint was not already in the lake, so the load is
    idempotent and safe to retry after an interruption.
    """
    if not lake.exists():
        first_date = lit(batches.agg(F.min(BATCH_DATE)).first()[0])
        lake.create(batches.filter(col(BATCH_DATE) == first_date))
        batches = batches.filter(col(BATCH_DATE) > first_date)
    lake.merge_in_date_order(batches)


def merge_first_sightings(
    lake: Lake,
    sightings: DataFrame,
    keys: Sequence[str],
    condition: str = ON_FINGER_PRINT,
) -> DataFrame:
    """Merge only the earliest sighting for each value of ``keys``; return the inserted rows."""
    value_columns = [name for name in LISTING_COLUMNS if name not in keys]
    first_sightings = first_per_key(sightings, keys, SIGHTING_ORDER, value_columns)
    return lake.inserted_by(lake.merge(with_finger_print(first_sightings), condition))
