"""Roll back runs from the lake. A *run* is one delivery of a crawl for a given search and date.

The lake deduplicates by fingerprint, keeping the first arrival and skipping later sightings.
Rolling back a run therefore inserts some of those skipped sightings as replacements.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2

from lintel.operators.lookup import lookup
from lintel.operators.merge import with_finger_print
from lintel.operators.picks import first_per_key
from lintel.operators.sightings import ARRIVAL_ORDER
from lintel.schema import LISTING_COLUMNS
from lintel.sources.lake import Lake
from lintel.sources.scratch import materialize

RUN_KEYS = ("search_id", "snapshot_date", "landed_at")
# Pass this as the lake's origin to track which run inserted each row.
RUN_ORIGIN = (
    "search_id bigint, snapshot_date date, landed_at timestamp_ntz, row_id bigint"
)


def load_runs(lake: Lake, sightings: DataFrame) -> None:
    """Insert the first arrival of each fingerprint not yet in the lake, with its run lineage."""
    lake.merge(_first_arrivals(with_finger_print(sightings)))


def superseded_runs(sightings: DataFrame) -> DataFrame:
    """Return the runs superseded by a later run of the same crawl."""
    latest_landed_at = F.max("landed_at").over(
        Window.partitionBy("search_id", "snapshot_date")
    )
    runs = sightings.select(*RUN_KEYS).distinct().withColumn("last", latest_landed_at)
    return runs.filter(col("landed_at") < col("last")).select(*RUN_KEYS)


def withdraw_runs(lake: Lake, runs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Roll back ``runs``, leaving the lake as if loaded from ``sightings`` without them.

    Returns one row per removed row, marked ``deleted``, or ``replaced`` along with its
    replacement. The lake is rewritten in a single step, and only if there are rows to remove.
    """
    runs = materialize(runs.select(*RUN_KEYS).dropna().distinct(), "runs")
    lake = lake.with_all_origins()
    stored = lake.read_with_dates()
    removed = lookup(stored.dropna(subset=list(RUN_KEYS)), runs, RUN_KEYS, "left_semi")
    removed = materialize(removed.select("finger_print", "row_id"), "removed")
    candidates = with_finger_print(lookup(sightings, runs, RUN_KEYS, "left_anti"))
    replacements = lookup(
        candidates, removed.select("finger_print"), ["finger_print"], "left_semi"
    )
    replacements = materialize(_first_arrivals(replacements), "heirs")
    if not removed.isEmpty():
        retained = lookup(stored, removed, removed.columns, "left_anti")
        lake.replace(retained.unionByName(replacements, allowMissingColumns=True))

    removed = removed.withColumnRenamed("row_id", "removed_row_id")
    return removed.join(replacements, "finger_print", "left").select(
        "finger_print",
        nvl2("row_id", lit("replaced"), lit("deleted")).alias("action"),
        "removed_row_id",
        col("row_id").alias("new_row_id"),
        *LISTING_COLUMNS,
    )


def _first_arrivals(sightings: DataFrame) -> DataFrame:
    columns = [*LISTING_COLUMNS, *RUN_KEYS, "row_id"]
    return first_per_key(sightings, ["finger_print"], ARRIVAL_ORDER, columns)
