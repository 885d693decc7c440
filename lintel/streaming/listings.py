"""Streaming jobs that update listing tables as crawls arrive."""

import logging
from datetime import date
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from lintel.errors import StaleVersionError
from lintel.operators.merge import unmatched_rows, with_finger_print
from lintel.operators.sightings import ARRIVAL_ORDER, latest_sightings
from lintel.schema import LISTING_COLUMNS, listing_ddl
from lintel.sources import filesystem
from lintel.sources.lake import Lake
from lintel.sources.parquet import parquet_writer
from lintel.sources.scratch import materialized
from lintel.sources.tables import Commit, Table
from lintel.streaming.job import StreamJob, UpsertJob
from lintel.streaming.state import fold_by_key

logger = logging.getLogger(__name__)


class LakeMerge(StreamJob):
    """Inserts the earliest row for each new fingerprint into a lake table.

    The state store keeps a running count per fingerprint. A fingerprint is new when its count in
    the batch equals that total. Rows already in the lake, or written by another job, are added to
    the counts once, when they are discovered.

    The lake is insert-only, so a row that precedes a stored one in arrival order cannot replace
    it and goes to ``out_of_order`` instead. To avoid this, move each delivery into the input
    folder atomically, as one file or one folder; a batch always reads all available files.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, lake: Lake | None = None):
        super().__init__(spark, folder)
        self.lake = lake or Lake(spark, f"{folder}/lake")
        arrival_schema = f"landed_at timestamp_ntz, row_id bigint, {listing_ddl()}"
        self.out_of_order = Table(spark, f"{folder}/out_of_order", arrival_schema)
        self._held = f"{folder}/held"
        self._merged = f"{folder}/merged"
        self._last_batch, self._next_version = -1, 0
        self._uncounted: list[Commit] = []

    def read_inbox(
        self, input_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        if max_files_per_batch:
            logger.warning("ignoring the limit on files, which could split a landing")
        return super().read_inbox(input_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the incoming rows with the running totals for their fingerprints."""
        commit_markers = filesystem.glob_paths(self.spark, self._merged, "*")
        progress = [tuple(map(int, name.split("-"))) for name in commit_markers]
        self._last_batch, self._next_version = max(progress, default=(-1, 0))
        filesystem.make_folder(self.spark, self._held)
        self._note_other_writes()

        incoming = with_finger_print(stream).select(
            "finger_print", struct(*ARRIVAL_ORDER).alias("arrival"), *LISTING_COLUMNS
        )
        existing_keys = self.spark.readStream.schema("finger_print string").parquet(
            self._held
        )
        first_arrival = when(count("arrival.row_id") == count("*"), F.min("arrival"))
        totals = (
            incoming.unionByName(existing_keys, allowMissingColumns=True)
            .groupBy("finger_print")
            .agg(count("*").alias("n_ever"), first_arrival.alias("first_ever"))
        )
        return incoming.unionByName(totals, allowMissingColumns=True)

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        return prepared.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self.lake.read()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self._last_batch:
            raise StaleVersionError(f"{self.folder} is already past batch {batch_id}")
        first_arrivals = (
            batch.groupBy("finger_print")
            .agg(
                F.min("arrival").alias("arrival"),
                min_by(struct(*LISTING_COLUMNS), "arrival").alias("listing"),
                F.min("first_ever").alias("first_ever"),
                (count("arrival") == F.max("n_ever")).alias("is_new"),
            )
            .filter(col("arrival") == col("first_ever"))
            .select("finger_print", "arrival.*", "listing.*", "is_new")
        )
        # Materializing updates the state store, so it must run even for an already merged batch.
        with materialized(first_arrivals, "arrivals") as first_arrivals:
            if batch_id == self._last_batch:
                return
            if not (out_of_order := first_arrivals.filter(~col("is_new"))).isEmpty():
                logger.warning("batch %d holds rows that came out of order", batch_id)
                self.out_of_order.append(out_of_order, batch_id)
            self._note_other_writes()
            new_rows = first_arrivals.filter("is_new")
            if self._uncounted:
                new_rows = unmatched_rows(
                    new_rows, self.lake.inserted_by(*self._uncounted)
                )
            self._next_version, self._uncounted = (
                self.lake.insert(new_rows).version + 1,
                [],
            )
        filesystem.make_folder(
            self.spark, f"{self._merged}/{batch_id}-{self._next_version}"
        )

    def _note_other_writes(self) -> None:
        """Feed the stream the fingerprints from lake commits that this job has no marker for.

        These can include the job's own write, if it stopped before writing the commit marker.
        They are not counted until the next batch, so the current one is checked against them
        directly.
        """
        if commits := self.lake.table.commits(since=self._next_version):
            existing_keys = self.lake.inserted_by(*commits).select("finger_print")
            parquet_writer(existing_keys).parquet(self._held, mode="append")
            self._next_version = commits[-1].version + 1
            self._uncounted += commits


class CurrentListings(UpsertJob):
    """Upserts each listing's row from its latest crawl. Late crawls only update the aggregates."""

    output_mode = "update"
    schema = (
        f"{listing_ddl()}, area string, first_seen date, last_seen date, n_rows bigint"
    )
    keys = ("id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = latest_sightings(
            stream,
            [*LISTING_COLUMNS[1:], "area"],
            first_seen=F.min("snapshot_date"),
            last_seen=F.max("snapshot_date"),
            n_rows=count("*"),
        )
        return with_finger_print(latest)

    def result(self) -> DataFrame:
        return self.table.read()


class ListingSpells(UpsertJob):
    """Sessionizes each listing's sightings into on-market intervals (spells), split at long gaps.

    A session window would need a watermark, which would drop late crawls. Instead, each sighting
    is merged into the listing's intervals in the state store, where it may bridge two of them.
    """

    schema = (
        "id string, spells "
        "array<struct<spell_start: date, spell_end: date, n_rows: bigint, lowest_price: bigint>>"
    )
    keys = ("id",)

    def __init__(self, spark: SparkSession, folder: str, max_gap_days: int = 14):
        super().__init__(spark, folder)
        self.max_gap_days = max_gap_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        daily_intervals = stream.select(
            "id",
            col("snapshot_date").alias("spell_start"),
            col("snapshot_date").alias("spell_end"),
            lit(1).cast("bigint").alias("n_rows"),
            when(col("price") > 0, col("price")).alias("lowest_price"),
        )
        merged = fold_by_key(
            daily_intervals, self.keys, partial(_merge_intervals, self.max_gap_days)
        )
        return merged.withColumnRenamed("after", "spells")

    def result(self) -> DataFrame:
        return self.table.read().select("id", inline("spells"))


def _merge_intervals(max_gap_days: int, pieces: list[dict]) -> list[dict]:
    """Merge intervals that overlap or are at most ``max_gap_days`` apart."""
    first, *rest = sorted(pieces, key=itemgetter("spell_start"))
    merged = [first]
    for interval in rest:
        last = merged[-1]
        gap = date.fromisoformat(interval["spell_start"]) - date.fromisoformat(
            last["spell_end"]
        )
        if gap.days > max_gap_days:
            merged.append(interval)
            continue
        prices = filter(None, (last["lowest_price"], interval["lowest_price"]))
        last["spell_end"] = max(last["spell_end"], interval["spell_end"])
        last["n_rows"] += interval["n_rows"]
        last["lowest_price"] = min(prices, default=None)
    return merged
