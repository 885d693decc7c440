"""Streaming jobs that update price statistics and emit alerts as crawls arrive."""

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from lintel.operators.sightings import ARRIVAL_ORDER, filter_priced
from lintel.schema import INPUT_SCHEMAS
from lintel.streaming.job import AppendJob, PublishJob
from lintel.streaming.state import deduplicate_stream, fold_by_key

# Sum as exact decimals so that the mean does not depend on batch boundaries.
_TOTALS_SCHEMA = "n bigint, min bigint, max bigint, total decimal(38,0)"


def _as_totals() -> list[Column]:
    """Express a single price as partial aggregates that can be merged in any grouping."""
    price = col("price")
    decimal_price = price.cast("decimal(38,0)")
    return [
        lit(1).alias("n"),
        price.alias("min"),
        price.alias("max"),
        decimal_price.alias("total"),
    ]


def _add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("total").alias("total"),
    )


def _mean() -> Column:
    return col("total").cast("double") / col("n")


class PriceStats(PublishJob):
    """Maintains price statistics per bedroom count, counting each price of a listing once."""

    schema = f"bedrooms bigint, {_TOTALS_SCHEMA}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        dedup_keys = ["id", "price", "bedrooms"]
        distinct_prices = deduplicate_stream(stream.select(*dedup_keys), dedup_keys)
        return _add_up(distinct_prices.select("bedrooms", *_as_totals()), ["bedrooms"])

    def result(self) -> DataFrame:
        return self.table.read_or_empty().select(
            "bedrooms", col("n").alias("n_prices"), "min", "max", _mean().alias("mean")
        )


class RollingPrices(PublishJob):
    """Maintains price statistics per area over sliding windows of ``period_days`` crawl dates.

    Rows that arrive more than ``max_delay_days`` after their crawl go to a side table. Unlike a
    watermark, this cutoff depends only on the row itself, not on what else has arrived.
    The state holds one row per area and day, from which the overlapping windows are aggregated.
    """

    schema = f"area string, period_start date, {_TOTALS_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_days: int = 7,
        max_delay_days: int = 3,
    ):
        super().__init__(spark, folder)
        self.period_days = period_days
        self.max_delay_days = max_delay_days

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        delay_days = datediff(col("landed_at").cast("date"), "snapshot_date")
        is_late = delay_days > self.max_delay_days
        late_rows_query = (
            stream.filter(is_late)
            .writeStream.trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/too_late_checkpoint")
            .start(f"{self.folder}/too_late", "parquet")
        )
        return [late_rows_query, *super().start(stream.filter(~is_late), **trigger)]

    def prepare(self, stream: DataFrame) -> DataFrame:
        group_keys = ["area", "snapshot_date"]
        return _add_up(
            filter_priced(stream).select(*group_keys, *_as_totals()), group_keys
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        start_dates = sequence(
            date_sub("snapshot_date", self.period_days - 1), "snapshot_date"
        )
        periods = batch.withColumn("period_start", explode(start_dates))
        super().publish(_add_up(periods, ["area", "period_start"]), batch_id)

    def too_late(self) -> DataFrame:
        """Return the rows that arrived more than ``max_delay_days`` after their crawl."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[self.input_name])
        return reader.parquet(f"{self.folder}/too_late")

    def result(self) -> DataFrame:
        return self.table.read_or_empty().select(
            "area",
            "period_start",
            col("n").alias("n_rows"),
            col("min").alias("min_price"),
            col("max").alias("max_price"),
            _mean().alias("mean_price"),
        )


class PriceDropAlerts(AppendJob):
    """Appends an alert whenever a listing arrives at a price below all its earlier ones.

    Each listing's running lows are kept in state. A row read out of order, for example when a
    delivery is split across batches, is merged into them in arrival order. Any alert it invalidates
    is appended again as ``withdrawn``, so the result does not depend on processing order.
    """

    schema = (
        "row_id bigint, id string, area string, snapshot_date date, price bigint, "
        "previous_low bigint, drop_share double, withdrawn boolean"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        offers = filter_priced(stream).select(
            "id", *ARRIVAL_ORDER, "area", "snapshot_date", "price"
        )
        old_alerts = _alerts(col("before"))
        new_alerts = _alerts(col("after"))
        changes = array(
            array_except(new_alerts, old_alerts), array_except(old_alerts, new_alerts)
        )
        price_drop = col("previous_low") - col("price")
        return (
            fold_by_key(offers, ["id"], _running_lows)
            .select("id", posexplode(changes).alias("nth", "alerts"))
            .select("id", (col("nth") == 1).alias("withdrawn"), inline("alerts"))
            .withColumn("drop_share", price_drop / col("previous_low"))
        )

    def result(self) -> DataFrame:
        changelog = self.stored()
        withdrawn = col("withdrawn")
        return (
            changelog.filter(~withdrawn)
            .drop(withdrawn)
            .exceptAll(changelog.filter(withdrawn).drop(withdrawn))
        )


def _running_lows(offers: list[dict]) -> list[dict]:
    """Return the offers that set a new minimum price, in arrival order."""
    lows = []
    for offer in sorted(offers, key=itemgetter(*ARRIVAL_ORDER)):
        if not lows or offer["price"] < lows[-1]["price"]:
            lows.append(offer)
    return lows


def _alerts(lows: Column) -> Column:
    """Return every low after the first, with the preceding low's price as ``previous_low``."""
    later_lows = F.slice(lows, 2, size(lows))
    return transform(
        later_lows, lambda low, i: low.withField("previous_low", lows[i]["price"])
    )
