"""Date-partitioned snapshots of each batch as received, and of its rejected records."""

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.merge import with_finger_print
from lintel.schema import listing_ddl
from lintel.sources.partitions import DatedPartitions


class Snapshots(DatedPartitions):
    """Listings partitioned by ``snapshot_date`` and optionally by area, fingerprinted on write."""

    def __init__(self, spark: SparkSession, path: str, by_area: bool = True):
        partition_keys = ["snapshot_date", "area"] if by_area else ["snapshot_date"]
        super().__init__(spark, path, listing_ddl(), partition_keys)

    def _write(self, df: DataFrame, covered_keys_df: DataFrame | None) -> None:
        super()._write(with_finger_print(df), covered_keys_df)


class DatedRejects(DatedPartitions):
    """Pages and cards rejected during ingestion, partitioned by ``crawl_date``."""

    def __init__(self, spark: SparkSession, path: str):
        columns = "search_id bigint, page_no int, card_pos int, id string, error string"
        super().__init__(spark, path, columns, ["crawl_date"])
