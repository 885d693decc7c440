"""Load the record feed, which may deliver any record more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, lit, nvl2, when, zeroifnull

from lintel.operators.records import RECORD_ERRORS, conform_records
from lintel.schema import STORED_COLUMNS, listing_ddl
from lintel.streaming.job import AppendJob
from lintel.streaming.state import deduplicate_stream

_ENVELOPE_COLUMNS = ("record_id", "search_id", "received_at", "received_date")


class RecordLoad(AppendJob):
    """Stores each record exactly once: as a listing, or in quarantine with its payload.

    Record ids are kept in state indefinitely, so duplicates are dropped however late they arrive.
    A watermark could not guarantee this.
    """

    input_name = "listing_records"
    arrival_time = "received_at"
    schema = (
        f"record_id bigint, search_id bigint, received_at timestamp_ntz, {listing_ddl()}, "
        "payload string, error string, outcome string, received_date date"
    )
    partition_by = ("outcome", "received_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return conform_records(deduplicate_stream(stream, ["record_id"])).withColumns(
            {
                "payload": when(col("error").isNotNull(), col("payload")),
                "outcome": nvl2("error", lit("rejected"), lit("accepted")),
                "received_date": col("received_at").cast("date"),
            }
        )

    def listings(self) -> DataFrame:
        """Return the accepted records."""
        return (
            self.stored()
            .filter("outcome = 'accepted'")
            .select(*_ENVELOPE_COLUMNS, *STORED_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their payloads and error codes."""
        return (
            self.stored()
            .filter("outcome = 'rejected'")
            .select(*_ENVELOPE_COLUMNS, "payload", "error")
        )

    def result(self) -> DataFrame:
        """Return accepted and rejected counts and the sum of accepted prices per hour received."""
        error = col("error")
        return (
            self.stored()
            .groupBy("received_date", hour("received_at").alias("received_hour"))
            .agg(
                count_if(error.isNull()).alias("n_accepted"),
                *[count_if(error == code).alias(f"n_{code}") for code in RECORD_ERRORS],
                zeroifnull(F.sum("price")).alias("price_sum"),
            )
        )
