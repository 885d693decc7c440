"""Build the cleaned layer, so that consumers need not handle the crawler's placeholder values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lintel.functions.dates import strict_date
from lintel.functions.text import blank_to_null, normalize_whitespace
from lintel.operators.cards import FREE_TEXT_COLUMNS
from lintel.operators.sightings import latest_sightings
from lintel.schema import LISTING_COLUMNS, NUMBER_COLUMNS
from lintel.sources.tables import publish


def clean(sightings: DataFrame) -> DataFrame:
    """Return each listing's latest sighting, with normalized text and a typed date.

    Placeholder values become null. Missing values are not forward-filled from earlier sightings,
    which may be stale.
    """
    latest = latest_sightings(
        sightings,
        ["area", *LISTING_COLUMNS[1:]],
        first_seen=F.min("snapshot_date"),
        last_seen=F.max("snapshot_date"),
    )
    return latest.withColumns(
        {
            **{
                name: blank_to_null(normalize_whitespace(col(name)))
                for name in FREE_TEXT_COLUMNS
            },
            **{name: when(col(name) > 0, col(name)) for name in NUMBER_COLUMNS},
            "listed_date": strict_date(col("listed_date")),
            "terms": when(~col("terms").isin("", "[]"), col("terms")),
        }
    )


def build_clean_layer(sightings: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the table at ``output_path`` with the cleaned listings, and return it."""
    return publish(clean(sightings), output_path)
