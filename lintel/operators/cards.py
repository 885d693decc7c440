"""Parse raw card text into typed, fingerprinted listings, with a rejection reason if invalid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lintel.errors import RejectedInputError
from lintel.functions import fields
from lintel.functions.terms import format_terms
from lintel.schema import ROOM_COLUMNS

FREE_TEXT_COLUMNS = ("listing_title", "description", "address")


def parse_and_validate_cards(cards: DataFrame) -> DataFrame:
    """Add the parsed listing columns and ``error``, leaving the raw text columns unchanged.

    ``error`` is the first of ``no_id``, ``bad_date``, ``bad_price`` and ``bad_rooms`` that
    applies, or null. A missing date, price or list of chips is not an error.
    """
    parsed = cards.withColumns(
        {
            "listed_date": fields.listed_date(col("date_text")),
            "price": fields.price(col("price_text")),
            "_rooms": fields.rooms(col("chips")),
            "terms": format_terms(col("tags")),
        }
    )
    error = (
        when(col("id").isNull(), "no_id")
        .when(col("listed_date").isNull(), "bad_date")
        .when(col("price").isNull(), "bad_price")
        .when(col("_rooms").isNull(), "bad_rooms")
    )
    rooms = {room: col("_rooms")[room] for room in ROOM_COLUMNS}
    derived = {**rooms, "finger_print": fields.finger_print(), "error": error}
    return parsed.withColumns(derived).drop("_rooms")


def accepted_cards(validated: DataFrame) -> DataFrame:
    """Return the cards without an error, filling null free-text columns with ``''``."""
    return validated.filter(col("error").isNull()).fillna("", list(FREE_TEXT_COLUMNS))


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have an ``error``."""
    return validated.filter(col("error").isNotNull())


def fail_on_rejects(rejects: DataFrame, order_by: list[str]) -> None:
    """Raise :class:`RejectedInputError` for the first rejected row by ``order_by``, if any."""
    for reject in rejects.select("error", *order_by).orderBy(*order_by).take(1):
        location = ", ".join(f"{name}={reject[name]}" for name in order_by)
        raise RejectedInputError(f"{reject['error']} at {location}")
