"""Parse the text fields of a listing card into typed values.

Every parser distinguishes missing input from malformed input: null input returns the field's
default value, and unparseable text returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split_part,
    struct,
    transform,
    translate,
    try_to_date,
    when,
)

_WHITESPACE = r"[ \t\n\r]"
_ORDINAL_SUFFIX = r"(?<=[0-9])(?:st|nd|rd|th)"
_DAY_MONTH_YEAR = rf"\A{_WHITESPACE}*([0-9]{{1,2}}){_WHITESPACE}+([A-Za-z]{{3}}){_WHITESPACE}+([1-9][0-9]{{3}})\z"
_PADDED_INTEGER = rf"\A{_WHITESPACE}*([+-]?[0-9]+){_WHITESPACE}*\z"
_SINGLE_NUMBER = r"\A[^0-9]*+([0-9]++)[^0-9]*+\z"

# Keyword that identifies each room type in a chip. The first match takes precedence.
ROOM_KEYWORDS = {"bedrooms": "bed", "bathrooms": "bath", "livingrooms": "living"}


def listed_date(text: Column) -> Column:
    """``Listed on 1st Mar 2024`` as ``2024-03-01``; ``''`` when absent."""
    date_text = regexp_replace(
        split_part(text, lit("on "), lit(2)), _ORDINAL_SUFFIX, ""
    )
    parsed = try_to_date(
        regexp_replace(date_text, _DAY_MONTH_YEAR, "$1 $2 $3"), "d MMM yyyy"
    )
    return when(text.isNull(), "").when(
        date_text.rlike(_DAY_MONTH_YEAR), parsed.cast("string")
    )


def price(text: Column) -> Column:
    """Parse ``£425,000`` into whole pounds, with no rounding or guessing. Null returns 0."""
    digits = regexp_extract(translate(text, "£,", ""), _PADDED_INTEGER, 1)
    return when(text.isNull(), 0).otherwise(digits.try_cast("bigint"))


def rooms(chips: Column) -> Column:
    """Parse chips such as ``3 beds`` into a struct of the three room counts.

    Each room type uses its last chip, or 0 if it has none. The struct is null if any chip,
    even one with no known room type, does not contain exactly one number.
    """

    def parse_chip(chip: Column) -> Column:
        matches = [
            when(chip.rlike(f"(?i){word}"), room)
            for room, word in ROOM_KEYWORDS.items()
        ]
        count = regexp_extract(chip, _SINGLE_NUMBER, 1).try_cast("bigint")
        return struct(coalesce(*matches).alias("room"), count.alias("n"))

    def update_counts(counts: Column, chip: Column) -> Column:
        updated = [
            when(chip["room"] == room, chip["n"]).otherwise(counts[room]).alias(room)
            for room in ROOM_KEYWORDS
        ]
        return when(counts.isNotNull() & chip["n"].isNotNull(), struct(*updated))

    initial_counts = struct(
        *[lit(0).cast("bigint").alias(room) for room in ROOM_KEYWORDS]
    )
    non_null_chips = array_compact(coalesce(chips, array()))
    return aggregate(
        transform(non_null_chips, parse_chip), initial_counts, update_counts
    )


def finger_print() -> Column:
    """Concatenate ``id`` and ``price``. There is no separator, so distinct listings can collide."""
    return concat("id", col("price").cast("string"))
