"""Column functions for text normalization and address parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split_part,
    substring_index,
    trim,
    upper,
)

_SEPARATOR_CHARS = r", \t\n\r"
_TRAILING_POSTCODE = rf"(?<![^{_SEPARATOR_CHARS}])([A-Za-z]{{1,2}}[0-9]{{1,2}}[A-Za-z]?)[{_SEPARATOR_CHARS}]*+\z"


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space, and trim the result."""
    return trim(regexp_replace(text, r"[ \t\n\r]+", " "))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text and keep only a-z and 0-9."""
    return regexp_replace(lower(text), "[^a-z0-9]+", "")


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, in order. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def postcode_district(address: Column) -> Column:
    """Extract the trailing postcode district (e.g. ``QL2``, ``EC1A``) in uppercase, or null."""
    return blank_to_null(upper(regexp_extract(address, _TRAILING_POSTCODE, 1)))


def place(address: Column) -> Column:
    """Extract the town and postcode district (the text after the last comma) in lowercase."""
    return lower(trim(substring_index(coalesce(address, lit("")), ",", -1)))


def town(address: Column) -> Column:
    """Extract the last address component, minus postcode district, as lowercase alphanumerics."""
    return normalize_alphanumeric(
        regexp_replace(place(address), _TRAILING_POSTCODE, "")
    )


def district(address: Column) -> Column:
    """Extract the second-to-last address component as lowercase alphanumerics."""
    return normalize_alphanumeric(split_part(address, lit(","), lit(-2)))
