"""Strict, type-aware parsing of JSON objects.

By default, ``from_json`` accepts single quotes and trailing text, coerces numbers to strings,
and cannot distinguish a missing field from a null. Parsing each field as a variant preserves
its JSON type, so callers can decide what to accept.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    parse_json,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.reuse import with_value

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_payload"
_UP_TO_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+0-9.eE]*+)'
_NUMBER = r"(-?[0-9]+)\.?([0-9]*)[eE]?(.*)"


def parse_json_object(payload: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of variants, or null if the payload is not one JSON object.

    The parser stops after the first complete value, so the payload is wrapped in a two-element
    array. The second element is a sentinel holding the payload's hash, which the payload cannot
    forge. The parser only reaches it if nothing but whitespace follows the object.
    """
    schema = ", ".join(f"{name}: variant" for name in (*fields, _END_SENTINEL))
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(
        lit("["), payload, lit(f',{{"{_END_SENTINEL}":'), sentinel, lit("}]")
    )
    items = from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            get(items, 1)[_END_SENTINEL].cast("string") == sentinel, get(items, 0)
        )

    return with_value(items, unwrap_if_valid)


def get_json_field(parsed: Column, object_keys: Column, name: str) -> Column:
    """Return a field of a :func:`parse_json_object` result, or null only if it is absent.

    A variant cannot hold a nested object with duplicate keys, so a field that is listed in
    ``object_keys`` but could not be parsed is returned as ``{}``.
    """
    placeholder = when(array_contains(object_keys, name), parse_json(lit("{}")))
    return coalesce(parsed[name], placeholder)


def is_missing(value: Column) -> Column:
    """Return whether the field is absent or an explicit null."""
    return value.isNull() | is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return an unquoted 64-bit integer with no decimal point or exponent, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def extract_raw_number(payload: Column, name: str) -> Column:
    """Extract the raw text of a numeric field by quoting every number before parsing."""
    quoted = regexp_replace(payload, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return from_json(quoted, f"struct<{name}: string>")[name]


def parse_integer(value: Column, raw_number: Column) -> Column:
    """Parse a value like ``3``, ``3.0``, ``3e0`` or ``"3"`` as a 64-bit integer, or return null.

    A variant rounds numbers with an exponent to doubles, so those are parsed from ``raw_number``.
    """
    text = value.cast("string")
    return (
        when(
            schema_of_variant(value) == "DOUBLE",
            with_value(raw_number, _parse_exact_integer),
        )
        # A variant formats decimals without trailing zeros, so 3.0 matches just like 3.
        .when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
    )


def _parse_exact_integer(number: Column) -> Column:
    whole, fraction, exponent = (
        regexp_extract(number, _NUMBER, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(whole, fraction), lit("0"))
    n_zeros = zeroifnull(exponent.try_cast("double")) + length(whole) - length(digits)
    padded = concat(digits, repeat(lit("0"), n_zeros.try_cast("int"))).try_cast(
        "bigint"
    )
    return when(digits.isin("", "-"), 0).when(n_zeros.between(0, 18), padded)
