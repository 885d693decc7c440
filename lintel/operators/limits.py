"""Validate text columns against the warehouse's column length limit."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    octet_length,
    when,
)

from lintel.schema import TEXT_COLUMNS, TEXT_LIMIT_BYTES


def is_too_long(column: str) -> Column:
    """Check whether the value exceeds the limit, in bytes rather than characters. Never null."""
    return coalesce(octet_length(column) > TEXT_LIMIT_BYTES, lit(False))


def fits_warehouse() -> Column:
    """Check whether every text column of a stored listing is within the limit."""
    return ~reduce(operator.or_, map(is_too_long, TEXT_COLUMNS))


def too_long_columns() -> Column:
    """Return the names of a stored listing's text columns that exceed the limit."""
    return array_compact(
        array(*[when(is_too_long(name), name) for name in TEXT_COLUMNS])
    )
