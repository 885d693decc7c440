"""Parse JSON payloads into listing columns."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, json_object_keys, when

from lintel.functions import json_values
from lintel.functions.fields import finger_print
from lintel.schema import LISTING_COLUMNS, NUMBER_COLUMNS, STORED_COLUMNS, TEXT_COLUMNS

RECORD_ERRORS = ("bad_json", "no_id", "bad_type")


def conform_records(records: DataFrame) -> DataFrame:
    """Parse ``payload`` leniently, adding the eleven stored columns and ``error``.

    Missing text fields default to null and missing numbers to 0. Numbers may be given as ``3.0``
    or ``"3"``, but not as null. A supplied fingerprint is recomputed; unknown fields are dropped.
    ``error`` is the first of :data:`RECORD_ERRORS` that applies. If it is set, all eleven stored
    columns are null.
    """
    values = {name: json_values.as_text(_field(name)) for name in TEXT_COLUMNS}
    for name in NUMBER_COLUMNS:
        raw_number = json_values.extract_raw_number(col("payload"), name)
        number = json_values.parse_integer(_field(name), raw_number)
        values[name] = when(_field(name).isNull(), 0).otherwise(number)
    type_errors = [_has_type_mismatch(name) for name in TEXT_COLUMNS]
    type_errors += [col(name).isNull() for name in NUMBER_COLUMNS]
    error = (
        when(col("_object").isNull(), "bad_json")
        .when(json_values.is_missing(_field("id")), "no_id")
        .when(reduce(operator.or_, type_errors), "bad_type")
    )
    valid_values = {
        name: when(col("error").isNull(), col(name)) for name in LISTING_COLUMNS
    }
    return (
        _read(records, values, error)
        .withColumns(valid_values)
        .withColumn("finger_print", finger_print())
        .select(*records.columns, *STORED_COLUMNS, "error")
    )


def type_records(records: DataFrame) -> DataFrame:
    """Parse ``payload`` strictly, adding the ten listing columns and ``error``.

    No defaults or type coercion are applied: missing and null fields are null, and a type
    mismatch is ``bad_type``. A payload that is not a single JSON object is ``bad_json``.
    """
    values = {
        name: (
            json_values.as_integer if name in NUMBER_COLUMNS else json_values.as_text
        )(_field(name))
        for name in LISTING_COLUMNS
    }
    error = when(col("_object").isNull(), "bad_json").when(
        reduce(operator.or_, map(_has_type_mismatch, LISTING_COLUMNS)), "bad_type"
    )
    return _read(records, values, error)


def _read(records: DataFrame, values: dict[str, Column], error: Column) -> DataFrame:
    temp_cols = {
        "_object": json_values.parse_json_object(col("payload"), values),
        "_names": json_object_keys("payload"),
    }
    return (
        records.withColumns(temp_cols)
        .withColumns(values)
        .withColumn("error", error)
        .drop(*temp_cols)
    )


def _field(name: str) -> Column:
    return json_values.get_json_field(col("_object"), col("_names"), name)


def _has_type_mismatch(name: str) -> Column:
    """Check whether the payload has a value of the wrong type for the field."""
    return col(name).isNull() & ~json_values.is_missing(_field(name))
