"""Test JSON record parsing against the standard library's parser."""

from pyspark.sql.functions import col

from lintel.operators import queries
from lintel.operators.records import conform_records, type_records
from lintel.sources.record_files import read_record_files
from lintel.sources.tables import Table
from tests.support import plain
from tests.support.compare import assert_same_rows, table_rows

# Synthetic test payloads, several of them intentionally malformed.
JSON_NUMBER_CASES = [
    "3",
    "-0",
    "3.000",
    "30e-1",
    "1E18",
    "1e19",
    "0.5",
    "1e-1",
    '"-03"',
    '" 3"',
    '"3\\n"',
]
JSON_NUMBER_CASES += [
    '""',
    '"425,000"',
    "false",
    "{}",
    "03",
    "+3",
    "3.",
    "Infinity",
    '"٣"',
    "100.0",
]
JSON_NUMBER_CASES += [
    f"{sign}{2**63 - n}{suffix}"
    for sign in ("", "-")
    for n in (0, 1)
    for suffix in ("", ".0")
]
JSON_NUMBER_CASES += [
    "9007199254740993e0",
    "1e-400",
    "0e999",
    "-0.0E-999",
    "1e999",
    "-1.50e+1",
    "0.0012e4",
]
JSON_NUMBER_CASES += [
    f"{2**63 - 1}e0",
    f"-{2**63}0e-1",
    f"{2**63}e0",
    "1.0000000000000000001e2",
]
JSON_NUMBER_CASES += ["7." + "0" * 50, "7." + "0" * 50 + "1"]
PAYLOADS = [f'{{"id": "a", "price": {number}}}' for number in JSON_NUMBER_CASES] + [
    ' \t{"id": ""}\r\n',
    '{"id": "\\u00e9\\ud83c\\udfe1\\n\\/"}',
    '{"\\u0069d": "a"}',
    '{"id": "a", "id": null}',
    '{"id": "\\"1e5\\\\", "o": {"price": 1e1}, "t": [true, -2], "price": 2e0, "price": 3e2}',
    '{"id": "a", "price": null, "price": 2}',
    '{"id": "a", "other": {"x": 1, "x": 2}}',
    '{"id": "a", "terms": {"x": 1, "x": 2}}',
    '{"id": {"x": 1, "x": 2}}',
    '{"id": "a", "terms": ["Freehold"]}',
    '{"id": "a", "_end_of_payload": 1}',
    '{"id": "a",}',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"} // note',
    '{"id": "raw\ttab"}',
    '{id: "a"}',
    "{}",
]


def create_payload_df(spark):
    return spark.createDataFrame([(payload,) for payload in PAYLOADS], "payload string")


def test_conform_records_handles_edge_case_payloads(spark):
    expected = [
        {"payload": payload, **plain.conform_payload(payload)} for payload in PAYLOADS
    ]
    assert_same_rows(conform_records(create_payload_df(spark)), expected)


def test_type_records_handles_edge_case_payloads(spark):
    typed_records = {payload: plain.typed_record(payload) for payload in PAYLOADS}
    expected = [
        {"payload": payload, **row} for payload, row in typed_records.items() if row
    ]
    valid_df = (
        type_records(create_payload_df(spark))
        .filter(col("error").isNull())
        .drop("error")
    )
    assert_same_rows(valid_df, expected)


def test_conform_listings_deduplicates_by_record_id(spark, data_dir):
    payloads = {
        row["record_id"]: row["payload"]
        for row in table_rows(data_dir, "listing_records")
    }
    expected = [
        {"record_id": key, **plain.conform_payload(payload)}
        for key, payload in payloads.items()
    ]
    assert_same_rows(queries.conform_listings(spark, data_dir), expected)


def test_every_non_blank_line_is_loaded_or_quarantined(spark, data_dir, tmp_path):
    payloads = [row["payload"] or "" for row in table_rows(data_dir, "listing_records")]
    lines = [payload.replace("\r", " ").replace("\n", " ") for payload in payloads]
    (tmp_path / "feed" / "deep").mkdir(parents=True)
    (tmp_path / "feed" / "deep" / "all.jsonl").write_text("\n".join(lines), "utf-8")

    records_df = read_record_files(spark, str(tmp_path / "feed"), str(tmp_path / "bad"))

    assert_same_rows(records_df, filter(None, map(plain.typed_record, lines)))
    invalid_rows = [
        (line,) for line in lines if line.strip() and not plain.typed_record(line)
    ]
    assert_same_rows(
        Table(spark, str(tmp_path / "bad")).read().select("payload"), invalid_rows
    )
