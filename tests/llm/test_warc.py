"""Test WARC round trips and capture index ordering. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, timestamp_seconds

from lintel.errors import TableExistsError, TableNotFoundError
from lintel.llm import capture_index, queries, warc
from lintel.llm.capture_index import build_capture_histories, loser_tree_merge, url_key
from lintel.sources.scratch import materialize
from lintel.sql_files import load_sql
from tests.llm.support import very_long_text, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows

NOON = datetime(2024, 3, 10, 12)
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archived_sample_pages_match_reference_sql(spark, sample_dir):
    actual_df = queries.archived_pages(spark, sample_dir).select(*RECORD_COLUMNS)
    assert_matches_sql(actual_df, load_sql("llm", "archived_payloads"), sample_dir)


def test_edge_case_payloads_and_revisits_round_trip(spark, tmp_path, either_join):
    warc_framing = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 4
    cases = [(1, None, None), (2, "", None), (3, "x" * 99, None), (4, "x" * 99, None)]
    cases += [
        (6, "é" * 50, 5),
        (5, "é" * 50, None),
        (5, "é" * 50, None),
        (None, "é" * 50, 5),
    ]
    cases += [(7, very_long_text(), None), (8, very_long_text(), 7), (None, "\0", None)]
    cases += [
        (-1, warc_framing, None),
        *[(n, warc_framing, -1) for n in range(100, 130)],
    ]
    pages_df = pages_frame(spark, [(page_id, None, html) for page_id, html, _ in cases])
    warc.write_archives(
        with_conflicting_columns(pages_df, "digest", "payload", "fetched_at"),
        str(tmp_path),
    )

    records_df = warc.read_archives(spark, str(tmp_path))

    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, html, refers_to in cases
    ]
    expected_payloads = [
        (page_id, b"" if refers_to else payload)
        for page_id, payload, refers_to in payloads
    ]
    assert_same_rows(records_df.select("page_id", "payload"), expected_payloads)
    assert_same_rows(
        warc.resolve_revisits(warc.digest_payloads(records_df)).select(*RECORD_COLUMNS),
        [
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for page_id, payload, refers_to in payloads
        ],
    )


def test_each_record_is_a_gzip_member_with_correct_lengths(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n} é\r\nForged: 1", f"<p>{n % 5}é</p>" * 20)
        for n in range(20)
    ]
    pages_df = pages_frame(spark, rows).withColumn(
        "fetched_at", timestamp_seconds(lit(86_399))
    )
    warc.write_archives(pages_df.coalesce(1), str(tmp_path), archive_bytes=2000)
    records = warc.read_archives(spark, str(tmp_path)).collect()

    assert len(records) == 20 > len({record.archive for record in records}) > 2
    for record in records:
        gzip_member = (tmp_path / record.archive).read_bytes()[record.offset :][
            : record.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1"
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            fields["WARC-Date"]
            == f"{record.fetched_at.isoformat()}Z"
            == "1970-01-01T23:59:59Z"
        )
        assert record.url == f"http://a.example/{record.page_id}%20é%0D%0AForged:%201"
        assert ("WARC-Profile" in fields) == (record.page_id >= 5)


def test_ignores_orphan_files_and_raises_on_truncated_archive(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        warc.read_archives(spark, str(tmp_path))
    pages_df = pages_frame(spark, [(1, "http://a.example/", "<p>")])
    warc.write_archives(pages_df, str(tmp_path))
    with pytest.raises(TableExistsError):
        warc.write_archives(pages_df, str(tmp_path))

    (archive,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "lost-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert warc.read_archives(spark, str(tmp_path)).count() == 1
    archive.write_bytes(archive.read_bytes()[:-1])
    with pytest.raises(PythonException, match="0 whole records instead of 1"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_url_key_canonicalizes_urls(spark):
    expected = [
        ("HTTPS://me@WWW.Example.com:443/A?b=1#top", "com,example)/a?b=1"),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://example.com?a b", "com,example)/?a%20b"),
        ("no host", "-"),
        (None, "-"),
    ]
    urls_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_same_rows(urls_df.select("url", url_key(col("url"))), expected)


def test_histories_are_globally_sorted_when_hot_url_spans_range_partitions(spark):
    rng = random.Random(4)
    paths = [
        rng.choice("aé🏡\uff5e") * rng.randint(1, 9) if n % 3 else "hot"
        for n in range(900)
    ]
    rows = [(path, NOON + timedelta(hours=rng.randint(0, 40))) for path in paths] + [
        ("hot", None)
    ]
    captures_df = spark.createDataFrame(
        [(f"http://a.example/{path}", fetched_at) for path, fetched_at in rows],
        "url string, fetched_at timestamp_ntz",
    )
    actual_df = build_capture_histories(
        with_conflicting_columns(captures_df, "line", "first", "position"), 50
    )

    total_counts = Counter(path for path, _ in rows)
    running_counts = Counter()
    expected = []
    for path, fetched_at in sorted(
        rows, key=lambda row: (row[0], row[1] or datetime.min)
    ):
        running_counts[path] += 1
        expected.append(
            (
                f"example,a)/{path}",
                fetched_at,
                len(expected),
                running_counts[path],
                total_counts[path],
            )
        )
    numeric_columns = ["position", "capture_no", "n_captures"]
    actual_df = actual_df.select(
        "url_key", "fetched_at", *numeric_columns, "line", "first"
    )
    assert_same_rows(actual_df, [(*row, "mine", "mine") for row in expected])


def test_merge_index_spreads_duplicate_lines_across_partitions(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(capture_index, "materialize", spy_materialize)
    lines = [f"{n:04}" if n % 3 else "3000" for n in range(6000)]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert_same_rows(capture_index.merge_index(lines_df, 200), enumerate(sorted(lines)))
    assert (
        max(Counter(row.part for row in materialized_dfs[0].collect()).values()) < 400
    )


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))
