"""Test benchmark decontamination against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from lintel.llm import decontamination, queries
from lintel.llm.decontamination import find_benchmark_passages
from lintel.llm.words import ALPHANUMERIC, Words, split_words
from lintel.llm.wu_manber import PatternTable
from lintel.sql_files import load_sql
from tests.llm.support import (
    ODD_TEXTS,
    alphanumeric_words,
    documents_frame,
    executed_plan,
    random_text,
    very_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def reference_findings(text, items, window_size):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = alphanumeric_words(item_text)
        width = min(window_size, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= item_ids
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def items_frame(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def as_words(texts):
    return split_words(
        pa.array([" ".join(text) for text in texts], pa.string()), ALPHANUMERIC
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    actual = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(actual, load_sql("llm", "benchmark_overlap"), sample_dir)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1000])
def test_edge_cases_match_reference_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(2)
    passages = [random_text(rng, 30) for _ in range(9)]
    items = [
        *enumerate(passages, start=5),
        (2, passages[0]),
        (2, passages[0]),
        (3, "two three"),
    ]
    items += [(None, "it's 1"), (4, "école"), (20, None), (21, "?!"), (22, "a " * 12)]
    halves = passages[1].split()[:5], passages[1].split()[5:10]
    texts = [
        *ODD_TEXTS,
        *[" ".join(half) for half in halves],
        " ".join(passages[2].split()[:9]),
        f"{random_text(rng, 200)}: {passages[0].upper().replace(' ', ', ')}! {passages[7]}",
        "a " * 500,
        f"{very_long_text()} {passages[8]}",
    ]
    rows = [*enumerate(texts), (None, passages[3]), (1, passages[3]), (1, passages[3])]
    documents = with_conflicting_columns(
        documents_frame(spark, rows), "item_ids", "digest", "found"
    )

    actual = find_benchmark_passages(
        documents, items_frame(spark, items), 10, shard_bytes
    )

    assert_same_rows(
        actual.select("doc_id", "n_words", "hit_words", "item_ids", "digest", "found"),
        [
            (doc_id, *reference_findings(text, items, 10), "mine", "mine")
            for doc_id, text in rows
        ],
    )


def test_empty_benchmark_has_no_matches_and_filter_runs_udf_once_without_shuffle(spark):
    documents = spark.range(3).selectExpr(
        "id AS doc_id", "concat('some text ', id) AS text"
    )
    clean = find_benchmark_passages(documents, items_frame(spark, [])).filter(
        "size(hit_words) = 0"
    )
    assert [row.n_words for row in clean.collect()] == [3, 3, 3]
    assert executed_plan(clean).count("ArrowEvalPython") == 1
    assert "Exchange" not in executed_plan(clean)


def test_shards_are_indexed_on_executors_and_searched_in_one_scan(spark, monkeypatch):
    rng = random.Random(4)
    items = [(n, random_text(rng, 15).ljust(100)) for n in range(20)]
    index_calls = spark.sparkContext.accumulator(0)
    rows_scanned = spark.sparkContext.accumulator(0)
    original_index = decontamination._index

    def count_index_calls(*args):
        index_calls.add(int(TaskContext.get() is not None))
        return original_index(*args)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination, "_index", count_index_calls)
    documents = documents_frame(spark, items)
    documents = documents.mapInArrow(count_scanned_rows, documents.schema)

    actual = find_benchmark_passages(
        documents, items_frame(spark, items), 10, 500
    ).collect()

    assert {row.doc_id: row.item_ids for row in actual} == {
        n: [str(n)] for n, _ in items
    }
    assert (index_calls.value, rows_scanned.value) == (4, 20)


@given(
    source=st.text("abc", min_size=9, max_size=14),
    texts=st.lists(st.text("abcd", max_size=300), max_size=3),
    length=st.integers(1, 9),
)
@settings(deadline=None)
def test_wu_manber_shifts_never_skip_a_match(source, texts, length):
    texts, starts = [*texts, source * 20], np.arange(len(source) - length + 1)
    patterns = as_words([source])
    words = as_words(texts)
    matches = PatternTable.build(patterns, starts, length).search(patterns, words)
    assert sorted(zip(*matches)) == [
        (offset + position, start)
        for offset, text in zip(words.offsets, texts)
        for position in range(len(text))
        for start in starts
        if text.startswith(source[start : start + length], position)
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda _, indices: np.zeros(len(indices), np.uint64)
    )
    patterns = as_words(["abc"])
    positions, _ = PatternTable.build(patterns, np.array([0]), 3).search(
        patterns, as_words(["abdabcab"])
    )
    assert positions.tolist() == [3]
