"""Test winnowing-based line deduplication against a brute-force search for maximal runs."""

import operator
import random
import re
from collections import Counter
from itertools import takewhile

import pytest

from lintel.llm import queries
from lintel.llm.repeated_lines import remove_repeated_runs
from tests.llm.support import (
    ODD_TEXTS,
    documents_frame,
    executed_plan,
    very_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, table_rows


def maximal_runs(lines, occurrences):
    """Yield (start, end) for each match with an earlier run that cannot be extended either way."""
    for start, line in enumerate(lines):
        for prev_lines, prev_start in occurrences.setdefault(line, []):
            if not (
                start and prev_start and lines[start - 1] == prev_lines[prev_start - 1]
            ):
                matches = takewhile(
                    bool, map(operator.eq, lines[start:], prev_lines[prev_start:])
                )
                yield start, start + sum(matches)
        occurrences[line].append((lines, start))


def non_blank_lines(text):
    lines = enumerate((text or "").split("\n"))
    return {n: stripped for n, line in lines if (stripped := line.strip(" \t\r\f\v"))}


def reference_removal(rows, min_lines=3, min_bytes=100, min_documents=10):
    occurrences = {}
    doc_freq = Counter(
        line for _, text in rows for line in set(non_blank_lines(text).values())
    )
    for doc_id, text in rows:
        lines, removed = (text or "").split("\n"), set()
        non_blank = non_blank_lines(text)
        line_numbers = list(non_blank)
        contents = list(non_blank.values())
        for start, end in set(maximal_runs(contents, occurrences)):
            run = contents[start:end]
            is_common = any(doc_freq[line] >= min_documents for line in run)
            if (
                is_common
                or len(run) >= min_lines
                or len("".join(run).encode()) >= min_bytes
            ):
                removed.update(range(line_numbers[start], line_numbers[end - 1] + 1))
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, text and deduped_text, sorted(removed)


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, sample_dir, stored_plans
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, text, len(removed))
        for doc_id, text, removed in reference_removal(rows)
    ]
    actual = queries.deduplicated_lines(spark, sample_dir)
    assert sum(count > 0 for *_, count in expected) > 50
    assert_same_rows(actual, expected)
    assert not re.search(
        "Python|Arrow|NestedLoop", "".join([*stored_plans, executed_plan(actual)])
    )


# No line appears in 1000 documents, so those cases test only the length thresholds.
# Only "a" reaches the 230-document threshold.
@pytest.mark.parametrize(
    ("min_lines", "min_bytes", "min_documents"),
    [(1, 100, 1000), (5, 30, 1000), (4, 50, 230)],
)
def test_low_cardinality_lines_match_reference(
    spark, either_join, min_lines, min_bytes, min_documents
):
    rng = random.Random(min_lines)
    line_pool = ["", " ", "a", " a\r", "b", "c", "d", "e", "é" * 8, "x" * 25, "y" * 40]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(300)
    ]
    rows = list(enumerate([*ODD_TEXTS, "same\n" * 20, *texts, *ODD_TEXTS]))
    actual = remove_repeated_runs(
        documents_frame(spark, rows), min_lines, min_bytes, min_documents
    )
    assert_same_rows(
        actual, reference_removal(rows, min_lines, min_bytes, min_documents)
    )


def test_removes_short_and_blank_lines_in_same_run_as_long_line(spark):
    long_x, long_y = "x" * 100, "y" * 100
    cases = [
        (f"a\n{long_x}\nb\nc\n{long_y}\n\n{long_y}z", []),
        (f"{long_x}\nb", [0, 1]),
        (f"new\na\n{long_x}\nb\nc\nend", [1, 2, 3, 4]),
        (f"{long_x}\nc", [0]),
        (f"top\n\n{long_y}\n\n{long_y}z\n\nb", [2, 3, 4]),
    ]
    documents = documents_frame(spark, enumerate(text for text, _ in cases))
    actual = remove_repeated_runs(documents).select("doc_id", "removed_lines")
    assert_same_rows(actual, list(enumerate(removed for _, removed in cases)))


def test_deduplicates_single_short_line_at_ten_document_threshold(spark):
    common = [(n, f"top {n}\nShare this\nend {n}") for n in range(1, 9)]
    rare = [(n, f"Thanks\nmiddle {n}\nThanks") for n in range(10, 19)]
    unchanged = [(None, "Share this\nbye"), *rare, rare[0]]
    rows = [*unchanged, *common, (9, "Share this\nbye")]
    actual = remove_repeated_runs(documents_frame(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        actual, [*unchanged, *((n, f"top {n}\nend {n}") for n, _ in common), (9, "")]
    )


def test_removes_entire_long_run_and_preserves_surrounding_lines(spark):
    rows = [(1, very_long_text()), (2, f"before\n{very_long_text()}\nafter")]
    actual = remove_repeated_runs(documents_frame(spark, rows)).select("doc_id", "text")
    assert_same_rows(actual, [rows[0], (2, "before\nafter")])


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc"), (2, "d\ne\nf"), (2, "d\ne\nf")]
    rows += [(3, "g\nh\ni"), (3, "g\nh\ni ")]
    conflicting_cols = ["version", "lines", "hash"]
    documents = with_conflicting_columns(
        documents_frame(spark, rows), *conflicting_cols, "removed_lines"
    )
    actual = remove_repeated_runs(documents).select(
        "doc_id", "removed_lines", *conflicting_cols
    )
    expected = [(None, []), (1, [0, 1, 2]), (2, []), (2, []), (3, []), (3, [0, 1, 2])]
    assert_same_rows(actual, [(*row, "mine", "mine", "mine") for row in expected])
