"""Test the distributed n-gram models against an in-memory reference implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lintel.llm import queries
from lintel.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import (
    ODD_TEXTS,
    ascii_lower,
    documents_frame,
    executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, table_rows

START, END = "<start>", "<end>"


def tokens(text):
    word_chars = r"0-9a-z\x80-\U0010ffff"
    return [
        *re.findall(
            rf"[{word_chars}]+|[^\s{word_chars}]+", ascii_lower(text), re.ASCII
        ),
        END,
    ]


def reference_scores(rows, order, smoothing):
    def extract_ngrams(text):
        """Return the n-grams ending at each token, from shortest to longest."""
        padded = [START] * order + tokens(text)
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    def count_ngrams(texts):
        return Counter(
            gram for text in texts for grams in extract_ngrams(text) for gram in grams
        )

    def count_tokens(counts):
        return sum(n for gram, n in counts.items() if len(gram) == 1)

    target = count_ngrams(row[1] for row in rows if row[2])
    background = count_ngrams(row[1] for row in rows)
    unigram_denominator = count_tokens(target) + sum(
        len(gram) == 1 for gram in background
    )
    target_fraction = count_tokens(target) / count_tokens(background)

    def compute_loss(text, counts, held_out_counts, weight):
        def get_weighted_count(gram):
            gram = (END,) if set(gram) == {START} else gram
            return weight * (counts[gram] - held_out_counts[gram])

        token_losses = []
        for unigram, *higher_order_grams in extract_ngrams(text):
            prob = (get_weighted_count(unigram) + 1) / unigram_denominator
            for gram in higher_order_grams:
                prob = (get_weighted_count(gram) + smoothing * prob) / (
                    get_weighted_count(gram[:-1]) + smoothing
                )
            token_losses.append(-math.log2(prob))
        return sum(token_losses) / len(token_losses)

    for doc_id, text, is_target in rows:
        doc_counts = count_ngrams([text])
        target_loss = compute_loss(
            text, target, doc_counts if is_target else Counter(), 1
        )
        background_loss = compute_loss(text, background, doc_counts, target_fraction)
        yield doc_id, len(
            tokens(text)
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize(("order", "fan_out"), [(1, 512), (2, 512), (3, 512), (2, 3)])
def test_edge_cases_match_reference_across_chunks_and_shards(spark, order, fan_out):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aabbcD.,", k=rng.randint(1, 40))) for _ in range(120)
    ]
    texts += [*ODD_TEXTS, random_text(rng, 20_000), *["a common line"] * 60]
    rows = [(n, text, rng.choice([True, False, None])) for n, text in enumerate(texts)]
    rows += [(None, "a b", True), rows[0], rows[0]]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, is_target boolean"
    )
    documents = with_conflicting_columns(documents, "chunk", "score", "counts")
    actual = cross_entropy_difference(
        documents,
        documents.filter("is_target"),
        order,
        3.0,
        chunk_tokens=1000,
        fan_out=fan_out,
    )
    assert_same_rows(actual, reference_scores(rows, order, 3.0))


def test_empty_target_scores_zero_and_text_is_pruned_after_scan(
    spark, either_join, stored_plans
):
    documents = documents_frame(spark, enumerate(ODD_TEXTS))
    scores = cross_entropy_difference(documents, documents.filter(col("doc_id") < 0))
    assert [row.score for row in scores.collect()] == [0] * len(ODD_TEXTS)
    plan_lines = "\n".join([*stored_plans, executed_plan(scores)]).splitlines()
    assert not [line for line in plan_lines if "text#" in line and "Scan" not in line]


def test_low_quality_documents_score_higher_than_high_quality(spark, sample_dir):
    scores = dict(
        queries.quality_likeness(spark, sample_dir).select("doc_id", "score").collect()
    )
    assert len(scores) == len(table_rows(sample_dir, "documents"))
    low_quality_scores, high_quality_scores = (
        [
            scores[row["doc_id"]]
            for row in table_rows(sample_dir, "labels")
            if row["quality"] == n
        ]
        for n in (0, 1)
    )
    assert np.mean(np.subtract.outer(low_quality_scores, high_quality_scores) > 0) > 0.9
