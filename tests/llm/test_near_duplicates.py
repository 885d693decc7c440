"""Test near-duplicate detection against exact all-pairs Jaccard similarity."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lintel.llm import linking, queries
from lintel.llm.minhash import MinHash, survives_pruning
from lintel.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from tests.llm.support import (
    ODD_TEXTS,
    documents_frame,
    edited,
    reference_components,
    near_duplicate_rows,
    random_text,
    very_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, table_rows


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    expected = near_duplicate_rows(rows, 4)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_handles_clusters_chains_threshold_pairs_and_edge_cases_in_small_blocks(
    spark, either_join
):
    rng = random.Random(8)
    base_text = random_text(rng, 120)
    texts = [*ODD_TEXTS * 2, "one two THREE", "one two three four"]
    texts += [base_text] * 40 + [
        edited(rng, base_text, rng.randint(1, 7)) for _ in range(150)
    ]
    texts += [numbered_words("chain", 8 * n, 8 * n + 100) for n in range(40)]
    texts += [numbered_words("tie", 0, stop) for stop in (103, 83)]
    texts += [numbered_words("just-under", 0, stop) for stop in (103, 82)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate = random_text(rng, 60)
    rows += [
        (None, base_text),
        (None, None),
        (900, duplicate),
        (900, duplicate),
        (900, ""),
        (900, base_text),
    ]
    rows += [(2**62, f"{duplicate} end")]

    actual = near_duplicate_components(
        documents_frame(spark, rows), MinHash(4), block_rows=8
    )

    expected = near_duplicate_rows(rows, 4)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 150
    assert_same_rows(actual, expected)


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = very_long_text()
    rows = [
        (3, text),
        (2, f"start {text}"),
        (4, text[: len(text) // 2]),
        (None, "a"),
        (5, "a"),
    ]
    documents = with_conflicting_columns(
        documents_frame(spark, rows), "node", "root", "kept"
    )
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    assert_same_rows(
        deduped.select("doc_id", "node"), [(key, "mine") for key in (2, 4, None, 5)]
    )


def test_tiling_and_multi_task_contraction_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 20)
    rng = random.Random(9)
    values = {node: rng.randint(0, 600) for node in range(300)}
    members = [
        (n, node, 1) for n in range(4) for node in rng.sample(range(300), 40 * n)
    ]
    edges = [
        (src, dst)
        for (src_group, src, _), (dst_group, dst, _) in combinations(members, 2)
        if src_group == dst_group and abs(values[src] - values[dst]) <= 3
    ]

    def make_predicate(tile):
        tile_values = np.array(tile["value"].to_pylist(), int)
        return lambda left, right: np.abs(tile_values[left] - tile_values[right]) <= 3

    actual = linking.link_within_groups(
        spark.createDataFrame(members, "group bigint, node bigint, weight int"),
        spark.createDataFrame(list(values.items()), "node bigint, value string"),
        make_predicate,
        block_weight=16,
    )
    roots = reference_components(values, edges)
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_large_duplicate_group_uses_linear_comparisons_and_bounded_tiles(spark):
    comparisons = spark.sparkContext.accumulator(0)
    n_nodes = 30_000

    def make_predicate(tile):
        assert np.unique(tile["high"], return_counts=True)[1].max() < 2500

        def is_linked(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return is_linked

    nodes = spark.range(n_nodes).toDF("node")
    members = nodes.withColumns({"group": lit(0), "weight": lit(1)})
    roots = linking.link_within_groups(
        members, nodes.withColumn("text", lit("")), make_predicate, 1000
    )
    assert_same_rows(roots.groupBy("root").count(), [(0, n_nodes - 1)])
    assert comparisons.value < 2 * n_nodes


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6])
def test_false_negative_rate_at_threshold_respects_miss_probability(miss_probability):
    minhash = MinHash(miss_probability=miss_probability)
    survival_probs = np.ones(1)
    batch_pmf = [math.comb(32, n) * 0.8**n * 0.2 ** (32 - n) for n in range(33)]
    for min_matches in minhash.matches_needed():
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert 1 - survival_probs.sum() <= 1.5 * miss_probability
    assert (1 - 0.8**minhash.band_rows) ** minhash.bands <= miss_probability


@pytest.mark.parametrize(("shared", "survivors"), [(80, 1), (40, 0)])
def test_signatures_estimate_jaccard_and_dissimilar_pairs_are_pruned(shared, survivors):
    minhash = MinHash(shingle_words=1)
    texts = [
        numbered_words(f"p{pair}-", 0, stop)
        for pair in range(500)
        for stop in (100, shared)
    ]
    signatures = minhash.minima(*minhash.shingle_sets(pa.array(texts)))
    left = np.arange(0, len(texts), 2)
    similarity = shared / 100
    agreement = (signatures[left] == signatures[left + 1]).mean(1)
    assert agreement.mean() == pytest.approx(similarity, abs=0.005)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.hashes, rel=0.2
    )
    is_candidate = survives_pruning(
        signatures.astype(np.uint8), minhash.matches_needed(), left, left + 1
    )
    assert is_candidate.mean() == survivors
