"""Test the toxicity classifier on held-out texts. The insults are harmless synthetic words."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from lintel.llm import convnet, queries
from lintel.llm.convnet import ConvNet, Training
from lintel.llm.toxicity import calibrate_thresholds, fit_toxicity_filter
from tests.llm.support import (
    INSULTS,
    ODD_TEXTS,
    documents_frame,
    add_insults,
    random_text,
    very_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, table_rows


def labelled_corpus(spark, size=400):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(20, 120)) for _ in range(size)]
    texts = [
        add_insults(rng, text) if n % 5 == 0 else text for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(size)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-7, 1),
    ]
    documents_df = with_conflicting_columns(
        documents_frame(spark, enumerate(texts)), "lang", "toxic", "words"
    )
    return documents_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")


def random_network(rng):
    embeddings = np.vstack([np.zeros(3), rng.normal(size=(9, 3))])
    layers = [rng.normal(size=shape) for shape in [(4, 3, 2, 3), 4, 4, 1]]
    return ConvNet(pd.Index(range(9)), embeddings, 0.2 * layers[0], *layers[1:])


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert set(scores_by_id) == {
        row["doc_id"] for row in table_rows(sample_dir, "documents")
    }
    for doc_id, row in scores_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5)
    labelled_scores = [
        (scores_by_id[row["doc_id"]], row["toxic"])
        for row in table_rows(sample_dir, "labels")
    ]
    for label, min_recall in ((0, 0.97), (1, 0.6)):
        correct = [
            row.predicted == label
            for row, toxic in labelled_scores
            if row.held_out and toxic == label
        ]
        assert np.mean(correct) >= min_recall


def test_detects_single_insult_at_any_position_and_accepts_edge_case_texts(spark):
    model = fit_toxicity_filter(*labelled_corpus(spark))
    rng = random.Random(4)
    clean_texts = [
        *ODD_TEXTS,
        very_long_text(),
        *[random_text(rng, 80) for _ in range(50)],
    ]
    toxic_texts = [*INSULTS, f"{very_long_text()} {INSULTS[0].upper()}!"]
    toxic_texts += [add_insults(rng, random_text(rng, 80)) for _ in range(50)]
    rows = [(None, text) for text in clean_texts] + [
        (1, text) for text in toxic_texts * 2
    ]
    documents_df = with_conflicting_columns(
        documents_frame(spark, rows), "lang", "score", "threshold", "toxic"
    )

    classified_df = model.judge(documents_df).select("doc_id", "rejected", "toxic")

    assert_same_rows(
        classified_df, [(doc_id, doc_id == 1, "mine") for doc_id, _ in rows]
    )


def test_training_sample_respects_example_and_word_limits(spark, monkeypatch):
    sample_sizes, original_fit = [], ConvNet.fit

    def spy_fit(words, offsets, labels, training):
        sample_sizes.append((len(labels), len(words)))
        return original_fit(words, offsets, labels, training)

    corpus = labelled_corpus(spark)
    monkeypatch.setattr(ConvNet, "fit", spy_fit)
    for limits in ({"max_examples": 30}, {"max_words": 1000}):
        fit_toxicity_filter(*corpus, **limits, training=Training(steps=1))
    assert sample_sizes[0][0] == 30
    assert 850 < sample_sizes[1][1] <= 1000


@pytest.mark.parametrize("which", ["toxic = 0", "false"])
def test_rejects_nothing_without_toxic_training_examples(spark, which):
    documents_df, labels_df = labelled_corpus(spark, size=20)
    classified_df = fit_toxicity_filter(documents_df, labels_df.where(which)).judge(
        documents_df
    )
    assert [row.rejected for row in classified_df.collect()] == [False] * 20


def test_calibration_adjusts_thresholds_only_when_supported_by_labels(spark):
    rows = [
        ("meek", 0.305, 1),
        ("meek", 0.1, 0),
        ("brash", 0.795, 0),
        ("brash", 1.0, 1),
    ] * 20
    rows += [("rare", 0.2, 1), (None, 0.0, 0), (None, 0.9, 1)]
    scored_df = spark.createDataFrame(rows, "lang string, score double, toxic int")
    expected = [("meek", 0.3), ("brash", 0.8), ("rare", 0.5), (None, 0.5)]
    assert_same_rows(calibrate_thresholds(scored_df), expected)


def test_wider_filters_learn_bigram_when_unigrams_are_uninformative():
    rng, size = np.random.default_rng(5), 1200
    words = rng.integers(2, 12, (size, 12), np.uint32)
    labels = np.arange(size) % 2
    for text, label, position in zip(words, labels, rng.integers(0, 6, size)):
        text[[position, position + (1 if label else 5)]] = 0, 1
    offsets = np.arange(0, 12 * 1000 + 1, 12)
    network = ConvNet.fit(
        words[:1000].reshape(-1, 1), offsets, labels[:1000], Training()
    )
    predicted = network.probabilities(words[1000:].reshape(-1, 1), offsets[:201]) >= 0.5
    assert np.mean(predicted == labels[1000:]) > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    network = random_network(rng)
    labels = np.array([1, 0, 1])
    words = rng.integers(0, 9, (14, 2))
    offsets = np.array([0, 6, 6, 14])
    evidence = np.tile(network.embeddings[:, 0], (3, 1))
    layer_grads, embedding_indices, sparse_grads = network.gradients(
        words + 1, offsets, labels, evidence
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_indices, sparse_grads)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.probabilities(words, offsets))
        ).mean()

    param_names = ["filters", "biases", "weights", "intercept", "embeddings"]
    for name, gradient in zip(param_names, [*layer_grads, embedding_grads]):
        step = 1e-4 * np.sign(gradient)
        baseline_loss = compute_loss()
        getattr(network, name)[...] += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (step * gradient).sum(), rel=0.03
        )
        getattr(network, name)[...] -= step


def test_scores_are_independent_of_batching_and_block_size(monkeypatch):
    rng = np.random.default_rng(7)
    network = random_network(rng)
    texts = [rng.integers(0, 12, (n, 2)) for n in (0, 1, 40, 2, 0, 9)]
    individual_scores = [
        network.probabilities(text, np.array([0, len(text)]))[0] for text in texts
    ]
    monkeypatch.setattr(convnet, "_BLOCK_WORDS", 7)
    batch_scores = network.probabilities(
        np.vstack(texts), np.cumsum([0, *map(len, texts)])
    )
    assert batch_scores == pytest.approx(individual_scores)
