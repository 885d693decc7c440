"""Score text toxicity with a convolutional network and apply per-language rejection thresholds."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    xxhash64,
)

from lintel.batches import iter_slices
from lintel.llm.batches import from_binary, to_binary
from lintel.llm.convnet import ConvNet, Training
from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.llm.minhash import MinHash
from lintel.llm.words import ALPHANUMERIC, split_words
from lintel.sources.scratch import materialized

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
# L1 penalty, in misclassified examples per unit of distance from the default threshold.
_THRESHOLD_REGULARISATION = 10
_STEM_BYTES = 6
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityFilter:
    """A trained network and its per-language rejection ``thresholds`` (lang, threshold)."""

    network: Broadcast
    thresholds: DataFrame

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``rejected`` to ``documents`` (text, lang).

        The score is between 0 and 1 and is computed from the full text alone; null or empty text
        scores like out-of-vocabulary text. The language only selects the threshold. Null is
        treated as its own language, and languages without labels use the default threshold.
        """
        scored = documents.withColumn("score", _score(self.network))
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        return join_lookup(scored, self.thresholds, "lang").withColumns(
            {"threshold": threshold, "rejected": col("score") >= threshold}
        )


def fit_toxicity_filter(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_words: int = 6_000_000,
    training: Training = Training(),
) -> ToxicityFilter:
    """Fit a filter on the ``documents`` (doc_id, text, lang) that have ``labels`` (doc_id, toxic).

    The network is trained on the driver, using a hash-based sample of untruncated texts capped
    at ``max_examples`` texts and ``max_words`` words. Thresholds are calibrated on all labelled
    documents. Label rows containing a null are ignored, and conflicting labels resolve to toxic.
    If there are no toxic examples, nothing is rejected.
    """
    toxic = F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    labels = broadcast_if_small(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    documents = documents.select("doc_id", "text", "lang")

    network = ConvNet.fit(
        *_sample_training_data(documents, labels, max_examples, max_words), training
    )
    network_bc = documents.sparkSession.sparkContext.broadcast(vars(network))

    scored = join_lookup(documents, labels, "doc_id", "inner").withColumn(
        "score", _score(network_bc)
    )
    return ToxicityFilter(
        network_bc,
        broadcast_if_small(calibrate_thresholds(scored), octet_length("lang")),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return true for documents in the deterministic 20% holdout set used for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the error-minimising threshold for each language in ``scored`` (lang, score, toxic).

    Thresholds are regularised towards the default, so languages with few labels stay close to it.
    """
    step = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = scored.groupBy("lang", step.alias("step")).agg(
        F.sum(2 * col("toxic") - 1).alias("saved")
    )
    bins = collect_list(struct("step", "saved")).alias("bins")
    bins_by_lang = histogram.groupBy("lang").agg(bins)

    def evaluate_threshold(cutoff: Column) -> Column:
        threshold = cutoff / _THRESHOLD_STEPS
        bin_gains = F.filter("bins", lambda score_bin: score_bin["step"] >= cutoff)[
            "saved"
        ]
        errors_avoided = aggregate(
            bin_gains, lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        cost = (
            _THRESHOLD_REGULARISATION * F.abs(threshold - DEFAULT_THRESHOLD)
            - errors_avoided
        )
        return struct(cost.alias("cost"), threshold.alias("threshold"))

    best = array_min(
        transform(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), evaluate_threshold)
    )
    return bins_by_lang.select("lang", best["threshold"].alias("threshold"))


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect word hash buckets, text offsets and labels for a bounded, deterministic sample.

    Texts are deduplicated per label by their minimum shingle hash. Otherwise the model would
    learn every word of a heavily duplicated toxic text as toxic.
    """

    @arrow_udf("struct<words: binary, family: bigint>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_features(texts[rows])
                for rows in iter_slices(texts, _SLICE_BYTES)
            ]
        )

    sample_order = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = broadcast(labels.orderBy(*sample_order).limit(max_examples))
    examples = (
        join_lookup(documents, sampled_labels, "doc_id", "inner")
        .select("doc_id", "toxic", features_udf("text").alias("text"))
        .groupBy("toxic", "text.family")
        .agg(F.min(struct("doc_id", "text.words")).alias("first"))
        .select("toxic", "first.*", (octet_length("first.words") / 8).alias("size"))
    )
    with materialized(examples, "toxicity-sample") as examples:
        sizes = examples.groupBy("doc_id").agg(F.sum("size").alias("size"))
        within_limit = col("size") <= max_words
        running_totals = sizes.filter(within_limit).withColumn(
            "size", F.sum("size").over(Window.orderBy(*sample_order))
        )
        selected = examples.join(
            broadcast(running_totals.filter(within_limit)), "doc_id", "left_semi"
        )
        sample = selected.orderBy("doc_id", "words").toArrow()
    buckets, offsets = from_binary(sample["words"].combine_chunks(), np.uint64)
    return (
        buckets.view(np.uint32).reshape(-1, 2),
        offsets,
        np.array(sample["toxic"].to_pylist(), int),
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    buckets, offsets = _hash_word_buckets(texts)
    shingles, starts = MinHash().shingle_sets(texts)
    min_hashes = np.append(shingles, np.uint64(0))[starts[:-1]] * (np.diff(starts) > 0)
    columns = [
        to_binary(buckets.view(np.uint64), offsets),
        pa.array(min_hashes.view(np.int64)),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "family"])


def _hash_word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two 32-bit hash buckets per word, and the offset of each text.

    The second bucket hashes the word's stem, to generalise to forms that are rare in training.
    """
    words = split_words(texts, ALPHANUMERIC)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    return (
        np.column_stack([words.hashes(), ~stems.hashes()]).astype(np.uint32),
        words.offsets,
    )


def _score(network_bc: Broadcast) -> Column:
    @arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        predict = ConvNet(**network_bc.value).probabilities
        scores = [
            predict(*_hash_word_buckets(texts[rows]))
            for rows in iter_slices(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    # Mark as nondeterministic to prevent predicate pushdown from scoring every text twice.
    return toxicity_score.asNondeterministic()("text")
