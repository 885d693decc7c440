"""Score documents by the cross-entropy difference between target and background language models.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are
n-gram models with the same order and vocabulary (every word in the corpus), and use the Dirichlet
smoothing of MacKay and Peto (1995). There is no pruning or sampling: the background counts are
scaled down to match the size of the target.

The counts grow with the corpus, so they are never collected. Texts are tokenized once and stored
as *chunks*. Each chunk counts its own n-grams and gets their totals from a :class:`CountExchange`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, count, posexplode

from lintel.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from lintel.llm.count_exchange import MESSAGE_SCHEMA, CountExchange
from lintel.llm.word_chunks import ChunkReader, store_chunks
from lintel.operators.lookup import lookup
from lintel.sources.scratch import materialize

_CHUNKS_PER_BATCH = 8
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class _ModelParams:
    """Model parameters common to all tasks. ``share`` is the target-to-background size ratio."""

    order: int
    smoothing: float
    vocabulary: int
    target_tokens: int
    share: float
    key_bits: int


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    smoothing: float = 500.0,
    chunk_tokens: int = 750_000,
    fan_out: int = 512,
) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text); lower is more similar to ``target`` (doc_id).

    The background model counts all rows, including duplicates. The target model counts rows whose
    ID is in ``target``, using a null-safe match that ignores duplicate target IDs. Tokens are words
    and runs of punctuation, with A-Z lowercased, plus an end-of-text token, which is the only token
    of a null or empty text. Scoring is leave-one-out: a row's own n-grams are excluded from the
    counts, so being in the target gives it no advantage. ``smoothing`` is the weight, in tokens,
    given to the next lower-order model.

    Returns doc_id, n_tokens, ``target_loss`` and ``background_loss`` in bits per token, and their
    difference as ``score``. If no rows match the target, every score is 0. N-grams are keyed by
    hashes sized for a collision rate of about one in a million.
    ``chunk_tokens`` and ``fan_out`` control the work per task and do not affect the result.
    """
    chunks_df, reader = store_chunks(documents, chunk_tokens)
    chunks_df = materialize(_with_targets(chunks_df, target), "chunks")
    sizes = chunks_df.agg(count("*"), F.sum("tokens"), F.sum("target_tokens")).first()
    n_chunks, n_tokens, n_target_tokens = (size or 0 for size in sizes)
    repartitioned_df = _repartition_chunks(chunks_df.drop("doc_ids"), n_chunks)

    key_bits = min(max((order * n_tokens).bit_length() + 20, 48), 64)
    target_fraction = n_target_tokens / max(n_tokens, 1)
    vocab_size = _vocabulary_size(repartitioned_df, reader)
    params = _ModelParams(
        order, smoothing, vocab_size, n_target_tokens, target_fraction, key_bits
    )
    exchange = CountExchange.among(n_chunks, fan_out, key_bits, tallies=2)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(_iter_chunk_batches(batches)):
            counts = _count_ngrams(chunk, reader.tokens(chunk), params)
            yield from exchange.ask(chunk["chunk"], *counts).to_batches()

    def score(chunk_metadata: pa.Table, replies: pa.Table) -> pa.Table:
        (chunk,) = chunk_metadata.to_pylist()
        totals = exchange.totals(replies).astype(np.float64)
        return _score_chunk(chunk, reader.tokens(chunk), totals, params)

    replies_df = exchange.answer(
        repartitioned_df.mapInArrow(build_requests, MESSAGE_SCHEMA)
    )
    scores_df = (
        chunks_df.groupBy("chunk")
        .cogroup(replies_df.groupBy("asker"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    return scores_df.withColumn("score", col("target_loss") - col("background_loss"))


def _with_targets(chunks_df: DataFrame, target: DataFrame) -> DataFrame:
    """Add each chunk's target document positions and target token count, joining only on IDs."""
    docs_df = chunks_df.select("chunk", posexplode(arrays_zip("doc_ids", "lengths")))
    docs_df = docs_df.select("chunk", "pos", "col.*").toDF(
        "chunk", "place", "doc_id", "length"
    )
    target_ids_df = target.select(col("doc_id").cast("bigint")).distinct()
    chunk_targets_df = (
        lookup(docs_df, target_ids_df, ["doc_id"], "left_semi")
        .groupBy("chunk")
        .agg(
            collect_list("place").alias("targets"),
            F.sum("length").alias("target_tokens"),
        )
    )
    return lookup(chunks_df, chunk_targets_df, ["chunk"], "left")


def _repartition_chunks(chunks_df: DataFrame, n_chunks: int) -> DataFrame:
    """Repartition chunks evenly. Their rows are small, so Spark underestimates their cost."""
    spark = chunks_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(math.ceil(n_chunks / _CHUNKS_PER_BATCH), shuffle_partitions)
    n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
    return chunks_df.repartitionById(
        n_partitions, (col("chunk") % n_partitions).cast("int")
    )


def _iter_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            yield batch.slice(start, _CHUNKS_PER_BATCH).to_pylist()


def _vocabulary_size(chunks_df: DataFrame, reader: ChunkReader) -> int:
    def read_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_batch in _iter_chunk_batches(batches):
            word_hashes = np.concatenate([reader.words(chunk) for chunk in chunk_batch])
            yield pa.record_batch({"word": pd.unique(word_hashes).view(np.int64)})

    return chunks_df.mapInArrow(read_distinct_words, "word bigint").distinct().count()


def _hash_ngrams(
    chunk: dict, tokens: np.ndarray, params: _ModelParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram keys by order and end token, document offsets, and a target token mask."""
    keys = [tokens]
    offsets = lengths_to_offsets(chunk["lengths"])
    for _ in range(1, params.order):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = len(keys)
        keys.append(mix64(context * GOLDEN_RATIO_64 + tokens))
    is_target_doc = np.isin(np.arange(len(offsets) - 1), chunk["targets"] or [])
    target_mask = np.repeat(is_target_doc, np.diff(offsets))
    return np.stack(keys) >> np.uint64(64 - params.key_bits), offsets, target_mask


def _count_ngrams(
    chunk: dict, tokens: np.ndarray, params: _ModelParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's sorted distinct n-gram keys with their target and background counts."""
    keys, _, target_mask = _hash_ngrams(chunk, tokens, params)
    distinct_keys, background_counts = np.unique(keys, return_counts=True)
    target_keys, counts = np.unique(keys[:, target_mask], return_counts=True)
    target_counts = np.zeros_like(background_counts)
    target_counts[np.searchsorted(distinct_keys, target_keys)] = counts
    return distinct_keys, np.stack([target_counts, background_counts])


def _score_chunk(
    chunk: dict, tokens: np.ndarray, totals: np.ndarray, params: _ModelParams
) -> pa.Table:
    keys, offsets, target_mask = _hash_ngrams(chunk, tokens, params)
    ranks, in_doc_counts = _rank_and_count_keys(keys, offsets)
    target_totals, background_totals = totals
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_tokens": np.diff(offsets),
            "target_loss": _mean_losses(
                target_totals[ranks] - in_doc_counts * target_mask, offsets, params
            ),
            "background_loss": _mean_losses(
                (background_totals[ranks] - in_doc_counts) * params.share,
                offsets,
                params,
            ),
        }
    )


def _rank_and_count_keys(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 0-based dense rank in the chunk and its count within its own document."""
    codes, distinct_keys = pd.factorize(keys.ravel())
    ranks = np.empty(len(distinct_keys), np.int32)
    ranks[np.argsort(distinct_keys)] = np.arange(len(distinct_keys))
    codes = codes.reshape(keys.shape)
    in_doc_counts = np.empty(keys.shape, np.int64)
    counters = np.zeros(len(distinct_keys), np.int64)
    for doc_slice in map(slice, offsets, offsets[1:]):
        doc_codes = codes[:, doc_slice].ravel()
        np.add.at(counters, doc_codes, 1)
        in_doc_counts[:, doc_slice] = counters[doc_codes].reshape(len(keys), -1)
        counters[doc_codes] = 0
    return ranks[codes], in_doc_counts


def _mean_losses(
    counts: np.ndarray, offsets: np.ndarray, params: _ModelParams
) -> np.ndarray:
    """Compute each document's mean loss from the counts of the n-grams ending at each token."""
    first, last = offsets[:-1], offsets[1:] - 1
    probability = (counts[0] + 1) / (params.target_tokens + params.vocabulary)
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[first] = counts[0][last]
        probability = (ngram_counts + params.smoothing * probability) / (
            context_counts + params.smoothing
        )
    return -np.add.reduceat(np.log2(probability), first) / np.diff(offsets)
