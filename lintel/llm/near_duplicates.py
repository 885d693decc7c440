"""Cluster near-duplicate documents using word-shingle MinHash and sequential Bayesian verification.

1. Sketch every text in a single scan, and deduplicate documents with identical shingle sets.
2. Find candidate pairs that share an LSH bucket in any band. Compare their signatures in batches,
   pruning pairs that are very unlikely to reach the threshold. This step shuffles no text.
3. Shuffle only the texts of the remaining candidates, and verify their exact Jaccard similarity.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
)

from lintel.batches import split_batches
from lintel.llm.batches import from_binary, to_binary, to_lists
from lintel.llm.joins import join_lookup, broadcast_if_small
from lintel.llm.linking import (
    PairPredicate,
    find_connected_components,
    link_within_groups,
)
from lintel.llm.minhash import SLICE_BYTES, MinHash, ShingleSets, survives_pruning
from lintel.sources.scratch import materialize, materialized


def near_duplicate_components(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_rows: int = 1000,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``documents`` (doc_id, text).

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than a shingle yields
    one shingle; null or blank text yields none and is never linked. Documents are linked when the
    Jaccard similarity of their full shingle sets, stored as 64-bit hashes, reaches the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Rows with the same id count as one document, which can be linked through any of their texts.
    A row with a null id is never linked, has a null component and is kept. ``block_rows`` and
    ``block_bytes`` limit each of the two blocks a task compares; they do not affect the result.
    """
    sketches, roots = _resolve(documents, minhash, block_rows, block_bytes)
    return join_lookup(
        sketches.select("doc_id", "n_shingles"), roots, {"node": col("doc_id")}
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_rows: int = 1000,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_components` marks as kept, with all columns."""
    _, roots = _resolve(documents, minhash, block_rows, block_bytes)
    return join_lookup(
        documents, roots.select("node"), {"node": col("doc_id")}, "left_anti"
    )


def _resolve(
    documents: DataFrame, minhash: MinHash, block_rows: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return a sketch for every row, and a (node, root) mapping for every duplicate to drop."""
    documents = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(documents, minhash), "sketches")
    linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    linkable = linkable.withColumnRenamed("doc_id", "node")

    node, root = col("node"), col("root")
    digest_roots = linkable.groupBy("digest").agg(
        F.min(node).alias("root"), count("*").alias("n")
    )
    linkable = join_lookup(
        linkable,
        broadcast_if_small(digest_roots.filter(col("n") > 1).drop("n")),
        "digest",
    )
    exact_duplicates = linkable.filter(root < node).select(node, root)
    representatives = linkable.filter(root == node).dropDuplicates(["digest"])
    unique_sketches = linkable.filter(root.isNull()).unionByName(representatives)

    candidates = _prune_candidates(unique_sketches, minhash, block_rows)
    links = _verify_candidates(documents, candidates, minhash, block_rows, block_bytes)
    return sketches, broadcast_if_small(
        find_connected_components(exact_duplicates.unionByName(links))
    )


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            minima = minhash.minima(shingles, offsets)
            row_offsets = np.arange(len(offsets))
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        hashlib.sha256(shingle_set).digest()[:16]
                        for shingle_set in shingle_sets
                    ],
                    "buckets": to_lists(
                        minhash.buckets(minima).ravel(), row_offsets * minhash.bands
                    ),
                    "signature": to_binary(
                        minima.astype(np.uint8), row_offsets * minhash.hashes
                    ),
                }
            )

    return documents.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature binary",
    )


def _prune_candidates(
    sketches: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return (node, group) for documents in pairs that pass pruning. Each pair shares a group."""
    min_matches = minhash.matches_needed()

    def make_signature_predicate(batch: pa.RecordBatch) -> PairPredicate:
        signatures = from_binary(batch["signature"], np.uint8)[0].reshape(
            len(batch), -1
        )
        return partial(survives_pruning, signatures, min_matches)

    members = sketches.select(
        explode("buckets").alias("group"), "node", lit(1).alias("weight")
    )
    signatures = sketches.select("node", "signature")
    roots = link_within_groups(
        members, signatures, make_signature_predicate, block_rows
    ).toDF("node", "group")
    return roots.unionByName(
        roots.select(col("group").alias("node"), "group").distinct()
    )


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block_rows: int,
    block_bytes: int,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return their components as (node, root)."""
    min_matches = minhash.matches_needed()

    def make_jaccard_predicate(batch: pa.RecordBatch) -> PairPredicate:
        shingle_sets = ShingleSets(batch["text"], minhash)

        def is_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            linked = survives_pruning(shingle_sets.signatures, min_matches, left, right)
            linked[linked] = shingle_sets.similar(left[linked], right[linked])
            return linked

        return is_linked

    texts = join_lookup(
        documents.toDF("node", "text"), broadcast_if_small(candidates), "node", "inner"
    )
    with materialized(
        texts.filter(col("text").rlike(r"\S")).distinct(), "suspects"
    ) as texts:
        weight = greatest(octet_length("text"), lit(block_bytes // block_rows))
        members = texts.select(
            "group", "node", least(weight, lit(block_bytes)).alias("weight")
        )
        return link_within_groups(
            members, texts.select("node", "text"), make_jaccard_predicate, block_bytes
        )
