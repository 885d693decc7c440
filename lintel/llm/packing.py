"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Uses the sum-of-squares heuristic from Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing" (2006). It keeps the gaps (remaining capacities) of open sequences varied, so most later
pieces find an exact fit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from lintel.batches import split_batches
from lintel.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges
from lintel.llm.batches import to_binary
from lintel.llm.joins import ROW_BYTES
from lintel.llm.tokens import SLICE_BYTES, TextEncoder

SEQUENCE_TOKENS = 2048

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    group_bytes: int = 32 << 20,
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and pack with :func:`assign_to_sequences`.

    Tasks sort each group along with its token ids, so groups are smaller than they could be if
    only the lengths were sorted.
    """
    pieces = split_into_pieces(documents, encoder, capacity)
    return assign_to_sequences(
        pieces, estimate_num_groups(documents, group_bytes), capacity
    )


def estimate_num_groups(documents: DataFrame, group_bytes: int = 128 << 20) -> int:
    """Estimate the number of groups to pack in parallel, at ``group_bytes`` of text per group.

    Each group leaves a few partially filled sequences.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    return max(
        1, math.ceil((documents.agg(F.sum(row_bytes)).first()[0] or 0) / group_bytes)
    )


def split_into_pieces(
    documents: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and split into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing
    only the end token. Rows with null or duplicate ids are processed like any other.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = offsets_to_run_ids(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary(token_ids, piece_offsets),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        split_documents, schema
    )


def assign_to_sequences(
    pieces: DataFrame, num_groups: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row of ``pieces`` (doc_id, piece, length).

    Pieces are hash-partitioned into ``num_groups`` groups to avoid skew from large sources or
    long documents. Each group is streamed through the packer in descending length order, with
    ties broken by id. Only its open sequences are held in memory.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    group_col = pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups)).cast("int")
    keyed_pieces = pieces.select(group_col.alias("group"), struct("*").alias("row"))
    sorted_pieces = keyed_pieces.repartitionById(
        num_groups, "group"
    ).sortWithinPartitions("group", desc("row.length"), "row.doc_id", "row.piece")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            lengths = batch["row"].field("length").to_pylist()
            for row_idx, (group, length) in enumerate(
                zip(batch["group"].to_pylist(), lengths)
            ):
                if group != current_group:
                    current_group = group
                    packer = SumOfSquaresPacker(capacity)
                sequence_idx, offset = packer.place(length)
                placements[:, row_idx] = sequence_idx * num_groups + group, offset
            yield pa.record_batch(
                [batch["row"], *placements], ["row", *_PLACEMENT_COLUMNS]
            )

    schema = StructType(
        [
            keyed_pieces.schema["row"],
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence_id, with its pieces' doc_ids, lengths and concatenated ids."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


class SumOfSquaresPacker:
    """Bin packer that minimises the sum of squared counts of open sequences per gap size.

    A new sequence is opened only when a piece fits in no existing one. The standard algorithm
    also opens sequences just to create a given gap size, which wastes about 0.5% when pieces
    arrive in descending length order.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters each gap-size bucket.
        # Full sequences cost nothing, and leaving an empty bucket is impossible (infinite cost).
        self._leaving = np.full(capacity + 1, np.inf)
        self._entering = np.ones(capacity)
        self._entering[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset. Ties go to the smallest gap."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a piece of {length} ids does not fit {self._capacity}")
        costs = self._leaving[length:] + self._entering[: self._capacity + 1 - length]
        gap = length + int(costs.argmin())
        if self._leaving[gap] == np.inf:
            sequence_idx, gap = self._opened, self._capacity
            self._opened += 1
        else:
            sequence_idx = self._with_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._with_gap[gap - length].append(sequence_idx)
            self._recount(gap - length)
        return sequence_idx, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else np.inf
        self._entering[gap] = 1 + 2 * count
