"""Test that packing includes every token exactly once in a near-minimal number of sequences."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lintel.llm import packing, queries
from lintel.llm.tokens import TextEncoder
from tests.llm.support import (
    ODD_TEXTS,
    as_bytes,
    as_ids,
    documents_frame,
    random_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, table_rows


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = token_ids(text, 0)
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), as_bytes(piece_tokens)


def gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_sample_corpus_matches_reference_and_packs_near_optimally(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    packed = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_pieces(rows, 2048)
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    min_sequences = math.ceil(sum(row.length for row in packed) / 2048)
    assert len(gapless_sequences(packed, 2048)) <= min_sequences + 1


def test_assembles_edge_case_rows_across_groups(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a " * 15, "a " * 16, "a " * 31, random_text(rng, 5000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another text")]
    documents = with_conflicting_columns(documents_frame(spark, rows), "length", "ids")
    pieces = packing.split_into_pieces(documents, TextEncoder(spark, 0), 16)
    packed = packing.assign_to_sequences(
        with_conflicting_columns(pieces, "group", "row", "offset"), 3, 16
    )

    actual = packed.collect()
    expected = [(*piece, "mine", "mine") for piece in reference_pieces(rows, 16)]
    assert_same_rows([row[:7] for row in actual], expected)
    assert_same_rows(
        packing.assemble_sequences(packed).select("sequence_id", "doc_ids", "ids"),
        [
            (
                sequence_id,
                [row.doc_id for row in sequence],
                b"".join(row.ids for row in sequence),
            )
            for sequence_id, sequence in gapless_sequences(actual, 16).items()
        ],
    )


def test_long_documents_are_packed_across_many_partitions(spark):
    rng = random.Random(2)
    rows = [(n, random_text(rng, 8000)) for n in range(3)]
    documents = documents_frame(spark, rows)
    n_bytes = sum(len(text) for _, text in rows)
    packed = packing.pack_documents(
        documents, TextEncoder(spark, 0), 16, group_bytes=n_bytes // 10
    )

    actual = packed.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:5] for row in actual], reference_pieces(rows, 16))
    gapless_sequences(actual, 16)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 8


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer, gaps = packing.SumOfSquaresPacker(12), {}

    def compute_cost(sequence, length):
        gap_counts = Counter({**gaps, sequence: gaps[sequence] - length}.values())
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length in lengths:
        costs = [
            compute_cost(key, length) for key, gap in gaps.items() if gap >= length
        ]
        sequence, offset = packer.place(length)
        assert (
            compute_cost(sequence, length) == min(costs)
            if costs
            else sequence not in gaps
        )
        assert offset == 12 - gaps.get(sequence, 12)
        gaps[sequence] = 12 - offset - length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(spark, 7, path)
    fragments = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\xa0'sΣİ\u0301.,!", "<|endoftext|>", "re"]
    )
    fragments |= st.text() | st.text(st.characters(max_codepoint=0x600), max_size=3)

    @given(
        st.lists(st.none() | st.lists(fragments, max_size=12).map("".join), max_size=5)
    )
    @settings(deadline=None)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            as_ids(ids[start:end].tobytes()) for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [token_ids(text, 7, path) for text in texts]

    assert_matches_tokenizer()


def test_encoder_matches_tokenizer_for_all_letters_below_u0600(spark):
    letters = filter(str.isalpha, map(chr, range(0x600)))
    text = " ".join(f"{letter} {letter * 2}. A{letter}b" for letter in letters)
    assert TextEncoder(spark, 0).encode(pa.array([text]))[0].tolist() == token_ids(
        text, 0
    )
