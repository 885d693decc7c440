"""Test that token files round-trip losslessly and compress to near the entropy bound."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lintel.llm import queries
from lintel.llm.rans import RansCoder, scale_frequencies
from lintel.llm.token_files import (
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from lintel.llm.tokens import TextEncoder
from tests.llm.support import (
    ODD_TEXTS,
    as_bytes,
    documents_frame,
    random_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, table_rows


def reference_token_layout(rows):
    encoded = [
        (doc_id, np.array(token_ids(text, 2), np.uint16)) for doc_id, text in rows
    ]
    encoded.sort(key=lambda row: (row[0] is not None, row[0], zlib.crc32(row[1])))
    start = 0
    for doc_id, ids in encoded:
        yield doc_id, start, len(ids), as_bytes(ids)
        start += len(ids)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_token_layout(rows)
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_edge_cases_round_trip_across_files_and_truncation_fails_checksum(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = [
        *ODD_TEXTS,
        random_text(rng, 60_000),
        *[random_text(rng, 40) for _ in range(200)],
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    rows += [
        (None, "no id"),
        (0, "twice"),
        (0, "twice"),
        *[(7, random_text(rng, 9)) for _ in range(100)],
    ]
    documents = with_conflicting_columns(
        documents_frame(spark, rows), "ids", "check", "start"
    )
    write_token_files(
        documents, str(tmp_path), TextEncoder(spark, 2), 20_000, block_tokens=500
    )
    (tmp_path / "lost-attempt.rans").write_bytes(b"made up for the test")

    assert_same_rows(
        read_token_files(spark, str(tmp_path)), reference_token_layout(rows)
    )

    files = sorted(tmp_path.glob("0*.rans"))
    assert len(files) > 10
    files[3].write_bytes(files[3].read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).count()


@given(st.integers(0, 5000), st.sampled_from([1, 2, 300, 70_000]), st.integers(0))
@settings(deadline=None, max_examples=30)
def test_rans_round_trips_arbitrary_symbols(n_symbols, alphabet_size, seed):
    symbols = np.random.default_rng(seed).zipf(1.3, n_symbols) % alphabet_size
    coder = RansCoder(scale_frequencies(np.bincount(symbols, minlength=alphabet_size)))
    assert coder.decode(*coder.encode(symbols), n_symbols).tolist() == symbols.tolist()


def test_rans_encodes_very_rare_symbol_and_rejects_unseen_symbol():
    coder = RansCoder(scale_frequencies(np.array([10**12, 1, 0])))
    symbols = np.tile([1, 1, 0], 500)
    assert (
        coder.decode(*coder.encode(symbols), len(symbols)).tolist() == symbols.tolist()
    )
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([2]))


def test_block_size_is_near_entropy_and_decoding_requires_matching_frequency_table():
    ids = np.random.default_rng(3).zipf(1.2, 300_000) % 5000
    counts = np.bincount(ids)
    coder = RansCoder(scale_frequencies(counts))
    block = encode_block(pa.array([5]), ids, np.array([0, len(ids)]), coder)
    assert 8 * len(block) < 1.02 * -np.log2(counts[ids] / len(ids)).sum()
    assert decode_block(block, coder)[1].tolist() == ids.tolist()
    with pytest.raises(ValueError):
        decode_block(block, RansCoder(scale_frequencies(counts + 1)))
