"""Test that stored chunks stay small on skewed input and preserve every token."""

from collections import Counter
from pathlib import Path

import numpy as np

from lintel.llm.word_chunks import store_chunks
from tests.llm.support import documents_frame


def test_duplicate_rows_do_not_create_oversized_chunks(spark):
    rows = [(7, "one two, one")] * 900 + [(None, None)] * 900
    metadata_df, _ = store_chunks(documents_frame(spark, rows), chunk_tokens=100)
    chunks = metadata_df.collect()
    assert sorted(chunk.chunk for chunk in chunks) == list(range(len(chunks)))
    assert max(chunk.tokens for chunk in chunks) < 100 + 5
    document_counts = Counter(
        pair for chunk in chunks for pair in zip(chunk.doc_ids, chunk.lengths)
    )
    assert document_counts == {(7, 5): 900, (None, 1): 900}


def test_long_text_round_trips_despite_orphan_file(spark):
    rows = [(1, "A b a " * 50_000), (2, "b")]
    metadata_df, reader = store_chunks(
        documents_frame(spark, rows).coalesce(1), chunk_tokens=100
    )
    # Simulate the partial file a task leaves when its executor is lost mid-write.
    chunk_path = next(Path(reader.folder.removeprefix("file:")).rglob("*.words"))
    chunk_path.with_name("lost.words").write_bytes(b"half a chunk")

    long_tokens, short_tokens = (
        reader.tokens(row.asDict()) for row in metadata_df.orderBy("chunk").collect()
    )
    (token_b, end_token), token_a = short_tokens, long_tokens[0]
    assert len({token_a, token_b, end_token}) == 3
    assert np.array_equal(
        long_tokens, [token_a, token_b, token_a] * 50_000 + [end_token]
    )
