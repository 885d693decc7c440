"""Test the executor-side array helpers against pure Python reference implementations."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.batches import iter_slices
from lintel.llm.batches import align_batches_to_groups
from lintel.llm.words import ALPHANUMERIC, NON_WHITESPACE, split_words
from tests.llm.support import alphanumeric_words, spaced_words

TEXTS = st.lists(st.none() | st.text("aaaaaAZz09 \n\x00_[é🏡", max_size=40), max_size=8)


@pytest.mark.parametrize(
    ("classes", "plain"),
    [(ALPHANUMERIC, alphanumeric_words), (NON_WHITESPACE, spaced_words)],
)
@given(texts=TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_and_only_equal_words_share_a_hash(
    classes, plain, texts
):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], classes)
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == list(
        map(plain, texts)
    )
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * n + "b" + "a" * (99 - n) for n in range(100)] + [
        "a" * 100,
        "a" * 100 + "\0",
    ]
    assert len(set(split_words(pa.array(variants), NON_WHITESPACE).hashes())) == len(
        variants
    )


@given(texts=TEXTS, limit=st.integers(1, 60))
@settings(deadline=None)
def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_row(texts, limit):
    chunks = [
        texts[row_slice]
        for row_slice in iter_slices(pa.array(texts, pa.string()), limit)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) < limit
        for chunk in chunks
    )


@given(keys=st.lists(st.integers(0, 5)).map(sorted), size=st.integers(1, 5))
@settings(deadline=None)
def test_groups_are_not_split_across_batches(keys, size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert sum(keys_per_batch, []) == keys
    assert all(
        prev_keys[-1] != next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_batch)
    )
