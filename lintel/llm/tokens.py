"""Tokenize text on executors using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SLICE_BYTES = 4 << 20

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_MAX_CACHE_BYTES = 32 << 20
_TRAILING_PUNCTUATION = ".,;:!?"
# The end of the Latin, Greek and Cyrillic blocks, whose letters never combine with each other.
_MAX_SIMPLE_CODE_POINT = 0x52F
# Covers every ASCII whitespace character, surrounded by a range of character types.
_PROBE_TEXT = " It's  a\tNew york 1 2, .\n\nof the\r\nΟΔΟΣ été?! \u0301x\x0by, unheardof.\x0c<b> 's "


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


class TextEncoder:
    """Tokenizes whole texts and appends ``end_id`` to each.

    The tokenizer definition is broadcast, so executors do not need access to the file.
    """

    def __init__(
        self, spark: SparkSession, end_id: int, tokenizer_path: str | None = None
    ):
        definition = Path(tokenizer_path or default_tokenizer_path()).read_text("utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and the offset of each text."""
        # Workers reuse broadcast values across tasks, so the tokenizer's word cache persists too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _CachingTokenizer(worker_state["definition"])
        token_ids, offsets = worker_state["tokenizer"].encode(
            texts.cast(pa.string()).fill_null("")
        )
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """Caches token ids per distinct word when the tokenizer splits on and discards whitespace.

    This produces the same ids many times faster. Other tokenizers fall back to encoding whole
    texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        expected = self._encode_text(_PROBE_TEXT)
        self._encode_word = next(
            (
                encode
                for encode in (self._shortcut(), self._encode_text)
                if sum(map(encode, _PROBE_TEXT.split()), []) == expected
            ),
            None,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._encode_word is None:
            encoded = _encode_each(texts, self._encode_text)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        text_offsets = word_lists.offsets
        del word_lists
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        pa.default_memory_pool().release_unused()
        return encoded.values.to_numpy(), encoded.offsets.take(text_offsets).to_numpy()

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        cache_to_word_idx = pc.index_in(self._known["word"], value_set=words)
        hit_indices = cache_to_word_idx.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = _encode_each(new_words, self._encode_word)
        cached_ids = self._known["ids"].filter(cache_to_word_idx.is_valid())
        if len(miss_indices) and self._known.nbytes < _MAX_CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])
        inverse_indices = np.empty(len(words), np.int32)
        inverse_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(inverse_indices)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _shortcut(self) -> Callable[[str], list[int]]:
        """Build a fast-path encoder that passes simple alphabetic words directly to the model.

        Normalization and pre-tokenization dominate the runtime, but for these words they reduce
        to a per-character mapping. The tokenizer is probed to find which letters qualify.
        """
        tokenizer = self._tokenizer
        encode_punctuation = lru_cache(1024)(self._encode_text)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(
            map(str.isalpha, added_tokens)
        ):
            return self._encode_text
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_MAX_SIMPLE_CODE_POINT + 1))):
            normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
            (first_piece, _), *extra_pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
            if not extra_pieces:
                translation_table[ord(letter)] = first_piece[1:-1]
        is_simple_word = set(map(chr, translation_table)).issuperset
        tokenize = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            letters = word.rstrip(_TRAILING_PUNCTUATION)
            if not is_simple_word(letters):
                return self._encode_text(word)
            token_ids = [
                token.id for token in tokenize(letters.translate(translation_table))
            ]
            return token_ids + encode_punctuation(word[len(letters) :])

        return encode_word


def _encode_each(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
    return pa.array(
        map(encode, texts.to_numpy(zero_copy_only=False)), pa.list_(pa.uint32())
    )
