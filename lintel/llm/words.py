"""Vectorised word tokenisation and hashing that avoids allocating Python strings."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lintel.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, concat_ranges
from lintel.llm.batches import from_binary, to_binary

_WHITESPACE = string.whitespace.encode()
_SYMBOLS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _byte_classes(separators: bytes, punctuation: bytes = b"") -> bytes:
    return bytes(
        0 if byte in separators else 2 if byte in punctuation else 1
        for byte in range(256)
    )


# Tokenisation tables. A word is a run of bytes of one nonzero class; non-ASCII bytes are letters.
NON_WHITESPACE = _byte_classes(_WHITESPACE)
ALPHANUMERIC = _byte_classes(_SYMBOLS)
ALPHANUMERIC_OR_PUNCTUATION = _byte_classes(_WHITESPACE, _SYMBOLS)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with word ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each selected word."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the selected words."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        word_bytes = np.frombuffer(self.data, np.uint8)[concat_ranges(starts, lengths)]
        return to_binary(word_bytes, lengths_to_offsets(lengths))

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, covering all its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        tail_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tails = (
            blocks[starts[word_idx] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
        )
        tails = mix64(tails + tail_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(
            tails, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes)


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    """Split texts into words, lowercasing ASCII letters. Null texts yield no words."""
    raw, text_offsets = from_binary(texts, np.uint8)
    data = raw.tobytes().lower()
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data + bytes(8), starts, ends, np.searchsorted(starts, text_offsets))
