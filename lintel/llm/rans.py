"""A static rANS (range asymmetric numeral system) coder with interleaved states.

See Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014).
Symbol ``i`` belongs to lane ``i mod num_lanes``. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words, so a few vectorised operations code one symbol in every lane.
"""

import numpy as np

from lintel.llm.arrays import lengths_to_offsets, offsets_to_run_ids

SCALE_BITS = 22
MAX_LANES = 2048

_SYMBOLS_PER_LANE = 512
_STATE_LOWER_BOUND = np.uint64(1 << 32)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)
_SLOT_MASK = np.uint64((1 << SCALE_BITS) - 1)


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to 2^SCALE_BITS, keeping nonzero counts nonzero."""
    is_present = counts > 0
    remaining_slots = (1 << SCALE_BITS) - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"cannot code more than 2^{SCALE_BITS} different symbols")
    frequencies = is_present + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes symbols using a frequency table from :func:`scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        cumulative_freqs = lengths_to_offsets(frequencies)
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = cumulative_freqs.astype(np.uint64)
        self._symbol_in_slot = offsets_to_run_ids(cumulative_freqs).astype(
            np.min_scalar_type(len(frequencies))
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final lane states, which initialise the decoder, and the encoded words."""
        num_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), MAX_LANES)
        states = np.full(num_lanes, _STATE_LOWER_BOUND)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequencies.take(lane_symbols)
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(
                state >> (np.uint64(64) - _SCALE) >= frequency
            )
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= _WORD
            quotient = state // frequency
            state += (
                (quotient << _SCALE)
                - quotient * frequency
                + self._starts.take(lane_symbols)
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols.

        Raises ``ValueError`` unless all words are consumed and every lane ends in the encoder's
        initial state.
        """
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & _SLOT_MASK
            lane_symbols = self._symbol_in_slot.take(slot.view(np.int64)).astype(
                np.intp
            )
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state >>= _SCALE
            state *= self._frequencies.take(lane_symbols)
            state += slot - self._starts.take(lane_symbols)
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the stream does not belong to this frequency table")
        return symbols
