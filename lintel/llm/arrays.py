"""NumPy helpers for ragged arrays: variable-length runs stored as flat values plus offsets."""

import numpy as np
import zstandard

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash with full avalanche, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def distinct_per_run(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, and return the resulting values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return values[first_indices[:-1]], np.searchsorted(first_indices, offsets)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns with zstd, byte-shuffled so that small values compress well."""
    values = np.stack([column.astype("<u8") for column in columns])
    byte_planes = values.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_columns(packed: bytes, n_columns: int) -> np.ndarray:
    """Decompress :func:`pack_columns` output into an array with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        n_columns, 8, -1
    )
    return byte_planes.transpose(0, 2, 1).copy().view("<u8")[:, :, 0]
