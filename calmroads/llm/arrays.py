"""NumPy helpers for ragged arrays and 64-bit hashes."""

import numpy as np
import pyarrow as pa

from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each unsigned 64-bit value."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each value with a small integer salt, such as its position."""
    return mix_hash(values + salts.astype(np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each run delimited by ``offsets``, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_maxima(
    values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the maximum of each run delimited by ``offsets``, or ``fill_value`` for an empty run."""
    maxima = np.full(len(offsets) - 1, fill_value, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima


def hash_runs(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive hash of each run of hashes. Runs may overlap."""
    positions = ranges(0, lengths)
    return run_sums(
        combine_hash(values[np.repeat(starts, lengths) + positions], positions),
        lengths_to_offsets(lengths),
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
