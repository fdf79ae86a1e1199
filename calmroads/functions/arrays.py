"""NumPy helpers for ragged arrays in Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first item in each group. The input must be sorted by ``keys``."""
    mask = np.ones(len(keys[0]), dtype=bool)
    mask[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return mask


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    cum_sizes, start = np.cumsum(sizes), 0
    while start < len(cum_sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_sizes, cum_sizes[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, end)
        start = end


def offsets(counts: np.ndarray) -> pa.Array:
    """Return the Arrow list offsets for lists of the given sizes."""
    return pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))


def build_struct_lists(
    counts: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array of struct lists from the list sizes and one flat array per struct field."""
    return pa.ListArray.from_arrays(
        offsets(counts), pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
