"""Weighted word shingles, DartMinHash signatures (Christiani, 2020) and exact weighted Jaccard similarity.

Each text is a multiset of shingles. The similarity of two texts is the sum of their minimum counts divided by the sum
of their maximum counts. A shingle with count w covers the region ``[0, w) x [0, infinity)`` in (weight, rank) space.
The region is divided into unit *cells*, each with a Poisson-distributed number of darts derived from its hash, so the
darts are the same for every text. Each dart maps to one signature coordinate, which keeps the lowest-ranked dart.
Two texts then agree in a coordinate with probability equal to their similarity. A signature of length k for a text of
length n costs about ``n + k log k`` rather than ``n * k``.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from calmroads.llm.arrays import (
    GOLDEN_RATIO_64,
    find_equal_runs,
    mix_hash,
    combine_hash,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
)
from calmroads.llm.text import split_lowercase_words
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_NO_DART = np.iinfo(np.uint64).max
_RANK_BITS = 48
_COLUMNS_PER_CHUNK = 2048


class Shingles(NamedTuple):
    """Shingles of a batch of texts: one hash per shingle occurrence (a unit of weight), unique within each text."""

    cells: np.ndarray
    sizes: np.ndarray


def build_shingles(texts: pa.Array, n_words: int) -> Shingles:
    """Build shingles of ``n_words`` lowercased words. A shorter text produces a single shingle of all its words."""
    words = split_lowercase_words(texts)
    starts = lengths_to_offsets(np.maximum(words.counts, n_words))
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[ranges(starts[:-1], words.counts)] = words.hashes
    hashes = padded[:-n_words].copy()
    for shift in range(1, n_words):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - n_words]
    sizes = np.diff(starts) - n_words + 1
    hashes = mix_hash(hashes[ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1]] = True
    return Shingles(
        combine_hash(
            hashes, ranges(0, np.diff(np.flatnonzero(is_first), append=len(hashes)))
        ),
        sizes,
    )


def compute_signatures(shingles: Shingles, length: int) -> np.ndarray:
    """Return one signature row per text. Each coordinate holds its minimum dart rank, which also identifies the dart."""
    signatures = np.full((len(shingles.sizes), length), _NO_DART)
    offsets = lengths_to_offsets(shingles.sizes)
    next_rank = np.zeros(len(shingles.sizes), np.int64)
    pending = np.arange(len(shingles.sizes))
    n_darts = math.ceil(length * (math.log(length) + 0.5))
    while len(pending):
        n_ranks = -(-n_darts // shingles.sizes[pending])
        text_idx = np.repeat(pending, n_ranks)
        rank = ranges(next_rank[pending], n_ranks).view(np.uint64)
        sizes = shingles.sizes[text_idx]
        row_offset = np.repeat(text_idx * length, sizes)
        rank = np.repeat(rank, sizes)
        state = combine_hash(shingles.cells[ranges(offsets[text_idx], sizes)], rank)
        remaining = _DART_COUNT_LOOKUP.take((state >> 48).view(np.int64))
        while len(active := np.flatnonzero(remaining > 0)):
            state = mix_hash(state[active])
            row_offset = row_offset[active]
            rank = rank[active]
            remaining = remaining[active] - 1
            coordinate = ((state & 0xFFFF) * length >> 16).view(np.int64)
            np.minimum.at(
                signatures.ravel(),
                row_offset + coordinate,
                rank << _RANK_BITS | state >> 64 - _RANK_BITS,
            )
        next_rank[pending] += n_ranks
        pending = pending[(signatures[pending] == _NO_DART).any(axis=1)]
        n_darts = 2 * length
    return signatures


def paired_similarities(left: Shingles, right: Shingles) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of each ``left`` text and the ``right`` text at the same index."""
    cells_by_side = (
        np.split(side.cells, lengths_to_offsets(side.sizes)[1:-1])
        for side in (left, right)
    )
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*cells_by_side)]
    )
    return intersection_sizes / (left.sizes + right.sizes - intersection_sizes)


def similarity_matrix(shingles: Shingles) -> np.ndarray:
    """Return exact pairwise similarities for up to a few hundred texts. Diagonal entries are not meaningful."""
    order = np.argsort(shingles.cells)
    counts = find_equal_runs(shingles.cells[order])[1]
    text_idx = lengths_to_run_ids(shingles.sizes)[order[np.repeat(counts > 1, counts)]]
    column_idx = lengths_to_run_ids(counts[counts > 1])
    intersection_sizes = np.zeros((len(shingles.sizes),) * 2)
    for start, count in zip(*find_equal_runs(column_idx // _COLUMNS_PER_CHUNK)):
        chunk_columns = column_idx[start : start + count] % _COLUMNS_PER_CHUNK
        incidence = np.zeros(
            (len(intersection_sizes), chunk_columns[-1] + 1), np.float32
        )
        incidence[text_idx[start : start + count], chunk_columns] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (
        shingles.sizes[:, None] + shingles.sizes - intersection_sizes
    )
