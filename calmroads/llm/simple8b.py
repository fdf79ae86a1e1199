"""Vectorised Simple-8b integer encoding and decoding (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many values are packed into the other 60, starting at the lowest bits.
Each block of ``BLOCK_SIZE`` values starts a new word, so blocks are encoded in parallel and can be decoded
independently. A value that is negative or at least ``2 ** 60 - 1`` is *escaped*: all 60 payload bits of its word are
set, and the value is stored in a separate array.
"""

from typing import NamedTuple

import numpy as np

from calmroads.llm.arrays import lengths_to_offsets
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SIZE = 480
# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE_VALUE = (1 << 60) - 1
_ESCAPE_WORD = np.uint64((1 << 64) - 1)


class PackedValues(NamedTuple):
    """Encoded values. ``block_offsets`` holds the index of each block's first word, then the total word count."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values from there without leaving the block."""
    max_widths = np.full((-(-len(values) // BLOCK_SIZE), BLOCK_SIZE), 255, np.uint8)
    max_widths.ravel()[: len(values)] = np.frexp(values)[1]
    selectors = np.full(max_widths.shape, 15, np.uint8)
    for selector in range(14, -1, -1):
        n_extra = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        max_widths = np.maximum(max_widths[:, :-n_extra], max_widths[:, n_extra:])
        fits = max_widths <= BIT_WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _bit_shifts(selector: int) -> np.ndarray:
    return np.arange(VALUES_PER_WORD[selector], dtype=np.uint64)[:, None] * np.uint64(
        BIT_WIDTHS[selector]
    )


def pack(values: np.ndarray) -> PackedValues:
    """Encode signed 64-bit integers, greedily choosing the densest selector for each word."""
    values = np.array(values, np.int64)
    is_escaped = values.view(np.uint64) >= _ESCAPE_VALUE
    escapes, values[is_escaped] = values[is_escaped], _ESCAPE_VALUE
    selectors = _densest_selectors(values)

    is_word_start = np.zeros(len(values), bool)
    block_starts = np.arange(0, len(values), BLOCK_SIZE)
    cursors = block_starts
    block_ends = np.minimum(block_starts + BLOCK_SIZE, len(values))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + VALUES_PER_WORD[selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )

    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        fields = values.view(np.uint64)[
            word_starts[word_idx] + np.arange(VALUES_PER_WORD[selector])[:, None]
        ]
        words[word_idx] |= np.bitwise_or.reduce(fields << _bit_shifts(selector))
    return PackedValues(
        words,
        np.append(np.searchsorted(word_starts, block_starts), len(words)),
        escapes,
    )


def unpack(
    packed: PackedValues, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the blocks from ``first_block`` (inclusive) to ``end_block`` (exclusive), or all blocks by default."""
    first_word = packed.block_offsets[first_block]
    words = packed.words[first_word : packed.block_offsets[end_block]]
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(VALUES_PER_WORD[selectors])
    values = np.empty(offsets[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        fields = words[word_idx] >> _bit_shifts(selector) & np.uint64(
            (1 << BIT_WIDTHS[selector]) - 1
        )
        values[offsets[word_idx] + np.arange(VALUES_PER_WORD[selector])[:, None]] = (
            fields.view(np.int64)
        )
    if len(escaped_idx := offsets[:-1][words == _ESCAPE_WORD]):
        escape_offset = np.count_nonzero(packed.words[:first_word] == _ESCAPE_WORD)
        values[escaped_idx] = packed.escapes[
            escape_offset : escape_offset + len(escaped_idx)
        ]
    return values
