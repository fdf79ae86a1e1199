"""Vectorized splitting of text batches into bytes and hashed words, without creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from calmroads.llm.arrays import (
    sliding_uint64_view,
    mix_hash,
    combine_hash,
    lengths_to_offsets,
    ranges,
    run_sums,
)
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 19

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Table for ``bytes.translate`` that lowercases A-Z and maps non-alphanumeric ASCII to a space.
ASCII_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Latin-1, general and CJK punctuation in UTF-8, as (lead byte, maximum second byte, sequence length).
_MULTIBYTE_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE_BYTE = ord(" ")


class Words(NamedTuple):
    """The words of a batch of texts. Positions index into ``data``, where each text is followed by a newline."""

    data: np.ndarray
    byte_offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices``."""
        data = self.data.tobytes()
        starts = self.starts[indices].tolist()
        ends = self.ends[indices].tolist()
        return [data[start:end].decode() for start, end in zip(starts, ends)]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_rows_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size, so that intermediate arrays stay small regardless of Spark's batch size."""
    for batch in batches:
        for rows in slice_rows_by_bytes(batch[column], max_bytes):
            yield batch[rows]


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64_view(data)
    hashes = mix_hash(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_indices = ranges(1, n_extra_chunks)
    extra_chunks = (
        chunks[starts[word_indices] + 8 * chunk_indices]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - 8 * chunk_indices, 8)]
    )
    hashes[long_words] += run_sums(
        combine_hash(extra_chunks, chunk_indices), lengths_to_offsets(n_extra_chunks)
    )
    return hashes


def _join_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8_bytes``, but append a newline to each text and pad the buffer with eight trailing spaces."""
    data, offsets = utf8_bytes(texts)
    data = np.concatenate(
        [np.insert(data, offsets[1:], ord("\n")), np.full(8, _SPACE_BYTE, np.uint8)]
    )
    return data, offsets + np.arange(len(offsets))


def split_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters and digits, ignoring ASCII case when hashing."""
    data, offsets = _join_lines(texts)
    folded = np.frombuffer(data.tobytes().translate(ASCII_FOLD_TABLE), np.uint8)
    in_word = folded != _SPACE_BYTE
    for lead_byte, max_second_byte, length in _MULTIBYTE_PUNCTUATION:
        lead_positions = np.flatnonzero(folded == lead_byte)
        in_word[
            lead_positions[folded[lead_positions + 1] <= max_second_byte, None]
            + np.arange(length)
        ] = False
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    hashes = _hash_words(folded, starts, ends - starts)
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Apply Unicode lowercasing, then split into words. Positions refer to the lowercased texts."""
    return split_words(pc.utf8_lower(texts))


def split_on_whitespace(texts: pa.Array, join_letters: bool = False) -> Words:
    """Split texts on ASCII whitespace without normalizing them.

    A trailing full stop or comma after a letter becomes a separate token. With ``join_letters``, a space between two
    single ASCII letters is not a delimiter, so "w o r d" is one token.
    """
    data, offsets = _join_lines(texts)
    is_space = (data == _SPACE_BYTE) | (data - np.uint8(9) <= 4)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    if join_letters:
        in_word = is_letter | (data > 127)
        is_single_letter = is_letter & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
        is_space &= ~(
            np.roll(is_single_letter, 1)
            & (data == _SPACE_BYTE)
            & np.roll(is_single_letter, -1)
        )
    is_start = ~is_space & np.roll(is_space, 1)
    is_end = is_space & ~np.roll(is_space, 1)
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_positions = punct_positions[
        is_space[punct_positions + 1] & is_letter[punct_positions - 1]
    ]
    is_start[punct_positions] = is_end[punct_positions] = True
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    hashes = _hash_words(data, starts, ends - starts) + (ends - starts).view(np.uint64)
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes)
