"""Tests for the batch kernels that split texts into words."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from calmroads.llm.arrays import mix_hash
from calmroads.llm.memo import HashCache
from calmroads.llm.text import slice_rows_by_bytes, split_on_whitespace, split_words

TEXTS = st.lists(st.text("abAB1é語 .,\n\t\0—«。", max_size=40), max_size=6)


def _extract_word_strings(words):
    strings = words.strings(np.arange(len(words.hashes)))
    return [
        strings[start:end]
        for start, end in zip(words.word_offsets, words.word_offsets[1:])
    ]


@given(TEXTS)
def test_split_words_extracts_alphanumeric_runs(texts):
    words = split_words(pa.array(["padding", *texts], pa.string())[1:])
    expected = [re.findall("[abAB1é語]+", text) for text in texts]
    assert _extract_word_strings(words) == expected
    lowercased = [word.lower() for text_words in expected for word in text_words]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


@given(TEXTS)
def test_splits_on_whitespace_and_trailing_punctuation(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    expected = [
        re.sub(r"(?<=[abAB])([.,])(?!\S)", r" \1", text).split() for text in texts
    ]
    assert _extract_word_strings(words) == expected
    assert len(set(words.hashes)) == len(
        {word for text_words in expected for word in text_words}
    )


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(split_words(pa.array(texts)).hashes)) == 40


def test_slices_respect_byte_limit_unless_single_text_exceeds_it():
    assert list(slice_rows_by_bytes(pa.array(["aa", "bb", "c" * 50, "", "d"]), 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_hash_cache_computes_each_value_once_until_full():
    cache, miss_counts = HashCache(np.int64, 64), []
    for count in (20, 30, 100, 100):
        keys = np.tile(np.arange(count), 2)
        values = cache.recall(
            mix_hash(keys.astype(np.uint64)),
            lambda misses: miss_counts.append(len(misses)) or keys[misses] * 3,
        )
        assert list(values) == list(keys * 3)
    assert miss_counts == [20, 10, 70, 68]
