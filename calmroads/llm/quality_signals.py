"""Inputs to the quality classifier: heuristic labelling function votes and hashed features."""

from typing import NamedTuple

import numpy as np

from calmroads.llm.arrays import (
    GOLDEN_RATIO_64,
    find_equal_runs,
    mix_hash,
    lengths_to_run_ids,
    ranges,
    run_maxima,
    run_sums,
)
from calmroads.llm.text import Words
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BAD, ABSTAIN, GOOD = 0, 1, 2
N_FEATURES = 1 << 18

_LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _COMMA, _SHOUT, _QUOTE, _SYMBOL = range(9)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
for _kind, _characters in {
    _BLANK: b" \t\r\n",
    _STOP: b".?",
    _COMMA: b",;:",
    _SHOUT: b"!",
    _QUOTE: b"\"'()-",
}.items():
    _BYTE_CLASSES[list(_characters)] = _kind


class LabellingFunction(NamedTuple):
    """A threshold rule that votes good if its signal is at most ``good`` and bad if it is at least ``bad``.

    It abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols_per_word", 0.05, 0.3, 5),
    LabellingFunction("share_not_letters", 0.28, 0.34, 20),
    LabellingFunction("share_oddly_parted", 0.1, 0.4, 5),
    LabellingFunction("share_capitals", 0.15, 0.4, 5),
    LabellingFunction("share_digits", 0.05, 0.4, 10),
    LabellingFunction("shouts_per_word", 0.05, 0.3, 5),
    LabellingFunction("share_long_words", 0.8, 0.9, 20),
    LabellingFunction("words_per_sentence", 25, 60, 20),
    LabellingFunction("share_stuttered", 0.05, 0.2, 10),
    LabellingFunction("share_of_top_word", 0.15, 0.3, 20),
    LabellingFunction("share_repeated_pairs", 0.2, 0.4, 20),
    LabellingFunction("share_repeated_phrases", 0.1, 0.3, 20),
)


class TextStats(NamedTuple):
    """The character class of each byte, and per-word flags for repeating the previous word, a bigram or a 4-gram."""

    words: Words
    kinds: np.ndarray
    stutters: np.ndarray
    repeats_pair: np.ndarray
    repeats_phrase: np.ndarray


def _flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[
        (
            keys[1:][(keys[1:] ^ keys[:-1]) >> index_bits == 0] & (1 << index_bits) - 1
        ).view(np.int64)
    ] = True
    return is_duplicate


def compute_text_stats(words: Words) -> TextStats:
    """Compute the statistics shared by ``compute_votes`` and ``features`` for a batch of texts."""
    unigrams = mix_hash(
        words.hashes
        + lengths_to_run_ids(words.counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    bigrams = mix_hash(unigrams + np.roll(unigrams, 1) * GOLDEN_RATIO_64)
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    position = ranges(0, words.counts)
    bigrams = np.where(position >= 1, bigrams, unigrams)
    four_grams = np.where(
        position >= 3,
        mix_hash(bigrams + np.roll(bigrams, 2) * GOLDEN_RATIO_64),
        mix_hash(unigrams + position.view(np.uint64)),
    )
    return TextStats(
        words,
        byte_classes,
        (unigrams == np.roll(unigrams, 1)) & (position >= 1),
        _flag_duplicates(bigrams),
        _flag_duplicates(four_grams),
    )


def _compute_signals(stats: TextStats) -> dict[str, np.ndarray]:
    words, byte_classes = stats.words, stats.kinds
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.byte_offsets)

    def count_bytes(byte_class: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_classes == byte_class), words.byte_offsets
            )
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return run_sums(mask, words.word_offsets, np.int64) / n_words

    lengths = words.ends - words.starts
    n_letters = np.maximum(run_sums(lengths, words.word_offsets), 1)
    run_starts, term_counts = find_equal_runs(
        np.sort(
            lengths_to_run_ids(words.counts).view(np.uint64) << 40 | words.hashes >> 24
        )
    )
    next_start = np.minimum(
        np.append(words.starts[1:], len(byte_classes)),
        np.repeat(words.byte_offsets[1:], words.counts),
    )
    return {
        "symbols_per_word": count_bytes(_SYMBOL) / n_words,
        "share_not_letters": 1 - n_letters / n_bytes,
        "share_oddly_parted": word_fraction(next_start - words.ends > 2),
        "share_capitals": count_bytes(_UPPER) / n_letters,
        "share_digits": count_bytes(_DIGIT) / n_letters,
        "shouts_per_word": count_bytes(_SHOUT) / n_words,
        "share_long_words": word_fraction(lengths > 3),
        "words_per_sentence": n_words / np.maximum(count_bytes(_STOP), 1),
        "share_stuttered": word_fraction(stats.stutters),
        "share_of_top_word": run_maxima(
            term_counts, np.searchsorted(run_starts, words.word_offsets), 0
        )
        / n_words,
        "share_repeated_pairs": word_fraction(stats.repeats_pair),
        "share_repeated_phrases": word_fraction(stats.repeats_phrase),
    }


def compute_votes(stats: TextStats) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    signals = _compute_signals(stats)
    votes = np.full((len(stats.words.counts), len(LABELLING_FUNCTIONS)), ABSTAIN)
    for column, (signal, good_threshold, bad_threshold, min_words) in zip(
        votes.T, LABELLING_FUNCTIONS
    ):
        has_min_words = stats.words.counts >= min_words
        column[has_min_words & (signals[signal] <= good_threshold)] = GOOD
        column[has_min_words & (signals[signal] >= bad_threshold)] = BAD
    return votes


def features(stats: TextStats) -> np.ndarray:
    """Return three rows of hashed feature ids: each word, its shape with trailing punctuation, and its repeat flags."""
    words, byte_classes = stats.words, stats.kinds
    shape = np.minimum(words.ends - words.starts, 8) // 4
    for byte_idx in (words.starts, words.ends - 1, words.ends):
        shape = shape << 4 | byte_classes[byte_idx]
    shape = shape << 4 | np.where(
        words.data[words.ends] == ord("\n"), _BLANK, byte_classes[words.ends + 1]
    )
    repetition = -1 - (
        stats.stutters + 2 * stats.repeats_pair + 4 * stats.repeats_phrase
    )
    hashes = np.stack(
        [
            words.hashes,
            mix_hash(shape.view(np.uint64)),
            mix_hash(repetition.view(np.uint64)),
        ]
    )
    return (hashes & np.uint64(N_FEATURES - 1)).view(np.int64)
