"""Substring deduplication using a sliding window of sentences.

Each span of a few consecutive sentences is hashed, and the hashes are joined across the corpus. The first occurrence
of a span is retained, and the sentences covered by any later occurrence are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calmroads.llm.arrays import find_equal_runs, hash_runs, combine_hash
from calmroads.llm.corpus import deduplicate_by_doc_id, select_texts, with_totals
from calmroads.llm.cutting import RANGES_SCHEMA, remove_byte_ranges
from calmroads.llm.text import Words, split_batches, split_words
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SpanConfig:
    """Span length settings. A span normally contains ``sentences`` sentences.

    It is extended until it has at least ``min_words`` words, since short spans repeat by chance. It ends early once it
    reaches ``enough_words``, so that duplicate passages of one or two long sentences are also detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 24

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs at least one sentence, and 1 <= min_words <= enough_words"
            )


def _find_sentence_breaks(words: Words) -> np.ndarray:
    """Return a break offset for each sentence terminator that shares its gap between words with whitespace.

    The break is the gap's first whitespace byte after the terminator or, if there is none, the last one before it.
    """
    data = words.data
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    whitespace = np.flatnonzero(data <= ord(" "))
    find_gap = partial(np.searchsorted, words.starts)
    gaps = find_gap(terminators)
    next_idx = np.searchsorted(whitespace, terminators)
    nearest = np.where(
        find_gap(whitespace[next_idx]) == gaps,
        whitespace[next_idx],
        whitespace[next_idx - 1],
    )
    return nearest[find_gap(nearest) == gaps]


def _split_sentences(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sentence boundaries as word offsets, and each sentence's document index, start byte and end byte."""
    is_break = words.data == ord("\n")
    is_break[_find_sentence_breaks(words)] = True
    breaks = np.flatnonzero(is_break)
    n_words_before = np.searchsorted(words.starts, breaks)
    run_starts, run_lengths = find_equal_runs(n_words_before)
    last_in_gap = (run_starts + run_lengths - 1)[n_words_before[run_starts] > 0]
    bounds = np.concatenate([[0], n_words_before[last_in_gap]])
    doc_idx = np.searchsorted(words.word_offsets, bounds[:-1], "right") - 1
    ends = (
        np.minimum(breaks[last_in_gap] + 1, words.byte_offsets[doc_idx + 1] - 1)
        - words.byte_offsets[doc_idx]
    )
    starts = np.where(bounds[:-1] == words.word_offsets[doc_idx], 0, np.roll(ends, 1))
    return bounds, doc_idx, starts, ends


def _find_span_ends(bounds: np.ndarray, size: SpanConfig) -> np.ndarray:
    """Return the exclusive end sentence index of the span that starts at each sentence."""
    min_ends, max_ends = (
        np.searchsorted(bounds, bounds[:-1] + n)
        for n in (size.min_words, size.enough_words)
    )
    return np.clip(np.arange(len(bounds) - 1) + size.sentences, min_ends, max_ends)


def _build_spans(
    bounds: np.ndarray, doc_idx: np.ndarray, size: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence indices of the spans that start or end at each sentence, in text order."""
    n_sentences = len(doc_idx)
    sentence_idx = np.arange(n_sentences)
    first = np.concatenate(
        [sentence_idx, n_sentences - _find_span_ends(bounds[-1] - bounds[::-1], size)]
    )
    last = np.concatenate([_find_span_ends(bounds, size) - 1, sentence_idx[::-1]])
    in_bounds = (first >= 0) & (last < n_sentences)
    span_keys = np.sort(first[in_bounds] << 32 | last[in_bounds])
    first, last = np.divmod(span_keys[find_equal_runs(span_keys)[0]], 1 << 32)
    in_same_doc = doc_idx[first] == doc_idx[last]
    return first[in_same_doc], last[in_same_doc]


def _hash_spans(
    size: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        bounds, doc_idx, starts, ends = _split_sentences(words)
        first, last = _build_spans(bounds, doc_idx, size)
        hashes = hash_runs(
            hash_runs(words.hashes, bounds[:-1], np.diff(bounds)),
            first,
            last - first + 1,
        )
        is_duplicate_in_doc = np.ones(len(hashes), bool)
        is_duplicate_in_doc[
            np.unique(combine_hash(hashes, doc_idx[first]), return_index=True)[1]
        ] = False
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx[first]),
                "start": starts[first].astype(np.int32),
                "end": ends[last].astype(np.int32),
                "span": hashes.view(np.int64),
                "seen_above": is_duplicate_in_doc,
            }
        )


def remove_repeated_sentences(
    docs: DataFrame, size: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence span that also occurs in a document with a smaller id, or earlier in the same document.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` in a gap between words that also contains whitespace.
    Sentences are compared by a 64-bit hash of their words, so ASCII case, punctuation and spacing are ignored.
    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` byte ranges and the
    remaining ``text``, which is otherwise unchanged.

    Null and empty texts are returned empty, and texts shorter than a span are returned unchanged. Rows with a null id
    are dropped, and the rest are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    corpus = deduplicate_by_doc_id(select_texts(docs))
    spans = corpus.mapInArrow(
        partial(_hash_spans, size), f"{RANGES_SCHEMA}, span bigint, seen_above boolean"
    )
    duplicate_spans = with_totals(
        spans, ["span"], "n_places > 1", first_id="min(doc_id)", n_places="count(*)"
    )
    deduplicated = remove_byte_ranges(
        corpus,
        duplicate_spans.filter("doc_id > first_id OR seen_above").select(
            "doc_id", "start", "end"
        ),
    )
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "removed", "CAST(kept AS string) AS text"
    )
