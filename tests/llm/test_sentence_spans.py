"""Tests for substring deduplication over sentence spans."""

import random
import re

import pytest

from calmroads.llm import queries
from calmroads.llm.sentence_spans import SpanConfig, remove_repeated_sentences
from tests.llm.corpora import LONG_TEXT, collect_sorted_by_id, documents, generate_text


def _brute_force(texts: list[list[str]], config: SpanConfig) -> list[str]:
    def is_span(window):
        n_words = sum(len(sentence.split()) for sentence in window)
        return n_words >= config.enough_words or (
            n_words >= config.min_words and len(window) >= config.sentences
        )

    seen, cleaned = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                window = tuple(sentences[start:end])
                if is_span(window) and not (
                    is_span(window[1:]) and is_span(window[:-1])
                ):
                    duplicate_indices.update(
                        range(start, end) if window in seen else ()
                    )
                    seen.add(window)
        cleaned.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    return cleaned


@pytest.mark.parametrize("size", [SpanConfig(), SpanConfig(2, 1, 1000)])
def test_matches_brute_force_on_small_sentence_pool(spark, size):
    rng = random.Random(0)
    pool = [
        generate_text(seed, 1, length)
        for seed, length in enumerate([1, 2, 3, 5, 8, 9, 12, 14, 30])
    ]
    texts = [rng.choices(pool, k=rng.randint(0, 14)) for _ in range(80)]
    results = collect_sorted_by_id(
        remove_repeated_sentences(
            documents(spark, ["".join(text) for text in texts]), size
        )
    )
    assert [row.text for row in results] == _brute_force(texts, size)


def test_matching_ignores_case_and_whitespace_and_preserves_other_text(spark):
    passage = generate_text(1, 4)
    prefix = "„Größe“ zählt!\n"
    suffix = '"Quoted" ending, v1.5'
    texts = [
        passage,
        prefix + passage.upper().replace(". ", "!\n\n") + suffix,
        generate_text(1, 2),
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_sentences(documents(spark, texts))
        )
    ] == [
        passage,
        prefix + suffix,
        generate_text(1, 2),
    ]


@pytest.mark.parametrize("gap", [".&&& ", '?")* ', "!” ", " .&"])
def test_detects_sentence_boundary_with_symbols_around_terminator(spark, gap):
    # The corrupted text is synthetic test data.
    passage = generate_text(1, 4)
    prefix = generate_text(2, 1)
    suffix = generate_text(3, 1)
    texts = [passage, prefix + passage.replace(". ", gap, 3) + suffix]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_sentences(documents(spark, texts))
        )
    ] == [passage, prefix + suffix]


def test_period_without_whitespace_is_not_a_sentence_boundary(spark):
    texts = [
        generate_text(1, 1, 30),
        generate_text(1, 1, 30).rstrip() + "org is another sentence.",
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_sentences(documents(spark, texts))
        )
    ] == texts


def test_query_removes_long_duplicate_spans_and_preserves_other_documents(
    spark, data_dir, sample_texts
):
    def find_docs_with_repeated_ngram(n_words):
        seen, doc_ids = set(), set()
        for doc_id, text in enumerate(sample_texts):
            tokens = re.findall(r"[^\W_]+", text.lower())
            for ngram in zip(*(tokens[i:] for i in range(n_words))):
                doc_ids.update([doc_id] if hash(ngram) in seen else [])
                seen.add(hash(ngram))
        return doc_ids

    modified_ids = {
        row.doc_id
        for row in queries.sentence_span_dedup(spark, data_dir)
        .filter("n_removed > 0")
        .collect()
    }
    assert modified_ids <= find_docs_with_repeated_ngram(20)
    assert len(modified_ids & find_docs_with_repeated_ngram(50)) >= 0.9 * len(
        find_docs_with_repeated_ngram(50)
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    results = [
        (row.doc_id, row.text)
        for row in collect_sorted_by_id(remove_repeated_sentences(odd))
    ]
    assert results == [
        (-5, generate_text(3)),
        (1, ""),
        (2, ""),
        (3, LONG_TEXT),
        (4, generate_text(4)),
        (2**62, ""),
    ]
    assert remove_repeated_sentences(empty).collect() == []


def test_texts_without_words_are_unchanged(spark):
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_sentences(documents(spark, ["...", "\n"]))
        )
    ] == ["...", "\n"]
