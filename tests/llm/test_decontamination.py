"""Tests for benchmark decontamination using latent semantic retrieval."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calmroads.llm import queries
from calmroads.llm.decontamination import (
    RetrievalConfig,
    weighted_lcs,
    drop_contaminated,
    find_contamination,
)
from calmroads.llm.latent_space import SPARSE_ROW_SCHEMA, randomised_svd
from tests.llm.corpora import (
    LONG_TEXT,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
)
from tests.measuring import checkpoints

SHORT_LISTS = st.lists(st.integers(0, 3), max_size=7)


def _make_benchmark(spark, *items):
    return spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")


def _embed_in_random_text(tokens, seed):
    return " ".join(words(seed, 20 + seed % 40) + tokens + words(-seed - 10**6, 50))


@given(SHORT_LISTS, SHORT_LISTS)
def test_weighted_lcs_matches_brute_force(query, region):
    def naive_lcs(left, right):
        if not left or not right:
            return 0
        match_weight = (
            naive_lcs(left[1:], right[1:]) + left[0] + 1 if left[0] == right[0] else 0
        )
        return max(match_weight, naive_lcs(left[1:], right), naive_lcs(left, right[1:]))

    assert weighted_lcs(
        np.array(query), np.array(query) + 1.0, np.array(region)
    ) == naive_lcs(query, region)


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.standard_normal((300, 5)) * [9, 7, 5, 3, 2]) @ rng.standard_normal(
        (5, 60)
    )
    matrix += rng.standard_normal(matrix.shape)
    basis = randomised_svd(
        spark.createDataFrame(
            [([*range(60)], row) for row in matrix.tolist()], SPARSE_ROW_SCHEMA
        ),
        60,
        5,
    )
    assert np.abs(np.linalg.svd(matrix).Vh[:5] @ basis) == pytest.approx(
        np.eye(5), abs=0.01
    )


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(rank=48, block_queries=96)]
)
def test_detects_paraphrases_but_not_reordered_words(spark, retrieval):
    rng = random.Random(0)
    items = [words(1000 + i, 15 + i % 60) for i in range(200)]

    def paraphrase(tokens):
        edited = [
            f"other{rng.randrange(9999)}" if i % 5 == 3 else word
            for i, word in enumerate(tokens)
        ]
        return edited[:8] + ["so", "to", "speak"] + edited[8:]

    texts = [
        _embed_in_random_text(paraphrase(item), seed) for seed, item in enumerate(items)
    ]
    texts += [
        _embed_in_random_text(item[::-1], seed) for seed, item in enumerate(items, 200)
    ]
    benchmark = _make_benchmark(spark, *map(" ".join, items))
    results = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark, retrieval)
    )
    assert sum(row.item_id == row.doc_id for row in results[:200]) >= 196
    assert not any(row.contaminated for row in results[200:])


def test_query_blocks_share_corpus_scans(spark):
    items = [words(1000 + i, 30) for i in range(24)]
    docs = documents(
        spark,
        [_embed_in_random_text(item, seed) for seed, item in enumerate(items)]
        + [generate_text(99)],
    )
    with checkpoints(spark) as tables:
        retrieval = RetrievalConfig(block_queries=8, blocks_per_pass=2)
        results = collect_sorted_by_id(
            find_contamination(
                docs, _make_benchmark(spark, *map(" ".join, items)), retrieval
            )
        )
    assert [row.item_id for row in results] == [*range(24), None]
    assert sum("cosine" in table.columns for table in tables) == 2


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    # The question and answer are synthetic test data.
    question = [f"term{i}" for i in range(30)]
    paraphrase = [word if i % 2 else "the" for i, word in enumerate(question)]
    texts = [
        _embed_in_random_text([*paraphrase, "Forty", "two."], 1),
        _embed_in_random_text([*paraphrase, "forty", "one"], 2),
        " ".join(question[::2]) * 2,
    ]
    benchmark = spark.createDataFrame(
        [(7, " ".join(question), "forty-two")],
        "item_id int, text string, answer string",
    )
    results = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts + [generate_text(seed) for seed in range(300)]),
            benchmark,
        )
    )
    assert [
        (row.doc_id, row.item_id, row.answer_found)
        for row in results
        if row.contaminated
    ] == [(0, 7, True)]


def test_short_question_requires_exact_match_with_answer(spark, caplog):
    # The questions and answers are synthetic test data.
    long_question = words(1000, 30)
    items = [
        (1, "Who founded Öland Bay?", "Mira Voss"),
        (2, "Who founded Öland Bay?", "The salt guild"),
        (3, "Motto?", "Slow roads make quiet towns"),
        (4, " ".join(long_question), None),
        (5, "Largest moon?", "Tesk"),
        (6, "Name the oldest harbour town", None),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string, answer string")
    texts = [
        _embed_in_random_text(["WHO founded öland bay: Mira Voss."], 0),
        "Question: Who founded Öland Bay?\nThe answer is: the salt guild",
        "Slow roads make quiet towns, says the motto",
        _embed_in_random_text(
            [*long_question, "Motto? Slow roads make quiet towns."], 3
        ),
        _embed_in_random_text(
            ["Who founded Öland Bay? Mira Holt. Who left Öland Bay? Voss, Mira."], 4
        ),
        f"Who founded Öland Bay? {generate_text(5, 20)} Mira Voss",
        "Who founded Öland Bay?",
        "Mira Voss. Who founded",
        "Öland Bay? Mira Voss. Largest moon? Tesk. Name the oldest harbour town.",
    ]
    docs = documents(spark, texts)
    results = collect_sorted_by_id(find_contamination(docs, benchmark))
    assert [row.n_items for row in results] == [1, 1, 1, 2, 0, 0, 0, 0, 0]
    assert [(row.item_id, row.first_word) for row in results[:3]] == [
        (1, 20),
        (2, 1),
        (3, 7),
    ]
    assert {(row.overlap, row.cosine, row.answer_found) for row in results[:3]} == {
        (1.0, None, True)
    }
    assert "2 benchmark items" in caplog.text
    clean_df = drop_contaminated(
        docs, benchmark.where("item_id != 4"), RetrievalConfig(block_phrases=1)
    )
    assert [row.doc_id for row in collect_sorted_by_id(clean_df)] == [4, 5, 6, 7, 8]


def test_query_flags_exactly_the_contaminated_documents(spark, data_dir, sample_texts):
    def extract_trigrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(tokens, tokens[1:], tokens[2:]))

    items = [
        extract_trigrams(text)
        for text in pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    ]
    expected = [
        any(len(item & doc) > len(item) / 2 for item in items)
        for doc in map(extract_trigrams, sample_texts)
    ]
    assert any(expected)
    assert [
        row.contaminated
        for row in collect_sorted_by_id(
            queries.benchmark_decontamination(spark, data_dir)
        )
    ] == expected


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    benchmark = _make_benchmark(
        spark, None, "", "the of", LONG_TEXT[-200:], generate_text(3), generate_text(3)
    )
    clean_df = drop_contaminated(odd, benchmark)
    assert clean_df.columns == odd.columns and [
        row.doc_id for row in collect_sorted_by_id(clean_df)
    ] == [1, 2, 4]
    results = [
        (row.doc_id, row.n_items, row.item_id)
        for row in collect_sorted_by_id(find_contamination(odd, benchmark))
    ]
    assert results == [
        (-5, 2, 4),
        (1, 0, None),
        (2, 0, None),
        (3, 1, 3),
        (4, 0, None),
        (2**62, 2, 4),
    ]
    assert drop_contaminated(odd, benchmark.limit(0)).count() == 6
    assert find_contamination(empty, benchmark).collect() == []
