"""Tests for DartMinHash and near-duplicate clustering."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from calmroads.llm import near_dedup, queries
from calmroads.llm.dartminhash import (
    build_shingles,
    compute_signatures,
    paired_similarities,
    similarity_matrix,
)
from calmroads.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import collect_sorted_by_id, documents, words


def _count_shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return Counter(zip(*(tokens[i:] for i in range(5)))) or Counter([tuple(tokens)])


def _jaccard_similarity(left, right):
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


def _brute_force(texts):
    bags = [_count_shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    cluster_ids = np.arange(len(texts))
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    for i, j in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            cluster_ids[i] != cluster_ids[j]
            and _jaccard_similarity(bags[i], bags[j]) >= 0.8
        ):
            cluster_ids[cluster_ids == max(cluster_ids[i], cluster_ids[j])] = min(
                cluster_ids[i], cluster_ids[j]
            )
    return list(cluster_ids)


def _apply_random_edits(tokens, rng, n_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(tokens)), n_edits):
        edited[i] = f"edit{rng.random()}".replace(".", "")
    return edited


@pytest.mark.parametrize(
    "one, other",
    [
        ("a " * 30 + "b " * 10, "a " * 10 + "b " * 10),
        ("a b c d e f", "a b c d e"),
        (words(1, 9000), words(1, 7000)),
    ],
    ids=["weights", "short", "long"],
)
def test_signature_match_rate_approximates_jaccard_similarity(one, other):
    texts = [text if isinstance(text, str) else " ".join(text) for text in (one, other)]
    expected = _jaccard_similarity(*map(_count_shingles, texts))
    shingles = build_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 4096)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)
    assert similarity_matrix(shingles)[0, 1] == expected
    assert (
        paired_similarities(shingles, build_shingles(pa.array(texts[::-1]), 5))[0]
        == expected
    )
    assert (
        compute_signatures(build_shingles(pa.array(texts[1:]), 5), 4096)[0]
        == signatures[1]
    ).all()


def test_clusters_transitive_duplicates_without_boilerplate_false_positives(spark):
    rng, variants = random.Random(0), [words(1, 120)]
    while len(variants) < 160:
        variants.append(
            _apply_random_edits(
                rng.choice(variants), rng, rng.choice([0, 1, 2, 2, 3, 4])
            )
        )
    texts = [
        " ".join(tokens)
        for tokens in variants
        + [words(2, 80) + words(seed, 30) for seed in range(10, 70)]
    ]
    rng.shuffle(texts)
    results = collect_sorted_by_id(
        cluster_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_shingles=2000)
        )
    )
    expected = _brute_force(texts)
    assert results == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_query_matches_brute_force_on_sample_data(spark, data_dir, sample_texts):
    assert [
        row.class_id
        for row in collect_sorted_by_id(queries.minhash_near_dedup(spark, data_dir))
    ] == _brute_force(sample_texts)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_hub_links = near_dedup._hub_links
    monkeypatch.setattr(
        near_dedup,
        "_hub_links",
        lambda *args: candidate_counts.append(args[0].count())
        or original_hub_links(*args),
    )
    texts = [" ".join(_apply_random_edits(words(1, 150), rng, 1)) for _ in range(1500)]
    assert {
        row.class_id
        for row in cluster_near_duplicates(documents(spark, texts)).collect()
    } == {0}
    assert candidate_counts[0] < 8 * len(texts)


def test_handles_edge_cases_and_empty_input(odd, empty):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns and [
        row.doc_id for row in collect_sorted_by_id(deduped_df)
    ] == [-5, 1, 3, 4]
    assert cluster_near_duplicates(empty).collect() == []
