"""Tests for the weakly supervised quality classifier and its training data sampling."""

import numpy as np
import pytest

from calmroads.llm import queries
from calmroads.llm.quality import fit_label_model, fit_quality, score_quality
from calmroads.llm.quality_signals import ABSTAIN, BAD, GOOD
from calmroads.llm.sampling import sample_training_data
from tests.llm.corpora import collect_sorted_by_id, documents, generate_text


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    is_good = rng.random(40_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 6)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.share_good == pytest.approx(0.7, abs=0.015)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.03


def test_query_agrees_with_held_out_labels(spark, data_dir, sample_labels):
    scored = queries.quality_scores(spark, data_dir).toPandas().merge(sample_labels)
    assert scored.score.between(0, 1).all()
    assert (
        scored.keep[scored.quality == 1].mean() >= 0.99
        and scored.keep[scored.quality == 0].mean() <= 0.08
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(
        spark, [generate_text(seed % 400, 1) for seed in range(600)] + ["x" * 10**6]
    )
    assert sample_training_data(docs, 601, 1000, 10**6).count() == 400
    assert 25 <= sample_training_data(docs, 601, 50, 10**6).count() <= 50
    sample = sorted(sample_training_data(docs, 601, 1000, 2000).collect())
    assert 1800 < sum(len(row.text) for row in sample) <= 2000
    assert sample == sorted(
        sample_training_data(docs.repartition(5), 601, 1000, 2000).collect()
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    results = [
        (row.doc_id, row.keep)
        for row in collect_sorted_by_id(score_quality(odd, fit_quality(odd)))
    ]
    assert results == [
        (doc_id, doc_id not in (1, 2)) for doc_id in (None, -5, 1, 2, 3, 4, 4, 2**62)
    ]
    assert score_quality(empty, fit_quality(empty)).collect() == []
