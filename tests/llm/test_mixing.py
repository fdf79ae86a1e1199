"""Tests for temperature-based source mixing."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from calmroads.llm import queries
from calmroads.llm.mixing import (
    MixTarget,
    choose_exponent,
    sample_mixture,
    mix_documents,
)

SIZES = np.array([9000.0, 900.0, 100.0])
ONCE = np.ones(3)


def _expected_weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 1800 THEN 'hot' WHEN id < 1980 THEN 'middle' END AS source"
    )
    return spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('word ', 4 + 2 * int(id % 2)) AS text", source_expr
    )


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = _expected_weights(
        choose_exponent(SIZES, ONCE, MixTarget(entropy_bits=1.2, max_epochs=100))
    )
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2)
    weights = _expected_weights(
        choose_exponent(SIZES, ONCE, MixTarget(entropy_bits=1.2, max_epochs=3))
    )
    assert (weights * SIZES.sum() / SIZES).max() == pytest.approx(3)
    assert choose_exponent(SIZES, ONCE, MixTarget(entropy_bits=0.1)) == 1
    assert choose_exponent(SIZES, ONCE, MixTarget(entropy_bits=9, max_epochs=100)) == 0


def test_sources_meet_quotas_with_full_epochs_and_even_interleaving(skewed):
    target = MixTarget(entropy_bits=1.0, max_epochs=10, budget=0.8, block_tokens=60)
    samples = sample_mixture(skewed, target).toPandas().fillna({"source": "none"})
    quotas = 8000 * _expected_weights(choose_exponent(SIZES, ONCE, target))
    for (_, group), quota, size in zip(samples.groupby("source"), quotas, SIZES):
        assert abs(group.n_tokens.sum() - quota) <= 4
        assert abs(group.n_tokens[group.position < 0.3].sum() - 0.3 * quota) <= 4
        assert list(group.groupby("epoch").n_tokens.sum())[:-1] == [size] * int(
            quota // size
        )
    assert not samples.duplicated(["doc_id", "epoch"]).any()


def test_sampling_depends_only_on_seed_and_reshuffles_each_epoch(skewed):
    def collect_samples(df, seed):
        return sorted(
            sample_mixture(df, MixTarget(block_tokens=10, seed=seed)).collect(),
            key=lambda row: row[:3:2],
        )

    baseline = collect_samples(skewed, 1)
    assert (
        baseline
        == collect_samples(skewed.repartition(5), 1)
        != collect_samples(skewed, 2)
    )
    order = [
        row.doc_id
        for row in sorted(baseline, key=lambda row: row.position)
        if row.source is None
    ]
    assert sorted(order[:20]) == sorted(order[20:40]) and order[:20] != order[20:40]


def test_accepts_custom_token_count_column(skewed):
    assert sample_mixture(skewed, MixTarget(budget=0.5), lit(7)).count() in range(
        998, 1003
    )


def test_query_preserves_total_token_count(spark, data_dir, sample_texts):
    samples = queries.temperature_mix(spark, data_dir).toPandas()
    assert samples.n_tokens.sum() == pytest.approx(
        sum(len(text.split()) for text in sample_texts), rel=0.02
    )
    assert samples.groupby("source").weight.max().sum() == pytest.approx(1)


def test_handles_edge_cases_and_empty_input(odd, empty):
    mixed_df = mix_documents(odd, MixTarget(entropy_bits=0, budget=2))
    assert mixed_df.columns == odd.columns
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted(
        2 * [-5, 1, 2, 3, 4, 2**62]
    )
    assert mix_documents(empty).collect() == []
    with pytest.raises(ValueError):
        MixTarget(budget=5, max_epochs=4)
