"""Tests for held-out performance and label leakage in the road and building models."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from calmroads.plans import models
from tests.comparing import assert_same_rows
from tests.maps import make_dataframe


def held_out_auc(scored_df):
    rows = scored_df.filter("subset = 'test'").collect()
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row.label == label])
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 30
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def evidence(examples_df):
    return examples_df.selectExpr(
        "osm_id", "sub", "array_join(evidence, '|') AS words"
    ).toArrow()


def test_slow_road_model_meets_auc_threshold_without_label_leakage(layers, workspace):
    examples_df = models.build_road_examples(layers)
    scored_df = models.fit_and_score(examples_df, workspace)
    assert held_out_auc(scored_df) >= 0.7
    assert workspace.table("quality").read().first().roc_auc == pytest.approx(
        held_out_auc(scored_df)
    )
    rescored_df = models.score(
        PipelineModel.load(workspace.table("model").folder.require()[0]), examples_df
    )
    assert_same_rows(
        rescored_df.toArrow(), scored_df.drop("subset").toArrow(), tolerance=0
    )

    unlabelled_df = layers.lines.withColumn(
        "tags", expr("map_filter(tags, (k, v) -> NOT contains(k, 'maxspeed'))")
    )
    assert_same_rows(
        evidence(models.build_road_examples(layers._replace(lines=unlabelled_df))),
        evidence(examples_df),
    )


def test_residential_building_model_meets_auc_threshold_without_label_leakage(
    layers, workspace
):
    examples_df = models.build_building_examples(layers.lines, layers.polygons)
    assert held_out_auc(models.fit_and_score(examples_df, workspace)) >= 0.8

    unlabelled_df = layers.polygons.withColumn(
        "building", expr("IF(building IS NULL, NULL, 'yes')")
    )
    assert_same_rows(
        evidence(models.build_building_examples(layers.lines, unlabelled_df)),
        evidence(examples_df),
    )


def test_model_is_fitted_on_training_labels_only(spark, workspace):
    rows = [
        {"osm_id": 5, "label": True, "evidence": ["a"]},
        {"osm_id": -10, "label": True, "evidence": ["a"]},
    ]
    rows.append({"osm_id": 1, "evidence": ["a"]})
    examples_df = make_dataframe(
        spark, rows, "osm_id long, label boolean, evidence array<string>"
    )
    for _ in range(2):
        assert [
            row.score for row in models.fit_and_score(examples_df, workspace).collect()
        ] == [0.5] * 3
