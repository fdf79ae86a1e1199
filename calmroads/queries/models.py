"""Jobs that train models on tagged features to predict missing tags."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.operators.keys import FEATURE_KEY
from calmroads.plans.models import (
    build_building_examples,
    fit_and_score,
    build_road_examples,
)
from calmroads.plans.workspace import Workspace
from calmroads.sources.tables import read_layers, read_tables


def predict_slow_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each road is already slow, to flag false positives among untagged roads."""
    return fit_and_score(
        build_road_examples(read_layers(spark, data_dir)),
        Workspace.for_run(spark, "slow-roads"),
    )


def predict_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each building is a home, since the noise rule misses ``building=yes`` homes."""
    examples = build_building_examples(
        *read_tables(spark, data_dir, "layer_lines", "layer_polygons")
    )
    scored = fit_and_score(examples, Workspace.for_run(spark, "homes"))
    return scored.select(*FEATURE_KEY, "label", "subset", "near_primary", "score")
