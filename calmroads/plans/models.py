"""Classifiers that impute missing tags: whether a road is already low-speed, and whether a building is a home.

Both encode a map feature as a list of categorical tokens (``evidence``) and fit a logistic regression. To prevent
label leakage, the tokens never include an id or any label source, from either the feature or its neighbours.
"""

import logging
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from calmroads.functions.projection import to_metric
from calmroads.functions.shapes import length, ring_area, vertex_count
from calmroads.functions.sql import (
    with_derived_columns,
    double,
    is_in,
    aggregate_by,
    text,
)
from calmroads.functions.tags import is_home, classify_maxspeed, tag
from calmroads.model import Layers
from calmroads.operators.keys import FEATURE_KEY, deduplicate_features
from calmroads.operators.pieces import to_pieces
from calmroads.operators.proximity import distance_join
from calmroads.plans.roads import select_road_class_lines, relevant_roads
from calmroads.plans.triggers import KIND_COUNT_AGGREGATES, TRIGGER_KEY, build_triggers
from calmroads.plans.workspace import Workspace
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize, materialize_all
from calmroads.sources.storage import VersionedFolder

log = logging.getLogger(__name__)

DATASET_SPLIT_EXPR = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN osm_id % 5 = 0 THEN 'test' ELSE 'train' END"

# Tags whose values are used as categorical model features.
_ROAD_TAGS = (
    "surface",
    "lit",
    "lanes",
    "oneway",
    "traffic_calming",
    "junction",
    "bridge",
    "tunnel",
    "sidewalk",
)
_BUILDING_TAGS = ("building:levels", "roof:shape")

_NEIGHBOURHOOD_RADIUS_M = 50.0
_SCORE_DECIMALS = 6


def _word(name: str, value_expr: str) -> str:
    return f"concat({text(name + '=')}, coalesce(CAST({value_expr} AS string), ''))"


def _log_bucket_expr(name: str, value_expr: str, per_doubling: int = 1) -> str:
    """Encode a numeric value as a log-scale bucket token, so that a linear model can fit non-linear effects."""
    return _word(name, f"floor(log2({value_expr} + 1) * {per_doubling})")


def _select_model_features(
    df: DataFrame, label_expr: str, token_exprs: Sequence[str], *extra_exprs: str
) -> DataFrame:
    return df.selectExpr(
        *FEATURE_KEY,
        f"{label_expr} AS label",
        *extra_exprs,
        f"array({', '.join(token_exprs)}) AS evidence",
    )


def build_road_examples(layers: Layers, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one example per road in the configured classes. ``label`` is true if low-speed, null if the speed is unknown."""
    roads, triggers = materialize_all(
        to_metric(select_road_class_lines(layers.lines, rules)),
        build_triggers(layers, rules),
    )
    pair_key = [*FEATURE_KEY, *TRIGGER_KEY]
    nearby_triggers = distance_join(
        to_pieces(roads, FEATURE_KEY),
        triggers,
        _NEIGHBOURHOOD_RADIUS_M,
        pair_key,
        salted=True,
    )
    trigger_counts = aggregate_by(nearby_triggers, FEATURE_KEY, **KIND_COUNT_AGGREGATES)
    token_exprs = [
        _word("highway", "highway"),
        _word("named", "name IS NOT NULL"),
        *(_word(key, tag(key)) for key in _ROAD_TAGS),
        _log_bucket_expr("length", length()),
        *(
            _log_bucket_expr(name, f"coalesce({name}, 0)")
            for name in KIND_COUNT_AGGREGATES
        ),
    ]
    label_expr = f"CASE WHEN is_slow THEN true WHEN {classify_maxspeed(tag('maxspeed'), rules)} = 'fast_number' THEN false END"
    return _select_model_features(
        roads.join(trigger_counts, list(FEATURE_KEY), "left"), label_expr, token_exprs
    )


def build_building_examples(
    lines: DataFrame, polygons: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one example per building, with ``near_primary``. ``label`` is true for homes, null for ``building=yes``."""
    buildings, road_pieces = materialize_all(
        to_metric(deduplicate_features(polygons.filter("building IS NOT NULL"))),
        to_pieces(relevant_roads(lines, rules), ["highway"]),
    )
    radius_m = max(_NEIGHBOURHOOD_RADIUS_M, rules.noise_m)
    road_proximity = aggregate_by(
        distance_join(
            road_pieces,
            buildings.select(*FEATURE_KEY, "geom"),
            radius_m,
            [*FEATURE_KEY, "highway"],
            salted=True,
        ),
        FEATURE_KEY,
        nearest="min(struct(distance_m, highway))",
        exposed=f"max({is_in('highway', rules.noisy_classes)} AND distance_m <= {double(rules.noise_m)})",
    )
    with_shape_metrics = with_derived_columns(
        buildings, area=f"abs({ring_area('get(geom.parts, 0)')})", outline=length()
    )
    token_exprs = [
        _log_bucket_expr("area", "area", per_doubling=3),
        _log_bucket_expr(
            "slenderness", "try_divide(outline * outline, area)", per_doubling=8
        ),
        _log_bucket_expr("corners", vertex_count(), per_doubling=3),
        _log_bucket_expr("setback", "nearest.distance_m"),
        _word("road", "nearest.highway"),
        _word("use", "coalesce(amenity, leisure)"),
        *(_word(key, tag(key)) for key in _BUILDING_TAGS),
        *(
            _word(key, f"{tag(key)} IS NOT NULL")
            for key in ("addr:housenumber", "name")
        ),
    ]
    label_expr = f"IF(building = 'yes', NULL, {is_home(rules)})"
    enriched_buildings = with_shape_metrics.join(
        road_proximity, list(FEATURE_KEY), "left"
    )
    return _select_model_features(
        enriched_buildings, label_expr, token_exprs, "exposed IS TRUE AS near_primary"
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a model to labelled examples. One empty example per class keeps the model defined if a class is missing."""
    placeholders = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "CAST(id AS double)"
    )
    training_data = examples.selectExpr(
        "evidence", "CAST(label AS double) AS target"
    ).union(placeholders)
    hashing_tf = HashingTF(
        inputCol="evidence", outputCol="features", numFeatures=1 << 14, binary=True
    )
    regression = LogisticRegression(
        labelCol="target", regParam=0.005, maxIter=30, tol=1e-4, family="binomial"
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(training_data)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace ``evidence`` with the predicted ``score``, rounded to mask summation-order noise from training."""
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return (
        model.transform(examples)
        .select(*examples.columns, probability.alias("score"))
        .drop("evidence")
    )


def quality(predictions: DataFrame) -> dict[str, float]:
    """Return the class counts and the ROC AUC, which is NaN unless both classes are present."""
    counts = (
        predictions.selectExpr(
            "count_if(label) AS n_true", "count_if(NOT label) AS n_false"
        )
        .first()
        .asDict()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    scores_and_labels = predictions.selectExpr(
        "score", "CAST(label AS double) AS label"
    )
    return counts | {
        "roc_auc": (
            evaluator.evaluate(scores_and_labels) if all(counts.values()) else math.nan
        )
    }


def fit_and_score(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit on the train split and score all examples. Save the ``model`` and its ``quality`` metrics to the workspace."""
    examples = materialize(with_derived_columns(examples, subset=DATASET_SPLIT_EXPR))
    model = fit(examples.filter("subset = 'train'"))
    with VersionedFolder(workspace.spark, workspace.path("model")).adding() as path:
        model.save(path)
    predictions = score(model, examples)
    metrics = quality(predictions.filter("subset = 'test'"))
    workspace.table("quality").replace(
        workspace.spark.createDataFrame(pa.Table.from_pylist([metrics]))
    )
    log.info("model in %s, on test rows: %s", path, metrics)
    return predictions
