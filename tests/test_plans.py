"""Check that the physical plans of the main analysis scale to large datasets."""

import re

import pytest

from calmroads import runtime
from calmroads.functions.planar import filter_within_distance
from calmroads.operators.pieces import points_to_pieces
from calmroads.operators.proximity import join_nearby_pieces
from calmroads.plans.zones import Analysis


@pytest.fixture(scope="module")
def stage_plans(layers):
    """Return the physical plans of all checkpointed analysis stages as one string."""
    plans, dataframe_cls = [], type(layers.lines)
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
        assert not Analysis.of(layers).zones.isEmpty()
    return "\n".join(plans)


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "Broadcast", "SinglePartition", "BatchEvalPython"]
)
def test_analysis_avoids_unscalable_operators(stage_plans, operator):
    assert operator not in stage_plans


def test_road_class_filter_is_pushed_down(stage_plans):
    assert re.search(r"PushedFilters: \[[^\]]*In\(highway", stage_plans)


def test_layers_are_scanned_once_for_triggers_and_lines_again_for_roads(stage_plans):
    scanned_layers = re.findall(r"FileScan.*?layer_(\w+)\.parquet", stage_plans)
    assert sorted(scanned_layers) == ["lines", "lines", "points", "polygons"]


def test_skewed_cell_is_split_across_tasks(spark):
    session = spark.newSession()
    # Scale Spark's AQE skew thresholds down to the size of this input.
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    points = session.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, id / 90000, id * 100) AS x", "5D AS y"
    )
    roads = session.range(3).selectExpr(
        "id * 1000D AS x1", "0D AS y1", "x1 + 50 AS x2", "0D AS y2"
    )
    pairs = join_nearby_pieces(
        points_to_pieces(points, ["id"]), roads, 20, longest_m=0
    ).select("id")
    assert len(pairs.collect()) == 30_000 + 2
    assert (
        "SortMergeJoin(skew=true)"
        in pairs._jdf.queryExecution().executedPlan().toString()
    )


def test_cell_skewed_on_both_sides_is_salted_without_losing_pairs(spark):
    def make_points(count, id_col):
        df = spark.range(count).selectExpr(
            f"id AS {id_col}", "IF(id % 3 = 0, 100D, 1000D * id) AS x", "100D AS y"
        )
        return points_to_pieces(df, [id_col])

    pairs = join_nearby_pieces(
        make_points(12_000, "a"), make_points(90, "b"), 1, longest_m=0, salted=True
    ).select("a", "b")
    assert pairs.count() == pairs.distinct().count() == 4000 * 30 + 60
    assert re.search(
        r"SortMergeJoin \[[^\]]*salt",
        pairs._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(10, True), (9, False)])
def test_key_sets_are_broadcast_only_within_row_limit(
    spark, monkeypatch, most_rows, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "MOST_BROADCAST_ROWS", most_rows)
    matched_df = session.range(1000).join(
        runtime.materialize_distinct_keys(
            session.range(50).selectExpr("id % 10 AS id")
        ),
        "id",
        "left_semi",
    )
    assert len(matched_df.collect()) == 10
    assert (
        "Broadcast" in matched_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_distance_filters_do_not_duplicate_distance_expression(spark):
    def count_sqrt_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("SQRT")

    points = points_to_pieces(
        spark.range(3).selectExpr("id * 1D AS x", "id * 2D AS y"), []
    )
    pairs = filter_within_distance(join_nearby_pieces(points, points, 5), 5)
    assert (
        count_sqrt_calls(pairs.filter("distance_m < 1 OR distance_m > 4"))
        == count_sqrt_calls(pairs)
        > 0
    )
