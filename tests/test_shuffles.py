"""Check that spatial joins shuffle few rows other than those with a join match."""

import pytest

from calmroads.operators.grid import join_salted_cells, semi_join_cells
from calmroads.operators.pieces import to_measured_pieces
from calmroads.operators.region import clip_to_region, close_gaps, outline
from tests.maps import shapes
from tests.measuring import metrics


def _make_grid_rows(spark, start, end, id_col):
    return spark.range(start, end).selectExpr(
        "id % 200 AS cell_x", "id DIV 200 AS cell_y", f"id AS {id_col}"
    )


def test_unmatched_rows_are_not_shuffled(spark):
    joined_df = join_salted_cells(
        _make_grid_rows(spark, 0, 20_000, "road"),
        _make_grid_rows(spark, 19_990, 40_000, "home"),
    )
    assert sorted((row.road, row.home) for row in joined_df.collect()) == [
        (n, n) for n in range(19_990, 20_000)
    ]
    assert max(metrics(joined_df, "Exchange", "shuffleRecordsWritten")) < 100


def test_saturated_key_filter_and_mismatched_key_types_lose_no_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr("calmroads.operators.keys._FILTER_WORDS", 16)
    homes = _make_grid_rows(spark, 500, 2000, "home").selectExpr(
        "int(cell_x) AS cell_x", "cell_y", "home"
    )
    joined_df = join_salted_cells(_make_grid_rows(spark, 0, 1000, "road"), homes)
    assert sorted((row.road, row.home) for row in joined_df.collect()) == [
        (n, n) for n in range(500, 1000)
    ]


def test_semi_join_deduplicates_rows_in_skewed_cell(spark):
    roads = spark.range(3000).selectExpr(
        "id DIV 2990 AS cell_x", "0L AS cell_y", "id AS road"
    )
    homes = spark.range(50_001).selectExpr(
        "id DIV 50000 AS cell_x", "0L AS cell_y", "id % 2 + 2995 * cell_x AS home"
    )
    matched_df = semi_join_cells(roads, homes, [], "road = home")
    assert sorted(row.road for row in matched_df.collect()) == [0, 1, 2995]
    assert max(metrics(matched_df, "Exchange", "shuffleRecordsWritten")) <= 3000


def test_clipping_short_line_does_not_shuffle_entire_outline(spark):
    lines = shapes(
        spark, "line", {1: [[(0, 10), (20_000, 10)]], 2: [[(5000, -990), (5000, 1010)]]}
    )
    pieces = to_measured_pieces(lines, ["osm_id"])
    region = close_gaps(
        pieces.filter("osm_id = 1").selectExpr("*", "150D AS radius_m"), 250
    )
    clipped_df = clip_to_region(pieces.filter("osm_id = 2"), ["osm_id"], region)
    assert sum(row.m2 - row.m1 for row in clipped_df.collect()) == pytest.approx(
        300, abs=3
    )
    assert (
        max(metrics(clipped_df, "Exchange", "shuffleRecordsWritten"))
        < outline(region).count() / 2
    )
