"""Tests for nearest-line search: exact results at any distance, edge-case rows and shuffle volume."""

import re

import numpy as np
import pytest

from calmroads.functions.projection import LONLAT_SRID
from calmroads.operators.nearest import find_k_nearest_lines, find_nearest_line
from calmroads.operators.pieces import to_pieces
from calmroads.plans.roads import ROAD_COLUMNS, relevant_roads
from calmroads.plans.viewer import deduplicate_clicks, identify_clicked_lines
from calmroads.sources.schemas import GEOM_DDL
from tests.maps import (
    MapBuilder,
    make_dataframe,
    geom,
    project_points,
    rectangle,
    shapes,
)
from tests.measuring import checkpoints, metrics, max_metric

LINE_KEY = ["osm_id", "sub"]


def _make_pieces(spark, *lines):
    """Split lines given as ``(osm_id, vertices)`` into pieces. IDs may be null or duplicated."""
    rows = [
        {"osm_id": osm_id, "sub": 0, "geom": geom("line", [vertices])}
        for osm_id, vertices in lines
    ]
    return to_pieces(
        make_dataframe(spark, rows, f"osm_id long, sub int, {GEOM_DDL}"), LINE_KEY
    )


def _distances_to_lines(point, starts, ends):
    """Return the distance from a point to each line segment. Coordinates are complex numbers."""
    fraction = np.clip(((point - starts) / (ends - starts)).real, 0, 1)
    return abs(starts + fraction * (ends - starts) - point)


def _random_positions(rng, count, min_distance_m, max_distance_m):
    """Generate positions at random angles and log-spaced distances from the origin."""
    return np.geomspace(min_distance_m, max_distance_m, count) * np.exp(
        2j * np.pi * rng.random(count)
    )


def _make_straight_pieces(spark, starts, ends):
    return _make_pieces(
        spark,
        *enumerate([(a.real, a.imag), (b.real, b.imag)] for a, b in zip(starts, ends)),
    )


@pytest.mark.parametrize("k", [1, 3])
def test_nearest_lines_match_brute_force_across_distance_scales(spark, k):
    rng = np.random.default_rng(k)
    starts = _random_positions(rng, 150, 100, 300_000)
    points = _random_positions(rng, 400, 10, 3_000_000)
    ends = starts + rng.permutation(_random_positions(rng, 150, 5, 4000))
    features_df = shapes(
        spark,
        "point",
        {i: [[(point.real, point.imag)]] for i, point in enumerate(points)},
        "spot",
    )
    actual = (
        find_k_nearest_lines(
            features_df, ["spot"], _make_straight_pieces(spark, starts, ends), k
        )
        .sort("spot", "rank")
        .collect()
    )
    distances = np.array([_distances_to_lines(point, starts, ends) for point in points])
    expected_ids = np.argsort(np.floor(distances * 1000 + 0.5), kind="stable")[:, :k]
    assert [row.osm_id for row in actual] == expected_ids.ravel().tolist()
    assert [row.distance_m for row in actual] == pytest.approx(
        np.take_along_axis(distances, expected_ids, 1).ravel()
    )


def test_nearest_lines_handle_null_and_duplicate_keys_ties_and_enclosed_lines(spark):
    lines = [(None, 100), (5, 1000), (5, 1000), (9, 3000), (7, -3000.0003), (8, 50_000)]
    pieces_df = _make_pieces(
        spark, *((osm_id, [(0, y), (50, y)]) for osm_id, y in lines), (3, [])
    )
    origin = geom("point", [[(0, 0)]])
    north = geom("point", [[(0, 49_500)]])
    enclosing_polygon = geom("polygon", [rectangle(-500, 49_500, 500, 50_500)])
    features = [
        (None, origin),
        (1, origin),
        (2, origin),
        (2, north),
        (3, enclosing_polygon),
        (4, geom("point", [])),
        (5, None),
    ]
    features_df = make_dataframe(
        spark,
        [{"spot": feature_id, "geom": geometry} for feature_id, geometry in features],
        f"spot long, {GEOM_DDL}",
    )
    actual = (
        find_k_nearest_lines(features_df, ["spot"], pieces_df, 3)
        .sort("spot", "rank")
        .collect()
    )
    assert [(row.spot, row.osm_id, round(row.distance_m)) for row in actual] == [
        (None, None, 100),
        (1, None, 100),
        (1, 5, 1000),
        (1, 7, 3000),
        (2, None, 100),
        (2, 8, 500),
        (2, 5, 1000),
        (3, 8, 0),
        (3, 9, 46_500),
        (3, 5, 48_500),
    ]
    assert find_k_nearest_lines(features_df, ["spot"], pieces_df.limit(0), 3).isEmpty()


def test_remote_feature_search_shuffles_only_nearby_cells(spark):
    n = 30
    grid_points = [(column * 600, row * 600) for column in range(n) for row in range(n)]
    pieces_df = _make_pieces(
        spark, *enumerate([(x, y), (x + 50, y)] for x, y in grid_points)
    )
    points_df = shapes(
        spark,
        "point",
        {i: [[(x + 300, y + 300)]] for i, (x, y) in enumerate(grid_points)},
        "spot",
    )
    with checkpoints(spark) as checkpointed_dfs:
        assert (
            find_k_nearest_lines(points_df, ["spot"], pieces_df, 3).count() == 3 * n * n
        )
    assert (
        max_metric(checkpointed_dfs, "Exchange", "shuffleRecordsWritten") < 20 * n * n
    )


def test_snapping_shuffles_most_pieces_once_without_bbox_columns(spark):
    rng = np.random.default_rng(0)
    starts, points = (
        rng.uniform(-2000, 2000, (count, 2)) @ (1, 1j) for count in (1000, 500)
    )
    ends = starts + _random_positions(rng, 1000, 10, 99)
    points_df = spark.createDataFrame(
        [(i, point.real, point.imag) for i, point in enumerate(points.tolist())],
        ["spot", "x", "y"],
    )
    nearest_df = find_nearest_line(
        points_df, ["spot"], _make_straight_pieces(spark, starts, ends), 20
    )
    distances_by_point = [_distances_to_lines(point, starts, ends) for point in points]
    expected = {
        i: (distances.argmin(), sum(distances <= 20))
        for i, distances in enumerate(distances_by_point)
        if distances.min() <= 20
    }
    assert {
        row.spot: (row.osm_id, row.n_within) for row in nearest_df.collect()
    } == expected
    assert max(metrics(nearest_df, "Exchange", "shuffleRecordsWritten")) < 1.5 * len(
        starts
    )
    joins = re.findall(
        r"SortMergeJoin.*", nearest_df._jdf.queryExecution().executedPlan().toString()
    )
    assert joins and not any("near_" in join for join in joins)


def test_returns_one_row_per_click_despite_null_duplicate_and_invalid_inputs(spark):
    builder = MapBuilder()
    for osm_id, y, name in [(4, 5, None), (4, 5, None), (6, -5, "B"), (None, 100, "C")]:
        builder.road(osm_id, (-150, y), (0, y), (0, y), (150, y), name=name)
    builder.add("line", 8, None, highway="primary")
    probe_offsets = [(1, 0), (1, 0), (2, -24), (3, -26), (4, 101), (None, 0)]
    probes = [
        dict(
            zip(
                ("probe_id", "lon", "lat"),
                (probe_id, *project_points([(0, y)], LONLAT_SRID)[0]),
            )
        )
        for probe_id, y in probe_offsets
    ]
    probes += [{"probe_id": 5}, {"probe_id": 6, "lon": float("nan"), "lat": 53.0}]
    clicks_df = deduplicate_clicks(make_dataframe(spark, probes, "map_probes"))
    pieces_df = to_pieces(relevant_roads(builder.layers(spark).lines), ROAD_COLUMNS)
    result_df = (
        identify_clicked_lines(clicks_df, pieces_df)
        .select("probe_id", "usable", "osm_id", "name", "n_within")
        .sort("probe_id")
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, True, None, None, 0),
        (1, True, 4, None, 2),
        (2, True, 6, "B", 1),
        (3, True, None, None, 0),
        (4, True, None, "C", 1),
        (5, False, None, None, 0),
        (6, False, None, None, 0),
    ]
    assert [
        row.n_within
        for row in identify_clicked_lines(clicks_df, pieces_df.limit(0)).collect()
    ] == 7 * [0]
    assert identify_clicked_lines(clicks_df.limit(0), pieces_df).isEmpty()
