"""Tests comparing the generic operators with brute-force results on random and degenerate geometries."""

import numpy as np
import pytest

from calmroads.functions.shapes import BBOX_COLUMNS
from calmroads.operators.boxes import OTHER_PREFIX, box_join, even_box_join
from calmroads.operators.components import label_components
from calmroads.operators.contours import polygonize_region
from calmroads.operators.keys import (
    KeyViolationError,
    assign_ids,
    diff_by_key,
    validate_primary_key,
)
from calmroads.operators.nearest import find_k_nearest_lines
from calmroads.operators.pieces import to_measured_pieces, to_pieces
from calmroads.operators.polygons import (
    compute_even_odd_area,
    measure_lengths_in_polygons,
    join_points_to_polygons,
)
from calmroads.operators.proximity import clip_to_buffers, distance_join
from calmroads.operators.region import compute_area_by_square_km, close_gaps, dissolve
from calmroads.operators.rings import order_rings
from calmroads.operators.routes import find_nearest_sources
from calmroads.operators.spans import (
    preaggregate_spans,
    compute_covered_length,
    merge_spans,
)
from tests import brute_force as brute
from tests.maps import make_dataframe, rectangle, shapes


def as_pairs(line):
    return list(zip(line.real, line.imag))


def make_star_polygon(rng, centre, radius, n_vertices):
    ring = centre + radius * rng.uniform(0.5, 1, n_vertices) * np.exp(
        2j * np.pi * np.arange(n_vertices) / n_vertices
    )
    return np.append(ring, ring[0])


@pytest.fixture(scope="module")
def scatter():
    """Generate random lines with edges of up to 2 km, and polygons ranging from a few metres to a large one with a hole."""
    rng = np.random.default_rng(7)
    positions = rng.uniform(-2000, 2000, (80, 2)) @ [1, 1j]
    steps = (
        rng.normal(size=(60, 4, 2)) @ [1, 1j] * rng.choice([0, 20, 200, 800], (60, 1))
    )
    polygons = [
        [make_star_polygon(rng, centre, radius, 6)]
        for centre, radius in zip(positions[60:], rng.uniform(5, 400, 20))
    ]
    polygons.append(
        [make_star_polygon(rng, 0, 2500, 200), make_star_polygon(rng, 0, 900, 40)]
    )
    return list(positions[:60, None] + steps.cumsum(axis=1)), polygons


@pytest.fixture(scope="module")
def scatter_layers(spark, scatter):
    lines, polygons = scatter
    return (
        shapes(
            spark,
            "line",
            {line_id: [as_pairs(line)] for line_id, line in enumerate(lines)},
        ),
        shapes(
            spark,
            "polygon",
            {
                polygon_id: list(map(as_pairs, rings))
                for polygon_id, rings in enumerate(polygons)
            },
            key="area",
        ),
    )


@pytest.mark.parametrize("cell_m", [90, 1500])
def test_distance_join_matches_brute_force(scatter, scatter_layers, cell_m):
    lines_df, polygons_df = scatter_layers
    actual = distance_join(
        to_pieces(lines_df, ["osm_id"]),
        polygons_df,
        60,
        ["osm_id", "area"],
        cell_m=cell_m,
    ).collect()
    distances = {
        (line_id, polygon_id): (
            0
            if brute.inside(line[:1], rings)[0]
            else min(brute.between(line, ring) for ring in rings)
        )
        for line_id, line in enumerate(scatter[0])
        for polygon_id, rings in enumerate(scatter[1])
    }
    expected = {
        pair: distance for pair, distance in distances.items() if distance <= 60
    }
    assert {tuple(row[:2]): row.distance_m for row in actual} == pytest.approx(
        expected, abs=1e-6
    )


def test_clip_to_buffers_matches_brute_force(scatter, scatter_layers):
    lines_df, polygons_df = scatter_layers
    spans_df = clip_to_buffers(
        to_measured_pieces(lines_df, ["osm_id"]), polygons_df, 15
    )
    actual = {
        tuple(row[:2]): row.metres
        for row in compute_covered_length(
            spans_df, ["osm_id", "area"], "metres"
        ).collect()
    }
    for line_id, line in enumerate(scatter[0]):
        points, _ = brute.sample_line(line, 1)
        for polygon_id, rings in enumerate(scatter[1]):
            in_buffer = brute.inside(points, rings) | (
                np.min(
                    [brute.distances_to_line(points, ring) for ring in rings], axis=0
                )
                <= 15
            )
            assert actual.get((line_id, polygon_id), 0) == pytest.approx(
                in_buffer.sum(), abs=1 + np.count_nonzero(np.diff(in_buffer)) / 2
            )


def test_point_in_polygon_join_includes_points_on_grid_lines_and_boundaries(
    spark, scatter
):
    grid_aligned_rings = [
        np.array(ring) @ [1, 1j]
        for ring in (rectangle(-1000, -500, 1500, 1000), rectangle(0, 0, 500, 500))
    ]
    polygons = [*scatter[1], grid_aligned_rings]
    x, y = np.meshgrid(*[np.arange(-2500, 2501, 125.0)] * 2)
    points = (x + 1j * y).ravel()
    joined_df = join_points_to_polygons(
        make_dataframe(
            spark,
            [
                {"n": point_id, "x": p.real, "y": p.imag}
                for point_id, p in enumerate(points)
            ],
            "n int, x double, y double",
        ),
        ["n"],
        shapes(
            spark,
            "polygon",
            {
                polygon_id: list(map(as_pairs, rings))
                for polygon_id, rings in enumerate(polygons)
            },
        ),
        ["osm_id"],
    )
    expected = [
        (point_id, polygon_id)
        for polygon_id, rings in enumerate(polygons)
        for point_id in np.flatnonzero(brute.inside_or_on(points, rings))
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)


def test_line_on_shared_boundary_counts_in_both_polygons(spark):
    polygons_df = shapes(
        spark,
        "polygon",
        {1: [rectangle(0, 0, 700, 900)], 2: [rectangle(700, 0, 1500, 900)]},
        key="area",
    )
    lines_df = shapes(spark, "line", {1: [[(700, -100), (700, 450), (1000, 450)]]})
    lengths_df = (
        measure_lengths_in_polygons(lines_df, ["osm_id"], polygons_df, ["area"])
        .groupBy("area")
        .sum("length_m")
    )
    assert dict(lengths_df.collect()) == pytest.approx({1: 450, 2: 750})


def test_even_odd_area(spark):
    cases = [
        (
            10000 - 3600 + 400,
            [
                rectangle(20, 20, 80, 80),
                rectangle(0, 0, 100, 100),
                rectangle(40, 40, 60, 60)[::-1],
            ],
        ),
        (5000, [[(0, 0), (100, 100), (100, 0), (0, 100), (0, 0)]]),
        (
            2 * 1e6 - 2 * 25e4,
            [rectangle(0, 0, 1000, 1000), rectangle(500, 500, 1500, 1500)],
        ),
        (
            10000 - 800,
            [
                rectangle(0, 0, 100, 100),
                rectangle(20, 20, 40, 40),
                rectangle(20, 40, 40, 60),
            ],
        ),
    ]
    areas_df = compute_even_odd_area(
        shapes(
            spark, "polygon", {osm_id: rings for osm_id, (_, rings) in enumerate(cases)}
        ),
        ["osm_id"],
    )
    assert [area for _, area in sorted(areas_df.collect())] == pytest.approx(
        [area for area, _ in cases]
    )


@pytest.mark.parametrize(
    ("join", "cell"), [(box_join, 1), (box_join, 300), (even_box_join, 700)]
)
def test_box_join_finds_each_pair_once(spark, join, cell):
    rng = np.random.default_rng(3)
    min_corners = rng.integers(-40, 40, (2, 150, 2)) * 25.0
    left, right = np.concatenate(
        [min_corners, min_corners + rng.choice([0, 25, 100, 5000], (2, 150, 2))], axis=2
    )

    def make_boxes_df(boxes, prefix):
        columns = [prefix + name for name in ("n", *BBOX_COLUMNS)]
        rows = [
            dict(zip(columns, (box_id, *box))) for box_id, box in enumerate(boxes)
        ] + [{columns[0]: -1}]
        return make_dataframe(
            spark, rows, ", ".join(f"{name} double" for name in columns)
        )

    actual = (
        join(make_boxes_df(left, ""), make_boxes_df(right, OTHER_PREFIX), cell)
        .select("n", "other_n")
        .collect()
    )
    expected = [
        (left_id, right_id)
        for left_id, box in enumerate(left)
        for right_id in np.flatnonzero(brute.boxes_intersect(box, right, 0))
    ]
    assert sorted(map(tuple, actual)) == expected


def test_merge_spans(spark):
    spans = [(0, 10), (2, 3), (2, 3), (10, 12), (12.0005, 13), (20, 20)]
    spans_df = make_dataframe(
        spark,
        [{"n": 1, "from_m": start, "to_m": end} for start, end in spans],
        "n int, from_m double, to_m double",
    )
    assert sorted(row[1:] for row in merge_spans(spans_df, ["n"]).collect()) == [
        (0, 12),
        (12.0005, 13),
        (20, 20),
    ]
    assert sorted(row[1:] for row in merge_spans(spans_df, ["n"], 0.001).collect()) == [
        (0, 13),
        (20, 20),
    ]


def test_preaggregation_preserves_union_of_many_spans(spark):
    start_expr = "id % 2 * 500 + pmod(xxhash64(id), 200000) / 1000"
    spans_df = spark.range(100_000).selectExpr(
        "1 AS n", f"{start_expr} AS from_m", "from_m + 1 + id % 80 AS to_m"
    )
    preaggregated_df = preaggregate_spans(spans_df, ["n"])
    assert preaggregated_df.count() <= 780
    assert sorted(merge_spans(preaggregated_df, ["n"]).collect()) == sorted(
        merge_spans(spans_df, ["n"]).collect()
    )


def test_dissolving_dense_buffers_keeps_at_most_one_boundary_per_square_and_degree(
    spark,
):
    endpoint_exprs = (
        "id / 50 AS x1",
        "0D AS y1",
        "least(x1 + 5, 1000D) AS x2",
        "0D AS y2",
    )
    region = dissolve(
        spark.range(50_000).selectExpr(*endpoint_exprs, "250D AS radius_m"), 250
    )
    [(area,)] = compute_area_by_square_km(region).selectExpr("sum(area_m2)").collect()
    assert area == pytest.approx(500 * 1000 + np.pi * 250**2, rel=1e-3)
    for cell in region.cells.collect():
        boundaries = [boundary for boundary in cell.rims if boundary.nx or boundary.ny]
        buckets = {
            (
                boundary.squares,
                round(np.degrees(np.arctan2(boundary.ny, boundary.nx))) % 360,
            )
            for boundary in boundaries
        }
        assert len(buckets) == len(boundaries) >= len(cell.rims) - 1


def test_polygonizes_region_with_island_inside_hole(spark):
    outlines_df = shapes(
        spark,
        "line",
        {1: [rectangle(0, 0, 5000, 5000)], 2: [rectangle(1500, 1500, 3500, 3500)]},
    )
    region = close_gaps(
        to_pieces(outlines_df, []).selectExpr("*", "100D AS radius_m"), 250
    )
    polygons = brute.assemble_polygons(
        polygonize_region(region).chains.collect()
    ).values()
    signed_areas = sorted(
        [brute.cross(ring[:-1], ring[1:]).sum() / 2 for ring in rings]
        for rings in polygons
    )
    # Outer corners are rounded by the buffer radius, inner corners by the morphological closing.
    corner_area_factor = 4 - np.pi
    expected = [
        [
            (side + 200) ** 2 - corner_area_factor * 100**2,
            corner_area_factor * 250**2 - (side - 200) ** 2,
        ]
        for side in (2000, 5000)
    ]
    assert np.array(signed_areas) == pytest.approx(np.array(expected), rel=1e-3)


def test_orders_rings_across_multiple_levels(spark):
    rings = np.split(np.random.default_rng(6).permutation(130), [1, 4, 30])
    links = [
        (int(a), int(b), 1, int(a) % 7)
        for ring in rings
        for a, b in zip(ring, np.roll(ring, -1))
    ]
    ordered_df = order_rings(
        spark.createDataFrame(links, "node long, next long, length long, place long"),
        60,
    )
    rows_by_node = {row.node: row for row in ordered_df.collect()}
    for ring in rings:
        [ring_id] = {rows_by_node[node].ring for node in ring}
        assert [
            rows_by_node[node].seq for node in np.roll(ring, -list(ring).index(ring_id))
        ] == list(range(len(ring)))


def test_labels_connected_components_across_multiple_levels(spark):
    rng = np.random.default_rng(5)
    path = rng.permutation(300).tolist()
    links = [
        *zip(path, path[1:]),
        *((300, node) for node in range(300, 500)),
        *rng.integers(500, 700, (80, 2)).tolist(),
    ]
    rows = [{"a": a, "b": b, "x": 100.0 * i, "y": 0} for i, (a, b) in enumerate(links)]
    links_df = make_dataframe(spark, rows, "a long, b long, x double, y double")
    labelled_df = label_components(
        spark.range(720).toDF("node"), links_df, links_per_task=20
    )
    components = dict(labelled_df.collect())
    assert brute.groups(components, components.items()) == brute.groups(
        range(720), links
    )
    assert len(set(components.values())) == len(
        set(brute.groups(range(720), links).values())
    )


def test_finds_two_nearest_sources_per_node(spark):
    links = [(1, 2, 10), (2, 3, 10), (3, 4, 10), (1, 4, 100), (4, 5, 500), (2, 2, 0)]
    starts = [(1, "a", 0), (1, "a", 7), (4, "b", 5), (4, "c", 28)]
    nearest_df = find_nearest_sources(
        spark.createDataFrame(links, "a int, b int, length_m int"),
        spark.createDataFrame(starts, "node int, source string, distance_m int"),
        limit_m=100,
        keep=2,
    )
    assert sorted(map(tuple, nearest_df.collect())) == [
        (1, "a", 0),
        (1, "b", 35),
        (2, "a", 10),
        (2, "b", 25),
        (3, "a", 20),
        (3, "b", 15),
        (4, "b", 5),
        (4, "c", 28),
    ]


def test_nearest_lines_have_no_distance_limit_and_may_return_fewer_than_k(spark):
    lines_df = shapes(
        spark, "line", {8: [[(0, 10), (50, 10)]], 4: [[(0, -10), (50, -10)]]}
    ).selectExpr("*", "0 AS sub")
    points_df = shapes(
        spark, "point", {1: [[(5, 0)]], 2: [[(0, 9000)]], 3: []}, key="spot"
    )
    nearest_df = find_k_nearest_lines(
        points_df, ["spot"], to_pieces(lines_df, ["osm_id", "sub"]), 3
    )
    assert sorted(
        map(tuple, nearest_df.select("spot", "rank", "osm_id", "distance_m").collect())
    ) == [
        (1, 1, 4, 10),
        (1, 2, 8, 10),
        (2, 1, 8, 8990),
        (2, 2, 4, 9010),
    ]


def test_ids_are_consecutive_and_independent_of_partitioning(spark):
    keys_df = spark.range(-500, 9500).toDF("n")
    ids = dict(assign_ids(keys_df, ["n"], after=10).collect())
    assert sorted(ids) == list(range(11, 10011))
    assert ids == dict(assign_ids(keys_df.repartition(3), ["n"], after=10).collect())


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_rejects_duplicate_or_null_primary_key(spark, ids):
    with pytest.raises(KeyViolationError):
        validate_primary_key(
            make_dataframe(spark, [{"id": row_id} for row_id in ids], "id int"), ["id"]
        )


def test_diff_ignores_tag_order_and_treats_nulls_as_equal(spark):
    def make_df(*rows):
        records = [dict(zip(("n", "name", "tags"), row)) for row in rows]
        return make_dataframe(
            spark, records, "n int, name string, tags map<string,string>"
        )

    before_df = make_df((1, None, {"a": "1", "b": "2"}), (2, "x", {}), (3, None, None))
    after_df = make_df((1, None, {"b": "2", "a": "1"}), (2, None, {}), (4, None, None))
    changed_rows = diff_by_key(before_df, after_df, ["n"]).collect()
    actual = {
        row.n: (row.before is not None, row.after is not None) for row in changed_rows
    }
    assert actual == {2: (True, True), 3: (True, False), 4: (False, True)}
