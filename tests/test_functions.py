"""Tests for projections, tag rules, styles, line chaining and WKB encoding."""

import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calmroads.functions.chains import chain_groups
from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    WEB_MERCATOR_SRID,
    transform_coordinates,
    to_web_mercator,
)
from calmroads.functions.wkb import to_wkb
from calmroads.plans.roads import select_eligible_lines
from calmroads.plans.triggers import build_triggers
from calmroads.plans.viewer import add_style_columns
from calmroads.runtime import materialize
from tests.maps import MapBuilder, make_dataframe, rectangle, shapes

REFERENCE_POINTS = [
    {
        LONLAT_SRID: (9, 0),
        METRIC_SRID: (500000, 0),
        WEB_MERCATOR_SRID: (1001875.417, 0),
    },
    {
        LONLAT_SRID: (9, 50),
        METRIC_SRID: (500000, 5538630.703),
        WEB_MERCATOR_SRID: (1001875.417, 6446275.841),
    },
]


@pytest.mark.parametrize("anchor", REFERENCE_POINTS)
@pytest.mark.parametrize("target", [METRIC_SRID, WEB_MERCATOR_SRID])
def test_projection_matches_reference_points(anchor, target):
    assert transform_coordinates(
        *np.array(anchor[LONLAT_SRID], float), LONLAT_SRID, target
    ) == pytest.approx(anchor[target], abs=1e-3)


@given(st.floats(0, 18), st.floats(40, 70))
def test_projection_round_trip(lon, lat):
    mercator = transform_coordinates(
        *transform_coordinates(
            np.array([lon]), np.array([lat]), LONLAT_SRID, METRIC_SRID
        ),
        METRIC_SRID,
        WEB_MERCATOR_SRID
    )
    assert np.ravel(
        transform_coordinates(*mercator, WEB_MERCATOR_SRID, LONLAT_SRID)
    ) == pytest.approx([lon, lat], abs=1e-10)


def test_projection_is_independent_of_position_in_batch():
    lon, lat = np.random.default_rng(1).uniform((0, 40), (18, 70), (101, 2)).T
    batched = np.array(transform_coordinates(lon, lat, LONLAT_SRID, METRIC_SRID))
    unbatched = np.hstack(
        [
            transform_coordinates(
                lon[i : i + 1], lat[i : i + 1], LONLAT_SRID, METRIC_SRID
            )
            for i in range(101)
        ]
    )
    assert (batched == unbatched).all()


def test_projection_rejects_nan_coordinates():
    with pytest.raises(ValueError, match="finite"):
        transform_coordinates(
            np.array([np.nan]), np.array([50.0]), LONLAT_SRID, METRIC_SRID
        )


def test_reprojects_non_nullable_geometry(spark):
    geom_expr = "struct('point' AS kind, 25832 AS srid, array(array(struct(5e5 AS x, 0D AS y))) AS parts) AS geom"
    row = materialize(
        to_web_mercator(materialize(spark.range(1).selectExpr("id", geom_expr)))
    ).first()
    assert (row.geom.kind, row.geom.srid) == ("point", WEB_MERCATOR_SRID)
    assert tuple(row.geom.parts[0][0]) == pytest.approx((1001875.417, 0), abs=1e-3)


def test_eligible_lines_are_filtered_by_road_class_and_speed(spark):
    eligible_speeds = [
        "",
        "31",
        "none",
        "DE:urban",
        "DE:zone30",
        "20 mph",
        "30;50",
        "7.5",
        "-5",
        " 30",
        "30\n",
        "３０",
        "9" * 30,
    ]
    excluded_speeds = [
        "0",
        "30",
        "030",
        "0" * 30 + "7",
        "DE:zone:30",
        "DE:zone:20",
        "DE:zone:10",
        "walk",
    ]
    excluded_classes = [None, "living_street", "trunk", "primary_link", "Primary"]
    rows = [
        {"highway": "tertiary", "name": speed, "tags": {"maxspeed": speed}}
        for speed in eligible_speeds + excluded_speeds
    ]
    rows += [{"highway": highway, "name": "other"} for highway in excluded_classes] + [
        {"highway": "primary", "name": "untagged"}
    ]
    lines_df = make_dataframe(
        spark,
        [row | {"osm_id": osm_id, "sub": 0} for osm_id, row in enumerate(rows)] * 2,
        "layer_lines",
    )
    assert sorted(
        row.name for row in select_eligible_lines(lines_df).collect()
    ) == sorted([*eligible_speeds, "untagged"])


def test_trigger_rules(spark):
    cases = [
        ([2, 6], {"amenity": "kindergarten", "building": "house"}),
        ([2], {"amenity": "social_facility", "social_facility:for": "senior"}),
        ([], {"amenity": "social_facility", "social_facility:for": "senior;disabled"}),
        ([], {"amenity": "School", "building": "yes", "leisure": "park"}),
        ([3], {"highway": "crossing", "crossing": "zebra", "crossing_ref": "zebra"}),
        ([], {"highway": "footway", "crossing": "zebra"}),
        ([], {"highway": "crossing"}),
    ]
    builder = MapBuilder()
    for _, tags in cases:
        builder.point(0, 0, **tags)
    actual = sorted(
        (row.trigger_id, row.branch)
        for row in build_triggers(builder.layers(spark)).collect()
    )
    assert actual == [
        (trigger_id, branch)
        for trigger_id, (branches, _) in enumerate(cases, 1)
        for branch in branches
    ]


def test_styles_fall_back_to_defaults(spark):
    cases = [("", "noise_protection"), (" ", ""), (None, "new")]
    rows = [
        {"name": name, "justification": justification} for name, justification in cases
    ]
    styled_df = add_style_columns(
        make_dataframe(spark, rows, "name string, justification string")
    )
    assert [row[2:] for row in styled_df.collect()] == [
        (
            "Unnamed road",
            "noise_protection",
            "#FF8C00",
            "Noise protection (residential buildings)",
        ),
        (" ", "unknown", "#000000", "unknown"),
        ("Unnamed road", "new", "#000000", "new"),
    ]


@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=14))
def test_chaining_uses_every_line_once_and_closes_even_degree_groups(lines):
    groups = chain_groups([first for first, _ in lines], [last for _, last in lines])
    line_ids_by_group = [
        sorted(abs(signed_id) for path in group["paths"] for signed_id in path)
        for group in groups
    ]
    assert line_ids_by_group == sorted(line_ids_by_group) and sorted(
        sum(line_ids_by_group, [])
    ) == list(range(1, len(lines) + 1))
    seen_nodes = set()
    for group, line_ids in zip(groups, line_ids_by_group):
        degrees = Counter(node for line_id in line_ids for node in lines[line_id - 1])
        assert seen_nodes.isdisjoint(degrees) and group["closed"] == all(
            degree % 2 == 0 for degree in degrees.values()
        )
        seen_nodes |= set(degrees)
        for path in group["paths"]:
            edges = [
                lines[abs(signed_id) - 1][:: 1 if signed_id > 0 else -1]
                for signed_id in path
            ]
            assert all(
                edge[1] == next_edge[0] for edge, next_edge in zip(edges, edges[1:])
            )
            assert not group["closed"] or edges[0][0] == edges[-1][1]


def test_wkb_encoding(spark):
    ring = rectangle(0.1, -0.0, 1e-300, 7)
    layer_df = shapes(spark, "point", {1: [[(1.5, 2)]], 2: [], 3: [[]]})
    layer_df = layer_df.union(shapes(spark, "line", {4: [ring]})).union(
        shapes(spark, "polygon", {5: [ring, ring]})
    )
    ring_bytes = struct.pack("<I10d", 5, *np.ravel(ring))
    assert dict(
        layer_df.union(spark.sql("SELECT 6, NULL")).select("osm_id", to_wkb()).collect()
    ) == {
        1: struct.pack("<BI2d", 1, 1, 1.5, 2),
        2: None,
        3: None,
        4: struct.pack("<BI", 1, 2) + ring_bytes,
        5: struct.pack("<BII", 1, 3, 2) + 2 * ring_bytes,
        6: None,
    }
