"""Tests for assembling polygons from OSM relations."""

import numpy as np
import pytest

from calmroads.functions.projection import to_metric
from calmroads.plans.elements import current
from calmroads.plans.layers import build_multipolygons, resolve_members
from calmroads.queries import elements as element_queries
from calmroads.sources.tables import read_elements
from tests import brute_force as brute
from tests.maps import elements, node, relation, way


def test_builds_rings_from_unordered_reversed_and_broken_ways(spark):
    vertices = [
        (0, 0),
        (100, 0),
        (100, 100),
        (0, 100),
        (20, 20),
        (40, 20),
        (40, 40),
        (500, 0),
        (600, 0),
    ]
    rows = [node(node_id, *vertex) for node_id, vertex in enumerate(vertices, 1)]
    rows += [
        way(way_id, refs)
        for way_id, refs in enumerate(
            [[1, 2, 77, 3], [1, 4, 3], [5, 6, 7, 5], [8, 9], [8, 77], []], 1
        )
    ]
    rows += [
        relation(1, [3, 2, 4, 1, 2, 5, 6, 88], type="multipolygon"),
        relation(2, [4], type="boundary"),
        relation(3, [], type="multipolygon"),
        relation(4, [3], type="site"),
    ]
    snapshot = elements(spark, rows)
    polygons_df = build_multipolygons(
        snapshot.relations, resolve_members(snapshot), ["n_ways", "n_open_ways"]
    )
    [polygon] = to_metric(polygons_df).collect()
    assert (polygon.osm_id, polygon.n_ways, polygon.n_open_ways) == (-1, 3, 1)
    rings = brute.geom_to_lines(polygon.geom)
    assert [(len(ring), ring[0] == ring[-1]) for ring in rings] == [
        (5, True),
        (4, True),
    ]
    assert [brute.cumulative_lengths(ring)[-1] for ring in rings] == pytest.approx(
        [400, 68.28], abs=0.1
    )


def test_sample_multipolygon_areas_match_scanline_estimate(spark, data_dir):
    snapshot = read_elements(spark, data_dir).map(current)
    polygons = to_metric(
        build_multipolygons(snapshot.relations, resolve_members(snapshot))
    ).collect()
    actual_areas = {
        row.osm_id: row.area_m2
        for row in element_queries.build_multipolygons(spark, data_dir).collect()
    }
    assert len(actual_areas) == len(polygons) > 0
    for polygon in polygons:
        rings = brute.geom_to_lines(polygon.geom)
        starts = np.concatenate([ring[:-1] for ring in rings])
        ends = np.concatenate([ring[1:] for ring in rings])
        scanlines, step = np.linspace(
            starts.imag.min(), starts.imag.max(), 2000, endpoint=False, retstep=True
        )
        total_width = 0
        for y in scanlines + step / 2:
            crosses = (starts.imag > y) != (ends.imag > y)
            x = np.sort(
                starts[crosses].real
                + (y - starts[crosses].imag)
                * (ends - starts)[crosses].real
                / (ends - starts)[crosses].imag
            )
            total_width += (x[1::2] - x[::2]).sum()
        assert actual_areas[polygon.osm_id] == pytest.approx(
            total_width * step, rel=1e-3
        )
