"""Tests for road network distances and junction-aware zones."""

import heapq
from collections import defaultdict

import numpy as np
import pytest

from calmroads.plans.junctions import STEP_LENGTH_COLUMNS, junction_aware_zones
from calmroads.plans.network import RoadNetwork
from calmroads.rules import SOCIAL
from tests import brute_force as brute
from tests.maps import MapBuilder

STEP_M = 1.0


class DiscretizedGraph:
    """Reference road graph with edges of at most one metre. Nodes are stored vertices or interpolated points."""

    def __init__(self, network):
        triggered_spans = defaultdict(list)
        for row in network.triggered.collect():
            triggered_spans[row.osm_id, row.sub].append((row.from_m, row.to_m))
        self.steps = {}
        self.links = defaultdict(list)
        self.starts = []
        self.residential = set()
        for road in network.roads.collect():
            key, vertex_offsets = (road.osm_id, road.sub), brute.cumulative_lengths(
                brute.geom_to_lines(road.geom)[0]
            )
            interpolated_nodes = [
                (offset, (*key, offset))
                for offset in np.arange(STEP_M / 2, vertex_offsets[-1], STEP_M).tolist()
            ]
            nodes = sorted(
                [
                    *zip(vertex_offsets.tolist(), map(tuple, road.stored)),
                    *interpolated_nodes,
                ]
            )
            self.steps[key] = [
                (a, b, end - start) for (start, a), (end, b) in zip(nodes, nodes[1:])
            ]
            for a, b, length_m in self.steps[key]:
                self.links[a].append((b, length_m))
                self.links[b].append((a, length_m))
            for start, end in triggered_spans[key]:
                distances_to_span = (
                    (max(start - offset, offset - end, 0), node)
                    for offset, node in nodes
                )
                self.starts += [
                    (distance_m, node, "segment")
                    for distance_m, node in distances_to_span
                    if distance_m <= STEP_M
                ]
            if road.highway == "residential":
                self.residential |= {node for _, node in nodes}

    def nearest(self, starts, max_distance_m, max_sources, blocked=()):
        distances = defaultdict(dict)
        queue = sorted(starts)
        while queue:
            distance, node, source = heapq.heappop(queue)
            if (
                distance <= max_distance_m
                and source not in distances[node]
                and len(distances[node]) < max_sources
            ):
                distances[node][source] = distance
                for neighbour, length_m in self.links[node]:
                    if neighbour not in blocked:
                        heapq.heappush(queue, (distance + length_m, neighbour, source))
        return distances

    def assert_lengths(self, actual_lengths, coverage_fn):
        """Assert the covered length of each road, allowing one step of discretization error at each end of a span."""
        for key, steps in self.steps.items():
            coverage = np.array([coverage_fn(a, b) for a, b, _ in steps])
            tolerance = STEP_M * (1 + np.count_nonzero(np.diff(coverage)))
            assert actual_lengths.get(key, 0) == pytest.approx(
                coverage @ [length_m for *_, length_m in steps], abs=tolerance
            ), key


@pytest.fixture(scope="module")
def network(layers):
    return RoadNetwork(layers)


@pytest.fixture(scope="module")
def graph(network):
    return DiscretizedGraph(network)


def test_network_expansion_matches_brute_force(network, graph):
    reached = set(graph.nearest(graph.starts, 150, 1))
    actual = {
        (row.osm_id, row.sub): row.reached_m for row in network.expansion().collect()
    }
    graph.assert_lengths(actual, lambda a, b: ((a in reached) + (b in reached)) / 2)


def test_network_gap_fill_matches_brute_force(network, graph):
    covered = set(graph.nearest(graph.starts, 150, 1)) | graph.residential
    corridors = brute.groups(
        covered, [(a, b) for a in covered for b, _ in graph.links[a] if b in covered]
    )
    routes = graph.nearest(
        [(0, node, corridor) for node, corridor in corridors.items()],
        500,
        2,
        blocked=covered,
    )
    filled = {
        node
        for node, distances in routes.items()
        if len(distances) == 2 and sum(distances.values()) < 500
    }
    actual = {
        (row.osm_id, row.sub): row.filled_m for row in network.gap_fill().collect()
    }
    assert actual
    graph.assert_lengths(actual, lambda a, b: ((a in filled) + (b in filled)) / 2)


@pytest.fixture(scope="module")
def layout_zones(spark):
    builder = MapBuilder()
    # A flyover beside a school, above a road that the school does trigger.
    builder.road(1, (0, 0), (3000, 0))
    builder.road(2, (1000, -400), (1000, 400), name="B", bridge="yes")
    builder.school(1000)
    # A short bridge between two zones.
    builder.shift = 5000
    builder.road(11, (0, 0), (1000, 0))
    builder.road(12, (1000, 0), (1100, 0), bridge="yes")
    builder.road(13, (1100, 0), (2000, 0))
    builder.school(900)
    builder.school(1200)
    # A divided road with only one carriageway near the school.
    builder.shift = 10000
    builder.road(21, (0, 0), (3000, 0), oneway="yes")
    builder.road(22, (3000, -30), (0, -30), oneway="yes")
    builder.school(1000)
    # A roundabout made of two OSM ways at the end of a zone.
    builder.shift = 15000
    builder.road(31, (0, 0), (1000, 0))
    builder.road(
        32, (1000, 0), (1020, -20), (1040, 0), name=None, junction="roundabout"
    )
    builder.road(33, (1040, 0), (1020, 20), (1000, 0), name=None, junction="roundabout")
    builder.school(850)
    # A four-lane road whose zone would stop 50 m before a junction.
    builder.shift = 20000
    builder.road(41, (0, 0), (1240, 0), (3000, 0), lanes="4")
    builder.road(42, (1240, 0), (1240, 500), name="B")
    builder.school(1000)
    # A zebra crossing on a bridge, directly above another road.
    builder.shift = 25000
    builder.road(51, (0, 0), (3000, 0))
    builder.road(52, (1000, -400), (1000, 0), (1000, 400), name="B", bridge="yes")
    builder.point(1000, 0, highway="crossing", crossing="zebra")
    # A divided road where only the carriageway farther from the school has a junction just beyond the zone.
    builder.shift = 30000
    builder.road(61, (0, 0), (3000, 0), oneway="yes")
    builder.road(62, (3000, -30), (1240, -30), (0, -30), oneway="yes", lanes="4")
    builder.road(63, (1240, -30), (1240, -500), name="B")
    builder.school(1000)
    # A twelve-lane road whose zone would stop 170 m before a junction.
    builder.shift = 35000
    builder.road(71, (0, 0), (1360, 0), (3000, 0), lanes="12")
    builder.road(72, (1360, 0), (1360, 500), name="B")
    builder.school(1000)
    return {
        row.osm_id: row for row in junction_aware_zones(builder.layers(spark)).collect()
    }


def test_flyover_is_not_zoned_by_ground_level_trigger(layout_zones):
    assert set(layout_zones) == {1, 11, 12, 13, 21, 22, 31, 32, 33, 41, 52, 61, 62, 71}


@pytest.mark.parametrize(
    ("osm_id", "step", "metres"),
    [
        (12, "structure_m", 100),
        (22, "opposite_m", 380),
        (33, "structure_m", 56.6),
        (41, "approach_m", 50),
        (62, "approach_m", 50),
        (71, "approach_m", 170),
    ],
)
def test_length_added_by_each_layout_step(layout_zones, osm_id, step, metres):
    zone = layout_zones[osm_id]
    assert zone[step] == pytest.approx(metres, abs=1)
    assert zone.length_m == pytest.approx(
        sum(zone[column] for column in STEP_LENGTH_COLUMNS)
    )


def test_crossing_on_bridge_zones_bridge_but_not_road_below(layout_zones):
    assert (
        layout_zones[52].length_m == pytest.approx(400, abs=3)
        and 51 not in layout_zones
    )


def test_carriageways_share_extent_and_justification_after_approach_extension(
    layout_zones,
):
    [forward_run], [reverse_run] = layout_zones[61].runs, layout_zones[62].runs
    assert list(forward_run) == pytest.approx(
        [3000 - reverse_run.to_m, 3000 - reverse_run.from_m], abs=1e-3
    )
    assert list(forward_run) == pytest.approx([810, 1240], abs=1)
    assert {zone.justification for zone in layout_zones.values()} == {SOCIAL}
