"""Test the analysis on small synthetic scenes whose expected results can be derived from plane geometry."""

import pytest

from calmroads.plans import variants, viewer, zone_reports
from calmroads.plans.zones import Analysis
from calmroads.rules import GAP_FILL, NOISE, RESIDENTIAL, SOCIAL, Rules
from tests.maps import MapBuilder, rectangle

STRAIGHT = ((0, 0), (3000, 0))
BEND = ((1000, -100), (1120, -100), (1120, 20))


def school(town, n):
    town.road(n, *STRAIGHT)
    town.school(1000)
    return {n: (SOCIAL, [810, 1190])}


def house(town, n):
    town.road(n, *STRAIGHT)
    town.house(1000)
    return {n: (NOISE, [836, 1164])}


def house_on_a_secondary_road(town, n):
    town.road(n, *STRAIGHT, highway="secondary")
    town.house(1000)
    return {}


def gap_of_300_m_closes(town, n):
    school(town, n)
    town.school(1680)
    return {n: (SOCIAL, [810, 1870])}


def gap_of_400_m_stays(town, n):
    school(town, n)
    town.school(1780)
    return {n: (SOCIAL, [810, 1231.886, 1548.114, 1970])}


def parallel_namesake_whose_box_misses(town, n):
    town.road(n + 1, (0, 100), (3000, 100), highway="secondary")
    return school(town, n)


def next_way_whose_box_misses(town, n):
    town.road(n, (0, 0), (1100, 0))
    town.road(n + 1, (1100, 0), (3000, 0))
    town.school(1000)
    return {n: (SOCIAL, [810, 1100])}


def namesake_whose_box_meets(town, n):
    town.road(n + 1, *BEND, highway="tertiary")
    return school(town, n) | {n + 1: (GAP_FILL, [0, 240])}


def missing_names_do_not_match(town, n):
    town.road(n, *STRAIGHT, name=None)
    town.road(n + 1, *BEND, highway="tertiary", name=None)
    town.school(1000)
    return {n: (SOCIAL, [810, 1190])}


def side_street_takes_the_noise_label(town, n):
    town.road(n + 1, (1000, 0), (1000, -400), highway="tertiary", name="B")
    return house(town, n) | {n + 1: (NOISE, [0, 150])}


def social_label_covers_the_whole_road(town, n):
    school(town, n)
    town.house(2500)
    return {n: (SOCIAL, [810, 1190, 2336, 2664])}


def lone_residential_road(town, n):
    town.road(n, (0, 0), (200, 0), (200, 0), (500, 0), highway="residential")
    town.road(n + 1, (200, -300), (200, 0), (200, 300))
    return {n: (RESIDENTIAL, [0, 500])}


def zebra_line(town, n):
    town.road(n, *STRAIGHT)
    town.road(n + 1, (1000, -5), (1000, 5), highway="crossing", crossing_ref="zebra")
    return {n: (SOCIAL, [800, 1200])}


def grounds_with_a_hole(town, n):
    town.road(n, *STRAIGHT)
    town.polygon(
        rectangle(500, -400, 2500, 400),
        rectangle(900, -200, 2100, 200),
        amenity="school",
    )
    return {n: (SOCIAL, [300, 1100, 1900, 2700])}


def odd_rows(town, n):
    town.add("line", n + 1, None, highway="residential")
    town.add("line", n + 2, [], highway="primary")
    town.road(n + 3, (1000, 10), (1000, 10), highway="residential")
    town.road(n + 4, (0, 5), (3000, 5), maxspeed="030")
    town.add("polygon", -n, None, amenity="school")
    town.road(n, *STRAIGHT)
    town.school(1000)
    return school(town, n)


SCENES = [
    school,
    house,
    house_on_a_secondary_road,
    gap_of_300_m_closes,
    gap_of_400_m_stays,
    parallel_namesake_whose_box_misses,
    next_way_whose_box_misses,
    namesake_whose_box_meets,
    missing_names_do_not_match,
    side_street_takes_the_noise_label,
    social_label_covers_the_whole_road,
    lone_residential_road,
    zebra_line,
    grounds_with_a_hole,
    odd_rows,
]


def first_id(scene):
    return 10 * (SCENES.index(scene) + 1)


@pytest.fixture(scope="module")
def scenes(spark):
    """Run a single analysis over all scenes, spaced far enough apart that they do not affect each other."""
    town = MapBuilder()
    for index, scene in enumerate(SCENES):
        town.shift = 5000 * index
        scene(town, first_id(scene))
    return Analysis.of(town.layers(spark))


@pytest.fixture(scope="module")
def zones(scenes):
    return {row.osm_id: row for row in scenes.zones.collect()}


@pytest.mark.parametrize("scene", SCENES)
def test_scene_produces_expected_zones(zones, scene):
    n = first_id(scene)
    expected = scene(MapBuilder(), n)
    assert {osm_id for osm_id in zones if n <= osm_id < n + 10} == set(expected)
    for osm_id, (justification, endpoints) in expected.items():
        assert zones[osm_id].justification == justification
        assert [
            endpoint for run in zones[osm_id].runs for endpoint in run
        ] == pytest.approx(endpoints, abs=1.5)
        assert len(zones[osm_id].geom.parts) == len(endpoints) // 2


def test_zone_geometry_has_no_redundant_vertices(zones):
    assert len(zones[first_id(school)].geom.parts[0]) == 2
    assert len(zones[first_id(namesake_whose_box_meets) + 1].geom.parts[0]) == 3


def test_decisions_explain_removed_roads(scenes):
    decisions = {
        row.osm_id: row.decision
        for row in zone_reports.explain_candidate_decisions(scenes).collect()
    }
    assert (
        decisions[first_id(parallel_namesake_whose_box_misses) + 1] == "no_box_overlap"
    )
    assert decisions[first_id(missing_names_do_not_match) + 1] == "unrelated"
    assert decisions[first_id(namesake_whose_box_meets) + 1] == "same_name"
    assert first_id(lone_residential_road) + 1 not in decisions


def test_open_gap_is_reported(scenes):
    [gap] = zone_reports.find_open_gaps(scenes.zones, 500).collect()
    assert (gap.osm_id, gap.after_run) == (first_id(gap_of_400_m_stays), 0)
    assert gap.gap_m == pytest.approx(316.2, abs=3)


def test_map_without_seeds_has_no_zones_and_no_extent(spark):
    town = MapBuilder()
    house_on_a_secondary_road(town, 1)
    zones = Analysis.of(town.layers(spark)).zones
    assert zones.isEmpty()
    assert viewer.compute_layer_extent(zones, 25832).isEmpty()
    assert zone_reports.summarize_zone_lengths(zones).isEmpty()
    assert zone_reports.assign_runs_to_areas(zones, 1).isEmpty()


def test_variants_apply_distance_overrides(spark, workspace):
    town = MapBuilder()
    town.road(1, *STRAIGHT)
    town.point(1000, 0, amenity="school")
    overrides = {
        "narrow": variants.DISTANCE_VARIANTS["narrow"],
        "barely closed": {"closing_m": 10},
    }
    zones = variants.run_distance_sweep(town.layers(spark), workspace, overrides)
    lengths = {row.variant_name: row.length_m for row in zones.collect()}
    assert lengths == pytest.approx({"narrow": 200, "barely closed": 400}, abs=1.5)
    assert workspace.table("variants/narrow").exists()


def test_rules_reject_invalid_distances():
    with pytest.raises(ValueError, match="closing_m"):
        Rules(closing_m=0)
    with pytest.raises(ValueError, match="slow_limit"):
        Rules().with_distances(slow_limit=20)
