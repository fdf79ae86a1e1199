"""Test the mask, zones and zone reports against brute-force reference implementations on the sample tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    transform_coordinates,
)
from calmroads.operators.contours import polygonize_region
from calmroads.operators.crossings import find_crossing_edges
from calmroads.operators.pieces import OTHER_ENDPOINT_COLUMNS, to_edges, to_pieces
from calmroads.operators.region import compute_area_by_square_km
from calmroads.plans import districts, variants, viewer, zone_reports
from calmroads.rules import GAP_FILL, NOISE, RESIDENTIAL, SOCIAL
from calmroads.sources.tables import read_table
from tests import brute_force as brute


def key(row):
    return row.osm_id, row.sub


@pytest.fixture(scope="module")
def envelope(analysis):
    """Return inner and outer bounds: the seeds buffered by 3 m less and 3 m more than the rules specify."""
    x1, y1, x2, y2, radii = np.array(
        analysis.seeds.select("x1", "y1", "x2", "y2", "radius_m").distinct().collect()
    ).T
    return [
        brute.CapsuleUnion(x1 + 1j * y1, x2 + 1j * y2, radii + buffer_m)
        for buffer_m in (247, 253)
    ]


@pytest.fixture(scope="module")
def clicks(spark, data_dir):
    return viewer.deduplicate_clicks(read_table(spark, data_dir, "map_probes"))


@pytest.fixture(scope="module")
def click_points(clicks):
    return {
        row.probe_id: complex(row.x, row.y)
        for row in viewer.project_clicks(clicks).collect()
    }


@pytest.fixture(scope="module")
def clicks_in_masks(envelope, click_points):
    return [
        bound.covers_disc(np.array(list(click_points.values())), 250)
        for bound in envelope
    ]


@pytest.fixture(scope="module")
def zones(analysis):
    return {key(row): row for row in analysis.zones.collect()}


@pytest.fixture(scope="module")
def runs(zones):
    return {
        (*road_key, run_no): line
        for road_key, zone in zones.items()
        for run_no, line in enumerate(brute.geom_to_lines(zone.geom))
    }


@pytest.fixture(scope="module")
def runs_near(runs):
    run_keys = list(runs)
    boxes = np.array([brute.bounding_box(line) for line in runs.values()])
    return lambda points, margin_m: [
        run_keys[i]
        for i in np.flatnonzero(
            brute.boxes_intersect(brute.bounding_box(points), boxes, margin_m)
        )
    ]


def test_candidates_lie_between_inner_and_outer_masks(analysis, envelope):
    candidate_runs = {key(row): row.runs for row in analysis.candidates.collect()}
    points, in_candidate = [], []
    for road in analysis.roads.filter("highway != 'residential'").collect():
        for line in brute.geom_to_lines(road.geom):
            run_bounds = np.array(candidate_runs.get(key(road), [])).ravel()
            offsets = np.concatenate(
                [brute.sample_line(line, 25)[1], run_bounds - 0.01, run_bounds + 0.01]
            )
            offsets = offsets[
                (offsets > 0) & (offsets < brute.cumulative_lengths(line)[-1])
            ]
            points.extend(np.interp(offsets, brute.cumulative_lengths(line), line))
            in_candidate.extend(np.searchsorted(run_bounds, offsets) % 2 == 1)
    in_inner, in_outer = (
        bound.covers_disc(np.array(points), 250) for bound in envelope
    )
    assert in_inner.any() and not in_outer.all()
    assert (in_inner <= in_candidate).all() and (in_candidate <= in_outer).all()


def test_decisions_justifications_and_supporting_triggers(analysis):
    pieces_by_segment = defaultdict(list)
    for row in analysis.segments.collect():
        segment = (
            key(row),
            (row.branch, row.trigger_id, row.trigger_sub),
            row.name,
            row.trigger_type,
        )
        pieces_by_segment[segment].append(
            np.array([complex(row.x1, row.y1), complex(row.x2, row.y2)])
        )
    segments = list(pieces_by_segment)
    boxes = np.array(
        [
            brute.bounding_box(np.concatenate(pieces))
            for pieces in pieces_by_segment.values()
        ]
    )
    expected_triggers = defaultdict(bool)
    for row in zone_reports.explain_candidate_decisions(analysis).collect():
        if row.highway == RESIDENTIAL:
            assert (row.decision, row.justification, row.length_m) == (
                RESIDENTIAL,
                RESIDENTIAL,
                row.line_m,
            )
            continue
        lines = brute.geom_to_lines(row.geom)
        box_overlaps = brute.boxes_intersect(
            brute.bounding_box(np.concatenate(lines)), boxes, 1e-6
        )
        overlapping_segments = [segments[i] for i in np.flatnonzero(box_overlaps)]
        distances = {
            s: min(
                brute.between(line, piece)
                for line in lines
                for piece in pieces_by_segment[s]
            )
            for s in overlapping_segments
        }
        conditions = {
            "touches_segment": any(distance <= 1 for distance in distances.values()),
            "same_name": row.name is not None
            and any(s[2] == row.name for s in overlapping_segments),
            "unrelated": overlapping_segments,
            "no_box_overlap": True,
        }
        assert row.decision == next(
            decision for decision, is_met in conditions.items() if is_met
        )
        nearby_segments = [
            s
            for s in overlapping_segments
            if distances[s] <= {SOCIAL: 50, NOISE: 5}[s[3]]
        ]
        assert row.justification == next(
            (
                trigger_type
                for trigger_type in (SOCIAL, NOISE)
                if trigger_type in [s[3] for s in nearby_segments]
            ),
            GAP_FILL,
        )
        for road_key, trigger_key, _, trigger_type in nearby_segments:
            if row.kept and trigger_type == row.justification:
                expected_triggers[
                    (*key(row), *trigger_key, trigger_type)
                ] |= road_key == key(row)
    assert {
        tuple(row[:-1]): row.on_own_road
        for row in zone_reports.find_supporting_triggers(analysis).collect()
    } == expected_triggers


def test_expanded_lengths(analysis):
    x1, y1, x2, y2 = np.array(
        analysis.segments.select("x1", "y1", "x2", "y2").collect()
    ).T
    road_geoms = {key(row): row.geom for row in analysis.roads.collect()}
    for row in zone_reports.measure_candidates(analysis).collect():
        points, _ = brute.sample_line(brute.geom_to_lines(road_geoms[key(row)])[0], 2)
        in_buffer = (
            brute.distances_to_edges(points, x1 + 1j * y1, x2 + 1j * y2) <= 150
        ).any(axis=1)
        assert row.expanded_m == pytest.approx(
            2 * in_buffer.sum(), abs=2.0 + np.count_nonzero(np.diff(in_buffer))
        )


def test_dissolved_area_per_square_kilometre(analysis, envelope):
    x, y = np.meshgrid(*[np.arange(5, 1000, 10)] * 2)
    cells = compute_area_by_square_km(analysis.mask).collect()
    for cell in cells:
        raster = (1000 * cell.cell_x + x + 1j * (1000 * cell.cell_y + y)).ravel()
        inner_area, outer_area = (
            100 * bound.covers(raster).sum() for bound in envelope
        )
        assert inner_area - 500 <= cell.area_m2 <= min(outer_area + 500, 1e6)
    assert {(p.real // 1000, p.imag // 1000) for p in envelope[0].border} <= {
        tuple(cell[:2]) for cell in cells
    }


def test_point_membership_at_each_mask_stage(
    analysis, envelope, clicks, click_points, clicks_in_masks
):
    stages = zone_reports.evaluate_mask_stages(
        analysis, viewer.project_clicks(clicks), "probe_id"
    )
    flags_by_probe = {row[0]: row[1:] for row in stages.collect()}
    in_expanded, in_dilated, in_mask = np.array(
        [flags_by_probe[probe_id] for probe_id in click_points]
    ).T
    points, (inner, outer) = np.array(list(click_points.values())), envelope
    is_trigger_segment = inner.radii > 250
    segment_distances = brute.distances_to_edges(
        points, inner.starts[is_trigger_segment], inner.ends[is_trigger_segment]
    )
    assert (in_expanded == (segment_distances.min(axis=1) <= 150)).all()
    assert (inner.covers(points) <= in_dilated).all() and (
        in_dilated <= outer.covers(points)
    ).all()
    assert (clicks_in_masks[0] <= in_mask).all() and (
        in_mask <= clicks_in_masks[1]
    ).all()


def test_mask_polygons_are_valid_and_cover_the_mask(
    analysis, envelope, click_points, clicks_in_masks
):
    areas = polygonize_region(analysis.mask)
    edges = to_edges(areas.chains, [])
    assert find_crossing_edges(
        edges, edges.toDF(*OTHER_ENDPOINT_COLUMNS), "true"
    ).isEmpty()
    points = np.array(list(click_points.values()))
    coverage_counts = 0
    polygons = brute.assemble_polygons(areas.chains.collect())
    for row in areas.measures.collect():
        shell, *holes = rings = polygons.pop(row.id)
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
            for ring in rings
        )
        signed_areas = [
            brute.cross(ring[:-1] - ring[0], ring[1:] - ring[0]).sum() / 2
            for ring in rings
        ]
        assert [area > 0 for area in signed_areas] == [True] + [False] * row.n_holes
        assert (row.area_m2, row.n_vertices) == (
            pytest.approx(sum(signed_areas), abs=1e-3),
            sum(map(len, rings)),
        )
        assert brute.inside(np.array([hole[0] for hole in holes]), [shell]).all()
        # Check that small polygons belong to the mask and are not contour-tracing artefacts.
        assert row.area_m2 > 1000 or envelope[1].covers_disc(shell, 250).all()
        coverage_counts += brute.inside(points, rings)
    assert not polygons
    assert (clicks_in_masks[0] <= coverage_counts).all() and (
        coverage_counts <= clicks_in_masks[1]
    ).all()


def test_runs_match_road_geometry(analysis, zones):
    road_geoms = {key(row): row.geom for row in analysis.roads.collect()}
    for road_key, zone in zones.items():
        [road_line] = brute.geom_to_lines(road_geoms[road_key])
        assert (np.diff(np.ravel(zone.runs)) >= 0.001).all()
        assert zone.length_m == pytest.approx(
            sum(run.to_m - run.from_m for run in zone.runs)
        )
        for run, line in zip(zone.runs, brute.geom_to_lines(zone.geom), strict=True):
            assert (
                np.abs(
                    np.interp(run, brute.cumulative_lengths(road_line), road_line)
                    - line[[0, -1]]
                ).max()
                < 1e-6
            )
            assert brute.cumulative_lengths(line)[-1] == pytest.approx(
                run.to_m - run.from_m, abs=1e-6
            )


def test_sign_positions(analysis, zones, runs, runs_near):
    expected = {
        (*run_key, run_end)
        for run_key, line in runs.items()
        for run_end, point in (("start", line[:1]), ("end", line[-1:]))
        if abs(line[0] - line[-1]) > 1
        and all(
            other_key == run_key
            or brute.distances_to_line(point, runs[other_key])[0] > 1
            for other_key in runs_near(point, 1)
        )
    }
    signs = zone_reports.find_sign_positions(analysis.zones, 1).collect()
    assert sorted(tuple(row[:4]) for row in signs) == sorted(expected)
    for sign in signs:
        end_index = 0 if sign.run_end == "start" else -1
        zone = zones[key(sign)]
        endpoint = runs[sign[:3]][[end_index]]
        offset_m = zone.runs[sign.run_no][end_index]
        assert [sign.lon, sign.lat] == pytest.approx(
            np.ravel(
                transform_coordinates(
                    endpoint.real, endpoint.imag, METRIC_SRID, LONLAT_SRID
                )
            ),
            abs=1e-9,
        )
        assert sign.mid_road == (0.001 < offset_m < zone.line_m - 0.001)


def test_continuous_areas(analysis, runs, runs_near):
    candidate_pairs = (
        (run_key, other_key)
        for run_key, line in runs.items()
        for other_key in runs_near(line, 1)
    )
    connected_pairs = [
        (run_key, other_key)
        for run_key, other_key in candidate_pairs
        if brute.between(runs[run_key], runs[other_key]) <= 1
    ]
    expected = brute.groups(runs, connected_pairs)
    labelled_runs = zone_reports.assign_runs_to_areas(analysis.zones, 1)
    assert {
        tuple(row[:3]): tuple(row.area) for row in labelled_runs.collect()
    } == expected
    areas = zone_reports.summarize_continuous_areas(labelled_runs, 300).collect()
    assert {tuple(row[:3]): row.n_runs for row in areas} == Counter(expected.values())
    assert all(row.too_short == (row.length_m < 300) for row in areas)


def test_clicks_are_matched_to_nearest_zone(
    analysis, clicks, click_points, runs, runs_near
):
    for row in viewer.identify_clicked_lines(
        clicks, to_pieces(analysis.zones, ["osm_id", "sub"])
    ).collect():
        point = np.array([click_points.get(row.probe_id, 0j)])
        distances = [
            (brute.distances_to_line(point, runs[run_key])[0], run_key[:2])
            for run_key in runs_near(point, 20)
        ]
        ranked = sorted(
            (round(distance * 1000), road_key)
            for distance, road_key in distances
            if distance <= 20
        )
        assert key(row) == (ranked[0][1] if ranked else (None, None))


def test_district_shares(analysis, layers, runs):
    def compute_clipped_length(lines, rings):
        midpoints, lengths = [], []
        for line in lines:
            offsets = brute.cumulative_lengths(line)
            crossings_by_ring = [
                offsets[:-1, None]
                + np.diff(offsets)[:, None] * brute.intersection_fractions(line, ring)
                for ring in rings
            ]
            split_offsets = np.unique(
                np.concatenate(
                    [
                        offsets,
                        *(
                            crossings[~np.isnan(crossings)]
                            for crossings in crossings_by_ring
                        ),
                    ]
                )
            )
            midpoints.extend(
                np.interp((split_offsets[:-1] + split_offsets[1:]) / 2, offsets, line)
            )
            lengths.extend(np.diff(split_offsets))
        return np.array(lengths)[brute.inside_or_on(np.array(midpoints), rings)].sum()

    district_polygons = districts.extract_districts(layers.polygons)
    boundaries = {
        tuple(row[:2]): brute.geom_to_lines(row.geom)
        for row in district_polygons.collect()
    }
    road_lines = [
        line
        for row in analysis.roads.collect()
        for line in brute.geom_to_lines(row.geom)
    ]
    shares = districts.compute_zone_shares(
        district_polygons, analysis.roads, analysis.zones
    ).collect()
    assert len(shares) == len(boundaries) > 0
    for row in shares:
        assert row.eligible_m == pytest.approx(
            compute_clipped_length(road_lines, boundaries[tuple(row[:2])]), abs=1e-3
        )
        assert row.zone_m == pytest.approx(
            compute_clipped_length(runs.values(), boundaries[tuple(row[:2])]), abs=1e-3
        )


def test_layer_extent(analysis, runs):
    points = np.concatenate(list(runs.values()))
    lon, lat = transform_coordinates(points.real, points.imag, METRIC_SRID, LONLAT_SRID)
    [extent] = viewer.compute_layer_extent(analysis.zones, METRIC_SRID).collect()
    assert tuple(extent) == pytest.approx(brute.bounding_box(lon + 1j * lat), abs=1e-9)


def test_length_summary(analysis, zones):
    zones_by_group = defaultdict(list)
    for zone in zones.values():
        for highway in (zone.highway, "all"):
            for justification in (zone.justification, "all"):
                zones_by_group[highway, justification].append(zone)
    summary = {
        tuple(row[:2]): row[2:]
        for row in zone_reports.summarize_zone_lengths(analysis.zones).collect()
    }
    assert set(summary) == set(zones_by_group)
    for group_key, group_zones in zones_by_group.items():
        names = {zone.name for zone in group_zones} - {None}
        expected = (
            len(group_zones),
            len(names),
            sum(zone.length_m for zone in group_zones),
            sum(zone.line_m for zone in group_zones),
        )
        assert summary[group_key] == pytest.approx(expected)


def test_sample_is_stratified_and_deterministic(analysis, zones):
    def collect_sample(df, seed):
        return zone_reports.draw_stratified_sample(df, 25, seed).collect()

    sample = collect_sample(analysis.zones, 1)
    stratum_sizes = Counter(zone.justification for zone in zones.values())
    assert Counter(row.justification for row in sample) == {
        stratum: min(size, 25) for stratum, size in stratum_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(zones))
    assert set(map(key, sample)) == set(
        map(key, collect_sample(analysis.zones.repartition(5), 1))
    )
    assert set(map(key, sample)) != set(map(key, collect_sample(analysis.zones, 2)))


def test_comparison_with_existing_speed_limits(layers, zones):
    rows_by_road = {
        key(row): row for row in variants.compare_with_existing_limits(layers).collect()
    }
    agreement_labels = {
        (True, True): "confirmed",
        (True, False): "missed",
        (False, True): "proposed",
        (False, False): "neither",
    }
    assert all(
        row.agreement == agreement_labels[row.already_slow, row.zone_m > 0]
        for row in rows_by_road.values()
    )
    assert "confirmed" in {row.agreement for row in rows_by_road.values()}
    # Ignoring existing limits makes more roads eligible as seeds, which can only enlarge the mask.
    assert all(
        rows_by_road[road_key].zone_m >= zone.length_m - 1
        for road_key, zone in zones.items()
    )
