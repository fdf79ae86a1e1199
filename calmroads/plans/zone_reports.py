"""Diagnostic reports on the analysis and zone reports for planners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, least

from calmroads.functions.planar import with_span_within_distance, filter_within_distance
from calmroads.functions.projection import LONLAT_SRID, METRIC_SRID, reproject_points
from calmroads.functions.sql import with_derived_columns, double, is_in, aggregate_by
from calmroads.operators.components import (
    label_components,
    node_id_expr,
    reduce_to_spanning_links,
)
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.pieces import ENDPOINT_COLUMNS, points_to_pieces, to_pieces
from calmroads.operators.proximity import join_nearby_pieces
from calmroads.operators.region import locate_points
from calmroads.operators.spans import MIN_STRETCH_M, compute_covered_length
from calmroads.operators.totals import with_totals
from calmroads.plans.segments import (
    IS_NOISE,
    IS_SOCIAL,
    SegmentCheck,
    join_nearby_segments,
    join_same_name_segments,
    add_own_segment_flags,
    add_check_flags,
)
from calmroads.plans.triggers import TRIGGER_KEY
from calmroads.plans.zones import Analysis
from calmroads.rules import NOISE, SOCIAL
from calmroads.runtime import materialize, materialize_all

RUN_KEY = (*FEATURE_KEY, "run_no")

_RUN_KEY_STRUCT = f"struct({', '.join(RUN_KEY)})"
_IS_SAME_ROAD = "(osm_id = other_id AND sub = other_sub)"


def evaluate_distance_rules(analysis: Analysis) -> DataFrame:
    """Flag the distance rules each unclipped road meets, also evaluating the social rule without the bbox check."""
    rules = analysis.rules
    segments = analysis.segments
    unclipped_roads = with_derived_columns(
        analysis.roads, runs="array(struct(0D AS from_m, double('infinity') AS to_m))"
    )
    social_check = SegmentCheck("NOT own_social", IS_SOCIAL, rules.social_m)
    return add_check_flags(
        materialize(add_own_segment_flags(unclipped_roads, segments)),
        segments,
        social=social_check,
        noise=SegmentCheck("NOT own_noise", IS_NOISE, rules.noise_m),
        touches=SegmentCheck("NOT (own_social OR own_noise)", reach_m=rules.touch_m),
        unboxed=social_check._replace(any_box=True),
    ).selectExpr(
        *FEATURE_KEY,
        "own_social OR social AS near_social",
        "own_noise OR noise AS near_noise",
        "own_social OR own_noise OR touches AS touching",
        "own_social OR unboxed AS social_ignoring_boxes",
    )


def find_same_name_roads(analysis: Analysis) -> DataFrame:
    """Return the unclipped roads whose bounding box intersects a same-name segment, with segment and road counts."""
    return aggregate_by(
        join_same_name_segments(analysis.roads, analysis.segments),
        [*FEATURE_KEY, "name"],
        n_segments="count(*)",
        n_other_roads=f"count(DISTINCT IF({_IS_SAME_ROAD}, NULL, struct(other_id, other_sub)))",
    )


def evaluate_mask_stages(
    analysis: Analysis, points: DataFrame, key_column: str
) -> DataFrame:
    """Flag whether each metric point lies in the expanded segments, the dilated region and the final mask."""
    points, triggered_pieces = materialize_all(
        points, analysis.triggered.select(*ENDPOINT_COLUMNS)
    )
    expansion_m = analysis.rules.expansion_m
    nearby_pairs = join_nearby_pieces(
        points_to_pieces(points, [key_column]),
        triggered_pieces,
        expansion_m,
        longest_m=0,
        salted=True,
    )
    expanded_flags = (
        filter_within_distance(nearby_pairs, expansion_m)
        .selectExpr(key_column, "true AS in_expanded")
        .distinct()
    )
    mask_flags = locate_points(points, [key_column], analysis.mask).selectExpr(
        key_column, "true AS in_grown", "in_region AS in_mask"
    )
    return (
        points.select(key_column)
        .join(expanded_flags, key_column, "left")
        .join(mask_flags, key_column, "left")
        .fillna(False)
    )


def measure_candidates(analysis: Analysis) -> DataFrame:
    """Return the candidates with ``expanded_m``, the length of each road that lies within expanded segments."""
    candidates = analysis.candidates
    expansion_m = analysis.rules.expansion_m
    spans = with_span_within_distance(
        join_nearby_pieces(
            analysis.pieces,
            analysis.triggered.select(*ENDPOINT_COLUMNS),
            expansion_m,
            salted=True,
        ),
        expansion_m,
    )
    expanded_lengths = compute_covered_length(spans, FEATURE_KEY, "expanded_m")
    return candidates.join(expanded_lengths, list(FEATURE_KEY), "left").fillna(
        0, ["expanded_m"]
    )


def explain_candidate_decisions(analysis: Analysis) -> DataFrame:
    """Return the candidates with a ``kept`` flag and ``decision``, the reason each was kept or dropped."""
    return with_derived_columns(
        add_check_flags(
            analysis.judged, analysis.segments, meets=SegmentCheck("kept_as IS NULL")
        ),
        decision="coalesce(kept_as, IF(meets, 'unrelated', 'no_box_overlap'))",
        kept="kept_as IS NOT NULL",
    )


def find_supporting_triggers(analysis: Analysis) -> DataFrame:
    """Return one row per social or noise zone and trigger that supports its justification."""
    zones = analysis.zones.filter(is_in("justification", (SOCIAL, NOISE)))
    nearby_pairs = join_nearby_segments(
        zones, analysis.segments, analysis.rules, ["justification"]
    )
    supporting_pairs = nearby_pairs.filter(
        "counts AND (social OR noise) AND trigger_type = justification"
    )
    return aggregate_by(
        supporting_pairs,
        [*FEATURE_KEY, *TRIGGER_KEY, "justification"],
        on_own_road=f"max({_IS_SAME_ROAD})",
    )


def zone_runs(zones: DataFrame) -> DataFrame:
    """Explode zones to one row per contiguous run, with its ``geom``, endpoints and offsets along the road."""
    runs = with_derived_columns(zones, lines="geom.parts").selectExpr(
        "*", "posexplode(arrays_zip(runs, lines)) AS (run_no, run)"
    )
    return runs.selectExpr(
        *RUN_KEY,
        "name",
        "justification",
        "line_m",
        "run.runs.*",
        "get(runs, run_no + 1).from_m AS next_from_m",
        "run.lines[0] AS start",
        "element_at(run.lines, -1) AS end",
        "struct(geom.kind, geom.srid, array(run.lines) AS parts) AS geom",
    )


def find_open_gaps(zones: DataFrame, max_gap_m: float) -> DataFrame:
    """Return the gaps shorter than ``max_gap_m`` between consecutive runs of the same zone."""
    gaps = zone_runs(zones).selectExpr(
        *FEATURE_KEY,
        "run_no AS after_run",
        "name",
        "justification",
        "to_m AS from_m",
        "next_from_m AS to_m",
    )
    return with_derived_columns(gaps, gap_m="to_m - from_m").filter(
        f"gap_m < {double(max_gap_m)}"
    )


def find_sign_positions(zones: DataFrame, touch_m: float) -> DataFrame:
    """Return the lon/lat of run endpoints that neither touch another run nor close a loop."""
    runs = with_derived_columns(zone_runs(zones), run=_RUN_KEY_STRUCT)
    unpivot_endpoints_expr = (
        "stack(2, 'start', start, from_m, 'end', end, to_m) AS (run_end, at, at_m)"
    )
    open_runs = runs.filter(
        f"hypot(end.x - start.x, end.y - start.y) > {double(touch_m)}"
    )
    endpoint_counts = aggregate_by(
        open_runs.selectExpr("run", "justification", "line_m", unpivot_endpoints_expr),
        ["at"],
        n_ends="count(*)",
        own="any_value(struct(run, run_end, justification, line_m, at_m))",
    )
    # Coincident endpoints need no sign. Dropping them first keeps junctions of many runs out of the join.
    endpoints = materialize(endpoint_counts.filter("n_ends = 1").select("at", "own.*"))
    nearby_pairs = join_nearby_pieces(
        points_to_pieces(
            endpoints.select("run", "run_end", "at.*"), ["run", "run_end"]
        ),
        to_pieces(runs.selectExpr("run AS other_run", "geom"), ["other_run"]),
        touch_m,
        longest_m=0,
        salted=True,
    )
    dangling_endpoints = endpoints.join(
        filter_within_distance(nearby_pairs.filter("run != other_run"), touch_m),
        ["run", "run_end"],
        "left_anti",
    )
    mid_road_expr = f"least(at_m, line_m - at_m) > {double(MIN_STRETCH_M)} AS mid_road"
    sign_positions = reproject_points(
        dangling_endpoints, "at", METRIC_SRID, LONLAT_SRID, "lon", "lat"
    )
    return sign_positions.selectExpr(
        "run.*", "run_end", "justification", mid_road_expr, "lon", "lat"
    )


def assign_runs_to_areas(zones: DataFrame, touch_m: float) -> DataFrame:
    """Return each run with its ``length_m`` and ``area``, the minimum run key in its connected component."""
    runs = with_derived_columns(zone_runs(zones), node=node_id_expr(RUN_KEY))
    left_pieces, right_pieces = (
        to_pieces(runs.selectExpr(f"node AS {side}", "geom"), [side])
        for side in ("a", "b")
    )
    touching_pairs = filter_within_distance(
        join_nearby_pieces(left_pieces, right_pieces, touch_m, salted=True).filter(
            "a < b"
        ),
        touch_m,
    )
    edges = reduce_to_spanning_links(
        touching_pairs.selectExpr("a", "b", "x1 AS x", "y1 AS y")
    )
    labelled_runs = materialize(
        label_components(
            runs.selectExpr("node", *RUN_KEY, "to_m - from_m AS length_m"), edges
        )
    )
    return with_totals(
        labelled_runs, ["component"], member="node", area=f"min({_RUN_KEY_STRUCT})"
    ).select(*RUN_KEY, "length_m", "area")


def summarize_continuous_areas(runs: DataFrame, min_length_m: float) -> DataFrame:
    """Aggregate the output of ``assign_runs_to_areas`` by area, with counts, total length and a ``too_short`` flag."""
    aggregations = {
        "n_runs": "count(*)",
        "n_zones": "count(DISTINCT osm_id, sub)",
        "length_m": "sum(length_m)",
    }
    too_short_expr = f"length_m < {double(min_length_m)} AS too_short"
    return aggregate_by(runs, ["area"], **aggregations).selectExpr(
        "area.*", *aggregations, too_short_expr
    )


def summarize_zone_lengths(zones: DataFrame) -> DataFrame:
    """Aggregate zone counts and lengths by road class and justification, with subtotals labelled ``all``."""
    totals = zones.cube("highway", "justification").agg(
        count("*").alias("n_zones"),
        count_distinct("name").alias("n_names"),
        least(F.sum("length_m"), F.sum("line_m")).alias("zone_m"),
        F.sum("line_m").alias("road_m"),
    )
    return totals.fillna("all")


def draw_stratified_sample(zones: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` zones per justification by seeded hash, adding ``stratum_size`` and ``weight``.

    Spark applies the rank limit within each task first, so no single task has to sort an entire stratum.
    """
    order_by = f"xxhash64({seed:d}L, osm_id, sub), osm_id, sub"
    ranked = with_derived_columns(
        zones,
        draw=f"row_number() OVER (PARTITION BY justification ORDER BY {order_by})",
    )
    strata = aggregate_by(
        zones,
        ["justification"],
        stratum_size="count(*)",
        weight=f"count(*) / least(count(*), {sample_size})",
    )
    return ranked.filter(f"draw <= {sample_size}").join(strata, "justification")
