"""Road layouts that a planar analysis gets wrong: bridges, tunnels, divided roads, roundabouts and wide junctions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from calmroads.functions.planar import (
    with_perpendicular_span,
    with_span_within_distance,
    filter_within_distance,
)
from calmroads.functions.projection import to_metric
from calmroads.functions.shapes import make_vertex
from calmroads.functions.sql import with_derived_columns, double, aggregate_by, text
from calmroads.functions.tags import tag
from calmroads.model import Layers, union_tables
from calmroads.operators.crossings import find_crossing_edges
from calmroads.operators.keys import FEATURE_KEY, deduplicate_features
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    OTHER_ENDPOINT_COLUMNS,
    points_to_pieces,
    to_edges,
    to_measured_pieces,
    to_multilines,
    to_pieces,
    to_vertices,
    trim_pieces,
)
from calmroads.operators.proximity import distance_join, join_nearby_pieces
from calmroads.operators.spans import (
    MIN_STRETCH_M,
    compute_covered_length,
    merge_spans,
    incremental_coverage_expr,
)
from calmroads.plans.network import (
    label_road_components,
    find_junction_stops,
    build_network_roads,
)
from calmroads.plans.roads import ROAD_COLUMNS, select_eligible_lines, build_road_pieces
from calmroads.plans.triggers import (
    CROSSING_BRANCHES,
    TRIGGER_KEY,
    branch_filter_expr,
    build_triggers,
)
from calmroads.plans.zones import IS_RESIDENTIAL, Analysis
from calmroads.rules import GAP_FILL, NOISE, RESIDENTIAL, SOCIAL, DEFAULT_RULES, Rules
from calmroads.runtime import materialize, materialize_all

_OTHER_KEY = ("other_id", "other_sub")
PAIR_KEY = (*FEATURE_KEY, *_OTHER_KEY)
IS_NAMED_ONE_WAY = f"({tag('oneway')} = 'yes' AND name != '')"
# Output columns for the length added by each step of the junction-aware analysis, in step order.
STEP_LENGTH_COLUMNS = ("analysed_m", "approach_m", "structure_m", "opposite_m")

_KEY_COLUMNS = list(FEATURE_KEY)
_OTHER_KEY_ALIASES = ("osm_id AS other_id", "sub AS other_sub")
_IS_ORDERED_PAIR = "(osm_id < other_id OR (osm_id = other_id AND sub < other_sub))"
_GRADE_TAGS_STRUCT = (
    f"struct({tag('bridge')} != 'no' AS bridge, {tag('tunnel')} != 'no' AS tunnel,"
    f" coalesce({tag('layer')}, '0') AS layer)"
)
# Vertical level of a way: its layer tag if non-zero, otherwise 1 for a bridge, -1 for a tunnel and 0 at ground level.
_VERTICAL_LEVEL_EXPR = (
    f"coalesce(nullif(try_cast({tag('layer')} AS tinyint), 0),"
    f" CASE WHEN {tag('bridge')} != 'no' THEN 1 WHEN {tag('tunnel')} != 'no' THEN -1 ELSE 0 END)"
)
# Exceeds the width of any map in a single UTM zone, so offset levels never overlap.
_LEVEL_OFFSET_M = 4e6
# Justifications for main roads, highest priority first.
_REASONS = (SOCIAL, NOISE, GAP_FILL)


@dataclass(frozen=True)
class LayoutRules:
    """Distance thresholds for detecting road layouts."""

    # Two carriageways form a divided road if each stays within this gap of the other for at least alongside_m.
    carriageway_gap_m: float = 40.0
    alongside_m: float = 100.0
    # A zone that ends within this distance of a junction, per lane, is extended to the junction.
    approach_per_lane_m: float = 15.0
    # Maximum length of a multi-lane way that is treated as part of a junction.
    junction_link_m: float = 40.0


DEFAULT_LAYOUT = LayoutRules()


def find_grade_separated_crossings(lines: DataFrame) -> DataFrame:
    """Find pairs of lines that cross without a shared vertex, with the tag that explains the crossing."""
    pairs = find_crossing_edges(
        to_edges(lines, [*FEATURE_KEY, "edge_no", f"{_GRADE_TAGS_STRUCT} AS own"]),
        to_edges(
            lines,
            [
                *_OTHER_KEY_ALIASES,
                "edge_no AS other_edge_no",
                f"{_GRADE_TAGS_STRUCT} AS other",
            ],
            ends=OTHER_ENDPOINT_COLUMNS,
        ),
        _IS_ORDERED_PAIR,
    )
    explanation_expr = (
        "CASE WHEN own.bridge OR other.bridge THEN 'bridge' WHEN own.tunnel OR other.tunnel THEN 'tunnel'"
        " WHEN own.layer != other.layer THEN 'layer' ELSE 'unexplained' END"
    )
    return aggregate_by(
        with_derived_columns(pairs, explanation=explanation_expr),
        [*PAIR_KEY, "explanation"],
        n_crossings="count(*)",
    )


def find_dual_carriageways(
    one_way_roads: DataFrame, layout: LayoutRules = DEFAULT_LAYOUT
) -> DataFrame:
    """Find pairs of same-name one-way roads that run side by side in opposite directions, given metric coordinates."""
    gap_m = layout.carriageway_gap_m
    dx, dy = (
        f"try_element_at(flatten(geom.parts), -1).{axis} - get(flatten(geom.parts), 0).{axis}"
        for axis in "xy"
    )
    pieces = materialize(
        to_measured_pieces(
            with_derived_columns(one_way_roads, dx=dx, dy=dy),
            FEATURE_KEY,
            ["name", "dx", "dy"],
        )
    )
    other_pieces = pieces.selectExpr(
        *_OTHER_KEY_ALIASES,
        "name",
        "dx AS other_dx",
        "dy AS other_dy",
        *ENDPOINT_COLUMNS,
    )
    opposing_pairs = join_nearby_pieces(
        pieces, other_pieces, gap_m, on=["name"], salted=True
    ).filter("dx * other_dx + dy * other_dy < 0")
    parallel_lengths = compute_covered_length(
        with_span_within_distance(opposing_pairs, gap_m),
        [*PAIR_KEY, "name"],
        "length_m",
    )
    swapped_key = (
        f"struct(other_id AS osm_id, other_sub AS sub, {', '.join(_OTHER_KEY_ALIASES)})"
    )
    pairs = aggregate_by(
        with_derived_columns(
            parallel_lengths,
            forward=_IS_ORDERED_PAIR,
            pair=f"IF(forward, struct({', '.join(PAIR_KEY)}), {swapped_key})",
        ),
        ["pair", "name"],
        alongside_m="max(IF(forward, length_m, 0D))",
        other_alongside_m="max(IF(forward, 0D, length_m))",
    )
    qualifying_pairs = pairs.filter(
        f"least(alongside_m, other_alongside_m) >= {double(layout.alongside_m)}"
    )
    return qualifying_pairs.selectExpr("pair.*", "* EXCEPT (pair)")


def _label_step_spans(
    spans: DataFrame,
    step_column: str,
    start_expr: str = "from_m",
    end_expr: str = "to_m",
) -> DataFrame:
    """Label spans with their step. Each keeps the ``reason`` of its source zone, as an index into ``_REASONS``."""
    bounds = (f"{start_expr} AS from_m", f"{end_expr} AS to_m")
    return spans.selectExpr(
        *FEATURE_KEY,
        f"{STEP_LENGTH_COLUMNS.index(step_column)} AS step",
        "reason",
        *bounds,
    )


def _classify_roads(lines: DataFrame, layout: LayoutRules) -> DataFrame:
    """Build network roads with ``is_one_way``, ``lanes``, their vertical level (``storey``) and ``structure`` type."""
    tag_exprs = (
        f"{_VERTICAL_LEVEL_EXPR} AS storey",
        f"{IS_NAMED_ONE_WAY} AS is_one_way",
        f"{tag('junction')} AS junction",
        f"greatest(try_cast({tag('lanes')} AS int), 1) AS lanes",
    )
    structure_expr = (
        "CASE WHEN junction IN ('roundabout', 'circular') THEN 'roundabout'"
        f" WHEN storey != 0 AND NOT {IS_RESIDENTIAL} THEN 'elevated'"
        f" WHEN lanes > 1 AND line_m <= {double(layout.junction_link_m)} THEN 'link' END"
    )
    return with_derived_columns(
        build_network_roads(lines, [*ROAD_COLUMNS, *tag_exprs]),
        structure=structure_expr,
    )


def _assign_trigger_levels(layers: Layers, rules: Rules) -> DataFrame:
    """Assign each trigger a vertical level (``storey``): that of its way for a crossing, otherwise ground level.

    Where ways pass over each other at a crossing, the way that shares a vertex with the crossing takes precedence.
    """
    highways = deduplicate_features(
        layers.lines.filter("highway != 'crossing'")
    ).selectExpr(f"{_VERTICAL_LEVEL_EXPR} AS storey", "geom")
    triggers, ways = materialize_all(build_triggers(layers, rules), to_metric(highways))
    vertex_pieces = with_derived_columns(
        points_to_pieces(to_vertices(ways, ["storey"]), ["storey"]), is_vertex="true"
    )
    pieces = vertex_pieces.union(
        with_derived_columns(to_pieces(ways, ["storey"]), is_vertex="false")
    )
    crossings = triggers.filter(branch_filter_expr(CROSSING_BRANCHES))
    candidates = distance_join(
        pieces,
        crossings,
        rules.touch_m,
        [*TRIGGER_KEY, "storey", "is_vertex"],
        salted=True,
    )
    nearest_level_expr = "min_by(storey, struct(round(distance_m, 2), NOT is_vertex, abs(storey), storey))"
    return triggers.join(
        aggregate_by(candidates, TRIGGER_KEY, storey=nearest_level_expr),
        list(TRIGGER_KEY),
        "left",
    ).fillna(0, ["storey"])


def _offset_by_level(layer: DataFrame) -> DataFrame:
    """Translate geometries along x by their vertical level, so that a single analysis never matches across levels."""
    shifted_vertex = make_vertex(f"v.x + storey * {double(_LEVEL_OFFSET_M)}", "v.y")
    parts_expr = (
        f"transform(geom.parts, part -> transform(part, v -> {shifted_vertex}))"
    )
    return layer.selectExpr(
        "* EXCEPT (geom, storey)",
        f"struct(geom.kind, geom.srid, {parts_expr} AS parts) AS geom",
    )


def _clip_to_spans(
    pieces: DataFrame, spans: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Clip measured pieces to the spans of their road, keeping ``columns`` from either input."""
    joined = pieces.join(
        spans.withColumnsRenamed({"from_m": "start_m", "to_m": "end_m"}), _KEY_COLUMNS
    )
    return trim_pieces(
        with_derived_columns(
            joined, from_m="greatest(start_m, m1)", to_m="least(end_m, m2)"
        ).filter("from_m < to_m"),
        columns,
    )


def _find_opposite_spans(
    carriageway_pairs: DataFrame,
    pieces: DataFrame,
    spans: DataFrame,
    layout: LayoutRules,
) -> DataFrame:
    """Project the spans of each carriageway onto the opposite carriageway."""
    gap_m = layout.carriageway_gap_m
    zoned_pieces = _clip_to_spans(
        pieces,
        spans.join(carriageway_pairs, _KEY_COLUMNS, "left_semi"),
        [*_OTHER_KEY_ALIASES, "reason"],
    )
    target_pieces, zoned_pieces = materialize_all(
        pieces.join(carriageway_pairs, _KEY_COLUMNS),
        zoned_pieces.select(*_OTHER_KEY, "reason", *ENDPOINT_COLUMNS),
    )
    projected_spans = with_perpendicular_span(
        filter_within_distance(
            join_nearby_pieces(
                target_pieces, zoned_pieces, gap_m, on=_OTHER_KEY, salted=True
            ),
            gap_m,
        )
    )
    # Merge across the small gaps between projected spans on the outside of a bend.
    return _label_step_spans(
        merge_spans(projected_spans, [*FEATURE_KEY, "reason"], bridge_m=gap_m),
        "opposite_m",
    )


def _find_approach_spans(
    stops: DataFrame, spans: DataFrame, layout: LayoutRules
) -> DataFrame:
    """Find the short spans between the end of a zone and a junction on the same road."""
    is_near_junction = f"greatest(from_m - at_m, at_m - to_m) BETWEEN 0 AND lanes * {double(layout.approach_per_lane_m)}"
    return _label_step_spans(
        spans.join(stops, _KEY_COLUMNS).filter(is_near_junction),
        "approach_m",
        "least(at_m, to_m)",
        "greatest(at_m, from_m)",
    )


def _find_structure_spans(
    roads: DataFrame, stops: DataFrame, spans: DataFrame, rules: Rules
) -> DataFrame:
    """Return full-length spans for roundabouts that touch a zone and for other structures between two zones."""
    tolerance = double(MIN_STRETCH_M)
    zoned_stops = stops.join(spans, _KEY_COLUMNS).filter(
        f"at_m >= from_m - {tolerance} AND at_m <= to_m + {tolerance}"
    )
    structure_ways = label_road_components(
        roads.filter("structure IS NOT NULL"), on=["structure"]
    )
    junction_contacts = stops.select(*FEATURE_KEY, "node").join(
        aggregate_by(zoned_stops, ["node"], reason="min(reason)"), "node"
    )
    zone_contacts = structure_ways.join(
        union_tables([junction_contacts, spans.select(*FEATURE_KEY, "reason")]),
        _KEY_COLUMNS,
    )
    candidates = aggregate_by(
        zone_contacts,
        ["component", "structure"],
        n_junctions="count(DISTINCT node)",
        reason="min(reason)",
    )
    zoned_structures = candidates.join(
        aggregate_by(structure_ways, ["component"], total_m="sum(line_m)"), "component"
    ).filter(
        f"structure = 'roundabout' OR (n_junctions >= 2 AND total_m < {double(2 * rules.closing_m)})"
    )
    return _label_step_spans(
        structure_ways.join(
            zoned_structures.select("component", "reason"), "component"
        ),
        "structure_m",
        "0D",
        "line_m",
    )


def _build_zone_geometries(pieces: DataFrame, spans: DataFrame) -> DataFrame:
    """Build one multi-line per road from the union of its spans, with the incremental length added by each step."""
    coverage_exprs = {
        name: f"{incremental_coverage_expr(FEATURE_KEY, f'step <= {step}')} - {incremental_coverage_expr(FEATURE_KEY, f'step < {step}')}"
        for step, name in enumerate(STEP_LENGTH_COLUMNS)
    }
    length_exprs = {name: f"abs(round(sum({name}), 6))" for name in STEP_LENGTH_COLUMNS}
    top_reason_expr = f"min(IF(to_m - from_m >= {double(MIN_STRETCH_M)}, reason, {len(_REASONS) - 1}))"
    step_lengths = aggregate_by(
        with_derived_columns(spans, **coverage_exprs),
        FEATURE_KEY,
        reason=top_reason_expr,
        **length_exprs,
    )
    lines = to_multilines(
        _clip_to_spans(pieces, merge_spans(spans, FEATURE_KEY), ROAD_COLUMNS),
        ROAD_COLUMNS,
    ).join(step_lengths, _KEY_COLUMNS)
    justification_expr = f"IF({IS_RESIDENTIAL}, {text(RESIDENTIAL)}, array({', '.join(map(text, _REASONS))})[reason])"
    return with_derived_columns(lines, justification=justification_expr).drop("reason")


def junction_aware_zones(
    layers: Layers, rules: Rules = DEFAULT_RULES, layout: LayoutRules = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute zones that account for the road layout, with the length contributed by each of four steps.

    1. ``analysed_m``: the base analysis, with each vertical level isolated. Ground-level triggers do not affect a
       bridge or tunnel, and a crossing on one does not affect the roads above or below.
    2. ``approach_m``: a zone that ends just before a junction is extended to it, further on roads with more lanes.
    3. ``structure_m``: a roundabout is zoned entirely or not at all. A bridge, a tunnel or a link inside a multi-lane
       junction is zoned when it connects two zones.
    4. ``opposite_m``: zones are mirrored to the opposite carriageway of a divided road, before and after steps 2 and 3.

    A main road takes the highest-priority justification among its own zones and the zones extended onto it.
    """
    roads = _classify_roads(select_eligible_lines(layers.lines, rules), layout)
    pieces, stops, pairs = materialize_all(
        build_road_pieces(roads),
        find_junction_stops(roads).join(
            roads.select(*FEATURE_KEY, "lanes"), _KEY_COLUMNS
        ),
        find_dual_carriageways(roads.filter("is_one_way"), layout).select(*PAIR_KEY),
    )
    symmetric_pairs = pairs.union(pairs.select(*_OTHER_KEY, *FEATURE_KEY))
    zones = Analysis(
        _offset_by_level(roads),
        _offset_by_level(_assign_trigger_levels(layers, rules)),
        rules,
    ).zones
    reason_expr = f"CASE justification WHEN {text(SOCIAL)} THEN 0 WHEN {text(NOISE)} THEN 1 ELSE 2 END AS reason"

    spans = _label_step_spans(
        zones.selectExpr(*FEATURE_KEY, reason_expr, "inline(runs)"), "analysed_m"
    )
    spans = materialize(
        spans.union(_find_opposite_spans(symmetric_pairs, pieces, spans, layout))
    )
    approaches = materialize(_find_approach_spans(stops, spans, layout))
    extensions = materialize(
        approaches.union(
            _find_structure_spans(roads, stops, spans.union(approaches), rules)
        )
    )
    mirrored_extensions = _find_opposite_spans(
        symmetric_pairs, pieces, extensions, layout
    )
    return _build_zone_geometries(
        pieces, materialize(union_tables([spans, extensions, mirrored_extensions]))
    )
