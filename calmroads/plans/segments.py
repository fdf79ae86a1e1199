"""Build and query segments. A segment is the intersection of one road with one trigger's buffer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from calmroads.functions.planar import (
    EPSILON_M,
    edges_within_distance,
    filter_within_distance,
)
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    bboxes_intersect,
    expand_bbox_columns,
    with_bbox,
)
from calmroads.functions.sql import with_derived_columns, double, aggregate_by, text
from calmroads.model import union_tables
from calmroads.operators.boxes import OTHER_PREFIX, even_box_join
from calmroads.operators.grid import (
    cell_index_expr,
    semi_join_cells,
    explode_boxes_to_cells,
)
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    MEASURED_PIECE_COLUMNS,
    OTHER_ENDPOINT_COLUMNS,
    MAX_PIECE_LENGTH_M,
    expanded_piece_bbox_exprs,
    piece_bbox_aggregates,
    to_pieces,
    trim_pieces,
)
from calmroads.operators.proximity import (
    CELL_M,
    clip_to_buffers,
    distance_join,
    join_nearby_pieces,
)
from calmroads.operators.spans import MIN_STRETCH_M, preaggregate_spans, merge_spans
from calmroads.plans.triggers import TRIGGER_KEY, explode_by_trigger_type
from calmroads.rules import NOISE, SOCIAL, DEFAULT_RULES, Rules

SEGMENT_KEY = (*FEATURE_KEY, *TRIGGER_KEY)
SEGMENT_COLUMNS = (*SEGMENT_KEY, "name", "trigger_type")
IS_SOCIAL, IS_NOISE = (f"trigger_type = {text(kind)}" for kind in (SOCIAL, NOISE))

# Whether the full bounding boxes of a line and a segment intersect. This is a business rule, not an optimisation:
# a nearby segment does not count if the bounding boxes are disjoint.
SEGMENT_BBOX_INTERSECTS = bboxes_intersect(OTHER_PREFIX)

_BOX_CELL_M = 2000.0
_OTHER_SEGMENT_EXPRS = (
    "osm_id AS other_id",
    "sub AS other_sub",
    *TRIGGER_KEY,
    "trigger_type",
    *expand_bbox_columns(EPSILON_M, OTHER_PREFIX),
)


def join_roads_to_triggers(
    pieces: DataFrame, triggers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pair each road with every trigger whose buffer it intersects, with ``distance_m``. Expects checkpointed pieces."""
    pair_columns = [*SEGMENT_KEY, "highway", "trigger_type"]
    return distance_join(
        explode_by_trigger_type(pieces, rules),
        triggers,
        "radius_m",
        pair_columns,
        on=["trigger_type"],
        salted=True,
    )


def compute_triggered_spans(
    pieces: DataFrame, triggers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clip checkpointed road pieces to each trigger's buffer and return the unmerged spans."""
    return clip_to_buffers(
        explode_by_trigger_type(pieces, rules),
        triggers,
        "radius_m",
        on=["trigger_type"],
        salted=True,
    )


def measure_segments(spans: DataFrame) -> DataFrame:
    """Return one row per segment with its merged span count, start and end offsets along the road, and length."""
    return aggregate_by(
        merge_spans(spans, SEGMENT_KEY, MIN_STRETCH_M, ["name", "trigger_type"]),
        SEGMENT_COLUMNS,
        n_stretches="CAST(count(*) AS int)",
        from_m="min(from_m)",
        to_m="max(to_m)",
        length_m="sum(to_m - from_m)",
    )


def build_segment_pieces(spans: DataFrame) -> DataFrame:
    """Return the segments as measured pieces, each with its source road ``piece``.

    Pieces that add no coverage to their segment are dropped; the rest may overlap. Every row has the bounding box of
    its whole segment, and ``is_first`` marks one row per segment.
    """
    window_prefix = f"PARTITION BY {', '.join(SEGMENT_KEY)} ORDER BY m1, m2 DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    pieces = with_derived_columns(
        trim_pieces(
            spans,
            [
                *SEGMENT_COLUMNS,
                "highway",
                f"struct({', '.join(MEASURED_PIECE_COLUMNS)}) AS piece",
            ],
        ),
        **piece_bbox_aggregates(f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"),
        covered_m=f"max(m2) OVER ({window_prefix} 1 PRECEDING)",
    )
    return (
        with_derived_columns(pieces, is_first="covered_m IS NULL")
        .filter("is_first OR m2 > covered_m")
        .drop("covered_m")
    )


def segments_to_spans(segments: DataFrame) -> DataFrame:
    """Convert segments to spans of their source road pieces."""
    return segments.selectExpr(*FEATURE_KEY, "piece.*", "m1 AS from_m", "m2 AS to_m")


def build_triggered_pieces(spans: DataFrame) -> DataFrame:
    """Return the road pieces covered by any span, pre-aggregated so that overlapping triggers do not multiply rows."""
    return trim_pieces(
        preaggregate_spans(spans, [*FEATURE_KEY, *MEASURED_PIECE_COLUMNS]), FEATURE_KEY
    )


class SegmentCheck(NamedTuple):
    """An existence check between lines filtered by ``asked`` and segments filtered by ``among``.

    A line passes if its bounding box intersects that of any such segment; ``any_box`` disables this condition.
    ``reach_m`` also requires the segment to be within that distance, and ``same_name`` requires equal road names.
    """

    asked: str = "true"
    among: str = "true"
    reach_m: float | None = None
    same_name: bool = False
    any_box: bool = False


def add_own_segment_flags(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``own_social`` and ``own_noise``: whether a segment of that type on the same road overlaps a line's ``runs``.

    Such a segment is at distance zero and its bounding box intersects the line's, so most checks need no geometry.
    """
    spans = segments.selectExpr(
        *FEATURE_KEY, "trigger_type", "m1 AS from_m", "m2 AS to_m"
    )
    preaggregated = preaggregate_spans(spans, [*FEATURE_KEY, "trigger_type"])
    spans_by_road = aggregate_by(
        preaggregated,
        FEATURE_KEY,
        own="collect_list(struct(trigger_type, from_m, to_m))",
    )
    overlaps = (
        "exists(runs, run -> run.from_m <= span.to_m AND span.from_m <= run.to_m)"
    )
    flags = (
        f"exists(own, span -> span.trigger_type = {text(trigger_type)} AND {overlaps}) IS TRUE AS {name}"
        for name, trigger_type in (("own_social", SOCIAL), ("own_noise", NOISE))
    )
    return lines.join(
        spans_by_road.hint("merge"), list(FEATURE_KEY), "left"
    ).selectExpr(*lines.columns, *flags)


def _explode_by_check(
    df: DataFrame, checks: dict[str, SegmentCheck], filter_field: str
) -> DataFrame:
    """Emit each row once per check whose ``filter_field`` predicate it meets, with the settings and ``label`` join key."""
    check_structs = (
        f"struct(({getattr(check, filter_field)}) AS applies, {text(name)} AS test, {double(check.reach_m or 0)} AS reach_m,"
        f" {check.any_box} AS any_box, IF({check.same_name}, name, '') AS label)"
        for name, check in checks.items()
    )
    return df.selectExpr("*", f"inline(array({', '.join(check_structs)}))").filter(
        "applies AND label IS NOT NULL"
    )


def find_passed_checks(
    lines: DataFrame, segments: DataFrame, checks: dict[str, SegmentCheck]
) -> DataFrame:
    """Return each metric line's key with each check it passes (``test``), at most once per piece or grid cell.

    All checks share one semi join. The trigger key is dropped before the join, so coincident segments count once.
    """
    distance_checks = {
        name: check for name, check in checks.items() if check.reach_m is not None
    }
    bbox_checks = {
        name: check for name, check in checks.items() if check.reach_m is None
    }
    lines_with_bbox = with_bbox(lines)
    other_bbox_columns = [OTHER_PREFIX + column for column in BBOX_COLUMNS]
    probe_columns = [*FEATURE_KEY, *BBOX_COLUMNS, "test", "label"]
    target_columns = [
        "test",
        "label",
        "any_box",
        *expand_bbox_columns(EPSILON_M, OTHER_PREFIX),
    ]
    probes = []
    targets = []
    join_condition = f"(any_box OR {SEGMENT_BBOX_INTERSECTS})"
    if distance_checks:
        pieces = to_pieces(
            _explode_by_check(lines_with_bbox, distance_checks, "asked"), probe_columns
        )
        probes.append(
            with_derived_columns(
                pieces,
                **{
                    f"cell_{axis}": cell_index_expr(f"({axis}1 + {axis}2) / 2", CELL_M)
                    for axis in "xy"
                },
            )
        )
        segment_pieces = _explode_by_check(
            segments, distance_checks, "among"
        ).selectExpr(*target_columns, "reach_m", *ENDPOINT_COLUMNS)
        segment_pieces = explode_boxes_to_cells(
            segment_pieces,
            expanded_piece_bbox_exprs(f"reach_m + {double(MAX_PIECE_LENGTH_M / 2)}"),
            CELL_M,
        )
        targets.append(
            segment_pieces.withColumnsRenamed(
                dict(zip(ENDPOINT_COLUMNS, OTHER_ENDPOINT_COLUMNS))
            )
        )
        join_condition += (
            f" AND IF(reach_m IS NULL, true, {edges_within_distance('reach_m')})"
        )
    if bbox_checks:
        probes.append(
            explode_boxes_to_cells(
                _explode_by_check(lines_with_bbox, bbox_checks, "asked").select(
                    *probe_columns
                ),
                BBOX_COLUMNS,
                _BOX_CELL_M,
            )
        )
        segment_bboxes = _explode_by_check(
            segments.filter("is_first"), bbox_checks, "among"
        ).selectExpr(*target_columns)
        targets.append(
            explode_boxes_to_cells(segment_bboxes, other_bbox_columns, _BOX_CELL_M)
        )
    passed = semi_join_cells(
        union_tables(probes), union_tables(targets), ["test", "label"], join_condition
    )
    return passed.select(*FEATURE_KEY, "test")


def add_check_flags(
    lines: DataFrame, segments: DataFrame, **checks: SegmentCheck
) -> DataFrame:
    """Add one boolean column per check to checkpointed metric lines. It is false where the check does not apply."""
    flags = {name: f"max(test = {text(name)})" for name in checks}
    passed = aggregate_by(
        find_passed_checks(lines, segments, checks), FEATURE_KEY, **flags
    )
    return lines.join(passed.hint("merge"), list(FEATURE_KEY), "left").fillna(
        False, list(checks)
    )


def join_nearby_segments(
    lines: DataFrame,
    segments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Join pieces of metric lines to the segment pieces within any of the rule distances.

    Each row identifies the line and the segment (its road as ``other_id, other_sub``) and has four flags: ``counts``
    for the bounding box rule, and ``social``, ``noise`` and ``touches`` for the three distances, ignoring that rule.
    """
    max_distance_m = rules.reach_m
    pieces = to_pieces(with_bbox(lines), [*FEATURE_KEY, *columns, *BBOX_COLUMNS])
    pairs = join_nearby_pieces(
        pieces,
        segments.selectExpr(*_OTHER_SEGMENT_EXPRS, *ENDPOINT_COLUMNS),
        max_distance_m,
        salted=True,
    )
    return with_derived_columns(
        filter_within_distance(pairs, max_distance_m),
        counts=SEGMENT_BBOX_INTERSECTS,
        social=f"trigger_type = {text(SOCIAL)} AND distance_m <= {double(rules.social_m)}",
        noise=f"trigger_type = {text(NOISE)} AND distance_m <= {double(rules.noise_m)}",
        touches=f"distance_m <= {double(rules.touch_m)}",
    )


def join_same_name_segments(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each metric line to the segments with the same road name and an intersecting bounding box.

    The join key combines the name with the grid cell, so even a name shared by a tenth of all streets is not a hot key.
    """
    line_bboxes = with_bbox(lines).select(*FEATURE_KEY, "name", *BBOX_COLUMNS)
    return even_box_join(
        line_bboxes,
        segments.filter("is_first").selectExpr(*_OTHER_SEGMENT_EXPRS, "name"),
        _BOX_CELL_M,
        on=["name"],
    )
