"""Select the roads that are eligible for the analysis."""

from pyspark.sql import DataFrame

from calmroads.functions.projection import (
    WEB_MERCATOR_SRID,
    to_metric,
    with_lonlat_bbox,
)
from calmroads.functions.shapes import BBOX_COLUMNS, with_bbox
from calmroads.functions.sql import with_derived_columns, is_in
from calmroads.functions.tags import is_eligible, is_slow, tag
from calmroads.operators.keys import FEATURE_KEY, deduplicate_features
from calmroads.operators.pieces import to_measured_pieces
from calmroads.plans.layers import build_lines, resolve_ways
from calmroads.rules import DEFAULT_RULES, Rules

ROAD_COLUMNS = (*FEATURE_KEY, "highway", "name")


def filter_road_classes(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the lines whose road class is eligible for a zone."""
    return lines.filter(is_in("highway", rules.road_classes))


def exclude_low_speed(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop the lines that are already low-speed. A missing or unparseable speed does not count as low-speed."""
    return lines.filter(f"NOT {is_slow(rules)}")


def select_road_class_lines(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated lines in the configured road classes, with an ``is_slow`` flag and no reprojection."""
    return deduplicate_features(
        with_derived_columns(filter_road_classes(lines, rules), is_slow=is_slow(rules))
    )


def select_eligible_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return deduplicated lines in the configured road classes that are not low-speed, with no reprojection."""
    return deduplicate_features(
        exclude_low_speed(filter_road_classes(lines, rules), rules)
    )


def relevant_roads(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, for_storing: bool = False
) -> DataFrame:
    """Return the eligible roads projected to metres: ``osm_id, sub, highway, name, geom``.

    ``for_storing`` adds a lon/lat bounding box, derived from the stored lines to avoid reprojecting every vertex.
    """
    roads = exclude_low_speed(filter_road_classes(lines, rules), rules).select(
        *ROAD_COLUMNS, "geom"
    )
    if for_storing:
        roads = with_lonlat_bbox(with_bbox(roads), WEB_MERCATOR_SRID).drop(
            *BBOX_COLUMNS
        )
    # Deduplicate last, so that the roads are still partitioned by key when they are split into pieces.
    return deduplicate_features(to_metric(roads))


def filter_eligible_ways(ways: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the ways that are tagged as eligible roads."""
    return ways.filter(is_eligible(rules, tag("highway")))


def build_roads_from_ways(
    ways: DataFrame, nodes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the same result as ``relevant_roads`` directly from current elements, resolving only eligible ways."""
    return to_metric(
        build_lines(resolve_ways(filter_eligible_ways(ways, rules), nodes)).select(
            *ROAD_COLUMNS, "geom"
        )
    )


def build_road_pieces(roads: DataFrame) -> DataFrame:
    """Split metric roads into measured pieces, each with its road's key, class and name."""
    return to_measured_pieces(roads, FEATURE_KEY, ["highway", "name"])
