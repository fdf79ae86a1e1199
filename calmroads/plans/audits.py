"""Data quality checks and profiling of the input geometry, tags and editors."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from calmroads.functions.projection import lonlat_position, to_metric
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    has_geometry,
    length,
    sum_over_edges,
    vertex_count,
    with_bbox,
)
from calmroads.functions.sql import (
    with_derived_columns,
    double,
    is_in,
    aggregate_by,
    text,
)
from calmroads.functions.tags import HAS_TAGS, is_eligible, classify_maxspeed, tag
from calmroads.model import ELEMENT_TYPES, LAYER_KINDS, Elements, Layers
from calmroads.operators.crossings import find_self_crossings
from calmroads.operators.keys import FEATURE_KEY, LAYER_FEATURE
from calmroads.plans.roads import select_road_class_lines
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.sources.schemas import TAG_COLUMNS

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# With this many counters, the error in a name's count is below 0.03 percent of the total count.
_NAME_COUNTERS = 10_000


def summarize_layers(layers: Layers) -> DataFrame:
    """Return the row, feature, object and vertex counts of each layer, and its bounding box in degrees."""
    features = aggregate_by(
        with_bbox(layers.stacked()),
        LAYER_FEATURE,
        n_rows="count(*)",
        n_vertices=f"max({vertex_count()})",
        **{column: f"max({column})" for column in BBOX_COLUMNS},
    )
    (west, south), (east, north) = lonlat_position(
        "min(xmin)", "min(ymin)"
    ), lonlat_position("max(xmax)", "max(ymax)")
    return aggregate_by(
        features,
        ["layer"],
        n_rows="sum(n_rows)",
        n_features="count(*)",
        n_objects="count(DISTINCT osm_id)",
        n_without_geometry="count_if(n_vertices = 0)",
        n_vertices="sum(n_vertices)",
        west=west,
        south=south,
        east=east,
        north=north,
    )


def geometry_faults(layers: Layers) -> DataFrame:
    """Return one row per feature and geometry ``fault``, counted in ``n_cases``. Checks use the stored coordinates."""
    features = (
        layers.stacked()
        .select(*LAYER_FEATURE, "geom")
        .dropDuplicates(list(LAYER_FEATURE))
    )
    fault_count_exprs = {
        "no_geometry": f"IF({has_geometry()}, 0L, 1L)",
        "repeated_vertex": sum_over_edges("geom.parts", "IF({a} = {b}, 1L, 0L)", "0L"),
        "collapsed": "size(filter(geom.parts, part -> size(part) > 1 AND forall(part, v -> v = part[0])))",
    }
    map_entries = ", ".join(
        f"{text(fault)}, {count_expr}"
        for fault, count_expr in fault_count_exprs.items()
    )
    basic_faults = features.selectExpr(
        *LAYER_FEATURE, f"explode(map({map_entries})) AS (fault, n_cases)"
    ).filter("n_cases > 0")
    crossings = find_self_crossings(features, LAYER_FEATURE)
    return basic_faults.unionByName(
        aggregate_by(
            crossings, LAYER_FEATURE, fault="'self_crossing'", n_cases="count(*)"
        )
    )


def classify_road_eligibility(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each line with the ``outcome`` of the road class and speed rules, and an ``eligible`` flag."""
    outcome_expr = (
        f"CASE WHEN highway IS NULL THEN 'not_a_road' WHEN NOT {is_in('highway', rules.road_classes)}"
        f" THEN 'other_class' ELSE {classify_maxspeed('maxspeed', rules)} END"
    )
    classified = with_derived_columns(
        lines,
        maxspeed=tag("maxspeed"),
        outcome=outcome_expr,
        eligible=f"{is_eligible(rules)} IS TRUE",
    )
    return classified.select(
        *FEATURE_KEY, "highway", "maxspeed", "outcome", "eligible"
    ).distinct()


def profile_maxspeed_values(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the classification, road count and length for each ``maxspeed`` value on the configured road classes."""
    value_stats = aggregate_by(
        to_metric(
            select_road_class_lines(
                with_derived_columns(lines, maxspeed=tag("maxspeed")).filter(
                    "maxspeed IS NOT NULL"
                ),
                rules,
            )
        ),
        ["maxspeed"],
        outcome=classify_maxspeed("maxspeed", rules),
        n_roads="count(*)",
        n_primary="count_if(highway = 'primary')",
        length_m=f"coalesce(sum({length()}), 0D)",
        example_osm_id="min(osm_id)",
    )
    total_roads = select_road_class_lines(lines, rules).selectExpr("count(*)").scalar()
    return value_stats.withColumn("road_share", col("n_roads") / total_roads)


def _get_accepted_values(layer_kind: str, rules: Rules) -> dict[str, tuple[str, ...]]:
    """Return the tag values that the rules match on a layer, by tag key."""
    accepted: dict[str, tuple[str, ...]] = {}
    if layer_kind != "polygon":
        accepted["highway"] = (
            *(rules.road_classes if layer_kind == "line" else ()),
            "crossing",
        )
        accepted["crossing"] = accepted["crossing_ref"] = rules.crossing_kinds
    if layer_kind != "line":
        accepted["amenity"] = (*rules.facility_amenities, "social_facility")
        accepted["social_facility:for"] = rules.facility_audiences
        accepted["leisure"] = rules.facility_leisure
        accepted["building"] = rules.home_buildings
    return accepted


def find_near_miss_tags(layers: Layers, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find tags that fail the rules only because of case, whitespace or ``;`` lists, and add a ``suggested_value``."""

    def explode_rule_tags(layer_kind: str, layer: DataFrame) -> DataFrame:
        entries = ", ".join(
            f"struct({text(key)} AS tag_key, {key if key in TAG_COLUMNS[layer_kind] else tag(key)} AS tag_value,"
            f" array({', '.join(map(text, values))}) AS accepted)"
            for key, values in _get_accepted_values(layer_kind, rules).items()
        )
        return layer.selectExpr(*FEATURE_KEY, f"inline(array({entries}))")

    normalized_item = f"translate(btrim(item, ' \\t\\r\\n'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    items_expr = f"transform(split(tag_value, ';'), item -> {normalized_item})"
    suggestion_expr = f"get(filter({items_expr}, item -> array_contains(accepted, item)), 0) AS suggested_value"
    unmatched = (
        Layers(*map(explode_rule_tags, LAYER_KINDS, layers))
        .stacked()
        .filter("NOT array_contains(accepted, tag_value)")
    )
    return (
        unmatched.selectExpr(*LAYER_FEATURE, "tag_key", "tag_value", suggestion_expr)
        .dropna()
        .distinct()
    )


def find_frequent_names(roads: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find names used by at least about ``min_share`` of the named roads, in one pass with a fixed-size sketch."""
    top_k_expr = (
        f"approx_top_k(name, {int(1 / min_share) + 1}, {_NAME_COUNTERS}) AS top"
    )
    sketch = roads.filter("name IS NOT NULL").selectExpr(
        "count(*) AS n_named", top_k_expr
    )
    name_counts = sketch.selectExpr("n_named", "inline(top) AS (name, approx_roads)")
    return name_counts.filter(f"approx_roads >= n_named * {double(min_share)}").select(
        "name", "n_named", "approx_roads"
    )


def profile_tags(elements: Elements) -> DataFrame:
    """Return the usage count, maximum value length and approximate cardinality per element type and tag key."""
    return aggregate_by(
        elements.stacked().selectExpr(
            "element_type", "explode(tags) AS (tag_key, value)"
        ),
        ["element_type", "tag_key"],
        n_elements="count(*)",
        max_length="max(char_length(value))",
        # Values are hashed first because the sketch would skip empty strings.
        approx_values=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_SKETCH_BITS}))",
    )


def summarize_editor_activity(elements: Elements) -> DataFrame:
    """Count the elements last edited by each ``uid``, with the time range of the edits and the share of all nodes."""
    editors = aggregate_by(
        elements.stacked().filter("uid IS NOT NULL"),
        ["uid"],
        **{
            f"n_{element_type}s": f"count_if(element_type = {text(element_type)})"
            for element_type in ELEMENT_TYPES
        },
        n_tagged_nodes=f"count_if(element_type = 'node' AND {HAS_TAGS})",
        n_speed_tags=f"count_if(element_type = 'way' AND {tag('maxspeed')} IS NOT NULL)",
        oldest_edit="min(edited_at)",
        newest_edit="max(edited_at)",
    )
    return editors.withColumn(
        "node_share",
        try_divide("n_nodes", elements.nodes.selectExpr("count(*)").scalar()),
    )
