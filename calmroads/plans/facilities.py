"""Reports on triggers and their spatial relationship to roads."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from calmroads.functions.planar import EPSILON_M
from calmroads.functions.projection import to_metric
from calmroads.functions.shapes import has_geometry, length, with_bbox
from calmroads.functions.sql import (
    with_derived_columns,
    double,
    is_in,
    aggregate_by,
    text,
)
from calmroads.functions.tags import is_facility, tag
from calmroads.model import Layers
from calmroads.operators.components import label_components, node_id_expr
from calmroads.operators.grid import cell_index_expr
from calmroads.operators.keys import FEATURE_KEY, deduplicate_features
from calmroads.operators.pieces import to_pieces
from calmroads.operators.proximity import distance_join
from calmroads.operators.spans import preaggregate_spans, incremental_coverage_expr
from calmroads.operators.totals import group_totals, join_totals, with_totals
from calmroads.plans.roads import (
    select_road_class_lines,
    relevant_roads,
    build_road_pieces,
)
from calmroads.plans.segments import SEGMENT_KEY, compute_triggered_spans
from calmroads.plans.triggers import (
    FACILITY_BRANCHES,
    HOME_BRANCHES,
    KIND_COUNT_AGGREGATES,
    SOCIAL_BRANCHES,
    TRIGGER_KEY,
    build_triggers,
)
from calmroads.rules import NOISE, SOCIAL, DEFAULT_RULES, Rules
from calmroads.runtime import materialize, materialize_all

_TRIGGER_KEY_STRUCT = f"struct({', '.join(TRIGGER_KEY)})"
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_facility_protection(
    layers: Layers, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each facility and crossing, count the nearby roads that are already slow and those that are not."""
    road_columns = [*FEATURE_KEY, "highway", "is_slow"]
    pieces, triggers = materialize_all(
        to_pieces(
            to_metric(select_road_class_lines(layers.lines, rules)), road_columns
        ),
        build_triggers(layers, rules, SOCIAL_BRANCHES),
    )
    class_rank_expr = (
        f"array_position(array({', '.join(map(text, rules.road_classes))}), highway)"
    )
    road_counts = aggregate_by(
        distance_join(
            pieces, triggers, rules.social_m, [*TRIGGER_KEY, *road_columns], salted=True
        ),
        TRIGGER_KEY,
        n_slow="count_if(is_slow)",
        n_eligible="count_if(NOT is_slow)",
        top_class=f"min_by(highway, IF(is_slow, NULL, {class_rank_expr}))",
    )
    status_expr = (
        "CASE WHEN n_slow + n_eligible = 0 THEN 'no_road' WHEN n_eligible = 0 THEN 'protected'"
        " WHEN n_slow = 0 THEN 'unprotected' ELSE 'partly' END"
    )
    return with_derived_columns(
        triggers.select(*TRIGGER_KEY)
        .join(road_counts, list(TRIGGER_KEY), "left")
        .fillna(0),
        status=status_expr,
    )


def compute_noise_exposure(
    layers: Layers,
    distances_m: Sequence[int] = (5, 10, 25),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the homes within each distance of each noisy road. ``homes_per_km`` uses the first distance."""
    roads = relevant_roads(
        layers.lines.filter(
            f"{is_in('highway', rules.noisy_classes)} AND {has_geometry()}"
        ),
        rules,
    )
    roads, homes = materialize_all(roads, build_triggers(layers, rules, HOME_BRANCHES))
    pairs = distance_join(
        to_pieces(roads, FEATURE_KEY), homes, max(distances_m), SEGMENT_KEY, salted=True
    )
    count_exprs = {
        f"homes_{threshold_m}m": f"count_if(distance_m <= {threshold_m})"
        for threshold_m in distances_m
    }
    exposure = roads.join(
        aggregate_by(pairs, FEATURE_KEY, **count_exprs), list(FEATURE_KEY), "left"
    ).fillna(0, list(count_exprs))
    per_km_expr = (
        f"try_divide(homes_{distances_m[0]}m * 1000D, {length()}) AS homes_per_km"
    )
    return exposure.selectExpr(*FEATURE_KEY, "name", *count_exprs, per_km_expr)


def compute_setback_quantiles(
    layers: Layers,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    max_distance_m: float = 50.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of the distance from homes to the nearest road of each class within ``max_distance_m``."""
    roads, homes = materialize_all(
        relevant_roads(layers.lines, rules),
        build_triggers(layers, rules, HOME_BRANCHES),
    )
    setbacks = distance_join(
        to_pieces(roads, ["highway"]),
        homes,
        max_distance_m,
        ["highway", *TRIGGER_KEY],
        salted=True,
    )
    probabilities = ", ".join(double(percentile / 100) for percentile in percentiles)
    quantiles = aggregate_by(
        setbacks,
        ["highway"],
        n_homes="count(*)",
        found=f"percentile_approx(distance_m, array({probabilities}), {_PERCENTILE_ACCURACY})",
    )
    explode_expr = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), found)) AS (pct, setback_m)"
    return quantiles.selectExpr("highway", "n_homes", explode_expr).select(
        "highway", "pct", "n_homes", "setback_m"
    )


def compute_trigger_density(
    triggers: DataFrame, cell_sizes_m: Sequence[int] = (250, 1000, 4000)
) -> DataFrame:
    """Count facilities, crossings and homes per grid cell at several resolutions, binned by bounding box centre."""
    triggers_with_bbox = with_bbox(triggers).filter("xmin IS NOT NULL")
    exploded = with_derived_columns(
        triggers_with_bbox,
        cell_m=f"explode(array({', '.join(map(str, cell_sizes_m))}))",
    )
    cell_exprs = {
        f"cell_{axis}": f"CAST({cell_index_expr(f'({axis}min + {axis}max) / 2', 'cell_m')} AS int)"
        for axis in "xy"
    }
    return aggregate_by(
        with_derived_columns(exploded, **cell_exprs),
        ["cell_m", *cell_exprs],
        **KIND_COUNT_AGGREGATES,
    )


def find_duplicate_facilities(
    points: DataFrame, polygons: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find facility points that lie inside or on the boundary of a facility polygon of the same kind."""

    def select_facilities(layer: DataFrame, alias: str) -> DataFrame:
        struct_expr = f"struct(osm_id AS id, sub, amenity, leisure, {tag('name')} AS name) AS {alias}"
        return to_metric(
            deduplicate_features(layer.filter(is_facility(rules))).selectExpr(
                struct_expr, "geom"
            )
        )

    facility_points, facility_polygons = materialize_all(
        to_pieces(select_facilities(points, "point"), ["point"]),
        select_facilities(polygons, "polygon"),
    )
    pairs = distance_join(
        facility_points, facility_polygons, EPSILON_M, ["point", "polygon"], salted=True
    )
    matching_tags = ", ".join(
        f"IF(point.{key} = polygon.{key}, point.{key}, NULL)"
        for key in ("amenity", "leisure")
    )
    return pairs.selectExpr(
        *(
            f"{side}.{key} AS {side}_{key}"
            for side in ("point", "polygon")
            for key in ("id", "sub")
        ),
        f"coalesce({matching_tags}) AS facility_kind",
        "point.name = polygon.name AS same_name",
    ).filter("facility_kind IS NOT NULL")


def cluster_facilities(triggers: DataFrame, link_distance_m: float) -> DataFrame:
    """Cluster triggers by single linkage within ``link_distance_m``, labelling clusters by their minimum trigger key.

    Triggers with identical geometry are deduplicated into one site. Sites are binned into grid cells small enough that
    all sites in a cell are linked, so distances are only needed for pairs from different cells. Those pairs are
    reduced to neighbour counts and edges between cells.
    """
    valid_triggers = materialize(
        triggers.filter(has_geometry()).select(*TRIGGER_KEY, "geom")
    )
    distinct_geometries = aggregate_by(
        valid_triggers, ["geom"], site=f"min({_TRIGGER_KEY_STRUCT})", weight="count(*)"
    )
    cell_id_expr = node_id_expr(
        [
            cell_index_expr(f"at.{axis}", max(0.7 * link_distance_m, EPSILON_M / 2))
            for axis in "xy"
        ]
    )
    sites = materialize(
        with_derived_columns(
            distinct_geometries, at="flatten(geom.parts)[0]", node=cell_id_expr
        )
    )
    left, right = (
        sites.selectExpr(f"struct(site, node, weight) AS {side}", "geom")
        for side in ("a", "b")
    )
    cross_cell_pairs = distance_join(
        to_pieces(left, ["a"]), right, link_distance_m, ["a", "b"], salted=True
    ).filter("a.node != b.node")
    # Make the pairs symmetric: a site deep inside a polygon matches in only one direction of the join.
    symmetric_pairs = cross_cell_pairs.selectExpr(
        "stack(2, a.site, b, b.site, a) AS (site, other)"
    ).distinct()
    neighbours = aggregate_by(
        symmetric_pairs,
        ["site"],
        n_elsewhere="sum(other.weight)",
        plots="collect_set(other.node)",
    )
    sites = materialize(sites.join(neighbours, "site", "left"))
    cell_edges = aggregate_by(
        sites.selectExpr("node AS a", "explode(plots) AS b", "at"),
        "ab",
        x="min(at.x)",
        y="min(at.y)",
    )
    cells = group_totals(
        sites, ["node"], member="site", least="min(site)", n_in_plot="sum(weight)"
    )
    labelled_cells = materialize(label_components(cells, cell_edges))
    clustered_cells = with_totals(
        labelled_cells,
        ["component"],
        member="node",
        cluster="min(least)",
        cluster_size="sum(n_in_plot)",
    )
    return valid_triggers.join(
        join_totals(sites, clustered_cells, ["node"], member="site"), "geom"
    ).selectExpr(
        *TRIGGER_KEY,
        "cluster.branch AS cluster_branch",
        "cluster.trigger_id AS cluster_id",
        "cluster.trigger_sub AS cluster_sub",
        "cluster_size",
        "n_in_plot - 1 + coalesce(n_elsewhere, 0) AS n_neighbours",
    )


def _aggregate_spans_by_kind(
    pieces: DataFrame, triggers: DataFrame, kind_column: str, rules: Rules
) -> DataFrame:
    """Pre-aggregate spans by road and trigger ``kind_column``. ``n_segments`` counts the segments starting in each."""
    is_first_expr = f"row_number() OVER (PARTITION BY {', '.join(SEGMENT_KEY)}, {kind_column} ORDER BY from_m) = 1"
    spans = with_derived_columns(
        compute_triggered_spans(pieces, triggers, rules), is_first=is_first_expr
    )
    return preaggregate_spans(
        spans,
        [*FEATURE_KEY, "highway", "line_m", kind_column],
        n_segments="count_if(is_first)",
    )


def compute_triggered_lengths(
    pieces: DataFrame, triggers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each road's segment count and its length within social, noise and any buffers. Overlaps count once."""
    types_by_column = {
        "social_m": [SOCIAL],
        "noise_m": [NOISE],
        "triggered_m": [SOCIAL, NOISE],
    }
    coverage_exprs = {
        name: incremental_coverage_expr(FEATURE_KEY, is_in("trigger_type", types))
        for name, types in types_by_column.items()
    }
    covered_lengths = aggregate_by(
        with_derived_columns(
            _aggregate_spans_by_kind(pieces, triggers, "trigger_type", rules),
            **coverage_exprs,
        ),
        FEATURE_KEY,
        n_segments="sum(n_segments)",
        **{name: f"least(sum({name}), max(line_m))" for name in types_by_column},
    )
    roads = aggregate_by(pieces, FEATURE_KEY, length_m="max(line_m)")
    return roads.join(covered_lengths, list(FEATURE_KEY), "left").fillna(0)


def compute_extra_trigger_impact(
    layers: Layers,
    amenities: tuple[str, ...],
    leisure: tuple[str, ...],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each road near the extra facility types, compute its triggered length before and after adding them."""
    extra_rules = replace(
        rules,
        facility_amenities=amenities,
        facility_audiences=(),
        facility_leisure=leisure,
    )
    triggers = with_derived_columns(
        build_triggers(layers, rules), is_extra="false"
    ).unionByName(
        with_derived_columns(
            build_triggers(layers, extra_rules, FACILITY_BRANCHES), is_extra="true"
        )
    )
    pieces, triggers = materialize_all(
        build_road_pieces(relevant_roads(layers.lines, rules)), triggers
    )
    spans = _aggregate_spans_by_kind(pieces, triggers, "is_extra", rules)
    return aggregate_by(
        with_derived_columns(
            spans,
            before_m=incremental_coverage_expr(FEATURE_KEY, "NOT is_extra"),
            after_m=incremental_coverage_expr(FEATURE_KEY),
        ),
        [*FEATURE_KEY, "highway"],
        n_extra="sum(IF(is_extra, n_segments, 0))",
        before_m="least(sum(before_m), sum(after_m), max(line_m))",
        after_m="least(sum(after_m), max(line_m))",
        newly_triggered="min(is_extra)",
    ).filter("n_extra > 0")
