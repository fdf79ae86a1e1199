"""Road network analysis. Roads are connected wherever their stored vertices are exactly equal."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from calmroads.functions.projection import to_metric
from calmroads.functions.shapes import has_geometry, length
from calmroads.functions.sql import with_derived_columns, double, norm, aggregate_by
from calmroads.model import Layers, union_tables
from calmroads.operators.components import (
    label_components,
    link_colocated_nodes,
    node_id_expr,
)
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.routes import find_nearest_sources
from calmroads.operators.spans import (
    MIN_STRETCH_M,
    preaggregate_spans,
    compute_covered_length,
    merge_spans,
    incremental_coverage_expr,
)
from calmroads.operators.totals import with_totals
from calmroads.plans.roads import (
    ROAD_COLUMNS,
    select_road_class_lines,
    select_eligible_lines,
    build_road_pieces,
)
from calmroads.plans.segments import compute_triggered_spans
from calmroads.plans.triggers import build_triggers
from calmroads.plans.zones import IS_RESIDENTIAL
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize, materialize_all

_KEY_COLUMNS = list(FEATURE_KEY)
_LINE_COLUMNS = (*FEATURE_KEY, "line_m")
_SPAN_COLUMNS = (*FEATURE_KEY, "from_m", "to_m")
_ROAD_WINDOW_PREFIX = f"PARTITION BY {', '.join(FEATURE_KEY)} ORDER BY"


def build_network_roads(
    lines: DataFrame, columns: Sequence[str] = ROAD_COLUMNS
) -> DataFrame:
    """Project lines that have geometry to metres, adding their length ``line_m`` and original ``stored`` vertices."""
    valid_lines = lines.filter(has_geometry()).selectExpr(
        *columns, "geom", "flatten(geom.parts) AS stored"
    )
    return materialize(with_derived_columns(to_metric(valid_lines), line_m=length()))


def label_road_components(roads: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Add each road's connected ``component``, based on shared vertices and equal ``on`` columns, and drop geometry."""
    nodes = with_derived_columns(roads, node=node_id_expr(FEATURE_KEY))
    links = link_colocated_nodes(nodes.selectExpr("node", *on, "inline(stored)"), on)
    return materialize(
        label_components(nodes.drop("geom", "stored"), links).drop("node")
    )


def find_junction_stops(roads: DataFrame) -> DataFrame:
    """Return each occurrence of a shared vertex on a road: the road key, the vertex as ``node`` and its offset ``at_m``."""
    with_metric_vertices = with_derived_columns(roads, metric="flatten(geom.parts)")
    vertices = with_metric_vertices.selectExpr(
        *_LINE_COLUMNS, "posexplode(arrays_zip(stored, metric)) AS (place, v)"
    ).selectExpr(*_LINE_COLUMNS, "place", "v.stored AS node", "v.metric.*")
    window = f"OVER ({_ROAD_WINDOW_PREFIX} place)"
    deltas = with_derived_columns(
        vertices, dx=f"x - lag(x) {window}", dy=f"y - lag(y) {window}"
    )
    offsets = deltas.selectExpr(
        *_LINE_COLUMNS,
        "node",
        f"coalesce(sum({norm('dx', 'dy')}) {window}, 0D) AS at_m",
    )
    shared_vertices = aggregate_by(vertices, ["node"], visits="count(*)").filter(
        "visits > 1"
    )
    return offsets.join(shared_vertices.hint("merge"), "node", "left_semi")


def find_road_islands(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each eligible road with its connected component (island), identified by its minimum road key."""
    roads = label_road_components(
        build_network_roads(select_eligible_lines(lines, rules), FEATURE_KEY)
    )
    aggregates = {
        "least": "min(struct(osm_id, sub))",
        "island_roads": "count(*)",
        "island_length_m": "sum(line_m)",
    }
    return with_totals(roads, ["component"], member="osm_id", **aggregates).selectExpr(
        *FEATURE_KEY,
        "least.osm_id AS island_id",
        "least.sub AS island_sub",
        "island_roads",
        "island_length_m",
    )


def aggregate_streets(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per connected set of same-name roads of any speed, identified by its minimum road key."""
    named_roads = build_network_roads(
        select_road_class_lines(lines.filter("name != ''"), rules),
        [*FEATURE_KEY, "name", "is_slow"],
    )
    streets = aggregate_by(
        label_road_components(named_roads, on=["name"]),
        ["component", "name"],
        least="min(struct(osm_id, sub))",
        n_roads="count(*)",
        length_m="sum(line_m)",
        slow_m="sum(IF(is_slow, line_m, 0D))",
        mixed_limits="min(is_slow) != max(is_slow)",
    )
    return streets.selectExpr("least.*", "* EXCEPT (component, least)")


def _extend_spans(df: DataFrame, start: str, end: str, distance: str) -> DataFrame:
    """Extend spans from ``start`` to ``end`` by ``distance`` in both directions, clamped to the ends of the road."""
    return df.selectExpr(
        *_LINE_COLUMNS,
        f"greatest({start} - {distance}, 0D) AS from_m",
        f"least({end} + {distance}, line_m) AS to_m",
    )


class RoadNetwork:
    """Zone expansion and gap filling using network distance rather than Euclidean distance."""

    def __init__(self, layers: Layers, rules: Rules = DEFAULT_RULES) -> None:
        self.rules = rules
        self.roads = build_network_roads(select_eligible_lines(layers.lines, rules))
        spans = compute_triggered_spans(
            *materialize_all(
                build_road_pieces(self.roads), build_triggers(layers, rules)
            ),
            rules,
        )
        triggered = merge_spans(
            preaggregate_spans(spans, _LINE_COLUMNS), FEATURE_KEY, columns=["line_m"]
        )
        self.triggered, self.stops = materialize_all(
            triggered, find_junction_stops(self.roads)
        )

    @cached_property
    def reached(self) -> DataFrame:
        """Unmerged road spans within the expansion distance of a segment. ``is_own`` marks the segment's own road."""
        limit_m = self.rules.expansion_m
        window = f"OVER ({_ROAD_WINDOW_PREFIX} at_m)"
        links = with_derived_columns(
            self.stops,
            a="node",
            b=f"lead(node) {window}",
            length_m=f"lead(at_m) {window} - at_m",
        )
        seeds = self.stops.join(self.triggered, _KEY_COLUMNS).selectExpr(
            "node",
            "0 AS source",
            "greatest(from_m - at_m, at_m - to_m, 0D) AS distance_m",
        )
        junctions = self.stops.join(find_nearest_sources(links, seeds, limit_m), "node")
        own_spans = _extend_spans(self.triggered, "from_m", "to_m", double(limit_m))
        junction_spans = _extend_spans(
            junctions, "at_m", "at_m", f"({double(limit_m)} - distance_m)"
        )
        return with_derived_columns(own_spans, is_own="true").union(
            with_derived_columns(junction_spans, is_own="false")
        )

    def expansion(self) -> DataFrame:
        """Return the roads reached by expansion, with the covered length ``reached_m`` and an ``own_trigger`` flag."""
        return aggregate_by(
            with_derived_columns(
                self.reached, added_m=incremental_coverage_expr(FEATURE_KEY)
            ),
            FEATURE_KEY,
            length_m="max(line_m)",
            reached_m="least(sum(added_m), max(line_m))",
            own_trigger="max(is_own)",
        ).filter(f"reached_m >= {double(MIN_STRETCH_M)}")

    def _corridors(self) -> tuple[DataFrame, DataFrame]:
        """Return the covered spans labelled by ``corridor`` (connected component), and the uncovered junction stops.

        A junction covered on one road counts as a zero-length covered span on every other road through it.
        """
        residential = self.roads.filter(IS_RESIDENTIAL).selectExpr(
            *FEATURE_KEY, "0D", "line_m"
        )
        spans = materialize(
            merge_spans(
                self.reached.select(*_SPAN_COLUMNS).union(residential), FEATURE_KEY
            )
        )
        within_span = "at_m >= from_m AND at_m <= to_m"
        covered_nodes = (
            self.stops.join(spans, _KEY_COLUMNS)
            .filter(within_span)
            .selectExpr("node", "true AS is_covered")
            .distinct()
        )
        stops = materialize(self.stops.join(covered_nodes, "node", "left"))
        covered_stops = stops.filter("is_covered").select(
            *FEATURE_KEY, "at_m", "node.*"
        )
        merged_spans = merge_spans(
            spans.union(covered_stops.select(*FEATURE_KEY, "at_m", "at_m")), FEATURE_KEY
        )
        span_nodes = materialize(
            with_derived_columns(
                merged_spans, node=node_id_expr([*FEATURE_KEY, "from_m"])
            )
        )
        links = link_colocated_nodes(
            covered_stops.join(span_nodes, _KEY_COLUMNS)
            .filter(within_span)
            .select("node", "x", "y")
        )
        corridors = label_components(span_nodes, links).selectExpr(
            *_SPAN_COLUMNS, "component AS corridor"
        )
        return materialize(corridors), stops.filter("is_covered IS NULL")

    def _open_links(self, corridors: DataFrame, stops: DataFrame) -> DataFrame:
        """Return uncovered spans between junctions, corridors and dead ends, with the node or corridor at each end."""
        dead_ends = self.roads.selectExpr(
            *FEATURE_KEY, "stack(2, -1D, 0D, line_m, line_m + 1) AS (from_m, to_m)"
        )
        boundaries = union_tables(
            [
                corridors,
                stops.selectExpr(
                    *FEATURE_KEY, "at_m AS from_m", "at_m AS to_m", "node"
                ),
                dead_ends,
            ]
        )
        links = with_derived_columns(
            boundaries,
            next=f"lead(struct(from_m, node, corridor)) OVER ({_ROAD_WINDOW_PREFIX} from_m, to_m)",
        )
        return links.filter("next.from_m > to_m").selectExpr(
            *FEATURE_KEY,
            "to_m AS start_m",
            "next.from_m AS end_m",
            "end_m - start_m AS length_m",
            "node AS a",
            "next.node AS b",
            "corridor AS corridor_a",
            "next.corridor AS corridor_b",
        )

    def gap_fill(self) -> DataFrame:
        """Return roads with ``filled_m``, the uncovered length whose summed distance to two corridors is under the limit.

        The two nearest corridors of each junction are enough to decide this for every point on its incident links.
        """
        limit_m = 2 * self.rules.closing_m
        corridors, stops = self._corridors()
        links = materialize(self._open_links(corridors, stops))
        seeds = links.selectExpr(
            "stack(2, a, corridor_b, b, corridor_a) AS (node, source)",
            "length_m AS distance_m",
        )
        nearest_corridors = find_nearest_sources(links, seeds.dropna(), limit_m, keep=2)
        routes = aggregate_by(
            nearest_corridors,
            ["node"],
            found="collect_list(struct(source, distance_m))",
        )
        for end in "ab":
            direct_route = f"array(struct(corridor_{end} AS source, 0D AS distance_m))"
            links = links.join(routes.toDF(end, "found"), end, "left").selectExpr(
                "* EXCEPT (found)",
                f"IF(corridor_{end} IS NULL, found, {direct_route}) AS via_{end}",
                f"({double(limit_m)} - get(found, 0).distance_m - get(found, 1).distance_m) / 2 AS spare_{end}",
            )
        within_limit = f"p.source != q.source AND p.distance_m + length_m + q.distance_m < {double(limit_m)}"
        candidate_spans = (
            f"exists(via_a, p -> exists(via_b, q -> {within_limit})), start_m, end_m,"
            " spare_a > 0, start_m, least(start_m + spare_a, end_m),"
            " spare_b > 0, greatest(end_m - spare_b, start_m), end_m"
        )
        spans = links.selectExpr(
            *FEATURE_KEY, f"stack(3, {candidate_spans}) AS (is_filled, from_m, to_m)"
        ).filter("is_filled")
        filled_lengths = compute_covered_length(spans, FEATURE_KEY, "filled_m").filter(
            f"filled_m >= {double(MIN_STRETCH_M)}"
        )
        covered_lengths = aggregate_by(
            corridors, FEATURE_KEY, covered_m="sum(to_m - from_m)"
        )
        return (
            filled_lengths.join(self.roads.select(*_LINE_COLUMNS), _KEY_COLUMNS)
            .join(
                covered_lengths.filter(f"covered_m >= {double(MIN_STRETCH_M)}"),
                _KEY_COLUMNS,
                "left",
            )
            .selectExpr(
                *FEATURE_KEY,
                "line_m AS length_m",
                "coalesce(covered_m, 0D) AS covered_m",
                "filled_m",
            )
        )
