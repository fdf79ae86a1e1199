"""Build point, line and polygon layers in Web Mercator from current map elements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.chains import chain_groups_column, concat_path_vertices
from calmroads.functions.projection import WEB_MERCATOR_SRID, mercator_position
from calmroads.functions.shapes import geometry, make_vertex
from calmroads.functions.sql import (
    with_column_no_pushdown,
    with_derived_columns,
    is_in,
    aggregate_by,
)
from calmroads.functions.tags import HAS_TAGS, promote_tags, tag
from calmroads.model import Elements, Layers
from calmroads.runtime import materialize
from calmroads.sources.schemas import TAG_COLUMNS

# Tag keys that mark a closed way as an area, and relation types that represent areas.
AREA_KEYS = ("building", "amenity", "leisure")
AREA_RELATIONS = ("multipolygon", "boundary")

IS_AREA = (
    "(size(refs) >= 4 AND get(refs, 0) <=> try_element_at(refs, -1)"
    f" AND (coalesce({', '.join(map(tag, AREA_KEYS))}) IS NOT NULL OR {tag('area')} <=> 'yes')"
    f" AND NOT {tag('area')} <=> 'no')"
)
IS_LINE = f"({HAS_TAGS} AND NOT {IS_AREA})"
IS_AREA_RELATION = is_in(tag("type"), AREA_RELATIONS)
IS_ROUTE = f"{tag('type')} = 'route'"
HAS_POSITION = "(lon IS NOT NULL AND lat IS NOT NULL)"

_NODE_POSITION = (
    f"IF({HAS_POSITION}, {make_vertex(*mercator_position('lon', 'lat'))}, NULL)"
)


def _to_layer_schema(
    df: DataFrame,
    kind: str,
    parts_expr: str,
    osm_id_expr: str = "id",
    sub_expr: str = "0",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Convert a DataFrame with a ``tags`` column to the layer schema, appending the ``extra`` columns."""
    return promote_tags(df, TAG_COLUMNS[kind]).selectExpr(
        f"{osm_id_expr} AS osm_id",
        f"{sub_expr} AS sub",
        *TAG_COLUMNS[kind],
        "tags",
        f"{geometry(kind, WEB_MERCATOR_SRID, parts_expr)} AS geom",
        *extra,
    )


def build_points(nodes: DataFrame) -> DataFrame:
    """Build one point per node that has tags and coordinates."""
    return _to_layer_schema(
        nodes.filter(f"{HAS_TAGS} AND {HAS_POSITION}"),
        "point",
        f"array(array({_NODE_POSITION}))",
    )


def resolve_ways(
    ways: DataFrame, nodes: DataFrame, position_expr: str = _NODE_POSITION
) -> DataFrame:
    """Resolve each way's node ids to ordered ``vertices``, skipping nodes that are missing or have no coordinates.

    Also adds ``first_node``, ``last_node``, ``n_missing`` and ``is_area``. Way-level columns are carried on the first
    exploded row of each way to avoid joining them back.
    """
    way_struct = f"struct(version, tags, greatest(size(refs), 0) AS n_refs, {IS_AREA} AS is_area)"
    node_refs = ways.selectExpr(
        "id", f"{way_struct} AS way", "posexplode_outer(refs) AS (place, ref)"
    ).selectExpr("id", "place", "ref", "IF(place > 0, NULL, way) AS way")
    refs_with_positions = node_refs.join(
        nodes.selectExpr("id AS ref", f"{position_expr} AS v"), "ref", "left"
    )
    vertices_by_way = aggregate_by(
        refs_with_positions,
        ["id"],
        way="any_value(way, true)",
        found="sort_array(collect_list(IF(v IS NULL, NULL, struct(place, ref, v))))",
    )
    return vertices_by_way.selectExpr(
        "id",
        "way.version",
        "way.tags",
        "way.is_area",
        "found.v AS vertices",
        "get(found, 0).ref AS first_node",
        "try_element_at(found, -1).ref AS last_node",
        "way.n_refs - size(found) AS n_missing",
    )


def build_lines(resolved_ways: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build one line per tagged, non-area way with at least two resolved vertices."""
    lines = resolved_ways.filter(f"{HAS_TAGS} AND NOT is_area AND size(vertices) >= 2")
    return _to_layer_schema(lines, "line", "array(vertices)", extra=extra)


def build_way_polygons(resolved_ways: DataFrame) -> DataFrame:
    """Build one polygon per area way whose resolved vertices still form a closed ring."""
    rings = resolved_ways.filter(
        "is_area AND size(vertices) >= 4 AND first_node = last_node"
    )
    return _to_layer_schema(rings, "polygon", "array(vertices)")


def get_member_ways(relations: DataFrame) -> DataFrame:
    """Return one ``(relation_id, id)`` row per distinct member way of each relation."""
    way_ids = "array_distinct(filter(members, m -> m.type = 'way').ref)"
    return relations.selectExpr("id AS relation_id", f"explode({way_ids}) AS id")


def resolve_members(elements: Elements) -> DataFrame:
    """Resolve only the ways that are members of a relation."""
    return resolve_ways(
        elements.ways.join(get_member_ways(elements.relations), "id", "left_semi"),
        elements.nodes,
    )


def _group_connected_members(
    relations: DataFrame, resolved_ways: DataFrame
) -> DataFrame:
    """Return each relation with its usable member ``ways``, sorted by id, and their connected ``groups``.

    Each collected array holds the geometry of a single feature, so its size is bounded by the relation's member list.
    """
    ways_by_relation = aggregate_by(
        get_member_ways(relations).join(
            resolved_ways.filter("size(vertices) >= 2"), "id"
        ),
        ["relation_id"],
        ways="sort_array(collect_list(struct(id, first_node, last_node, vertices)))",
    )
    with_tags = ways_by_relation.join(
        relations.selectExpr("id AS relation_id", "tags"), "relation_id"
    )
    return with_column_no_pushdown(
        with_tags, "groups", chain_groups_column("ways.first_node", "ways.last_node")
    )


def build_multipolygons(
    relations: DataFrame, resolved_ways: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build one polygon per area relation whose ways form at least one closed ring. Member roles are ignored.

    ``extra`` may include ``n_ways`` and ``n_open_ways``, the counts of used and unused ways.
    """
    with_rings = with_derived_columns(
        _group_connected_members(relations.filter(IS_AREA_RELATION), resolved_ways),
        rings="flatten(filter(groups, g -> g.closed).paths)",
        n_ways="size(flatten(rings))",
        n_open_ways="size(ways) - n_ways",
    ).filter("n_ways > 0")
    return _to_layer_schema(
        with_rings,
        "polygon",
        concat_path_vertices("rings", "ways"),
        "-relation_id",
        extra=extra,
    )


def build_route_lines(relations: DataFrame, resolved_ways: DataFrame) -> DataFrame:
    """Build one line per connected group of a route's ways, with ``first_way_id`` and ``n_ways``."""
    routes = _group_connected_members(relations.filter(IS_ROUTE), resolved_ways)
    groups = routes.selectExpr("*", "posexplode(groups) AS (group_no, g)")
    first_way_expr = "ways[array_min(transform(flatten(g.paths), k -> abs(k))) - 1].id AS first_way_id"
    extra = [first_way_expr, "size(flatten(g.paths)) AS n_ways"]
    return _to_layer_schema(
        groups,
        "line",
        concat_path_vertices("g.paths", "ways"),
        "-relation_id",
        "group_no",
        extra,
    )


def build_layers(elements: Elements) -> Layers:
    """Build all three layers. Ways are resolved once and reused for lines, areas and relations."""
    resolved_ways = materialize(resolve_ways(elements.ways, elements.nodes))
    polygons = build_way_polygons(resolved_ways).union(
        build_multipolygons(elements.relations, resolved_ways)
    )
    return Layers(build_points(elements.nodes), build_lines(resolved_ways), polygons)
