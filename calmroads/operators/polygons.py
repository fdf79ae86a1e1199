"""Containment, overlay and area for polygons of any size, using the even-odd rule.

Polygons are exploded into edges first, so even a state polygon that covers the entire dataset is distributed across
the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.planar import (
    CROSSING_FRACTION,
    point_distance,
    ray_crosses_edge,
    with_span_within_distance,
    filter_within_distance,
)
from calmroads.functions.sql import with_derived_columns, double, norm, aggregate_by
from calmroads.model import union_tables
from calmroads.operators.crossings import find_self_crossings
from calmroads.operators.grid import (
    cell_index_expr,
    cell_range_expr,
    join_cells,
    explode_boxes_to_cells,
)
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    expanded_piece_bbox_exprs,
    to_edges,
    to_pieces,
)
from calmroads.operators.proximity import join_nearby_pieces

_CELL_M = 500.0
_STRIP_M = 250.0
# A few dozen ULPs of a coordinate. A larger tolerance would lengthen lines that exit a boundary at a very shallow angle.
_BOUNDARY_TOLERANCE_M = 2e-8


def _find_interior_cells(boundary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find cells whose southern grid line is crossed by an odd number of boundary pieces entirely east of the cell."""
    pieces_by_row = with_derived_columns(
        boundary, cell_y=cell_range_expr("least(y1, y2)", "greatest(y1, y2)", _CELL_M)
    )
    south_y = f"cell_y * {double(_CELL_M)}"
    row_window = f"OVER (PARTITION BY {', '.join(key)}, cell_y ORDER BY start)"
    crossings = pieces_by_row.filter(
        f"(y1 > {south_y}) != (y2 > {south_y})"
    ).selectExpr(
        *key, "cell_y", f"{cell_index_expr('least(x1, x2)', _CELL_M)} AS start"
    )
    spans = with_derived_columns(
        crossings, stop=f"lead(start) {row_window}", place=f"row_number() {row_window}"
    )
    return spans.filter("place % 2 = 1 AND stop > start").selectExpr(
        *key, "cell_y", "explode(sequence(start, stop - 1)) AS cell_x"
    )


def join_points_to_polygons(
    points: DataFrame,
    point_key: Sequence[str],
    polygons: DataFrame,
    polygon_key: Sequence[str],
) -> DataFrame:
    """Return the key pairs of each point ``x, y`` and each polygon that contains it, boundary included.

    Uses eastward ray casting, evaluated within the point's cell. The crossing parity beyond the cell is computed once
    along the cell's southern side, then corrected for each boundary piece that exits the cell eastward below the point.
    """
    boundary = to_pieces(polygons, polygon_key)
    cells = union_tables(
        [
            explode_boxes_to_cells(
                boundary, expanded_piece_bbox_exprs(_BOUNDARY_TOLERANCE_M), _CELL_M
            ),
            _find_interior_cells(boundary, polygon_key),
        ]
    )
    pairs = join_cells(
        with_derived_columns(
            points,
            cell_x=cell_index_expr("x", _CELL_M),
            cell_y=cell_index_expr("y", _CELL_M),
        ),
        cells,
    )
    south_y = f"cell_y * {double(_CELL_M)}"
    exit_conditions = (
        f"{cell_index_expr(f'x{end}', _CELL_M)} > cell_x AND y{end} > {south_y} AND y{end} <= y"
        for end in "12"
    )
    local_crossings = " + ".join(
        f"IF({condition}, 1, 0)"
        for condition in (
            ray_crosses_edge(*ENDPOINT_COLUMNS, "x", "y"),
            *exit_conditions,
        )
    )
    crossing_count = f"CASE WHEN x1 IS NULL THEN 1 WHEN {cell_index_expr('least(x1, x2)', _CELL_M)} > cell_x THEN 0 ELSE {local_crossings} END"
    boundary_distance = point_distance("x - x1", "y - y1", "x2 - x1", "y2 - y1")
    on_boundary = (
        f"x1 IS NOT NULL AND {boundary_distance} <= {double(_BOUNDARY_TOLERANCE_M)}"
    )
    containment = aggregate_by(
        pairs,
        [*point_key, *polygon_key],
        inside=f"sum({crossing_count}) % 2 = 1 OR max({on_boundary})",
    )
    return containment.filter("inside").drop("inside")


def join_lines_to_polygons(
    lines: DataFrame,
    columns: Sequence[str],
    polygons: DataFrame,
    polygon_key: Sequence[str],
) -> DataFrame:
    """Return the ``columns`` of each line with the key of each polygon that it intersects, boundary included."""
    pairs = join_nearby_pieces(
        to_pieces(lines, columns),
        to_pieces(polygons, polygon_key),
        _BOUNDARY_TOLERANCE_M,
    )
    boundary_matches = filter_within_distance(pairs, _BOUNDARY_TOLERANCE_M)
    start_points = lines.selectExpr(
        *columns, "inline(slice(flatten(geom.parts), 1, 1))"
    )
    return (
        boundary_matches.select(*columns, *polygon_key)
        .union(join_points_to_polygons(start_points, columns, polygons, polygon_key))
        .distinct()
    )


def measure_lengths_in_polygons(
    lines: DataFrame,
    line_key: Sequence[str],
    polygons: DataFrame,
    polygon_key: Sequence[str],
) -> DataFrame:
    """Return line fragments with their ``length_m`` and the key of each containing polygon, boundary included.

    Lines are split at every intersection with a polygon boundary. Each fragment is then classified as inside or
    outside by its midpoint.
    """
    edge_key = [*line_key, "part_no", "edge_no"]
    pieces = with_derived_columns(
        to_pieces(lines, edge_key), m1="0D", m2=norm("x2 - x1", "y2 - y1")
    )
    intersections = with_span_within_distance(
        join_nearby_pieces(pieces, to_pieces(polygons, []), _BOUNDARY_TOLERANCE_M / 2),
        _BOUNDARY_TOLERANCE_M / 2,
    )
    split_points = with_derived_columns(pieces, at="m1").union(
        intersections.selectExpr(*pieces.columns, "explode(array(from_m, to_m))")
    )
    next_split = f"coalesce(lead(at) OVER (PARTITION BY {', '.join(edge_key)}, x1, y1 ORDER BY at), m2)"
    midpoints = (
        with_derived_columns(split_points, length_m=f"{next_split} - at")
        .filter("length_m > 0")
        .selectExpr(
            *edge_key,
            "length_m",
            *(
                f"{axis}1 + ({axis}2 - {axis}1) * (at + length_m / 2) / m2 AS {axis}"
                for axis in "xy"
            ),
        )
    )
    return join_points_to_polygons(
        midpoints, midpoints.columns, polygons, polygon_key
    ).select(*line_key, *polygon_key, "length_m")


def compute_even_odd_area(polygons: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``area_m2`` for each polygon of nonzero width, even if its rings nest, touch or cross.

    Each polygon is decomposed into vertical slabs at every vertex and self-intersection. Edges keep their vertical
    order within a slab, so they alternate as the bottom and top of a trapezoid.
    """
    partition_clause = f"PARTITION BY {', '.join(key)}"
    edges = to_edges(polygons, key)
    crossings = find_self_crossings(polygons, key).selectExpr(
        *key, f"x1 + (x2 - x1) * {CROSSING_FRACTION}"
    )
    slab_bounds = edges.selectExpr(*key, "x1 AS west").union(crossings)
    slabs = with_derived_columns(
        slab_bounds,
        east=f"lead(west) OVER ({partition_clause} ORDER BY west)",
        strip=cell_index_expr("west", _STRIP_M),
    )
    edges_by_strip = with_derived_columns(
        edges, strip=cell_range_expr("least(x1, x2)", "greatest(x1, x2)", _STRIP_M)
    )
    spanning_edges = slabs.join(edges_by_strip.hint("merge"), [*key, "strip"]).filter(
        "east > west AND least(x1, x2) <= west AND greatest(x1, x2) >= east"
    )
    heights = with_derived_columns(
        spanning_edges, y="y1 + (y2 - y1) * ((west - x1) + (east - x1)) / 2 / (x2 - x1)"
    )
    slab_window = f"OVER ({partition_clause}, west ORDER BY y)"
    trapezoids = with_derived_columns(
        heights,
        thickness=f"IF(row_number() {slab_window} % 2 = 0, y - lag(y) {slab_window}, 0D)",
    )
    return aggregate_by(trapezoids, key, area_m2="sum(thickness * (east - west))")
