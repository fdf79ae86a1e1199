"""Edge and piece tables: flattened representations of geometry used by the spatial operators.

An *edge* is the line segment ``x1, y1, x2, y2`` between two consecutive vertices. A *piece* is an edge, or an equal
subdivision of one, that is at most ``MAX_PIECE_LENGTH_M`` long; a point is a zero-length piece. Because pieces are
short, a join can assign each to a single grid cell regardless of feature length. *Measured* pieces also have ``m1``
and ``m2``, the positions of their endpoints in metres along the line, which reduces clipping to interval arithmetic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.projection import METRIC_SRID
from calmroads.functions.shapes import geometry, make_vertex
from calmroads.functions.sql import (
    with_derived_columns,
    double,
    filter_no_pushdown,
    norm,
    aggregate_by,
)
from calmroads.operators.spans import MIN_STRETCH_M

MAX_PIECE_LENGTH_M = 100.0
ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
OTHER_ENDPOINT_COLUMNS = ("ax", "ay", "bx", "by")
MEASURED_PIECE_COLUMNS = (*ENDPOINT_COLUMNS, "m1", "m2", "at_vertex")


def to_vertices(layer: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode geometries into one row per vertex, with ``columns``, ``part_no``, ``vertex_no``, ``x`` and ``y``."""
    parts = layer.selectExpr(*columns, "posexplode(geom.parts) AS (part_no, part)")
    vertices = parts.selectExpr(
        *columns, "part_no", "posexplode(part) AS (vertex_no, v)"
    )
    return vertices.selectExpr(*columns, "part_no", "vertex_no", "v.x AS x", "v.y AS y")


def to_edges(
    layer: DataFrame,
    columns: Sequence[str],
    parts_expr: str = "geom.parts",
    ends: Sequence[str] = ENDPOINT_COLUMNS,
) -> DataFrame:
    """Explode geometries into one row per edge, with ``columns``, which may include ``part_no`` and ``edge_no``.

    A part with a single vertex produces one zero-length edge.
    """
    parts = layer.selectExpr("*", f"posexplode({parts_expr}) AS (part_no, part)")
    edges = with_derived_columns(
        parts,
        edge_no="explode(IF(size(part) > 0, sequence(0, greatest(size(part) - 2, 0)), NULL))",
    )
    coord_exprs = [
        f"part[{index}].{axis}"
        for index in ("edge_no", "least(edge_no + 1, size(part) - 1)")
        for axis in "xy"
    ]
    return edges.selectExpr(
        *columns, *(f"{expr} AS {name}" for expr, name in zip(coord_exprs, ends))
    )


def _interpolate_expr(axis: str, fraction: str) -> str:
    """Build a linear interpolation expression that reproduces both endpoints exactly."""
    return f"IF({fraction} >= 1, {axis}2, {axis}1 + ({axis}2 - {axis}1) * ({fraction}))"


def _subdivide_edges(
    edges: DataFrame,
    columns: Sequence[str],
    axes: str,
    max_length_m: float = MAX_PIECE_LENGTH_M,
) -> DataFrame:
    with_piece_count = with_derived_columns(
        edges,
        shares=f"greatest(ceil({norm('x2 - x1', 'y2 - y1')} / {double(max_length_m)}), 1)",
    )
    return with_piece_count.selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    ).selectExpr(
        *columns,
        *(f"{_interpolate_expr(axis, 'share / shares')} AS {axis}1" for axis in axes),
        *(
            f"{_interpolate_expr(axis, '(share + 1) / shares')} AS {axis}2"
            for axis in axes
        ),
    )


def split_pieces(pieces: DataFrame, max_length_m: float) -> DataFrame:
    """Subdivide measured pieces so that none is longer than ``max_length_m``."""
    if max_length_m >= MAX_PIECE_LENGTH_M:
        return pieces
    columns = [name for name in pieces.columns if name not in MEASURED_PIECE_COLUMNS]
    return _subdivide_edges(
        pieces, [*columns, "at_vertex AND share = 0 AS at_vertex"], "xym", max_length_m
    )


def to_pieces(layer: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split a layer in metric coordinates into pieces, each with its feature's ``columns``."""
    return _subdivide_edges(to_edges(layer, columns), columns, "xy")


def to_measured_pieces(
    lines: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] = (),
    once: Sequence[str] = (),
) -> DataFrame:
    """Split lines in metric coordinates into measured pieces, each with its line's ``key`` and ``columns``.

    Columns in ``once`` are populated only on a line's first piece and are null elsewhere. ``line_m`` is the total
    line length, and ``at_vertex`` indicates whether the piece starts at one of the line's vertices.
    """
    edge_length = norm("x2 - x1", "y2 - y1")
    window_prefix = f"PARTITION BY {', '.join(key)} ORDER BY part_no, edge_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    first_edge_exprs = (
        f"IF(part_no = 0 AND edge_no = 0, {name}, NULL) AS {name}" for name in once
    )
    edges = with_derived_columns(
        to_edges(lines, [*key, *columns, "part_no", "edge_no", *first_edge_exprs]),
        m1=f"coalesce(sum({edge_length}) OVER ({window_prefix} 1 PRECEDING), 0D)",
        m2=f"sum({edge_length}) OVER ({window_prefix} CURRENT ROW)",
        line_m=f"sum({edge_length}) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    output_exprs = [*key, *columns, "line_m", "share = 0 AS at_vertex"]
    output_exprs += [f"IF(share = 0, {name}, NULL) AS {name}" for name in once]
    return _subdivide_edges(edges.filter("m2 > m1 OR edge_no = 0"), output_exprs, "xym")


def points_to_pieces(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert rows with coordinates ``x, y`` to zero-length pieces."""
    return points.selectExpr(*columns, "x AS x1", "y AS y1", "x AS x2", "y AS y2")


def trim_pieces(pieces: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim each measured piece to the interval from ``from_m`` to ``to_m``."""
    start_fraction, end_fraction = (
        f"IF(m2 > m1, ({measure} - m1) / (m2 - m1), 0D)"
        for measure in ("from_m", "to_m")
    )
    return pieces.selectExpr(
        *columns,
        *(f"{_interpolate_expr(axis, start_fraction)} AS {axis}1" for axis in "xy"),
        *(f"{_interpolate_expr(axis, end_fraction)} AS {axis}2" for axis in "xy"),
        "from_m AS m1",
        "to_m AS m2",
        "at_vertex AND from_m = m1 AS at_vertex",
    )


def expanded_piece_bbox_exprs(
    margin: float | str, ends: Sequence[str] = ENDPOINT_COLUMNS
) -> list[str]:
    """Return ``xmin, ymin, xmax, ymax`` expressions for a piece's bounding box, expanded by ``margin``."""
    x1, y1, x2, y2 = ends
    bound_ops = (("least", "-"), ("greatest", "+"))
    return [
        f"{func}({a}, {b}) {sign} {double(margin)}"
        for func, sign in bound_ops
        for a, b in ((x1, x2), (y1, y2))
    ]


def piece_bbox_aggregates(over_clause: str = "") -> dict[str, str]:
    """Return bounding box aggregates for a group of pieces, or window expressions if ``over_clause`` is given."""
    return {
        "xmin": f"min(least(x1, x2)) {over_clause}",
        "ymin": f"min(least(y1, y2)) {over_clause}",
        "xmax": f"max(greatest(x1, x2)) {over_clause}",
        "ymax": f"max(greatest(y1, y2)) {over_clause}",
    }


def to_multilines(pieces: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble disjoint measured pieces into one row per line, grouping by ``columns``.

    ``geom`` has one part per contiguous run, in the line's direction; ``runs`` holds their ``from_m`` and ``to_m`` and
    ``length_m`` their total length. Gaps under a millimetre are closed and runs under a millimetre are dropped.
    """
    min_length = double(MIN_STRETCH_M)
    lines = aggregate_by(
        pieces,
        columns,
        path="sort_array(collect_list(struct(m1, m2, at_vertex, x1, y1, x2, y2)))",
    )
    is_run_boundary = (
        f"i = 0 OR i = size(path) OR path[i].m1 - path[i - 1].m2 >= {min_length}"
    )
    slice_run = "i -> slice(path, breaks[i - 1] + 1, breaks[i] - breaks[i - 1])"
    to_run_struct = "run -> struct(run[0].m1 AS from_m, element_at(run, -1).m2 AS to_m, run AS pieces)"
    with_runs = with_derived_columns(
        lines,
        breaks=f"filter(sequence(0, size(path)), i -> {is_run_boundary})",
        unbroken=f"transform(transform(sequence(1, size(breaks) - 1), {slice_run}), {to_run_struct})",
        found=f"filter(unbroken, run -> run.to_m - run.from_m >= {min_length})",
    )
    start_vertices = f"transform(filter(run.pieces, (p, i) -> i = 0 OR p.at_vertex), p -> {make_vertex('p.x1', 'p.y1')})"
    end_vertex = make_vertex(
        "element_at(run.pieces, -1).x2", "element_at(run.pieces, -1).y2"
    )
    parts_expr = (
        f"transform(found, run -> concat({start_vertices}, array({end_vertex})))"
    )
    return filter_no_pushdown(with_runs, "size(found) > 0").selectExpr(
        *columns,
        "aggregate(found, 0D, (total, run) -> total + (run.to_m - run.from_m)) AS length_m",
        "transform(found, run -> struct(run.from_m AS from_m, run.to_m AS to_m)) AS runs",
        f"{geometry('line', METRIC_SRID, parts_expr)} AS geom",
    )
