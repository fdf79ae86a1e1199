"""SQL expressions for the geometry column, ``struct<kind, srid, parts: array<array<struct<x, y>>>>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.sql import double, norm, text

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
LONLAT_BBOX_COLUMNS = ("west", "south", "east", "north")


def geometry(kind: str, srid: int, parts: str) -> str:
    """Return SQL that builds a geometry struct from an array of vertex lists."""
    return f"named_struct('kind', {text(kind)}, 'srid', {srid}, 'parts', {parts})"


def make_vertex(x: str, y: str) -> str:
    """Return SQL that builds a vertex struct."""
    return f"named_struct('x', {x}, 'y', {y})"


def vertex_count(geom: str = "geom") -> str:
    """Return SQL for the number of vertices, including duplicates; 0 for a null geometry."""
    return f"greatest(size(flatten({geom}.parts)), 0)"


def has_geometry(geom: str = "geom") -> str:
    """Return SQL testing whether the geometry has at least one vertex."""
    return f"({vertex_count(geom)} > 0)"


def edge_count(geom: str = "geom") -> str:
    """Return SQL for the number of straight edges, including zero-length ones."""
    return f"greatest({vertex_count(geom)} - size({geom}.parts), 0)"


def sum_over_edges(parts: str, term: str, zero: str = "0D") -> str:
    """Return SQL summing ``term`` over all edges in ``parts``. ``{a}`` and ``{b}`` are endpoint placeholders."""
    edge_terms = f"transform(part, (v, i) -> IF(i = 0, {zero}, {term.format(a='part[i - 1]', b='v')}))"
    return f"aggregate({parts}, {zero}, (before, part) -> aggregate({edge_terms}, before, (total, term) -> total + term))"


def length(geom: str = "geom") -> str:
    """Return SQL for the total edge length in CRS units; null for a null or empty geometry."""
    total = sum_over_edges(f"{geom}.parts", norm("{b}.x - {a}.x", "{b}.y - {a}.y"))
    return f"IF({has_geometry(geom)}, {total}, NULL)"


def ring_area(ring: str) -> str:
    """Return SQL for the signed area of a simple closed ring, positive if it is anticlockwise."""
    return sum_over_edges(
        f"array({ring})", "({a}.x - {b}.x) * ({a}.y + {b}.y - 2 * part[0].y) / 2"
    )


def with_bbox(
    df: DataFrame, geom: str = "geom", bbox_columns: Sequence[str] = BBOX_COLUMNS
) -> DataFrame:
    """Add the bounding box, by default as ``xmin, ymin, xmax, ymax``; null for a null or empty geometry."""
    xs = f"flatten({geom}.parts).x"
    ys = f"flatten({geom}.parts).y"
    bounds = (
        f"struct(array_min({xs}), array_min({ys}), array_max({xs}), array_max({ys}))"
    )
    return df.drop(*bbox_columns).selectExpr(
        "*", f"inline(array({bounds})) AS ({', '.join(bbox_columns)})"
    )


def expand_bbox_bounds(margin: float | str) -> list[str]:
    """Return SQL for the four bounds of the bounding box, expanded by ``margin``."""
    return [
        f"{column} {sign} {double(margin)}"
        for column, sign in zip(BBOX_COLUMNS, "--++")
    ]


def expand_bbox_columns(margin: float | str, prefix: str = "") -> list[str]:
    """Return select expressions for the expanded bounds, aliased to the bounding box columns with ``prefix``."""
    return [
        f"{bound} AS {prefix}{column}"
        for bound, column in zip(expand_bbox_bounds(margin), BBOX_COLUMNS)
    ]


def bboxes_intersect(prefix: str) -> str:
    """Return SQL testing whether the bounding box overlaps or touches the one whose columns start with ``prefix``."""
    return f"(xmin <= {prefix}xmax AND {prefix}xmin <= xmax AND ymin <= {prefix}ymax AND {prefix}ymin <= ymax)"


def bbox_within(prefix: str) -> str:
    """Return SQL testing whether the bounding box is within the one whose columns start with ``prefix``, inclusive."""
    return f"(xmin >= {prefix}xmin AND xmax <= {prefix}xmax AND ymin >= {prefix}ymin AND ymax <= {prefix}ymax)"
