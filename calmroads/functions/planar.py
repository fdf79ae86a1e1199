"""Exact planar geometry for a pair of straight edges in one row: ``x1, y1, x2, y2`` and ``ax, ay, bx, by``.

All expressions use flat columns, so they stay within whole-stage code generation. Pairs are dropped with generators
rather than filters to avoid predicate pushdown; see ``filter_no_pushdown``.
"""

from pyspark.sql import DataFrame

from calmroads.functions.shapes import sum_over_edges
from calmroads.functions.sql import (
    with_derived_columns,
    double,
    filter_no_pushdown,
    norm,
)

# Distances below this are floating-point noise.
EPSILON_M = 1e-6


def nearest_point_fraction(x: str, y: str, dx: str, dy: str) -> str:
    """Return SQL for the fraction (0 to 1) along the edge from the origin to ``(dx, dy)`` nearest to ``(x, y)``."""
    fraction = f"(({x}) * ({dx}) + ({y}) * ({dy})) / (({dx}) * ({dx}) + ({dy}) * ({dy}) + 1e-300D)"
    return f"least(greatest({fraction}, 0D), 1D)"


def point_distance(x: str, y: str, dx: str, dy: str) -> str:
    """Return SQL for the distance between ``(x, y)`` and the edge from the origin to ``(dx, dy)``."""
    fraction = nearest_point_fraction(x, y, dx, dy)
    return norm(f"({x}) - {fraction} * ({dx})", f"({y}) - {fraction} * ({dy})")


# The second edge in the first edge's local frame: s is measured along it from its start, h perpendicular to it.
_LOCAL_FRAME_EXPRS = {
    "_len": norm("x2 - x1", "y2 - y1"),
    "_ux": "IF(_len > 0, (x2 - x1) / _len, 1D)",
    "_uy": "IF(_len > 0, (y2 - y1) / _len, 0D)",
    "_sa": "(ax - x1) * _ux + (ay - y1) * _uy",
    "_ha": "(ay - y1) * _ux - (ax - x1) * _uy",
    "_sb": "(bx - x1) * _ux + (by - y1) * _uy",
    "_hb": "(by - y1) * _ux - (bx - x1) * _uy",
    "_ds": "_sb - _sa",
    "_dh": "_hb - _ha",
}


def filter_within_distance(pairs_df: DataFrame, max_distance: float | str) -> DataFrame:
    """Keep pairs whose edges are at most ``max_distance`` apart and add their minimum distance as ``distance_m``."""
    endpoint_distances = [
        norm("greatest(-_sa, _sa - _len, 0D)", "_ha"),
        norm("greatest(-_sb, _sb - _len, 0D)", "_hb"),
        point_distance("-_sa", "-_ha", "_ds", "_dh"),
        point_distance("_len - _sa", "-_ha", "_ds", "_dh"),
    ]
    distances_df = with_derived_columns(
        pairs_df,
        **_LOCAL_FRAME_EXPRS,
        _crossing="IF(_ha * _hb < 0, _sa - _ha * _ds / _dh, -1D)",
        _apart=f"least({', '.join(endpoint_distances)})",
        _least=f"IF((_crossing >= 0 AND _crossing <= _len) OR _apart < {double(EPSILON_M)}, 0D, _apart)",
    )
    distance_if_within = f"IF(_least <= {double(max_distance)}, array(_least), NULL)"
    return distances_df.selectExpr(
        *pairs_df.columns, f"explode({distance_if_within}) AS distance_m"
    )


def with_span_within_distance(
    pairs_df: DataFrame, max_distance: float | str
) -> DataFrame:
    """Add ``from_m`` and ``to_m``, the span of the first edge within ``max_distance`` of the second.

    Pairs without a span are dropped. The buffer around an edge is a convex capsule, so the span is a single interval
    whose endpoints lie on the capsule's two circles or two sides. The first edge must include ``m1`` and ``m2``, its
    positions along its line.
    """
    r = double(max_distance)
    spans_df = with_derived_columns(
        pairs_df,
        **_LOCAL_FRAME_EXPRS,
        _chord_a=f"IF(abs(_ha) <= {r}, sqrt({r} * {r} - _ha * _ha), NULL)",
        _chord_b=f"IF(abs(_hb) <= {r}, sqrt({r} * {r} - _hb * _hb), NULL)",
        _offset=f"IF(_dh != 0, {r} / {norm('_ds', '_dh')}, NULL)",
        _left_share="IF(_dh != 0, -(_ha + _offset * _ds) / _dh, NULL)",
        _right_share="IF(_dh != 0, -(_ha - _offset * _ds) / _dh, NULL)",
        _left="IF(_left_share >= 0 AND _left_share <= 1, _sa + _left_share * _ds - _offset * _dh, NULL)",
        _right="IF(_right_share >= 0 AND _right_share <= 1, _sa + _right_share * _ds + _offset * _dh, NULL)",
        _enter="least(_sa - _chord_a, _sb - _chord_b, _left, _right)",
        _leave="greatest(_sa + _chord_a, _sb + _chord_b, _left, _right)",
    )
    return _clamp_span(spans_df, pairs_df.columns)


def with_perpendicular_span(pairs_df: DataFrame) -> DataFrame:
    """Like ``with_span_within_distance``, but for the orthogonal projection of the second edge onto the first."""
    return _clamp_span(
        with_derived_columns(
            pairs_df,
            **_LOCAL_FRAME_EXPRS,
            _enter="least(_sa, _sb)",
            _leave="greatest(_sa, _sb)",
        ),
        pairs_df.columns,
    )


def _clamp_span(spans_df: DataFrame, columns: list[str]) -> DataFrame:
    return filter_no_pushdown(spans_df, "_enter <= _len AND _leave >= 0").selectExpr(
        *columns,
        "least(m1 + greatest(_enter, 0D), m2) AS from_m",
        "IF(_leave >= _len, m2, least(m1 + _leave, m2)) AS to_m",
    )


def _orientation(x0: str, y0: str, x1: str, y1: str, x: str, y: str) -> str:
    return f"(({x1} - {x0}) * ({y} - {y0}) - ({y1} - {y0}) * ({x} - {x0}))"


_START_SIDE = _orientation("ax", "ay", "bx", "by", "x1", "y1")
_END_SIDE = _orientation("ax", "ay", "bx", "by", "x2", "y2")

# Whether the edges intersect at a single point interior to both, and that point's fraction along the first edge.
EDGES_CROSS = (
    f"({_START_SIDE} * {_END_SIDE} < 0"
    f" AND {_orientation('x1', 'y1', 'x2', 'y2', 'ax', 'ay')} * {_orientation('x1', 'y1', 'x2', 'y2', 'bx', 'by')} < 0)"
)
CROSSING_FRACTION = f"try_divide({_START_SIDE}, {_START_SIDE} - {_END_SIDE})"


def edges_within_distance(max_distance: float | str) -> str:
    """Return the ``filter_within_distance`` check as a single SQL predicate, for use in a semi join."""
    endpoint_distances = [
        point_distance(f"{end}x - x1", f"{end}y - y1", "x2 - x1", "y2 - y1")
        for end in "ab"
    ]
    endpoint_distances += [
        point_distance(f"x{end} - ax", f"y{end} - ay", "bx - ax", "by - ay")
        for end in "12"
    ]
    threshold = f"greatest({double(max_distance)}, {double(EPSILON_M)})"
    return f"({' OR '.join(f'{distance} <= {threshold}' for distance in endpoint_distances)} OR {EDGES_CROSS})"


def ray_crosses_edge(x0: str, y0: str, x1: str, y1: str, x: str, y: str) -> str:
    """Return SQL testing whether a ray cast east from ``(x, y)`` crosses an edge. A vertex on it counts as below."""
    return f"(({y0} > {y}) != ({y1} > {y}) AND ({_orientation(x0, y0, x1, y1, x, y)} > 0) = ({y1} > {y}))"


def contains_point(rings: str, x: str, y: str) -> str:
    """Return SQL for an even-odd point-in-polygon test against an array of rings or ring fragments."""
    crosses = ray_crosses_edge("{a}.x", "{a}.y", "{b}.x", "{b}.y", x, y)
    return f"({sum_over_edges(rings, f'IF({crosses}, 1, 0)', '0')} % 2 = 1)"
