"""Detection of edges that cross at a single point interior to both. Touching and collinear overlap do not count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.planar import EDGES_CROSS
from calmroads.functions.shapes import vertex_count
from calmroads.functions.sql import filter_no_pushdown
from calmroads.operators.grid import CELL_KEY, join_salted_cells, explode_edges_to_cells
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    OTHER_ENDPOINT_COLUMNS,
    to_edges,
)

_CELL_M = 250.0
_SMALL_FEATURE_MAX_VERTICES = 32


def find_crossing_edges(
    edges: DataFrame, other_edges: DataFrame, condition: str, on: Sequence[str] = ()
) -> DataFrame:
    """Return the crossing pairs of ``edges`` and ``other_edges`` that satisfy ``condition``.

    The endpoint columns are ``x1`` to ``y2`` in ``edges`` and ``ax`` to ``by`` in ``other_edges``. The rows of each
    side must be distinct, so they should include their edge numbers.
    """
    pairs = join_salted_cells(
        explode_edges_to_cells(edges, ENDPOINT_COLUMNS, _CELL_M),
        explode_edges_to_cells(other_edges, OTHER_ENDPOINT_COLUMNS, _CELL_M),
        on,
    )
    return pairs.filter(f"{condition} AND {EDGES_CROSS}").drop(*CELL_KEY).distinct()


def find_self_crossings(layer: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each unordered pair of crossing edges within a feature, as ``key`` and the endpoints of both edges.

    Nearly all features have few vertices, and these are checked within their own row to avoid a shuffle.
    """
    edge_id, other_edge_id = (
        f"struct(part_no, edge_no) AS {name}" for name in ("edge", "other_edge")
    )
    is_small = f"{vertex_count()} <= {_SMALL_FEATURE_MAX_VERTICES}"
    small_features = layer.filter(is_small)
    large_features = layer.filter(f"NOT {is_small}")
    small_edge_pairs = to_edges(
        to_edges(small_features, [*key, edge_id, "geom"]),
        [*key, "edge", *ENDPOINT_COLUMNS, other_edge_id],
        ends=OTHER_ENDPOINT_COLUMNS,
    )
    large_crossings = find_crossing_edges(
        to_edges(large_features, [*key, edge_id]),
        to_edges(large_features, [*key, other_edge_id], ends=OTHER_ENDPOINT_COLUMNS),
        "edge < other_edge",
        on=key,
    )
    columns = [*key, *ENDPOINT_COLUMNS, *OTHER_ENDPOINT_COLUMNS]
    return (
        filter_no_pushdown(small_edge_pairs, f"{EDGES_CROSS} AND edge < other_edge")
        .select(*columns)
        .union(large_crossings.select(*columns))
    )
