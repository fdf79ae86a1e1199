"""Distance joins in metres, between a piece table on the left and pieces or whole features on the right.

Each left piece is assigned to the grid cell that contains its midpoint. The right side is replicated to every cell
that could hold a left piece within range. Each pair is therefore produced exactly once, and the left side is never
replicated.

``join_nearby_pieces`` returns candidate pairs, with the right piece as ``ax, ay, bx, by``; refine them with
``filter_within_distance`` or ``with_span_within_distance``. Apart from the endpoint columns and ``on``, the two sides
must not share column names. Pass ``salted`` when both sides can be skewed towards the same cells, and checkpoint the
inputs, since they are then read twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.planar import (
    contains_point,
    with_span_within_distance,
    filter_within_distance,
)
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    expand_bbox_columns,
    make_vertex,
    vertex_count,
    with_bbox,
)
from calmroads.functions.sql import (
    with_derived_columns,
    double,
    filter_no_pushdown,
    norm,
    aggregate_by,
)
from calmroads.operators.grid import (
    CELL_KEY,
    cell_index_expr,
    cell_range_expr,
    join_cells,
    join_salted_cells,
    explode_boxes_to_cells,
)
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    OTHER_ENDPOINT_COLUMNS,
    MAX_PIECE_LENGTH_M,
    expanded_piece_bbox_exprs,
    to_edges,
)

CELL_M = 250.0

# The right side's bounding box, expanded by the search distance.
_SEARCH_BBOX_COLUMNS = tuple(f"near_{side}" for side in BBOX_COLUMNS)
_PIECE_INTERSECTS_SEARCH_BBOX = (
    "(x1 >= near_xmin OR x2 >= near_xmin) AND (x1 <= near_xmax OR x2 <= near_xmax)"
    " AND (y1 >= near_ymin OR y2 >= near_ymin) AND (y1 <= near_ymax OR y2 <= near_ymax)"
)
_SMALL_FEATURE_MAX_VERTICES = 24


def _join_by_cell_and_bbox(
    pieces: DataFrame,
    cells: DataFrame,
    on: Sequence[str],
    cell_m: float,
    salted: bool,
    **bbox_exprs: str,
) -> DataFrame:
    """Join pieces to rows in the same cell, keeping pairs where the piece's bounding box intersects the search box.

    Any ``bbox_exprs`` are evaluated after the shuffle.
    """
    indexed_pieces = with_derived_columns(
        pieces,
        cell_x=cell_index_expr("(x1 + x2) / 2", cell_m),
        cell_y=cell_index_expr("(y1 + y2) / 2", cell_m),
    )
    join_fn = join_salted_cells if salted else join_cells
    return with_derived_columns(
        join_fn(indexed_pieces, cells, on), **bbox_exprs
    ).filter(_PIECE_INTERSECTS_SEARCH_BBOX)


def _midpoint_bbox_exprs(longest_m: float) -> list[str]:
    """Return expressions that bound the midpoint of any piece intersecting the search box."""
    return [
        f"{side} {sign} {double(longest_m / 2)}"
        for side, sign in zip(_SEARCH_BBOX_COLUMNS, "--++")
    ]


def join_nearby_pieces(
    pieces: DataFrame,
    other_pieces: DataFrame,
    max_distance: float | str,
    on: Sequence[str] = (),
    cell_m: float = CELL_M,
    longest_m: float = MAX_PIECE_LENGTH_M,
    salted: bool = False,
) -> DataFrame:
    """Return candidate pairs of ``pieces`` and ``other_pieces`` that may be within ``max_distance``.

    ``max_distance`` is a number or a column of ``other_pieces``. ``longest_m`` is the maximum length of the left
    pieces; pass 0 for points.
    """
    targets = other_pieces.selectExpr(
        *(name for name in other_pieces.columns if name not in ENDPOINT_COLUMNS),
        *(
            f"{end} AS {name}"
            for end, name in zip(ENDPOINT_COLUMNS, OTHER_ENDPOINT_COLUMNS)
        ),
    )
    bbox_exprs = dict(
        zip(
            _SEARCH_BBOX_COLUMNS,
            expanded_piece_bbox_exprs(max_distance, OTHER_ENDPOINT_COLUMNS),
        )
    )
    cells = explode_boxes_to_cells(
        with_derived_columns(targets, **bbox_exprs),
        _midpoint_bbox_exprs(longest_m),
        cell_m,
    ).drop(*_SEARCH_BBOX_COLUMNS)
    return _join_by_cell_and_bbox(pieces, cells, on, cell_m, salted, **bbox_exprs).drop(
        *CELL_KEY, *_SEARCH_BBOX_COLUMNS
    )


def join_nearby_bundles(
    pieces: DataFrame, bundles: DataFrame, max_distance: float, cell_m: float
) -> DataFrame:
    """Like ``join_nearby_pieces``, where the right side is a single column holding arrays of neighbouring pieces.

    Each piece is first tested against the bounding box of a whole array. Cells can therefore be much wider than
    ``max_distance``, which limits replication of the right side.
    """
    [bundle_col], radius = bundles.columns, double(max_distance)
    bound_ops = (("array_min", "least", "-"), ("array_max", "greatest", "+"))
    bundle_bbox = (
        f"{func}({bundle_col}.{axis}1 || {bundle_col}.{axis}2) {sign} {radius}"
        for func, _, sign in bound_ops
        for axis in "xy"
    )
    bundles_with_bbox = with_derived_columns(
        bundles.filter(f"size({bundle_col}) > 0"),
        **dict(zip(_SEARCH_BBOX_COLUMNS, bundle_bbox)),
    )
    candidates = _join_by_cell_and_bbox(
        pieces,
        explode_boxes_to_cells(
            bundles_with_bbox, _midpoint_bbox_exprs(MAX_PIECE_LENGTH_M), cell_m
        ),
        (),
        cell_m,
        salted=False,
    )
    pairs = candidates.selectExpr(
        *pieces.columns,
        f"inline({bundle_col}) AS ({', '.join(OTHER_ENDPOINT_COLUMNS)})",
    )
    piece_bbox = (
        f"{func}(a{axis}, b{axis}) {sign} {radius}"
        for _, func, sign in bound_ops
        for axis in "xy"
    )
    return (
        with_derived_columns(pairs, **dict(zip(_SEARCH_BBOX_COLUMNS, piece_bbox)))
        .filter(_PIECE_INTERSECTS_SEARCH_BBOX)
        .drop(*_SEARCH_BBOX_COLUMNS)
    )


def _split_patches_along_axis(
    patches: DataFrame,
    axis: str,
    max_distance: float | str,
    cell_m: float,
    keep_beyond: str,
) -> DataFrame:
    """Replicate patches to each cell index along one axis, pruning out-of-range edges from large features."""
    half_piece = double(MAX_PIECE_LENGTH_M / 2)
    cell_size = double(cell_m)
    cell_range = cell_range_expr(
        f"near_{axis}min - {half_piece}", f"near_{axis}max + {half_piece}", cell_m
    )
    margin = f"({double(max_distance)} + {half_piece})"
    within_lower_bound = (
        f"array_max(edge.{axis}) >= cell_{axis} * {cell_size} - {margin}"
    )
    within_upper_bound = (
        f"array_min(edge.{axis}) <= (cell_{axis} + 1) * {cell_size} + {margin}"
    )
    pruned_parts = f"filter(parts, edge -> {within_lower_bound} AND ({keep_beyond} OR {within_upper_bound}))"
    indexed = patches.selectExpr("*", f"{cell_range} AS cell_{axis}")
    return indexed.selectExpr(
        "* EXCEPT (parts)", f"IF(is_large, {pruned_parts}, parts) AS parts"
    )


def _build_patches(
    features: DataFrame, max_distance: float | str, cell_m: float
) -> DataFrame:
    """Build one row (a *patch*) per feature and cell, with the ``parts`` of the feature relevant to that cell.

    Small features are replicated whole. Large features are split into edges, and each cell gets only the nearby edges
    plus, for polygons, the edges due east of it, which the point-in-polygon test needs.
    """
    columns = [name for name in features.columns if name != "geom"]
    edges_expr = "flatten(transform(geom.parts, part -> transform(sequence(1, size(part) - 1), i -> slice(part, i, 2))))"
    patches = with_bbox(features).selectExpr(
        *columns,
        *expand_bbox_columns(max_distance, "near_"),
        "geom.kind = 'polygon' AS is_area",
        f"{vertex_count()} > {_SMALL_FEATURE_MAX_VERTICES} AS is_large",
        f"IF(is_large, {edges_expr}, geom.parts) AS parts",
    )
    patches_by_row = _split_patches_along_axis(
        patches, "y", max_distance, cell_m, keep_beyond="false"
    )
    return filter_no_pushdown(
        _split_patches_along_axis(
            patches_by_row, "x", max_distance, cell_m, keep_beyond="is_area"
        ),
        "size(parts) > 0",
    )


def _explode_patch_edges(pairs: DataFrame, n_samples: str) -> DataFrame:
    """Explode (piece, patch) pairs into (piece, edge) pairs.

    To account for a polygon's interior, ``n_samples`` evenly spaced points are sampled along the piece. Those inside
    the polygon are appended to its edges as zero-length edges.
    """
    sample_point = make_vertex(
        "x1 + (x2 - x1) * (k - 0.5D) / n_samples",
        "y1 + (y2 - y1) * (k - 0.5D) / n_samples",
    )
    interior_samples = f"filter(transform(sequence(1, n_samples), k -> {sample_point}), p -> {contains_point('parts', 'p.x', 'p.y')})"
    parts_expr = f"IF(is_area AND n_samples > 0, concat(parts, transform({interior_samples}, p -> array(p))), parts)"
    columns = [
        name
        for name in pairs.columns
        if name
        not in (*CELL_KEY, *_SEARCH_BBOX_COLUMNS, "is_area", "is_large", "parts")
    ]
    return to_edges(
        with_derived_columns(pairs, n_samples=n_samples),
        columns,
        parts_expr,
        OTHER_ENDPOINT_COLUMNS,
    )


def distance_join(
    pieces: DataFrame,
    features: DataFrame,
    max_distance: float | str,
    keys: Sequence[str],
    on: Sequence[str] = (),
    cell_m: float = CELL_M,
    salted: bool = False,
) -> DataFrame:
    """Return the minimum ``distance_m`` per ``keys`` combination with a piece within ``max_distance`` of a feature.

    ``max_distance`` is a number or a column of ``features``. A polygon includes its interior but not its holes. A piece
    that is inside a polygon without intersecting its boundary is fully contained, so one sample point is sufficient.
    """
    radius = double(max_distance)
    starts_in_bbox = " AND ".join(
        f"{axis}1 >= near_{axis}min + {radius} AND {axis}1 <= near_{axis}max - {radius}"
        for axis in "xy"
    )
    pairs = _join_by_cell_and_bbox(
        pieces, _build_patches(features, max_distance, cell_m), on, cell_m, salted
    )
    edges = _explode_patch_edges(pairs, n_samples=f"IF({starts_in_bbox}, 1, 0)")
    return aggregate_by(
        filter_within_distance(edges, max_distance), keys, distance_m="min(distance_m)"
    )


def clip_to_buffers(
    pieces: DataFrame,
    features: DataFrame,
    max_distance: float | str,
    on: Sequence[str] = (),
    salted: bool = False,
) -> DataFrame:
    """Return the spans of measured pieces within ``max_distance`` of each feature. Spans of one pair may overlap.

    Sampling a polygon's interior is exact here. Every point of a piece has a sample within ``max_distance``, so if a
    point is inside the polygon and farther than that from its boundary, its sample is also inside.
    """
    radius = double(max_distance)
    intersects_inset_bbox = " AND ".join(
        f"least(greatest({axis}1, {axis}2), near_{axis}max - 2 * {radius})"
        f" >= greatest(least({axis}1, {axis}2), near_{axis}min + 2 * {radius})"
        for axis in "xy"
    )
    n_samples = f"IF({intersects_inset_bbox}, greatest(ceil({norm('x2 - x1', 'y2 - y1')} / (1.9D * {radius})), 1), 0)"
    pairs = _join_by_cell_and_bbox(
        pieces, _build_patches(features, max_distance, CELL_M), on, CELL_M, salted
    )
    return with_span_within_distance(
        _explode_patch_edges(pairs, n_samples), max_distance
    )
