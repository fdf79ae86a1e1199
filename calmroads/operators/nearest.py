"""Nearest-neighbour joins against lines in metric coordinates.

Distances are compared in whole millimetres and ties are broken by the smallest line key, so floating-point error does
not determine a match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.planar import filter_within_distance
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    expand_bbox_bounds,
    has_geometry,
    with_bbox,
)
from calmroads.functions.sql import with_derived_columns, double, norm, aggregate_by
from calmroads.model import union_tables
from calmroads.operators.grid import (
    CELL_KEY,
    cell_index_expr,
    join_cells,
    join_salted_cells,
    explode_boxes_to_cells,
)
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    OTHER_ENDPOINT_COLUMNS,
    MAX_PIECE_LENGTH_M,
    points_to_pieces,
    to_edges,
)
from calmroads.operators.proximity import CELL_M, distance_join, join_nearby_pieces
from calmroads.runtime import materialize, materialize_all, materialize_as_parquet

_DISTANCE_ORDER = f"floor(distance_m * 1000 + 0.5D), {', '.join(FEATURE_KEY)}"
# Pieces are replicated to every cell in range, so cells are several pieces wide and most pieces are shuffled once.
_POINT_CELL_M = 5 * MAX_PIECE_LENGTH_M
_INITIAL_RADIUS_M = 150.0
# Each level of the grid pyramid has cells eight times as wide as the one below; the widest are 1,024 km.
_LEVELS, _LEVEL_BITS = 5, 3
# Number of levels used for the initial bound. At coarser levels, most features would fall into the same cell.
_NEARBY_LEVELS = 3
# Maximum distance from a feature to the start of a piece that comes within its bound, plus a one-metre margin for ties.
_SEARCH_RADIUS_EXPR = f"bound + {double(MAX_PIECE_LENGTH_M + 1)}"


def _get_line_columns(pieces: DataFrame) -> list[str]:
    return [name for name in pieces.columns if name not in ENDPOINT_COLUMNS]


def find_nearest_line(
    points: DataFrame, key: Sequence[str], pieces: DataFrame, radius_m: float
) -> DataFrame:
    """Return the nearest line's columns, ``distance_m`` and ``n_within`` for each point ``x, y``.

    Points with no line within ``radius_m`` are omitted.
    """
    line_columns = _get_line_columns(pieces)
    pairs = join_nearby_pieces(
        points_to_pieces(points, key),
        pieces,
        radius_m,
        cell_m=max(_POINT_CELL_M, radius_m),
        longest_m=0,
    )
    line_distances = aggregate_by(
        filter_within_distance(pairs, radius_m),
        [*key, *line_columns],
        distance_m="min(distance_m)",
    )
    nearest_expr = f"min_by(struct({', '.join(line_columns)}, distance_m), struct({_DISTANCE_ORDER}))"
    return aggregate_by(
        line_distances, key, best=nearest_expr, n_within="count(*)"
    ).select(*key, "best.*", "n_within")


def _cell_size_expr(level: int | str) -> str:
    """Return a SQL expression for the cell width at a pyramid level."""
    return f"({double(CELL_M)} * shiftleft(1, {_LEVEL_BITS} * {level}))"


def _build_pyramid(indexed_pieces: DataFrame, k: int) -> DataFrame:
    """Return the non-empty cells of each ``level``, with a point ``x, y`` and ``rank`` for up to ``k`` lines each."""
    line_points = aggregate_by(
        indexed_pieces, [*CELL_KEY, *FEATURE_KEY], at="min(struct(x1 AS x, y1 AS y))"
    )
    points_by_level = with_derived_columns(
        line_points, level=f"explode(sequence(0, {_LEVELS - 1}))"
    ).selectExpr(
        "level",
        *(f"shiftright({name}, {_LEVEL_BITS} * level) AS {name}" for name in CELL_KEY),
        *FEATURE_KEY,
        "at.*",
    )
    rank_expr = f"row_number() OVER (PARTITION BY level, {', '.join(CELL_KEY)} ORDER BY {', '.join(FEATURE_KEY)})"
    return materialize(
        with_derived_columns(points_by_level, rank=rank_expr).filter(f"rank <= {k}")
    )


def _tighten_bounds(points: DataFrame, key: Sequence[str], k: int) -> DataFrame:
    """Lower each feature's ``bound`` to the distance within which it has points ``x, y`` on ``k`` distinct lines."""
    partition_by = f"PARTITION BY {', '.join(key)}"
    # Repartition by feature so that both windows share one shuffle.
    with_max_distance = with_derived_columns(
        points.repartition(*key),
        at_most=norm(
            *(f"greatest({axis} - {axis}min, {axis}max - {axis})" for axis in "xy")
        ),
    )
    with_nearest_flag = with_derived_columns(
        with_max_distance,
        is_best=f"row_number() OVER ({partition_by}, {', '.join(FEATURE_KEY)} ORDER BY at_most) = 1",
    )
    window_spec = f"{partition_by} ORDER BY at_most ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    kth_distance = (
        f"nth_value(IF(is_best, at_most, NULL), {k}) IGNORE NULLS OVER ({window_spec})"
    )
    return with_nearest_flag.selectExpr(
        "* EXCEPT (at_most, is_best, bound)", f"least(bound, {kth_distance}) AS bound"
    )


def _initialize_search(
    boxes: DataFrame, key: Sequence[str], pyramid: DataFrame, k: int
) -> DataFrame:
    """Give each box an initial ``bound``, from the cells around its centre, and a starting ``level``.

    The search starts at the finest level where a 3x3 block of parent cells covers everything within the bound. A box
    with fewer than ``k`` nearby lines has an infinite bound and starts at the coarsest level.
    """
    unbounded = with_derived_columns(
        boxes.select(*key, *BBOX_COLUMNS), bound="double('infinity')"
    )
    boxes_by_level = with_derived_columns(
        unbounded, level=f"explode(sequence(0, {_NEARBY_LEVELS - 1}))"
    )
    centre_bbox = [
        f"({axis}min + {axis}max) / 2 {sign} {double(CELL_M)}"
        for sign in "-+"
        for axis in "xy"
    ]
    nearby_points = join_cells(
        explode_boxes_to_cells(boxes_by_level, centre_bbox, _cell_size_expr("level")),
        pyramid,
        ["level"],
    )
    # Read the bound from each box's original row, whose level is null, so that boxes with no nearby lines are kept.
    bounded = (
        _tighten_bounds(union_tables([nearby_points, unbounded]), key, k)
        .filter("level IS NULL")
        .select(*unbounded.columns)
    )
    radius = f"greatest(xmax - xmin, ymax - ymin) / 2 + {_SEARCH_RADIUS_EXPR}"
    level_cases = " ".join(
        f"WHEN {radius} <= {_cell_size_expr(level + 1)} THEN {level}"
        for level in range(_LEVELS - 1)
    )
    # A checkpoint would keep the join's inflated size estimate, causing Spark to build Bloom filters for every level.
    return materialize_as_parquet(
        boxes.sparkSession,
        with_derived_columns(
            bounded, level=f"CASE {level_cases} ELSE {_LEVELS - 1} END"
        ),
    )


def find_candidate_cells(
    boxes: DataFrame, key: Sequence[str], indexed_pieces: DataFrame, k: int
) -> DataFrame:
    """Pair each feature's ``key`` with the cells of ``indexed_pieces`` that may contain one of its ``k`` nearest lines.

    The search descends a pyramid of the non-empty cells. Points on ``k`` distinct lines give an upper ``bound`` on the
    distance to the k-th nearest line. The bound propagates to finer levels, so cells beyond it are pruned before any
    shuffle.
    """
    pyramid = _build_pyramid(indexed_pieces, k)
    initial_bounds = _initialize_search(boxes, key, pyramid, k)
    cells = with_derived_columns(
        initial_bounds.filter(f"level = {_LEVELS - 1}"), cell_x="0L", cell_y="0L"
    )
    for level in reversed(range(_LEVELS)):
        parent_template = "0L"
        if level < _LEVELS - 1:
            parent_template = f"shiftright({{}}, {_LEVEL_BITS})"
            cells = union_tables(
                [
                    cells,
                    explode_boxes_to_cells(
                        initial_bounds.filter(f"level = {level}"),
                        expand_bbox_bounds(_SEARCH_RADIUS_EXPR),
                        _cell_size_expr(level + 1),
                    ),
                ]
            )
        children = with_derived_columns(
            pyramid.filter(f"level = {level}"), child="struct(cell_x, cell_y)"
        ).selectExpr(
            *(f"{parent_template.format(name)} AS {name}" for name in CELL_KEY),
            "child",
            "rank",
            *FEATURE_KEY,
            "x",
            "y",
        )
        cell_size = _cell_size_expr(level)
        axis_distances = (
            f"greatest(child.cell_{axis} * {cell_size} - {axis}max, {axis}min - (child.cell_{axis} + 1) * {cell_size}, 0D)"
            for axis in "xy"
        )
        within_radius = f"{norm(*axis_distances)} <= {_SEARCH_RADIUS_EXPR}"
        bounded = _tighten_bounds(
            join_cells(cells, children).filter(within_radius), key, k
        )
        cells = bounded.filter(f"rank = 1 AND {within_radius}").select(
            *key, *BBOX_COLUMNS, "bound", "child.*"
        )
    return cells.drop(*BBOX_COLUMNS)


def find_k_nearest_lines(
    features: DataFrame, key: Sequence[str], pieces: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest lines of each feature, with ``rank`` and ``distance_m`` and no distance limit.

    A short-range distance join resolves most features. The rest are joined only to the lines in the cells returned by
    ``find_candidate_cells``.
    """
    pieces, geometries = materialize_all(
        pieces, features.filter(has_geometry()).select(*key, "geom")
    )
    pair_columns = [*key, *_get_line_columns(pieces)]
    partition_by = f"PARTITION BY {', '.join(key)}"

    def keep_top_k(pairs: DataFrame) -> DataFrame:
        return with_derived_columns(
            pairs, rank=f"row_number() OVER ({partition_by} ORDER BY {_DISTANCE_ORDER})"
        ).filter(f"rank <= {k}")

    near_pairs = materialize(
        keep_top_k(
            distance_join(
                pieces, geometries, _INITIAL_RADIUS_M, pair_columns, salted=True
            )
        )
    )
    # A line at the very edge of the search radius could still tie with one just outside it.
    resolved = near_pairs.filter(
        f"rank = {k} AND distance_m < {double(_INITIAL_RADIUS_M - 0.001)}"
    )
    unresolved = materialize(
        with_bbox(geometries.join(resolved, list(key), "left_anti"))
    )
    indexed_pieces = with_derived_columns(
        pieces,
        cell_x=cell_index_expr("x1", CELL_M),
        cell_y=cell_index_expr("y1", CELL_M),
    )
    edges = to_edges(unresolved, key, ends=OTHER_ENDPOINT_COLUMNS).join(
        materialize(find_candidate_cells(unresolved, key, indexed_pieces, k)), list(key)
    )
    far_pairs = filter_within_distance(
        join_salted_cells(edges, indexed_pieces), "bound + 1"
    )
    all_pairs = union_tables(
        pairs.select(*pair_columns, "distance_m") for pairs in (near_pairs, far_pairs)
    )
    return keep_top_k(
        aggregate_by(all_pairs, pair_columns, distance_m="min(distance_m)")
    )
