"""Bounding box joins that handle any mix of box sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.shapes import BBOX_COLUMNS, bboxes_intersect
from calmroads.functions.sql import with_derived_columns, double
from calmroads.operators.grid import (
    CELL_KEY,
    cell_index_expr,
    join_cells,
    join_salted_cells,
    explode_boxes_to_cells,
)

OTHER_PREFIX = "other_"

# Each grid level has cells this many times as wide as the level below, and a box spans at most this many cells.
_FANOUT = 16
_N_SALTS = 16


def _reference_point_condition(cell_size: float | str) -> str:
    """Keep a pair only in the cell containing the lower left corner of the overlap (Dittrich and Seeger, 2000)."""
    corner_conditions = (
        f"cell_{axis} = {cell_index_expr(f'greatest({axis}min, {OTHER_PREFIX}{axis}min)', cell_size)}"
        for axis in "xy"
    )
    return " AND ".join([bboxes_intersect(OTHER_PREFIX), *corner_conditions])


def even_box_join(
    left: DataFrame, right: DataFrame, cell: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return the same pairs as ``box_join`` using a single grid. Faster when few boxes are much wider than a cell."""
    pairs = join_salted_cells(
        explode_boxes_to_cells(left, BBOX_COLUMNS, cell),
        explode_boxes_to_cells(
            right, [OTHER_PREFIX + name for name in BBOX_COLUMNS], cell
        ),
        on,
    )
    return pairs.filter(_reference_point_condition(cell)).drop(*CELL_KEY)


def _grid_level(prefix: str, cell: float) -> str:
    span = f"greatest({prefix}xmax - {prefix}xmin, {prefix}ymax - {prefix}ymin) / {double(cell * _FANOUT)}"
    return f"CAST(ceil(log({_FANOUT}, greatest({span}, 1D))) AS int)"


def _cell_size_expr(cell: float) -> str:
    return f"{double(cell)} * pow({_FANOUT}, level)"


def _build_index_entries(
    boxes: DataFrame, prefix: str, cell: float, other_side_levels: set[int]
) -> DataFrame:
    """Index each box at its own grid level and replicate it to every coarser level used by the other join side."""
    own_level_col = f"{prefix}home"
    level_exprs = ", ".join(
        [
            own_level_col,
            *(
                f"greatest({own_level_col}, {level})"
                for level in sorted(other_side_levels)
            ),
        ]
    )
    bbox_columns = [prefix + name for name in BBOX_COLUMNS]
    salts_expr = (
        f"CASE WHEN level = 0 THEN array(0) WHEN level = {own_level_col} THEN sequence(0, {_N_SALTS - 1})"
        f" ELSE array(pmod(hash({', '.join(bbox_columns)}), {_N_SALTS})) END"
    )
    with_own_level = with_derived_columns(
        boxes, **{own_level_col: _grid_level(prefix, cell)}
    )
    boxes_by_level = with_derived_columns(
        with_own_level, level=f"explode(array_distinct(array({level_exprs})))"
    )
    return explode_boxes_to_cells(
        with_derived_columns(boxes_by_level, salt=f"explode({salts_expr})"),
        bbox_columns,
        _cell_size_expr(cell),
    )


def box_join(
    left: DataFrame, right: DataFrame, cell: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose boxes overlap or touch and whose ``on`` columns are equal, returning each pair exactly once.

    The left box is ``xmin`` to ``ymax``, the right one ``other_xmin`` to ``other_ymax``; null boxes never match.
    ``cell`` is the finest grid size, in the unit of the boxes, and affects only performance.

    Each pair is joined at the grid level of its larger box, so no box covers many cells. Coarse levels are salted
    because their cells contain many small boxes replicated from finer levels. Both sides are scanned once up front to
    find which levels they use.
    """
    side_levels = left.selectExpr(
        "true AS is_left", f"{_grid_level('', cell)} AS level"
    ).union(right.selectExpr("false", _grid_level(OTHER_PREFIX, cell)))
    used_levels = side_levels.filter("level > 0").distinct().collect()
    pairs = join_cells(
        _build_index_entries(
            left, "", cell, {row.level for row in used_levels if not row.is_left}
        ),
        _build_index_entries(
            right, OTHER_PREFIX, cell, {row.level for row in used_levels if row.is_left}
        ),
        ["level", "salt", *on],
    )
    dedup_condition = f"level = greatest(home, {OTHER_PREFIX}home) AND (salt = 0 OR home != {OTHER_PREFIX}home)"
    matches = pairs.filter(
        f"{_reference_point_condition(_cell_size_expr(cell))} AND {dedup_condition}"
    )
    return matches.drop(*CELL_KEY, "level", "salt", "home", f"{OTHER_PREFIX}home")
