"""Square grids, which turn spatial joins into equi-joins on a cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from calmroads.functions.sql import with_derived_columns, double, aggregate_by
from calmroads.operators.keys import bloom_prefilter
from calmroads.runtime import broadcast_if_small, materialize

CELL_KEY = ("cell_x", "cell_y")

ROWS_PER_SALT = 1000
PAIRS_PER_SALT = 250_000


def cell_index_expr(coordinate: str, size: float | str) -> str:
    """The index of the cell that holds a coordinate."""
    return f"floor(({coordinate}) / {double(size)})"


def cell_range_expr(low: str, high: str, size: float | str) -> str:
    """A generator of the indexes of all cells that an interval meets."""
    return f"explode(sequence({cell_index_expr(low, size)}, {cell_index_expr(high, size)}))"


def explode_boxes_to_cells(
    rows: DataFrame, box: Sequence[str], size: float | str
) -> DataFrame:
    """Repeat each row for every cell ``cell_x, cell_y`` that its box meets."""
    xmin, ymin, xmax, ymax = box
    columns = rows.selectExpr("*", f"{cell_range_expr(xmin, xmax, size)} AS cell_x")
    return columns.selectExpr("*", f"{cell_range_expr(ymin, ymax, size)} AS cell_y")


def explode_edges_to_cells(
    edges: DataFrame, ends: Sequence[str], size: float
) -> DataFrame:
    """Repeat each edge for the cells that it passes through, which for a long diagonal are far fewer than its box."""
    x1, y1, x2, y2 = ends
    slack = double(size / 1e6)
    west = f"least({x1}, {x2})"
    east = f"greatest({x1}, {x2})"

    def height(x: str, if_vertical: str) -> str:
        share = f"try_divide(least(greatest({x}, {west}), {east}) - {x1}, {x2} - {x1})"
        return f"coalesce({y1} + ({y2} - {y1}) * {share}, {if_vertical})"

    columns = edges.selectExpr(
        "*",
        f"{cell_range_expr(f'{west} - {slack}', f'{east} + {slack}', size)} AS cell_x",
    )
    sides = f"{height(f'cell_x * {double(size)}', y1)}, {height(f'(cell_x + 1) * {double(size)}', y2)}"
    rows = cell_range_expr(
        f"least({sides}) - {slack}", f"greatest({sides}) + {slack}", size
    )
    return columns.selectExpr("*", f"{rows} AS cell_y")


def join_cells(left: DataFrame, right: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Join on the cell and on any further equal columns.

    Size estimates do not see that rows were spread over cells, so neither side may be broadcast on their word. A
    sort-merge join spills, and adaptive execution splits a crowded cell over many tasks.
    """
    return left.join(right.hint("merge"), [*CELL_KEY, *on])


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Each ``key`` that both sides have, with the ``n_salts`` that its pairs call for."""
    sides = left.selectExpr(*key, "true AS is_left").union(
        right.selectExpr(*key, "false")
    )
    counts = aggregate_by(
        sides.dropna(), key, n_left="count_if(is_left)", n_right="count_if(NOT is_left)"
    )
    needed = f"ceil(n_left * greatest(n_right / {PAIRS_PER_SALT}, 1 / {ROWS_PER_SALT}))"
    shared = counts.filter("n_left > 0 AND n_right > 0")
    return materialize(shared.selectExpr(*key, f"least({needed}, n_left) AS n_salts"))


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str], drop_copies: bool = False
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides and the columns for an inner or semi join, so that no task gets too many pairs of one ``key``.

    The pairs of a cell that is crowded on both sides take long before its bytes are enough for adaptive execution to
    split it. So both sides, which should be checkpointed, are counted first. Every key with too many pairs or left
    rows has its left rows divided into shares by a ``salt``, and its right rows repeated for each share. Most rows
    without a partner are dropped before the shuffle. With ``drop_copies``, a crowded key's right rows are distinct.
    """
    shared = _compute_salt_counts(left, right, key)
    left, right = (bloom_prefilter(side, shared.select(*key)) for side in (left, right))
    crowded = shared.filter("n_salts > 1")
    if (n_crowded := crowded.count()) and drop_copies:
        keys = broadcast_if_small(crowded.select(*key), n_crowded)
        piles = materialize(right.join(keys, list(key), "left_semi").distinct())
        right = right.join(keys, list(key), "left_anti").unionByName(piles)
        crowded = _compute_salt_counts(
            left.join(keys, list(key), "left_semi"), piles, key
        ).filter("n_salts > 1")
        n_crowded = crowded.count()
    if not n_crowded:
        return left, right, list(key)
    shares = broadcast_if_small(crowded, n_crowded)

    def salted(rows: DataFrame, salt: str) -> DataFrame:
        return with_derived_columns(
            rows.join(shares, list(key), "left").fillna(1, ["n_salts"]), salt=salt
        ).drop("n_salts")

    divided = salted(left, f"pmod(xxhash64({', '.join(left.columns)}), n_salts)")
    return divided, salted(right, "explode(sequence(0, n_salts - 1))"), [*key, "salt"]


def join_salted_cells(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """The same rows as ``join_cells``, for joins in which both sides can be crowded in the same place."""
    left, right, key = salt_skewed_keys(left, right, [*CELL_KEY, *on])
    return left.join(right.hint("merge"), key).drop("salt")


def semi_join_cells(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: str
) -> DataFrame:
    """The left rows that meet ``condition`` with some right row of their cell. Each stops at its first match."""
    left, right, key = salt_skewed_keys(left, right, [*CELL_KEY, *on], drop_copies=True)
    renamed = right.withColumnsRenamed({name: f"right_{name}" for name in key}).hint(
        "merge"
    )
    matches = " AND ".join([*(f"{name} = right_{name}" for name in key), condition])
    return left.join(renamed, expr(matches), "left_semi").drop("salt")


def z_order_expr(x: str, y: str, unit: float | str) -> str:
    """The place of a position along the Z curve. Reading binary digits in base four spaces them for interleaving."""
    column, row = (
        f"CAST(conv(bin(pmod({cell_index_expr(value, unit)}, {2**24})), 4, 10) AS bigint)"
        for value in (x, y)
    )
    return f"({column} + 2 * {row})"
