"""Spatial lookups that read only the parts of a large table near a few locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.shapes import BBOX_COLUMNS
from calmroads.functions.sql import with_derived_columns, double, aggregate_by
from calmroads.operators.grid import (
    CELL_KEY,
    cell_index_expr,
    explode_boxes_to_cells,
    z_order_expr,
)
from calmroads.operators.pieces import MAX_PIECE_LENGTH_M
from calmroads.runtime import (
    materialize_distinct_keys,
    materialize,
    materialize_as_parquet,
)

_MAX_FILTER_BOXES = 32
_GRID_LEVELS = 12
_CELL_M = 500.0


def bbox_filter_expr(
    boxes: DataFrame, cell_size: float, bbox_columns: Sequence[str]
) -> str:
    """Build a SQL predicate on ``bbox_columns`` that keeps at least every row intersecting one of ``boxes``.

    The boxes are merged per grid cell, using the finest grid from ``cell_size`` upwards that leaves few enough boxes
    to push the predicate down to the Parquet scan. Data between distant boxes is then skipped.
    """
    boxes_by_level = with_derived_columns(
        boxes.select(*BBOX_COLUMNS), level=f"explode(sequence(0, {_GRID_LEVELS}))"
    )
    size_expr = f"{double(cell_size)} * pow(4, level)"
    indexed_boxes = with_derived_columns(
        boxes_by_level,
        **{
            f"cell_{axis}": f"IF(level < {_GRID_LEVELS}, {cell_index_expr(f'{axis}min', size_expr)}, 0)"
            for axis in "xy"
        },
    )
    merged_boxes = materialize(
        aggregate_by(
            indexed_boxes,
            ["level", *CELL_KEY],
            **{name: f"{name[1:]}({name})" for name in BBOX_COLUMNS},
        )
    )
    level_counts = merged_boxes.groupBy("level").count().collect()
    finest_level = min(
        (level for level, n_boxes in level_counts if n_boxes <= _MAX_FILTER_BOXES),
        default=_GRID_LEVELS,
    )
    west, south, east, north = bbox_columns
    conditions = (
        f"({east} >= {double(box.xmin)} AND {north} >= {double(box.ymin)}"
        f" AND {west} <= {double(box.xmax)} AND {south} <= {double(box.ymax)})"
        for box in merged_boxes.filter(f"level = {finest_level}").collect()
    )
    return " OR ".join(conditions) or "false"


class PieceIndex:
    """A static table of line pieces, clustered by Z-order for the frequent small lookups of a streaming query."""

    def __init__(self, pieces: DataFrame) -> None:
        with_z_order = with_derived_columns(
            pieces, place=z_order_expr("x1", "y1", _CELL_M)
        )
        clustered = (
            with_z_order.repartitionByRange("place", "osm_id")
            .sortWithinPartitions("place")
            .drop("place")
        )
        self.pieces = materialize_as_parquet(pieces.sparkSession, clustered)

    def around(self, points: DataFrame, radius_m: float) -> DataFrame:
        """Return the pieces that may be within ``radius_m`` of a point ``x, y``.

        When there are few points, the remaining pieces are never shuffled.
        """
        margin = double(radius_m + MAX_PIECE_LENGTH_M)
        boxes = points.selectExpr(
            *(
                f"{name[0]} {sign} {margin} AS {name}"
                for name, sign in zip(BBOX_COLUMNS, "--++")
            )
        )
        candidates = self.pieces.filter(
            bbox_filter_expr(boxes, _CELL_M, ("x1", "y1", "x1", "y1"))
        )
        indexed_pieces = with_derived_columns(
            candidates,
            cell_x=cell_index_expr("x1", _CELL_M),
            cell_y=cell_index_expr("y1", _CELL_M),
        )
        return indexed_pieces.join(
            materialize_distinct_keys(
                explode_boxes_to_cells(boxes, BBOX_COLUMNS, _CELL_M).select(*CELL_KEY)
            ),
            list(CELL_KEY),
            "left_semi",
        ).drop(*CELL_KEY)
