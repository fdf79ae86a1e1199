"""Dissolve, erosion and morphological closing of buffered lines without building a single large geometry.

The input is a table of *capsules*: pieces with a ``radius_m``. Their union is stored as one row per grid cell, holding
the fully covered squares, the *rims* (tangent lines) that cross the other squares, and the cell's portion of the
outline and area.

Dissolving is an aggregation: each batch of capsules is reduced to its coverage, and the coverages are merged by cell.
Capsules are never self-joined, so the cost per capsule is no higher in dense areas, where thousands overlap, than in
sparse ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from calmroads.functions.coverage import (
    N_HEADING_BINS,
    TANGENT_SCHEMA,
    SQUARES_PER_SIDE,
    TOLERANCE_M,
    OUTLINE_SCHEMA,
    max_cell_size,
    rims_of_capsules,
    trace_cells,
)
from calmroads.functions.planar import with_span_within_distance, filter_within_distance
from calmroads.functions.sql import with_derived_columns, double, aggregate_by
from calmroads.operators.grid import CELL_KEY, cell_index_expr
from calmroads.operators.keys import bloom_prefilter
from calmroads.operators.pieces import (
    ENDPOINT_COLUMNS,
    MEASURED_PIECE_COLUMNS,
    points_to_pieces,
    split_pieces,
    trim_pieces,
)
from calmroads.operators.proximity import join_nearby_bundles, join_nearby_pieces
from calmroads.operators.spans import subtract_spans
from calmroads.runtime import materialize

# Capsules in the same tile are batched together so that overlapping coverage is pruned early.
_TILE_M = 4000.0
# Width, in cells, of the grid blocks used to join lines to the outline.
_CELLS_PER_BLOCK = 8


@dataclass(frozen=True)
class Region:
    """The points of a union of capsules that are at least ``inset_m`` from its outline."""

    cells: DataFrame
    cell_m: float
    inset_m: float = 0.0


def dilate(buffered: DataFrame, distance_m: float | str) -> DataFrame:
    """Buffer capsules or features outward. Buffer distances are additive, so only ``radius_m`` changes."""
    return buffered.withColumn("radius_m", expr(f"radius_m + {double(distance_m)}"))


def dissolve(capsules: DataFrame, min_radius_m: float) -> Region:
    """Union capsules whose radii are all at least ``min_radius_m``. The outline is accurate to about a metre."""
    cell_m = max_cell_size(min_radius_m)
    tiled = with_derived_columns(
        capsules,
        tile_x=cell_index_expr("x1", _TILE_M),
        tile_y=cell_index_expr("y1", _TILE_M),
    )
    # Unlike grouping, rebalancing can split a skewed tile across several tasks.
    batched = tiled.hint("rebalance", "tile_x", "tile_y").sortWithinPartitions(
        "tile_x", "tile_y", "y1"
    )
    tangents = batched.select(*ENDPOINT_COLUMNS, "radius_m").mapInArrow(
        lambda batches: (
            output_batch
            for batch in batches
            for output_batch in rims_of_capsules(batch, cell_m)
        ),
        TANGENT_SCHEMA,
    )
    # Each batch is already pre-aggregated, so both aggregations share a single shuffle.
    binned = with_derived_columns(
        tangents.repartition(*CELL_KEY),
        square="IF(nx = 0 AND ny = 0, 0, squares)",
        heading=f"pmod(CAST(rint(atan2(ny, nx) * {double(N_HEADING_BINS / math.tau)}) AS int), {N_HEADING_BINS})",
    )
    outermost = aggregate_by(
        binned,
        [*CELL_KEY, "square", "heading"],
        rim="struct(bit_or(squares) AS squares, min(gap) AS gap, min_by(nx, gap) AS nx, min_by(ny, gap) AS ny)",
    )
    merged = aggregate_by(outermost, CELL_KEY, rims="collect_list(rim)")
    cells = merged.mapInArrow(
        lambda batches: (
            output_batch
            for batch in batches
            for output_batch in trace_cells(batch, cell_m)
        ),
        f"{merged.schema.toDDL()}, {OUTLINE_SCHEMA}",
    )
    return Region(materialize(cells), cell_m)


def erode(region: Region, distance_m: float) -> Region:
    """Shrink a region and widen its holes. Must follow the dissolve, as erosion does not distribute over union."""
    return replace(region, inset_m=region.inset_m + distance_m)


def close_gaps(capsules: DataFrame, distance_m: float) -> Region:
    """Apply morphological closing: dilate the capsules by ``distance_m``, dissolve them and erode the union.

    The closing of an isolated zero-radius line is the line itself, which has no area. Such lines are dilated by the
    tolerance less than they are eroded, so that the approximated outline cannot leave slivers along them.
    """
    margin_m = min(TOLERANCE_M, distance_m / 2)
    dilated = dilate(
        capsules, f"{double(distance_m)} - IF(radius_m = 0, {double(margin_m)}, 0D)"
    )
    return erode(dissolve(dilated, distance_m - margin_m), distance_m)


def outline(region: Region) -> DataFrame:
    """Return the boundary of the union before erosion, including holes, as unordered pieces."""
    return region.cells.selectExpr("inline(outline)")


def compute_area_by_square_km(region: Region) -> DataFrame:
    """Compute the ``area_m2`` of the union before erosion in each 1 km cell ``cell_x, cell_y`` that it overlaps."""
    cells_per_km = round(1000 / region.cell_m)
    km_cells = region.cells.selectExpr(
        *(
            f"CAST({cell_index_expr(name, cells_per_km)} AS int) AS {name}"
            for name in CELL_KEY
        ),
        "area_m2",
    )
    return aggregate_by(km_cells, CELL_KEY, area_m2="least(sum(area_m2), 1e6D)").filter(
        "area_m2 > 1e-6D"
    )


def filter_in_union(
    df: DataFrame, region: Region, x: str = "x", y: str = "y"
) -> DataFrame:
    """Keep the rows whose coordinates lie inside the union before erosion."""
    per_side = SQUARES_PER_SIDE
    square_size_m = region.cell_m / per_side
    square_x = cell_index_expr(x, square_size_m)
    square_y = cell_index_expr(y, square_size_m)
    dx, dy = (
        f"({coord} - ({index} + 0.5D) * {double(square_size_m)})"
        for coord, index in ((x, square_x), (y, square_y))
    )
    is_covered = (
        f"rim_x = {cell_index_expr(square_x, per_side)} AND rim_y = {cell_index_expr(square_y, per_side)}"
        f" AND getbit(rim.squares, CAST(pmod({square_y}, {per_side}) * {per_side} + pmod({square_x}, {per_side}) AS int)) = 1"
        f" AND rim.gap + rim.nx * {dx} + rim.ny * {dy} <= 0"
    )
    tangents = region.cells.selectExpr(
        "cell_x AS rim_x", "cell_y AS rim_y", "explode(rims) AS rim"
    )
    return df.join(tangents.hint("merge"), expr(is_covered), "left_semi")


def locate_points(points: DataFrame, key: Sequence[str], region: Region) -> DataFrame:
    """Return the ``key`` of each point ``x, y`` in the union, with ``in_region`` true if still inside after erosion."""
    candidates = join_nearby_pieces(
        points_to_pieces(points, key),
        outline(region),
        region.inset_m,
        cell_m=region.cell_m,
        longest_m=0,
    )
    eroded = filter_within_distance(candidates, region.inset_m).selectExpr(
        *key, "false AS inside", "true AS eroded"
    )
    inside = filter_in_union(points, region).selectExpr(
        *key, "true AS inside", "false AS eroded"
    )
    point_flags = aggregate_by(
        inside.unionByName(eroded),
        key,
        inside="max(inside)",
        in_region="NOT max(eroded)",
    )
    return point_flags.filter("inside").drop("inside")


def clip_to_region(pieces: DataFrame, key: Sequence[str], region: Region) -> DataFrame:
    """Clip measured pieces to an eroded region. ``key`` identifies the line that a piece belongs to.

    Everything within the inset distance of the outline is removed. Pieces are split to be shorter than twice the
    inset, so the remainder of each lies on the same side of the outline as its midpoint.
    """
    if region.inset_m <= 0:
        raise ValueError("lines can only be clipped to a region that has been eroded")
    short_pieces = split_pieces(pieces, 1.8 * region.inset_m)
    midpoint = ("(x1 + x2) / 2", "(y1 + y2) / 2")
    square_indices = (
        cell_index_expr(coord, region.cell_m / SQUARES_PER_SIDE) for coord in midpoint
    )
    midpoint_cells = short_pieces.selectExpr(
        *(cell_index_expr(index, SQUARES_PER_SIDE) for index in square_indices)
    ).toDF(*CELL_KEY)
    inside = filter_in_union(
        short_pieces,
        replace(region, cells=bloom_prefilter(region.cells, midpoint_cells)),
        *midpoint,
    )
    candidates = join_nearby_bundles(
        short_pieces,
        region.cells.select("outline"),
        region.inset_m,
        _CELLS_PER_BLOCK * region.cell_m,
    )
    eroded_spans = with_span_within_distance(candidates, region.inset_m)
    remaining_spans = subtract_spans(inside, eroded_spans, [*key, "m1", "m2"])
    return trim_pieces(
        remaining_spans,
        [name for name in pieces.columns if name not in MEASURED_PIECE_COLUMNS],
    )
