"""Polygonization of an eroded region into polygons with holes.

The boundary of an eroded region is the contour where the distance from the outline equals the inset. It is traced by
marching squares on a lattice with a spacing of about four metres. Every crossing of a lattice edge has a global ID, so
the chains of neighbouring cells join exactly, and the rings can neither cross nor touch.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calmroads.functions.arrays import is_group_start, build_struct_lists, expand_counts
from calmroads.functions.chains import chain_groups
from calmroads.functions.coverage import (
    QUADTREE_DEPTH,
    SQUARES_PER_SIDE,
    Overlaps,
    offset_from_axis,
    classify_overlaps,
)
from calmroads.functions.projection import METRIC_SRID
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    geometry,
    length,
    ring_area,
    with_bbox,
)
from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.operators.components import LINKS_PER_TASK, label_components
from calmroads.operators.grid import CELL_KEY, explode_boxes_to_cells, z_order_expr
from calmroads.operators.keys import assign_ids
from calmroads.operators.pieces import expanded_piece_bbox_exprs
from calmroads.operators.region import Region, filter_in_union, outline
from calmroads.operators.rings import order_rings
from calmroads.operators.totals import group_totals, join_totals
from calmroads.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_LATTICE_STEPS = 8
# The corners of a lattice square, anticlockwise; side k runs from corner k to corner k + 1.
_CORNERS = np.array([(0, 0), (1, 0), (1, 1), (0, 1)])
_CHAIN_SCHEMA = (
    "node bigint, next bigint, line array<struct<x: double, y: double>>,"
    " crossings array<struct<x: double, lattice_row: bigint, side: bigint>>"
)
# A vertex is dropped as collinear if the cross product of its adjacent segments is within rounding error of zero.
_COLLINEAR_TOLERANCE_M2 = 1e-7
_CELLS_PER_BATCH = 256


def _compute_clearances(
    cells: pa.RecordBatch, cell_m: float, inset_m: float
) -> tuple[Overlaps, np.ndarray]:
    """Return the squares the boundary may cross and each lattice point's distance to the outline minus the inset."""
    cell_idx, _ = expand_counts(cells["edges"].value_lengths().to_numpy())
    capsules = np.array(
        [
            *(coords.to_numpy() for coords in cells["edges"].flatten().flatten()),
            np.full(len(cell_idx), inset_m),
        ]
    )
    overlaps = Overlaps(
        cells["cell_x"].to_numpy()[cell_idx],
        cells["cell_y"].to_numpy()[cell_idx],
        np.arange(len(cell_idx)),
    )
    for level in range(QUADTREE_DEPTH + 1):
        _, overlaps = classify_overlaps(
            overlaps.quartered() if level else overlaps, capsules, cell_m / 2**level
        )
    step_m = cell_m / SQUARES_PER_SIDE / _LATTICE_STEPS
    steps = np.arange(_LATTICE_STEPS + 1)
    x = (overlaps.column[:, None, None] * _LATTICE_STEPS + steps[:, None]) * step_m
    y = (overlaps.row[:, None, None] * _LATTICE_STEPS + steps) * step_m
    vx, vy = offset_from_axis(x, y, capsules[:, overlaps.capsule, None, None])
    group_starts = np.flatnonzero(is_group_start(overlaps.column, overlaps.row))
    return (
        overlaps.pick(group_starts),
        np.sqrt(np.minimum.reduceat(vx * vx + vy * vy, group_starts)) - inset_m,
    )


def _trace_chains(
    cells: pa.RecordBatch, cell_m: float, inset_m: float
) -> pa.RecordBatch:
    """Trace the boundary in a batch of cells as chains, oriented with the side away from the outline on their left."""
    squares, clearance = _compute_clearances(cells, cell_m, inset_m)
    corners = np.stack(
        [
            clearance[:, dx : dx + _LATTICE_STEPS, dy : dy + _LATTICE_STEPS]
            for dx, dy in _CORNERS
        ],
        axis=-1,
    )
    square_idx, i, j, start_side = np.nonzero(
        (corners > 0) & (np.roll(corners, -1, axis=-1) <= 0)
    )
    # Rotate so that the segment starts on side 0; it ends where the run of corners with positive clearance ends.
    rotated = corners[
        square_idx[:, None],
        i[:, None],
        j[:, None],
        (start_side[:, None] + np.arange(4)) % 4,
    ]
    end_side = (start_side + 3 - np.argmax(rotated[:, ::-1] <= 0, axis=1)) % 4
    origin = np.column_stack(
        [
            squares.column[square_idx] * _LATTICE_STEPS + i,
            squares.row[square_idx] * _LATTICE_STEPS + j,
        ]
    )

    def encode_crossing_id(side: np.ndarray) -> np.ndarray:
        twice_midpoint = 2 * origin + _CORNERS[side] + _CORNERS[(side + 1) % 4]
        return (twice_midpoint[:, 0] << 32) + twice_midpoint[:, 1]

    fraction = np.clip(rotated[:, :1] / (rotated[:, :1] - rotated[:, 1:2]), 0.02, 0.98)
    corner = origin + _CORNERS[start_side]
    direction = _CORNERS[(start_side + 1) % 4] - _CORNERS[start_side]
    position = (corner + fraction * direction) * (
        cell_m / SQUARES_PER_SIDE / _LATTICE_STEPS
    )
    start_ids = encode_crossing_id(start_side)
    end_ids = encode_crossing_id(end_side)
    # Chains stop at cell borders because the same crossing gets a different node index in the adjacent cell.
    cell = (
        np.column_stack([squares.column[square_idx], squares.row[square_idx]])
        // SQUARES_PER_SIDE
    )
    node_keys = np.column_stack(
        [np.tile(cell, (2, 1)), np.concatenate([start_ids, end_ids])]
    )
    start_nodes, end_nodes = (
        np.unique(node_keys, axis=0, return_inverse=True)[1].reshape(2, -1).tolist()
    )
    unoriented_paths = (
        group["paths"][0] for group in chain_groups(start_nodes, end_nodes)
    )
    paths = [path if path[0] > 0 else path[::-1] for path in unoriented_paths]
    order = np.array(
        [abs(segment) - 1 for path in paths for segment in path], dtype=np.int64
    )
    sizes = np.array([len(path) for path in paths], dtype=np.int64)
    chain_idx = np.repeat(np.arange(len(sizes)), sizes)
    last_idx = np.cumsum(sizes) - 1

    x, y = position[order].T
    dx, dy = x - np.roll(x, 1), y - np.roll(y, 1)
    keep_vertex = (
        np.abs(dx * np.roll(dy, -1) - dy * np.roll(dx, -1)) > _COLLINEAR_TOLERANCE_M2
    )
    keep_vertex[last_idx] = keep_vertex[last_idx - sizes + 1] = True
    # Sides 0 and 2 lie along a lattice row, and the area is to the west of a crossing on side 0.
    is_on_row = start_side[order] % 2 == 0

    def collect_by_chain(mask: np.ndarray, **fields: np.ndarray) -> pa.Array:
        selected = {name: values[mask] for name, values in fields.items()}
        return build_struct_lists(
            np.bincount(chain_idx[mask], minlength=len(sizes)), **selected
        )

    return pa.record_batch(
        {
            "node": start_ids[order[last_idx - sizes + 1]],
            "next": end_ids[order[last_idx]],
            "line": collect_by_chain(keep_vertex, x=x, y=y),
            "crossings": collect_by_chain(
                is_on_row, x=x, lattice_row=corner[order, 1], side=start_side[order]
            ),
        }
    )


def _trace_partition(
    cell_m: float, inset_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CELLS_PER_BATCH):
            yield _trace_chains(batch.slice(start, _CELLS_PER_BATCH), cell_m, inset_m)


class RegionAreas(NamedTuple):
    """The connected areas of a region. Each is a polygon with holes and is never stored in a single row.

    ``measures`` has one row per area: ``id``, ``n_holes``, ``n_vertices``, ``area_m2``, ``perimeter_m`` and its
    bounding box. ``chains`` has the boundaries in sections spanning at most one cell: ``id``, ``is_hole``, ``ring``,
    ``seq`` and ``geom``, a line that ends where the line of the next ``seq`` starts. Shells run anticlockwise and
    holes clockwise.
    """

    measures: DataFrame
    chains: DataFrame


def _trace_boundary(region: Region) -> DataFrame:
    nearby_edges = explode_boxes_to_cells(
        outline(region), expanded_piece_bbox_exprs(region.inset_m + 1), region.cell_m
    )
    edges_by_cell = aggregate_by(
        nearby_edges.join(
            region.cells.select(*CELL_KEY).hint("merge"), list(CELL_KEY), "left_semi"
        ),
        CELL_KEY,
        edges="collect_list(struct(x1, y1, x2, y2))",
    )
    chains = edges_by_cell.mapInArrow(
        partial(_trace_partition, region.cell_m, region.inset_m), _CHAIN_SCHEMA
    )
    return materialize(
        filter_in_union(
            with_derived_columns(chains, x="line[0].x", y="line[0].y"), region
        )
    )


def polygonize_region(
    region: Region, links_per_task: int = LINKS_PER_TASK
) -> RegionAreas:
    """Trace the boundary of an eroded region and group it into rings and areas.

    Chains belong to the same area if one continues the other or if they face each other along a lattice row, which
    assigns the holes without a containment test. The shell is the ring that extends furthest west.
    """
    boundary = _trace_boundary(region)
    row_crossings = boundary.selectExpr("node AS a", "y", "inline(crossings)")
    scanline_links = with_derived_columns(
        row_crossings, b="lag(a) OVER (PARTITION BY lattice_row ORDER BY x)"
    ).filter("side = 0 AND a != b")
    links = boundary.selectExpr("node AS a", "next AS b", "x", "y").union(
        scanline_links.select("a", "b", "x", "y")
    )
    successors = boundary.selectExpr(
        "node",
        "next",
        "1L AS length",
        f"{z_order_expr('x', 'y', region.cell_m)} AS place",
    )
    with_end_points = boundary.join(
        boundary.selectExpr("node AS next", "line[0] AS end"), "next"
    )
    lines = with_end_points.selectExpr(
        "node",
        f"{geometry('line', METRIC_SRID, 'array(array_append(line, end))')} AS geom",
    )
    labelled = label_components(lines, links, links_per_task)
    chains = materialize(labelled.join(order_rings(successors, links_per_task), "node"))

    first_vertex = "geom.parts[0][0]"
    last_vertex = "element_at(geom.parts[0], -1)"
    area_metrics = group_totals(
        with_bbox(chains),
        ["component"],
        member="node",
        shell="min_by(ring, xmin)",
        n_holes="int(count_if(seq = 0) - 1)",
        n_vertices="sum(size(geom.parts[0]) - 1) + count_if(seq = 0)",
        area_m2=f"sum({ring_area('geom.parts[0]')} + ({first_vertex}.x - {last_vertex}.x) * {first_vertex}.y)",
        perimeter_m=f"sum({length()})",
        **{name: f"{name[1:]}({name})" for name in BBOX_COLUMNS},
    )
    areas = materialize(assign_ids(materialize(area_metrics), BBOX_COLUMNS))
    chains_with_ids = join_totals(
        chains,
        areas.select("component", "salts", "id", "shell"),
        ["component"],
        member="node",
    )
    return RegionAreas(
        areas.drop("component", "salts", "shell"),
        chains_with_ids.selectExpr(
            "id", "ring != shell AS is_hole", "ring", "seq", "geom"
        ),
    )
