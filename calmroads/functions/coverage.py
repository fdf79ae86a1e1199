"""Batch kernels that compute the coverage of grid cells by capsules (buffered line segments).

Each cell is divided into 8 x 8 *squares*, small enough that a capsule's boundary is nearly straight in each. Coverage
is a set of tangents (the ``rims`` column): a bitmask ``squares`` and the half-plane ``gap + nx*dx + ny*dy <= 0`` covered
in those squares, with ``dx, dy`` relative to a square's centre. Fully covered squares have a zero normal.

The coverage of a union is the union of the coverages, so each batch of capsules can be processed independently.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from calmroads.functions.arrays import (
    batch_slices,
    is_group_start,
    build_struct_lists,
    expand_counts,
)
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

QUADTREE_DEPTH = 3
SQUARES_PER_SIDE = 2**QUADTREE_DEPTH
# Maximum distance between a tangent and the curved boundary it approximates.
TOLERANCE_M = 1.25
# Tangents in a square are binned by heading to the nearest degree. The outermost one approximates its bin to within a
# third of the tolerance. This bounds the row size per cell for any input.
N_HEADING_BINS = 360
# Squares overlap by this margin so that a boundary exactly on a grid line is not missed by both neighbours.
_OVERLAP_M = 0.001
# Approximate size limit for intermediate arrays, regardless of batch size or spatial density.
_MAX_PAIRS_PER_BATCH = 1 << 15

TANGENT_SCHEMA = (
    "cell_x bigint, cell_y bigint, squares bigint, gap double, nx double, ny double"
)
OUTLINE_SCHEMA = (
    "outline array<struct<x1:double,y1:double,x2:double,y2:double>>, area_m2 double"
)

_CORNERS = ((-1, -1), (1, -1), (-1, 1), (1, 1))
_SIDE_NORMALS = np.array([(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)])


class Overlaps(NamedTuple):
    """Parallel arrays of candidate pairs: grid squares of one size and the index of a capsule that may intersect each."""

    column: np.ndarray
    row: np.ndarray
    capsule: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "Overlaps":
        """Return the pairs selected by an index array, a mask or a slice."""
        return Overlaps(*(values[selector] for values in self))

    def quartered(self) -> "Overlaps":
        """Subdivide each square, repeating its pair for each of the four quadrants."""
        parent, quadrant = expand_counts(np.full(len(self.capsule), 4))
        return Overlaps(
            2 * self.column[parent] + quadrant % 2,
            2 * self.row[parent] + quadrant // 2,
            self.capsule[parent],
        )


def max_cell_size(min_radius_m: float) -> float:
    """Return the largest cell size that divides 1 km and keeps a circle within tolerance of its tangent per square."""
    half_diagonal = math.sqrt(2 * min_radius_m * TOLERANCE_M)
    return 1000 / math.ceil(1000 / (SQUARES_PER_SIDE * half_diagonal * math.sqrt(2)))


def offset_from_axis(
    x: np.ndarray, y: np.ndarray, capsules: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector to each point from the nearest point on the axis of its capsule ``x1, y1, x2, y2, radius``."""
    x1, y1, x2, y2, _ = capsules
    px, py, dx, dy = x - x1, y - y1, x2 - x1, y2 - y1
    fraction = np.clip((px * dx + py * dy) / (dx * dx + dy * dy + 1e-300), 0, 1)
    return px - fraction * dx, py - fraction * dy


def _nearest_tangents(
    pairs: Overlaps, capsules: np.ndarray, square_m: float
) -> np.ndarray:
    """Return rows ``gap, nx, ny, radius`` for the capsule tangent nearest to the centre of each square."""
    pair_capsules = capsules[:, pairs.capsule]
    vx, vy = offset_from_axis(
        (pairs.column + 0.5) * square_m, (pairs.row + 0.5) * square_m, pair_capsules
    )
    distance = np.maximum(np.sqrt(vx * vx + vy * vy), 1e-9)
    return np.array(
        [distance - pair_capsules[4], vx / distance, vy / distance, pair_capsules[4]]
    )


def classify_overlaps(
    pairs: Overlaps, capsules: np.ndarray, square_m: float
) -> tuple[Overlaps, Overlaps]:
    """Split pairs into squares fully covered by one capsule and candidates for the outline, sorted by square.

    A square's best capsule is the one closest to covering it. Distance from a capsule is convex, so a capsule whose
    tangent is dominated by the best one at all four corners is dominated throughout the square and can be pruned.
    """
    half_side = square_m / 2 + _OVERLAP_M
    tangents = _nearest_tangents(pairs, capsules, square_m)
    intersecting = np.flatnonzero(
        tangents[0] <= half_side * (np.abs(tangents[1]) + np.abs(tangents[2]))
    )
    intersecting = intersecting[
        np.argsort((pairs.column[intersecting] << 32) + pairs.row[intersecting])
    ]
    pairs, (gap, nx, ny, radius) = pairs.pick(intersecting), tangents[:, intersecting]
    vx, vy = nx * (gap + radius), ny * (gap + radius)
    max_gap = (
        np.sqrt((np.abs(vx) + half_side) ** 2 + (np.abs(vy) + half_side) ** 2) - radius
    )

    is_first = is_group_start(pairs.column, pairs.row)
    square_idx = np.cumsum(is_first) - 1
    minima_idx = np.flatnonzero(
        max_gap == np.minimum.reduceat(max_gap, np.flatnonzero(is_first))[square_idx]
    )
    best_idx = minima_idx[is_group_start(square_idx[minima_idx])]
    is_covered = max_gap[best_idx] <= 0

    is_candidate = np.zeros(len(square_idx), dtype=bool)
    for sign_x, sign_y in _CORNERS:
        best_gap = (
            np.hypot(
                vx[best_idx] + sign_x * half_side, vy[best_idx] + sign_y * half_side
            )
            - radius[best_idx]
        )
        is_candidate |= (
            gap + half_side * (sign_x * nx + sign_y * ny)
            <= best_gap[square_idx] + TOLERANCE_M
        )
    return pairs.pick(best_idx[is_covered]), pairs.pick(
        is_candidate & ~is_covered[square_idx]
    )


def _select_outermost_tangents(
    cell_x: np.ndarray, cell_y: np.ndarray, squares: np.ndarray, tangents: np.ndarray
) -> pa.RecordBatch:
    """Keep the outermost ``gap, nx, ny`` per square and heading, and merge a cell's covered squares into one row."""
    gap, nx, ny = tangents
    heading = np.rint(np.arctan2(ny, nx) * (N_HEADING_BINS / math.tau)) % N_HEADING_BINS
    keys = (heading, np.where((nx == 0) & (ny == 0), 0, squares), cell_y, cell_x)
    order = np.lexsort((gap, *keys))
    starts = np.flatnonzero(is_group_start(*(key[order] for key in keys)))
    selected = order[starts]
    merged_squares = np.bitwise_or.reduceat(squares[order], starts)
    names = ["cell_x", "cell_y", "squares", "gap", "nx", "ny"]
    return pa.record_batch(
        [
            cell_x[selected],
            cell_y[selected],
            merged_squares,
            gap[selected],
            nx[selected],
            ny[selected],
        ],
        names=names,
    )


def _build_tangent_batch(
    pairs: Overlaps, level: int, gap: np.ndarray, nx: np.ndarray, ny: np.ndarray
) -> pa.RecordBatch:
    width = SQUARES_PER_SIDE >> level
    block_mask = sum((2**width - 1) << (SQUARES_PER_SIDE * row) for row in range(width))
    bit_offset = width * (
        pairs.row % 2**level * SQUARES_PER_SIDE + pairs.column % 2**level
    )
    squares = (np.uint64(block_mask) << bit_offset.astype(np.uint64)).view(np.int64)
    return _select_outermost_tangents(
        pairs.column >> level, pairs.row >> level, squares, np.array([gap, nx, ny])
    )


def _batch_by_square(pairs: Overlaps, max_pairs: int) -> Iterator[Overlaps]:
    """Split pairs sorted by square into chunks, keeping all pairs of a square in the same chunk."""
    bounds = np.append(
        np.flatnonzero(is_group_start(pairs.column, pairs.row)), len(pairs.capsule)
    )
    return (
        pairs.pick(slice(bounds[chunk.start], bounds[chunk.stop]))
        for chunk in batch_slices(np.diff(bounds), max_pairs)
    )


def _refine_squares(
    pairs: Overlaps, capsules: np.ndarray, cell_m: float, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield the coverage of squares at a quadtree level. Squares are independent, so they are subdivided in chunks."""
    square_m = cell_m / 2**level
    covered, pairs = classify_overlaps(pairs, capsules, square_m)
    zeros = np.zeros(len(covered.capsule))
    yield _build_tangent_batch(covered, level, zeros - 1, zeros, zeros)
    if level == QUADTREE_DEPTH:
        yield _build_tangent_batch(
            pairs, level, *_nearest_tangents(pairs, capsules, square_m)[:3]
        )
        return
    for chunk in _batch_by_square(pairs, _MAX_PAIRS_PER_BATCH // 4):
        yield from _refine_squares(chunk.quartered(), capsules, cell_m, level + 1)


def rims_of_capsules(batch: pa.RecordBatch, cell_m: float) -> Iterator[pa.RecordBatch]:
    """Yield the coverage tangents for a batch of capsules ``x1, y1, x2, y2, radius``."""
    capsules = np.unique(
        np.array([column.to_numpy() for column in batch.columns]), axis=1
    )
    min_cell = np.floor(
        (np.minimum(capsules[0:2], capsules[2:4]) - capsules[4] - _OVERLAP_M) / cell_m
    ).astype(np.int64)
    max_cell = np.floor(
        (np.maximum(capsules[0:2], capsules[2:4]) + capsules[4] + _OVERLAP_M) / cell_m
    ).astype(np.int64)
    n_cols, n_rows = max_cell - min_cell + 1
    capsule_idx, pos = expand_counts(n_cols * n_rows)
    pairs = Overlaps(
        min_cell[0, capsule_idx] + pos % n_cols[capsule_idx],
        min_cell[1, capsule_idx] + pos // n_cols[capsule_idx],
        capsule_idx,
    )
    pairs = pairs.pick(np.argsort((pairs.column << 32) + pairs.row))
    for chunk in _batch_by_square(pairs, _MAX_PAIRS_PER_BATCH):
        yield from _refine_squares(chunk, capsules, cell_m, 0)


def _clip_to_uncovered(
    square_ids: np.ndarray, lines: np.ndarray, half_side: float
) -> tuple[np.ndarray, ...]:
    """Clip each line ``gap, nx, ny``, and the four sides of each square, to the uncovered region of that square.

    The uncovered region is convex, so one maximum and one minimum give a line's interval (Cyrus and Beck, 1978).
    Returns the square ids and lines with the sides appended, and the start and end of each interval along its line.
    """
    unique_ids = np.unique(square_ids)
    sides = np.vstack(
        [
            np.full(4 * len(unique_ids), half_side),
            np.tile(_SIDE_NORMALS.T, len(unique_ids)),
        ]
    )
    square_ids, lines = np.concatenate(
        [square_ids, np.repeat(unique_ids, 4)]
    ), np.hstack([lines, sides])
    order = np.argsort(square_ids, kind="stable")
    group_start, group_end = (
        np.searchsorted(square_ids[order], square_ids, side)
        for side in ("left", "right")
    )
    t_start, t_end = np.empty((2, len(square_ids)))
    for chunk in batch_slices(group_end - group_start, _MAX_PAIRS_PER_BATCH):
        line_idx, pos = expand_counts(group_end[chunk] - group_start[chunk])
        line_idx += chunk.start
        (gap, nx, ny), (clip_gap, clip_nx, clip_ny) = (
            lines[:, line_idx],
            lines[:, order[group_start[line_idx] + pos]],
        )
        slope = nx * clip_ny - ny * clip_nx
        intercept = clip_gap - gap * (nx * clip_nx + ny * clip_ny)
        is_parallel = np.abs(slope) <= 1e-12
        limit = np.where(
            is_parallel,
            np.where(intercept < -1e-9, np.inf, -np.inf),
            -intercept / np.where(is_parallel, 1, slope),
        )
        starts = np.flatnonzero(pos == 0)
        t_start[chunk] = np.maximum.reduceat(
            np.where(is_parallel | (slope > 0), limit, -np.inf), starts
        )
        t_end[chunk] = np.minimum.reduceat(
            np.where(is_parallel | (slope > 0), np.inf, limit), starts
        )
    return square_ids, lines, t_start, t_end


def trace_cells(batch: pa.RecordBatch, cell_m: float) -> Iterator[pa.RecordBatch]:
    """Add the ``outline`` segments and the covered ``area_m2`` to rows ``cell_x, cell_y, rims``, in chunks."""
    # Each tangent can expand to five lines: itself and the four sides of its square.
    for chunk in batch_slices(
        batch["rims"].value_lengths().to_numpy(), _MAX_PAIRS_PER_BATCH // 5
    ):
        yield _trace_outline(batch[chunk], cell_m)


def _trace_outline(batch: pa.RecordBatch, cell_m: float) -> pa.RecordBatch:
    square_m = cell_m / SQUARES_PER_SIDE
    squares_per_cell = SQUARES_PER_SIDE**2
    cell_idx, _ = expand_counts(batch["rims"].value_lengths().to_numpy())
    squares, *fields = (field.to_numpy() for field in batch["rims"].flatten().flatten())
    squares, lines = squares.view(np.uint64), np.array(fields)
    normal_l1 = np.abs(lines[1]) + np.abs(lines[2])

    def classify_tangents(
        half_side: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-cell masks of squares covered by one tangent, and square ids and tangents crossing the rest."""
        covered_mask = np.zeros(len(batch), dtype=np.uint64)
        np.bitwise_or.at(
            covered_mask, cell_idx, squares * (lines[0] <= -half_side * normal_l1)
        )
        crosses = (squares & covered_mask[cell_idx] == 0) & (
            lines[0] < half_side * normal_l1 - 1e-6
        )
        return (
            covered_mask,
            cell_idx[crosses] * squares_per_cell
            + np.bitwise_count(squares[crosses] - np.uint64(1)),
            lines[:, crosses],
        )

    covered_mask, crossed_ids, tangents = classify_tangents(square_m / 2)
    square_ids, (gap, _, _), t_start, t_end = _clip_to_uncovered(
        crossed_ids, tangents, square_m / 2
    )
    uncovered_area = np.bincount(
        square_ids // squares_per_cell,
        gap * np.maximum(t_end - t_start, 0) / 2,
        len(batch),
    )
    area = (
        square_m**2
        * (
            np.bitwise_count(covered_mask)
            + np.bincount(
                np.unique(crossed_ids) // squares_per_cell, minlength=len(batch)
            )
        )
        - uncovered_area
    )

    _, crossed_ids, tangents = classify_tangents(square_m / 2 + _OVERLAP_M)
    _, _, t_start, t_end = _clip_to_uncovered(
        crossed_ids, tangents, square_m / 2 + _OVERLAP_M
    )
    outline_idx = np.flatnonzero((t_start <= t_end)[: len(crossed_ids)])
    (outline_cell, pos), (gap, nx, ny) = (
        np.divmod(crossed_ids[outline_idx], squares_per_cell),
        tangents[:, outline_idx],
    )
    x = (
        batch["cell_x"].to_numpy()[outline_cell] * cell_m
        + (pos % SQUARES_PER_SIDE + 0.5) * square_m
        - gap * nx
    )
    y = (
        batch["cell_y"].to_numpy()[outline_cell] * cell_m
        + (pos // SQUARES_PER_SIDE + 0.5) * square_m
        - gap * ny
    )
    t_start = t_start[outline_idx]
    t_end = t_end[outline_idx]
    outline = build_struct_lists(
        np.bincount(outline_cell, minlength=len(batch)),
        x1=x - t_start * ny,
        y1=y + t_start * nx,
        x2=x - t_end * ny,
        y2=y + t_end * nx,
    )
    return batch.append_column("outline", outline).append_column(
        "area_m2", pa.array(area)
    )
