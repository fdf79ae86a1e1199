"""Tests that the capsule dissolve kernels use bounded memory on large batches and dense cells."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from calmroads.functions import coverage
from calmroads.functions.arrays import build_struct_lists


def _run_with_peak_memory(kernel, batch):
    tracemalloc.start()
    try:
        return (
            pa.Table.from_batches(kernel(batch, 250.0)),
            tracemalloc.get_traced_memory()[1] / 1e6,
        )
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(("n_cells", "n_headings"), [(1000, 4), (1, 180)])
def test_tracing_many_cells_or_one_dense_cell_uses_bounded_memory(n_cells, n_headings):
    square, heading = np.divmod(np.arange(n_cells * 64 * n_headings), n_headings)
    angle = 2 * np.pi * heading / n_headings
    square_masks = np.int64(1) << square % 64
    hole_boundaries = {
        "squares": square_masks,
        "gap": np.full(len(angle), 5.0),
        "nx": np.cos(angle),
        "ny": np.sin(angle),
    }
    boundaries = build_struct_lists(
        np.full(n_cells, 64 * n_headings), **hole_boundaries
    )
    cells = pa.record_batch(
        {"cell_x": np.arange(n_cells), "cell_y": np.arange(n_cells), "rims": boundaries}
    )
    traced, peak_mb = _run_with_peak_memory(coverage.trace_cells, cells)
    hole_m2 = 25 * n_headings * np.tan(np.pi / n_headings)
    assert traced["area_m2"].to_pylist() == pytest.approx(
        n_cells * [250**2 - 64 * hole_m2]
    )
    assert len(traced["outline"].combine_chunks().flatten()) == len(angle)
    assert peak_mb < 30


def test_covering_full_batch_of_capsules_uses_bounded_memory():
    x = np.arange(10_000) * 5.0
    y = np.full(10_000, 10.0)
    road_capsules = pa.record_batch(
        {"x1": x, "y1": y, "x2": x + 5, "y2": y, "radius_m": np.full(len(x), 400.0)}
    )
    boundaries, peak_mb = _run_with_peak_memory(
        coverage.rims_of_capsules, road_capsules
    )
    cross_section = [row for row in boundaries.to_pylist() if row["cell_x"] == 100]
    intersected_squares = {
        (row["cell_y"], square)
        for row in cross_section
        for square in range(64)
        if row["squares"] >> square & 1
    }
    assert len(intersected_squares) == 8 * 27
    assert peak_mb < 40
