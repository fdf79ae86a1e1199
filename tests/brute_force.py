"""Brute-force NumPy geometry used as a reference for the Spark jobs. Points are represented as complex numbers."""

import numpy as np


def geom_to_lines(geom):
    return [
        np.array([complex(v["x"], v["y"]) for v in part])
        for part in (geom["parts"] if geom else [])
        if part
    ]


def cross(u, v):
    return (np.conj(u) * v).imag


def distances_to_edges(points, starts, ends):
    """Return the point-to-edge distance matrix."""
    offset = np.asarray(points)[:, None] - starts
    direction = ends - starts
    fraction = np.clip(
        (np.conj(direction) * offset).real / np.maximum(np.abs(direction) ** 2, 1e-30),
        0,
        1,
    )
    return np.abs(offset - fraction * direction)


def distances_to_line(points, line):
    return distances_to_edges(points, line[:-1], line[1:]).min(axis=1)


def intersection_fractions(line, other):
    """Return a matrix of the fraction along each ``line`` edge where each ``other`` edge intersects it, or NaN."""
    delta = np.diff(line)[:, None]
    other_delta = np.diff(other)
    offset = other[:-1] - line[:-1, None]
    with np.errstate(all="ignore"):
        t = cross(offset, other_delta) / cross(delta, other_delta)
        u = cross(offset, delta) / cross(delta, other_delta)
    return np.where((t >= 0) & (t <= 1) & (u >= 0) & (u <= 1), t, np.nan)


def between(line, other):
    if not np.isnan(intersection_fractions(line, other)).all():
        return 0.0
    return min(
        distances_to_line(line, other).min(), distances_to_line(other, line).min()
    )


def inside(points, rings):
    """Run a point-in-polygon test using the even-odd rule."""
    is_inside = np.zeros(len(points), bool)
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if a.imag != b.imag:
                x = a.real + (points.imag - a.imag) * (b - a).real / (b - a).imag
                is_inside ^= ((a.imag > points.imag) != (b.imag > points.imag)) & (
                    points.real < x
                )
    return is_inside


def inside_or_on(points, rings):
    return inside(points, rings) | np.any(
        [distances_to_line(points, ring) < 1e-7 for ring in rings], axis=0
    )


def bounding_box(points):
    return np.array(
        [points.real.min(), points.imag.min(), points.real.max(), points.imag.max()]
    )


def boxes_intersect(box, boxes, margin):
    return (box[:2] <= boxes[..., 2:] + margin).all(axis=-1) & (
        boxes[..., :2] <= box[2:] + margin
    ).all(axis=-1)


def cumulative_lengths(line):
    return np.concatenate([[0], np.cumsum(np.abs(np.diff(line)))])


def sample_line(line, spacing):
    """Return evenly spaced points on a line and their distances along it."""
    distances = np.arange(spacing / 2, cumulative_lengths(line)[-1], spacing)
    return np.interp(distances, cumulative_lengths(line), line), distances


def groups(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


class CapsuleUnion:
    """A union of capsules (buffered segments) whose boundary is sampled at roughly one-metre intervals."""

    def __init__(self, starts, ends, radii):
        self.starts = starts
        self.ends = ends
        self.radii = radii
        self.border = np.concatenate(
            [self._exposed_rim(*capsule) for capsule in zip(starts, ends, radii)]
        )

    def _exposed_rim(self, start, end, radius):
        circle = radius * np.exp(1j * np.arange(0, 2 * np.pi, 1 / radius))
        axis = np.linspace(start, end, int(abs(end - start)) + 2)
        normal = radius * 1j * np.exp(1j * np.angle(end - start))
        boundary = np.concatenate(
            [start + circle, end + circle, axis + normal, axis - normal]
        )
        distances = distances_to_edges([start], self.starts, self.ends)[0] - self.radii
        nearest_first = np.argsort(distances)[
            : (distances < radius + abs(end - start)).sum()
        ]
        for batch in np.split(nearest_first, range(3, len(nearest_first), 3)):
            boundary = boundary[
                (
                    distances_to_edges(boundary, self.starts[batch], self.ends[batch])
                    >= self.radii[batch] - 1e-6
                ).all(axis=1)
            ]
            if not len(boundary):
                break
        return boundary

    def covers(self, points):
        axis_boxes = np.array(
            [bounding_box(ends) for ends in np.c_[self.starts, self.ends]]
        )
        is_candidate = boxes_intersect(
            bounding_box(points), axis_boxes, self.radii.max()
        )
        covered = np.zeros(len(points), bool)
        for capsule in np.flatnonzero(is_candidate):
            uncovered = np.flatnonzero(~covered)
            distances = distances_to_edges(
                points[uncovered], self.starts[capsule], self.ends[capsule]
            )[:, 0]
            covered[uncovered] = distances <= self.radii[capsule]
        return covered

    def covers_disc(self, points, radius):
        chunks = np.array_split(points, len(points) // 200 + 1)
        has_clearance = np.concatenate(
            [
                np.abs(chunk[:, None] - self.border).min(axis=1) >= radius
                for chunk in chunks
            ]
        )
        return has_clearance & self.covers(points)


def assemble_polygons(chains):
    """Build each area's rings, shell first, from collected chains. Each chain must start where the previous ended."""
    rings = {}
    for chain in sorted(chains, key=lambda chain: (chain.is_hole, chain.seq)):
        [line], ring = geom_to_lines(chain.geom), rings.setdefault(
            chain.id, {}
        ).setdefault(chain.ring, [])
        assert ring[-1:] in ([], [line[0]])
        ring[-1:] = line
    return {
        area_id: [np.array(ring) for ring in area_rings.values()]
        for area_id, area_rings in rings.items()
    }
