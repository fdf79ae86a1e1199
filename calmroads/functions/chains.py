"""Merge the lines of a feature, such as the member ways of a relation, into continuous paths.

Only endpoint ids are sent to Python. It returns the line order, which Spark uses to concatenate the vertices.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each endpoint node to its incident lines as (signed line number, neighbour node).
AdjacencyList = dict[int, list[tuple[int, int]]]


def _find_reachable_nodes(start: int, adjacency: AdjacencyList) -> list[int]:
    reachable, seen = [start], {start}
    for node in reachable:
        unvisited = {neighbour for _, neighbour in adjacency[node]} - seen
        seen |= unvisited
        reachable.extend(sorted(unvisited))
    return reachable


def _traverse_paths(
    start: int, adjacency: AdjacencyList, used_lines: set[int]
) -> list[list[int]]:
    """Traverse unused lines until a dead end. Each cycle becomes its own path, and any open path is returned last."""
    paths = []
    path = []
    node_positions = {start: 0}
    node = start
    while adjacency[node]:
        line, neighbour = adjacency[node].pop()
        if abs(line) in used_lines:
            continue
        used_lines.add(abs(line))
        path.append(line)
        node = neighbour
        cycle_start = node_positions.setdefault(node, len(path))
        if cycle_start < len(path):
            paths.append(path[cycle_start:])
            del path[cycle_start:]
            while len(node_positions) > cycle_start + 1:
                node_positions.popitem()
    return [*paths, path] if path else paths


def chain_groups(firsts: list[int], lasts: list[int]) -> list[dict]:
    """Group lines into connected components by shared endpoints, ordered by each component's first line.

    Each component has ``paths`` of 1-based line numbers, negative for a reversed line. It is ``closed`` if every
    node has even degree, in which case its paths are rings.
    """
    adjacency: AdjacencyList = defaultdict(list)
    for line, (first, last) in reversed(list(enumerate(zip(firsts, lasts), 1))):
        adjacency[last].append((-line, first))
        adjacency[first].append((line, last))
    components, used_lines = [], set()
    for line, first in enumerate(firsts, 1):
        if line not in used_lines:
            nodes = _find_reachable_nodes(first, adjacency)
            odd_nodes = [node for node in nodes if len(adjacency[node]) % 2]
            paths = [
                path
                for start in odd_nodes + nodes
                for path in _traverse_paths(start, adjacency, used_lines)
            ]
            components.append({"closed": not odd_nodes, "paths": paths})
    return components


def _chain_batch(firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    component_type = pa.struct(
        {"closed": pa.bool_(), "paths": pa.list_(pa.list_(pa.int32()))}
    )
    return pa.array(
        list(map(chain_groups, firsts.to_pylist(), lasts.to_pylist())),
        pa.list_(component_type),
    )


def chain_groups_column(firsts: str, lasts: str) -> Column:
    """Apply ``chain_groups`` to two array columns as an Arrow UDF."""
    return arrow_udf(
        _chain_batch, "array<struct<closed: boolean, paths: array<array<int>>>>"
    )(firsts, lasts)


def concat_path_vertices(paths: str, lines: str) -> str:
    """Return SQL for the vertex list of each path, given an array of line structs with a ``vertices`` field."""
    vertices = f"{lines}[abs(k) - 1].vertices"
    oriented_vertices = f"slice(IF(k > 0, {vertices}, reverse({vertices})), IF(i = 0, 1, 2), size({vertices}))"
    return f"transform({paths}, path -> flatten(transform(path, (k, i) -> {oriented_vertices})))"
