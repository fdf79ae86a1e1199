"""Connected components of large, mostly planar graphs.

Road networks have a large diameter, so label propagation would take thousands of shuffles. Instead, the links are
split into spatially compact partitions of bounded size, each task contracts the components within its partition, and
the algorithm recurses on the much smaller graph of cross-partition connections.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.operators.grid import z_order_expr
from calmroads.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_TASK = 1_000_000


def node_id_expr(key: Sequence[str]) -> str:
    """Return a SQL expression that encodes a numeric composite key as a single node ID."""
    return f"concat_ws('/', {', '.join(f'CAST({name} AS string)' for name in key)})"


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its ``root``, the lowest-ranked node connected to it within the partition."""
    batch_list = list(batches)
    if not batch_list:
        return
    links = pa.concat_batches(batch_list)
    endpoints = pa.concat_arrays([links["a"], links["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    rank_order = np.argsort(
        np.concatenate([links["rank_a"], links["rank_b"]])[first_indices]
    )
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    nodes = endpoints.dictionary.take(rank_order)
    partition_keys = links["place"].take(first_indices[rank_order] % len(links))
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(find_component_roots(a, b, len(nodes))),
            "place": partition_keys,
        }
    )


def _reduce_to_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally reduce a partition's links to star graphs, buffering a bounded number of links at a time."""

    def contract_to_stars(link_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.concat_batches(link_batches)
        endpoints = pa.concat_arrays([links["a"], links["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        roots = find_component_roots(*codes.reshape(2, -1), len(nodes))
        first_links = links.take(np.unique(codes, return_index=True)[1] % len(links))
        root_links = pa.record_batch(
            [nodes, nodes.take(roots), first_links["x"], first_links["y"]],
            schema=links.schema,
        )
        return root_links.filter(roots != np.arange(len(nodes)))

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [contract_to_stars(buffer)]
            if len(buffer[0]) > LINKS_PER_TASK:
                yield buffer.pop()
    if buffer:
        yield contract_to_stars(buffer)


def reduce_to_spanning_links(links: DataFrame) -> DataFrame:
    """Reduce links ``a, b, x, y`` to at most one per node in each task, preserving components. Does not shuffle."""
    projected = links.select("a", "b", "x", "y")
    return projected.mapInArrow(
        _reduce_to_spanning_forest, projected.schema.toNullable()
    )


def _compute_components(links: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    """Return the ``component`` of each ``node`` that appears in a link."""
    links = materialize(links)
    n_links = links.count()
    if not n_links:
        return links.selectExpr("a AS node", "b AS component")
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_links / links_per_task), 1 if depth else parallelism)
    partitioned = (
        links.repartitionByRange(n_partitions, "place", "a", "b")
        if n_partitions > 1
        else links.coalesce(1)
    )
    # Rehashing the ranks at each depth shrinks the graph by a constant factor even with poor partition boundaries.
    ranked = with_derived_columns(
        partitioned, rank_a=f"xxhash64(a, {depth})", rank_b=f"xxhash64(b, {depth})"
    )
    node_type = dict(links.dtypes)["a"]
    local_roots = ranked.mapInArrow(
        _contract_partition, f"node {node_type}, root {node_type}, place bigint"
    )
    if n_partitions == 1:
        return local_roots.selectExpr("node", "root AS component")
    local_roots = materialize(local_roots)
    parents = aggregate_by(
        local_roots, ["node"], parent="min(root)", n_roots="count(*)"
    )
    boundary_links = local_roots.join(parents.filter("n_roots > 1"), "node").filter(
        "root != parent"
    )
    contracted_links = aggregate_by(
        boundary_links.selectExpr("root AS a", "parent AS b", "place"),
        ["a", "b"],
        place="min(place)",
    )
    parent_components = _compute_components(
        contracted_links, links_per_task, depth + 1
    ).withColumnRenamed("node", "parent")
    return parents.join(parent_components, "parent", "left").selectExpr(
        "node", "coalesce(component, parent) AS component"
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` for links ``a, b`` without coordinates, co-locating links by ``b``."""
    return _compute_components(
        links.selectExpr("a", "b", "xxhash64(b) AS place"), links_per_task, 1
    )


def label_components(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component``, the ID of a representative node of the component, to rows with a ``node`` column.

    ``links`` has the nodes ``a`` and ``b`` and a position ``x, y`` in metres, which affects only performance.
    """
    keyed_links = links.selectExpr("a", "b", f"{z_order_expr('x', 'y', 100)} AS place")
    labelled = nodes.join(
        _compute_components(keyed_links, links_per_task, 0), "node", "left"
    )
    return labelled.selectExpr(*nodes.columns, "coalesce(component, node) AS component")


def link_colocated_nodes(
    node_positions: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Return links connecting all nodes with identical ``x, y`` and ``on`` columns.

    Each node is linked to the smallest node in its group, so a large group produces a star graph instead of all pairs.
    """
    join_key = ["x", "y", *on]
    hubs = aggregate_by(
        node_positions, join_key, b="min(node)", last="max(node)"
    ).filter("b != last")
    return (
        node_positions.join(hubs.hint("merge"), join_key)
        .filter("node != b")
        .selectExpr("node AS a", "b", "x", "y")
    )
