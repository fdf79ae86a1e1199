"""Distributed ordering (list ranking) of the links in closed rings of any length.

Each task chains the links in its partition into paths. Paths that continue into another partition are contracted to
single links, giving a much smaller instance of the same problem, which is solved recursively.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from calmroads.operators.components import LINKS_PER_TASK
from calmroads.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_PATH_SCHEMA = "node bigint, head bigint, seq bigint, exit bigint, total bigint"


def _traverse_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node with its path's ``head``, ``exit`` and ``total`` length, and its offset ``seq`` from the head."""
    links = {
        node: (next_node, length)
        for batch in batches
        for node, next_node, length in zip(
            *(batch[name].to_pylist() for name in ("node", "next", "length"))
        )
    }
    rows = []
    for head in [
        *(links.keys() - {next_node for next_node, _ in links.values()}),
        *sorted(links),
    ]:
        path, current, total = [], head, 0
        while current in links:
            path.append((current, total))
            current, length = links.pop(current)
            total += length
        rows.extend((node, head, seq, current, total) for node, seq in path)
    if rows:
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["node", "head", "seq", "exit", "total"]
        )


def order_rings(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return each ``node`` with its ``ring``, identified by one of the ring's nodes, and its offset ``seq`` from that.

    ``links`` has ``node``, ``next`` and ``length``, plus a partition key ``place`` that is similar for most neighbours.
    """
    links = materialize(links)
    n_partitions = max(math.ceil(links.count() / links_per_task), 1)
    partitioned = (
        links.repartitionByRange(n_partitions, "place")
        if n_partitions > 1
        else links.coalesce(1)
    )
    paths = materialize(partitioned.mapInArrow(_traverse_paths, _PATH_SCHEMA))
    if n_partitions == 1:
        return paths.selectExpr("node", "head AS ring", "seq")
    # Random mating co-locates about a quarter of the paths with their successor, so every recursion level makes progress.
    partition_key_expr = f"IF(xxhash64(node, {depth}) < 0, node, exit) AS place"
    contracted_links = paths.filter("node = head AND exit != head").selectExpr(
        "node", "exit AS next", "total AS length", partition_key_expr
    )
    path_offsets = order_rings(contracted_links, links_per_task, depth + 1).selectExpr(
        "node AS head", "ring", "seq AS before"
    )
    ordered = paths.join(path_offsets, "head", "left")
    return ordered.selectExpr(
        "node", "coalesce(ring, head) AS ring", "coalesce(before, 0) + seq AS seq"
    )
