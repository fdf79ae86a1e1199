"""Tests for detecting dangling references to elements missing from a snapshot."""

from calmroads.plans.elements import find_dangling_references
from tests.maps import elements, node, relation, way


def test_partition_size_stays_bounded_as_references_grow(spark, monkeypatch):
    monkeypatch.setattr("calmroads.plans.elements.IDS_PER_TASK", 100, raising=False)
    ways = [way(way_id, [1, 10_000 + way_id]) for way_id in range(1000)]
    snapshot = elements(
        spark,
        [
            node(1, 0, 0),
            node(1, 0, 0),
            node(5000, 0, 0),
            *ways,
            *ways,
            relation(1, [7, 5000]),
        ],
    )
    actual = (
        find_dangling_references(snapshot)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected = [
        ("relation", 1, 1, "way", 5000, 2),
        *(("way", n, 1, "node", 10_000 + n, 2) for n in range(1000)),
    ]
    assert sorted(row[:-1] for row in actual) == expected
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) <= 50
