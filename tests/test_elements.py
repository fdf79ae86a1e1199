"""Tests that current elements and their counts are computed in one shuffle, even with skewed ids and edge-case rows."""

import pytest

from calmroads.queries.elements import current_elements
from calmroads.sources.storage import StoredTable
from tests.maps import elements, node, relation, way
from tests.measuring import metrics


@pytest.fixture
def reduce_snapshot(spark, tmp_path, monkeypatch):
    """Provide a function that runs the job on a snapshot and returns its rows and the stored tables' shuffle counts."""
    stored_dfs = []
    original_replace = StoredTable.replace
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda target, df: original_replace(
            target, stored_dfs.append(df) or df.checkpoint()
        ),
    )

    def run(snapshot):
        for name, df in snapshot._asdict().items():
            df.coalesce(1).write.parquet(f"{tmp_path}/osm_{name}.parquet")
        rows = (
            current_elements(spark, str(tmp_path))
            .drop("edited_at")
            .sort("element_type", "id")
            .collect()
        )
        shuffle_counts = [
            n_rows
            for df in stored_dfs
            for n_rows in metrics(df, "Exchange", "shuffleRecordsWritten")
        ]
        return list(map(tuple, rows)), shuffle_counts

    return run


def test_each_element_is_shuffled_once(spark, reduce_snapshot):
    rows, shuffle_counts = reduce_snapshot(
        elements(spark, [way(way_id, [1, 2]) for way_id in range(500)])
    )
    assert len(rows) == sum(shuffle_counts) == 500


def test_counts_duplicates_old_versions_and_nulls(spark, reduce_snapshot):
    old = node(1, 0, 0, 1, name="old") | {"uid": 7}
    new = node(1, 0, 0, 65, name="new")
    edge_cases = [
        way(None, []),
        way(None, [], 2),
        way(1, None, None),
        way(2, [], None),
        way(2, [], 3) | {"tags": None},
    ]
    rows, _ = reduce_snapshot(
        elements(spark, [old, new, old, new, *edge_cases, relation(1, [])])
    )
    assert rows == [
        ("node", 1, 65, None, "name=new", 4, 2),
        ("relation", 1, 1, None, "", 1, 1),
        ("way", None, 2, None, "", 2, 2),
        ("way", 1, None, None, "", 1, 0),
        ("way", 2, 3, None, "", 2, 1),
    ]


@pytest.mark.parametrize("crowded", [7, None])
def test_skewed_id_is_aggregated_before_shuffle(spark, reduce_snapshot, crowded):
    ids = [None, *range(500)]
    skewed_rows = [way(crowded, [], 2 + index % 3) for index in range(6000)]
    rows, shuffle_counts = reduce_snapshot(
        elements(spark, [*(way(way_id, []) for way_id in ids), *skewed_rows])
    )
    assert rows == [
        (
            ("way", n, 4, None, "", 6001, 4)
            if n == crowded
            else ("way", n, 1, None, "", 1, 1)
        )
        for n in ids
    ]
    assert sum(shuffle_counts) < 520
