"""Test that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from calmroads.functions.shapes import length
from calmroads.plans.elements import current
from calmroads.plans.roads import relevant_roads, build_roads_from_ways
from calmroads.queries.sql import load_statements
from calmroads.sources.storage import StoredTable
from calmroads.sources.tables import read_tables, stream_table
from calmroads.streaming import changes, clicks
from calmroads.streaming.extracts import catch_up
from tests.comparing import assert_same_rows, connect_duckdb
from tests.maps import NOON, MapBuilder, arrow, node, way
from tests.osm_files import encode_extract


@pytest.fixture
def in_two_runs(spark, tmp_path, monkeypatch):
    """Return a helper that streams two files in two runs. The first fails after an upsert, so Spark replays that batch."""

    def run_with_restart(table_name, batches, start_query):
        source_dir = Path(tmp_path, f"{table_name}.parquet")
        source_dir.mkdir()
        original_upsert = StoredTable.upsert

        def upsert_and_fail(*args):
            original_upsert(*args)
            raise InterruptedError("stopped on purpose")

        pq.write_table(batches[0], source_dir / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(StoredTable, "upsert", upsert_and_fail)
            start_query(
                stream_table(spark, str(tmp_path), table_name)
            ).awaitTermination()
        pq.write_table(batches[1], source_dir / "second.parquet")
        start_query(stream_table(spark, str(tmp_path), table_name)).awaitTermination()

    return run_with_restart


@pytest.fixture(scope="module")
def shuffled_diffs(data_dir):
    """Shuffle the sample OSM diffs and split them into two overlapping batches."""
    diffs = pq.read_table(f"{data_dir}/osm_changes.parquet")
    diffs = diffs.take(np.random.default_rng(2).permutation(len(diffs)))
    return diffs[: 2 * len(diffs) // 3], diffs[len(diffs) // 3 :]


def assert_matches_sql(table, data_dir, query_name):
    expected = pa.table(connect_duckdb(data_dir).sql(load_statements()[query_name]))
    common_columns = [
        column for column in expected.column_names if column in table.read().columns
    ]
    assert_same_rows(
        table.read().select(*common_columns).toArrow(), expected.select(common_columns)
    )


def test_element_state_matches_batch_sql(
    in_two_runs, shuffled_diffs, workspace, data_dir
):
    in_two_runs(
        "osm_changes",
        shuffled_diffs,
        lambda stream: changes.start_element_state_stream(stream, workspace),
    )
    assert_matches_sql(
        changes.element_state_table(workspace), data_dir, "stream_element_state"
    )


def test_change_counts_match_batch_sql(
    in_two_runs, shuffled_diffs, workspace, data_dir
):
    in_two_runs(
        "osm_changes",
        shuffled_diffs,
        lambda stream: changes.start_change_counts_stream(stream, workspace),
    )
    assert_matches_sql(
        changes.change_counts_table(workspace), data_dir, "stream_change_counts"
    )


def test_trigger_alerts_match_batch_sql(
    spark, in_two_runs, shuffled_diffs, workspace, data_dir
):
    roads = build_roads_from_ways(
        *map(current, read_tables(spark, data_dir, "osm_ways", "osm_nodes"))
    )
    in_two_runs(
        "osm_changes",
        shuffled_diffs,
        lambda stream: changes.start_trigger_alerts_stream(stream, roads, workspace),
    )
    assert_matches_sql(
        changes.trigger_alerts_table(workspace), data_dir, "stream_trigger_alerts"
    )


def test_counts_deduplicated_clicks_by_day_and_outcome(spark, in_two_runs, workspace):
    def make_click(probe_id, y, hours=0, **overrides):
        timestamps = {"clicked_at": NOON + timedelta(hours=hours), "received_at": NOON}
        return node(probe_id, 50, y) | {"probe_id": probe_id} | timestamps | overrides

    builder = MapBuilder()
    builder.road(1, (0, 0), (100, 0))
    zones = relevant_roads(builder.layers(spark).lines).selectExpr(
        "*", "'residential' AS justification"
    )
    first_batch = [
        make_click(1, 5),
        make_click(1, 5),
        make_click(2, 25),
        make_click(3, 5, hours=12),
        make_click(4, 5, clicked_at=None),
    ]
    second_batch = [
        make_click(1, 5),
        make_click(5, 19, hours=11.9),
        make_click(6, 0, lon=float("nan")),
        make_click(7, 0, lat=None),
    ]
    batches = [arrow(first_batch, "map_probes"), arrow(second_batch, "map_probes")]
    in_two_runs(
        "map_probes",
        batches,
        lambda stream: clicks.start_click_counts_stream(stream, zones, workspace),
    )
    day_offset_expr = (
        f"(unix_seconds(day_start) - {NOON.timestamp() - 12 * 3600}D) / 86400"
    )
    counts = (
        clicks.click_counts_table(workspace)
        .read()
        .selectExpr(day_offset_expr, "outcome", "n_probes")
        .collect()
    )
    expected = [
        (0, "no_zone", 1),
        (0, "residential", 2),
        (0, "unusable", 2),
        (1, "residential", 1),
    ]
    assert sorted(map(tuple, counts)) == expected


def test_new_extracts_update_roads_incrementally(workspace, tmp_path):
    def ingest_and_get_road_lengths(files):
        for file_name, content in files.items():
            (inbox / file_name).write_bytes(content)
        catch_up(workspace, str(inbox))
        return dict(
            workspace.roads.read().selectExpr("osm_id", f"round({length()})").collect()
        )

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert ingest_and_get_road_lengths({}) == {}
    ways = [
        way(way_id, refs, 2, highway="primary")
        for way_id, refs in {1: [1, 2], 2: [1, 3], 3: [2, 1]}.items()
    ]
    first_extract = encode_extract([node(1, 0, 0, 2), node(2, 100, 0), *ways])
    assert ingest_and_get_road_lengths(
        {"first.osm.pbf": first_extract, "empty.osm.pbf": b""}
    ) == {1: 100, 3: 100}
    updates = [
        node(1, 999, 0),
        node(2, 150, 0, 2),
        node(3, 0, 70),
        way(3, [2, 1], 3, highway="primary", maxspeed="30"),
    ]
    assert ingest_and_get_road_lengths(
        {"später + 100%.osm.pbf": encode_extract(updates), "notes.txt": b"no map"}
    ) == {1: 150, 2: 70}
    rejected_files = workspace.rejected_files.read().select("file_name", "status")
    assert sorted(map(tuple, rejected_files.collect())) == [
        ("empty.osm.pbf", "damaged"),
        ("notes.txt", "ignored"),
    ]


def test_extract_backlog_is_merged_in_one_batch(workspace, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for node_id in range(1, 1002):
        (inbox / f"{node_id}.osm.pbf").write_bytes(
            encode_extract([node(node_id, node_id, 0)])
        )
    (inbox / "road.osm.pbf").write_bytes(
        encode_extract([way(1, [1, 1001], highway="primary")])
    )
    catch_up(workspace, str(inbox))
    assert dict(
        workspace.roads.read().selectExpr("osm_id", f"round({length()})").collect()
    ) == {1: 1000}
    assert workspace.elements.read().nodes.count() == 1001
    assert [
        commit.name
        for commit in Path(workspace.path("checkpoints/extracts/commits")).glob(
            "[0-9]*"
        )
    ] == ["0"]
