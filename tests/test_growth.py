"""Scalability tests for dense clusters, remote features, large connected regions and small diffs."""

import json
from pathlib import Path

import numpy as np
import pytest

from calmroads import runtime
from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    transform_coordinates,
)
from calmroads.functions.shapes import geometry
from calmroads.operators.contours import polygonize_region
from calmroads.operators.grid import salt_skewed_keys
from calmroads.operators.nearest import find_k_nearest_lines
from calmroads.operators.pieces import to_pieces
from calmroads.operators.region import close_gaps
from calmroads.plans import updates, zone_reports
from calmroads.plans.elements import changes_to_versions, merge_element_changes
from calmroads.plans.facilities import cluster_facilities
from calmroads.plans.history import SpeedHistory
from calmroads.plans.triggers import build_triggers
from calmroads.plans.workspace import Workspace
from calmroads.plans.zones import Analysis
from calmroads.rules import GAP_FILL, SOCIAL
from calmroads.sources.geojson import POLYGON, export_areas, read_geojson
from calmroads.sources.storage import StoredTable
from calmroads.sources.tables import stream_table
from calmroads.streaming.changes import (
    start_trigger_alerts_stream,
    trigger_alerts_table,
)
from calmroads.streaming.clicks import click_counts_table, start_click_counts_stream
from tests.maps import (
    NOON,
    ORIGIN,
    MapBuilder,
    make_change,
    elements,
    make_dataframe,
    node,
    shapes,
    way,
)
from tests.measuring import checkpoints, metrics, max_metric

N_STORED = 40_000


def _make_road_grid(spark):
    """Build a 200 x 200 grid of short roads in metric coordinates, starting at the test map origin."""
    x = f"{ORIGIN[0]}D + id % 200 * 300"
    y = f"{ORIGIN[1]}D + id DIV 200 * 300"
    line_expr = f"array(struct({x} AS x, {y} AS y), struct({x} + 90 AS x, {y} AS y))"
    geom_expr = f"struct('line' AS kind, {METRIC_SRID} AS srid, array({line_expr}) AS parts) AS geom"
    attribute_exprs = (
        "'A' AS name",
        "'primary' AS highway",
        f"'{SOCIAL}' AS justification",
        "90D AS length_m",
    )
    return spark.range(N_STORED).selectExpr(
        "id", "id AS osm_id", "0 AS sub", *attribute_exprs, geom_expr
    )


def test_classifying_dense_roads_and_schools_joins_fewer_rows_than_segments(spark):
    builder, n = MapBuilder(), 60
    for i in range(n):
        builder.road(i, (0, i / 10), (90, i / 10))
        builder.point(45, 20 + i / 10, amenity="school")
        # Same-name roads whose bounding box contains the cluster, but which stay over 50 m away from it.
        builder.road(n + i, (-80 - i / 10, 10), (-80, -80), (100, -80))
    analysis = Analysis.of(builder.layers(spark))
    assert analysis.candidates.count() == 2 * n and analysis.segments.count() == n * n
    with checkpoints(spark) as checkpointed_dfs:
        classifications = {
            row.osm_id: (row.justification, row.kept_as)
            for row in analysis.judged.collect()
        }
        proximity_df = runtime.materialize(
            zone_reports.evaluate_distance_rules(analysis)
        )
    assert [classifications[osm_id] for osm_id in range(2 * n)] == n * [
        (SOCIAL, "touches_segment")
    ] + n * [(GAP_FILL, "same_name")]
    assert proximity_df.filter("near_social").count() == n
    assert max_metric(checkpointed_dfs, "SortMergeJoin", "numOutputRows") <= 4 * n


@pytest.mark.parametrize("most_broadcast", [1_000_000, 10])
def test_every_skewed_key_is_salted_regardless_of_join_side(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(runtime, "MOST_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr("calmroads.operators.grid.PAIRS_PER_SALT", 4)
    left_df, right_df = (
        spark.range(12_000 * rows_per_key).selectExpr("id % 12000 AS cell", "id")
        for rows_per_key in (2, 4)
    )
    _, replicated_df, join_key = salt_skewed_keys(left_df, right_df, ["cell"])
    assert replicated_df.select(*join_key).distinct().count() == 2 * 12_000


def test_link_count_grows_linearly_in_dense_cluster(spark):
    builder, n = MapBuilder(), 300
    for i in range(n):
        builder.point(i % 20 * 4, i // 20 * 4, amenity="school")
        builder.road(i, (i / 10, 0), (30 - i / 10, 50), highway="residential")
    layers = builder.layers(spark)
    zones_df = Analysis.of(layers._replace(points=layers.points.limit(0))).zones
    with checkpoints(spark) as checkpointed_dfs:
        clusters = cluster_facilities(build_triggers(layers), 100).collect()
        areas = (
            zone_reports.assign_runs_to_areas(zones_df, 1)
            .groupBy("area")
            .count()
            .collect()
        )
    assert {row[3:] for row in clusters} == {(2, 1, 0, n, n - 1)} and [
        row["count"] for row in areas
    ] == [n]
    assert max(df.count() for df in checkpointed_dfs) <= 4 * n


def test_remote_feature_joins_small_fraction_of_roads(spark):
    remote_df = shapes(
        spark,
        "point",
        {1: [[ORIGIN - 200_000]], 2: [[ORIGIN + (30_045, -9000)]]},
        "place",
    )
    nearest_df = find_k_nearest_lines(
        remote_df, ["place"], to_pieces(_make_road_grid(spark), ["osm_id", "sub"]), 3
    )
    ranked = sorted((row.place, row.rank, row.osm_id) for row in nearest_df.collect())
    assert [osm_id for *_, osm_id in ranked] == [0, 1, 200, 100, 99, 101]
    assert max(metrics(nearest_df, "SortMergeJoin", "numOutputRows")) < N_STORED / 100


def test_connected_region_is_exported_as_one_feature_from_cell_sized_rows(
    spark, tmp_path
):
    west, south = ORIGIN
    horizontal = [
        [(west, south + offset), (west + 60_000, south + offset)]
        for offset in range(0, 60_001, 6000)
    ]
    vertical = [
        [(west + offset, south), (west + offset, south + 60_000)]
        for offset in range(0, 60_001, 6000)
    ]
    roads_df = shapes(
        spark,
        "line",
        {osm_id: [line] for osm_id, line in enumerate(horizontal + vertical)},
    )
    region = close_gaps(
        to_pieces(roads_df, []).selectExpr("*", "150D AS radius_m"), 250
    )
    areas = polygonize_region(region, links_per_task=3000)
    extents = [
        np.ptp(np.array(row.geom.parts[0]), axis=0).max()
        for row in areas.chains.collect()
    ]
    assert max(extents) <= region.cell_m + 1e-6
    [measures] = areas.measures.collect()

    export_areas(areas.chains, METRIC_SRID, str(tmp_path))
    [feature] = (
        read_geojson(spark, str(tmp_path), POLYGON, "id: bigint")
        .select("feature")
        .collect()
    )
    rings = json.loads(feature[0])["geometry"]["coordinates"]
    assert (len(rings), sum(map(len, rings))) == (
        101,
        measures.n_vertices,
    ) and measures.n_holes == 100
    assert all(ring[0] == ring[-1] for ring in rings)
    metric_rings = (
        transform_coordinates(*np.array(ring).T, LONLAT_SRID, METRIC_SRID)
        for ring in rings
    )
    signed_areas = [
        ((x[:-1] - x[1:]) * (y[:-1] + y[1:] - 2 * south)).sum() / 2
        for x, y in metric_rings
    ]
    assert signed_areas[0] > 0 > max(signed_areas[1:]) and sum(
        signed_areas
    ) == pytest.approx(measures.area_m2)
    assert measures.area_m2 == pytest.approx(
        60_300**2 - 100 * (5700**2 - (4 - np.pi) * 250**2), rel=2e-3
    )


def test_export_writes_large_areas_to_separate_files_and_batches_small_ones(
    spark, tmp_path
):
    n_chains = {1: 2, 2: 3, 3: 700, 4: 700, 5: 2, 6: 1}
    areas_df = spark.createDataFrame(list(n_chains.items()), "id bigint, n int")
    angle_expr = "2 * pi() * (step % (100 * n)) / (100 * n)"
    vertex_expr = f"struct({ORIGIN[0]} + 3000 * id + 1000 * cos({angle_expr}) AS x, {ORIGIN[1]} + 1000 * sin({angle_expr}) AS y)"
    line_expr = (
        f"transform(sequence(100 * seq, 100 * seq + 100), step -> {vertex_expr})"
    )
    chains_df = areas_df.selectExpr(
        "*", "explode(sequence(n - 1, 0)) AS seq"
    ).selectExpr(
        "id",
        "false AS is_hole",
        "id AS ring",
        "seq",
        f"{geometry('line', METRIC_SRID, f'array({line_expr})')} AS geom",
    )
    files = sorted(
        Path(export_areas(chains_df, METRIC_SRID, str(tmp_path))).glob("*.json")
    )
    features_by_file = [
        list(map(json.loads, file.read_text().splitlines())) for file in files
    ]
    assert [
        [feature["properties"]["id"] for feature in features]
        for features in features_by_file
    ] == [[1, 2], [3], [4], [5, 6]]
    rings = [
        ring
        for features in features_by_file
        for feature in features
        for ring in feature["geometry"]["coordinates"]
    ]
    assert [len(ring) for ring in rings] == [100 * n + 1 for n in n_chains.values()]
    assert all(ring[0] == ring[-1] for ring in rings)
    assert not list(
        Path(export_areas(chains_df.limit(0), METRIC_SRID, str(tmp_path))).glob(
            "*.json"
        )
    )


@pytest.fixture
def large(spark, tmp_path):
    """Return a workspace with automatic broadcast joins disabled, so a table is only broadcast if it has been counted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Workspace(session, str(tmp_path))


def test_small_diffs_do_not_shuffle_stored_tables(large):
    spark, history = large.spark, SpeedHistory(large)

    def make_versions(version, **tags):
        return changes_to_versions(
            make_dataframe(
                spark,
                [make_change(way(7, [], version, highway="primary", **tags))],
                "osm_changes",
            )
        )

    stored_df = make_versions(1).selectExpr(
        f"explode(sequence(0L, {N_STORED})) AS id", "* EXCEPT (id)"
    )
    large.elements.replace(stored_df)
    history.record(stored_df)
    zones_df = large.zones.replace(_make_road_grid(spark))
    patch_df = zones_df.filter("osm_id = 7").select(*updates.STORED_ZONE_COLUMNS)
    with checkpoints(spark) as checkpointed_dfs:
        for version in (2, 3):
            large.elements.merge(make_versions(version))
            history.record(make_versions(version, maxspeed=f"{version}0"))
            updates.commit_update(large, updates.PendingUpdate(patch_df, []))
    assert (
        len(large.zones.folder.current())
        == history.periods.read().filter("id = 7").count()
        == 3
    )
    assert large.elements.read().ways.filter("version = 3").count() == 1
    assert max_metric(checkpointed_dfs, "Exchange", "shuffleRecordsWritten") < 10


def test_rebuilding_edited_point_does_not_shuffle_other_nodes(large):
    spark = large.spark
    snapshot = elements(spark, [node(1, 0, 0)])
    nodes_df = snapshot.nodes.selectExpr(
        f"explode(sequence(0L, {N_STORED})) AS id", "* EXCEPT (id)"
    )
    changes_df = make_dataframe(
        spark, [make_change(node(7, 5, 5, 2, amenity="school"))], "osm_changes"
    )
    updated_snapshot = merge_element_changes(
        snapshot._replace(nodes=runtime.materialize_as_parquet(spark, nodes_df)),
        changes_df,
    )
    with checkpoints(spark) as checkpointed_dfs:
        layer_changes_df = runtime.materialize(
            updates.compute_layer_changes(
                MapBuilder().layers(spark), updated_snapshot, changes_df
            )
        )
    assert [(row.layer, row.osm_id) for row in layer_changes_df.collect()] == [
        ("point", 7)
    ]
    assert max_metric(checkpointed_dfs, "Exchange", "shuffleRecordsWritten") < 10


def test_small_spatial_stream_batches_shuffle_only_nearby_roads(large):
    spark = large.spark
    school = node(1, 3040, 10, amenity="school")
    make_dataframe(spark, [make_change(school)], "osm_changes").write.parquet(
        large.path("osm_changes.parquet")
    )
    click = school | {"probe_id": 1, "clicked_at": NOON, "received_at": NOON}
    make_dataframe(spark, [click], "map_probes").write.parquet(
        large.path("map_probes.parquet")
    )
    changes_df, clicks_df = (
        stream_table(spark, large.folder, table_name)
        for table_name in ("osm_changes", "map_probes")
    )
    upserted_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        original_upsert = StoredTable.upsert
        patch.setattr(
            StoredTable,
            "upsert",
            lambda table, df: original_upsert(
                table, upserted_dfs.append(df) or df.checkpoint()
            ),
        )
        start_trigger_alerts_stream(
            changes_df, _make_road_grid(spark), large
        ).awaitTermination()
        start_click_counts_stream(
            clicks_df, _make_road_grid(spark), large
        ).awaitTermination()
    assert [row.osm_id for row in trigger_alerts_table(large).read().collect()] == [10]
    assert [row.outcome for row in click_counts_table(large).read().collect()] == [
        SOCIAL
    ]
    assert max_metric(upserted_dfs, "Exchange", "shuffleRecordsWritten") < 100
