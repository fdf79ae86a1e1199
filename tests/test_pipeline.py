"""End-to-end pipeline tests, from input files to exports, and incremental updates compared with a full rebuild."""

import pytest

from calmroads import cli
from calmroads.plans import refresh, updates
from calmroads.plans.elements import changes_to_versions, merge_element_changes
from calmroads.plans.history import SpeedHistory
from calmroads.plans.layers import build_layers
from calmroads.plans.workspace import DATABASE, ROADS_LAYER, ZONES_LAYER, Workspace
from calmroads.plans.zones import Analysis
from calmroads.queries.updates import update_speed_zones
from calmroads.rules import RESIDENTIAL, SOCIAL
from calmroads.sources.catalog import open_layer
from calmroads.sources.geojson import MULTI_LINE, read_geojson
from calmroads.sources.tables import read_elements, read_table
from calmroads.streaming.extracts import catch_up
from tests.comparing import assert_same_rows
from tests.maps import make_change, make_dataframe, node, relation, way
from tests.osm_files import encode_extract

NEAR_ELEMENTS = [
    node(1, 0, 0),
    node(2, 3000, 0),
    way(1, [1, 2], highway="primary", name="A"),
    node(3, 1000, 30, amenity="school"),
    node(4, 0, 2000),
    node(5, 500, 2000),
    way(2, [4, 5], highway="residential"),
]
FAR_ELEMENTS = [
    node(11, 0, 50_000),
    node(12, 3000, 50_000),
    way(11, [11, 12], highway="tertiary"),
    *(
        node(n, x, y)
        for n, (x, y) in enumerate(
            [(1000, 49_900), (1100, 49_900), (1100, 50_100), (1000, 50_100)], 13
        )
    ),
    way(12, [13, 14, 15]),
    way(13, [13, 16, 15]),
    relation(1, [12, 13], type="multipolygon", leisure="playground"),
]


def summarize_zones(zones):
    return {
        row.osm_id: (row.justification, round(row.length_m, -1))
        for row in zones.collect()
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("extracts")
    all_elements = NEAR_ELEMENTS + FAR_ELEMENTS
    for name, subset in {
        "a": all_elements[::2],
        "b": all_elements[1::2],
        "copy of b": all_elements[1::2],
    }.items():
        (input_dir / f"{name}.osm.pbf").write_bytes(encode_extract(subset))
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("refreshed")))
    cli.main(["refresh", workspace.folder, "--input", str(input_dir)])
    return workspace


def test_refresh_publishes_and_exports_both_layers(spark, refreshed):
    refreshed.publish()
    zones, roads = (
        open_layer(spark, DATABASE, name) for name in (ZONES_LAYER, ROADS_LAYER)
    )
    assert summarize_zones(zones.rows) == {
        1: (SOCIAL, 380),
        2: (RESIDENTIAL, 500),
        11: (SOCIAL, 500),
    }
    assert sorted((row.id, row.geom.srid) for row in zones.rows.collect()) == [
        (1, 3857),
        (2, 3857),
        (3, 3857),
    ]
    assert (zones.srid, roads.srid, roads.rows.count()) == (3857, 25832, 3)
    exported_df = read_geojson(
        spark, refreshed.path("geojson/speed_zones"), MULTI_LINE, "osm_id: bigint"
    )
    [[start, end]] = (
        exported_df.filter("properties.osm_id = 2").first().geometry.coordinates
    )
    assert start + end == pytest.approx(
        [NEAR_ELEMENTS[n][axis] for n in (4, 5) for axis in ("lon", "lat")], abs=1e-8
    )


def test_update_recomputes_only_affected_area_and_recovers_from_interruption(
    spark, refreshed, monkeypatch
):
    before_df = refreshed.zones.read()
    change_rows = [
        make_change(node(6, 1680, 30, amenity="school"), "create"),
        make_change(way(2, [], version=2), "delete"),
        make_change(way(3, [5, 4], highway="residential"), "create"),
        make_change(way(11, [11, 12], version=2, highway="tertiary", surface="sett")),
        make_change(node(3, 9000, 9000)),
    ]
    changes_df = make_dataframe(spark, change_rows * 2, "osm_changes")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refreshed.layer_tables[1], "upsert", raise_interrupted)
        updates.apply_changes(refreshed, changes_df)
    updates.apply_changes(refreshed, changes_df)

    after_df = refreshed.zones.read()
    assert summarize_zones(after_df) == {
        1: (SOCIAL, 1060),
        3: (RESIDENTIAL, 500),
        11: (SOCIAL, 500),
    }
    retained_ids = dict(
        before_df.filter("osm_id != 2").select("osm_id", "id").collect()
    )
    assert dict(after_df.select("osm_id", "id").collect()) == retained_ids | {3: 4}
    assert (
        spark.read.parquet(*refreshed.zones.folder.current()[1:])
        .filter("osm_id = 11")
        .isEmpty()
    )
    assert sorted(row.osm_id for row in refreshed.roads.read().collect()) == [1, 3, 11]
    diff_df = updates.diff_zones(before_df, after_df).select("osm_id", "difference")
    assert dict(diff_df.collect()) == {1: "resized", 2: "lost", 3: "gained"}
    assert summarize_zones(spark.table(f"{DATABASE}.{ZONES_LAYER}")) == summarize_zones(
        after_df
    )
    assert sorted(
        row.osm_id for row in spark.table(f"{DATABASE}.{ROADS_LAYER}").collect()
    ) == [1, 3, 11]


def test_streaming_ingestion_matches_full_refresh(spark, tmp_path):
    input_dir, streamed, rebuilt = tmp_path / "input", *(
        Workspace(spark, str(tmp_path / name)) for name in "ab"
    )
    input_dir.mkdir()
    (input_dir / "first.osm.pbf").write_bytes(encode_extract(NEAR_ELEMENTS))
    refresh.run_full_refresh(streamed, str(input_dir), database="followed")
    before_df = streamed.zones.read()
    edits = [
        way(2, [4, 5], version=2, highway="residential", maxspeed="30"),
        node(3, 1000, 3, version=2, building="house"),
    ]
    (input_dir / "second.osm.pbf").write_bytes(encode_extract(edits + FAR_ELEMENTS))
    catch_up(streamed, str(input_dir))
    refresh.run_full_refresh(rebuilt, str(input_dir), database="whole")

    expected = summarize_zones(rebuilt.zones.read())
    assert summarize_zones(spark.table("followed.speed_zones")) == expected
    diff_df = updates.diff_zones(before_df, streamed.zones.read()).select(
        "osm_id", "difference"
    )
    assert dict(diff_df.collect()) == {1: "relabelled", 2: "lost", 11: "gained"}
    assert summarize_zones(refresh.analyse(streamed)) == expected

    # Drop the views to simulate the catalog of a separate process.
    for name in (ROADS_LAYER, ZONES_LAYER):
        spark.sql(f"DROP VIEW followed.{name}")
    reader_session = spark.newSession()
    Workspace(reader_session, streamed.folder).attach()
    assert summarize_zones(reader_session.table("followed.speed_zones")) == expected
    assert sorted(
        row.osm_id for row in reader_session.table("followed.relevant_roads").collect()
    ) == [1, 11]


def test_updated_sample_zones_match_full_rebuild(spark, data_dir):
    merged = merge_element_changes(
        read_elements(spark, data_dir), read_table(spark, data_dir, "osm_changes")
    )
    updated_df = update_speed_zones(spark, data_dir).drop("id")
    assert_same_rows(
        updated_df.toArrow(),
        Analysis.of(build_layers(merged)).zones.select(*updated_df.columns).toArrow(),
    )


def test_late_arriving_version_does_not_restore_deleted_element(spark, workspace):
    deletes = [
        make_change(way(1, [], 3), "delete"),
        make_change(way(2, [], 3), "delete"),
    ]
    for batch in (deletes, [make_change(way(1, [7], 2)), make_change(way(2, [8], 4))]):
        workspace.elements.merge(
            changes_to_versions(make_dataframe(spark, batch, "osm_changes"))
        )
    assert [(row.id, row.refs) for row in workspace.elements.read().ways.collect()] == [
        (2, [8])
    ]


def test_late_arriving_version_corrects_speed_history(spark, workspace):
    history = SpeedHistory(workspace)
    for speeds in ({1: "50", 4: "30", 6: "30"}, {3: "30", 4: "70", 5: "50"}):
        versions = [
            way(1, [], version, highway="primary", maxspeed=speed)
            for version, speed in speeds.items()
        ]
        history.record(make_dataframe(spark, versions, "osm_ways"))
    periods = (
        history.periods.read()
        .select("from_version", "until_version", "is_slow")
        .collect()
    )
    assert sorted(map(tuple, periods)) == [
        (1, 3, False),
        (3, 5, True),
        (5, 6, False),
        (6, None, True),
    ]
