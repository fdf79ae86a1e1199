"""Tests for stored tables, exports and input schema validation."""

import json
import struct
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from calmroads.functions.projection import LONLAT_SRID, METRIC_SRID, WEB_MERCATOR_SRID
from calmroads.functions.shapes import LONLAT_BBOX_COLUMNS
from calmroads.operators.lookup import PieceIndex
from calmroads.plans.refresh import ROAD_PROPERTIES, export_roads
from calmroads.plans.viewer import compute_label_points, search_windows
from calmroads.runtime import get_shared_dir
from calmroads.sources import shapefiles, storage
from calmroads.sources.geojson import (
    LINE,
    export_tiles,
    open_tile,
    read_geojson,
    read_tiles,
)
from calmroads.sources.schemas import GEOM_DDL
from calmroads.sources.shapefiles import Field, export_shapefiles, read_shapefiles
from calmroads.sources.tables import SchemaMismatch, check_schema, stream_table
from tests.maps import MapBuilder, make_dataframe, geom, project_points, shapes
from tests.measuring import metrics

_NAMED_LINES_SCHEMA = f"osm_id long, name string, {GEOM_DDL}"


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_upserts_replace_and_delete_by_key(spark, workspace):
    def make_batch(*pairs):
        return make_dataframe(
            spark,
            [{"n": n, "value": value} for n, value in pairs],
            "n int, value string",
        )

    table = workspace.table("things[0]", "n")
    assert not table.exists()
    table.upsert(make_batch((1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    table.upsert(make_batch((2, "B"), (3, None), (4, "d")), "value IS NULL")
    table.upsert(make_batch((3, "back"), (4, None)), "value IS NULL")
    assert collect_sorted_rows(table) == [(1, "a"), (2, "B"), (3, "back")]
    assert sorted(map(tuple, snapshot_df.collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.folder.current() != [table.compact()] == table.folder.current()
    assert collect_sorted_rows(workspace.table("things[0]", "n")) == [
        (1, "a"),
        (2, "B"),
        (3, "back"),
    ]


def test_table_is_compacted_at_patch_limit(spark, workspace, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    table = workspace.table("numbers", "id")
    active_dir_counts = []
    for n in range(4):
        table.upsert(spark.range(n, n + 1))
        table.upsert(spark.range(0))
        active_dir_counts.append(len(table.folder.current()))
    assert active_dir_counts == [1, 2, 1, 2]
    assert collect_sorted_rows(table) == [(0,), (1,), (2,), (3,)]


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    assert collect_sorted_rows(table) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_sorted_rows(table) == [(0,)]


def _iter_row_group_stats(table):
    for metadata in map(pq.read_metadata, Path(table.compact()).glob("*.parquet")):
        for row_group in metadata.to_dict()["row_groups"]:
            yield {
                column["path_in_schema"]: column["statistics"]
                for column in row_group["columns"]
            }


def test_small_areas_prune_most_row_groups_even_if_far_apart(spark, workspace):
    point_expr = "struct(id % 250 * 100D AS x, id DIV 250 * 100D AS y)"
    geom_expr = f"struct('point' AS kind, {METRIC_SRID} AS srid, array(array({point_expr})) AS parts) AS geom"
    workspace.roads.replace(
        spark.range(62_500).selectExpr("id AS osm_id", "0 AS sub", geom_expr)
    )
    result_df = workspace.roads.read_area(3000, 3000, 3900, 3900)
    assert result_df.count() == 100
    assert (
        "GreaterThanOrEqual(xmax,3000.0)"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    overlaps_area = [
        all(
            stats[column]["min"] <= 3900 and stats[column]["max"] >= 3000
            for column in ("xmin", "ymin")
        )
        for stats in _iter_row_group_stats(workspace.roads)
    ]
    assert sum(overlaps_area) <= len(overlaps_area) / 10

    corners = (
        workspace.roads.read()
        .filter("osm_id IN (0, 62499)")
        .selectExpr("osm_id AS view_id", *LONLAT_BBOX_COLUMNS)
    )
    result_df = search_windows(
        workspace.roads, spark.createDataFrame(corners.toArrow()), ["osm_id"]
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 0, True),
        (62_499, 62_499, True),
    ]
    assert 0 < sum(metrics(result_df, "Scan parquet", "numOutputRows")) <= 62_500 / 10


def test_window_search_handles_unbounded_point_and_invalid_windows(spark, workspace):
    roads = [
        {"osm_id": 1, "geom": geom("line", [[(8, 50), (8.5, 50.5)]], LONLAT_SRID)},
        {"osm_id": 2},
    ]
    table = storage.StoredTable(spark, workspace.path("degrees"), srid=LONLAT_SRID)
    table.replace(make_dataframe(spark, roads, _NAMED_LINES_SCHEMA))
    infinity, nan = float("inf"), float("nan")
    invalid_windows = [(8, 51, 9, 50), (8, 50, nan, 51), (None, 50, 9, 51)]
    windows = [(-infinity, -90, infinity, 90), (8.5, 50.5, 8.5, 50.5), *invalid_windows]
    views = [
        dict(zip(("view_id", "west", "south", "east", "north"), (n, *bounds)))
        for n, bounds in enumerate(windows)
    ]
    result_df = search_windows(
        table, make_dataframe(spark, views * 2, "map_views"), ["osm_id"]
    )
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, True), (1, 1, False)]


def test_search_with_many_windows_matches_brute_force(spark, workspace):
    corners = list(
        enumerate(
            (9.005 + 0.04 * i, 48.005 + 0.04 * j) for i in range(19) for j in range(19)
        )
    )
    roads = [
        {
            "osm_id": n,
            "geom": geom("line", [[(x, y), (x + 0.001, y + 0.001)]], LONLAT_SRID),
        }
        for n, (x, y) in corners
    ]
    table = storage.StoredTable(spark, workspace.path("degrees"), srid=LONLAT_SRID)
    bboxes = (
        table.replace(make_dataframe(spark, roads, _NAMED_LINES_SCHEMA))
        .select("osm_id", *LONLAT_BBOX_COLUMNS)
        .collect()
    )
    views = [
        {"view_id": n, "west": x, "south": y, "east": x + 0.002, "north": y + 0.002}
        for n, (x, y) in corners
    ]
    expected = [
        (view["view_id"], osm_id)
        for view in views
        for osm_id, west, south, east, north in bboxes
        if west <= view["east"]
        and south <= view["north"]
        and east >= view["west"]
        and north >= view["south"]
    ]
    actual = search_windows(
        table, make_dataframe(spark, views, "map_views"), ["osm_id"]
    ).collect()
    assert len(actual) == 361
    assert sorted(row[:2] for row in actual) == expected


def test_piece_index_returns_match_for_every_grid_point(spark):
    points = spark.range(361).selectExpr(
        "id", "1000D + id % 19 * 2000 AS x", "1000D + id DIV 19 * 2000 AS y"
    )
    index = PieceIndex(
        points.selectExpr(
            "id AS osm_id", "x AS x1", "y AS y1", "x + 10 AS x2", "y AS y2"
        )
    )
    matched_ids = sorted(row.osm_id for row in index.around(points, 20).collect())
    assert len(matched_ids) == 361 and matched_ids == list(range(361))


def test_label_point_is_line_midpoint_in_either_direction(spark):
    bent_line = [(0, 0), (0, 0), (300, 0), (300, 100)]
    lines = {
        1: [bent_line],
        2: [bent_line[::-1]],
        3: [[(0, 0), (50, 0), (100, 0)]],
        4: [[(7, 7), (7, 7), (7, 7)]],
        5: [],
    }
    labels = compute_label_points(
        shapes(spark, "line", lines).selectExpr("*", "0 AS sub")
    )
    actual = [value for row in sorted(labels.collect()) for value in row[2:]]
    assert actual == pytest.approx([200, 0, 200, 0, 50, 0, 7, 7])


def test_geojson_round_trip(spark, workspace):
    names = ['"quoted" \\ back\nslash\r ', "Mühle 🚲", "", None]
    town = MapBuilder()
    for n, name in enumerate(names):
        town.road(n, (0, 0), (10, 5), (10, 5), name=name)
    town.add("line", 9, None, highway="primary")
    lines = town.layers(spark).lines
    path = workspace.path("export")
    export_roads(lines.union(lines), path, WEB_MERCATOR_SRID)
    export_roads(lines, path, WEB_MERCATOR_SRID)
    rows = sorted(
        read_geojson(spark, path, LINE, "osm_id: bigint").collect(),
        key=lambda row: row.id,
    )
    *features, empty_feature = (json.loads(row.feature) for row in rows)
    assert [feature["properties"]["name"] for feature in features] == names
    assert empty_feature["geometry"] is None
    expected_coords = sum(project_points([(0, 0), (10, 5), (10, 5)], LONLAT_SRID), [])
    assert sum(features[0]["geometry"]["coordinates"], []) == pytest.approx(
        expected_coords, abs=1e-8
    )

    export_tiles(lines, workspace.path("tiles"), LINE, ROAD_PROPERTIES, [11])
    [file] = Path(
        export_tiles(lines, workspace.path("tiles"), LINE, ROAD_PROPERTIES, [12])
    ).rglob("*.geojson")
    collection = json.load(
        open_tile(
            spark, workspace.path("tiles"), 12, int(file.parent.name), int(file.stem)
        )
    )
    assert collection == {"type": "FeatureCollection", "features": features}
    assert read_tiles(
        spark, workspace.path("tiles"), LINE, "name: string"
    ).count() == len(features)
    assert (
        json.load(open_tile(spark, workspace.path("tiles"), 12, 0, 0))["features"] == []
    )


def test_large_tile_is_written_as_single_feature_collection_file(spark, workspace):
    line_expr = "array(struct(1e6D + id / 1e4D AS x, 7e6D AS y), struct(1e6D AS x, 7.00001e6D AS y))"
    geom_expr = f"struct('line' AS kind, {WEB_MERCATOR_SRID} AS srid, array({line_expr}) AS parts) AS geom"
    lines = spark.range(60_000).selectExpr("id AS osm_id", "0 AS sub", geom_expr)
    [file] = Path(
        export_tiles(lines, workspace.path("tiles"), LINE, ["osm_id"], [12])
    ).rglob("*.geojson")
    features = json.loads(file.read_text())["features"]
    assert sorted(feature["properties"]["osm_id"] for feature in features) == list(
        range(60_000)
    )


def test_shapefile_export_follows_spec_and_is_atomic(spark, workspace):
    fields = [Field("osm_id", "bigint", 3), Field("name", "string", 5)]
    path = workspace.path("shapes")
    geometry = geom(
        "line", [[(8, 50), (9, 51)], [(7, 52), (7.5, 52), (7, 53)]], LONLAT_SRID
    )
    names = ["ääää", " a  ", "", None, "a\n"]
    lines = make_dataframe(
        spark,
        [
            {"osm_id": -n, "name": name, "geom": geometry}
            for n, name in enumerate(names)
        ],
        _NAMED_LINES_SCHEMA,
    )
    output_dir = Path(
        export_shapefiles(lines, LONLAT_SRID, path, fields, file_bytes=300)
    )
    with pytest.raises(PySparkException, match="does not fit"):
        export_shapefiles(
            lines.selectExpr("osm_id * 50 AS osm_id", "name", "geom"),
            LONLAT_SRID,
            path,
            fields,
        )
    records = sorted(read_shapefiles(spark, path, fields).collect(), reverse=True)
    assert [record.name for record in records] == ["ää", " a", None, None, "a\n"]
    assert all(
        record[2:6] == (7, 50, 9, 53) and record.geom.asDict(True) == geometry
        for record in records
    )

    assert len(shp_paths := list(output_dir.glob("*.shp"))) == 3
    for shp_path in shp_paths:
        shp, shx, dbf, prj, cpg = (
            shp_path.with_suffix(f".{ext}").read_bytes()
            for ext in "shp shx dbf prj cpg".split()
        )
        for content in (shp, shx):
            assert struct.unpack_from(">i20xi", content) == (9994, len(content) // 2)
            assert struct.unpack_from("<2i4d", content, 28) == (1000, 3, 7, 50, 9, 53)
        assert struct.unpack_from(">2i", shx, 100) == (50, 66) and struct.unpack_from(
            ">2i", shp, 100
        ) == (1, 66)
        assert struct.unpack_from("<4i2d", shp, 144) == (2, 5, 0, 2, 8, 50)
        n_rows, header_bytes, row_bytes = struct.unpack_from("<IHH", dbf, 4)
        assert (len(shx), len(dbf), dbf[header_bytes - 1]) == (
            100 + 8 * n_rows,
            98 + n_rows * row_bytes,
            13,
        )
        assert prj.startswith(b"GEOGCS") and cpg == b"UTF-8"


def test_shapefile_encoding_does_not_buffer_entire_file():
    line = [[{"x": 8.0, "y": 50.0}, {"x": 9.0, "y": 51.0}] * 100]
    batch = pa.RecordBatch.from_pylist(500 * [{"name": "A", "parts": line, "task": 0}])
    tracemalloc.start()
    try:
        chunks = shapefiles._encode_shapefiles(
            [Field("name", "string", 254)], shapefiles.FILE_BYTES, 12 * [batch]
        )
        n_bytes = sum(chunk["content"].nbytes for chunk in chunks)
        assert tracemalloc.get_traced_memory()[1] < n_bytes / 2
    finally:
        tracemalloc.stop()


def test_shapefile_is_read_in_chunks_without_shuffling_records(
    spark, workspace, monkeypatch
):
    fields = [Field("osm_id", "bigint", 5), Field("name", "string", 254)]
    path = workspace.path("shapes")
    lines = [
        geom("line", [[(8, n / 100)] * (2 + n % 3)], LONLAT_SRID) for n in range(1000)
    ]
    rows = [{"osm_id": n, "name": str(n), "geom": line} for n, line in enumerate(lines)]
    export_shapefiles(
        make_dataframe(spark, rows, _NAMED_LINES_SCHEMA), LONLAT_SRID, path, fields
    )
    monkeypatch.setattr(shapefiles, "_RECORDS_AT_ONCE", 300, raising=False)
    records_df = read_shapefiles(spark, path, fields).select("osm_id", "name", "geom")
    assert [record.asDict(True) for record in sorted(records_df.collect())] == rows
    assert max(metrics(records_df, "Exchange", "dataSize")) < 1000


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    make_dataframe(spark, [{"probe_id": 1}], "probe_id long").write.parquet(
        str(tmp_path / "map_probes.parquet")
    )
    with pytest.raises(SchemaMismatch, match="clicked_at"):
        stream_table(spark, str(tmp_path), "map_probes")


def test_schema_check_reports_missing_and_mistyped_columns(spark):
    views = make_dataframe(
        spark, [], "view_id string, west double, south double, east double"
    )
    expected_message = (
        "view_id should be bigint but is string; north should be double but is missing"
    )
    with pytest.raises(SchemaMismatch, match=expected_message):
        check_schema(views, "map_views")


def test_shared_dir_is_configured_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
