"""Check that every built-in query has its documented schema and that the zone queries are mutually consistent."""

import json
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql.pandas.types import from_arrow_schema

from calmroads import cli
from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    WEB_MERCATOR_SRID,
    transform_coordinates,
)
from calmroads.plans.viewer import STYLES
from calmroads.queries import get_queries_by_name
from calmroads.rules import DEFAULT_RULES
from tests import osm_files

EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__)
    .with_name("query_columns.txt")
    .read_text()
    .splitlines()[1:]
)


@pytest.fixture(scope="module")
def tables(start_query, data_dir):
    return {name: start_query(name, data_dir) for name in get_queries_by_name()}


@pytest.fixture(scope="module")
def rows(start_query, data_dir):
    class RowsByQuery(dict):
        def __missing__(self, name):
            return self.setdefault(
                name,
                [
                    Row(**row)
                    for row in start_query(name, data_dir).result().to_pylist()
                ],
            )

    return RowsByQuery()


@pytest.fixture(scope="module")
def positions(rows):
    """Return the lon/lat coordinates of each exported feature that has a geometry, keyed by (layer, osm_id, sub)."""
    exports = {
        "relevant_roads": rows["export_roads_geojson"],
        "speed_zones": rows["export_zones_geojson"],
    }
    return {
        (layer, row.osm_id, row.sub): np.vstack(geometry["coordinates"])
        for layer, features in exports.items()
        for row in features
        if (geometry := json.loads(row.feature)["geometry"])
    }


@pytest.fixture(scope="module")
def zones(rows):
    return {(row.osm_id, row.sub): row for row in rows["speed_zones"]}


@pytest.mark.parametrize("name", get_queries_by_name())
def test_query_has_expected_schema_and_unique_key(tables, name):
    table = tables[name].result()
    actual_columns = (
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(table.schema)
    )
    assert ", ".join(actual_columns) == EXPECTED_COLUMNS[name].replace("*", "")
    key_cols = [
        column[1:].split()[0]
        for column in EXPECTED_COLUMNS[name].split(", ")
        if column.startswith("*")
    ]
    assert table.num_rows == (
        table.group_by(key_cols).aggregate([]).num_rows if key_cols else 1
    )


def test_zone_ids_are_sequential_from_one(zones):
    assert sorted(zone.id for zone in zones.values()) == list(range(1, len(zones) + 1))


def test_geojson_features_match_zones(rows, zones):
    runs = {(row.osm_id, row.sub, row.run_no): row for row in rows["zone_runs"]}
    assert len(rows["export_zones_geojson"]) == len(zones)
    for row in rows["export_zones_geojson"]:
        feature, zone = json.loads(row.feature), zones[row.osm_id, row.sub]
        assert feature["properties"] == {
            key: zone[key]
            for key in ("id", "osm_id", "name", "highway", "justification")
        }
        assert feature["geometry"]["type"] == row.geometry_type == "MultiLineString"
        for run_no, line in enumerate(feature["geometry"]["coordinates"]):
            run = runs.pop((row.osm_id, row.sub, run_no))
            lonlat = np.array(line).T
            x, y = transform_coordinates(*lonlat, LONLAT_SRID, WEB_MERCATOR_SRID)
            assert (x[0], y[0], x[-1], y[-1]) == pytest.approx(run[-4:], abs=1e-3)
            length_m = np.hypot(
                *np.diff(transform_coordinates(*lonlat, LONLAT_SRID, METRIC_SRID))
            ).sum()
            assert length_m == pytest.approx(run.to_m - run.from_m, abs=1e-2)
    assert not runs


def test_zone_appears_once_in_each_tile_intersecting_its_bbox(rows, zones, positions):
    expected = Counter()
    for key, zone in zones.items():
        lon, lat = positions["speed_zones", *key].T
        normalized_xy = (lon + 180) / 360, (
            1 - np.arcsinh(np.tan(np.radians(lat))) / np.pi
        ) / 2
        for zoom in range(12, 16):
            tile_ranges = (
                range(int(axis.min() * 2**zoom), int(axis.max() * 2**zoom) + 1)
                for axis in normalized_xy
            )
            expected.update(
                (zoom, *tile, STYLES[zone.justification][0])
                for tile in product(*tile_ranges)
            )
    assert {row[:4]: row.n_features for row in rows["export_zone_tiles"]} == expected


def test_window_search_returns_published_features_with_intersecting_bbox(
    rows, positions, data_dir
):
    mins, maxs = (
        np.array([agg(coords, axis=0) for coords in positions.values()])
        for agg in (np.min, np.max)
    )
    feature_keys, expected = list(positions), set()
    for view_id, *bounds in (
        pq.read_table(f"{data_dir}/map_views.parquet")
        .to_pandas()
        .itertuples(index=False)
    ):
        view_min, view_max = np.reshape(bounds, (2, 2))
        contained = ((mins >= view_min) & (maxs <= view_max)).all(axis=1)
        intersecting = np.flatnonzero(
            ((mins <= view_max) & (maxs >= view_min) & (view_min <= view_max)).all(
                axis=1
            )
        )
        expected.update((view_id, *feature_keys[i], contained[i]) for i in intersecting)
    assert (
        {(*row[:4], row.contained) for row in rows["search_published_layers"]}
        == expected
        != set()
    )


def test_shapefile_records_match_zones(rows, zones, positions):
    n_runs = Counter(row[:2] for row in rows["zone_runs"])
    assert len(rows["export_zones_shapefile"]) == len(zones)
    for record in rows["export_zones_shapefile"]:
        zone = zones[record[1:3]]
        coords = positions["speed_zones", *record[1:3]]
        name = (zone.name or "").encode()[:254].decode(errors="ignore").rstrip(
            " "
        ) or None
        assert record[:7] == (
            *zone[:3],
            name,
            zone.highway,
            zone.justification,
            n_runs[record[1:3]],
        )
        assert record[7:11] == pytest.approx(
            [*coords.min(axis=0), *coords.max(axis=0)], abs=1e-8
        )
        assert record.length_m == pytest.approx(zone.length_m, abs=1e-2)


def test_published_layers_reflect_each_stage(rows):
    def get_lengths(records):
        return {
            row.osm_id: round(row.length_m, 3)
            for row in records
            if row.length_m is not None
        }

    def get_stage_lengths(stage, layer):
        return get_lengths(
            row for row in rows["keep_layers_published"] if row[:2] == (stage, layer)
        )

    before, updated, reanalysed = (
        get_stage_lengths(stage, "speed_zones")
        for stage in ("published", "updated", "reanalysed")
    )
    assert updated == get_lengths(rows["update_speed_zones"]) and 0 < sum(
        reanalysed.values()
    ) < sum(updated.values())
    added_or_removed_ids = {
        row.osm_id
        for row in rows["zone_changes"]
        if row.difference in ("gained", "lost")
    }
    assert before.keys() ^ updated.keys() == added_or_removed_ids
    road_lengths = get_lengths(rows["update_relevant_roads"])
    assert (
        get_stage_lengths("updated", "relevant_roads")
        == get_stage_lengths("reanalysed", "relevant_roads")
        == road_lengths
    )
    assert get_stage_lengths("published", "relevant_roads") != road_lengths


def test_imported_roads_match_reference_protobuf_reader(rows, data_dir):
    valid_files = {
        row.file_name for row in rows["validate_extracts"] if row.status == "ok"
    }
    latest = {}
    for file in (
        pq.read_table(f"{data_dir}/osm_extracts.parquet")
        .sort_by("file_name")
        .to_pylist()
    ):
        for element in (
            osm_files.read(file["file_bytes"])
            if file["file_name"] in valid_files
            else []
        ):
            latest[element[:2]] = max(
                latest.get(element[:2], element), element, key=lambda record: record[2]
            )

    expected = {}
    for _, osm_id, *_, refs, tag_text in (
        element for element in latest.values() if element[0] == "way"
    ):
        tags, refs = dict(
            pair.partition("=")[::2] for pair in tag_text.split("|")
        ), json.loads(f"[{refs}]")
        nodes = [latest["node", ref][4:6] for ref in refs if ("node", ref) in latest]
        speed = tags.get("maxspeed", "")
        is_slow = speed in DEFAULT_RULES.slow_codes or (
            speed.isascii() and speed.isdigit() and int(speed) <= 30
        )
        is_area = len(refs) >= 4 and refs[0] == refs[-1] and tags.get("area") == "yes"
        if (
            len(nodes) > 1
            and tags.get("highway") in DEFAULT_RULES.road_classes
            and not is_slow
            and not is_area
        ):
            x, y = transform_coordinates(*np.array(nodes).T, LONLAT_SRID, METRIC_SRID)
            length_and_bbox = (
                np.hypot(np.diff(x), np.diff(y)).sum(),
                x.min(),
                y.min(),
                x.max(),
                y.max(),
            )
            attributes = tags["highway"], tags.get("name"), METRIC_SRID, len(nodes) - 1
            expected[osm_id] = pytest.approx((*attributes, *length_and_bbox), abs=1e-4)
    assert (
        {
            row.osm_id: row[2:]
            for row in rows["import_extracts"]
            if row.layer == "relevant_roads"
        }
        == expected
        != {}
    )


def test_published_zones_preserve_geometry(rows, zones):
    [layer] = (row for row in rows["publish_layers"] if row.layer == "speed_zones")
    assert layer.n_features == len(zones)
    assert layer.length_m == pytest.approx(
        sum(zone.length_m for zone in zones.values()), abs=1e-2
    )


def test_streaming_import_matches_batch_import(rows):
    batch_lengths = {
        row.osm_id: row.length_m
        for row in rows["import_extracts"]
        if row.layer == "relevant_roads"
    }
    assert (
        batch_lengths
        and {row.osm_id: row.length_m for row in rows["stream_extract_import"]}
        == batch_lengths
    )


def test_label_points_are_consistent_across_coordinate_systems(rows):
    _, _, easting, northing, x, y, lon, lat = np.array(
        rows["reproject_to_web_mercator"]
    ).T
    for actual in (
        transform_coordinates(x, y, WEB_MERCATOR_SRID, METRIC_SRID),
        transform_coordinates(lon, lat, LONLAT_SRID, METRIC_SRID),
    ):
        np.testing.assert_allclose(actual, (easting, northing), rtol=0, atol=1e-6)


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        set(descriptions) == set(get_queries_by_name())
        and "None" not in descriptions.values()
    )
