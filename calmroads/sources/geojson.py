"""GeoJSON exports (RFC 7946): whole layers with one Feature per line, and one FeatureCollection per map tile."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.projection import to_lonlat
from calmroads.functions.shapes import BBOX_COLUMNS, has_geometry, with_bbox
from calmroads.functions.sql import with_derived_columns, text
from calmroads.functions.tiles import TILE_COLUMNS, ZOOM_LEVELS, explode_to_tiles
from calmroads.operators.totals import group_totals, join_totals
from calmroads.runtime import materialize
from calmroads.sources.files import get_folder_uri, open_folder, replace_files
from calmroads.sources.storage import VersionedFolder
from calmroads.sources.tables import as_glob

LINE = "LineString"
MULTI_LINE = "MultiLineString"
POLYGON = "Polygon"

FEATURE_ID_EXPR = "concat(osm_id, '/', sub)"
SUB_FROM_ID_EXPR = "CAST(substring_index(id, '/', -1) AS int)"

_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "\n]}\n"
_POLYGON_SUFFIX = "]]}}\n"
_TILE_PATH_FORMAT = "%d/%d/%d.geojson"
_VERTICES_PER_FILE = 1 << 16
_COORDINATES_EXPR = "transform(geom.parts, part -> transform(part, v -> array(rint(v.x * 1e9) / 1e9, rint(v.y * 1e9) / 1e9)))"


def _feature_expr(geometry_type: str, property_columns: Sequence[str]) -> str:
    coordinates_expr = (
        f"flatten({_COORDINATES_EXPR})" if geometry_type == LINE else _COORDINATES_EXPR
    )
    geometry_expr = f"IF({has_geometry()}, struct({text(geometry_type)} AS type, {coordinates_expr} AS coordinates), NULL)"
    return (
        f"struct('Feature' AS type, {FEATURE_ID_EXPR} AS id, struct({', '.join(property_columns)}) AS properties,"
        f" {geometry_expr} AS geometry)"
    )


def _parse_feature_columns(
    json_expr: str, geometry_type: str, properties_schema: str
) -> str:
    """Build SQL that parses an exported Feature into columns. ``properties_schema`` lists ``name: type`` pairs."""
    line_schema = "array<array<double>>"
    coordinates_schema = (
        line_schema if geometry_type == LINE else f"array<{line_schema}>"
    )
    geometry_schema = f"struct<type: string, coordinates: {coordinates_schema}>"
    schema = f"struct<id: string, properties: struct<{properties_schema}>, geometry: {geometry_schema}>"
    return f"inline(array(from_json({json_expr}, {text(schema)}, map('mode', 'FAILFAST'))))"


def export_geojson(
    layer_df: DataFrame,
    srid: int,
    path: str,
    geometry_type: str,
    property_columns: Sequence[str],
) -> str:
    """Replace the export in ``path`` with this layer in longitude and latitude, and return the output directory."""
    features_df = to_lonlat(layer_df, srid).selectExpr(
        f"{_feature_expr(geometry_type, property_columns)} AS feature"
    )
    writer = (
        features_df.select("feature.*")
        .write.format("json")
        .option("ignoreNullFields", "false")
    )
    return VersionedFolder(layer_df.sparkSession, path).add(writer)


def read_geojson(
    spark: SparkSession, path: str, geometry_type: str, properties_schema: str
) -> DataFrame:
    """Read the latest complete export in ``path`` as raw ``feature`` text and parsed ``id, properties, geometry``."""
    lines_df = spark.read.text(as_glob(VersionedFolder(spark, path).require()[0]))
    return lines_df.selectExpr(
        "value AS feature",
        _parse_feature_columns("value", geometry_type, properties_schema),
    )


def _assign_file_names(areas_df: DataFrame) -> DataFrame:
    """Assign areas to files by cumulative ``n_vertices`` in ``id`` order. An area that fills a file gets its own.

    The cumulative sum is computed per range partition of ``id`` and offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        with_derived_columns(
            areas_df.repartitionByRange("id"), id_range="spark_partition_id()"
        )
    )
    partition_totals = dict(
        partitioned_df.groupBy("id_range").sum("n_vertices").collect()
    )
    offsets = accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    offset_expr = f"from_json('{list(offsets)}', 'array<bigint>')[id_range]"
    preceding_vertices_expr = f"{offset_expr} + sum(n_vertices) OVER (PARTITION BY id_range ORDER BY id) - n_vertices"
    file_index_expr = f"({preceding_vertices_expr}) DIV {_VERTICES_PER_FILE} * 2 + int(n_vertices >= {_VERTICES_PER_FILE})"
    return partitioned_df.selectExpr(
        *areas_df.columns,
        f"format_string('part-%05d.json', {file_index_expr}) AS file_name",
    )


def export_areas(chains_df: DataFrame, srid: int, path: str) -> str:
    """Replace the export in ``path`` with one Polygon Feature per line, streamed from ``RegionAreas.chains``.

    A polygon's chains are encoded in parallel. The task that writes a file only sorts and appends the encoded text.
    """
    sort_columns = ["id", "is_hole", "ring", "seq"]
    chain_key_expr = "struct(is_hole, ring, seq)"
    chains_df = materialize(chains_df)
    areas_df = group_totals(
        chains_df,
        ["id"],
        member=chain_key_expr,
        n_vertices="sum(size(geom.parts[0]) - int(seq > 0))",
        last_place=f"max({chain_key_expr})",
    )
    assigned_df = join_totals(
        chains_df,
        materialize(_assign_file_names(areas_df)),
        ["id"],
        member=chain_key_expr,
    )
    positions_expr = f"to_json(slice({_COORDINATES_EXPR}[0], IF(seq = 0, 1, 2), size(geom.parts[0])))"
    encoded_df = with_derived_columns(
        to_lonlat(assigned_df.repartitionByRange(*sort_columns), srid),
        positions=positions_expr,
    )
    header_format = '{"type":"Feature","id":"%1$d","properties":{"id":%1$d},"geometry":{"type":"Polygon","coordinates":[['
    prefix_expr = f"CASE WHEN seq > 0 THEN ',' WHEN is_hole THEN '],[' ELSE format_string({text(header_format)}, id) END"
    suffix_expr = f"IF({chain_key_expr} = last_place, {text(_POLYGON_SUFFIX)}, '')"
    content_expr = f"concat({prefix_expr}, substring(positions, 2, length(positions) - 2), {suffix_expr})"
    chunks_df = encoded_df.selectExpr(
        "file_name", *sort_columns, f"{content_expr} AS content"
    )
    return replace_files(chunks_df.repartition("file_name"), path, sort_columns)


def export_tiles(
    layer_df: DataFrame,
    path: str,
    geometry_type: str,
    property_columns: Sequence[str],
    zoom_levels: Sequence[int] = ZOOM_LEVELS,
) -> str:
    """Replace the export in ``path`` with the tiles of a Web Mercator layer, and return the output directory.

    Each non-empty tile is written to ``zoom/tile_x/tile_y.geojson`` as a FeatureCollection with one feature per line.
    A feature is encoded once and written unclipped to every tile that its bounding box intersects.
    """
    feature_json_expr = f"to_json({_feature_expr(geometry_type, property_columns)}, map('ignoreNullFields', 'false')) AS feature"
    tile_features_df = explode_to_tiles(
        materialize(
            to_lonlat(with_bbox(layer_df)).selectExpr(*BBOX_COLUMNS, feature_json_expr)
        ),
        zoom_levels,
    )
    assigned_df = tile_features_df.selectExpr(
        f"format_string({text(_TILE_PATH_FORMAT)}, {', '.join(TILE_COLUMNS)}) AS file_name",
        "feature",
    )
    window_clause = "OVER (PARTITION BY file_name ORDER BY feature)"
    prefix_expr = f"IF(lag(true) {window_clause}, ',', {text(_OPENING)})"
    content_expr = f"concat({prefix_expr}, '\\n', feature, IF(lead(true) {window_clause}, '', {text(_CLOSING)}))"
    return replace_files(
        with_derived_columns(
            assigned_df.repartition("file_name"), content=content_expr
        ),
        path,
        ["feature"],
    )


def read_tiles(
    spark: SparkSession, path: str, geometry_type: str, properties_schema: str
) -> DataFrame:
    """Read the latest complete export in ``path``, one row per tile and feature, parsing ``id, properties, geometry``."""
    lines_df = spark.read.text(
        as_glob(VersionedFolder(spark, path).require()[0]), recursiveFileLookup=True
    )
    tile_coord_template = (
        r"regexp_extract(_metadata.file_path, r'(\d+)/(-?\d+)/(-?\d+)\.geojson$', {})"
    )
    return lines_df.filter(
        f"value NOT IN ({text(_OPENING)}, {text(_CLOSING.strip())})"
    ).selectExpr(
        *(
            f"int({tile_coord_template.format(group)}) AS {name}"
            for group, name in enumerate(TILE_COLUMNS, 1)
        ),
        _parse_feature_columns(
            "trim(TRAILING ',' FROM value)", geometry_type, properties_schema
        ),
    )


def open_tile(
    spark: SparkSession, path: str, zoom: int, tile_x: int, tile_y: int
) -> pa.NativeFile:
    """Open one tile's FeatureCollection as a stream. Return an empty collection if the tile has no file."""
    file_system = open_folder(
        get_folder_uri(spark, VersionedFolder(spark, path).require()[0])
    )
    try:
        return file_system.open_input_stream(_TILE_PATH_FORMAT % (zoom, tile_x, tile_y))
    except FileNotFoundError:
        return pa.BufferReader((_OPENING + _CLOSING).encode())
