"""Jobs that store, export, search and audit the eligible roads."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.projection import (
    METRIC_SRID,
    WEB_MERCATOR_SRID,
    lonlat_position,
    reproject_points,
)
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    bbox_within,
    expand_bbox_columns,
    length,
    make_vertex,
    vertex_count,
    with_bbox,
)
from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.functions.tags import is_eligible
from calmroads.functions.tiles import TILE_COLUMNS
from calmroads.operators.boxes import OTHER_PREFIX, box_join
from calmroads.operators.keys import FEATURE_KEY, deduplicate_features
from calmroads.operators.pieces import to_pieces
from calmroads.plans import audits, refresh, roads, viewer
from calmroads.plans.roads import ROAD_COLUMNS, select_eligible_lines
from calmroads.plans.workspace import Workspace
from calmroads.rules import DEFAULT_RULES
from calmroads.runtime import materialize_all, new_run_dir
from calmroads.sources.geojson import (
    LINE,
    SUB_FROM_ID_EXPR,
    export_tiles,
    read_geojson,
    read_tiles,
)
from calmroads.sources.tables import read_table, read_tables

_BOX_CELL_SIZE = 500.0


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layer_lines")


def relevant_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the roads in the four eligible classes that are not already slow, and return their geometry metrics.

    The roads are stored in metric coordinates and organized by location.
    """
    eligible_roads = roads.relevant_roads(
        _read_lines(spark, data_dir), for_storing=True
    )
    stored = Workspace.for_run(spark, "roads").roads.replace(eligible_roads)
    return stored.selectExpr(
        *ROAD_COLUMNS,
        f"{vertex_count()} AS n_vertices",
        f"{length()} AS length_m",
        *BBOX_COLUMNS,
    )


def road_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the reason the road class and speed rules include or exclude it."""
    return audits.classify_road_eligibility(_read_lines(spark, data_dir))


def maxspeed_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ``maxspeed`` value in the four road classes, with its interpretation and affected road length."""
    profile = audits.profile_maxspeed_values(_read_lines(spark, data_dir))
    return profile.select(
        "maxspeed",
        "outcome",
        "n_roads",
        "n_primary",
        "length_m",
        "road_share",
        "example_osm_id",
    )


def frequent_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names used by about 0.5% or more of named eligible roads, where the same-name rule is least reliable."""
    return audits.find_frequent_names(
        select_eligible_lines(_read_lines(spark, data_dir))
    )


def reproject_to_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label point halfway along each eligible road, in metric, Web Mercator and lon/lat coordinates."""
    label_points = viewer.compute_label_points(
        roads.relevant_roads(_read_lines(spark, data_dir))
    )
    lon, lat = lonlat_position("x", "y")
    return with_derived_columns(
        reproject_points(
            label_points,
            make_vertex("easting", "northing"),
            METRIC_SRID,
            WEB_MERCATOR_SRID,
        ),
        lon=lon,
        lat=lat,
    )


def export_roads_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eligible roads as GeoJSON, and read the exported features back."""
    path = new_run_dir(spark, "roads-geojson")
    refresh.export_roads(
        select_eligible_lines(_read_lines(spark, data_dir)), path, WEB_MERCATOR_SRID
    )
    endpoints = {
        "first": "get(geometry.coordinates, 0)",
        "last": "try_element_at(geometry.coordinates, -1)",
    }
    return read_geojson(
        spark, path, LINE, "osm_id: bigint, highway: string, name: string"
    ).selectExpr(
        "properties.osm_id",
        f"{SUB_FROM_ID_EXPR} AS sub",
        "properties.highway",
        "properties.name",
        "geometry.type AS geometry_type",
        "greatest(size(geometry.coordinates), 0) AS n_positions",
        *(
            f"{expr}[{index}] AS {prefix}_{axis}"
            for prefix, expr in endpoints.items()
            for index, axis in enumerate(("lon", "lat"))
        ),
        "feature",
    )


def export_road_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eligible roads as one GeoJSON collection per map tile, and return per-tile statistics."""
    path = new_run_dir(spark, "road-tiles")
    export_tiles(
        select_eligible_lines(_read_lines(spark, data_dir)),
        path,
        LINE,
        refresh.ROAD_PROPERTIES,
    )
    return aggregate_by(
        read_tiles(spark, path, LINE, "osm_id: bigint"),
        TILE_COLUMNS,
        n_features="count(*)",
        n_positions="sum(size(geometry.coordinates))",
        min_osm_id="min(properties.osm_id)",
        max_osm_id="max(properties.osm_id)",
    )


def search_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eligible roads by location, and query the stored layer for the roads in each requested viewport."""
    lines, viewports = read_tables(spark, data_dir, "layer_lines", "map_views")
    roads_table = Workspace.for_run(spark, "search").roads
    roads_table.replace(roads.relevant_roads(lines, for_storing=True))
    return viewer.search_windows(roads_table, viewports, [*FEATURE_KEY, "highway"])


def identify_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each map click to the nearest eligible road within 20 m, and count the roads in that range."""
    lines, clicks = read_tables(spark, data_dir, "layer_lines", "map_probes")
    matched = viewer.identify_clicked_lines(
        viewer.deduplicate_clicks(clicks),
        to_pieces(roads.relevant_roads(lines), ROAD_COLUMNS),
    )
    return matched.select("probe_id", "usable", *ROAD_COLUMNS, "distance_m", "n_within")


def road_polygon_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join eligible roads to polygons whose stored bounding boxes intersect theirs, and return the overlap size."""

    def select_bboxes(layer: DataFrame) -> DataFrame:
        return deduplicate_features(
            with_bbox(layer).select(*FEATURE_KEY, *BBOX_COLUMNS)
        )

    lines, polygons = read_tables(spark, data_dir, "layer_lines", "layer_polygons")
    road_boxes, polygon_boxes = materialize_all(
        select_bboxes(lines.filter(is_eligible(DEFAULT_RULES))), select_bboxes(polygons)
    )
    prefixed_boxes = polygon_boxes.selectExpr(
        "osm_id AS polygon_id",
        "sub AS polygon_sub",
        *expand_bbox_columns(0, OTHER_PREFIX),
    )
    width, height = (
        f"least({axis}max, {OTHER_PREFIX}{axis}max) - greatest({axis}min, {OTHER_PREFIX}{axis}min)"
        for axis in "xy"
    )
    return box_join(road_boxes, prefixed_boxes, _BOX_CELL_SIZE).selectExpr(
        *FEATURE_KEY,
        "polygon_id",
        "polygon_sub",
        f"{bbox_within(OTHER_PREFIX)} AS road_box_inside",
        f"{width} AS overlap_width",
        f"{height} AS overlap_height",
    )
