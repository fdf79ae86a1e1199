"""Queries for the speed zone analysis, its intermediate stages and downstream jobs."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    to_metric,
    to_web_mercator,
)
from calmroads.functions.shapes import LONLAT_BBOX_COLUMNS, expand_bbox_columns, length
from calmroads.functions.sql import with_derived_columns, aggregate_by, text
from calmroads.functions.tiles import TILE_COLUMNS
from calmroads.model import union_tables
from calmroads.operators.contours import polygonize_region
from calmroads.operators.keys import FEATURE_KEY, assign_ids
from calmroads.operators.pieces import piece_bbox_aggregates, to_pieces
from calmroads.operators.region import compute_area_by_square_km
from calmroads.plans import districts, refresh, variants, viewer, zone_reports
from calmroads.plans.roads import ROAD_COLUMNS, relevant_roads
from calmroads.plans.segments import SEGMENT_KEY
from calmroads.plans.triggers import build_triggers
from calmroads.plans.workspace import DATABASE, ROADS_LAYER, ZONES_LAYER, Workspace
from calmroads.plans.zone_reports import RUN_KEY
from calmroads.plans.zones import Analysis
from calmroads.rules import DEFAULT_RULES
from calmroads.runtime import new_run_dir
from calmroads.sources.catalog import PublishedLayer, open_layer
from calmroads.sources.geojson import (
    MULTI_LINE,
    SUB_FROM_ID_EXPR,
    export_areas,
    export_tiles,
    read_geojson,
    read_tiles,
)
from calmroads.sources.shapefiles import read_shapefiles
from calmroads.sources.tables import read_layers, read_table


def _build_analysis(spark: SparkSession, data_dir: str) -> Analysis:
    return Analysis.of(read_layers(spark, data_dir))


def _read_distinct_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer.deduplicate_clicks(read_table(spark, data_dir, "map_probes"))


def speed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road sections that qualify for a 30 km/h limit and store them with an ID and justification."""
    zones_df = refresh.analyse(
        Workspace.for_run(spark, "zones"), layers=read_layers(spark, data_dir)
    )
    return zones_df.select(
        "id", *FEATURE_KEY, "name", "highway", "justification", "length_m"
    )


def raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each zone seed: a segment buffered by 150 m, or an unbuffered residential road."""
    group_columns = [*SEGMENT_KEY, "seed_type", "radius_m"]
    seeds_df = with_derived_columns(
        _build_analysis(spark, data_dir).seeds,
        seed_type="coalesce(trigger_type, highway)",
    ).fillna(0)
    return aggregate_by(seeds_df, group_columns, **piece_bbox_aggregates()).selectExpr(
        *group_columns, *expand_bbox_columns("radius_m")
    )


def dissolve_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area covered by the union of all buffered seeds in each square kilometre."""
    return compute_area_by_square_km(_build_analysis(spark, data_dir).mask)


def gap_fill_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each usable map click lies in the buffered segments, the dilated region and the gap-filled mask."""
    points_df = viewer.project_clicks(_read_distinct_clicks(spark, data_dir))
    return zone_reports.evaluate_mask_stages(
        _build_analysis(spark, data_dir), points_df, "probe_id"
    )


def mask_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gap-filled mask as one valid GeoJSON polygon per connected area, and measure each in metres."""
    areas = polygonize_region(_build_analysis(spark, data_dir).mask)
    export_areas(areas.chains, METRIC_SRID, new_run_dir(spark, "mask-geojson"))
    return areas.measures


def zone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible roads clipped to the mask, before unrelated roads are removed."""
    return zone_reports.measure_candidates(_build_analysis(spark, data_dir)).selectExpr(
        *FEATURE_KEY,
        "highway",
        "line_m AS road_length_m",
        "expanded_m",
        "length_m",
        "size(runs) AS n_stretches",
    )


def roads_near_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which eligible roads are near a segment, and which of them the bounding-box rule excludes."""
    column_mapping = {
        "near_social": "social_within_50",
        "near_noise": "noise_within_5",
        "touching": "any_within_1",
    }
    return zone_reports.evaluate_distance_rules(
        _build_analysis(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def same_name_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible roads that continue or run alongside a triggered road of the same name."""
    return zone_reports.find_same_name_roads(_build_analysis(spark, data_dir))


def candidate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each candidate is kept as a zone or removed as an unrelated parallel road."""
    return zone_reports.explain_candidate_decisions(
        _build_analysis(spark, data_dir)
    ).select(*ROAD_COLUMNS, "decision", "kept")


def _publish_layers(spark: SparkSession, data_dir: str) -> dict[str, PublishedLayer]:
    layers = read_layers(spark, data_dir)
    workspace = Workspace.for_run(spark, "published")
    roads_df = workspace.roads.replace(relevant_roads(layers.lines, for_storing=True))
    refresh.store_zones(
        Analysis(roads_df, build_triggers(layers)).zones, workspace.zones
    )
    workspace.publish()
    return {
        name: open_layer(spark, DATABASE, name) for name in (ROADS_LAYER, ZONES_LAYER)
    }


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eligible roads and the zones, publish them to the catalog, and summarize each layer as read back."""

    def summarize_layer(name: str, layer: PublishedLayer) -> DataFrame:
        return to_metric(layer.rows, layer.srid).selectExpr(
            f"{text(DATABASE)} AS workspace",
            f"{text(name)} AS layer",
            f"{layer.srid} AS srid",
            f"{text(layer.geometry_type)} AS geometry_type",
            "count(*) AS n_features",
            "count(name) AS n_named",
            f"coalesce(sum({length()}), 0D) AS length_m",
        )

    return union_tables(
        starmap(summarize_layer, _publish_layers(spark, data_dir).items())
    )


def search_published_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eligible roads and the zones, then query both stored layers for each requested map window."""
    views_df = read_table(spark, data_dir, "map_views")
    result_dfs = []
    columns = [*FEATURE_KEY, "name", "highway", "justification"]
    for name, layer in _publish_layers(spark, data_dir).items():
        available_columns = [
            column for column in columns if column in layer.rows.columns
        ]
        result_dfs.append(
            with_derived_columns(
                viewer.search_windows(layer.table, views_df, available_columns),
                layer=text(name),
            )
        )
    return union_tables(result_dfs).select("view_id", "layer", *columns, "contained")


def export_zones_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zones as GeoJSON, and read the exported features back."""
    path = new_run_dir(spark, "zones-geojson")
    refresh.export_zones(
        assign_ids(_build_analysis(spark, data_dir).zones, FEATURE_KEY),
        path,
        METRIC_SRID,
    )
    properties_schema = (
        "osm_id: bigint, name: string, highway: string, justification: string"
    )
    return read_geojson(spark, path, MULTI_LINE, properties_schema).selectExpr(
        "properties.osm_id",
        f"{SUB_FROM_ID_EXPR} AS sub",
        *(f"properties.{name}" for name in ("name", "highway", "justification")),
        "geometry.type AS geometry_type",
        "size(geometry.coordinates) AS n_lines",
        "feature",
    )


def export_zones_shapefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zones as Shapefiles for a desktop GIS, and read the written records back."""
    path = new_run_dir(spark, "zones-shapefile")
    refresh.export_zone_shapefiles(
        assign_ids(_build_analysis(spark, data_dir).zones, FEATURE_KEY),
        path,
        METRIC_SRID,
    )
    records_df = to_metric(
        read_shapefiles(spark, path, refresh.ZONE_FIELDS), LONLAT_SRID
    )
    attribute_columns = (field.name for field in refresh.ZONE_FIELDS)
    return records_df.selectExpr(
        *attribute_columns,
        "size(geom.parts) AS n_parts",
        *LONLAT_BBOX_COLUMNS,
        f"{length()} AS length_m",
    )


def export_zone_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the styled zones as one GeoJSON FeatureCollection per tile, and count features by tile and colour."""
    styled_df = viewer.add_style_columns(
        to_web_mercator(_build_analysis(spark, data_dir).zones)
    )
    path = new_run_dir(spark, "zone-tiles")
    export_tiles(styled_df, path, MULTI_LINE, ["osm_id", *viewer.STYLE_COLUMNS])
    colours_df = read_tiles(spark, path, MULTI_LINE, "colour: string").select(
        *TILE_COLUMNS, "properties.colour"
    )
    return aggregate_by(colours_df, [*TILE_COLUMNS, "colour"], n_features="count(*)")


def describe_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's display name, colour and legend text for the map."""
    styled_df = viewer.add_style_columns(_build_analysis(spark, data_dir).zones)
    return styled_df.select(*FEATURE_KEY, *viewer.STYLE_COLUMNS)


def zone_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extent of all zones in degrees, used to zoom the map. The result is empty if there are no zones."""
    return viewer.compute_layer_extent(
        _build_analysis(spark, data_dir).zones, METRIC_SRID
    )


def identify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every map click with its nearest zone within 20 m, if any."""
    zone_columns = [*FEATURE_KEY, "name", "justification"]
    matched_df = viewer.identify_clicked_lines(
        _read_distinct_clicks(spark, data_dir),
        to_pieces(_build_analysis(spark, data_dir).zones, zone_columns),
    )
    return matched_df.select("probe_id", "usable", *zone_columns, "distance_m")


def zone_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's contiguous runs, with endpoints as offsets along the road and Web Mercator coordinates."""
    runs_df = zone_reports.zone_runs(
        to_web_mercator(_build_analysis(spark, data_dir).zones)
    )
    endpoint_exprs = (
        f"{endpoint}.{axis} AS {endpoint}_{axis}"
        for endpoint in ("start", "end")
        for axis in "xy"
    )
    return runs_df.selectExpr(*RUN_KEY, "from_m", "to_m", *endpoint_exprs)


def open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps under 500 m that remain within a zone even though gap filling should close them."""
    return zone_reports.find_open_gaps(
        _build_analysis(spark, data_dir).zones, 2 * DEFAULT_RULES.closing_m
    )


def zone_sign_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions where a zone ends and a sign would be needed."""
    return zone_reports.find_sign_positions(
        _build_analysis(spark, data_dir).zones, DEFAULT_RULES.touch_m
    )


def continuous_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching runs into areas, store the run-to-area mapping, and flag areas under the intended 300 m."""
    run_areas_df = zone_reports.assign_runs_to_areas(
        _build_analysis(spark, data_dir).zones, DEFAULT_RULES.touch_m
    )
    stored_df = (
        Workspace.for_run(spark, "areas")
        .table("run_areas", *RUN_KEY)
        .replace(run_areas_df)
    )
    return zone_reports.summarize_continuous_areas(
        stored_df, 2 * DEFAULT_RULES.expansion_m
    )


def zone_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the zones by road class and justification, with subtotals."""
    return zone_reports.summarize_zone_lengths(_build_analysis(spark, data_dir).zones)


def zone_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities, crossings or homes that support each zone's justification."""
    return zone_reports.find_supporting_triggers(_build_analysis(spark, data_dir))


def district_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of eligible road length covered by zones in each municipality, county and state."""
    layers = read_layers(spark, data_dir)
    analysis = Analysis.of(layers)
    shares_df = districts.compute_zone_shares(
        districts.extract_districts(layers.polygons), analysis.roads, analysis.zones
    )
    return shares_df.withColumnsRenamed(dict(zip(districts.DISTRICT_KEY, FEATURE_KEY)))


def review_sample(
    spark: SparkSession, data_dir: str, seed: int = 30, size: int = 25
) -> DataFrame:
    """Draw a reproducible sample of zones, stratified by justification, to check against aerial imagery."""
    sample_df = zone_reports.draw_stratified_sample(
        _build_analysis(spark, data_dir).zones, size, seed
    )
    return sample_df.select(
        *FEATURE_KEY, "justification", "name", "stratum_size", "weight"
    )


def existing_limit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rules with existing speed limits by running the analysis as if no road had a low limit yet."""
    return variants.compare_with_existing_limits(read_layers(spark, data_dir))


def distance_sweep(
    spark: SparkSession,
    data_dir: str,
    distances: Mapping[str, Mapping[str, float]] = variants.DISTANCE_VARIANTS,
) -> DataFrame:
    """Store and return the zones for each named distance variant (by default standard, narrow and wide)."""
    zones_df = variants.run_distance_sweep(
        read_layers(spark, data_dir), Workspace.for_run(spark, "sweep"), distances
    )
    return zones_df.select(
        "variant_name", *FEATURE_KEY, "highway", "justification", "length_m"
    )
