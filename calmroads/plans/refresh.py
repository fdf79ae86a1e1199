"""Batch pipeline stages: import, analyse, publish, export.

Each stage reads the previous stage's output and fully overwrites its own tables. A failure stops the run and leaves
the previously written tables intact; rerun the pipeline to complete the job.
"""

import logging

from pyspark.sql import DataFrame

from calmroads.functions.projection import (
    METRIC_SRID,
    WEB_MERCATOR_SRID,
    to_web_mercator,
)
from calmroads.model import Elements, Layers
from calmroads.operators.keys import FEATURE_KEY, assign_ids, validate_primary_key
from calmroads.plans.layers import build_layers
from calmroads.plans.roads import relevant_roads
from calmroads.plans.triggers import build_triggers
from calmroads.plans.workspace import DATABASE, ROADS_LAYER, ZONES_LAYER, Workspace
from calmroads.plans.zones import Analysis
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize, run_concurrently
from calmroads.sources.extracts import EXTENSION, NoReadableExtract, scan_extracts
from calmroads.sources.geojson import LINE, MULTI_LINE, export_geojson
from calmroads.sources.shapefiles import Field, export_shapefiles
from calmroads.sources.storage import StoredTable

log = logging.getLogger(__name__)

STORED_ZONE_COLUMNS = (
    *FEATURE_KEY,
    "name",
    "highway",
    "justification",
    "length_m",
    "geom",
)
ROAD_PROPERTIES = ("osm_id", "highway", "name")
ZONE_PROPERTIES = ("id", "osm_id", "name", "highway", "justification")
ZONE_FIELDS = (
    Field("id", "bigint", 18),
    Field("osm_id", "bigint", 20),
    Field("sub", "int", 11),
    Field("name", "string", 254),
    Field("highway", "string", 32),
    Field("reason", "string", 32),
)


def get_rejected_files(report: DataFrame) -> DataFrame:
    """Return the files in a scan report that were not imported, with their status and reason."""
    return report.filter("status != 'ok'").select("file_name", "status", "reason")


def import_elements(workspace: Workspace, input_folder: str) -> Elements:
    """Decode the readable extracts in a folder into the element tables, and record the rejected files."""
    scan = scan_extracts(workspace.spark, input_folder)
    _, status_counts = run_concurrently(
        workspace.spark,
        lambda: workspace.rejected_files.replace(get_rejected_files(scan.report)),
        lambda: dict(scan.report.groupBy("status").count().collect()),
    )
    log.info(
        "files in %s by status: %s; reasons are in %s",
        input_folder,
        status_counts,
        workspace.rejected_files.folder.path,
    )
    if "ok" not in status_counts:
        raise NoReadableExtract(f"no readable {EXTENSION} file in {input_folder}")
    return workspace.elements.replace(scan.elements)


def _import_layers(
    workspace: Workspace, input_folder: str, rules: Rules
) -> tuple[Layers, DataFrame]:
    """Overwrite the element and layer tables. Return the layers and the eligible roads, computed concurrently."""
    new_layers = build_layers(import_elements(workspace, input_folder))
    layers, roads = run_concurrently(
        workspace.spark,
        lambda: workspace.replace_layers(new_layers),
        lambda: materialize(relevant_roads(new_layers.lines, rules, for_storing=True)),
    )
    return layers, roads


def import_extracts(
    workspace: Workspace, input_folder: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the element, layer and eligible road tables from a folder of extracts."""
    _, roads = _import_layers(workspace, input_folder, rules)
    workspace.roads.replace(roads)
    log.info("stored layers and eligible roads in %s", workspace.folder)


def store_zones(zones: DataFrame, table: StoredTable) -> DataFrame:
    """Assign zone ids, reproject to Web Mercator, validate the primary key and overwrite the table."""
    zones_with_ids = materialize(
        to_web_mercator(assign_ids(zones.select(*STORED_ZONE_COLUMNS), FEATURE_KEY))
    )
    validate_primary_key(zones_with_ids, ["id"])
    return table.replace(zones_with_ids)


def analyse(
    workspace: Workspace, rules: Rules = DEFAULT_RULES, layers: Layers | None = None
) -> DataFrame:
    """Run the analysis on ``layers`` (by default the workspace's) and overwrite the zones table."""
    stored_zones = store_zones(
        Analysis.of(layers or workspace.read_layers(), rules).zones, workspace.zones
    )
    log.info("stored zones in %s", workspace.zones.folder.path)
    return stored_zones


def export_roads(roads: DataFrame, path: str, srid: int = METRIC_SRID) -> str:
    """Export the eligible roads as GeoJSON, replacing any previous export."""
    return export_geojson(roads, srid, path, LINE, ROAD_PROPERTIES)


def export_zones(zones: DataFrame, path: str, srid: int = WEB_MERCATOR_SRID) -> str:
    """Export zones with assigned ids as GeoJSON, replacing any previous export."""
    return export_geojson(zones, srid, path, MULTI_LINE, ZONE_PROPERTIES)


def export_zone_shapefiles(
    zones: DataFrame, path: str, srid: int = WEB_MERCATOR_SRID
) -> str:
    """Overwrite the Shapefile export of zones with ids. ``justification`` becomes ``reason`` to fit the field name limit."""
    return export_shapefiles(
        zones.withColumnRenamed("justification", "reason"), srid, path, ZONE_FIELDS
    )


def export(workspace: Workspace) -> None:
    """Export the stored roads and zones as GeoJSON."""
    roads_path, zones_path = run_concurrently(
        workspace.spark,
        lambda: export_roads(
            workspace.roads.read(), workspace.path(f"geojson/{ROADS_LAYER}")
        ),
        lambda: export_zones(
            workspace.zones.read(), workspace.path(f"geojson/{ZONES_LAYER}")
        ),
    )
    log.info("exported roads to %s and zones to %s", roads_path, zones_path)


def run_full_refresh(
    workspace: Workspace,
    input_folder: str,
    rules: Rules = DEFAULT_RULES,
    database: str = DATABASE,
) -> None:
    """Run the pipeline end to end, from importing extracts to publishing and exporting the road and zone layers."""
    layers, roads = _import_layers(workspace, input_folder, rules)
    run_concurrently(
        workspace.spark,
        lambda: workspace.roads.replace(roads),
        lambda: store_zones(
            Analysis(roads, build_triggers(layers, rules), rules).zones, workspace.zones
        ),
    )
    run_concurrently(
        workspace.spark, lambda: workspace.publish(database), lambda: export(workspace)
    )
