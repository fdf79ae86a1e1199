"""Jobs on the raw extract files archived in the ``osm_extracts`` table."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.projection import with_metric_geometry
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    edge_count,
    length,
    vertex_count,
    with_bbox,
)
from calmroads.functions.tags import tag, tag_text
from calmroads.model import union_tables
from calmroads.plans import refresh
from calmroads.plans.elements import REF_TEXT
from calmroads.plans.workspace import ROADS_LAYER, ZONES_LAYER, Workspace
from calmroads.runtime import materialize
from calmroads.sources.catalog import open_layer
from calmroads.sources.extracts import check_extracts, unpack_archive
from calmroads.sources.tables import read_table
from calmroads.streaming.extracts import catch_up

# The archived extracts may cover a different area than the layer tables, so publish to a separate database.
DATABASE = "extracts_ws"


def _unpack_extracts(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[Workspace, str]:
    """Unpack the archived files into a new workspace, and return the workspace and its input directory."""
    workspace = Workspace.for_run(spark, label)
    unpack_archive(read_table(spark, data_dir, "osm_extracts"), workspace.path("input"))
    return workspace, workspace.path("input")


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file before import and count its contents. Store the rejected files with their reasons."""
    workspace, input_dir = _unpack_extracts(spark, data_dir, "validate")
    report = materialize(check_extracts(spark, input_dir))
    workspace.rejected_files.replace(refresh.get_rejected_files(report))
    return report.drop("reason")


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readable files into stored element tables, and return the latest version of each element."""
    elements = refresh.import_elements(*_unpack_extracts(spark, data_dir, "read"))
    text_exprs = (f"{REF_TEXT} AS ref_text", f"{tag_text()} AS tag_text")
    return elements.stacked().selectExpr(
        "element_type", "id", "version", "edited_at", "lon", "lat", *text_exprs
    )


def import_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files into the three layers and the eligible roads table, and return per-feature geometry metrics."""
    workspace, input_dir = _unpack_extracts(spark, data_dir, "import")
    refresh.import_extracts(workspace, input_dir)
    layers = with_metric_geometry(with_bbox(workspace.read_layers().stacked()))
    roads = workspace.roads.read().selectExpr(
        "*", f"'{ROADS_LAYER}' AS layer", "geom AS metric"
    )
    return union_tables([layers, roads]).selectExpr(
        "layer",
        "osm_id",
        *(f"coalesce({key}, {tag(key)}) AS {key}" for key in ("highway", "name")),
        "geom.srid",
        f"CAST({edge_count()} AS bigint) AS n_edges",
        f"{length('metric')} AS length_m",
        *BBOX_COLUMNS,
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw files to published and exported layers, and return the published zones."""
    refresh.run_full_refresh(
        *_unpack_extracts(spark, data_dir, "refresh"), database=DATABASE
    )
    zones = open_layer(spark, DATABASE, ZONES_LAYER).rows
    return zones.select("id", "osm_id", "name", "highway", "justification", "length_m")


def stream_extract_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all available files as a stream, and return the resulting eligible roads."""
    workspace, input_dir = _unpack_extracts(spark, data_dir, "follow-extracts")
    catch_up(workspace, input_dir)
    roads = workspace.roads.read().join(
        workspace.elements.read().ways.selectExpr("id AS osm_id", "version"), "osm_id"
    )
    measure_exprs = (f"{vertex_count()} AS n_vertices", f"{length()} AS length_m")
    return roads.selectExpr("osm_id", "version", "highway", "name", *measure_exprs)
