"""Streaming jobs that process all available rows of a table and then return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.tags import tag_text
from calmroads.plans.elements import current
from calmroads.plans.roads import build_roads_from_ways
from calmroads.plans.workspace import Workspace
from calmroads.plans.zones import Analysis
from calmroads.sources.tables import read_layers, read_tables, stream_table
from calmroads.streaming import changes, clicks


def stream_element_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each edited element, handling late and duplicate rows."""
    workspace = Workspace.for_run(spark, "element-state")
    changes.start_element_state_stream(
        stream_table(spark, data_dir, "osm_changes"), workspace
    ).awaitTermination()
    state = changes.element_state_table(workspace).read()
    return state.selectExpr(
        "element_type",
        "id",
        "version",
        "edited_at",
        "is_deleted",
        *(
            f"IF(is_deleted OR element_type != 'node', NULL, {axis}) AS {axis}"
            for axis in ("lon", "lat")
        ),
        f"IF(is_deleted, NULL, {tag_text()}) AS tag_text",
        "n_versions",
    )


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per UTC hour and element type, assigning late rows to their event-time hour."""
    workspace = Workspace.for_run(spark, "change-counts")
    changes.start_change_counts_stream(
        stream_table(spark, data_dir, "osm_changes"), workspace
    ).awaitTermination()
    return changes.change_counts_table(workspace).read()


def stream_trigger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits that place a facility, zebra crossing or home near a snapshot road that is not already slow."""
    workspace = Workspace.for_run(spark, "alerts")
    roads = build_roads_from_ways(
        *map(current, read_tables(spark, data_dir, "osm_ways", "osm_nodes"))
    )
    changes.start_trigger_alerts_stream(
        stream_table(spark, data_dir, "osm_changes"), roads, workspace
    ).awaitTermination()
    alerts_table = changes.trigger_alerts_table(workspace)
    return alerts_table.read().select(
        *alerts_table.key, "trigger_type", "edited_at", "distance_m"
    )


def stream_identify_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count map clicks per UTC day and matched zone type."""
    workspace = Workspace.for_run(spark, "click-counts")
    zones = Analysis.of(read_layers(spark, data_dir)).zones
    clicks.start_click_counts_stream(
        stream_table(spark, data_dir, "map_probes"), zones, workspace
    ).awaitTermination()
    return clicks.click_counts_table(workspace).read().drop("last_batch")
