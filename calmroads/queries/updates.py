"""Jobs that apply the diffs in ``osm_changes`` to the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.shapes import length, vertex_count
from calmroads.functions.sql import with_derived_columns, quote_identifier, text
from calmroads.functions.tags import tag_text
from calmroads.model import Elements, union_tables
from calmroads.operators.keys import FEATURE_KEY
from calmroads.plans import refresh, updates
from calmroads.plans.elements import (
    REF_TEXT,
    merge_table_changes,
    changes_to_versions,
    current,
    merge_element_changes,
    filter_element_type,
)
from calmroads.plans.history import SpeedHistory
from calmroads.plans.layers import build_layers
from calmroads.plans.roads import relevant_roads, build_roads_from_ways
from calmroads.plans.variants import DISTANCE_VARIANTS
from calmroads.plans.workspace import ROADS_LAYER, ZONES_LAYER, Workspace
from calmroads.plans.zones import Analysis
from calmroads.rules import DEFAULT_RULES
from calmroads.runtime import (
    materialize,
    materialize_as_parquet,
    map_concurrently,
    run_concurrently,
)
from calmroads.sources.tables import read_elements, read_table, read_tables

# The snapshot may cover a different area than the layer tables, so publish to a separate database.
DATABASE = "snapshot_ws"


def _load_road_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the snapshot's eligible roads, the nodes and ways with the diffs applied, and the diffs."""
    nodes, ways, changes = read_tables(
        spark, data_dir, "osm_nodes", "osm_ways", "osm_changes"
    )
    roads = build_roads_from_ways(current(ways), current(nodes))
    return (
        roads,
        merge_table_changes(nodes, changes, "node"),
        merge_table_changes(ways, changes, "way"),
        changes,
    )


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot, merge the diffs into the stored tables, and return the merge outcome for each element."""
    element_store = Workspace.for_run(spark, "merge").elements
    snapshot = element_store.replace(read_elements(spark, data_dir).stacked())
    element_store.merge(changes_to_versions(read_table(spark, data_dir, "osm_changes")))
    previous_versions = snapshot.stacked().selectExpr(
        "element_type", "id", "version AS held"
    )
    payload_exprs = {
        "lon": "lon",
        "lat": "lat",
        "ref_text": REF_TEXT,
        "tag_text": tag_text(),
    }
    joined = (
        element_store.read(with_deleted=True)
        .stacked()
        .join(previous_versions, ["element_type", "id"], "left")
    )
    return joined.selectExpr(
        "element_type",
        "id",
        "CASE WHEN is_deleted THEN 'deleted' WHEN held IS NULL THEN 'inserted' WHEN version = held THEN 'unchanged'"
        " ELSE 'updated' END AS outcome",
        "version",
        *(
            f"IF(is_deleted, NULL, {expr}) AS {name}"
            for name, expr in payload_exprs.items()
        ),
    )


def changed_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ways that must be rebuilt, including unedited ways whose nodes moved."""
    return updates.find_changed_ways(
        *read_tables(spark, data_dir, "osm_nodes", "osm_ways", "osm_changes")
    )


def update_relevant_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot's eligible roads, update those affected by the diffs, and return the outcome for each road."""
    roads, nodes, ways, changes = _load_road_inputs(spark, data_dir)
    roads_table = Workspace.for_run(spark, "update-roads").roads
    roads_table.replace(roads)
    road_changes = updates.update_roads(roads_table, nodes, ways, changes)
    return (
        roads_table.read()
        .selectExpr(
            *FEATURE_KEY,
            "highway",
            "name",
            f"{vertex_count()} AS n_vertices",
            f"{length()} AS length_m",
        )
        .join(
            road_changes.selectExpr(
                *FEATURE_KEY, f"{updates.CHANGE_TYPE_EXPR} AS outcome"
            ),
            list(FEATURE_KEY),
            "full",
        )
        .selectExpr(
            "osm_id",
            "coalesce(outcome, 'unchanged') AS outcome",
            "highway",
            "name",
            "n_vertices",
            "length_m",
        )
    )


def expired_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the exported road tiles that the diffs invalidate."""
    tiles = updates.expired_tiles(
        updates.compute_road_changes(*_load_road_inputs(spark, data_dir))
    )
    return Workspace.for_run(spark, "expiry").table("expired_tiles").replace(tiles)


def update_speed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot's layers and zones, recompute the areas around the diffs, and return the updated zones."""
    snapshot = read_elements(spark, data_dir)
    changes = read_table(spark, data_dir, "osm_changes")
    workspace = Workspace.for_run(spark, "update-zones")
    layers = workspace.replace_layers(build_layers(snapshot.map(current)))
    _, pending_update = run_concurrently(
        spark,
        lambda: refresh.analyse(workspace),
        lambda: updates.prepare_update(
            layers, merge_element_changes(snapshot, changes), changes
        ),
    )
    updates.commit_update(workspace, pending_update)
    return workspace.zones.read().select(
        "id", "osm_id", "name", "highway", "justification", "length_m"
    )


def _read_published_layers(spark: SparkSession, stage: str) -> DataFrame:
    """Read the published roads and zones from the session's catalog, and label the rows with ``stage``."""
    roads, zones = (
        spark.table(quote_identifier(DATABASE, name))
        for name in (ROADS_LAYER, ZONES_LAYER)
    )
    combined = union_tables(
        [
            with_derived_columns(roads, layer=text(ROADS_LAYER), length_m=length()),
            with_derived_columns(zones, layer=text(ZONES_LAYER)),
        ]
    )
    return combined.selectExpr(
        f"{text(stage)} AS stage",
        "layer",
        "osm_id",
        "name",
        "highway",
        "justification",
        "length_m",
    )


def keep_layers_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both layers once, then query them by name initially, after the diffs and after a rerun with new rules."""
    snapshot = read_elements(spark, data_dir)
    changes = read_table(spark, data_dir, "osm_changes")
    workspace = Workspace.for_run(spark, "kept-published")
    layers = workspace.replace_layers(build_layers(snapshot.map(current)))
    roads = relevant_roads(layers.lines, for_storing=True)
    run_concurrently(
        spark,
        lambda: workspace.roads.replace(roads),
        lambda: refresh.analyse(workspace),
    )
    workspace.publish(DATABASE)
    stage_results = [materialize(_read_published_layers(spark, "published"))]

    merged = merge_element_changes(snapshot, changes)
    # The update scans the ways several times, so materialize them to avoid recomputing the merge.
    updates.propagate_edits(
        workspace,
        merged._replace(ways=materialize_as_parquet(spark, merged.ways)),
        changes,
    )
    stage_results.append(materialize(_read_published_layers(spark, "updated")))

    refresh.analyse(
        workspace, DEFAULT_RULES.with_distances(**DISTANCE_VARIANTS["narrow"])
    )
    reader_session = spark.newSession()
    Workspace(reader_session, workspace.folder).attach()
    return union_tables(
        [
            *stage_results,
            materialize_as_parquet(
                spark, _read_published_layers(reader_session, "reanalysed")
            ),
        ]
    )


def zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads where the diffs add or remove a zone, or change its justification or length."""

    def compute_zones(elements: Elements) -> DataFrame:
        return Analysis.of(build_layers(elements)).zones

    snapshot = read_elements(spark, data_dir)
    before_and_after = [
        snapshot.map(current),
        merge_element_changes(snapshot, read_table(spark, data_dir, "osm_changes")),
    ]
    return updates.diff_zones(
        *map_concurrently(spark, compute_zones, before_and_after)
    ).select(
        "osm_id",
        "difference",
        "justification_before",
        "justification_after",
        "length_before_m",
        "length_after_m",
    )


def speed_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the validity periods of each road's class and speed tag."""
    ways, changes = read_tables(spark, data_dir, "osm_ways", "osm_changes")
    history = SpeedHistory(Workspace.for_run(spark, "history"))
    history.record(ways)
    history.record(
        filter_element_type(changes_to_versions(changes), "way"), deleted="is_deleted"
    )
    return history.periods.read()
