"""Streaming jobs that consume OSM diffs.

Diffs can contain duplicate rows and versions that arrive years late, and no late row may be dropped. These jobs
therefore use no watermark, and state grows with the number of distinct edits; use the RocksDB state store for
long-running streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from calmroads.functions.planar import filter_within_distance
from calmroads.functions.projection import LONLAT_SRID, METRIC_SRID, reproject_points
from calmroads.functions.shapes import make_vertex
from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.functions.tags import promote_tags, tag
from calmroads.operators.lookup import PieceIndex
from calmroads.operators.pieces import points_to_pieces, to_pieces
from calmroads.operators.proximity import join_nearby_pieces
from calmroads.plans.elements import changes_to_versions
from calmroads.plans.layers import HAS_POSITION
from calmroads.plans.triggers import (
    ALL_BRANCHES,
    explode_by_trigger_type,
    match_branches,
    add_buffer_columns,
)
from calmroads.plans.workspace import Workspace
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize_as_parquet
from calmroads.sources.schemas import TAG_COLUMNS
from calmroads.sources.storage import StoredTable
from calmroads.streaming.runner import start, utc_window_start

_CHANGE_KEY = ["element_type", "id", "version"]


def element_state_table(workspace: Workspace) -> StoredTable:
    """Return the table holding the latest state of each edited element, with ``is_deleted`` and ``n_versions``."""
    return workspace.table("element_state", "element_type", "id")


def start_element_state_stream(
    changes_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the highest version of each element, regardless of arrival order."""
    table = element_state_table(workspace)
    versions_df = changes_to_versions(changes_df.dropDuplicates(_CHANGE_KEY))
    state_columns = ", ".join(
        name for name in versions_df.columns if name not in table.key
    )
    latest_df = aggregate_by(
        versions_df,
        table.key,
        state=f"max_by(struct({state_columns}), version)",
        n_versions="count(*)",
    )
    state_df = latest_df.select(*table.key, "state.*", "n_versions")
    return start(
        state_df,
        workspace,
        "element_state",
        lambda batch_df, _: table.upsert(batch_df),
        interval,
        "update",
    )


def change_counts_table(workspace: Workspace) -> StoredTable:
    """Return the table of edit counts by UTC hour and element type."""
    return workspace.table("change_counts", "hour_start", "element_type")


def start_change_counts_stream(
    changes_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts hourly edit counts. Late rows update the hour of their event time."""
    table = change_counts_table(workspace)
    counts_df = aggregate_by(
        with_derived_columns(
            changes_df.dropDuplicates(_CHANGE_KEY),
            hour_start=utc_window_start("edited_at", 3600),
        ),
        table.key,
        n_created="count_if(change_kind = 'create')",
        n_modified="count_if(change_kind = 'modify')",
        n_deleted="count_if(change_kind = 'delete')",
        n_highway=f"count_if(change_kind != 'delete' AND {tag('highway')} IS NOT NULL)",
        first_diff="min(diff_no)",
        last_diff="max(diff_no)",
    )
    return start(
        counts_df,
        workspace,
        "change_counts",
        lambda batch_df, _: table.upsert(batch_df),
        interval,
        "update",
    )


def trigger_alerts_table(workspace: Workspace) -> StoredTable:
    """Return the alerts table, with one row per node edit, matching trigger branch and road in range."""
    return workspace.table("trigger_alerts", "node_id", "version", "branch", "osm_id")


def start_trigger_alerts_stream(
    changes_df: DataFrame,
    roads_df: DataFrame,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream of alerts for edits that place a trigger near a road. ``roads_df`` is static, in the metric CRS."""
    table = trigger_alerts_table(workspace)
    road_index = PieceIndex(
        explode_by_trigger_type(to_pieces(roads_df, ["osm_id", "highway"]), rules)
    )
    node_changes_df = changes_df.filter(
        f"element_type = 'node' AND change_kind != 'delete' AND {HAS_POSITION}"
    )
    nodes_df = promote_tags(node_changes_df, TAG_COLUMNS["point"])
    matched_df = match_branches(
        nodes_df, [branch for branch in ALL_BRANCHES if branch.layer == "point"], rules
    )
    triggers_df = add_buffer_columns(
        matched_df.withColumnRenamed("id", "node_id"), rules
    )
    dedup_key = ["node_id", "version", "branch"]
    alert_columns = [*dedup_key, "trigger_type", "edited_at"]

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        projected_df = materialize_as_parquet(
            workspace.spark,
            reproject_points(
                batch_df, make_vertex("lon", "lat"), LONLAT_SRID, METRIC_SRID
            ),
        )
        road_pieces_df = road_index.around(projected_df, rules.reach_m)
        trigger_pieces_df = points_to_pieces(projected_df, [*alert_columns, "radius_m"])
        candidates_df = join_nearby_pieces(
            road_pieces_df,
            trigger_pieces_df,
            "radius_m",
            on=["trigger_type"],
            salted=True,
        )
        table.upsert(
            aggregate_by(
                filter_within_distance(candidates_df, "radius_m"),
                [*alert_columns, "osm_id"],
                distance_m="min(distance_m)",
            )
        )

    deduplicated_df = triggers_df.select(
        *alert_columns, "radius_m", "lon", "lat"
    ).dropDuplicates(dedup_key)
    return start(deduplicated_df, workspace, "trigger_alerts", upsert_alerts, interval)
