"""Streaming aggregation of map clicks by zone type."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.lookup import PieceIndex
from calmroads.operators.pieces import to_pieces
from calmroads.plans.viewer import (
    CLICK_RADIUS_M,
    project_clicks,
    deduplicate_clicks,
    identify_clicked_lines,
)
from calmroads.plans.workspace import Workspace
from calmroads.runtime import materialize_as_parquet
from calmroads.sources.storage import StoredTable
from calmroads.streaming.runner import start, utc_window_start


def click_counts_table(workspace: Workspace) -> StoredTable:
    """Return the table of ``n_probes`` by UTC day and outcome. ``last_batch`` is the last batch merged into a row."""
    return workspace.table("click_counts", "day_start", "outcome")


def merge_batch_counts(table: StoredTable, counts_df: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's counts to the totals idempotently, skipping totals that already include the batch."""
    updates_df = with_derived_columns(counts_df, last_batch=f"{batch_id}L")
    if table.exists():
        totals_df = table.read().selectExpr(
            *table.key, "n_probes AS before", "last_batch AS counted_to"
        )
        pending_df = updates_df.join(totals_df, list(table.key), "left").filter(
            "counted_to IS NULL OR counted_to < last_batch"
        )
        updates_df = pending_df.selectExpr(
            *table.key, "n_probes + coalesce(before, 0) AS n_probes", "last_batch"
        )
    table.upsert(updates_df)


def start_click_counts_stream(
    probes_df: DataFrame,
    zones_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Match new clicks to the static ``zones_df`` (metric CRS) and count them by event day, however late they arrive."""
    table = click_counts_table(workspace)
    zone_index = PieceIndex(to_pieces(zones_df, [*FEATURE_KEY, "justification"]))

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session, but the join needs it to handle skew from heavily clicked cells.
        clicks_df = materialize_as_parquet(workspace.spark, batch_df)
        outcomes_df = with_derived_columns(
            identify_clicked_lines(
                clicks_df, zone_index.around(project_clicks(clicks_df), CLICK_RADIUS_M)
            ),
            day_start=utc_window_start("clicked_at", 86400),
            outcome="IF(usable, coalesce(justification, 'no_zone'), 'unusable')",
        )
        merge_batch_counts(
            table, aggregate_by(outcomes_df, table.key, n_probes="count(*)"), batch_id
        )

    return start(
        deduplicate_clicks(probes_df.filter("clicked_at IS NOT NULL")),
        workspace,
        "click_counts",
        update_counts,
        interval,
    )
