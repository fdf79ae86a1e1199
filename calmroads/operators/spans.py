"""Union and complement of spans: intervals ``from_m`` to ``to_m`` along a line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.sql import with_derived_columns, double, aggregate_by

# Spans and gaps shorter than this are ignored.
MIN_STRETCH_M = 0.001


def _span_window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY from_m, to_m"


def _running_max_end_expr(window_spec: str, end_expr: str = "to_m") -> str:
    return f"max({end_expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def preaggregate_spans(
    spans: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Reduce the number of spans with a partial aggregation that preserves their union. Use it for skewed keys.

    Every span contains a multiple of the largest power of two not exceeding its length, and spans that share this
    anchor point merge into one. The output size depends on the line length rather than the number of input spans.
    """
    step = "pow(2, floor(log2(to_m - from_m)))"
    anchored = with_derived_columns(
        spans, anchor=f"coalesce(ceil(from_m / {step}) * {step}, from_m)"
    )
    return aggregate_by(
        anchored,
        [*keys, "anchor"],
        from_m="min(from_m)",
        to_m="max(to_m)",
        **aggregates,
    ).drop("anchor")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    bridge_m: float = 0.0,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans into disjoint spans, keeping its ``columns`` and closing gaps of up to ``bridge_m``."""
    window_spec = _span_window_spec(keys)
    with_run_starts = with_derived_columns(
        spans,
        opening=f"IF(from_m - {_running_max_end_expr(window_spec)} <= {double(bridge_m)}, NULL, from_m)",
    )
    labelled = with_derived_columns(
        with_run_starts, run_start=f"max(opening) OVER ({window_spec})"
    )
    runs = aggregate_by(labelled, [*keys, *columns, "run_start"], to_m="max(to_m)")
    return runs.withColumnRenamed("run_start", "from_m")


def incremental_coverage_expr(keys: Sequence[str], condition: str = "true") -> str:
    """Build a window expression whose sum per key is the length of the union of spans matching ``condition``."""
    previous_max_end = _running_max_end_expr(
        _span_window_spec(keys), f"IF({condition}, to_m, NULL)"
    )
    return f"IF({condition}, greatest(to_m - greatest(from_m, {previous_max_end}), 0D), 0D)"


def compute_covered_length(
    spans: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the length of the union of each key's spans as ``output_col``."""
    increments = with_derived_columns(
        preaggregate_spans(spans, keys), added_m=incremental_coverage_expr(keys)
    )
    return aggregate_by(increments, keys, **{output_col: "sum(added_m)"})


def subtract_spans(pieces: DataFrame, cuts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the spans of measured pieces not covered by any cut. ``key`` identifies a piece.

    Each row of ``cuts`` has a piece key and a span to remove. A zero-length cut splits the piece without shortening
    it. Cuts with no match in ``pieces`` are ignored.
    """
    end_markers = pieces.selectExpr(
        *key, "m2 AS from_m", "m2 AS to_m", "struct(*) AS carried"
    )
    unbounded_window = f"{_span_window_spec(key)} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    sweep_events = with_derived_columns(
        end_markers.union(cuts.selectExpr(*key, "from_m", "to_m", "NULL")),
        piece=f"first(carried, true) OVER ({unbounded_window})",
        cut_to=_running_max_end_expr(_span_window_spec(key)),
    )
    gaps = sweep_events.filter(
        "piece IS NOT NULL AND from_m > coalesce(cut_to, piece.m1)"
    )
    return gaps.selectExpr(
        "piece.*", "coalesce(cut_to, piece.m1) AS from_m", "from_m AS to_m"
    )
