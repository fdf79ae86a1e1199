"""Helpers for reading operator metrics, such as row counts, from an executed Spark plan."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def metrics(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Return ``metric`` for each operator matching the name prefix. ``df`` must be collected or checkpointed first."""
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(operator_prefix)
    ]


@contextmanager
def checkpoints(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is checkpointed inside the ``with`` block."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: captured_dfs.append(df) or original_checkpoint(df),
        )
        yield captured_dfs


def max_metric(dfs: list[DataFrame], operator_prefix: str, metric: str) -> int:
    """Return the maximum value of ``metric`` across the matching operators of all the DataFrames."""
    return max(value for df in dfs for value in metrics(df, operator_prefix, metric))
