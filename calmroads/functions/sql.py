"""Helpers for building and applying Spark SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def double(value: float | str) -> str:
    """Return a DOUBLE literal, since a bare ``0.5`` parses as a decimal. SQL strings are only parenthesised."""
    return f"({value})" if isinstance(value, str) else f"({float(value)!r}D)"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(*names: str) -> str:
    """Return a backtick-quoted identifier of one or more parts."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def is_in(expression: str, values: Iterable[str]) -> str:
    """Return the predicate ``expression IN (values)``, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(text, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def norm(x: str, y: str) -> str:
    """Return SQL for the Euclidean norm. Several times faster than ``hypot``, which guards against overflow."""
    return f"sqrt(({x}) * ({x}) + ({y}) * ({y}))"


def with_derived_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Append columns from SQL expressions. Each expression may reference the columns defined before it."""
    return df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def aggregate_by(df: DataFrame, keys: Iterable[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set an expensive column behind a pushdown barrier, so later filters read it instead of inlining its expression.

    The value must not be computed inside the generator: Spark 4.1 misplaces the output columns of a generator that
    reads several fields of a struct which is not part of its output.
    """
    return df.withColumn(name, value).withColumn(name, expr(f"explode(array({name}))"))


def filter_no_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on derived columns without predicate pushdown.

    A regular filter is pushed below the projections it references, with their expressions inlined. For geometry, this
    repeats the same arithmetic dozens of times per row. A generator is not pushed down and still supports codegen.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")
