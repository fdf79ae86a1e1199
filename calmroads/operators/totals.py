"""Attach group aggregates to rows when the grouping key is heavily skewed.

A window function or a plain join on the key would send an entire hot group to one task. This module instead uses
partial aggregation and a join salted on ``member``, an expression that varies across the rows of a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.sql import with_derived_columns, aggregate_by

_SALT_BUCKETS = 64


def _add_salt(rows: DataFrame, member: str) -> DataFrame:
    return with_derived_columns(
        rows, salt=f"CAST(pmod(xxhash64({member}), {_SALT_BUCKETS}) AS int)"
    )


def group_totals(
    rows: DataFrame, key: Sequence[str], *, member: str, **aggregates: str
) -> DataFrame:
    """Aggregate by ``key``, recording each group's salt buckets in the ``salts`` bitmask for ``join_totals``."""
    return aggregate_by(
        _add_salt(rows, member), key, salts="bit_or(shiftleft(1L, salt))", **aggregates
    )


def join_totals(
    rows: DataFrame, totals: DataFrame, key: Sequence[str], *, member: str
) -> DataFrame:
    """Join rows to the ``group_totals`` for their key, replicating each total only to the salt buckets it uses."""
    used_salts_expr = f"explode(filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> getbit(salts, salt) = 1))"
    return (
        _add_salt(rows, member)
        .join(
            with_derived_columns(totals, salt=used_salts_expr).drop("salts"),
            [*key, "salt"],
        )
        .drop("salt")
    )


def with_totals(
    rows: DataFrame,
    key: Sequence[str],
    having: str = "true",
    *,
    member: str,
    **aggregates: str,
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``. The input is read twice."""
    return join_totals(
        rows,
        group_totals(rows, key, member=member, **aggregates).filter(having),
        key,
        member=member,
    )
