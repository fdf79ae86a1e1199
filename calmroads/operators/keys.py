"""Key-based operations: deduplication, version selection, ID assignment and uniqueness validation."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from calmroads.functions.sql import with_derived_columns, aggregate_by

FEATURE_KEY = ("osm_id", "sub")
LAYER_FEATURE = ("layer", *FEATURE_KEY)

_ID_BUCKETS = 4096
_FILTER_WORDS = 1 << 19


class KeyViolationError(ValueError):
    """Raised when a key that must uniquely identify rows is null or duplicated."""


def deduplicate_features(layer: DataFrame) -> DataFrame:
    """Return one row per feature. Duplicates are combined before the shuffle, however many there are."""
    return layer.dropDuplicates(list(FEATURE_KEY))


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order: str = "version", **aggregates: str
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, plus any ``aggregates`` over all rows of that key.

    This uses partial aggregation rather than a window, so skewed keys are reduced before the shuffle and unused
    columns are pruned from the scan.
    """
    latest_exprs = {
        name: f"max_by({name}, {order})" for name in df.columns if name not in key
    }
    return aggregate_by(df, key, **latest_exprs, **aggregates)


def get_first_by_key(df: DataFrame, key: Sequence[str], precedence: str) -> DataFrame:
    """Return the row with the lowest ``precedence`` for each key. ``precedence`` may be a struct."""
    value_columns = ", ".join(name for name in df.columns if name not in key)
    return aggregate_by(
        df, key, winner=f"min_by(struct({value_columns}), {precedence})"
    ).select(*key, "winner.*")


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that a semi join on the columns of ``keys`` would keep, plus a few false positives.

    This reduces one side of a join before its shuffle. The Bloom filter is a single array of bounded size in which
    each key sets three bits of one word. A very large number of keys only raises the false positive rate.
    """
    n_words = min(keys.count() // 2 + 1, _FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(f'CAST({name} AS {dtype})' for name, dtype in keys.dtypes)})"
    word_index = f"CAST(pmod({key_hash}, {n_words}) AS int)"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({key_hash}, {shift}) & 63 AS int))"
        for shift in (40, 46, 52)
    )
    nonzero_words = aggregate_by(
        with_derived_columns(keys, _word=word_index),
        ["_word"],
        bits=f"bit_or({bitmask})",
    ).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["_word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_filter = keys.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return df.filter(
        get(bloom_filter, expr(word_index))
        .bitwiseAND(expr(bitmask))
        .eqNullSafe(expr(bitmask))
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with the non-key columns of ``after`` as structs ``before`` and ``after``.

    A struct is null if that side has no row for the key.
    """
    value_types = {name: dtype for name, dtype in after.dtypes if name not in key}
    value_struct = f"struct({', '.join(value_types)})"

    def comparable_expr(side: str) -> str:
        fields = (
            (
                f"sort_array(map_entries({side}.{name}))"
                if dtype.startswith("map")
                else f"{side}.{name}"
            )
            for name, dtype in value_types.items()
        )
        return f"struct({side} IS NULL, {', '.join(fields)})"

    joined = before.selectExpr(*key, f"{value_struct} AS before").join(
        after.selectExpr(*key, f"{value_struct} AS after"), list(key), "full"
    )
    return joined.filter(f"{comparable_expr('before')} != {comparable_expr('after')}")


def assign_ids(df: DataFrame, key: Sequence[str], after: int = 0) -> DataFrame:
    """Add a consecutive ``id``, starting at ``after + 1``, to a checkpointed DataFrame with unique keys.

    The same set of keys always gets the same IDs. Rows are ranked within a fixed number of hash buckets, whose sizes
    are counted first to compute each bucket's offset.
    """
    bucketed = with_derived_columns(
        df, bucket=f"pmod(hash({', '.join(key)}), {_ID_BUCKETS})"
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(_ID_BUCKETS)), initial=after
    )
    offset_expr = f"from_json('{list(offsets)}', 'array<bigint>')[bucket]"
    rank_expr = f"row_number() OVER (PARTITION BY bucket ORDER BY {', '.join(key)})"
    return bucketed.selectExpr(f"{offset_expr} + {rank_expr} AS id", *df.columns)


def find_key_violations(
    df: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the null or duplicate values of ``key``, with ``n_rows`` and any additional ``aggregates``."""
    key_counts = aggregate_by(df, key, n_rows="count(*)", **aggregates)
    return key_counts.filter(
        " OR ".join(["n_rows > 1", *(f"{name} IS NULL" for name in key)])
    )


def validate_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``KeyViolationError`` unless ``key`` is unique and non-null."""
    examples = find_key_violations(df, key).take(3)
    if examples:
        raise KeyViolationError(
            f"({', '.join(key)}) is not a key, for example {[row.asDict() for row in examples]}"
        )
