"""Temperature-based sampling of data sources.

A source with a fraction ``p`` of all tokens is weighted in proportion to ``p ** exponent``: 1 preserves the corpus
distribution and 0 weights all sources uniformly. The exponent is found by bisection. Each source is then sampled in
epochs, each a new permutation of its document blocks, and the last epoch is truncated at the source's token quota.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, regexp_count, struct

from calmroads.functions.sql import with_derived_columns, double, aggregate_by
from calmroads.llm.corpus import (
    group_totals,
    deduplicate_by_doc_id,
    join_totals,
    sanitize_text,
)
from calmroads.runtime import materialize

_MAX_BLOCKS = 1 << 18


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target data mixture.

    ``entropy_bits`` is the target entropy of the source weights. It defaults to three quarters of the way from the
    corpus entropy to the entropy of uniform weights. ``max_epochs`` caps how often a source is repeated and takes
    precedence over the entropy target. ``budget`` is the mixture size as a multiple of the corpus size.
    ``block_tokens`` is the approximate block size; larger blocks are used if a source would otherwise have too many
    to sort in a single task.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs or self.block_tokens < 1:
            raise ValueError(
                "the budget must be positive and at most max_epochs, and block_tokens at least 1"
            )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, desired: float
) -> float:
    """Return the value closest to ``desired`` that satisfies a monotonic predicate, or ``feasible`` if none does."""
    if predicate(desired):
        return desired
    for _ in range(60):
        midpoint = (feasible + desired) / 2
        feasible, desired = (
            (midpoint, desired) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Return the sampling exponent for a corpus in which ``n_sources[i]`` sources have ``sizes[i]`` tokens each."""
    shares = sizes / (sizes @ n_sources)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

    target_entropy = (
        (entropy(1) + 3 * entropy(0)) / 4
        if target.entropy_bits is None
        else target.entropy_bits
    )
    entropy_exponent = _bisect(
        lambda exponent: entropy(exponent) >= target_entropy, 0.0, 1.0
    )
    max_upsampling = target.max_epochs / target.budget
    return max(
        entropy_exponent,
        _bisect(
            lambda exponent: (weights(exponent) / shares).max() <= max_upsampling,
            1.0,
            0.0,
        ),
    )


def _compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add each source's ``weight``, token ``quota`` and number of blocks.

    Only a histogram of source sizes is collected to the driver. It has fewer than sqrt(2n) rows for n corpus tokens.
    """
    histogram = sorted(sources.groupBy("source_tokens").count().collect()) or [(1, 1)]
    sizes, n_sources = np.array(histogram, float).T
    exponent = choose_exponent(sizes, n_sources, target)
    token_budget = double(target.budget * (sizes @ n_sources))
    max_epochs = double(target.max_epochs)
    return with_derived_columns(
        sources,
        exponent=double(exponent),
        weight=f"pow(source_tokens, exponent) / {double(math.fsum(sizes**exponent * n_sources))}",
        quota=f"CAST(least(round(weight * {token_budget}), source_tokens * {max_epochs}) AS bigint)",
        n_blocks=f"least(ceil(source_tokens / {target.block_tokens}), {_MAX_BLOCKS})",
    )


def _sample_documents(
    corpus: DataFrame, target: MixTarget, n_tokens: Column | None
) -> DataFrame:
    token_count = (
        regexp_count(sanitize_text(), lit(r"\S+")) if n_tokens is None else n_tokens
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = corpus.select(
        "doc_id",
        struct("source").alias("origin"),
        greatest(token_count.cast("bigint"), lit(1)).alias("n_tokens"),
    )
    doc_sizes = materialize(doc_sizes)
    sources = _compute_source_weights(
        materialize(group_totals(doc_sizes, ["origin"], source_tokens="sum(n_tokens)")),
        target,
    )
    block_docs = with_derived_columns(
        join_totals(doc_sizes, sources, ["origin"]),
        lot=f"xxhash64({target.seed}L, doc_id)",
    )
    block_docs = with_derived_columns(block_docs, block="pmod(lot, n_blocks)")
    offset_expr = "sum(n_tokens) OVER (PARTITION BY origin, block ORDER BY lot, doc_id) - n_tokens"
    block_docs = materialize(with_derived_columns(block_docs, within_block=offset_expr))

    blocks = aggregate_by(
        block_docs,
        ["origin", "block", "source_tokens", "quota"],
        block_tokens="sum(n_tokens)",
    )
    epoch_blocks = with_derived_columns(
        blocks.filter("quota > 0"),
        epoch="explode(sequence(0, int((quota - 1) DIV source_tokens)))",
    )
    epoch_window = f"PARTITION BY origin, epoch ORDER BY xxhash64({target.seed}L, origin, epoch, block), block"
    block_start_expr = f"epoch * source_tokens + sum(block_tokens) OVER ({epoch_window}) - block_tokens"
    epoch_blocks = with_derived_columns(
        epoch_blocks, block_start=block_start_expr
    ).filter("block_start < quota")
    samples = block_docs.join(
        epoch_blocks.select("origin", "block", "epoch", "block_start"),
        ["origin", "block"],
    )
    samples = with_derived_columns(
        samples, position="try_divide(block_start + within_block + n_tokens / 2, quota)"
    ).filter("position < 1")
    return samples.select(
        "doc_id", "origin.source", "epoch", "position", "n_tokens", "weight", "exponent"
    )


def sample_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), n_tokens: Column | None = None
) -> DataFrame:
    """Sample a weighted mixture over the ``source`` column, returning one row each time a document is sampled.

    The output columns are ``doc_id``, ``source``, ``epoch``, ``position``, ``n_tokens``, the source's ``weight`` and
    the ``exponent``. Sorting by ``position``, which ranges from 0 to 1, interleaves the sources according to their
    weights. Each source meets its quota to within half a document. ``n_tokens`` gives the document length and defaults
    to the whitespace-separated word count. The result depends on the seed but not on partitioning or row order.

    A null source is treated as a separate source, and a null or empty text counts as one token. Rows with a null ID
    are dropped, and the rest are deduplicated by ID. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    return _sample_documents(deduplicate_by_doc_id(docs), target, n_tokens)


def mix_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), n_tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per time ``sample_mixture`` samples it, with its columns unchanged."""
    corpus = deduplicate_by_doc_id(docs)
    sampled_ids = _sample_documents(corpus, target, n_tokens).selectExpr(
        "doc_id AS drawn_id"
    )
    return (
        corpus.alias("docs")
        .join(sampled_ids, col("docs.doc_id") == sampled_ids["drawn_id"])
        .select("docs.*")
    )
