"""A weakly supervised text quality classifier.

Twelve overlapping heuristic labelling functions vote on every document. Expectation-maximisation uses their agreement
to estimate each function's vote distribution on good and bad text (Dawid and Skene, 1979). The posterior labels then
train a logistic regression on hashed features, which generalises to texts where the functions abstain or disagree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from calmroads.llm.arrays import (
    find_equal_runs,
    sigmoid,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_sums,
)
from calmroads.llm.corpus import select_texts, sanitize_text
from calmroads.llm.quality_signals import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    N_FEATURES,
    features,
    compute_text_stats,
    compute_votes,
)
from calmroads.llm.sampling import fit_on_executor, sample_training_data
from calmroads.llm.text import slice_rows_by_bytes, split_batches, split_words
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))


class LabelModel(NamedTuple):
    """The class prior and conditional vote probabilities of the labelling functions.

    ``chances`` is indexed by ``[true_class, labelling_function, vote]``, where the class is bad (0) or good (1).
    """

    share_good: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        log_likelihood_ratio = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return sigmoid(
            np.log(self.share_good / (1 - self.share_good)) + log_likelihood_ratio
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = (
            self.chances
            * np.array([1 - self.share_good, self.share_good])[:, None, None]
        )
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )


class QualityModel(NamedTuple):
    """A logistic model whose log odds of a good text are the bias plus the feature weights averaged over its words."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_label_model(patterns: np.ndarray, pattern_counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns, weighted by ``pattern_counts``.

    Texts with at least two bad votes are initialised as bad. A weak prior of a few pseudo-counts assumes that each
    labelling function is better than chance, which prevents label switching.
    """
    one_hot_votes = (patterns[:, :, None] == np.arange(3)).astype(float)
    prior = np.array([[2.0, 1.0, 1.0], [0.1, 1.0, 2.9]])[:, None, :]
    p_good = ((patterns == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(200):
        class_counts = np.stack([1 - p_good, p_good]) * pattern_counts
        vote_counts = np.einsum("cp,plv->clv", class_counts, one_hot_votes) + prior
        # Abstaining says nothing about quality, so both classes share one abstain rate and only cast votes matter.
        abstain_rate = vote_counts[:, :, 1].sum(axis=0) / vote_counts.sum(axis=(0, 2))
        vote_probs = (
            vote_counts
            / vote_counts[:, :, [BAD, GOOD]].sum(axis=2, keepdims=True)
            * (1 - abstain_rate)[:, None]
        )
        vote_probs[:, :, 1] = abstain_rate
        model = LabelModel(
            (class_counts[1].sum() + 3) / (pattern_counts.sum() + 4), vote_probs
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-6:
            break
    return model


def _compute_vote_patterns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {
                "pattern": compute_votes(compute_text_stats(split_words(batch["text"])))
                @ _PLACE_VALUES
            }
        )


def _build_training_examples(
    sample: pa.Array, label_model: LabelModel
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's posterior label and distinct feature count, then the feature ids and per-word frequencies."""
    for rows in slice_rows_by_bytes(sample):
        stats = compute_text_stats(split_words(sample[rows]))
        word_counts = stats.words.counts
        keys = np.sort(
            (lengths_to_run_ids(word_counts) * N_FEATURES + features(stats)).ravel()
        )
        run_starts, run_lengths = find_equal_runs(keys)
        text_idx, feature_ids = np.divmod(keys[run_starts], N_FEATURES)
        frequencies = (run_lengths / word_counts[text_idx]).astype(np.float32)
        yield label_model.posterior(compute_votes(stats)), np.bincount(
            text_idx, minlength=len(word_counts)
        ), feature_ids, frequencies


def _train_scorer(
    sample: pa.Array, label_model: LabelModel, n_steps: int = 150
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to the posterior labels with Nesterov momentum and return its weights and bias."""
    if not len(sample):
        return np.zeros(N_FEATURES, np.float32), 0.0
    targets, feature_counts, feature_ids, frequencies = map(
        np.concatenate, zip(*_build_training_examples(sample, label_model))
    )
    offsets = lengths_to_offsets(feature_counts)
    weights, velocity = np.zeros((2, N_FEATURES + 1), np.float32)
    for step in range(n_steps):
        momentum = step / (step + 3)
        lookahead = weights + momentum * velocity
        errors = (
            sigmoid(
                run_sums(lookahead[feature_ids] * frequencies, offsets) + lookahead[-1]
            )
            - targets
        ) / len(targets)
        gradient = np.append(
            np.bincount(
                feature_ids, np.repeat(errors, feature_counts) * frequencies, N_FEATURES
            ),
            errors.sum(),
        )
        velocity = momentum * velocity - gradient.astype(np.float32)
        weights += velocity
    return weights[:-1], float(weights[-1])


def fit_quality(
    docs: DataFrame, max_texts: int = 4000, max_bytes: int = 12 << 20
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on a sample within ``max_texts`` and ``max_bytes``.

    The votes are collected to the driver only as counts of distinct patterns, of which there are at most ``3 ** 12``.
    """
    corpus = select_texts(docs).select("text")
    histogram = (
        corpus.mapInArrow(_compute_vote_patterns, "pattern bigint")
        .groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    pattern_counts = histogram["count"].to_numpy()
    label_model = fit_label_model(
        histogram["pattern"].to_numpy()[:, None] // _PLACE_VALUES % 3, pattern_counts
    )
    sample = sample_training_data(corpus, pattern_counts.sum(), max_texts, max_bytes)
    weights, bias = fit_on_executor(
        sample, lambda table: _train_scorer(table["text"].combine_chunks(), label_model)
    )
    return QualityModel(label_model, weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, its full-text ``score`` from 0 to 1, and ``keep`` (``score >= threshold``).

    Null, empty and wordless texts score 0. Rows are scored independently, so duplicate rows give duplicate results and
    a null id stays null. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    @arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in slice_rows_by_bytes(texts):
            words = split_words(texts[rows])
            weight_sums = run_sums(
                broadcast_weights.value.take(features(compute_text_stats(words))).sum(
                    axis=0
                ),
                words.word_offsets,
                float,
            )
            scores[rows] = sigmoid(weight_sums / np.maximum(words.counts, 1) + bias) * (
                words.counts > 0
            )
        return pa.array(scores.round(6))

    scored = docs.select("doc_id", quality_udf(sanitize_text()).alias("score"))
    return scored.withColumn("keep", col("score") >= threshold)
