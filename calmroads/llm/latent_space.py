"""TF-IDF vectors of passages, and their latent space from a distributed randomised SVD (Halko et al., 2011)."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from calmroads.functions.sql import aggregate_by
from calmroads.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
)
from calmroads.llm.sampling import fit_on_executor
from calmroads.llm.text import Words, split_batches, split_lowercase_words
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Words are hashed to term IDs. Term 0 pads short passages and has zero weight.
N_TERMS = 1 << 20
PASSAGE_WORDS = 32
PASSAGE_STRIDE = PASSAGE_WORDS // 2
SPARSE_ROW_SCHEMA = "columns array<int>, weights array<float>"

_ROWS_PER_CHUNK = 32
_OVERSAMPLING = 16
_MATRIX_PARTITIONS = 6


class Passages(NamedTuple):
    """Overlapping windows over a batch of texts, each with a row of term IDs, a text index and a first word position."""

    terms: np.ndarray
    text: np.ndarray
    first_word: np.ndarray


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term ID."""
    return np.maximum((hashes >> 44).astype(np.int32), 1)


def split_passages(words: Words) -> Passages:
    """Split each text into windows of ``PASSAGE_WORDS`` words, one every ``PASSAGE_STRIDE``, covering the whole text."""
    n_strides = np.maximum(-(-words.counts // PASSAGE_STRIDE), 2)
    starts = lengths_to_offsets(n_strides)
    strides = np.zeros((starts[-1], PASSAGE_STRIDE), np.int32)
    strides.ravel()[ranges(starts[:-1] * PASSAGE_STRIDE, words.counts)] = (
        hashes_to_terms(words.hashes)
    )
    text_idx = lengths_to_run_ids(n_strides - 1)
    passage_idx = ranges(0, n_strides - 1)
    first_stride = starts[text_idx] + passage_idx
    return Passages(
        np.hstack([strides[first_stride], strides[first_stride + 1]]),
        text_idx,
        passage_idx * PASSAGE_STRIDE,
    )


def tf_idf(terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted terms and L2-normalised weights. A repeated term's weight is all on its first entry."""
    terms = np.sort(terms, axis=1)
    weights = idf.take(terms).astype(np.float32, copy=False)
    is_repeat = np.zeros(terms.shape, bool)
    is_repeat[:, 1:] = terms[:, 1:] == terms[:, :-1]
    repeat_idx = np.flatnonzero(is_repeat)
    run_starts, n_repeats = find_equal_runs(repeat_idx - np.arange(len(repeat_idx)))
    weights.ravel()[repeat_idx[run_starts] - 1] *= 1 + np.log1p(
        n_repeats, dtype=np.float32
    )
    weights.ravel()[repeat_idx] = 0
    weights /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weights, weights)), 1e-9)[
        :, None
    ]
    return terms, weights


def project(columns: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply fixed-width sparse rows by a dense matrix."""
    product = np.empty((len(columns), 1, basis.shape[1]), np.float32)
    for start in range(0, len(columns), _ROWS_PER_CHUNK):
        rows = slice(start, start + _ROWS_PER_CHUNK)
        np.matmul(
            weights[rows, None], basis.take(columns[rows], axis=0), out=product[rows]
        )
    return product[:, 0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_TERMS, np.int64)
    for batch in split_batches(batches):
        terms = np.sort(
            split_passages(split_lowercase_words(batch["text"])).terms, axis=1
        )
        np.add.at(counts, terms[np.diff(terms, axis=1, prepend=np.int32(0)) > 0], 1)
        counts[0] += len(terms)
    terms = np.flatnonzero(counts)
    yield pa.record_batch({"term": terms, "n_passages": counts[terms]})


def compute_term_statistics(
    texts: DataFrame, n_common: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the corpus's passage count, the passage-level IDF of every term, and the ``n_common`` most frequent terms."""

    def summarize_counts(term_counts: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
        counts = np.zeros(N_TERMS, np.int64)
        counts[term_counts["term"].to_numpy()] = term_counts["n_passages"].to_numpy()
        idf = (np.log((counts[0] + 1) / (counts + 1)) + 0.1).astype(np.float16)
        idf[0] = 0
        return int(counts[0]), idf, np.argsort(-counts, kind="stable")[:n_common].copy()

    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "term bigint, n_passages bigint"
    )
    return fit_on_executor(
        aggregate_by(partial_counts, ["term"], n_passages="sum(n_passages)"),
        summarize_counts,
    )


def _gram_product(
    basis: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute this partition's contribution to ``A.T @ A @ basis``."""
    n_columns, rank = basis.value.shape
    total = np.zeros((rank, n_columns), np.float32)
    basis_vectors = np.ascontiguousarray(basis.value.T)
    for batch in batches:
        row_idx = batch["columns"].value_parent_indices().to_numpy()
        columns = batch["columns"].flatten().to_numpy().astype(np.intp)
        weights = batch["weights"].flatten().to_numpy()
        for basis_vector, sums in zip(basis_vectors, total):
            projections = np.bincount(
                row_idx, weights * basis_vector[columns], len(batch)
            )
            sums += np.bincount(columns, weights * projections[row_idx], n_columns)
    yield pa.record_batch({"product": [total.tobytes()]})


def _update_basis(basis: Broadcast, rank: int | None, products: pa.Table) -> np.ndarray:
    """Orthonormalise the summed products or, if ``rank`` is given, return the top singular vectors within ``basis``."""
    partial_products = (
        np.frombuffer(product.as_buffer(), np.float32)
        for product in products["product"]
    )
    gram_product = sum(partial_products).reshape(-1, len(basis.value)).T
    if rank is None:
        return np.linalg.qr(gram_product).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.value.T @ gram_product)
    return (
        basis.value
        @ eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, ::-1][:, :rank]
    )


def randomised_svd(
    matrix: DataFrame, n_columns: int, rank: int, n_passes: int = 3
) -> np.ndarray:
    """Return the top right singular vectors, as columns, of a sparse matrix with schema ``SPARSE_ROW_SCHEMA``.

    Each pass multiplies a tall-and-skinny basis by the Gram matrix in a fixed number of tasks. Only that basis, which
    has ``n_columns`` rows, is broadcast and collected.
    """
    partitioned_matrix = matrix.repartition(_MATRIX_PARTITIONS)
    sc = matrix.sparkSession.sparkContext
    basis = np.random.default_rng(0).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
    for passes_left in reversed(range(max(n_passes, 2))):
        broadcast_basis = sc.broadcast(basis)
        products = partitioned_matrix.mapInArrow(
            partial(_gram_product, broadcast_basis), "product binary"
        )
        basis = fit_on_executor(
            products,
            partial(_update_basis, broadcast_basis, None if passes_left else rank),
        )
        broadcast_basis.destroy()
    return basis
