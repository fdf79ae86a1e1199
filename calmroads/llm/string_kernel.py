"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), and an SVM trained on its Nystroem approximation.

Two words are similar if they share three-byte subsequences, each discounted for every byte that it skips. A word with
an inserted character therefore stays close to the original. Word boundaries count as characters.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from calmroads.llm.arrays import find_equal_runs
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DECAY = 0.6
MAX_SKIPPED = 3

_CODE_BITS = 20
_FEATURES_PER_CHUNK = 1 << 16
_GATHER_CHUNK_SIZE = 1 << 18


def _subsequence_features(
    words: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence hash codes and L2-normalised weights for each group of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    offsets = np.array([(i, j) for j in range(2, MAX_SKIPPED + 3) for i in range(1, j)])
    decays = DECAY ** np.arange(MAX_SKIPPED + 1, dtype=np.float32)
    for start, count in zip(*find_equal_runs(lengths[order])):
        width = lengths[order[start]] + 2
        first, offset_idx = np.nonzero(
            np.arange(width)[:, None] + offsets[:, 1] < width
        )
        second = first + offsets[offset_idx, 0]
        third = first + offsets[offset_idx, 1]
        n_skipped = (offsets[offset_idx, 1] - 2).astype(np.uint32)
        n_groups = min(count, count * len(first) // _FEATURES_PER_CHUNK + 1)
        for word_idx in np.array_split(order[start : start + count], n_groups):
            padded = (
                b" " + b"  ".join([words[index] for index in word_idx.tolist()]) + b" "
            )
            chars = np.frombuffer(padded, np.uint8).reshape(-1, width).astype(np.uint32)
            trigrams = (
                chars.take(first, 1) << 16
                | chars.take(second, 1) << 8
                | chars.take(third, 1)
            )
            keys = np.sort(
                trigrams * np.uint32(0x9E3779B1) >> 32 - _CODE_BITS << 8 | n_skipped,
                axis=1,
            )
            codes = keys >> 8
            weights = decays.take(keys & 255)
            # The norm must sum the weights of a repeated subsequence before squaring them.
            prefix_sums = np.cumsum(weights, axis=1) - weights
            run_base = np.maximum.accumulate(
                prefix_sums * (codes != np.roll(codes, 1, axis=1)), axis=1
            )
            squared_norms = np.einsum(
                "ij,ij->i", weights, weights + 2 * (prefix_sums - run_base)
            )
            yield word_idx, codes, weights / np.sqrt(squared_norms)[:, None]


class Landmarks:
    """A few hundred non-empty landmark words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[bytes]) -> None:
        groups = list(_subsequence_features(words))
        unique_codes = np.unique(
            np.concatenate(
                [np.zeros(0, np.uint32), *(codes.ravel() for _, codes, _ in groups)]
            )
        )
        self.row_of = np.zeros(1 << _CODE_BITS, np.int32)
        self.row_of[unique_codes] = np.arange(1, len(unique_codes) + 1)
        self.features = np.zeros((len(unique_codes) + 1, len(words)), np.float32)
        for word_idx, codes, weights in groups:
            np.add.at(self.features, (self.row_of[codes], word_idx[:, None]), weights)

    def rows(self, words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their kernel matrix rows. The normalised kernel is squared to sharpen it."""
        n_landmarks = self.features.shape[1]
        for word_idx, codes, weights in _subsequence_features(words):
            feature_rows = self.row_of.take(codes)
            cosines = np.empty((len(word_idx), 1, n_landmarks), np.float32)
            chunk_size = _GATHER_CHUNK_SIZE // (codes.shape[1] * n_landmarks + 1) + 1
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(word_idx), chunk_size)
            ):
                np.matmul(
                    weights[chunk, None],
                    self.features.take(feature_rows[chunk], axis=0),
                    out=cosines[chunk],
                )
            yield word_idx, np.square(cosines[:, 0])

    def kernel(self, words: Sequence[bytes], multiplier: np.ndarray) -> np.ndarray:
        """Return the kernel matrix of ``words`` and the landmarks, right-multiplied by a vector or a matrix."""
        product = np.zeros((len(words), *multiplier.shape[1:]), np.float32)
        for word_idx, kernel_rows in self.rows(words):
            product[word_idx] = kernel_rows @ multiplier.astype(np.float32)
        return product

    def nearness(self, words: Sequence[bytes]) -> np.ndarray:
        """Return each word's kernel similarity to its nearest landmark."""
        max_similarity = np.zeros(len(words), np.float32)
        for word_idx, kernel_rows in self.rows(words):
            max_similarity[word_idx] = kernel_rows.max(axis=1)
        return max_similarity


class KernelSVM(NamedTuple):
    """A fitted SVM. A word's margin is ``kernel(word, landmarks) @ coefficients + bias``."""

    landmarks: list[bytes]
    coefficients: np.ndarray
    bias: float


def train_svm(
    words: list[bytes],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: list[bytes],
) -> KernelSVM:
    """Train a squared hinge loss SVM on +1/-1 labels, by Newton's method in the landmarks' Nystroem feature space."""
    basis = Landmarks(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.kernel(landmarks, np.eye(len(landmarks))).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    signed_features = (
        np.column_stack([basis.kernel(words, whitening), np.ones(len(words))])
        * labels[:, None]
    )

    def loss(params: np.ndarray) -> float:
        return params @ params + sample_weights @ np.square(
            np.maximum(1 - signed_features @ params, 0)
        )

    params = np.zeros(signed_features.shape[1])
    for _ in range(50):
        is_support = signed_features @ params < 1
        weighted = signed_features[is_support].T * sample_weights[is_support]
        step = (
            np.linalg.solve(
                np.eye(len(params)) + weighted @ signed_features[is_support],
                weighted.sum(axis=1),
            )
            - params
        )
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-4:
            break
    return KernelSVM(landmarks, whitening @ params[:-1], float(params[-1]))
