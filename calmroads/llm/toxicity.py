"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

Training uses multiple-instance learning (Andrews et al., 2002): every word of a clean sentence is a negative example,
and a toxic sentence contributes one positive example, its most toxic word or *witness*. A text is scored from its top
three word margins, so an insult is not diluted in a long document. There is no built-in word list.
"""

import re
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from calmroads.functions.sql import aggregate_by
from calmroads.llm.arrays import (
    sliding_uint64_view,
    find_equal_runs,
    sigmoid,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_maxima,
)
from calmroads.llm.broken_words import WordFragmentIndex
from calmroads.llm.corpus import semi_join_docs, select_texts, sanitize_text
from calmroads.llm.memo import HashCache, cache_per_worker
from calmroads.llm.sampling import fit_on_executor, sample_training_data
from calmroads.llm.string_kernel import KernelSVM, Landmarks, train_svm
from calmroads.llm.text import (
    slice_rows_by_bytes,
    split_on_whitespace,
    split_lowercase_words,
)
from calmroads.model import union_tables
from calmroads.runtime import map_concurrently, register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_THRESHOLD = 0.3

_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_MAX_WORD_LENGTH = 32
_STEM_BYTES = (4, 5, 6, 7)
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")
_REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d_])\1\1+")
_REPEAT_REPLACEMENTS = (r"\1", r"\1\1")
_SENTENCE_END_PATTERN = r"[.!?]+\s+|\n"
_ALWAYS_CLEAN_SVM = KernelSVM([], np.zeros(0), -1.0)
_MAX_POOLING_WEIGHTS = (5.0, 0.0, 0.0, 0.0)
_WORD_SCORE_DTYPE = np.dtype([("margin", np.float32), ("fragment", np.int32)])


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    At most ``most_texts`` labelled texts, totalling at most ``most_bytes``, are read per class. Half of the
    ``landmarks`` are witnesses and their obfuscated variants, and half are hard negatives: the clean words most
    difficult to distinguish from them. The SVM is trained on the ``negatives`` hardest clean words, and ``cost`` is
    the penalty for a margin violation.
    """

    most_texts: int = 3000
    most_bytes: int = 8 << 20
    landmarks: int = 320
    negatives: int = 6000
    cost: float = 10.0


class ToxicityModel(NamedTuple):
    """A word-level SVM and the weights that pool its margins into a text score.

    A text's log odds are the dot product of ``pooling`` with its top three margins (clipped below at -1) and a
    constant 1 for the intercept. ``everyday`` holds the insult fragments that also occur as words in clean texts.
    """

    machine: KernelSVM
    pooling: tuple[float, ...] = _MAX_POOLING_WEIGHTS
    everyday: frozenset[bytes] = frozenset()


class _BagsOfWords(NamedTuple):
    """Texts as sets of words: a vocabulary and parallel arrays of text ids and word ids, sorted by text id."""

    vocabulary: list[bytes]
    text: np.ndarray
    word: np.ndarray


def _build_bags_of_words(texts: pa.Array) -> _BagsOfWords:
    vocabulary = []
    word_id_cache = HashCache(np.int64)
    pairs = [np.zeros(0, np.int64)]
    for rows in slice_rows_by_bytes(texts):
        words = split_lowercase_words(texts[rows])

        def assign_word_ids(indices: np.ndarray) -> np.ndarray:
            vocabulary.extend(word.encode() for word in words.strings(indices))
            return np.arange(len(vocabulary) - len(indices), len(vocabulary))

        packed_pairs = (
            lengths_to_run_ids(words.counts) + rows.start
        ) << 32 | word_id_cache.recall(words.hashes, assign_word_ids)
        packed_pairs = np.sort(
            packed_pairs[words.ends - words.starts <= _MAX_WORD_LENGTH]
        )
        pairs.append(packed_pairs[find_equal_runs(packed_pairs)[0]])
    pairs = np.concatenate(pairs)
    return _BagsOfWords(
        vocabulary, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
    )


def _log_likelihood_ratios(bags: _BagsOfWords, is_toxic: np.ndarray) -> np.ndarray:
    """Return each word's log-likelihood ratio (LLR) for its group being over three times as common in toxic texts.

    Words are grouped by their most discriminative substring. This pools the forms of an insult, while a harmless word
    that shares part of one stays in a separate group.
    """
    class_counts = [
        np.bincount(
            bags.word[is_toxic[bags.text] == label], minlength=len(bags.vocabulary)
        )
        for label in (True, False)
    ]
    odds = 3 * max(
        (class_counts[0].sum() + 1) / (class_counts[1].sum() + 1),
        is_toxic.sum() / ((~is_toxic).sum() + 1),
    )
    expected_rate = odds / (1 + odds)

    def compute_group_llr(keys: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        group_ids = np.unique(keys, return_inverse=True)[1]
        toxic_counts, clean_counts = (
            np.bincount(group_ids, counts[word_ids]) + 1e-9 for counts in class_counts
        )
        toxic_rate = toxic_counts / (toxic_counts + clean_counts)
        llr = toxic_counts * np.log(toxic_rate / expected_rate) + clean_counts * np.log(
            (1 - toxic_rate + 1e-12) / (1 - expected_rate)
        )
        return (llr * (toxic_rate > expected_rate))[group_ids]

    padded_lengths = (
        np.fromiter(map(len, bags.vocabulary), np.int64, len(bags.vocabulary)) + 2
    )
    chunks = sliding_uint64_view(
        np.frombuffer(b" " + b"  ".join(bags.vocabulary) + b" " * 8, np.uint8)
    )
    best_stems = np.zeros(len(padded_lengths), np.uint64)
    best_llr = np.zeros(len(padded_lengths))
    for length in _STEM_BYTES:
        n_stems = np.maximum(padded_lengths - length + 1, 0)
        stems, word_ids = chunks[
            ranges(lengths_to_offsets(padded_lengths)[:-1], n_stems)
        ] << 64 - 8 * length, lengths_to_run_ids(n_stems)
        stem_llr = compute_group_llr(stems, word_ids)
        best_llr = np.maximum(
            best_llr, run_maxima(stem_llr, lengths_to_offsets(n_stems), 0)
        )
        is_best = (stem_llr == best_llr[word_ids]) & (stem_llr > 0)
        best_stems[word_ids[is_best]] = stems[is_best]
    return compute_group_llr(best_stems, np.arange(len(best_stems)))


def _find_most_toxic_words(
    bags: _BagsOfWords, is_toxic: np.ndarray, word_scores: np.ndarray
) -> np.ndarray:
    """Return the id of the highest-scoring word in each toxic text that has words."""
    text_ids = bags.text[is_toxic[bags.text]]
    word_ids = bags.word[is_toxic[bags.text]]
    return word_ids[
        np.lexsort((-word_scores[word_ids], text_ids))[find_equal_runs(text_ids)[0]]
    ]


def label_sentences(
    documents: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split documents into sentences and derive sentence labels from the document labels.

    All sentences of a clean document are labelled clean. In a toxic document, sentences that contain one of its
    highest-scoring words are labelled toxic and the rest are dropped. A toxic document with no high-scoring word is
    dropped entirely, since it may be mislabelled.
    """
    sentence_lists = pc.split_pattern_regex(documents, _SENTENCE_END_PATTERN)
    sentences = sentence_lists.flatten()
    doc_indices = sentence_lists.value_parent_indices().to_numpy()
    bags = _build_bags_of_words(sentences)
    doc_words = np.sort(doc_indices[bags.text] << 32 | bags.word)
    doc_words = _BagsOfWords(
        bags.vocabulary, *np.divmod(doc_words[find_equal_runs(doc_words)[0]], 1 << 32)
    )
    word_llr = _log_likelihood_ratios(doc_words, is_toxic)[bags.word]
    sentence_llr = run_maxima(
        word_llr,
        lengths_to_offsets(np.bincount(bags.text, minlength=len(sentences))),
        0,
    )
    doc_llr = run_maxima(
        sentence_llr, lengths_to_offsets(sentence_lists.value_lengths().to_numpy()), 0
    )
    has_label = ~is_toxic[doc_indices] | (
        sentence_llr >= np.maximum(doc_llr[doc_indices] / 4, _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return sentences.filter(has_label), is_toxic[doc_indices][has_label]


def _augment_with_insertions(words: list[bytes], n_copies: int) -> list[bytes]:
    """Return copies of words with an inner letter doubled or a random letter inserted, to mimic filter evasion."""
    rng = np.random.default_rng(0)
    return [
        word[:pos]
        + (word[pos : pos + 1] if copy_index % 2 else bytes([rng.integers(97, 123)]))
        + word[pos:]
        for word in words
        if len(word) > 4
        for copy_index, pos in enumerate(rng.integers(1, len(word), n_copies))
    ]


def _split_into_halves(words: list[bytes]) -> list[bytes]:
    """Return both halves of each word. Half an insult is assumed harmless, even if no clean text contains it."""
    halves = (
        half
        for word in words
        for half in (word[: (len(word) + 1) // 2], word[len(word) // 2 :])
    )
    return [half for half in dict.fromkeys(halves) if half not in words]


def train_on_sentences(
    sentences: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> KernelSVM:
    """Alternate between fitting the SVM and using its margins to select witnesses and hard negatives.

    If either class has no words, return an SVM that classifies every word as clean.
    """
    bags = _build_bags_of_words(sentences)
    clean_counts = np.bincount(
        bags.word[~is_toxic[bags.text]], minlength=len(bags.vocabulary)
    )
    if not clean_counts.any() or not is_toxic[bags.text].any():
        return _ALWAYS_CLEAN_SVM
    clean_ids = np.flatnonzero(clean_counts)
    word_scores = _log_likelihood_ratios(bags, is_toxic)
    vocabulary, svm = bags.vocabulary, None
    for _ in range(2):
        if svm:
            word_scores = Landmarks(svm.landmarks).kernel(vocabulary, svm.coefficients)
        witness_ids, n_sentences = np.unique(
            _find_most_toxic_words(bags, is_toxic, word_scores), return_counts=True
        )
        positives = [vocabulary[word_id] for word_id in witness_ids]
        landmarks = [
            positives[index]
            for index in np.argsort(-n_sentences, kind="stable")[
                : config.landmarks // 2
            ]
        ]
        if not svm:
            word_scores = Landmarks(landmarks).nearness(vocabulary)
        hard_negative_ids = clean_ids[
            np.argsort(-word_scores[clean_ids], kind="stable")[: config.negatives]
        ]
        negatives = [vocabulary[word_id] for word_id in hard_negative_ids]
        variants = _augment_with_insertions(landmarks, 16)
        halves = _split_into_halves(landmarks)
        counts = [
            n_sentences,
            np.full(len(variants), 0.25),
            clean_counts[hard_negative_ids],
            np.ones(len(halves)),
        ]
        weights = np.sqrt(np.concatenate(counts))
        negatives = negatives + halves
        labels = np.repeat(
            [1.0, -1.0], [len(positives) + len(variants), len(negatives)]
        )
        landmarks = (landmarks + variants[::2])[: config.landmarks // 2]
        landmarks += (halves[: config.landmarks // 16] + negatives)[
            : config.landmarks // 2
        ]
        svm = train_svm(
            positives + variants + negatives, labels, config.cost * weights, landmarks
        )
    return svm


def train_on_documents(
    documents: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the SVM on sentences, then fit the pooling weights by logistic regression on whole documents.

    The weights are regularized towards max pooling, so the most toxic word determines the score unless the labels
    show that clean texts also use such words.
    """
    svm = train_on_sentences(*label_sentences(documents, is_toxic), config)
    if svm is _ALWAYS_CLEAN_SVM:
        return ToxicityModel(svm)
    clean_fragments = frozenset(ToxicityScorer(svm).broken.numbers).intersection(
        _build_bags_of_words(documents.filter(~is_toxic)).vocabulary
    )
    margins = ToxicityScorer(svm, clean_fragments).worst_margins(documents)
    pooling = np.array(_MAX_POOLING_WEIGHTS)
    hessian_bound = margins.T @ margins / 4 + np.eye(len(pooling))
    for _ in range(1000):
        gradient = (
            margins.T @ (sigmoid(margins @ pooling) - is_toxic)
            + pooling
            - _MAX_POOLING_WEIGHTS
        )
        pooling -= np.linalg.solve(hessian_bound, gradient)
    return ToxicityModel(svm, tuple(pooling), clean_fragments)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels and labels with no matching document are ignored. A document with conflicting labels counts as toxic.
    """
    matched_labels = labels.select("doc_id", "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = aggregate_by(matched_labels, ["doc_id"], toxic="max(int(toxic))")

    def sample_class(label: int) -> DataFrame:
        sampled_labels = (
            doc_labels.filter(f"toxic = {label}")
            .orderBy(xxhash64("doc_id"))
            .limit(config.most_texts)
        )
        class_docs = semi_join_docs(select_texts(docs), sampled_labels)
        sampled_docs = sample_training_data(
            class_docs, config.most_texts, config.most_texts, config.most_bytes
        )
        return sampled_docs.withColumn("toxic", lit(label == 1))

    def fit(table: pa.Table) -> tuple:
        svm, *rest = train_on_documents(
            table["text"].combine_chunks(), table["toxic"].to_numpy(), config
        )
        return tuple(svm), *rest

    svm_fields, pooling, clean_fragments = fit_on_executor(
        union_tables(map_concurrently(docs.sparkSession, sample_class, (0, 1))), fit
    )
    return ToxicityModel(KernelSVM(*svm_fields), pooling, clean_fragments)


def _generate_word_variants(words: list[str]) -> list[bytes]:
    """Return a token's words, their concatenation, and variants of those with repeated letters collapsed.

    Long variants are split into overlapping chunks.
    """
    words = [*words, "".join(words)] if len(words) > 1 else words
    collapsed = [
        _REPEATED_LETTER_PATTERN.sub(replacement, word)
        for word in filter(_REPEATED_LETTER_PATTERN.search, words)
        for replacement in _REPEAT_REPLACEMENTS
    ]
    stride = _MAX_WORD_LENGTH // 2
    return [
        word[start : start + _MAX_WORD_LENGTH]
        for word in map(str.encode, words + collapsed)
        for start in range(0, max(len(word) - stride, 1), stride)
    ]


class ToxicityScorer:
    """Applies an SVM to batches of texts, evaluating the kernel once per distinct token.

    Consecutive tokens that spell a toxic landmark are scored as that word, unless all are in ``clean_fragments``.
    """

    def __init__(
        self, svm: KernelSVM, clean_fragments: frozenset[bytes] = frozenset()
    ) -> None:
        self.machine = svm
        self.landmarks = Landmarks(svm.landmarks)
        self.known = HashCache(np.uint64)
        margins = self._margins(svm.landmarks)
        self.broken = WordFragmentIndex(
            list(compress(svm.landmarks, margins > 0)), clean_fragments
        )
        self.insult_margins = margins[margins > 0]

    def _margins(self, words: list[bytes]) -> np.ndarray:
        return (
            self.landmarks.kernel(words, self.machine.coefficients) + self.machine.bias
        )

    def _judge(self, tokens: list[str]) -> np.ndarray:
        """Return each token's maximum margin and fragment id, packed into 64 bits."""
        token_words = [_ALPHANUMERIC_PATTERN.findall(token.lower()) for token in tokens]
        variants = list(map(_generate_word_variants, token_words))
        scores = np.empty(len(tokens), _WORD_SCORE_DTYPE)
        margins = self._margins([word for words in variants for word in words])
        scores["margin"] = run_maxima(
            margins, lengths_to_offsets(np.fromiter(map(len, variants), np.int64)), -1
        )
        scores["fragment"] = [
            self.broken.numbers.get("".join(words).encode(), 0) for words in token_words
        ]
        return scores.view(np.uint64)

    def worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the top three margins of distinct words, clipped below at -1, and a constant 1."""
        top_margins = np.ones((len(texts), 4))
        for rows in slice_rows_by_bytes(texts, 2 << 20):
            if not self.known.room:
                self.known = HashCache(np.uint64)
            tokens = split_on_whitespace(texts[rows], join_letters=True)
            scores = self.known.recall(
                tokens.hashes, lambda indices: self._judge(tokens.strings(indices))
            ).view(_WORD_SCORE_DTYPE)
            margins = scores["margin"].copy()
            for positions, insult_ids in self.broken.find(
                scores["fragment"], tokens.word_offsets
            ):
                margins[positions] = np.maximum(
                    margins[positions], self.insult_margins[insult_ids]
                )
            for rank in range(3):
                top_margins[rows, rank] = max_margins = np.maximum(
                    run_maxima(margins, tokens.word_offsets, -1), -1
                )
                margins[margins >= np.repeat(max_margins - 1e-4, tokens.counts)] = -1
        return top_margins


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column with the toxicity score, from 0 to 1, of each row's full ``text``."""
    get_scorer = cache_per_worker(
        spark, lambda: ToxicityScorer(model.machine, model.everyday)
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(get_scorer().worst_margins(texts) @ model.pooling).round(4)
        )

    return score(sanitize_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each row.

    Scoring is case-insensitive. Letters separated by spaces or punctuation are also scored as one word, repeated
    letters are collapsed, and insults split by whitespace are reassembled. Null, empty and wordless texts get the same
    score as the cleanest texts. Rows are scored independently, so duplicate rows produce duplicate results and null
    ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", toxicity(docs.sparkSession, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_toxicity`` predicts 0. Columns are unchanged and no shuffle is needed."""
    return docs.filter(toxicity(docs.sparkSession, model) < threshold)
