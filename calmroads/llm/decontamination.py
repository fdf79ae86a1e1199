"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents are split into overlapping passages and items into *queries* of bounded length, all weighted by TF-IDF over
the whole corpus. A randomised SVD of the queries and passages defines the latent space, in which every passage is
compared with every query by cosine similarity. Candidates are verified by a word-level longest common subsequence
(LCS), with a lower threshold if the item's answer is also present.

Large benchmarks are split into blocks, each with its own latent space, so that memory use and recall do not depend on
benchmark size. Several blocks share one corpus scan, in which each passage is extracted and weighted once.

Questions too short for retrieval use exact matching instead, and match only if their answer appears nearby.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from calmroads.functions.sql import aggregate_by
from calmroads.llm.arrays import (
    to_list_array,
    hash_runs,
    mix_hash,
    combine_hash,
    lengths_to_offsets,
)
from calmroads.llm.corpus import (
    deduplicate_by_doc_id,
    select_texts,
    sanitize_text,
    anti_join_docs,
)
from calmroads.llm.latent_space import (
    SPARSE_ROW_SCHEMA,
    N_TERMS,
    PASSAGE_WORDS,
    split_passages,
    project,
    randomised_svd,
    compute_term_statistics,
    hashes_to_terms,
    tf_idf,
)
from calmroads.llm.text import Words, split_batches, split_lowercase_words
from calmroads.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

QUERY_WORDS = 2 * PASSAGE_WORDS
_N_COMMON_TERMS = 4096
_FALLBACK_ANSWER_WORDS = 4
_LATENT = "latent"
_EXACT = "exact"
_LEFT_OUT = "left out"
_QUERY_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": pa.list_(pa.int64()),
        "answer": pa.list_(pa.int64()),
        "method": pa.string(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "answer_found": pa.bool_(),
        "first_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class RetrievalConfig:
    """Configuration for the contamination search.

    A passage is a candidate if its cosine similarity to a query is at least ``min_cosine`` times the maximum their
    lengths allow. It is a match if the LCS covers at least ``min_overlap`` of the query's words, weighted by IDF, or
    ``min_overlap_with_answer`` if the answer is present. Each latent space has ``rank`` dimensions and is fitted on
    about ``block_queries`` queries and a sample of about ``fit_passages`` passages, then used to search all passages.
    Each corpus scan searches ``blocks_per_pass`` spaces, each of which uses up to 15 MB of task memory with the
    default settings.

    A question that reaches ``min_item_words`` words only when combined with its answer matches if both appear
    verbatim, at most one passage apart. Each scan handles about ``block_phrases`` such items. Shorter items cannot be
    distinguished from chance matches. These and items without a question are skipped, and their count is logged as a
    warning.
    """

    rank: int = 128
    block_queries: int = 256
    fit_passages: int = 30_000
    min_cosine: float = 0.4
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_item_words: int = 6
    blocks_per_pass: int = 8
    block_phrases: int = 20_000


class _QueryBlock(NamedTuple):
    """A block of queries. Words and answers are arrays of hashes."""

    item_ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]


def _split_hashes_by_text(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes.view(np.int64), words.word_offsets[1:-1])


def _build_item_queries(
    words: np.ndarray, answer: np.ndarray, min_words: int
) -> list[dict]:
    if len(words) < min_words:
        method = (
            _EXACT
            if len(words) and len(words) + len(answer) >= min_words
            else _LEFT_OUT
        )
        return [{"words": words, "answer": answer, "method": method}]
    return [
        {
            "words": chunk,
            "answer": answer if len(answer) else words[-_FALLBACK_ANSWER_WORDS:],
            "method": _LATENT,
        }
        for chunk in np.array_split(words, math.ceil(len(words) / QUERY_WORDS))
    ]


def _build_query_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashed_columns = (
            _split_hashes_by_text(split_lowercase_words(batch[name]))
            for name in ("text", "answer")
        )
        queries = [
            {"item_id": item_id, **query}
            for item_id, words, answer in zip(
                batch["item_id"].to_pylist(), *hashed_columns
            )
            for query in _build_item_queries(words, answer, min_words)
        ]
        yield pa.RecordBatch.from_pylist(queries, _QUERY_SCHEMA)


def _build_query_table(benchmark: DataFrame, retrieval: RetrievalConfig) -> DataFrame:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    build_queries = partial(_build_query_batches, max(retrieval.min_item_words, 1))
    return materialize(
        items.mapInArrow(build_queries, from_arrow_schema(_QUERY_SCHEMA)).distinct()
    )


def _iter_query_blocks(queries: DataFrame, n_blocks: int) -> Iterator[_QueryBlock]:
    for block in range(n_blocks):
        rows = queries.where(
            f"pmod(xxhash64(item_id, words, answer), {n_blocks}) = {block}"
        ).collect()
        if rows := sorted(rows, key=lambda row: row.words):
            hashes = (
                [np.array(row[name]).view(np.uint64) for row in rows]
                for name in ("words", "answer")
            )
            yield _QueryBlock([row.item_id for row in rows], *hashes)


def _to_sparse_rows(columns: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    nonzero = (columns > 0) & (weights > 0)
    offsets = lengths_to_offsets(nonzero.sum(axis=1))
    return pa.record_batch(
        {
            "columns": to_list_array(columns[nonzero], offsets),
            "weights": to_list_array(weights[nonzero], offsets),
        }
    )


def _sample_passages(
    share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms, text_idx, first_word = split_passages(
            split_lowercase_words(batch["text"])
        )
        uniform_draws = (
            combine_hash(
                mix_hash(batch["doc_id"].to_numpy().view(np.uint64))[text_idx],
                first_word,
            )
            / 2.0**64
        )
        sampled = terms[uniform_draws <= share]
        yield pa.record_batch(
            {
                "terms": to_list_array(
                    sampled.ravel(), np.arange(len(sampled) + 1) * PASSAGE_WORDS
                )
            }
        )


def _build_term_column_lookup(known: np.ndarray) -> np.ndarray:
    """Map each term to its column index in the ``known`` vocabulary, or to 0 if it is out of vocabulary."""
    term_to_column = np.zeros(N_TERMS, np.int32)
    term_to_column[known] = np.arange(len(known))
    return term_to_column


def _vectorize_sample(
    shared_idf: Broadcast,
    known: np.ndarray,
    scale: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    idf = shared_idf.value.astype(np.float32)
    term_to_column = _build_term_column_lookup(known)
    for batch in batches:
        terms, weights = tf_idf(
            batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS), idf
        )
        yield _to_sparse_rows(term_to_column[terms], weights * np.float32(scale))


def weighted_lcs(query: np.ndarray, weights: np.ndarray, region: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of ``query`` and ``region``."""
    matches = query[:, None] == region
    is_present = matches.any(axis=1)
    scores = np.zeros(len(region) + 1)
    for gains in matches[is_present] * weights[is_present, None]:
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], scores[:-1] + gains))
    return scores[-1]


def _verify_candidate(
    query: np.ndarray,
    answer: np.ndarray,
    text: np.ndarray,
    first_word: int,
    idf: np.ndarray,
    retrieval: RetrievalConfig,
) -> tuple[float, bool] | None:
    """Return ``(overlap, answer_found)`` if the words around a passage match the query, otherwise None."""
    start = max(first_word - len(query), 0)
    end = first_word + PASSAGE_WORDS + len(query)
    weights = idf[hashes_to_terms(query)].astype(float)
    min_threshold = min(retrieval.min_overlap, retrieval.min_overlap_with_answer)
    if (
        weights @ (query[:, None] == text[start:end]).any(axis=1)
        < min_threshold * weights.sum()
    ):
        return None
    overlap = round(weighted_lcs(query, weights, text[start:end]) / weights.sum(), 6)
    answer_found = (
        answer.tobytes() in text[start : end + PASSAGE_WORDS + len(answer)].tobytes()
    )
    return (
        (overlap, answer_found)
        if overlap >= (min_threshold if answer_found else retrieval.min_overlap)
        else None
    )


def _search_latent_matches(
    shared_idf: Broadcast,
    spaces: Sequence[Broadcast],
    retrieval: RetrievalConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    idf = shared_idf.value.astype(np.float32)
    blocks = [
        (_build_term_column_lookup(vocabulary), *rest)
        for vocabulary, *rest in (space.value for space in spaces)
    ]
    for batch in split_batches(batches):
        words = split_lowercase_words(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        passages, matches = split_passages(words), []
        terms, weights = tf_idf(passages.terms, idf)
        for (
            term_to_column,
            basis,
            query_vectors,
            thresholds,
            item_ids,
            queries,
            answers,
        ) in blocks:
            cosines = (
                project(term_to_column.take(terms), weights, basis) @ query_vectors.T
            )
            for passage_idx, query_idx in zip(
                *np.divmod(np.flatnonzero(cosines >= thresholds), len(queries))
            ):
                text_idx = passages.text[passage_idx]
                first_word = passages.first_word[passage_idx]
                hashes = words.hashes[
                    words.word_offsets[text_idx] : words.word_offsets[text_idx + 1]
                ]
                if match := _verify_candidate(
                    queries[query_idx],
                    answers[query_idx],
                    hashes,
                    first_word,
                    idf,
                    retrieval,
                ):
                    cosine = min(round(float(cosines[passage_idx, query_idx]), 3), 1.0)
                    matches.append(
                        (
                            doc_ids[text_idx],
                            item_ids[query_idx],
                            match[0],
                            cosine,
                            match[1],
                            first_word,
                        )
                    )
        if matches:
            yield pa.record_batch(
                [list(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
            )


def _find_phrase_positions(
    words: Words, candidate_starts: np.ndarray, phrase_hashes: np.ndarray, length: int
) -> Iterator[tuple]:
    """Return the text index, first word position and hash of each ``length``-word n-gram found in ``phrase_hashes``."""
    text_idx = np.searchsorted(words.word_offsets, candidate_starts, "right") - 1
    within_text = candidate_starts + length <= words.word_offsets[text_idx + 1]
    text_idx = text_idx[within_text]
    starts = candidate_starts[within_text]
    hashes = hash_runs(words.hashes, starts, np.full(len(starts), length))
    is_match = np.isin(hashes, phrase_hashes)
    return zip(
        text_idx[is_match],
        (starts - words.word_offsets[text_idx])[is_match],
        hashes[is_match],
    )


def _search_exact_matches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, questions, answers = block.value
    question_words = np.concatenate(questions)
    lengths = np.array([len(question) for question in questions])
    starts = lengths_to_offsets(lengths)[:-1]
    phrase_hashes = hash_runs(question_words, starts, lengths)
    items_by_phrase = defaultdict(list)
    for phrase_hash, item_id, answer in zip(phrase_hashes, item_ids, answers):
        items_by_phrase[phrase_hash].append(
            (item_id, answer.tobytes(), PASSAGE_WORDS + len(answer))
        )
    for batch in split_batches(batches):
        words, doc_ids, matches = (
            split_lowercase_words(batch["text"]),
            batch["doc_id"].to_numpy(),
            [],
        )
        candidate_starts = np.flatnonzero(np.isin(words.hashes, question_words[starts]))
        for length in np.unique(lengths):
            for text_idx, first_word, phrase_hash in _find_phrase_positions(
                words, candidate_starts, phrase_hashes, length
            ):
                hashes = words.hashes[
                    words.word_offsets[text_idx] : words.word_offsets[text_idx + 1]
                ]
                before = hashes[:first_word]
                after = hashes[first_word + length :]
                for item_id, answer, window_size in items_by_phrase[phrase_hash]:
                    if (
                        answer in after[:window_size].tobytes()
                        or answer in before[-window_size:].tobytes()
                    ):
                        matches.append(
                            (doc_ids[text_idx], item_id, 1.0, None, True, first_word)
                        )
        if matches:
            yield pa.record_batch(
                [list(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
            )


def _find_exact_matches(corpus: DataFrame, queries: _QueryBlock) -> DataFrame:
    """Find verbatim occurrences of short questions near their answers in a single corpus scan."""
    block = corpus.sparkSession.sparkContext.broadcast(tuple(queries))
    matches = materialize(
        corpus.mapInArrow(
            partial(_search_exact_matches, block), from_arrow_schema(_MATCH_SCHEMA)
        )
    )
    block.unpersist()
    return matches


class _CorpusIndex:
    """Corpus term statistics and the passage sample used to fit latent spaces."""

    def __init__(self, corpus: DataFrame, retrieval: RetrievalConfig) -> None:
        self.corpus, self.retrieval = corpus, retrieval
        n_passages, self.idf, self.common_terms = compute_term_statistics(
            corpus, _N_COMMON_TERMS
        )
        self.shared_idf = corpus.sparkSession.sparkContext.broadcast(self.idf)
        # Sample documents first to avoid tokenizing most of them again.
        passage_fraction = retrieval.fit_passages / max(
            n_passages, retrieval.fit_passages
        )
        doc_fraction = min(1.0, 8 * passage_fraction)
        sampled_docs = corpus.where(
            f"shiftrightunsigned(xxhash64(doc_id), 1) <= {doc_fraction * 2.0**63:e}"
        )
        self.sample = materialize(
            sampled_docs.mapInArrow(
                partial(_sample_passages, passage_fraction / doc_fraction),
                "terms array<int>",
            )
        )
        self.n_sampled = max(passage_fraction * n_passages, 1)

    def fit_space(self, queries: _QueryBlock) -> Broadcast:
        """Fit a block's latent space and broadcast its vocabulary, basis, query vectors, thresholds and queries."""
        spark = self.corpus.sparkSession
        padded = [
            np.pad(hashes_to_terms(words), (0, QUERY_WORDS - len(words)))
            for words in queries.words
        ]
        terms, weights = tf_idf(np.array(padded), self.idf)
        # The vocabulary is the query terms plus the common terms. Other terms only contribute to a passage's norm.
        vocabulary = np.union1d(np.append(terms, 0), self.common_terms)
        columns = np.searchsorted(vocabulary, terms).astype(np.int32)

        # Cap the sample's total weight at that of the queries, so the corpus's main topics do not dominate the SVD.
        scale = math.sqrt(min(len(terms) / self.n_sampled, 0.01))
        sample_rows = self.sample.mapInArrow(
            partial(_vectorize_sample, self.shared_idf, vocabulary, scale),
            SPARSE_ROW_SCHEMA,
        )
        query_rows = spark.createDataFrame(
            pa.table(_to_sparse_rows(columns, weights)), SPARSE_ROW_SCHEMA
        )
        basis = randomised_svd(
            materialize(sample_rows.unionByName(query_rows)),
            len(vocabulary),
            self.retrieval.rank,
        )
        # Divide by the squared norm of each query's projection so that cosines are comparable across queries.
        projections = project(columns, weights, basis)
        query_vectors = projections / np.maximum(
            np.square(projections).sum(axis=1, keepdims=True), 1e-9
        )
        length_ratios = (
            np.array([len(words) for words in queries.words], np.float32)
            / PASSAGE_WORDS
        )
        thresholds = self.retrieval.min_cosine * np.sqrt(
            np.minimum(length_ratios, 1 / length_ratios)
        )
        return spark.sparkContext.broadcast(
            (vocabulary, basis, query_vectors, thresholds, *queries)
        )

    def search(self, spaces: Sequence[Broadcast]) -> DataFrame:
        """Return the verified matches for the queries in ``spaces`` using a single corpus scan."""
        search_batches = partial(
            _search_latent_matches, self.shared_idf, spaces, self.retrieval
        )
        matches = materialize(
            self.corpus.mapInArrow(search_batches, from_arrow_schema(_MATCH_SCHEMA))
        )
        for space in spaces:
            space.unpersist()
        return matches


def _find_matches(
    corpus: DataFrame, benchmark: DataFrame, retrieval: RetrievalConfig
) -> DataFrame:
    queries = _build_query_table(benchmark, retrieval)
    counts = defaultdict(int, queries.groupBy("method").count().collect())
    if counts[_LEFT_OUT]:
        logging.getLogger(__name__).warning(
            "%d benchmark items are too short to be searched for", counts[_LEFT_OUT]
        )

    def iter_blocks(method: str, block_size: int) -> Iterator[_QueryBlock]:
        return _iter_query_blocks(
            queries.where(col("method") == method),
            math.ceil(counts[method] / block_size),
        )

    index = _CorpusIndex(corpus, retrieval)
    spaces = map(index.fit_space, iter_blocks(_LATENT, retrieval.block_queries))
    match_dfs = chain(
        map(index.search, batched(spaces, retrieval.blocks_per_pass)),
        map(
            partial(_find_exact_matches, corpus),
            iter_blocks(_EXACT, retrieval.block_phrases),
        ),
    )
    return reduce(
        DataFrame.unionByName,
        match_dfs,
        corpus.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table()),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best match (nulls if none).

    A match consists of ``item_id``, ``overlap``, the latent ``cosine``, ``answer_found`` and the ``first_word`` of the
    passage. Ties are broken by smallest item ID, then earliest position. ``benchmark`` has ``item_id``, ``text`` and
    optionally ``answer``, which defaults to the item's last four words. For exact matches of short questions,
    ``cosine`` is null and ``first_word`` is the position of the question itself.

    Null and empty texts are clean, and null and empty items never match. Rows with a null ID are dropped, and rows
    with the same ID are deduplicated. Other columns are ignored. An empty benchmark marks every document as clean,
    and an empty corpus returns no rows.
    """
    corpus = deduplicate_by_doc_id(select_texts(docs))
    best_matches = aggregate_by(
        _find_matches(corpus, benchmark, retrieval),
        ["doc_id"],
        n_items="count(DISTINCT struct(item_id))",
        best=f"min_by(struct({', '.join(_MATCH_SCHEMA.names[1:])}), struct(-overlap, item_id, first_word))",
    )
    report = corpus.select("doc_id").join(best_matches, "doc_id", "left")
    return report.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, with their columns unchanged."""
    corpus = deduplicate_by_doc_id(docs)
    return anti_join_docs(
        corpus, _find_matches(select_texts(corpus), benchmark, retrieval)
    )
