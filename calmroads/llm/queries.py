"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text) as ``NAME.parquet``. Jobs that persist data write to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.sql import with_derived_columns
from calmroads.llm.corpus import read_corpus_table, table_path
from calmroads.llm.decontamination import find_contamination
from calmroads.llm.exact_dedup import ExactDeduplicator
from calmroads.llm.license_rules import BASE_PRIORITY
from calmroads.llm.licenses import scan_licenses
from calmroads.llm.mixing import sample_mixture
from calmroads.llm.near_dedup import cluster_near_duplicates
from calmroads.llm.quality import fit_quality, score_quality
from calmroads.llm.sentence_spans import remove_repeated_sentences
from calmroads.llm.suffix_array import remove_repeated_bytes
from calmroads.llm.token_store import read_tokens, write_tokens
from calmroads.llm.toxicity import fit_toxicity, score_toxicity
from calmroads.runtime import new_run_dir

# Hold out a quarter of the labels from training so that classifiers can be evaluated on them.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 4 = 2"


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover literal mentions of the MIT, Apache and GPL
    families, regardless of context. ``labels`` adds the matches of the other rules, and ``score`` is the highest
    confidence among unsuppressed detections.
    """
    scanned = with_derived_columns(
        scan_licenses(read_corpus_table(spark, data_dir)),
        base=f"filter(detections, found -> found.priority = {BASE_PRIORITY})",
        standing="filter(detections, found -> NOT found.suppressed)",
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, standing.label)), ',') AS labels",
        "coalesce(array_max(standing.confidence), 0D) AS score",
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    deduplicated = remove_repeated_sentences(read_corpus_table(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(removed)) AS n_spans", "text"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or paraphrased, and which item."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 100-byte substrings seen earlier, and a digest of the rest."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def compute_stored_token_checksums(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to a new store, and read back each document's offset, length and checksum."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_tokens(docs.sparkSession, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all token ids with Simple-8b encoding, then read them back and summarise each document."""
    return compute_stored_token_checksums(read_corpus_table(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after normalising whitespace."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), new_run_dir(spark, "exact-dedup")
    )
    deduplicator.catch_up()
    return deduplicator.decisions().withColumnRenamed("digest", "text_sha256")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, using temperature sampling to weight the sources more evenly."""
    return sample_mixture(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether to keep it, with a model trained without labels."""
    docs = read_corpus_table(spark, data_dir)
    return score_quality(docs, fit_quality(docs))
