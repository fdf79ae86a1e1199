"""Exact deduplication as a stateful streaming query, using only Spark SQL.

The files of a Parquet table are read as a stream. For each digest, non-expiring state in RocksDB stores the smallest
``doc_id`` seen, the *locator* of its text (file path and row index) and a count. Texts are excluded from both the
state and its shuffle. When a digest occurs more than once, the texts are fetched by locator and compared in full,
so a hash collision cannot drop a document.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.sql import aggregate_by
from calmroads.llm.corpus import group_totals, join_totals, semi_join_docs, with_totals
from calmroads.runtime import materialize, materialize_as_parquet
from calmroads.sources.tables import as_glob

# Collapse each run of whitespace to one space. The pattern skips single spaces, which need no replacement.
_NORMALISED_TEXT_EXPR = r"regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))', ' ')"
_ROW_LOCATOR_COLUMNS = ["file", "row"]
_LOG_SCHEMA = "digest string, doc_id bigint, file string, row bigint, n_seen bigint"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "192",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _select_with_row_locator(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "_metadata.file_path AS file",
        "_metadata.row_index AS row",
        "text",
    ).filter("doc_id IS NOT NULL")


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates the append-only Parquet table at ``source``, storing state in ``folder``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The smallest
    ID among duplicates is kept, regardless of arrival order. ``digest`` is a SQL template for the state key.

    Null text is treated as empty. Rows with a null ID are dropped. Repeated rows each get a decision, and only the
    first in file order is kept. Other columns are ignored, and an empty table returns no rows.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: str = "sha2({}, 256)"

    def catch_up(self, bytes_per_batch: int = 256 << 30) -> None:
        """Ingest the files added since the last call, resuming from the checkpoint."""
        parent, _, name = as_glob(self.source.rstrip("/")).rpartition("/")
        reader = self.spark.readStream.schema(self._table().schema).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # Include files of any age. The path must be a glob pattern for a single-file source to work.
        new_docs = _select_with_row_locator(
            reader.option("maxFileAge", "36500d").parquet(f"{parent}/{{{name}}}")
        )
        doc_digests = new_docs.selectExpr(
            f"{self.digest.format(_NORMALISED_TEXT_EXPR)} AS digest",
            "doc_id",
            *_ROW_LOCATOR_COLUMNS,
        )
        state = aggregate_by(
            doc_digests,
            ["digest"],
            keeper="min(struct(doc_id, file, row))",
            n_seen="count(*)",
        )
        log_entries = state.select("digest", "keeper.*", "n_seen").unionByName(
            doc_digests, allowMissingColumns=True
        )
        writer = log_entries.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state"
        )
        self._append(
            self.spark.range(0).selectExpr(
                f"inline(CAST(NULL AS array<struct<{_LOG_SCHEMA}>>))"
            )
        )
        with _temporary_conf(self.spark, _ROCKSDB_STATE_CONFIG):
            query = (
                writer.foreachBatch(lambda batch, _: self._append(batch))
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def decisions(self) -> DataFrame:
        """Return one row per ingested document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{as_glob(self.folder)}/log")
        # Deduplicate, since a micro-batch retried after a failure appends its entries twice.
        doc_digests = log.filter("n_seen IS NULL").drop("n_seen").distinct()
        canonical_locators = aggregate_by(
            log.filter("n_seen > 1"),
            ["digest"],
            keeper="max_by(struct(file, row), n_seen)",
        )
        duplicate_digests = group_totals(doc_digests, ["digest"]).join(
            canonical_locators, "digest"
        )
        groups = self._compare_bytes(
            materialize(join_totals(doc_digests, duplicate_digests, ["digest"]))
        )
        return doc_digests.join(groups, _ROW_LOCATOR_COLUMNS, "left").selectExpr(
            "doc_id",
            "coalesce(first.doc_id, doc_id) AS keep_id",
            "coalesce(group_size, 1L) AS group_size",
            "coalesce(first.file = file AND first.row = row, true) AS kept",
            "digest",
        )

    def _compare_bytes(self, candidates: DataFrame) -> DataFrame:
        """Return the ``first`` row and ``group_size`` per candidate, grouping hash collisions by their full text."""
        candidate_docs = semi_join_docs(
            _select_with_row_locator(self._table()), candidates
        ).join(candidates.drop("doc_id"), _ROW_LOCATOR_COLUMNS)
        columns = ["digest", "doc_id", *_ROW_LOCATOR_COLUMNS]
        texts = candidate_docs.selectExpr(
            *columns,
            "keeper = struct(file, row) AS is_keeper",
            f"{_NORMALISED_TEXT_EXPR} AS text",
        )
        texts = materialize_as_parquet(self.spark, texts)
        canonical_texts = texts.filter("is_keeper").selectExpr(
            "digest", "text AS original"
        )
        text_pairs = join_totals(
            texts,
            group_totals(texts, ["digest"]).join(canonical_texts, "digest"),
            ["digest"],
        )
        variants = materialize(
            text_pairs.selectExpr(
                *columns, "IF(text = original, array(), array(text)) AS variant"
            )
        )
        aggregations = {
            "first": "min(struct(doc_id, file, row))",
            "group_size": "count(*)",
        }
        return with_totals(variants, ["digest", "variant"], **aggregations).select(
            *_ROW_LOCATOR_COLUMNS, *aggregations
        )

    def _table(self) -> DataFrame:
        return self.spark.read.parquet(as_glob(self.source))

    def _append(self, log_entries: DataFrame) -> None:
        """Append the ingested rows (with null ``n_seen``) and the state entries they updated to the log."""
        log_entries.write.mode("append").parquet(f"{self.folder}/log")
