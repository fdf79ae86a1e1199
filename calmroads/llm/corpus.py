"""DataFrame helpers shared by the operators: reading tables, deduplicating document IDs and joining on skewed keys."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from calmroads.functions.sql import aggregate_by
from calmroads.operators import totals
from calmroads.runtime import materialize_distinct_keys
from calmroads.sources.tables import as_glob

# Salt hot keys by document ID to spread them across tasks.
group_totals = partial(totals.group_totals, member="doc_id")
join_totals = partial(totals.join_totals, member="doc_id")
with_totals = partial(totals.with_totals, member="doc_id")

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    Spark's default batch of 10,000 rows is tens of megabytes of documents, and each running task holds several copies
    of it off-heap. Batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a table in ``data_dir``."""
    return spark.read.parquet(as_glob(table_path(data_dir, table)))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null ID are dropped. Among rows with the same ID, the one whose text sorts last is kept.
    IDs are checked for duplicates first, so that texts are shuffled only when necessary.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if (
        aggregate_by(docs_with_id, ["doc_id"], n_rows="count(*)")
        .filter("n_rows > 1")
        .count()
        == 0
    ):
        return docs_with_id
    sort_key = struct(sanitize_text(), to_json(struct("*")))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("winner"))
        .select("winner.*")
    )


def semi_join_docs(docs: DataFrame, included_docs: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``included_docs``."""
    return docs.join(
        materialize_distinct_keys(included_docs.select("doc_id")), "doc_id", "left_semi"
    )


def anti_join_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_docs``, with their columns unchanged."""
    excluded_ids = materialize_distinct_keys(
        excluded_docs.selectExpr("doc_id AS rejected_id")
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["rejected_id"], "left_anti"
    )
