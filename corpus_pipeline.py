"""Pipeline that turns raw documents into a token ID store for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains ``labels`` and
``benchmark``. Every stage except the last returns rows of ``docs`` with the input schema preserved. Null text is
treated as empty, and empty input produces empty output. Stages that pass text to Python workers each call
``limit_arrow_batch_size``, since any stage can be run independently.
"""

from pyspark.sql import DataFrame, SparkSession

from calmroads.llm.corpus import read_corpus_table, limit_arrow_batch_size
from calmroads.llm.decontamination import drop_contaminated
from calmroads.llm.mixing import mix_documents
from calmroads.llm.near_dedup import drop_near_duplicates
from calmroads.llm.queries import compute_stored_token_checksums, read_training_labels
from calmroads.llm.toxicity import drop_toxic, fit_toxicity
from calmroads.runtime import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier and drop toxic documents. Keeps empty texts, and all rows if there are no labels."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Empty texts form one cluster, and null IDs are dropped."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts are kept, and rows are deduplicated by ID."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null is treated as a separate source."""
    return mix_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs for every row, including duplicates, and return each row's store offset, length and checksum."""
    limit_arrow_batch_size(spark)
    return compute_stored_token_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(spark, stage(spark, docs, sf_dir))
    return docs
