"""Storage for Simple-8b encoded token ids, sorted by ascending ``doc_id``.

A store is a directory of two Parquet tables, so Spark's commit protocol protects it against executor loss on any file
system, and any Parquet reader can access the packed words.

``shards/`` has one file per ``doc_id`` range, with one row per *segment* of consecutive documents: ``shard``,
``shard_offset`` (the segment's token offset within the shard), ``doc_ids``, ``doc_lengths``, and the little-endian
``words``, ``block_offsets`` and ``escapes`` of ``calmroads.llm.simple8b``. ``manifest/`` is written last and has one
row per ``shard`` with ``shard_start`` (the token count of all preceding shards) and ``n_tokens``.
"""

import math
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.llm.arrays import to_list_array, lengths_to_offsets
from calmroads.llm.corpus import select_texts
from calmroads.llm.memo import cache_per_worker
from calmroads.llm.simple8b import PackedValues, pack, unpack
from calmroads.llm.text import split_batches
from calmroads.llm.tokenizing import TokenEncoder, supports_per_word_encoding
from calmroads.runtime import broadcast_if_small, register_pickle_by_value
from calmroads.sources.tables import as_glob

register_pickle_by_value(__name__)

_SEGMENT_SCHEMA = (
    "shard int, shard_offset bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "words binary, block_offsets array<bigint>, escapes array<bigint>"
)
_MANIFEST_SCHEMA = "shard int, n_tokens bigint, shard_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SEGMENT_BYTES = 2 << 20
# Rows are large and already compressed, so the writer must check the page size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encode_shard(
    encoder: Callable[[], TokenEncoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    shard_offset = 0
    for batch in split_batches(batches, _SEGMENT_BYTES):
        ids, offsets = encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        packed = pack(ids)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "shard_offset": [shard_offset],
                "doc_ids": _to_single_row_list(batch["doc_id"]),
                "doc_lengths": _to_single_row_list(np.diff(offsets) + 1),
                "words": [packed.words.tobytes()],
                "block_offsets": _to_single_row_list(packed.block_offsets),
                "escapes": _to_single_row_list(packed.escapes),
            }
        )
        shard_offset += len(ids)


def _to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        lengths, block_offsets, escapes = (
            segment[name].values.to_numpy()
            for name in ("doc_lengths", "block_offsets", "escapes")
        )
        ids = unpack(
            PackedValues(
                np.frombuffer(segment["words"].as_buffer(), "<u8"),
                block_offsets,
                escapes,
            )
        )
        offsets = lengths_to_offsets(lengths)
        if len(ids) != offsets[-1]:
            raise ValueError(
                f"a segment of shard {segment['shard']} holds {len(ids)} ids instead of {offsets[-1]}"
            )
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids.astype("<u4")),
        ]
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["shard_start"].as_py()
                + segment["shard_offset"].as_py()
                + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{as_glob(path)}/shards")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    docs_per_shard: int = 8192,
) -> None:
    """Tokenize each text, append ``end_id``, and write a store to ``path``, which must not already contain one.

    Rows are not deduplicated, so a document upsampled by mixing is stored once per copy. Rows with the same id are
    ordered by text, and null ids sort first. A null or empty text is encoded as just ``end_id``. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs)
    tokenizer_json = Path(tokenizer_file or default_tokenizer_path()).read_text("utf-8")
    encoder_args = spark.sparkContext.broadcast(
        (tokenizer_json, supports_per_word_encoding(tokenizer_json))
    )
    n_shards = max(
        math.ceil(corpus.count() / docs_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    sorted_docs = corpus.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoder = cache_per_worker(spark, lambda: TokenEncoder(*encoder_args.value))
    segments = sorted_docs.mapInArrow(
        partial(_encode_shard, encoder, end_id), _SEGMENT_SCHEMA
    )
    segments.write.options(**_WRITER_OPTIONS).parquet(f"{path}/shards")

    doc_lengths = _read_segments(spark, path).selectExpr(
        "shard", "explode(doc_lengths) AS length"
    )
    shard_sizes = aggregate_by(doc_lengths, ["shard"], n_tokens="sum(length)")
    with_derived_columns(
        shard_sizes, shard_start="sum(n_tokens) OVER (ORDER BY shard) - n_tokens"
    ).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{as_glob(path)}/manifest")
        .select("shard", "shard_start")
    )
    segments = _read_segments(spark, path).join(
        broadcast_if_small(manifest, manifest.count()), "shard"
    )
    return segments.mapInArrow(_decode_segments, _DOCUMENT_SCHEMA)
