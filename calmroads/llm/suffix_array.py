"""Exact substring deduplication with a distributed sparse suffix array.

Sampled splitters range-partition the suffixes by their leading bytes, each bucket is sorted by multikey quicksort,
and suffixes that tie with a splitter are compared across that boundary. Comparisons use bytes, never hashes, and the
sample affects only the balance of the buckets. ``calmroads.llm.suffix_sorting`` explains why indexing about one suffix
in forty is enough.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from calmroads.llm.arrays import find_equal_runs
from calmroads.llm.corpus import deduplicate_by_doc_id, select_texts
from calmroads.llm.cutting import RANGES_SCHEMA, remove_byte_ranges
from calmroads.llm.suffix_sorting import SuffixOps
from calmroads.llm.text import split_batches, utf8_bytes
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SAMPLES_PER_SPLITTER = 24
_CHUNK_BYTES = 16 << 20
_N_RESOLVED_KEYS = 65_521
_RANGE_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"address": pa.int32(), "settled": pa.bool_(), "content": pa.binary()}
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. None of them affect the result.

    A bucket covers ``bucket_bytes`` of text and takes about twenty times that in memory. ``most_splitters`` caps the
    size of the sample and the broadcast; a larger corpus has several buckets between two splitters. The buckets are
    distributed over at most ``most_tasks`` tasks, or two per core if that is more, since shuffle blocks compress well
    only when there are few of them.
    """

    bucket_bytes: int = 4 << 20
    most_splitters: int = 1 << 16
    most_tasks: int = 256


def _sample_splitters(
    corpus: DataFrame, suffixes: SuffixOps, n_bytes: int, n_ranges: int
) -> np.ndarray:
    """Sample evenly spaced windows and return sorted keys that split all windows into ranges of about equal size."""
    stride = n_bytes // (n_ranges * _SAMPLES_PER_SPLITTER) + 1
    sample_bounds = corpus.selectExpr(
        "CAST(text AS binary) AS bytes",
        f"1 + pmod(xxhash64(doc_id), {stride}L) AS first",
        f"CAST(octet_length(text) - {suffixes.window - 1} AS bigint) AS last",
    ).where("first <= last")
    windows_expr = f"transform(sequence(first, last, {stride}L), at -> substring(bytes, int(at), {suffixes.window}))"
    sample = sample_bounds.selectExpr(f"explode({windows_expr}) AS bytes").toArrow()[
        "bytes"
    ]
    keys = np.fromiter(
        (suffixes.sort_key(window.as_py()) for window in sample), f"S{suffixes.window}"
    )
    return np.unique(np.sort(keys)[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER])


def _coalesce_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into chunks of at least ``_CHUNK_BYTES``. The last chunk may be smaller."""
    pending, n_bytes = [], 0
    for part in parts:
        pending.append(part)
        n_bytes += part.nbytes
        if n_bytes >= _CHUNK_BYTES:
            chunk = np.concatenate(pending)
            pending = []
            n_bytes = 0
            yield chunk
    if n_bytes:
        yield np.concatenate(pending)


def _to_byte_ranges(records: np.ndarray) -> np.ndarray:
    positions = records["position"]
    return np.rec.fromarrays(
        [
            records["doc_id"],
            positions - records["before"],
            positions + records["after"],
        ],
        dtype=_RANGE_DTYPE,
    )


def _pack_shuffle_blocks(
    rows: np.ndarray, keys: np.ndarray, serialize: Callable, settled: bool
) -> pa.RecordBatch:
    """Pack rows into one compressed block per shuffle key, which takes under half the space of one row per suffix."""
    order = np.argsort(keys, kind="stable")
    compressor = zstandard.ZstdCompressor(level=6)
    starts, counts = find_equal_runs(keys[order])
    payloads = [
        compressor.compress(serialize(rows.take(order[start : start + count])))
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        [keys[order[starts]], [settled] * len(starts), payloads],
        schema=_SHUFFLE_BLOCK_SCHEMA,
    )


def _partition_suffixes(
    suffixes: SuffixOps,
    splitters: Broadcast,
    n_shares: int,
    per_task: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route suffixes to the tasks that own their buckets.

    Duplicates within a chunk are resolved map-side and emitted as ``settled`` byte ranges, so a heavily repeated
    passage is shuffled only once per chunk.
    """
    parts = (
        part
        for batch in split_batches(batches)
        for part in suffixes.of_texts(
            batch["doc_id"].to_numpy(), *utf8_bytes(batch["text"])
        )
    )
    for chunk in _coalesce_chunks(parts):
        records = suffixes.route(chunk, splitters.value, n_shares)
        is_duplicate = suffixes.later_copies(records)
        duplicate_ranges = _to_byte_ranges(records.compress(is_duplicate))
        records = records.compress(~is_duplicate)
        yield _pack_shuffle_blocks(
            records, records["bucket"] // per_task, suffixes.to_bytes, settled=False
        )
        yield _pack_shuffle_blocks(
            duplicate_ranges,
            duplicate_ranges["doc_id"] % _N_RESOLVED_KEYS,
            np.ndarray.tobytes,
            settled=True,
        )


def _rekey_by_bucket(
    suffixes: SuffixOps, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-key a task's suffixes by bucket, so that Spark's external sort can order them on disk."""
    for batch in split_batches(batches, _CHUNK_BYTES // 3, "content"):
        yield batch.filter(batch["settled"])
        payloads = batch["content"].filter(pc.invert(batch["settled"])).to_pylist()
        for chunk in _coalesce_chunks(
            suffixes.from_bytes(zstandard.decompress(payload)) for payload in payloads
        ):
            yield _pack_shuffle_blocks(
                chunk, chunk["bucket"], suffixes.to_bytes, settled=False
            )


def _find_bucket_repeats(
    suffixes: SuffixOps, payloads: Iterable[bytes]
) -> Iterator[np.ndarray]:
    """Yield one bucket's repeated byte ranges, deduplicating incrementally so only distinct suffixes stay in memory."""
    records = np.empty(0, suffixes.dtype)
    for chunk in _coalesce_chunks(map(suffixes.from_bytes, payloads)):
        records = np.concatenate([records, chunk])
        is_duplicate = suffixes.later_copies(records)
        yield _to_byte_ranges(records.compress(is_duplicate))
        records = records.compress(~is_duplicate)
    yield _to_byte_ranges(suffixes.repeats(records))


def _sort_buckets(
    suffixes: SuffixOps, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for (_, settled), group in groupby(blocks, itemgetter(0, 1)):
        payloads = (zstandard.decompress(payload) for _, _, payload in group)
        resolved_ranges = (np.frombuffer(payload, _RANGE_DTYPE) for payload in payloads)
        for byte_ranges in _coalesce_chunks(
            resolved_ranges if settled else _find_bucket_repeats(suffixes, payloads)
        ):
            yield pa.record_batch(
                {
                    name: np.ascontiguousarray(byte_ranges[name])
                    for name in _RANGE_DTYPE.names
                }
            )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, where the two may overlap.
    Substrings never cross documents and are matched against the original input. Returns one row per document with
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` ranges and the ``kept`` bytes, which are binary
    because a range may split a multi-byte character.

    Null and empty texts are returned empty, and texts shorter than ``min_bytes`` are returned unchanged. Rows with a
    null id are dropped, and the rest are deduplicated by id. Other columns are ignored, and empty input returns no
    rows.
    """
    corpus = deduplicate_by_doc_id(select_texts(docs))
    suffixes = SuffixOps(min_bytes)
    sc = docs.sparkSession.sparkContext
    n_bytes = corpus.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = max(math.ceil(n_bytes / config.bucket_bytes), sc.defaultParallelism)
    buckets_per_range = math.ceil(n_buckets / config.most_splitters)
    splitters = _sample_splitters(
        corpus, suffixes, n_bytes, n_buckets // buckets_per_range
    )
    n_tasks = min(len(splitters) + 1, max(config.most_tasks, 2 * sc.defaultParallelism))
    buckets_per_task = math.ceil(2 * (len(splitters) + 1) * buckets_per_range / n_tasks)

    # Map-side deduplication depends on row order, so sort each partition to keep task retries deterministic.
    partition_fn = partial(
        _partition_suffixes,
        suffixes,
        sc.broadcast(splitters),
        buckets_per_range,
        buckets_per_task,
    )
    blocks = corpus.sortWithinPartitions("doc_id").mapInArrow(
        partition_fn, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )
    blocks = blocks.repartitionById(n_tasks, "address")
    if buckets_per_task > 2:
        blocks = blocks.mapInArrow(partial(_rekey_by_bucket, suffixes), blocks.schema)
    buckets = blocks.sortWithinPartitions("address", "settled")
    return remove_byte_ranges(
        corpus, buckets.mapInArrow(partial(_sort_buckets, suffixes), RANGES_SCHEMA)
    )
