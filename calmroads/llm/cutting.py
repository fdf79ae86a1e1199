"""Remove byte ranges from texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calmroads.functions.sql import aggregate_by
from calmroads.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_sums,
)
from calmroads.llm.text import split_batches, utf8_bytes
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

RANGES_SCHEMA = "doc_id bigint, start int, end int"
_REMOVAL_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start: int, end: int>>, kept binary"


def _merge_ranges(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each document."""
    starts = np.sort(doc_idx << 32 | starts)
    ends = np.sort(doc_idx << 32 | ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _remove_ranges_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = utf8_bytes(batch["text"])
        n_ranges = batch["ranges"].value_lengths().fill_null(0).to_numpy()
        bounds = (field.to_numpy() for field in batch["ranges"].flatten().flatten())
        doc_idx, starts, ends = _merge_ranges(lengths_to_run_ids(n_ranges), *bounds)
        run_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch)))
        n_removed = run_sums(ends - starts, run_offsets, np.int64)
        kept_bytes = np.delete(data, ranges(offsets[doc_idx] + starts, ends - starts))
        buffers = [
            None,
            pa.py_buffer((offsets - lengths_to_offsets(n_removed)).astype(np.int32)),
            pa.py_buffer(kept_bytes),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "removed": to_list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    run_offsets,
                ),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )


def remove_byte_ranges(texts: DataFrame, byte_ranges: DataFrame) -> DataFrame:
    """Remove the half-open ranges ``doc_id, start, end``, which may overlap, from the UTF-8 bytes of the texts.

    Returns one row per document with ``n_bytes``, ``n_removed``, the merged ``removed`` ranges and the ``kept`` bytes.
    """
    ranges_by_doc = aggregate_by(
        byte_ranges.repartition("doc_id"),
        ["doc_id"],
        ranges="collect_list(struct(start, end))",
    )
    return texts.join(ranges_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_ranges_in_batches, _REMOVAL_SCHEMA
    )
