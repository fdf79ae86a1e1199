"""Sparse suffix selection, sorting and duplicate detection within a single task.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the start of its minimizer, the 16-byte
substring with the smallest hash. Equal windows have their anchor at the same offset, and dozens of adjacent windows
share one anchor. Only suffixes that start at an anchor are sorted. Each carries the bytes ``before`` and ``after`` the
anchor that its windows span, which is enough to compare those windows exactly.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from calmroads.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    find_equal_runs,
    mix_hash,
    lengths_to_offsets,
    ranges,
)
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ANCHOR_BYTES = 16
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_LOCATION_FIELDS = {
    "bucket": "<i8",
    "doc_id": "<i8",
    "position": "<i4",
    "before": "<i2",
    "after": "<i2",
}


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort byte rows lexicographically (Bentley and Sedgewick, 1997).

    The row width must be a multiple of eight. Each range is partitioned three ways on the eight bytes at its depth,
    and only the partition equal to the pivot advances to the next eight. All ranges at one recursion level are
    partitioned together.
    """
    keys = np.ascontiguousarray(rows).view(">u8").T.astype(np.uint64, order="C")
    width, n_rows = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < width)).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        row_indices = order[ranges(starts, sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        values = keys.take(np.repeat(depths * n_rows, sizes) + row_indices)
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[ranges(starts, counts)] = row_indices.compress(mask)
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and its predecessor, or -1 for the first row."""
    mismatches = rows[1:] != rows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        rows.shape[1],
    )
    return np.concatenate([[-1], lcp])[: len(rows)]


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


class SuffixOps:
    """Operations on arrays of suffix records, for windows of ``window`` bytes."""

    def __init__(self, window: int) -> None:
        if not ANCHOR_BYTES < window <= 4096:
            raise ValueError(
                f"the length of a repeat must lie between {ANCHOR_BYTES + 1} and 4096 bytes"
            )
        self.window = window
        self.n_offsets = window - ANCHOR_BYTES + 1
        self.anchor = -(-(window - ANCHOR_BYTES) // 8) * 8
        self.width = self.anchor + -(-window // 8) * 8
        self.dtype = np.dtype([*_LOCATION_FIELDS.items(), ("bytes", "u1", self.width)])

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, leftmost on ties. ``data`` must be under a million bytes."""
        chunks = sliding_uint64_view(data)
        minimizers = mix_hash(
            chunks[:-8] * GOLDEN_RATIO_64 + chunks[8:]
        ) & ~_POSITION_MASK | np.arange(len(chunks) - 8, dtype=np.uint64)
        span = 1
        while step := min(span, self.n_offsets - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        return (minimizers & _POSITION_MASK).view(np.int64)

    def of_texts(
        self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield suffix records that together cover every window of every text exactly once."""
        contexts = sliding_window_view(
            np.pad(data, (self.anchor, self.width)), self.width
        )
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
            anchors = self.anchors(
                data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.window - 1]
            )
            run_starts, n_windows = find_equal_runs(anchors)
            positions = chunk_start + anchors[run_starts]
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            start = np.maximum(chunk_start + run_starts, offsets[doc_indices])
            end = np.minimum(
                chunk_start + run_starts + n_windows - 1 + self.window,
                offsets[doc_indices + 1],
            )
            positions, doc_indices, start, end = (
                values[end - start >= self.window]
                for values in (positions, doc_indices, start, end)
            )
            records = np.zeros(len(positions), self.dtype)
            records["doc_id"], records["position"], records["bytes"] = (
                doc_ids[doc_indices],
                positions - offsets[doc_indices],
                contexts[positions],
            )
            yield self._narrow(records, positions - start, end - positions)

    def _in_use(self, records: np.ndarray) -> np.ndarray:
        columns = np.arange(-self.anchor, self.width - self.anchor, dtype=np.int16)
        lengths = (records["before"] + records["after"]).view(np.uint16)
        return (columns + records["before"][:, None]).view(np.uint16) < lengths[:, None]

    def _narrow(
        self, records: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        records["before"], records["after"] = before, after
        records["bytes"] *= self._in_use(records).view(np.uint8)
        return records

    def to_bytes(self, records: np.ndarray) -> bytes:
        """Serialize the record count, then the fields in columnar order, omitting bytes that no window uses."""
        columns = (
            np.int64(len(records)),
            *(records[name] for name in _LOCATION_FIELDS),
            records["bytes"][self._in_use(records)],
        )
        return b"".join(column.tobytes() for column in columns)

    def from_bytes(self, payload: bytes) -> np.ndarray:
        """Deserialize records written by ``to_bytes``."""
        records = np.zeros(np.frombuffer(payload, np.int64, 1)[0], self.dtype)
        offset = 8
        for name, dtype in _LOCATION_FIELDS.items():
            records[name] = np.frombuffer(payload, dtype, len(records), offset)
            offset += records[name].nbytes
        records["bytes"][self._in_use(records)] = np.frombuffer(
            payload, np.uint8, offset=offset
        )
        return records

    def sort_key(self, window: bytes) -> bytes:
        """Return the key used to compare a window with the splitters: its bytes rotated to start at the anchor."""
        anchor = self.anchors(np.frombuffer(window, np.uint8))[0]
        return window[anchor:] + window[:anchor]

    def route(
        self, records: np.ndarray, splitters: np.ndarray, buckets_per_range: int = 1
    ) -> np.ndarray:
        """Range-partition records by setting ``bucket``, so that equal windows share a bucket.

        The leading bytes determine the range of nearly every suffix. A suffix that ties with a splitter is compared
        window by window and copied to every range that contains one of its windows, which spreads a common phrase
        over many buckets. Range ``2i`` lies below splitter ``i``, and ``2i + 1`` holds the windows equal to it. Each
        range is hash-partitioned on the leading bytes into ``buckets_per_range`` buckets.
        """
        splitter_prefixes = splitters.astype(f"S{ANCHOR_BYTES}")
        prefixes = _as_byte_strings(
            records["bytes"][:, self.anchor : self.anchor + ANCHOR_BYTES]
        )
        splitter_indices = np.searchsorted(splitter_prefixes, prefixes)
        is_resolved = splitter_indices == np.searchsorted(
            splitter_prefixes, prefixes, "right"
        )
        tied_records = records.compress(~is_resolved)
        n_ranges = 2 * len(splitters) + 1
        assignments = []
        for offset in range(self.n_offsets):
            indices = np.flatnonzero(
                (tied_records["before"] >= offset)
                & (tied_records["after"] >= self.window - offset)
            )
            start = self.anchor - offset
            keys = _as_byte_strings(
                np.roll(
                    tied_records["bytes"][indices, start : start + self.window],
                    -offset,
                    axis=1,
                )
            )
            range_ids = np.searchsorted(splitters, keys) + np.searchsorted(
                splitters, keys, "right"
            )
            assignments.append(
                (indices * n_ranges + range_ids) * self.n_offsets + offset
            )
        record_range_keys, offsets = np.divmod(
            np.sort(np.concatenate(assignments)), self.n_offsets
        )
        run_starts, run_lengths = find_equal_runs(record_range_keys)
        source_indices, range_ids = np.divmod(record_range_keys[run_starts], n_ranges)
        split_records = self._narrow(
            tied_records.take(source_indices),
            offsets[run_starts + run_lengths - 1],
            self.window - offsets[run_starts],
        )
        routed = np.concatenate([records.compress(is_resolved), split_records])
        first_chunk, second_chunk = (
            routed["bytes"][:, self.anchor : self.anchor + ANCHOR_BYTES]
            .view(np.uint64)
            .T
        )
        sub_buckets = (
            mix_hash(mix_hash(first_chunk) + second_chunk)
            % np.uint64(buckets_per_range)
        ).view(np.int64)
        routed["bucket"] = (
            np.concatenate([2 * splitter_indices[is_resolved], range_ids])
            * buckets_per_range
            + sub_buckets
        )
        return routed

    def later_copies(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of exact duplicates of earlier records, which can be left out of further comparisons."""
        chunks = records["bytes"].view(np.uint64)
        hashes = chunks @ (mix_hash(np.arange(chunks.shape[1], dtype=np.uint64)) | 1)
        order = np.argsort(hashes)
        counts = find_equal_runs(hashes[order])[1]
        candidates = order[np.repeat(counts > 1, counts)]
        candidates = candidates[
            np.lexsort(
                (
                    records["position"][candidates],
                    records["doc_id"][candidates],
                    hashes[candidates],
                )
            )
        ]
        earlier, later = candidates[:-1], candidates[1:]
        is_equal = (chunks[earlier] == chunks[later]).all(axis=1)
        for field in ("before", "after"):
            is_equal &= records[field][earlier] == records[field][later]
        is_duplicate = np.zeros(len(records), bool)
        is_duplicate[later[is_equal]] = True
        return is_duplicate

    def repeats(self, records: np.ndarray) -> np.ndarray:
        """Return the records with a window that also occurs in an earlier record.

        In the result, ``before`` and ``after`` span the duplicate windows. Two windows are equal if they match both
        forwards and backwards from the anchor. In each direction, matching records form a contiguous run in sort
        order, delimited by the LCP lengths of adjacent records.
        """
        forward_bytes = records["bytes"][:, self.anchor :]
        order = multikey_quicksort(forward_bytes)
        max_forward = np.minimum(
            _max_neighbour_lcp(common_prefix_lengths(forward_bytes[order])),
            records["after"][order],
        )
        is_candidate = max_forward + records["before"][order] >= self.window
        records = records.take(order[is_candidate])
        max_forward = max_forward[is_candidate]
        forward_lcp = common_prefix_lengths(records["bytes"][:, self.anchor :])

        backward_bytes = np.ascontiguousarray(
            records["bytes"][:, self.anchor - 1 :: -1]
        )
        order = multikey_quicksort(backward_bytes)
        backward_lcp = common_prefix_lengths(backward_bytes[order])
        backward_rank = np.argsort(order)
        max_backward = np.minimum(
            _max_neighbour_lcp(backward_lcp)[backward_rank], records["before"]
        )

        doc_ids = records["doc_id"].copy()
        positions = records["position"].copy()
        corpus_order = np.lexsort((positions, doc_ids))
        max_forward = max_forward[corpus_order]
        max_backward = max_backward[corpus_order]
        before, after = np.zeros((2, len(records)), np.int16)
        for offset in range(self.n_offsets):
            indices = corpus_order[
                (max_backward >= offset) & (max_forward >= self.window - offset)
            ]
            forward_run_ids = np.cumsum(forward_lcp < self.window - offset)[indices]
            backward_run_ids = np.cumsum(backward_lcp < offset)[backward_rank[indices]]
            _, first_indices, group_ids = np.unique(
                forward_run_ids << 32 | backward_run_ids,
                return_index=True,
                return_inverse=True,
            )
            # A suffix routed to both sides of a boundary may appear twice and must not count as its own duplicate.
            earliest = indices[first_indices][group_ids]
            duplicates = indices[
                (doc_ids[indices] != doc_ids[earliest])
                | (positions[indices] != positions[earliest])
            ]
            before[duplicates], after[duplicates] = offset, np.maximum(
                after[duplicates], self.window - offset
            )
        records["before"], records["after"] = before, after
        return records.compress(after > 0)
