"""Tests for exact substring deduplication with a suffix array."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calmroads.llm import queries
from calmroads.llm.suffix_array import PartitionConfig, remove_repeated_bytes
from calmroads.llm.suffix_sorting import SuffixOps, multikey_quicksort
from calmroads.llm.text import utf8_bytes
from tests.llm.corpora import LONG_TEXT, collect_sorted_by_id, documents, generate_text


def _brute_force(texts: list[str], window: int) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for data in map(str.encode, texts):
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        results.append(
            (
                bytes(
                    byte for byte, is_removed in zip(data, removed) if not is_removed
                ),
                len(re.findall(b"x+", removed)),
            )
        )
    return results


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=16, max_size=16), max_size=40
    )
)
def test_multikey_quicksort_sorts_rows(rows):
    rows = [[7] * 8 + row for row in rows + rows[:3]]
    order = multikey_quicksort(np.array(rows, np.uint8).reshape(-1, 24))
    assert sorted(order) == list(range(len(rows))) and [
        rows[index] for index in order
    ] == sorted(rows)


@pytest.mark.parametrize(
    "window, sizing",
    [
        (100, PartitionConfig()),
        (100, PartitionConfig(1500)),
        (17, PartitionConfig(3000)),
        (33, PartitionConfig(2000)),
        (100, PartitionConfig(500, 40, 1)),
    ],
)
def test_matches_brute_force_on_concatenated_fragments(spark, window, sizing):
    rng = random.Random(window)
    sources = [
        generate_text(1),
        "a" * 400,
        "\0" * 300,
        "ab" * 200,
        "é語😀" * 60,
        "".join(rng.choices("ab", k=600)),
    ]

    def sample_fragment():
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][
            : rng.choice([3, window - 1, window, window + 1, 250])
        ]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 6))) for _ in range(150)
    ]
    actual = collect_sorted_by_id(
        remove_repeated_bytes(documents(spark, texts), window, sizing)
    )
    assert [(row.kept, len(row.removed)) for row in actual] == _brute_force(
        texts, window
    )


def test_query_matches_brute_force_on_sample_data(spark, data_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            n_spans,
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (text, (deduplicated, n_spans)) in enumerate(
            zip(sample_texts, _brute_force(sample_texts, 100))
        )
    ]
    assert collect_sorted_by_id(queries.suffix_array_dedup(spark, data_dir)) == expected


def test_phrase_shared_by_all_texts_does_not_skew_buckets():
    texts = [
        generate_text(seed, 1, 3)
        + generate_text(0, 1, 12)[:80]
        + generate_text(-seed, 1, 3)[::-1]
        for seed in range(1, 4001)
    ]
    suffix_ops = SuffixOps(100)
    records = np.concatenate(
        list(suffix_ops.of_texts(np.arange(len(texts)), *utf8_bytes(pa.array(texts))))
    )
    windows = [
        text.encode()[index % (len(text) - 99) :][:100]
        for index, text in enumerate(texts[:800])
        if len(text) >= 100
    ]
    splitters = np.unique(
        np.array([suffix_ops.sort_key(window) for window in windows], "S100")
    )[::16]
    buckets = suffix_ops.route(records, splitters)["bucket"]
    assert np.bincount(buckets).max() < 0.08 * len(buckets)


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    actual = [
        (row.doc_id, row.kept.decode())
        for row in collect_sorted_by_id(remove_repeated_bytes(odd))
    ]
    assert actual == [
        (-5, generate_text(3)),
        (1, ""),
        (2, ""),
        (3, LONG_TEXT),
        (4, generate_text(4)),
        (2**62, ""),
    ]
    assert remove_repeated_bytes(empty).collect() == []


def test_long_run_of_identical_bytes_keeps_only_first_byte(spark):
    assert [
        row.kept
        for row in collect_sorted_by_id(
            remove_repeated_bytes(documents(spark, ["a" * 300_000, "a"]))
        )
    ] == [b"a", b"a"]
