"""Tests for Simple-8b encoding, tokenization and the token store."""

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from calmroads.llm import queries
from calmroads.llm.simple8b import BLOCK_SIZE, VALUES_PER_WORD, BIT_WIDTHS, pack, unpack
from calmroads.llm.token_store import default_tokenizer_path, read_tokens, write_tokens
from calmroads.llm.tokenizing import TokenEncoder, supports_per_word_encoding
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted_by_id, documents

RUNS = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1), st.integers(0, 64), st.integers(1, 300)
    ),
    max_size=8,
)
FRAGMENTS = [
    "It",
    "'s",
    "'",
    "ll",
    ".",
    ",",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\0",
    "ΟΔΟΣ",
    "e",
    "́",
    "İ",
    "42",
    "語",
]


@cache
def _make_encoder() -> TokenEncoder:
    tokenizer_json = Path(default_tokenizer_path()).read_text("utf-8")
    assert supports_per_word_encoding(tokenizer_json)
    return TokenEncoder(tokenizer_json, by_word=True)


def _reference_token_ids(texts, tokenizer_file=None):
    tokenizer = (
        Tokenizer.from_file(tokenizer_file)
        if tokenizer_file
        else _make_encoder().tokenizer
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(RUNS)
def test_integers_round_trip_in_full_and_per_block(runs):
    values = np.array(
        [value >> shift for value, shift, count in runs for _ in range(count)], np.int64
    )
    packed = pack(values)
    assert list(unpack(packed)) == list(values)
    for block in range(len(packed.block_offsets) - 1):
        assert list(unpack(packed, block, block + 1)) == list(
            values[block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE]
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    [word] = pack(
        np.full(VALUES_PER_WORD[selector], (1 << BIT_WIDTHS[selector]) >> 1)
    ).words
    assert word >> 60 == selector


def test_word_bit_layout_and_escape_values():
    assert list(pack([1, 2, 70_000]).words) == [13 << 60 | 70_000 << 40 | 2 << 20 | 1]
    values = [2**60 - 2, 2**60 - 1, -1, 5]
    assert (
        list(pack(values).escapes) == [2**60 - 1, -1]
        and list(unpack(pack(values))) == values
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = _make_encoder().encode(pa.array(texts, pa.string()))
    assert [
        list(ids[start:end]) for start, end in zip(offsets, offsets[1:])
    ] == _reference_token_ids(texts)


def test_query_matches_reference_tokenizer(spark, data_dir, sample_texts):
    ids_per_doc = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in _reference_token_ids(sample_texts)
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, next(starts), len(token_ids), zlib.crc32(token_ids.tobytes()))
        for doc_id, token_ids in enumerate(ids_per_doc)
    ]
    assert collect_sorted_by_id(queries.packed_token_ids(spark, data_dir)) == expected


def test_shards_are_ordered_and_whitespace_preserving_tokenizer_encodes_full_texts(
    spark, tmp_path
):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f"  two  blanks\n{number}" for number in range(50)]
    write_tokens(
        documents(spark, texts),
        str(tmp_path),
        tokenizer_file,
        end_id=50_256,
        docs_per_shard=4,
    )
    stored = [
        list(np.frombuffer(row.ids, "<u4"))
        for row in collect_sorted_by_id(read_tokens(spark, str(tmp_path)))
    ]
    assert stored == [
        [*ids, 50_256] for ids in _reference_token_ids(texts, tokenizer_file)
    ]
    files = sorted((tmp_path / "shards").glob("part-*"))
    assert [
        doc_id
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in doc_ids
    ] == [*range(50)]
    with pytest.raises(AnalysisException):
        write_tokens(documents(spark, texts), str(tmp_path))


def test_writes_all_edge_case_rows_and_handles_empty_input(spark, odd, empty, tmp_path):
    write_tokens(odd, str(tmp_path / "odd"))
    stored = read_tokens(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [row[0] for row in EDGE_CASE_ROWS]
    assert [
        list(np.frombuffer(row.ids, "<u4")[:-1]) for row in stored
    ] == _reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    write_tokens(empty, str(tmp_path / "empty"))
    assert read_tokens(spark, str(tmp_path / "empty")).collect() == []
