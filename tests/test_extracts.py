"""Tests for reading OSM PBF extracts."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calmroads.plans import refresh
from calmroads.queries.extracts import read_extracts, validate_extracts
from calmroads.sources.extracts import NoReadableExtract, scan_extracts
from calmroads.sources.pbf import FORMAT_ERRORS, decode_block, find_data_blocks
from tests import osm_files
from tests.maps import node, relation, way
from tests.osm_files import (
    PB,
    data_block,
    encode_extract,
    encode_file_block,
    header_block,
)

SAMPLE_ELEMENTS = [
    node(-1, 0, 0, name="Bäcker 🥨"),
    way(1, [-1, 2**40, -1], highway=""),
    way(2, []),
    relation(1, [1], type="route"),
]


def decode_rows(content):
    blocks = find_data_blocks(pa.BufferReader(content))
    groups = (
        group
        for offset, length in blocks
        for group in decode_block(content[offset : offset + length])
    )
    return [
        row
        for _, columns in groups
        for row in pa.table(columns).drop_columns("edited_at").to_pylist()
    ]


def test_decoded_sample_files_match_protobuf_library(spark, data_dir):
    report = {
        row.file_name: row for row in validate_extracts(spark, data_dir).collect()
    }
    latest_by_key = {}
    for file in (
        pq.read_table(f"{data_dir}/osm_extracts.parquet")
        .sort_by("file_name")
        .to_pylist()
    ):
        file_report = report.pop(file["file_name"])
        assert file_report.size_bytes == len(file["file_bytes"])
        if file_report.status == "ok":
            rows = list(osm_files.read(file["file_bytes"]))
            reported_counts = Counter(
                node=file_report.n_nodes,
                way=file_report.n_ways,
                relation=file_report.n_relations,
            )
            assert reported_counts == Counter(row[0] for row in rows)
            for row in rows:
                if row[2] > latest_by_key.setdefault(row[:2], row)[2]:
                    latest_by_key[row[:2]] = row
    assert latest_by_key and not report
    columns = (
        "element_type",
        "id",
        "version",
        "unix_millis(edited_at)",
        "lon",
        "lat",
        "ref_text",
        "tag_text",
    )
    assert sorted(
        map(tuple, read_extracts(spark, data_dir).selectExpr(*columns).collect())
    ) == sorted(latest_by_key.values())


def test_invalid_files_are_reported_and_skipped(spark, tmp_path):
    # The corrupted files are synthetic test data.
    rejected_content = encode_extract([node(99, 0, 0)], [node(98, 0, 0)])
    unknown_block = encode_file_block("Index", PB["Info"]())
    files = {
        "_hidden [1] 100%.osm.pbf": (
            "ok",
            header_block("DenseNodes")
            + unknown_block
            + data_block(SAMPLE_ELEMENTS, "raw"),
        ),
        "header only.osm.pbf": ("ok", header_block()),
        "upper.OSM.PBF": ("ignored", rejected_content),
        "history.osm.pbf": (
            "unsupported",
            header_block("HistoricalInformation") + b"cut",
        ),
        "empty.osm.pbf": ("damaged", b""),
        "headless.osm.pbf": ("damaged", data_block(SAMPLE_ELEMENTS)),
        "cut.osm.pbf": ("damaged", rejected_content[:-3]),
        "trailing.osm.pbf": ("damaged", rejected_content + b"\0"),
        "garbled.osm.pbf": ("damaged", rejected_content[:-3] + b"???"),
        "lzma.osm.pbf": (
            "damaged",
            rejected_content + data_block(SAMPLE_ELEMENTS, "lzma_data"),
        ),
    }
    for name, (_, content) in files.items():
        (tmp_path / name).write_bytes(content)
    scan = scan_extracts(spark, str(tmp_path))
    report = {row.file_name: row for row in scan.report.collect()}
    assert {name: row.status for name, row in report.items()} == {
        name: status for name, (status, _) in files.items()
    }
    assert all(
        (row.reason is None) == (row.n_nodes is not None) == (row.status == "ok")
        for row in report.values()
    )
    assert report["header only.osm.pbf"].n_blocks == 0
    expected = sorted(
        (element["element_type"], element["id"]) for element in SAMPLE_ELEMENTS
    )
    assert sorted(tuple(row[:2]) for row in scan.elements.collect()) == expected


def test_decodes_dense_nodes_with_custom_granularity_and_no_metadata():
    dense = {
        "id": [5, -2, 1],
        "lat": [10, 1, 1],
        "lon": [-20, 0, 0],
        "keys_vals": [1, 0, 2, 1, 0, 0, 2, 0, 0],
    }
    scale = {"granularity": 1000, "lat_offset": 50 * 10**9}
    block = PB["Block"](
        stringtable={"s": [b"", b"a", b"b"]}, groups=[{"dense": dense}], **scale
    )
    assert decode_rows(header_block() + encode_file_block("OSMData", block)) == [
        {
            "id": 5,
            "version": 0,
            "lon": -0.00002,
            "lat": 50.00001,
            "tags": [("a", ""), ("b", "a")],
        },
        {"id": 3, "version": 0, "lon": -0.00002, "lat": 50.000011, "tags": []},
        {"id": 4, "version": 0, "lon": -0.00002, "lat": 50.000012, "tags": [("b", "")]},
    ]


@given(
    st.lists(
        st.tuples(st.floats(0, 1, exclude_max=True), st.integers(0, 255)), max_size=4
    )
)
def test_corrupted_bytes_raise_only_format_errors(mutations):
    content = bytearray(header_block() + data_block(SAMPLE_ELEMENTS, "raw"))
    for relative_offset, byte in mutations:
        content[int(relative_offset * len(content))] = byte
    try:
        decode_rows(bytes(content))
    except FORMAT_ERRORS:
        assert mutations


def test_version_ties_are_broken_by_file_name_then_first_occurrence(
    workspace, tmp_path
):
    (tmp_path / "b.osm.pbf").write_bytes(
        encode_extract([way(1, [9]), way(2, [9], version=2)])
    )
    (tmp_path / "a.osm.pbf").write_bytes(
        encode_extract([way(1, [1]), way(1, [2]), way(2, [1])], [way(1, [3])])
    )
    ways_df = refresh.import_elements(workspace, str(tmp_path)).ways
    assert dict(ways_df.select("id", "refs").collect()) == {1: [1], 2: [9]}


def test_import_fails_without_a_readable_file(workspace, tmp_path):
    with pytest.raises(NoReadableExtract):
        refresh.import_elements(workspace, str(tmp_path / "missing"))
    (tmp_path / "notes.txt").write_text("no map")
    with pytest.raises(NoReadableExtract):
        refresh.import_elements(workspace, str(tmp_path))
    assert [row[:2] for row in workspace.rejected_files.read().collect()] == [
        ("notes.txt", "ignored")
    ]
