"""Parallel reader for a directory of OSM PBF extracts.

Each file's block headers are scanned by a single task. The blocks of all files are then repartitioned in contiguous
splits and each task reads only its own byte ranges, so even a single large extract is decoded by the whole cluster.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calmroads.functions.sql import aggregate_by
from calmroads.model import ELEMENT_TYPES
from calmroads.runtime import materialize_as_parquet, register_pickle_by_value
from calmroads.sources.files import get_folder_uri, open_folder, write_files
from calmroads.sources.pbf import (
    FORMAT_ERRORS,
    UnsupportedFeature,
    decode_block,
    find_data_blocks,
)
from calmroads.sources.schemas import MEMBERS_DDL, REFS_DDL, TAGS_DDL

register_pickle_by_value(__name__)

EXTENSION = ".osm.pbf"

_COUNT_COLUMNS = ("n_blocks", *(f"n_{element_type}s" for element_type in ELEMENT_TYPES))
_BLOCK_SCHEMA = "file_name string, size_bytes bigint, block_at bigint, length bigint, fault string, reason string"
# A decoded row is either an element or, if element_type is null, a status row for one block or file.
_DECODED_SCHEMA = (
    f"{_BLOCK_SCHEMA}, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, element_type string, place bigint,"
    f" id bigint, version int, edited_at timestamp, lon double, lat double, {REFS_DDL}, {MEMBERS_DDL}, {TAGS_DDL}"
)
_MIN_TASK_BYTES = 256 << 10
_MAX_TASK_BYTES = 16 << 20
_SPLITS_PER_TASK = 8


class NoReadableExtract(FileNotFoundError):
    """Raised when the input directory contains no extract that can be imported."""


class ExtractScan(NamedTuple):
    """Scan result: one ``report`` row per file, and the ``elements`` of the readable files with their ``origin``."""

    report: DataFrame
    elements: DataFrame


def list_files(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size of each file in a directory. Spark's own listing skips empty files, which must be reported."""
    entries = open_folder(get_folder_uri(spark, directory)).get_file_info(
        fs.FileSelector("", allow_not_found=True)
    )
    return {entry.base_name: entry.size for entry in entries if entry.is_file}


def unpack_archive(archive_df: DataFrame, directory: str) -> None:
    """Write each ``file_name, file_bytes`` row as a file in ``directory``, from the executors."""
    target_fs = open_folder(get_folder_uri(archive_df.sparkSession, directory))
    target_fs.base_fs.create_dir(target_fs.base_path)
    file_name_expr = "IF(contains(file_name, '/'), raise_error('not a plain file name: ' || file_name), file_name) AS file_name"
    write_files(
        archive_df.selectExpr(file_name_expr, "file_bytes AS content"), directory
    )


def _classify_error(error: Exception) -> dict[str, str]:
    return {
        "fault": "unsupported" if isinstance(error, UnsupportedFeature) else "damaged",
        "reason": str(error),
    }


def _list_data_blocks(file_system: fs.FileSystem, file_name: str) -> list[dict]:
    """Return one row per data block of a file, or a single status row if there are no blocks to read."""
    if not file_name.endswith(EXTENSION):
        return [{"fault": "ignored", "reason": f"name does not end in {EXTENSION}"}]
    with file_system.open_input_file(file_name) as file:
        try:
            return [
                {"block_at": offset, "length": length}
                for offset, length in find_data_blocks(file)
            ] or [{}]
        except FORMAT_ERRORS as error:
            return [_classify_error(error)]


def _index_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(uri)
    for file_row in (row for batch in batches for row in batch.to_pylist()):
        yield pa.RecordBatch.from_pylist(
            [
                file_row | block
                for block in _list_data_blocks(file_system, file_row["file_name"])
            ],
            schema,
        )


def _build_element_batch(
    schema: pa.Schema, columns: dict, constants: dict
) -> pa.RecordBatch:
    n_rows = len(columns["id"])
    all_columns = columns | {
        name: pa.repeat(value, n_rows) for name, value in constants.items()
    }
    arrays = [
        (
            all_columns[field.name]
            if field.name in all_columns
            else pa.nulls(n_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _read_blocks(
    file_system: fs.FileSystem, status_rows: list[dict]
) -> Iterator[tuple[dict, bytes]]:
    for file_name, blocks in groupby(
        (row for row in status_rows if row["block_at"] is not None),
        itemgetter("file_name"),
    ):
        with file_system.open_input_file(file_name) as file:
            for block in blocks:
                yield block, file.read_at(block["length"], block["block_at"])


def _decode_blocks(
    uri: str, schema: pa.Schema, keep_elements: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(uri)
    for status_rows in (batch.to_pylist() for batch in batches):
        for block, data in _read_blocks(file_system, status_rows):
            try:
                groups = list(decode_block(data))
            except FORMAT_ERRORS as error:
                block |= _classify_error(error)
                continue
            block |= dict.fromkeys(_COUNT_COLUMNS, 0) | {"n_blocks": 1}
            for element_type, columns in groups:
                positions = block[f"n_{element_type}s"] + np.arange(len(columns["id"]))
                block[f"n_{element_type}s"] += len(positions)
                if keep_elements:
                    origin = {
                        "element_type": element_type,
                        "file_name": block["file_name"],
                        "block_at": block["block_at"],
                    }
                    yield _build_element_batch(
                        schema, columns | {"place": positions}, origin
                    )
        yield pa.RecordBatch.from_pylist(status_rows, schema)


def _decode_files(
    spark: SparkSession,
    directory: str,
    file_sizes: Mapping[str, int],
    keep_elements: bool,
) -> DataFrame:
    uri = get_folder_uri(spark, directory)
    block_schema = StructType.fromDDL(_BLOCK_SCHEMA)
    decoded_schema = StructType.fromDDL(_DECODED_SCHEMA)
    total_bytes = sum(file_sizes.values())
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES + 1
    )
    n_partitions = max(min_partitions, math.ceil(total_bytes / _MAX_TASK_BYTES))
    names = pa.array(file_sizes.keys(), pa.string())
    sizes = pa.array(file_sizes.values(), pa.int64())
    files_df = spark.createDataFrame(
        pa.table({"file_name": names, "size_bytes": sizes})
    ).coalesce(n_partitions)
    blocks_df = files_df.mapInArrow(
        partial(_index_files, uri, to_arrow_schema(block_schema)), block_schema
    )
    split_id = expr(
        f"block_at DIV {total_bytes // (n_partitions * _SPLITS_PER_TASK) + 1}"
    )
    partitioned_df = blocks_df.repartition(
        n_partitions, "file_name", split_id
    ).sortWithinPartitions("file_name", "block_at")
    decode = partial(
        _decode_blocks, uri, to_arrow_schema(decoded_schema), keep_elements
    )
    return partitioned_df.mapInArrow(decode, decoded_schema)


def _build_report(status_df: DataFrame) -> DataFrame:
    return aggregate_by(
        status_df,
        ["file_name"],
        status="coalesce(max(fault), 'ok')",
        size_bytes="max(size_bytes)",
        **{
            name: f"IF(max(fault) IS NULL, coalesce(sum({name}), 0), NULL)"
            for name in _COUNT_COLUMNS
        },
        reason="min(reason)",
    )


def check_extracts(spark: SparkSession, directory: str) -> DataFrame:
    """Validate each file and report its ``status`` (ok, ignored, unsupported or damaged) with counts or a ``reason``."""
    return _build_report(
        _decode_files(
            spark, directory, list_files(spark, directory), keep_elements=False
        )
    )


def scan_extracts(
    spark: SparkSession, directory: str, file_sizes: Mapping[str, int] | None = None
) -> ExtractScan:
    """Validate and decode all files in a directory, or only those listed in ``file_sizes``, in one pass.

    A file with any error is rejected entirely, including its valid blocks.
    """
    selected_files = list_files(spark, directory) if file_sizes is None else file_sizes
    decoded_df = materialize_as_parquet(
        spark,
        _decode_files(spark, directory, selected_files, keep_elements=True),
        ["element_type"],
    )
    status_df = decoded_df.where("element_type IS NULL")
    rejected_files_df = (
        status_df.where("fault IS NOT NULL").select("file_name").distinct()
    )
    elements_df = decoded_df.where("element_type IS NOT NULL").join(
        rejected_files_df, "file_name", "left_anti"
    )
    columns = (
        "element_type",
        "id",
        "version",
        "edited_at",
        "lon",
        "lat",
        "refs",
        "members",
        "tags",
    )
    return ExtractScan(
        _build_report(status_df),
        elements_df.selectExpr(
            *columns, "struct(file_name, block_at, place) AS origin"
        ),
    )
