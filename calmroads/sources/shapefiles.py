"""Export multi-line geometries as PolyLine Shapefiles in longitude/latitude, and read them back.

Features are spatially partitioned into size-limited Shapefiles, each encoded by a single task.
Files are written and read in small chunks, so no task holds an entire file in memory.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calmroads.functions.projection import LONLAT_SRID, to_lonlat
from calmroads.functions.shapes import LONLAT_BBOX_COLUMNS, geometry, has_geometry
from calmroads.functions.sql import with_derived_columns
from calmroads.operators.grid import z_order_expr
from calmroads.runtime import materialize, register_pickle_by_value
from calmroads.sources.files import get_folder_uri, open_folder, write_encoded
from calmroads.sources.storage import VersionedFolder
from calmroads.sources.tables import as_glob

register_pickle_by_value(__name__)

# Well below the format's 2 GB limit, to keep files small enough for planners to download.
FILE_BYTES = 64 << 20
_BYTES_AT_ONCE = 1 << 20
_RECORDS_AT_ONCE = 4096

# ESRI Shapefile and dBASE III format constants.
_FILE_CODE = 9994
_VERSION = 1000
_POLYLINE = 3
_HEADER_BYTES = 100
_RECORD = "<i4d2i"
_TABLE_HEADER = "<4BIHH20x"
_FIELD = "<11sc4xB15x"
_WGS84 = (
    b'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    b'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


class Field(NamedTuple):
    """A DBF attribute field: name (at most ten characters), Spark type (integral or string) and width in bytes."""

    name: str
    kind: str
    width: int


class _Record(NamedTuple):
    """An encoded feature and the file stem of its target Shapefile."""

    stem: str
    shape: bytes
    row: bytes


def _encode_dbf_value(field: Field, value: int | str | None) -> bytes:
    if value is None:
        return b" " * field.width
    if field.kind == "string":
        return (
            value.encode()[: field.width]
            .decode(errors="ignore")
            .encode()
            .ljust(field.width)
        )
    if len(digits := b"%d" % value) > field.width:
        raise ValueError(f"{value} does not fit the field {field.name}")
    return digits.rjust(field.width)


def _decode_dbf_value(field: Field, cell: bytes) -> int | str | None:
    if not (stripped := cell.rstrip(b" ")):
        return None
    return stripped.decode() if field.kind == "string" else int(stripped)


def _encode_shapes(lines: pa.ListArray) -> Iterator[bytes]:
    parts = lines.flatten()
    points = np.column_stack(
        [axis.to_numpy() for axis in parts.flatten().flatten()]
    ).astype("<f8")
    part_starts, row_starts = (
        np.append(0, lists.value_lengths().to_numpy().cumsum())
        for lists in (parts, lines)
    )
    for first, end in zip(row_starts, row_starts[1:]):
        coords = points[part_starts[first] : part_starts[end]]
        starts = part_starts[first:end] - part_starts[first]
        header = struct.pack(
            _RECORD,
            _POLYLINE,
            *coords.min(axis=0),
            *coords.max(axis=0),
            len(starts),
            len(coords),
        )
        yield header + starts.astype("<i4").tobytes() + coords.tobytes()


def _encode_records(
    fields: Sequence[Field], file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Record]:
    n_bytes, n_files = 0, 0
    for batch in batches:
        for shape, values in zip(
            _encode_shapes(batch["parts"]), batch.drop_columns("parts").to_pylist()
        ):
            row = b" " + b"".join(
                _encode_dbf_value(field, values[field.name]) for field in fields
            )
            if n_bytes and n_bytes + len(shape) + len(row) > file_bytes:
                n_bytes, n_files = 0, n_files + 1
            n_bytes += len(shape) + len(row)
            yield _Record(f"part-{values['task']:05d}-{n_files:03d}", shape, row)


def _encode_component_files(
    records: Iterable[_Record], fields: Sequence[Field]
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(extension, chunk)`` pairs for a Shapefile's five files. Lengths and offsets are in 16-bit words.

    The headers contain totals, so records are spooled to temporary files until the input is exhausted.
    """
    open_spool = partial(SpooledTemporaryFile, _BYTES_AT_ONCE)
    with open_spool() as shp, open_spool() as shx, open_spool() as dbf:
        bbox = (np.inf, np.inf, -np.inf, -np.inf)
        for record_no, (_, shape, row) in enumerate(records, 1):
            shape_bbox = struct.unpack_from(_RECORD, shape)[1:5]
            bbox = (
                *map(min, bbox[:2], shape_bbox[:2]),
                *map(max, bbox[2:], shape_bbox[2:]),
            )
            shx.write(
                struct.pack(">2i", (_HEADER_BYTES + shp.tell()) // 2, len(shape) // 2)
            )
            shp.write(struct.pack(">2i", record_no, len(shape) // 2) + shape)
            dbf.write(row)
        dbf.write(b"\x1a")

        def build_header(n_bytes: int) -> bytes:
            extent = struct.pack("<2i4d32x", _VERSION, _POLYLINE, *bbox)
            return (
                struct.pack(">i20xi", _FILE_CODE, (_HEADER_BYTES + n_bytes) // 2)
                + extent
            )

        descriptors = (
            struct.pack(
                _FIELD, name.encode(), b"C" if kind == "string" else b"N", width
            )
            for name, kind, width in fields
        )
        # Use a fixed last-update date in the DBF header so that the output is deterministic.
        dbf_header = struct.pack(
            _TABLE_HEADER, 3, 100, 1, 1, record_no, 32 * len(fields) + 33, len(row)
        )
        headers = (
            build_header(shp.tell()),
            build_header(shx.tell()),
            b"".join([dbf_header, *descriptors, b"\r"]),
        )
        for extension, header, body in zip(
            ("shp", "shx", "dbf"), headers, (shp, shx, dbf)
        ):
            body.seek(0)
            for chunk in chain([header], iter(partial(body.read, _BYTES_AT_ONCE), b"")):
                yield extension, chunk
    yield "prj", _WGS84
    yield "cpg", b"UTF-8"


def _encode_shapefiles(
    fields: Sequence[Field], file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for stem, records in groupby(
        _encode_records(fields, file_bytes, batches), attrgetter("stem")
    ):
        for extension, chunk in _encode_component_files(records, fields):
            yield pa.record_batch(
                {"file_name": [f"{stem}.{extension}"], "content": [chunk]}
            )


def export_shapefiles(
    layer: DataFrame,
    srid: int,
    path: str,
    fields: Sequence[Field],
    file_bytes: int = FILE_BYTES,
) -> str:
    """Replace the export at ``path`` with the features that have geometry, and return the output folder.

    Strings are UTF-8 encoded and truncated to the field width at a character boundary.
    """
    field_names = [field.name for field in fields]
    lines = to_lonlat(layer.where(has_geometry()), srid).select(
        *field_names, "geom.parts"
    )
    keyed_df = with_derived_columns(
        lines, place=z_order_expr("parts[0][0].x", "parts[0][0].y", 0.001)
    )
    # Checkpoint after sorting so that task retries write identical files.
    sorted_df = materialize(
        keyed_df.repartitionByRange("place", *field_names).sortWithinPartitions(
            "place", *field_names
        )
    )
    with VersionedFolder(layer.sparkSession, path).adding() as folder:
        write_encoded(
            with_derived_columns(sorted_df, task="spark_partition_id()"),
            partial(_encode_shapefiles, fields, file_bytes),
            folder,
        )
    return folder


def _read_features(
    fields: Sequence[Field], folder: fs.FileSystem, stem: str, first: int, count: int
) -> Iterator[dict]:
    """Yield ``count`` Shapefile records starting at index ``first``, reading only the byte ranges they occupy."""
    with folder.open_input_file(f"{stem}.shx") as shx:
        index = 2 * np.frombuffer(
            shx.read_at(8 * count, _HEADER_BYTES + 8 * first), ">i4"
        ).astype(np.int64)
    offsets, lengths = index[::2] + 8, index[1::2]
    with folder.open_input_file(f"{stem}.shp") as shp:
        shapes = shp.read_at((offsets + lengths).max() - offsets.min(), offsets.min())
    with folder.open_input_file(f"{stem}.dbf") as dbf:
        *_, table_start, row_bytes = struct.unpack(
            _TABLE_HEADER, dbf.read_at(struct.calcsize(_TABLE_HEADER), 0)
        )
        rows = dbf.read_at(count * row_bytes, table_start + first * row_bytes)
    row_struct = struct.Struct("x" + "".join(f"{field.width}s" for field in fields))
    for i, offset in enumerate((offsets - offsets.min()).tolist()):
        _, *bbox, n_parts, n_points = struct.unpack_from(_RECORD, shapes, offset)
        parts_offset = offset + struct.calcsize(_RECORD)
        starts = np.frombuffer(shapes, "<i4", n_parts, parts_offset)
        points = np.frombuffer(
            shapes, "<f8,<f8", n_points, parts_offset + starts.nbytes
        )
        row = zip(fields, row_struct.unpack_from(rows, i * row_bytes))
        parts = [part.tolist() for part in np.split(points, starts[1:])]
        yield {
            field.name: _decode_dbf_value(field, cell) for field, cell in row
        } | dict(zip(LONLAT_BBOX_COLUMNS, bbox), parts=parts)


def _decode_shapefiles(
    fields: Sequence[Field],
    uri: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = open_folder(uri)
    for split in (row for batch in batches for row in batch.to_pylist()):
        yield pa.RecordBatch.from_pylist(
            list(_read_features(fields, folder, **split)), schema
        )


def read_shapefiles(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Read the latest committed export at ``path``: attributes, stored bounding box in degrees, and ``geom``.

    Record counts are derived from the index file sizes, and records are distributed across tasks in small splits.
    """
    folder = VersionedFolder(spark, path).require()[0]
    index_files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.shx")
        .load(as_glob(folder))
    )
    splits_df = with_derived_columns(
        index_files_df.selectExpr(
            "_metadata.file_name", f"(length - {_HEADER_BYTES}) DIV 8 AS n_records"
        ),
        first=f"explode(sequence(0, n_records - 1, {_RECORDS_AT_ONCE}))",
    ).selectExpr(
        "left(file_name, length(file_name) - 4) AS stem",
        "first",
        f"least(n_records - first, {_RECORDS_AT_ONCE}) AS count",
    )
    columns = [
        *(f"{field.name} {field.kind}" for field in fields),
        *(f"{name} double" for name in LONLAT_BBOX_COLUMNS),
    ]
    schema = StructType.fromDDL(
        f"{', '.join(columns)}, parts array<array<struct<x: double, y: double>>>"
    )
    decode = partial(
        _decode_shapefiles,
        fields,
        get_folder_uri(spark, folder),
        to_arrow_schema(schema),
    )
    features_df = splits_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(decode, schema)
    return with_derived_columns(
        features_df, geom=geometry("line", LONLAT_SRID, "parts")
    ).drop("parts")
