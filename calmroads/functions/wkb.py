"""Encode geometries as two-dimensional, little-endian OGC Well-Known Binary (WKB)."""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# WKB headers: the byte order flag followed by the OGC geometry type code.
_POINT, _LINE, _POLYGON, _MULTI_LINE = (
    struct.pack("<BI", 1, type_code) for type_code in (1, 2, 3, 5)
)
_VERTEX_BYTES = 16


def _encode_geometry(kind: str, parts: list[bytes]) -> bytes | None:
    if not any(parts):
        return None
    if kind == "point":
        return _POINT + parts[0]
    prefixed_parts = [
        struct.pack("<I", len(part) // _VERTEX_BYTES) + part for part in parts
    ]
    if kind == "polygon":
        return b"".join([_POLYGON, struct.pack("<I", len(parts)), *prefixed_parts])
    lines = [_LINE + part for part in prefixed_parts]
    return (
        lines[0]
        if len(lines) == 1
        else b"".join([_MULTI_LINE, struct.pack("<I", len(lines)), *lines])
    )


def _encode_batch(kinds: pa.Array, parts: pa.Array) -> pa.Array:
    vertices = parts.values.values
    vertex_bytes = (
        np.column_stack([vertices.field(axis).to_numpy() for axis in "xy"])
        .astype("<f8")
        .tobytes()
    )
    byte_offsets = [
        _VERTEX_BYTES * offset for offset in parts.values.offsets.to_pylist()
    ]
    part_bytes = [
        vertex_bytes[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    row_offsets = parts.offsets.to_pylist()
    encoded = [
        _encode_geometry(kind, part_bytes[start:end])
        for kind, start, end in zip(kinds.to_pylist(), row_offsets, row_offsets[1:])
    ]
    return pa.array(encoded, pa.binary())


def to_wkb(geom: str = "geom") -> Column:
    """Encode the geometry losslessly as WKB, or null if empty. Uses a UDF as Spark SQL cannot read a double's bytes."""
    return arrow_udf(_encode_batch, "binary")(f"{geom}.kind", f"{geom}.parts")
