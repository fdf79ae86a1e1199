"""Low-level OSM PBF reader: locate the data blocks in a file and decode each block into Arrow columns.

Malformed input raises one of ``FORMAT_ERRORS``.
"""

import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from calmroads.functions.arrays import offsets, build_struct_lists, expand_counts
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

FORMAT_ERRORS = (ValueError, IndexError, zlib.error)

# Features, size limits and relation member types from the PBF specification.
_SUPPORTED_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
_MAX_HEADER_BYTES = 64 << 10
_MAX_BLOCK_BYTES = 32 << 20
_MEMBER_TYPES = ("node", "way", "relation")

Message = dict[int, list[bytes]]
Columns = dict[str, pa.Array | np.ndarray]


class UnsupportedFeature(ValueError):
    """Raised when a file requires a PBF feature that this reader does not support."""


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    if data[pos] < 128:
        return data[pos], pos + 1
    value = 0
    for shift in range(0, 70, 7):
        value |= (data[pos] & 127) << shift
        pos += 1
        if data[pos - 1] < 128:
            return value, pos
    raise ValueError("number longer than ten bytes")


def _parse_message(data: bytes) -> Message:
    """Parse a protobuf message into raw values by field number, so packed and unpacked fields decode the same way."""
    fields: Message = {}
    pos = 0
    while pos < len(data):
        key, start = _read_varint(data, pos)
        if key & 7 == 0:
            pos = _read_varint(data, start)[1]
        elif key & 7 == 2:
            size, start = _read_varint(data, start)
            pos = start + size
        elif key & 7 in (1, 5):
            pos = start + (8 if key & 7 == 1 else 4)
        else:
            raise ValueError("unknown wire type")
        if pos > len(data) or key < 8:
            raise ValueError("malformed field")
        fields.setdefault(key >> 3, []).append(data[start:pos])
    return fields


def _parse_nested_message(message: Message, field: int) -> Message:
    return _parse_message(b"".join(message.get(field, ())))


def _decode_repeated_field(
    messages: list[Message], field: int, deltas: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a repeated varint field across all messages. Return the flattened values and the count per message."""
    chunks = [b"".join(message.get(field, ())) for message in messages]
    if any(chunk and chunk[-1] > 127 for chunk in chunks):
        raise ValueError("list ends inside a number")
    data = np.frombuffer(b"".join(chunks), np.uint8)
    ends = np.flatnonzero(data < 128) + 1
    sizes = np.diff(ends, prepend=0)
    values = np.add.reduceat(
        (data & 127).astype(np.uint64)
        << (7 * expand_counts(sizes)[1]).astype(np.uint64),
        ends - sizes,
    )
    bounds = np.searchsorted(ends, np.cumsum([0, *map(len, chunks)]), "right")
    counts = np.diff(bounds)
    if not deltas:
        return values.view(np.int64), counts
    prefix_sums = np.cumsum((values >> 1).view(np.int64) ^ -(values & 1).view(np.int64))
    return (
        prefix_sums
        - np.repeat(np.concatenate([[0], prefix_sums])[bounds[:-1]], counts),
        counts,
    )


def _decode_required_field(
    messages: list[Message], field: int, signed: bool = False
) -> np.ndarray:
    values, counts = _decode_repeated_field(messages, field, deltas=signed)
    if (counts != 1).any():
        raise ValueError("element lacks its id or position")
    return values


def _decode_optional_field(
    messages: list[Message], field: int, sizes: np.ndarray, deltas: bool = False
) -> np.ma.MaskedArray:
    """Decode a field that is either absent or of the expected size in each message, masking the missing values."""
    values, counts = _decode_repeated_field(messages, field, deltas)
    if ((counts != 0) & (counts != sizes)).any():
        raise ValueError("lists of unequal length")
    masked_values = np.ma.masked_all(sizes.sum(), np.int64)
    masked_values[np.repeat(counts > 0, sizes)] = values
    return masked_values


def _decode_scalar_field(message: Message, field: int, default: int) -> int:
    return (
        int(_decode_repeated_field([message], field)[0][-1])
        if field in message
        else default
    )


def _decode_blob(data: bytes) -> Message:
    blob = _parse_message(data)
    if 1 in blob:
        return _parse_message(blob[1][-1])
    if 3 not in blob:
        raise ValueError("block is neither raw nor zlib")
    decompressor = zlib.decompressobj()
    content = decompressor.decompress(blob[3][-1], _MAX_BLOCK_BYTES)
    if not decompressor.eof or len(content) != _decode_scalar_field(
        blob, 2, len(content)
    ):
        raise ValueError("zlib block is incomplete or has the wrong size")
    return _parse_message(content)


def find_data_blocks(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Return the offset and length of each data block, reading only blob headers and ``OSMHeader`` blocks."""
    blocks, pos, file_size = [], 0, file.size()
    if not file_size:
        raise ValueError("empty file")
    while pos < file_size:
        header_size = int.from_bytes(file.read_at(4, pos))
        start = pos + 4 + header_size
        if header_size > _MAX_HEADER_BYTES or start > file_size:
            raise ValueError(f"no block header at byte {pos}")
        header = _parse_message(file.read_at(header_size, pos + 4))
        block_type = header.get(1, [None])[-1]
        length = _decode_scalar_field(header, 3, -1)
        if block_type is None or length < 0 or start + length > file_size:
            raise ValueError(f"incomplete block at byte {pos}")
        if block_type == b"OSMHeader":
            unsupported = (
                set(_decode_blob(file.read_at(length, start)).get(4, ()))
                - _SUPPORTED_FEATURES
            )
            if unsupported and pos == 0:
                raise UnsupportedFeature(
                    f"requires {b', '.join(sorted(unsupported)).decode(errors='replace')}"
                )
        elif pos == 0:
            raise ValueError("does not start with a header block")
        elif block_type == b"OSMData":
            blocks.append((start, length))
        pos = start + length
    return blocks


class _Block:
    """Decoder for one data block, holding the string table, granularities and offsets shared by its elements."""

    def __init__(self, message: Message) -> None:
        if 1 not in message:
            raise ValueError("data block without a string table")
        self.strings = pa.array(
            _parse_nested_message(message, 1).get(1, []), pa.binary()
        ).cast(pa.string())
        self.nanodegrees = _decode_scalar_field(message, 17, 100)
        self.milliseconds = _decode_scalar_field(message, 18, 1000)
        self.lat_offset = _decode_scalar_field(message, 19, 0)
        self.lon_offset = _decode_scalar_field(message, 20, 0)

    def position(self, lat: np.ndarray, lon: np.ndarray) -> Columns:
        scale = self.nanodegrees
        return {
            "lon": (self.lon_offset + scale * lon) / 1e9,
            "lat": (self.lat_offset + scale * lat) / 1e9,
        }

    def history(self, infos: list[Message], sizes: np.ndarray, dense: bool) -> Columns:
        timestamps = _decode_optional_field(infos, 2, sizes, deltas=dense)
        micros = timestamps.filled(0) * self.milliseconds * 1000
        return {
            "version": np.maximum(
                _decode_optional_field(infos, 1, sizes).filled(0).astype(np.int32), 0
            ),
            "edited_at": pa.array(
                micros, pa.timestamp("us", "UTC"), mask=np.ma.getmaskarray(timestamps)
            ),
        }

    def tags(self, counts: np.ndarray, keys: np.ndarray, values: np.ndarray) -> Columns:
        return {
            "tags": pa.MapArray.from_arrays(
                offsets(counts), self.strings.take(keys), self.strings.take(values)
            )
        }

    def common(self, elements: list[Message], signed_id: bool = False) -> Columns:
        (keys, counts), (values, value_counts) = _decode_repeated_field(
            elements, 2
        ), _decode_repeated_field(elements, 3)
        if (counts != value_counts).any():
            raise ValueError("tag key without a value")
        metadata = self.history(
            [_parse_nested_message(element, 4) for element in elements],
            np.ones(len(elements), int),
            False,
        )
        return {
            "id": _decode_required_field(elements, 1, signed_id),
            **metadata,
            **self.tags(counts, keys, values),
        }

    def dense_nodes(self, messages: list[Message]) -> Columns:
        (ids, sizes), (lat, _), (lon, _) = (
            _decode_repeated_field(messages, field, deltas=True) for field in (1, 8, 9)
        )
        # Keys and values are interleaved; a zero in a key position marks the end of a node's tags.
        keys_vals = _decode_repeated_field(messages, 10)[0]
        zero_indices = np.flatnonzero(keys_vals == 0)
        delimiters = zero_indices[np.diff(zero_indices, prepend=-1) % 2 == 1]
        counts = (
            np.diff(delimiters, prepend=-1) // 2
            if len(keys_vals)
            else np.zeros(len(ids), int)
        )
        pairs = np.delete(keys_vals, delimiters)
        if (
            not len(ids) == len(lat) == len(lon) == len(counts)
            or len(pairs) != 2 * counts.sum()
        ):
            raise ValueError("dense lists of unequal length")
        metadata = self.history(
            [_parse_nested_message(message, 5) for message in messages], sizes, True
        )
        return {
            "id": ids,
            **metadata,
            **self.position(lat, lon),
            **self.tags(counts, pairs[::2], pairs[1::2]),
        }

    def nodes(self, nodes: list[Message]) -> Columns:
        return {
            **self.common(nodes, True),
            **self.position(
                _decode_required_field(nodes, 8, True),
                _decode_required_field(nodes, 9, True),
            ),
        }

    def ways(self, ways: list[Message]) -> Columns:
        refs, counts = _decode_repeated_field(ways, 8, deltas=True)
        return {
            **self.common(ways),
            "refs": pa.ListArray.from_arrays(offsets(counts), refs),
        }

    def relations(self, relations: list[Message]) -> Columns:
        refs, counts = _decode_repeated_field(relations, 9, deltas=True)
        (roles, role_counts), (types, type_counts) = _decode_repeated_field(
            relations, 8
        ), _decode_repeated_field(relations, 10)
        if (counts != role_counts).any() or (counts != type_counts).any():
            raise ValueError("member lists of unequal length")
        members = {
            "type": pa.array(_MEMBER_TYPES).take(types),
            "ref": refs,
            "role": self.strings.take(roles),
        }
        return {
            **self.common(relations),
            "members": build_struct_lists(counts, **members),
        }


def decode_block(data: bytes) -> Iterator[tuple[str, Columns]]:
    """Yield the element type and columns for each run of same-type elements in a data block, in file order."""
    message = _decode_blob(data)
    block = _Block(message)
    decoders = (
        ("node", block.nodes),
        ("node", block.dense_nodes),
        ("way", block.ways),
        ("relation", block.relations),
    )
    groups = map(_parse_message, message.get(2, ()))
    raw_elements = (
        (field, element)
        for group in groups
        for field in (1, 2, 3, 4)
        for element in group.get(field, ())
    )
    for field, run in groupby(raw_elements, itemgetter(0)):
        (element_type, decode), elements = decoders[field - 1], [
            _parse_message(element) for _, element in run
        ]
        # Any group of dense nodes may omit its tags, so dense groups are decoded one at a time.
        for batch in batched(
            elements, 1 if decode == block.dense_nodes else len(elements)
        ):
            yield element_type, decode(list(batch))
