"""Helpers for writing and reading OSM PBF files with the protobuf library, independently of the package's decoder."""

import struct
import zlib
from itertools import accumulate

import pytest

descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
message_factory = pytest.importorskip("google.protobuf.message_factory")

MEMBER_TYPES = ["node", "way", "relation"]

# PBF message schemas, with each field written as "name number type". A trailing asterisk marks a repeated field.
_COMMON_FIELDS = "keys 2 uint32*, vals 3 uint32*, info 4 Info"
_MESSAGES = {
    "BlobHeader": "type 1 string, datasize 3 int32",
    "Blob": "raw 1 bytes, raw_size 2 int32, zlib_data 3 bytes, lzma_data 4 bytes",
    "HeaderBlock": "required_features 4 string*",
    "StringTable": "s 1 bytes*",
    "Info": "version 1 int32, timestamp 2 int64",
    "DenseInfo": "version 1 int32*, timestamp 2 sint64*",
    "Node": f"id 1 sint64, {_COMMON_FIELDS}, lat 8 sint64, lon 9 sint64",
    "DenseNodes": "id 1 sint64*, denseinfo 5 DenseInfo, lat 8 sint64*, lon 9 sint64*, keys_vals 10 int32*",
    "Way": f"id 1 int64, {_COMMON_FIELDS}, refs 8 sint64*",
    "Relation": f"id 1 int64, {_COMMON_FIELDS}, roles_sid 8 int32*, memids 9 sint64*, types 10 int32*",
    "Group": "nodes 1 Node*, dense 2 DenseNodes, ways 3 Way*, relations 4 Relation*",
    "Block": (
        "stringtable 1 StringTable, groups 2 Group*, granularity 17 int32, date_granularity 18 int32,"
        " lat_offset 19 int64, lon_offset 20 int64"
    ),
}


def _build_message_classes():
    file_proto = descriptor_pb2.FileDescriptorProto(name="osm.proto")
    field_proto = descriptor_pb2.FieldDescriptorProto
    for message_name, fields in _MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, field_type in map(str.split, fields.split(",")):
            label = (
                field_proto.LABEL_REPEATED
                if field_type.endswith("*")
                else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=name, number=int(number), label=label)
            field_type = field_type.rstrip("*")
            if field_type in _MESSAGES:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{field_type}"
            else:
                field.type = getattr(field_proto, f"TYPE_{field_type.upper()}")
    return message_factory.GetMessages([file_proto])


PB = _build_message_classes()


def encode_file_block(block_type, message, packing="zlib_data"):
    content = message.SerializeToString()
    blob = PB["Blob"](
        raw_size=len(content),
        **{packing: content if packing == "raw" else zlib.compress(content)},
    )
    header = PB["BlobHeader"](
        type=block_type, datasize=blob.ByteSize()
    ).SerializeToString()
    return struct.pack(">I", len(header)) + header + blob.SerializeToString()


def header_block(*features):
    return encode_file_block(
        "OSMHeader", PB["HeaderBlock"](required_features=["OsmSchema-V0.6", *features])
    )


def data_block(elements, packing="zlib_data"):
    """Encode elements built by ``tests.maps`` as one block, using non-dense nodes and unpacked repeated fields."""
    string_table, block = {"": 0}, PB["Block"]()

    def intern_strings(texts):
        return [string_table.setdefault(text, len(string_table)) for text in texts]

    def delta_encode(values):
        return [value - previous for previous, value in zip([0, *values], values)]

    for element in elements:
        group, tags = block.groups.add(), element["tags"]
        common_fields = {
            "id": element["id"],
            "keys": intern_strings(tags),
            "vals": intern_strings(tags.values()),
        }
        common_fields["info"] = {"version": element["version"]}
        if element["element_type"] == "node":
            group.nodes.add(
                **common_fields,
                lat=round(element["lat"] * 1e7),
                lon=round(element["lon"] * 1e7),
            )
        elif element["element_type"] == "way":
            group.ways.add(**common_fields, refs=delta_encode(element["refs"]))
        else:
            types, refs, roles = (
                [member[key] for member in element["members"]]
                for key in ("type", "ref", "role")
            )
            type_codes = map(MEMBER_TYPES.index, types)
            group.relations.add(
                **common_fields,
                types=type_codes,
                memids=delta_encode(refs),
                roles_sid=intern_strings(roles),
            )
    block.stringtable.s.extend(text.encode() for text in string_table)
    return encode_file_block("OSMData", block, packing)


def encode_extract(*blocks):
    return header_block() + b"".join(map(data_block, blocks))


def _iter_block_elements(block):
    strings = [entry.decode() for entry in block.stringtable.s]
    granularity = block.granularity or 100
    date_granularity = block.date_granularity or 1000

    def build_row(
        kind, element_id, version, timestamp, tag_pairs, position=None, refs=None
    ):
        lon = position and (block.lon_offset + granularity * position[0]) / 1e9
        lat = position and (block.lat_offset + granularity * position[1]) / 1e9
        tags = "|".join(
            f"{key}={value}"
            for key, value in sorted((strings[k], strings[v]) for k, v in tag_pairs)
        )
        return (
            kind,
            element_id,
            version,
            None if timestamp is None else timestamp * date_granularity,
            lon,
            lat,
            refs,
            tags,
        )

    def decode_element(kind, element, **fields):
        timestamp = (
            element.info.timestamp if element.info.HasField("timestamp") else None
        )
        return build_row(
            kind,
            element.id,
            element.info.version,
            timestamp,
            zip(element.keys, element.vals),
            **fields,
        )

    for group in block.groups:
        yield from (
            decode_element("node", node, position=(node.lon, node.lat))
            for node in group.nodes
        )
        dense = group.dense
        keys_vals = iter(dense.keys_vals)
        versions = iter(dense.denseinfo.version)
        timestamps = accumulate(dense.denseinfo.timestamp)
        for node_id, *position in zip(
            *map(accumulate, (dense.id, dense.lon, dense.lat))
        ):
            tag_pairs = []
            while key := next(keys_vals, 0):
                tag_pairs.append((key, next(keys_vals)))
            yield build_row(
                "node",
                node_id,
                next(versions, 0),
                next(timestamps, None),
                tag_pairs,
                position,
            )
        yield from (
            decode_element("way", way, refs=",".join(map(str, accumulate(way.refs))))
            for way in group.ways
        )
        for relation in group.relations:
            members = zip(
                relation.types, accumulate(relation.memids), relation.roles_sid
            )
            member_text = ",".join(
                f"{MEMBER_TYPES[type_code]}:{ref}:{strings[role]}"
                for type_code, ref, role in members
            )
            yield decode_element("relation", relation, refs=member_text)


def read(content):
    """Yield (type, id, version, timestamp in ms, lon, lat, refs, tags) for each element of a well-formed PBF file."""
    offset = 0
    while offset < len(content):
        blob_start = offset + 4 + struct.unpack_from(">I", content, offset)[0]
        header = PB["BlobHeader"].FromString(content[offset + 4 : blob_start])
        offset = blob_start + header.datasize
        if header.type == "OSMData":
            blob = PB["Blob"].FromString(content[blob_start:offset])
            yield from _iter_block_elements(
                PB["Block"].FromString(blob.raw or zlib.decompress(blob.zlib_data))
            )
