"""Encode element table rows as ``.osm.pbf`` blocks, independently of the reader implementation."""

import itertools
import zlib
from collections.abc import Iterable
from pathlib import Path


def write_files(blocks: list[dict], folder: Path) -> str:
    folder.mkdir(exist_ok=True)
    for row in sorted(blocks, key=lambda row: row["block_id"]):
        with open(folder / row["file_name"], "ab") as file:
            file.write(row["payload"])
    return str(folder)


def varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + varint(value >> 7)
    )


def field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return varint(field_number << 3) + varint(value)
    return varint(field_number << 3 | 2) + varint(len(value)) + value


def encode_packed_field(field_number: int, values: Iterable[int]) -> bytes:
    payload = b"".join(map(varint, values))
    return field(field_number, payload) if payload else b""


def encode_zigzag(value: int) -> int:
    return value * 2 if value >= 0 else -value * 2 - 1


def encode_deltas(values: Iterable[int]) -> list[int]:
    return [
        encode_zigzag(current - previous)
        for previous, current in itertools.pairwise([0, *values])
    ]


def block(block_type: str, message: bytes, compress: bool = True) -> bytes:
    blob = (
        field(2, len(message)) + field(3, zlib.compress(message))
        if compress
        else field(1, message)
    )
    header = field(1, block_type.encode()) + field(3, len(blob))
    return len(header).to_bytes(4) + header + blob


def header_block(*features: str) -> bytes:
    required_features = features or ("OsmSchema-V0.6", "DenseNodes")
    return block(
        "OSMHeader",
        b"".join(field(4, feature.encode()) for feature in required_features),
    )


def data_block(
    nodes=(),
    ways=(),
    relations=(),
    dense=True,
    compress=True,
    granularity=100,
    offset=0,
    metadata=True,
) -> bytes:
    string_ids = {}

    def intern_string(value: str) -> int:
        return string_ids.setdefault(value, len(string_ids) + 1)

    def scale_coordinate(degrees: float) -> int:
        return (round(degrees * 1e9) - offset) // granularity

    def get_epoch_seconds(element: dict) -> int:
        return int(element["edited_at"].timestamp())

    def encode_tags_and_info(element: dict) -> bytes:
        tags = encode_packed_field(
            2, map(intern_string, element["tags"])
        ) + encode_packed_field(3, map(intern_string, element["tags"].values()))
        if not metadata:
            return tags
        uid = field(4, element["uid"]) if element["uid"] else b""
        return tags + field(
            4,
            field(1, element["version_no"])
            + field(2, get_epoch_seconds(element))
            + uid,
        )

    def encode_node(node: dict) -> bytes:
        position = field(8, encode_zigzag(scale_coordinate(node["lat"]))) + field(
            9, encode_zigzag(scale_coordinate(node["lon"]))
        )
        return field(
            1,
            field(1, encode_zigzag(node["id"])) + encode_tags_and_info(node) + position,
        )

    def encode_dense_nodes() -> bytes:
        message = encode_packed_field(1, encode_deltas(node["id"] for node in nodes))
        if metadata:
            edit_info = encode_packed_field(
                2, encode_deltas(map(get_epoch_seconds, nodes))
            ) + encode_packed_field(
                4, encode_deltas(node["uid"] or 0 for node in nodes)
            )
            message += field(
                5,
                encode_packed_field(1, (node["version_no"] for node in nodes))
                + edit_info,
            )
        for field_number, axis in ((8, "lat"), (9, "lon")):
            message += encode_packed_field(
                field_number,
                encode_deltas(scale_coordinate(node[axis]) for node in nodes),
            )
        if any(node["tags"] for node in nodes):
            message += encode_packed_field(
                10,
                (
                    string_id
                    for node in nodes
                    for string_id in [
                        *map(intern_string, itertools.chain(*node["tags"].items())),
                        0,
                    ]
                ),
            )
        return field(2, message)

    def encode_relation(element: dict) -> bytes:
        members = element["members"]
        roles = encode_packed_field(8, (intern_string(m["role"]) for m in members))
        refs = encode_packed_field(9, encode_deltas(m["ref"] for m in members))
        types = encode_packed_field(
            10, (["node", "way", "relation"].index(m["type"]) for m in members)
        )
        return field(
            4,
            field(1, element["id"])
            + encode_tags_and_info(element)
            + roles
            + refs
            + types,
        )

    groups = [
        encode_dense_nodes() if dense and nodes else b"".join(map(encode_node, nodes)),
        b"".join(
            field(
                3,
                field(1, way["id"])
                + encode_tags_and_info(way)
                + encode_packed_field(8, encode_deltas(way["refs"])),
            )
            for way in ways
        ),
        b"".join(map(encode_relation, relations)),
    ]
    string_table = field(
        1, b"".join(field(1, value.encode()) for value in ["", *string_ids])
    )
    coordinate_settings = field(17, granularity) * (granularity != 100) + (
        field(19, offset) + field(20, offset)
    ) * (offset != 0)
    return block(
        "OSMData",
        string_table
        + b"".join(field(2, group) for group in groups if group)
        + coordinate_settings,
        compress,
    )
