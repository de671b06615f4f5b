"""Plain Python reference implementations for results that SQL cannot express."""

import struct
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import BytesIO


def cluster_roots(groups: Iterable[Iterable[str]]) -> dict[str, str]:
    """Merge overlapping groups and map each member to the smallest member of its connected component."""
    clusters: list[set[str]] = []
    for group in map(set, groups):
        overlapping = [cluster for cluster in clusters if cluster & group]
        clusters = [cluster for cluster in clusters if not cluster & group] + [
            group.union(*overlapping)
        ]
    return {member: min(cluster) for cluster in clusters for member in cluster}


def avro_record(body: bytes, fields: list[dict]) -> dict | None:
    """Decode an Avro body using the given schema fields. Return None unless it is exactly one valid record."""
    stream = BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if size < 0 or len(data := stream.read(size)) < size:
            raise ValueError
        return data

    def read_varint(bits: int = 64) -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                break
        if byte >= 0x80 or zigzag >> bits:
            raise ValueError
        return (zigzag >> 1) ^ -(zigzag & 1)

    def read_value(avro_type: str | list | dict):
        match avro_type:
            case [first, second]:
                return read_value({0: first, 1: second}[read_varint()])
            case "string":
                return read_bytes(read_varint()).decode()
            case "boolean":
                return {b"\0": False, b"\1": True}[read_bytes(1)]
            case {"logicalType": "date"}:
                return date(1970, 1, 1) + timedelta(read_varint(32))
            case {"logicalType": "timestamp-micros"}:
                return datetime(1970, 1, 1) + timedelta(microseconds=read_varint())
            case {"logicalType": "decimal", "scale": scale}:
                return Decimal(
                    int.from_bytes(read_bytes(read_varint()), signed=True)
                ).scaleb(-scale)
            case "double":
                return struct.unpack("<d", read_bytes(8))[0]
            case "int" | "long":
                return read_varint(32 if avro_type == "int" else 64)

    try:
        record = {field["name"]: read_value(field["type"]) for field in fields}
    except (ValueError, KeyError):
        return None
    return None if stream.read() else record
