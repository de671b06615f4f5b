"""Vectorised Avro binary encoding and decoding of flat records in Arrow batches.

``from_avro`` and ``to_avro`` require a package that is not bundled with Spark and accept only one schema per
column, whereas a topic mixes several. Each step here processes one field across the whole batch, so Python
loops iterate over fields rather than rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Supported Avro primitive and logical types, mapped to Arrow types. Decimals must fit in 64 bits.
ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp-micros": pa.timestamp("us"),
    **{
        f"decimal({precision},{scale})": pa.decimal128(precision, scale)
        for precision in range(1, 19)
        for scale in range(precision + 1)
    },
}
# Underlying integer types for dates and timestamps.
_TEMPORAL_STORAGE_TYPES = {"date": pa.int32(), "timestamp-micros": pa.int64()}

# A 64-bit varint has up to ten 7-bit groups, least significant first.
_VARINT_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)
_CONTINUATION_BIT = 0x80


class AvroField(NamedTuple):
    name: str
    # One of the keys of ``ARROW_TYPES``.
    kind: str
    # Index of the null branch in a nullable union: 0 or 1.
    null_branch: int | None = None


def encode(columns: Mapping[str, pa.Array], fields: Sequence[AvroField]) -> pa.Array:
    """Encode each row as an Avro binary record, or null if a non-nullable field is null."""
    parts = []
    for field in fields:
        values = columns[field.name].cast(ARROW_TYPES[field.kind])
        encoded = pc.if_else(
            values.is_valid(), _encode_values(values, field.kind), None
        )
        if field.null_branch is not None:
            is_null = values.is_null().to_numpy(zero_copy_only=False)
            parts.append(
                _encode_longs(
                    np.where(is_null, field.null_branch, 1 - field.null_branch)
                )
            )
            encoded = encoded.fill_null(b"")
        parts.append(encoded)
    return pc.binary_join_element_wise(*parts, b"")


def _encode_values(values: pa.Array, kind: str) -> pa.Array:
    if kind == "string":
        return _add_length_prefix(values.fill_null("").cast(pa.binary()))
    if kind == "boolean":
        return pc.if_else(values, b"\1", b"\0")
    if kind.startswith("decimal"):
        words = np.frombuffer(
            values.buffers()[1], "<i8", 2 * len(values), 16 * values.offset
        )
        return _add_length_prefix(_encode_twos_complement(words[::2]))
    numbers = (
        values.cast(_TEMPORAL_STORAGE_TYPES.get(kind, values.type))
        .fill_null(0)
        .to_numpy()
    )
    if kind == "double":
        return _build_binary_array(
            numbers.astype("<f8").view(np.uint8), np.arange(len(numbers) + 1) * 8
        )
    return _encode_longs(numbers)


def _add_length_prefix(values: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        _encode_longs(pc.binary_length(values).to_numpy()), values, b""
    )


def _encode_twos_complement(numbers: np.ndarray) -> pa.Array:
    """Encode integers as big-endian two's complement, omitting redundant sign-extension bytes."""
    high_bits = np.where(numbers < 0, ~numbers, numbers)[:, None] >> np.arange(
        55, 0, -8
    )
    byte_mask = np.column_stack([high_bits > 0, np.ones(len(numbers), bool)])
    raw_bytes = numbers.astype(">i8").view(np.uint8).reshape(-1, 8)
    return _build_binary_array(
        raw_bytes[byte_mask], np.append(0, byte_mask.sum(axis=1).cumsum())
    )


def _encode_longs(numbers: np.ndarray) -> pa.Array:
    numbers = numbers.astype(np.int64)
    remaining = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)[
        :, None
    ] >> _VARINT_SHIFTS
    byte_mask = (remaining > 0) | (_VARINT_SHIFTS == 0)
    varint_bytes = np.where(
        remaining >= _CONTINUATION_BIT, remaining | _CONTINUATION_BIT, remaining
    ).astype(np.uint8)
    return _build_binary_array(
        varint_bytes[byte_mask], np.append(0, byte_mask.sum(axis=1).cumsum())
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode(
    payloads: pa.Array, fields: Sequence[AvroField]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Decode non-null Avro payloads into columns and a mask of the payloads containing exactly one valid record."""
    reader = _BatchReader(payloads)
    all_rows = np.ones(len(payloads), bool)
    columns = {}
    for field in fields:
        present = all_rows
        if field.null_branch is not None:
            branch = reader.longs(all_rows)
            reader.valid &= (branch == 0) | (branch == 1)
            present = branch != field.null_branch
        columns[field.name] = pc.if_else(
            present, reader.values(field.kind, present), None
        )
    return columns, reader.valid & (reader.at == reader.end)


class _BatchReader:
    """A reader with one offset per payload. Reads advance only the rows that are ``present`` and still valid."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(payloads) + 1, payloads.offset * 4
        ).astype(np.int64)
        # Pad the buffer so vectorised reads stay in bounds even for rows that do not advance.
        self._data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.at, self.end = offsets[:-1], offsets[1:]
        self.valid = np.ones(len(payloads), bool)

    def values(self, kind: str, present: np.ndarray) -> pa.Array:
        if kind == "string":
            return self._strings(present)
        if kind == "double":
            return pa.array(self._eight_bytes(self._advance(present, 8), "<f8"))
        if kind == "boolean":
            flags = self._data[self._advance(present, 1)] * present
            self.valid &= flags <= 1
            return pa.array(flags == 1)
        if kind.startswith("decimal"):
            return self._decimals(present, ARROW_TYPES[kind])
        numbers = self.longs(present)
        if kind in ("int", "date"):
            self.valid &= numbers == numbers.astype(np.int32)
        if kind in _TEMPORAL_STORAGE_TYPES:
            return (
                pa.array(numbers)
                .cast(_TEMPORAL_STORAGE_TYPES[kind], safe=False)
                .cast(ARROW_TYPES[kind])
            )
        return pa.array(numbers)

    def _eight_bytes(self, start: np.ndarray, dtype: str) -> np.ndarray:
        return self._data[start[:, None] + np.arange(8)].view(dtype).ravel()

    def _decimals(
        self, present: np.ndarray, decimal_type: pa.Decimal128Type
    ) -> pa.Array:
        size = self.longs(present)
        unscaled = self._eight_bytes(self._advance(present, size), ">i8") >> 8 * (
            8 - np.clip(size, 1, 8)
        )
        in_range = (
            (size >= 1)
            & (size <= 8)
            & (-(10**decimal_type.precision) < unscaled)
            & (unscaled < 10**decimal_type.precision)
        )
        self.valid &= in_range | ~present
        words = np.column_stack([unscaled, unscaled >> 63]) * in_range[:, None]
        return pa.Array.from_buffers(
            decimal_type, len(present), [None, pa.py_buffer(words.astype("<i8"))]
        )

    def longs(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        has_more = present
        for shift in _VARINT_SHIFTS:
            varint_byte = self._data[self._advance(has_more, 1)] * (
                has_more & self.valid
            )
            zigzag |= (varint_byte % _CONTINUATION_BIT).astype(np.uint64) << shift
            has_more = varint_byte >= _CONTINUATION_BIT
            if shift == _VARINT_SHIFTS[-1]:
                self.valid &= varint_byte <= 1
            if not has_more.any():
                break
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _strings(self, present: np.ndarray) -> pa.Array:
        start = self._advance(present, self.longs(present))
        # Even-indexed slices are the strings; odd-indexed slices are the bytes between them.
        slices = _build_binary_array(
            self._data, np.column_stack([start, self.at]).ravel()
        )
        raw_strings = slices.take(np.arange(0, len(slices), 2))
        try:
            return raw_strings.cast(pa.string())
        except pa.ArrowInvalid:
            self.valid &= [
                raw == raw.decode(errors="ignore").encode()
                for raw in raw_strings.to_pylist()
            ]
            return pc.if_else(self.valid, raw_strings, b"").cast(pa.string())

    def _advance(self, present: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Advance by ``size`` bytes and return the start offsets. Mark payloads with too few bytes as invalid."""
        start = self.at
        self.valid &= ~present | ((size >= 0) & (size <= self.end - start))
        self.at = start + np.where(present & self.valid, size, 0)
        return start


def decode_by_schema_id(
    schema_ids: pa.Array,
    payloads: pa.Array,
    schemas: Mapping[int, Sequence[AvroField]],
    target_type: pa.StructType,
) -> pa.Array:
    """Decode each payload with the writer schema for its ID into ``target_type``, matching fields by name.

    The struct is null if the schema ID is null or unknown, or the payload is not exactly one valid record.
    """
    chunks = [pa.nulls(1, target_type)]
    take_indices = np.zeros(len(payloads), np.int64)
    for schema_id in set(pc.unique(schema_ids).to_pylist()) & schemas.keys():
        row_indices = pc.indices_nonzero(pc.equal(schema_ids, schema_id)).to_numpy()
        columns, valid = decode(payloads.take(row_indices), schemas[schema_id])
        take_indices[row_indices[valid]] = sum(map(len, chunks)) + np.flatnonzero(valid)
        arrays = [
            _coerce_to_type(columns.get(field.name), field.type, len(row_indices))
            for field in target_type
        ]
        chunks.append(pa.StructArray.from_arrays(arrays, fields=list(target_type)))
    return pa.concat_arrays(chunks).take(take_indices)


def _coerce_to_type(
    values: pa.Array | None, target_type: pa.DataType, rows: int
) -> pa.Array:
    """Cast int64 to double or any type to string as needed. Return nulls for missing or incompatible fields."""
    if values is None:
        return pa.nulls(rows, target_type)
    is_compatible = target_type in (values.type, pa.string()) or (
        values.type,
        target_type,
    ) == (pa.int64(), pa.float64())
    return (
        values.cast(target_type, safe=False)
        if is_compatible
        else pa.nulls(rows, target_type)
    )
