"""Avro binary encoding of flat payment records.

The payment topic carries flat records of strings, doubles and longs, plus
optional (``["null", T]``) fields in later schema versions. This module reads
a writer schema's field list and encodes or decodes one record body. It runs
inside ``mapInArrow`` tasks of the frame jobs, one Arrow batch at a time; the
Spark Avro connector is not required.

Encoding rules (Avro specification, binary encoding):

* long, int: zigzag varint; boolean: one byte;
* double: 8 bytes little-endian IEEE 754; float: 4 bytes;
* string, bytes: zigzag varint byte length, then the bytes (strings UTF-8);
* union: zigzag varint branch index, then the branch's value.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class BodyError(ValueError):
    """The body does not decode completely under the writer schema."""


@dataclass(frozen=True)
class FieldSpec:
    name: str
    branches: tuple[str, ...]  # one primitive, or the branches of a union

    @property
    def nullable(self) -> bool:
        return len(self.branches) > 1


def _primitive(t: object) -> str:
    if isinstance(t, dict):
        t = t.get("type")
    if not isinstance(t, str) or t not in _PRIMITIVES:
        raise ValueError(f"unsupported Avro type for a flat record: {t!r}")
    return t


def record_fields(schema_json: str) -> tuple[FieldSpec, ...]:
    """Field names and types of a flat record schema."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("writer schema is not a record")
    out = []
    for f in schema["fields"]:
        t = f["type"]
        branches = tuple(_primitive(b) for b in t) if isinstance(t, list) else (_primitive(t),)
        out.append(FieldSpec(f["name"], branches))
    return tuple(out)


def _read_varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= end or shift > 63:
            raise BodyError("truncated or overlong varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
    if result >> 64:
        raise BodyError("varint out of range")
    return (result >> 1) ^ -(result & 1), pos


def _read_value(kind: str, buf: bytes, pos: int, end: int) -> tuple[object, int]:
    if kind in ("long", "int"):
        v, pos = _read_varint(buf, pos, end)
        if kind == "int" and not -(1 << 31) <= v < (1 << 31):
            raise BodyError("int out of range")
        return v, pos
    if kind == "double":
        if pos + 8 > end:
            raise BodyError("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind in ("string", "bytes"):
        n, pos = _read_varint(buf, pos, end)
        if n < 0 or pos + n > end:
            raise BodyError("bad length")
        raw = buf[pos:pos + n]
        if kind == "bytes":
            return bytes(raw), pos + n
        try:
            return bytes(raw).decode("utf-8"), pos + n
        except UnicodeDecodeError as exc:
            raise BodyError("invalid UTF-8") from exc
    if kind == "float":
        if pos + 4 > end:
            raise BodyError("truncated float")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "boolean":
        if pos >= end or buf[pos] > 1:
            raise BodyError("bad boolean")
        return buf[pos] == 1, pos + 1
    if kind == "null":
        return None, pos
    raise BodyError(f"unsupported type {kind}")


def decode_record(fields: tuple[FieldSpec, ...], buf: bytes, start: int = 0) -> dict[str, object]:
    """Decode one record body starting at ``start``; every byte must be used."""
    pos, end = start, len(buf)
    out: dict[str, object] = {}
    for f in fields:
        kind = f.branches[0]
        if f.nullable:
            idx, pos = _read_varint(buf, pos, end)
            if not 0 <= idx < len(f.branches):
                raise BodyError("bad union branch")
            kind = f.branches[idx]
        out[f.name], pos = _read_value(kind, buf, pos, end)
    if pos != end:
        raise BodyError("bytes left over")
    return out


def _varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _write_value(kind: str, value: object, out: bytearray) -> None:
    if kind in ("long", "int"):
        out += _varint(int(value))
    elif kind == "double":
        out += struct.pack("<d", float(value))
    elif kind == "string":
        raw = str(value).encode("utf-8")
        out += _varint(len(raw))
        out += raw
    elif kind == "bytes":
        out += _varint(len(value))
        out += bytes(value)
    elif kind == "float":
        out += struct.pack("<f", float(value))
    elif kind == "boolean":
        out.append(1 if value else 0)
    elif kind != "null":
        raise ValueError(f"unsupported type {kind}")


def encode_record(fields: tuple[FieldSpec, ...], record: dict[str, object]) -> bytes:
    """Avro binary body of one record; a union takes its first matching branch."""
    out = bytearray()
    for f in fields:
        value = record.get(f.name)
        if f.nullable:
            idx = f.branches.index("null") if value is None else next(
                i for i, b in enumerate(f.branches) if b != "null")
            out += _varint(idx)
            _write_value(f.branches[idx], value, out)
        else:
            if value is None:
                raise ValueError(f"field {f.name} is not nullable")
            _write_value(f.branches[0], value, out)
    return bytes(out)


def frame(schema_id: int, body: bytes) -> bytes:
    """Message value: magic byte 0, 4-byte big-endian schema id, then the body."""
    return b"\x00" + schema_id.to_bytes(4, "big") + body
