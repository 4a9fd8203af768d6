"""Column-at-a-time decoding of flat Avro record bodies in an Arrow batch.

Instead of walking one message at a time, every field is read for all
messages of a batch at once with NumPy: a cursor array holds each message's
read position, varints are decoded from a (rows x 10) byte window, doubles
are gathered as 8-byte groups, and strings become one Arrow array built from
a gathered byte buffer and computed offsets. A message that runs past its
end, has a bad union branch or leaves bytes over is marked failed, exactly as
:func:`cardwatch.sources.avro_records.decode_record` would fail it.

Encoding works the same way in reverse: byte counts per field give each
message's offsets, and every field is written for all rows at once.

Types covered are those of the payment records (string, double, long and
unions with null). A schema with any other type is handled by the
message-at-a-time codec instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cardwatch.sources.avro_records import FieldSpec

VECTOR_KINDS = {"string", "double", "long", "null"}
_K = np.arange(10)
_SHIFTS = (7 * _K).astype(np.uint64)


def supports(fields: tuple[FieldSpec, ...]) -> bool:
    """True when every field type is one the column codec covers."""
    return all(b in VECTOR_KINDS for f in fields for b in f.branches)


def _varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(zigzag-decoded values, byte lengths, ok) of the varints starting at ``pos``."""
    window = data[pos[:, None] + _K]
    last = window < 0x80
    has_last = last.any(axis=1)
    length = np.argmax(last, axis=1) + 1
    ok = has_last & (pos + length <= end) & ~((length == 10) & (window[:, 9] > 1))
    parts = (window & 0x7F).astype(np.uint64) << _SHIFTS
    parts[_K[None, :] >= length[:, None]] = 0
    u = np.bitwise_or.reduce(parts, axis=1)
    values = (u >> np.uint64(1)).astype(np.int64) ^ -(u & np.uint64(1)).astype(np.int64)
    return values, length, ok


class _Strings:
    """Pieces of one string column: row indices, byte starts and lengths."""

    def __init__(self) -> None:
        self.rows: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.rows.append(rows)
        self.starts.append(starts)
        self.lengths.append(lengths)

    def build(self, data: np.ndarray, n: int, keep: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The string array (nulls where absent or not kept) and rows holding invalid UTF-8."""
        rows = np.concatenate(self.rows) if self.rows else np.zeros(0, np.int64)
        starts = np.concatenate(self.starts) if self.starts else np.zeros(0, np.int64)
        lengths = np.concatenate(self.lengths) if self.lengths else np.zeros(0, np.int64)
        sel = keep[rows]
        rows, starts, lengths = rows[sel], starts[sel], lengths[sel]
        order = np.argsort(rows, kind="stable")
        rows, starts, lengths = rows[order], starts[order], lengths[order]
        full_len = np.zeros(n, np.int64)
        full_len[rows] = lengths
        offsets = np.zeros(n + 1, np.int64)
        np.cumsum(full_len, out=offsets[1:])
        total = int(offsets[-1])
        first = offsets[rows]
        gather = np.repeat(starts - first, lengths) + np.arange(total, dtype=np.int64)
        buffer = data[gather] if total else np.zeros(0, np.uint8)
        valid = np.zeros(n, bool)
        valid[rows] = True
        bad_rows = np.zeros(0, np.int64)
        if offsets[-1] >= 2**31:
            raise ValueError("batch too large for 32-bit string offsets")
        arr = pa.Array.from_buffers(
            pa.string(), n,
            [pa.py_buffer(np.packbits(valid, bitorder="little")),
             pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer)])
        try:
            arr.validate(full=True)
        except pa.ArrowInvalid:
            raw = buffer.tobytes()
            bad = []
            for r in rows:
                try:
                    raw[offsets[r]:offsets[r + 1]].decode("utf-8")
                except UnicodeDecodeError:
                    bad.append(r)
            bad_rows = np.asarray(bad, np.int64)
        return arr, bad_rows


def decode_batch(values: pa.Array, schema_of_row: np.ndarray,
                 schemas: dict[int, tuple[FieldSpec, ...]], columns: list[tuple[str, str]],
                 start: int = 5) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Decode the bodies of ``values`` (binary) from byte ``start`` on.

    ``schema_of_row`` gives each row's schema id, or -1 for rows to leave
    alone; every id used must be in ``schemas`` and supported. ``columns``
    lists the wanted (name, kind) outputs. Returns the rows that decoded and
    one Arrow array per wanted column, null where a row did not decode or
    lacks the field.
    """
    n = len(values)
    bufs = values.buffers()
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=width, count=n + 1 + values.offset)[values.offset:]
    raw = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    data = np.concatenate([raw, np.zeros(16, np.uint8)])
    ok = np.zeros(n, bool)
    numbers = {name: (np.zeros(n, np.float64 if kind == "double" else np.int64), np.zeros(n, bool))
               for name, kind in columns if kind != "string"}
    strings = {name: _Strings() for name, kind in columns if kind == "string"}

    for sid, fields in schemas.items():
        rows = np.nonzero(schema_of_row == sid)[0]
        if rows.size == 0:
            continue
        pos = offsets[rows].astype(np.int64) + start
        end = offsets[rows + 1].astype(np.int64)
        good = pos <= end
        pos = np.minimum(pos, end)
        for f in fields:
            kind = np.full(rows.size, -1)
            if f.nullable:
                branch, blen, bok = _varints(data, pos, end)
                bok &= good & (branch >= 0) & (branch < len(f.branches))
                good &= bok
                pos = np.where(good, pos + blen, pos)
                kind = np.where(good, branch, -1)
            else:
                kind[:] = 0
            for bi, b in enumerate(f.branches):
                sel = good & (kind == bi)
                if not sel.any() or b == "null":
                    continue
                p, e = pos[sel], end[sel]
                if b == "double":
                    fine = p + 8 <= e
                    vals = data[p[:, None] + np.arange(8)].copy().view("<f8")[:, 0]
                    new_pos = p + 8
                    target = numbers.get(f.name)
                    if target is not None:
                        target[0][rows[sel]] = vals
                        target[1][rows[sel]] = fine
                elif b == "long":
                    vals, vlen, fine = _varints(data, p, e)
                    new_pos = p + vlen
                    target = numbers.get(f.name)
                    if target is not None:
                        target[0][rows[sel]] = vals
                        target[1][rows[sel]] = fine
                else:  # string
                    lens, vlen, fine = _varints(data, p, e)
                    body = p + vlen
                    fine &= (lens >= 0) & (lens <= e - body)
                    new_pos = body + np.where(fine, lens, 0)
                    # Every string is checked for UTF-8, wanted or not.
                    strings.setdefault(f.name, _Strings()).add(rows[sel][fine], body[fine],
                                                               lens[fine])
                idx = np.nonzero(sel)[0]
                good[idx] &= fine
                pos[idx] = np.where(fine, new_pos, pos[idx])
        good &= pos == end
        ok[rows] = good

    wanted = {name for name, _ in columns}
    arrays: dict[str, pa.Array] = {}
    failed = False
    for name, s in strings.items():
        arr, bad = s.build(data, n, ok)
        if bad.size:
            ok[bad] = False
            failed = True
        arrays[name] = arr
    if failed:  # rows with invalid UTF-8 fail as a whole: null in every column
        for name, s in strings.items():
            arrays[name] = s.build(data, n, ok)[0]
    for name in list(arrays):
        if name not in wanted:
            del arrays[name]
    for name, kind in columns:
        if kind == "string":
            continue
        vals, present = numbers[name]
        mask = ~(present & ok)
        arrays[name] = pa.array(vals, pa.float64() if kind == "double" else pa.int64(), mask=mask)
    return ok, arrays


def _zigzag_varints(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows x 10 byte matrix, byte count) of the zigzag varints of int64 values."""
    zz = ((v.astype(np.int64) << np.int64(1)) ^ (v.astype(np.int64) >> np.int64(63))).view(np.uint64)
    groups = ((zz[:, None] >> _SHIFTS) & np.uint64(0x7F)).astype(np.uint8)
    nonzero = groups != 0
    count = np.where(nonzero.any(axis=1), 10 - np.argmax(nonzero[:, ::-1], axis=1), 1)
    cont = _K[None, :] < (count[:, None] - 1)
    return groups | (cont.astype(np.uint8) << np.uint8(7)), count


def _write_varints(out: np.ndarray, cursor: np.ndarray, rows: np.ndarray, v: np.ndarray) -> None:
    mat, count = _zigzag_varints(v)
    for k in range(10):
        sel = count > k
        if not sel.any():
            break
        out[cursor[rows[sel]] + k] = mat[sel, k]
    cursor[rows] += count


def _string_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(byte starts, byte lengths, data buffer) of a string array's values."""
    arr = arr.cast(pa.string())
    n = len(arr)
    bufs = arr.buffers()
    offs = np.frombuffer(bufs[1], dtype=np.int32, count=n + 1 + arr.offset)[arr.offset:]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return offs[:-1].astype(np.int64), np.diff(offs).astype(np.int64), data


def encode_batch(columns: dict[str, pa.Array], fields: tuple[FieldSpec, ...], schema_id: int
                 ) -> pa.Array:
    """Framed messages (magic byte, big-endian schema id, Avro body) for every row.

    A union takes its null branch for null values and its other branch
    otherwise; a null in a field that is not a union raises ValueError.
    """
    if not supports(fields):
        raise ValueError("schema has types the column encoder does not cover")
    n = len(next(iter(columns.values())))
    sizes = np.full(n, 5, np.int64)
    plan = []
    for f in fields:
        col = columns.get(f.name)
        present = (np.ones(n, bool) if col is None or col.null_count == 0
                   else col.is_valid().to_numpy(zero_copy_only=False))
        if col is None:
            present = np.zeros(n, bool)
        if not f.nullable and not present.all():
            raise ValueError(f"field {f.name} is not nullable")
        kind = next(b for b in f.branches if b != "null") if f.nullable else f.branches[0]
        entry = {"field": f, "kind": kind, "present": present}
        if f.nullable:
            sizes += 1  # branch index 0 or 1 is one byte
        rows = np.nonzero(present)[0]
        if kind == "double":
            entry["values"] = col.to_numpy(zero_copy_only=False)[rows].astype("<f8")
            sizes[rows] += 8
        elif kind == "long":
            entry["values"] = col.to_numpy(zero_copy_only=False)[rows].astype(np.int64)
            sizes[rows] += _zigzag_varints(entry["values"])[1]
        elif kind == "string":
            starts, lengths, data = _string_parts(col)
            entry.update(starts=starts[rows], lengths=lengths[rows], data=data)
            sizes[rows] += _zigzag_varints(lengths[rows])[1] + lengths[rows]
        plan.append((rows, entry))
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    if offsets[-1] >= 2**31:
        raise ValueError("batch too large for 32-bit binary offsets")
    out = np.zeros(int(offsets[-1]), np.uint8)
    cursor = offsets[:-1].copy()
    header = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big"), np.uint8)
    out[cursor[:, None] + np.arange(5)] = header
    cursor += 5
    for rows, entry in plan:
        f = entry["field"]
        if f.nullable:
            null_index = f.branches.index("null")
            value_index = 1 - null_index
            out[cursor] = np.where(entry["present"], value_index * 2, null_index * 2)
            cursor += 1
        if entry["kind"] == "double":
            out[cursor[rows][:, None] + np.arange(8)] = entry["values"].view(np.uint8).reshape(-1, 8)
            cursor[rows] += 8
        elif entry["kind"] == "long":
            _write_varints(out, cursor, rows, entry["values"])
        elif entry["kind"] == "string":
            lengths = entry["lengths"]
            _write_varints(out, cursor, rows, lengths)
            total = int(lengths.sum())
            if total:
                first = np.zeros(len(lengths), np.int64)
                np.cumsum(lengths[:-1], out=first[1:])
                step = np.arange(total, dtype=np.int64)
                dest = np.repeat(cursor[rows] - first, lengths) + step
                src = np.repeat(entry["starts"] - first, lengths) + step
                out[dest] = entry["data"][src]
            cursor[rows] += lengths
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                 pa.py_buffer(out)])
