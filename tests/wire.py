"""A small, independent protobuf wire reader used to check the decoders."""

from __future__ import annotations

import struct


class Bad(Exception):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if i >= len(buf):
            raise Bad("truncated varint")
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, i
        shift += 7
        if shift >= 70:
            raise Bad("varint too long")


def fields(buf: bytes) -> dict[int, list]:
    """Field number -> list of raw values (ints for varint/fixed, bytes for length-delimited)."""
    out: dict[int, list] = {}
    i = 0
    while i < len(buf):
        key, i = _varint(buf, i)
        number, wt = key >> 3, key & 7
        if number == 0:
            raise Bad("field 0")
        if wt == 0:
            v, i = _varint(buf, i)
        elif wt == 1:
            if i + 8 > len(buf):
                raise Bad("truncated fixed64")
            v = buf[i:i + 8]
            i += 8
        elif wt == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise Bad("truncated bytes")
            v = buf[i:i + n]
            i += n
        elif wt == 5:
            if i + 4 > len(buf):
                raise Bad("truncated fixed32")
            v = buf[i:i + 4]
            i += 4
        else:
            raise Bad(f"wire type {wt}")
        out.setdefault(number, []).append((wt, v))
    return out


def _last(f, n, wt, default):
    vals = [v for w, v in f.get(n, []) if w == wt]
    other = [w for w, _ in f.get(n, []) if w != wt]
    if other:
        raise Bad("wrong wire type")
    return vals[-1] if vals else default


def _text(f, n):
    b = _last(f, n, 2, b"")
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        raise Bad("utf-8")


def _int(f, n, bits):
    v = _last(f, n, 0, 0)
    v &= (1 << 64) - 1
    if v >= 1 << 63:
        v -= 1 << 64
    if bits == 32:
        v = ((v + (1 << 31)) % (1 << 32)) - (1 << 31)
    return v


def _sub(f, n):
    parts = [v for w, v in f.get(n, []) if w == 2]
    if any(w != 2 for w, _ in f.get(n, [])):
        raise Bad("wrong wire type")
    return fields(b"".join(parts))


def channel(f) -> tuple:
    return (_text(f, 1), _int(f, 2, 32), _text(f, 3), _int(f, 4, 32))


EQUIP = ["station_id", "equipment_type", "equipment_id", "terminal_id", "cab", "stack", "cluster", "pack", "cell"]


def reading(buf: bytes) -> tuple:
    f = fields(buf)
    e = _sub(f, 1)
    analog = _last(f, 6, 1, None)
    return (
        tuple(_text(e, k) for k in range(1, 10)),
        channel(_sub(f, 2)),
        _int(f, 3, 64),
        _text(f, 4),
        _int(f, 5, 32),
        struct.unpack("<d", analog)[0] if analog is not None else 0.0,
        _int(f, 7, 64),
        _text(f, 8),
        _text(f, 9),
    )


def message(buf: bytes) -> tuple:
    f = fields(buf)
    return (_text(f, 1), _text(f, 2), _text(f, 3), _int(f, 4, 64), channel(_sub(f, 5)), bytes(_last(f, 6, 2, b"")))
