"""Minimal Protocol Buffers wire format decoder for OSM PBF blocks. Packed field decoding is vectorized."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

Message = dict[int, list]

_FIXED_WIDTHS = {1: 8, 5: 4}


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    value |= data[pos] << shift
    return value - (value >> 63 << 64), pos + 1


def parse(data: bytes) -> Message:
    """Parse a message into an ordered list of values per field number: 64-bit integers or undecoded bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        wire_type = tag & 7
        if wire_type == 0:
            value, pos = _read_varint(data, pos)
        else:
            width, pos = (
                _read_varint(data, pos)
                if wire_type == 2
                else (_FIXED_WIDTHS[wire_type], pos)
            )
            if not 0 <= width <= len(data) - pos:
                raise ValueError("a field runs past the end of its message")
            value, pos = data[pos : pos + width], pos + width
        fields[tag >> 3].append(value)
    return fields


def scalar(message: Message, field: int, default: int = 0) -> int:
    """Return the value of an optional integer field, or ``default`` if it is absent."""
    return message[field][-1] if message[field] else default


def decode_packed(
    messages: Sequence[Message], field: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed varint field across messages, returning the flattened values and per-message offsets."""
    buffers = [b"".join(message[field]) for message in messages]
    data = np.frombuffer(b"".join(buffers), np.uint8)
    varint_ends = np.flatnonzero(data < 0x80) + 1
    widths = np.diff(varint_ends, prepend=0)
    shifts = 7 * (np.arange(len(data)) - np.repeat(varint_ends - widths, widths))
    values = np.add.reduceat(
        (data & 0x7F).astype(np.int64) << shifts, varint_ends - widths
    )
    return values, np.searchsorted(
        varint_ends, np.cumsum([0, *map(len, buffers)]), "right"
    )


def decode_zigzag(values: np.ndarray) -> np.ndarray:
    """Decode zigzag-encoded signed integers."""
    return (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)


def decode_packed_deltas(
    messages: Sequence[Message], field: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`decode_packed`, for delta-encoded signed integers. The running sum resets for each message."""
    encoded_deltas, offsets = decode_packed(messages, field)
    prefix_sums = np.concatenate([[0], np.cumsum(decode_zigzag(encoded_deltas))])
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
