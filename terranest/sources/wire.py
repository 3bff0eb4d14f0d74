"""A minimal columnar decoder for the Protocol Buffers wire format, used to read PBF blocks."""

from collections import defaultdict

import numpy as np

from terranest.runtime.arrays import sizes_to_offsets, concat_ranges

_VARINT, _SIZED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


def read_message(message: bytes) -> dict[int, list]:
    """Parse a message into values keyed by field number: integers for varints, bytes for other wire types."""
    fields = defaultdict(list)
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == _SIZED
                else (_FIXED_WIDTHS[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    if pos != len(message):
        raise ValueError("a field runs past the end of its message")
    return fields


class MessageColumns:
    """A batch of messages of the same type, parsed together with vectorised NumPy operations."""

    def __init__(self, messages: list[bytes]):
        self.count = len(messages)
        self._bytes = b"".join(messages)
        self._data = np.frombuffer(self._bytes, np.uint8)
        self._stops = np.flatnonzero(self._data < 0x80)
        offsets = sizes_to_offsets([len(message) for message in messages])
        message_idx = np.arange(self.count)
        pos = offsets[:-1]
        field_chunks = [np.empty((4, 0), np.int64)]
        while (has_more := pos < offsets[message_idx + 1]).any():
            message_idx = message_idx[has_more]
            tag, start = self._varints_at(pos[has_more])
            wire_type, pos = tag & 7, start.copy()
            has_varint = (wire_type == _VARINT) | (wire_type == _SIZED)
            size = np.select(
                [wire_type == kind for kind in _FIXED_WIDTHS],
                list(_FIXED_WIDTHS.values()),
                -1,
            )
            size[has_varint], pos[has_varint] = self._varints_at(start[has_varint])
            start = np.where(wire_type == _VARINT, start, pos)
            pos = np.where(wire_type == _VARINT, pos, pos + size)
            if ((pos < start) | (pos > offsets[message_idx + 1])).any():
                raise ValueError("a field runs past the end of its message")
            field_chunks.append(np.stack([message_idx, tag >> 3, start, pos]))
        fields = np.concatenate(field_chunks, axis=1)
        self._fields = fields[:, np.argsort(fields[0], kind="stable")]

    def integers(self, field_number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all values of a packed or unpacked integer field, and each message's offset into them."""
        message_idx, _, start, end = self._fields[:, self._fields[1] == field_number]
        packed = self._data[concat_ranges(start, end - start)]
        stops = np.flatnonzero(packed < 0x80)
        byte_offsets = sizes_to_offsets(
            np.bincount(message_idx, end - start, self.count)
        )
        widths = np.diff(stops, prepend=-1)
        return _decode_varints(packed, stops - widths + 1, widths), np.searchsorted(
            stops, byte_offsets
        )

    def nested(self, field_number: int) -> "MessageColumns":
        """Return each message's submessage in a field, or an empty message where the field is absent."""
        submessages = [b""] * self.count
        for message_idx, _, start, end in self._fields[
            :, self._fields[1] == field_number
        ].T.tolist():
            submessages[message_idx] = self._bytes[start:end]
        return MessageColumns(submessages)

    def _varints_at(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = self._stops[np.searchsorted(self._stops, starts)] + 1
        return _decode_varints(self._data, starts, ends - starts), ends


def decode_zigzag(values: np.ndarray) -> np.ndarray:
    """Decode zigzag-encoded values into signed integers."""
    return (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)


def decode_deltas(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode zigzag-encoded deltas with a cumulative sum that resets at each offset."""
    sums = sizes_to_offsets(decode_zigzag(values))
    return sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets))


def _decode_varints(
    data: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    values = (data[starts] & 0x7F).astype(np.int64)
    for byte_idx in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > byte_idx)
        values[remaining] |= (data[starts[remaining] + byte_idx] & 0x7F).astype(
            np.int64
        ) << (7 * byte_idx)
    return values


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while (byte := message[pos]) >= 0x80:
        value |= (byte & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    value |= byte << shift
    return (value - (1 << 64) if value >> 63 else value), pos + 1
