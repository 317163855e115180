"""Incremental UTF-8 decoding for byte streams whose chunks may end mid-character."""

from __future__ import annotations

(
    _BETWEEN,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# Well-formed UTF-8 per table 3-7 of the Unicode standard: (state, low byte, high byte, next state).
_ARCS = [
    (_BETWEEN, 0xC2, 0xDF, _ONE_MORE),
    (_BETWEEN, 0xE0, 0xE0, _AFTER_E0),
    (_BETWEEN, 0xE1, 0xEC, _TWO_MORE),
    (_BETWEEN, 0xED, 0xED, _AFTER_ED),
    (_BETWEEN, 0xEE, 0xEF, _TWO_MORE),
    (_BETWEEN, 0xF0, 0xF0, _AFTER_F0),
    (_BETWEEN, 0xF1, 0xF3, _THREE_MORE),
    (_BETWEEN, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_MORE, 0x80, 0xBF, _BETWEEN),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
]
_TRANSITIONS = {
    (state, byte): target
    for state, low, high, target in _ARCS
    for byte in range(low, high + 1)
}
_MAX_INCOMPLETE_BYTES = 3


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes that form a valid but incomplete UTF-8 sequence.

    UTF-8 is self-synchronising, so the state machine only needs the last three bytes.
    """
    state, pending_count = _BETWEEN, 0
    for byte in data[-_MAX_INCOMPLETE_BYTES:]:
        if (state, byte) not in _TRANSITIONS:
            state, pending_count = _BETWEEN, 0
        state = _TRANSITIONS.get((state, byte), _BETWEEN)
        pending_count = 0 if state == _BETWEEN else pending_count + 1
    return pending_count


class Utf8StreamDecoder:
    """Decoder that emits each character once complete and replaces invalid bytes with U+FFFD."""

    def __init__(self) -> None:
        self._waiting = b""

    def feed(self, data: bytes) -> str:
        data = self._waiting + data
        boundary = len(data) - _count_incomplete_bytes(data)
        self._waiting = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes at the end of the stream and reset the decoder for reuse."""
        remainder, self._waiting = self._waiting, b""
        return remainder.decode(errors="replace")
