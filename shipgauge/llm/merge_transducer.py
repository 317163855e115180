"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is
(see Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). BPE is
therefore a transducer that nondeterministically chooses where the current token starts. A
deterministic state tracks all remaining candidates. Tokens are emitted as soon as all candidates
agree on them, so the lookahead depends on the vocabulary, not on the length of the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

# The bytes not yet emitted, and the length of the last token of each of their prefixes.
State = tuple[bytes, tuple[int, ...]]

START_STATE: State = (b"", ())


class MergeTransducer:
    """Rank-based BPE encoder: the adjacent pair whose concatenation ranks lowest merges first.

    Caches at most ``max_arcs`` transitions; evicted transitions are recomputed on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 100_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = ranks
        self._unfinished = {token[:n] for token in ranks for n in range(len(token))}
        self.step = lru_cache(max_arcs)(self._determinise)
        self._may_follow = lru_cache(max_arcs)(self._survive_merging)

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece of text as token ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids: list[int] = []
        state, step = START_STATE, self.step
        for byte in piece:
            state, emitted = step(state, byte)
            ids += emitted
        ids += self.finish(state)
        return ids

    def finish(self, state: State) -> tuple[int, ...]:
        """Return the token ids still buffered in ``state`` at the end of the input."""
        return self._ids_up_to(len(state[0]), *state)

    def _determinise(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Consume one byte and return the next state and the ids that later input cannot change."""
        pending, lengths = state
        pending += bytes((byte,))
        lengths += (self._last_length(pending, lengths),)
        # Backtrack from each candidate token start until all converge on a common boundary.
        candidates = {
            n for n in range(len(pending) + 1) if pending[n:] in self._unfinished
        }
        while len(candidates) > 1 and 0 not in candidates:
            rightmost = max(candidates)
            candidates.remove(rightmost)
            candidates.add(rightmost - lengths[rightmost - 1])
        boundary = min(candidates)
        return (pending[boundary:], lengths[boundary:]), self._ids_up_to(
            boundary, pending, lengths
        )

    def _last_length(self, pending: bytes, lengths: tuple[int, ...]) -> int:
        """Return the length of the only valid final token of ``pending``."""
        for start in range(len(pending) - 1):
            token = pending[start:]
            if token in self._ranks:
                prev_token = (
                    pending[start - lengths[start - 1] : start] if start else b""
                )
                if self._may_follow(prev_token, token):
                    return len(token)
        return 1

    def _ids_up_to(
        self, end: int, pending: bytes, lengths: tuple[int, ...]
    ) -> tuple[int, ...]:
        ids: tuple[int, ...] = ()
        while end:
            start = end - lengths[end - 1]
            ids = (self._ranks[pending[start:end]], *ids)
            end = start
        return ids

    def _survive_merging(self, prev_token: bytes, token: bytes) -> bool:
        """Return whether the pair's bytes encode to the same tokens. The first may be empty."""
        parts = [bytes((byte,)) for byte in prev_token + token]
        while merges := [
            (self._ranks[merged], index)
            for index, merged in enumerate(map(bytes.__add__, parts, parts[1:]))
            if merged in self._ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([prev_token, token] if prev_token else [token])
