"""An adaptive context-mixing range coder for blocks of token ids.

The model mixes three predictions of the next id: the frequencies of all ids so far (order 0), and
the ids that followed the previous id (order 1) and the previous two ids (order 2). Mixing weights
are learned from the hit rate of predictions with the same recent hit history. The model is reset
for each block, so blocks are encoded and decoded independently and corruption is confined to one.

A block is split into lanes of consecutive ids. Lanes share the model but have separate coders, so
NumPy can process one id from every lane per step. The block layout is little-endian:

    4 bytes   "SGR1"
    u32 x 4   number of ids, number of lanes, maximum id + 1, CRC-32 of the ids as u32
    u32 each  number of code words in each lane
    u32 each  code words, in lane order
    u32       CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from shipgauge.llm.arrays import lengths_to_offsets

MAGIC_BYTES = b"SGR1"
MAX_TOKEN_ID = (1 << 19) - 1

_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")
_LANE_LENGTH = 500

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = (1 << 63) - 1
_MIN_RANGE = 1 << 31

_PAIR_SLOTS = 1 << 19
_PAIR_MULTIPLIER = 0x9E3779B1

# A prediction's hit history is a sentinel 1 bit, then one bit for each of its last four outcomes.
_HISTORY_BITS = 5
_HISTORY_MASK = (1 << _HISTORY_BITS) - 1
_EMPTY_HISTORY = 1


class CorruptBlockError(ValueError):
    """Raised when a block fails header or checksum validation."""


def _update_history(history: int, is_hit: int) -> int:
    """Append an outcome to a history. Return ``_EMPTY_HISTORY`` if the prediction is evicted."""
    n_outcomes = min(history.bit_length(), _HISTORY_BITS - 1)
    outcomes = (history << 1 | is_hit) & ((1 << n_outcomes) - 1)
    return 1 << n_outcomes | outcomes if outcomes else _EMPTY_HISTORY


_HISTORY_TRANSITIONS = np.array(
    [_update_history(*divmod(n, 2)) for n in range(2 << _HISTORY_BITS)]
)


class _ContextPredictor:
    """Maps each context to an id that recently followed it and that prediction's hit history."""

    def __init__(self, n_contexts: int) -> None:
        self._cells = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        cells = self._cells.take(contexts).astype(np.int64)
        self._contexts = contexts
        self.guesses, self.records = cells >> _HISTORY_BITS, cells & _HISTORY_MASK

    def learn(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Update predictions and histories. If lanes share a context, the last write wins."""
        histories = _HISTORY_TRANSITIONS.take(2 * self.records + is_hit)
        predictions = np.where(histories == _EMPTY_HISTORY, ids, self.guesses)
        self._cells.put(self._contexts, predictions << _HISTORY_BITS | histories)


class _MixtureModel:
    """The distribution of each lane's next id, using integers for cross-platform determinism.

    Ids occupy consecutive intervals of a cumulative range of size 2^28. An interval's size is the
    id's frequency times the order-0 weight, plus the full weight of each order that predicts it.
    """

    def __init__(self, n_lanes: int, vocab_size: int) -> None:
        self._orders = _ContextPredictor(vocab_size), _ContextPredictor(_PAIR_SLOTS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._counts = np.ones(vocab_size, np.int64)
        # Counts of misses, order-1 hits and order-2 hits, per history pair and agreement flag.
        self._outcomes = np.tile([6, 1, 1], (2 << 2 * _HISTORY_BITS, 1))
        self._new_ids: list[np.ndarray] = []
        self._new_outcomes: list[np.ndarray] = []
        self._steps = 0
        self._rescale()
        self._predict()

    def _rescale(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = 1 + self._counts * remaining_mass // self._counts.sum()
        self._below = lengths_to_offsets(self._frequencies)
        weights = (
            self._outcomes.T * ((1 << _WEIGHT_BITS) - 1) // self._outcomes.sum(axis=1)
        )
        self._weights = [np.ascontiguousarray(table) for table in weights[1:]]
        self._id_at: np.ndarray | None = None

    def _predict(self) -> None:
        order1, order2 = self._orders
        order1.look_up(self._last)
        order2.look_up(
            (self._before_last * _PAIR_MULTIPLIER + self._last) & (_PAIR_SLOTS - 1)
        )
        histories = order1.records << _HISTORY_BITS | order2.records
        self._situations = histories << 1 | (order1.guesses == order2.guesses)
        weights = [table.take(self._situations) for table in self._weights]
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._extras = [weight << _FREQUENCY_BITS for weight in weights]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the cumulative frequency interval for each lane's id."""
        start = self._base_weight * self._below.take(ids)
        size = self._base_weight * self._frequencies.take(ids)
        for predictor, extra_mass in zip(self._orders, self._extras):
            start += extra_mass * (predictor.guesses < ids)
            size += extra_mass * (predictor.guesses == ids)
        return start, size

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target cumulative frequency."""
        if self._id_at is None:
            self._id_at = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        (order1, order2), (order1_mass, order2_mass) = self._orders, self._extras
        is_order2_first = order2.guesses < order1.guesses
        offsets = order2_mass * is_order2_first, order1_mass * ~is_order2_first
        base_targets = targets.copy()
        for predictor, extra_mass, offset in zip(self._orders, self._extras, offsets):
            start = self._base_weight * self._below.take(predictor.guesses) + offset
            base_targets -= np.minimum(np.maximum(targets - start, 0), extra_mass)
        return self._id_at.take(base_targets // self._base_weight, mode="clip").astype(
            np.int64
        )

    def advance(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id.

        Frequencies and weights are recomputed only after steps 1, 2, 4, 8, ...
        """
        hits = [predictor.guesses == ids for predictor in self._orders]
        for predictor, is_hit in zip(self._orders, hits):
            predictor.learn(ids, is_hit)
        self._new_ids.append(ids)
        self._new_outcomes.append(
            3 * self._situations + np.maximum(hits[0], 2 * hits[1])
        )
        self._before_last, self._last = self._last, ids
        self._steps += 1
        if self._steps.bit_count() == 1:
            counts = np.bincount(
                np.concatenate(self._new_ids), minlength=len(self._counts)
            )
            self._counts += 16 * counts
            counts = np.bincount(
                np.concatenate(self._new_outcomes), minlength=self._outcomes.size
            )
            self._outcomes += counts.reshape(self._outcomes.shape)
            self._new_ids, self._new_outcomes = [], []
            self._rescale()
        self._predict()


def _propagate_carries(sums: np.ndarray) -> np.ndarray:
    """Convert 64-bit sums that overlap by 32 bits into code words, propagating carries."""
    words = sums >> _WORD_BITS
    words[1:] += sums[:-1] & _WORD_MASK
    while (overflow_indices := np.flatnonzero(words > _WORD_MASK)).size:
        carries = words[overflow_indices] >> _WORD_BITS
        words[overflow_indices] &= _WORD_MASK
        words[overflow_indices - 1] += carries
    return words


def _encode_lanes(lanes: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return the per-lane word counts and the concatenated code words."""
    n_lanes, n_steps = lanes.shape
    model = _MixtureModel(n_lanes, vocab_size)
    capacity = n_steps + 2
    sums = np.zeros(n_lanes * capacity, np.int64)
    positions = np.arange(n_lanes) * capacity
    lows = np.zeros(n_lanes, np.int64)
    ranges = np.full(n_lanes, _FULL_RANGE)
    for ids in np.ascontiguousarray(lanes.T, np.int64):
        start, size = model.interval(ids)
        scale = ranges >> _TOTAL_BITS
        lows += scale * start
        ranges = scale * size
        sums[positions] = lows
        needs_renorm = ranges < _MIN_RANGE
        positions += needs_renorm
        lows *= ~needs_renorm
        ranges <<= needs_renorm * _WORD_BITS
        model.advance(ids)
    n_words = positions % capacity + 2
    return n_words, _propagate_carries(
        sums[(np.arange(capacity) < n_words[:, None]).ravel()]
    )


def _decode_lanes(
    n_words: np.ndarray, words: np.ndarray, n_steps: int, vocab_size: int
) -> np.ndarray:
    model = _MixtureModel(len(n_words), vocab_size)
    positions = lengths_to_offsets(n_words)[:-1] + 1
    codes = words[positions - 1] << _WORD_BITS | words[positions]
    ranges = np.full(len(n_words), _FULL_RANGE)
    decoded = np.empty((n_steps, len(n_words)), np.uint32)
    for row in decoded:
        scale = ranges >> _TOTAL_BITS
        row[:] = ids = model.id_at(codes // scale)
        start, size = model.interval(ids)
        ranges = scale * size
        needs_renorm = ranges < _MIN_RANGE
        shift = needs_renorm * _WORD_BITS
        positions += needs_renorm
        codes = (codes - scale * start) << shift | words.take(
            positions, mode="clip"
        ) * needs_renorm
        ranges <<= shift
        model.advance(ids)
    return decoded.T


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids in the range 0 to ``MAX_TOKEN_ID``."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) > MAX_TOKEN_ID:
        raise ValueError(f"token ids must be from 0 to {MAX_TOKEN_ID}")
    ids = ids.astype("<u4")
    vocab_size = int(ids.max(initial=0)) + 1
    n_lanes = max(-(-len(ids) // _LANE_LENGTH), 1)
    lanes = np.pad(ids, (0, -len(ids) % n_lanes)).reshape(n_lanes, -1)
    header = _HEADER.pack(MAGIC_BYTES, len(ids), n_lanes, vocab_size, zlib.crc32(ids))
    content = (
        header
        + np.concatenate(_encode_lanes(lanes, vocab_size)).astype("<u4").tobytes()
    )
    return content + _CHECKSUM.pack(zlib.crc32(content))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's token ids. Raise ``CorruptBlockError`` rather than return incorrect ids."""
    content = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if len(content) < _HEADER.size or not content.startswith(MAGIC_BYTES):
        raise CorruptBlockError("this is not a block of token ids")
    if checksum != _CHECKSUM.pack(zlib.crc32(content)):
        raise CorruptBlockError("the block does not match its checksum")
    _, n_ids, n_lanes, vocab_size, ids_checksum = _HEADER.unpack_from(content)
    payload = np.frombuffer(content, "<u4", offset=_HEADER.size).astype(np.int64)
    lanes = _decode_lanes(
        payload[:n_lanes], payload[n_lanes:], -(-n_ids // n_lanes), vocab_size
    )
    ids = lanes.ravel()[:n_ids].astype("<u4", copy=False)
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
