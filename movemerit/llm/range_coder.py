"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed for every id: the running frequencies of all ids (order 0), and the
likely successors of the previous id (order 1) and the previous two (order 2). Mixing weights are
learned online from each order's hit rate, conditioned on the confidence of the two predictors.

The block is split into lanes that share the model and advance in lockstep, each with its own coder
state, so every step is vectorized. All arithmetic is in integers and the model is reset for every
block, so any block can be decoded independently on any machine. Little-endian layout::

    "CMR1" | crc32 of the remaining bytes | number of ids | crc32 of the ids | tables size in bytes
    tables, deflated: code word count per lane (uint16), bitmap of the ids present
    code words (uint32), concatenated in lane order
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from movemerit.llm.batches import lengths_to_offsets

_MAGIC = b"CMR1"
_SEAL = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")
_ID_BITS = 22
_LANE_LENGTH = 300
_WORD_BITS = 32
_WEIGHT_BITS = 8
_PAIR_SLOT_BITS = 17
_REFRESH_STEPS = 32
# Transition table. Hex digits from the right map confidences 0 to 3 after a miss, then after a hit.
_NEXT_CONFIDENCE = 0x3321_2111


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids in the range [0, 2**22) into a block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << _ID_BITS:
        raise ValueError(f"ids must fit in {_ID_BITS} bits")
    is_present = np.bincount(ids, minlength=1) > 0
    symbols = np.zeros(_lane_shape(len(ids)), np.int32)
    symbols.reshape(-1)[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    words, sizes = _encode(symbols, int(is_present.sum()))
    tables = zlib.compress(
        sizes.astype("<u2").tobytes() + np.packbits(is_present).tobytes()
    )
    header = _HEADER.pack(len(ids), checksum(ids), len(tables))
    body = header + tables + words.astype("<u4").tobytes()
    return _SEAL.pack(_MAGIC, zlib.crc32(body)) + body


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, verifying checksums before and after decoding."""
    body = block[_SEAL.size :]
    if len(body) < _HEADER.size or block[: _SEAL.size] != _SEAL.pack(
        _MAGIC, zlib.crc32(body)
    ):
        raise CorruptBlockError("the block does not match its checksum")
    count, expected_checksum, table_bytes = _HEADER.unpack_from(body)
    lanes, steps = _lane_shape(count)
    tables = zlib.decompress(body[_HEADER.size : _HEADER.size + table_bytes])
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(tables[2 * lanes :], np.uint8))
    )
    words = np.frombuffer(body[_HEADER.size + table_bytes :], "<u4")
    symbols = _decode(words, np.frombuffer(tables, "<u2", lanes), steps, len(alphabet))
    ids = alphabet.astype(np.int32).take(symbols.reshape(-1)[:count])
    if checksum(ids) != expected_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


class _ContextPredictor:
    """Tracks the likely next symbol for each context, with a confidence from 0 to 3."""

    def __init__(self, n_contexts: int) -> None:
        self._entries = np.zeros(n_contexts, np.int32)

    def guess(self, contexts: np.ndarray) -> None:
        entries, self._contexts = self._entries.take(contexts), contexts
        self.symbols, self.confidence = (
            entries & ((1 << _ID_BITS) - 1),
            entries >> _ID_BITS,
        )

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        """Update the predictor and return 1 where its prediction was correct.

        When lanes share a context, the update with the highest confidence is kept.
        """
        hits = (self.symbols == symbols).astype(np.int32)
        is_confident = self.confidence >> 1
        confidence = (_NEXT_CONFIDENCE >> (hits << 4 | self.confidence << 2)) & 3
        predictions = symbols + (self.symbols - symbols) * is_confident
        self._entries[self._contexts] = 0
        np.maximum.at(
            self._entries, self._contexts, confidence << _ID_BITS | predictions
        )
        return hits


class _MixtureModel:
    """A per-lane distribution over ``2**bits``: scaled frequencies plus a weight per prediction."""

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        self._scale = min(max(16, alphabet_size.bit_length() + 1), _ID_BITS)
        self.bits = self._scale + _WEIGHT_BITS
        self._counts = np.zeros(alphabet_size, np.int64)
        # Hits per order for each mixer context (both confidences, and whether predictions agree).
        self._wins = np.tile(np.array([8, 1, 1]), (32, 1))
        self._first = _ContextPredictor(alphabet_size)
        self._second = _ContextPredictor(1 << _PAIR_SLOT_BITS)
        self._last = self._before_last = np.zeros(lanes, np.int64)
        self._steps = 0

    def predict(self) -> None:
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        order1, order2 = self._first, self._second
        order1.guess(self._last)
        order2.guess(
            (self._before_last * 40503 + self._last) & ((1 << _PAIR_SLOT_BITS) - 1)
        )
        agree = order1.symbols == order2.symbols
        self._situations = (
            order1.confidence << 3 | order2.confidence << 1 | agree
        ).astype(np.int64)
        weights = self._weights.take(self._situations)
        w1 = weights >> _WEIGHT_BITS
        w2 = weights & ((1 << _WEIGHT_BITS) - 1)
        self._w0 = (1 << _WEIGHT_BITS) - w1 - w2
        self._w1, self._w2 = w1 << self._scale, w2 << self._scale

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point.

        Subtracts the prediction weights, then looks up the result in the order-0 table.
        """
        pred1 = self._first.symbols
        pred2 = self._second.symbols
        offset1 = (
            points - self._w0 * self._below.take(pred1) - self._w2 * (pred2 < pred1)
        )
        offset2 = (
            points - self._w0 * self._below.take(pred2) - self._w1 * (pred1 <= pred2)
        )
        for offset, weight in (offset1, self._w1), (offset2, self._w2):
            points = points - np.minimum(offset * (offset > 0), weight)
        return self._owners.take(points // self._w0)

    def take_in(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's current interval, and update the model."""
        self._last, self._before_last = symbols.astype(np.int64), self._last
        start, size = (
            self._w0 * table.take(self._last)
            for table in (self._below, self._frequencies)
        )
        start += self._w1 * (self._first.symbols < symbols)
        start += self._w2 * (self._second.symbols < symbols)
        hits1 = self._first.learn(symbols)
        hits2 = self._second.learn(symbols)
        size += self._w1 * hits1 + self._w2 * hits2
        np.add.at(
            self._wins.reshape(-1),
            self._situations * 3 + np.maximum(hits1, 2 * hits2),
            1,
        )
        np.add.at(self._counts, self._last, 1)
        self._steps += 1
        return start.astype(np.uint64), size.astype(np.uint64)

    def _refresh(self) -> None:
        """Rescale frequencies and weights, keeping all frequencies and the order-0 weight nonzero."""
        counts = 4 * self._counts + 1
        total = 1 << self._scale
        self._frequencies = (1 + counts * (total - len(counts)) // counts.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._owners = np.repeat(
            np.arange(len(counts), dtype=np.int32), self._frequencies
        )
        _, w1, w2 = (self._wins.T << _WEIGHT_BITS) // self._wins.sum(axis=1)
        self._weights = (w1 << _WEIGHT_BITS | w2).astype(np.int32)


def _lane_shape(count: int) -> tuple[int, int]:
    lanes = max(1, -(-count // _LANE_LENGTH))
    return lanes, -(-count // lanes)


def _encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code words of all lanes and the word count per lane."""
    lanes, steps = symbols.shape
    model = _MixtureModel(alphabet_size, lanes)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    lows = np.empty((steps + 1, lanes), np.uint64)
    should_emit = np.ones((steps + 1, lanes), bool)
    for step, column in enumerate(symbols.T.copy()):
        model.predict()
        (start, size), unit = model.take_in(column), width >> model.bits
        lows[step], width = low + unit * start, unit * size
        should_emit[step] = width < 2**_WORD_BITS
        shift = should_emit[step] * np.uint64(_WORD_BITS)
        low, width = lows[step] << shift, width << shift
    lows[steps] = low + (2**_WORD_BITS - 1)

    # If the lower bound overflowed since the lane's previous word, propagate the carry into it.
    lows = lows.T.compress(should_emit.T.ravel())
    sizes = should_emit.sum(axis=0)
    words = lows >> _WORD_BITS
    carries = lows[1:] < lows[:-1] << _WORD_BITS
    carries[np.cumsum(sizes)[:-1] - 1] = False
    while carries.any():
        words[:-1] += carries
        carries = words[1:] >= 2**_WORD_BITS
        words &= 2**_WORD_BITS - 1
    return words, sizes


def _decode(
    words: np.ndarray, sizes: np.ndarray, steps: int, alphabet_size: int
) -> np.ndarray:
    """Decode one row of symbols per lane. Lanes are zero-padded for the one-word lookahead."""
    model = _MixtureModel(alphabet_size, len(sizes))
    words = np.insert(words.astype(np.uint64), lengths_to_offsets(sizes)[1:], 0)
    cursors = lengths_to_offsets(sizes + 1)[:-1] + 1
    code = words[cursors - 1] << _WORD_BITS | words[cursors]
    width = np.full(len(sizes), 2**64 - 1, np.uint64)
    symbols = np.empty((steps, len(sizes)), np.int32)
    for step in range(steps):
        model.predict()
        unit = width >> model.bits
        symbols[step] = column = model.symbols_at((code // unit).astype(np.int32))
        start, size = model.take_in(column)
        code, width = code - unit * start, unit * size
        to_refill = np.flatnonzero(width < 2**_WORD_BITS)
        cursors[to_refill] += 1
        code[to_refill] = code.take(to_refill) << _WORD_BITS | words.take(
            cursors.take(to_refill)
        )
        width[to_refill] <<= _WORD_BITS
    return symbols.T
