"""Cached tokenization that encodes each distinct piece of text once.

Most tokenizers never merge across a word boundary. Splitting there turns a corpus into highly
repetitive pieces whose token ids can be cached and reused.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from movemerit.llm.batches import concat_ranges
from movemerit.llm.hashing import mix64

# Larger slices contain a higher proportion of duplicate pieces.
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 64 << 20
_SLOT_BITS = 23
_BYTE_FACTORS = mix64(np.arange(1, 65, dtype=np.uint64)).astype(np.uint32)
_PROBE_TEXT = "It's 12 345.\n\nEnd:\r\n  a\tb ,\nc, e.g. d...  \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON (a few megabytes), since executors may not have the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class PieceEncoder:
    """Caching text encoder around ``encode_pieces``, which returns each piece's ids as int32 bytes.

    Cached pieces and their ids are stored in two flat byte pools indexed by a hash table. This uses
    a fraction of the memory of a dict and needs no Python object per piece.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_pieces: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._encode_pieces = encode_pieces
        self._may_cut = _is_split_invariant(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        pieces, text_offsets = _split_pieces(texts, self._may_cut)
        dict_encoded = pieces.dictionary_encode()
        content, offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return content.view(np.int32), offsets[text_offsets] // 4

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        slots = _hash_to_slots(pieces)
        rows = self._rows[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(rows).view(pieces.type), pieces)
        )
        uncached = pieces.take(misses)
        id_arrays = [self._ids.take(rows), self._encode_pieces(uncached)]
        order = np.arange(len(pieces))
        order[misses] = len(pieces) + np.arange(len(misses))
        if self._pieces.nbytes + self._ids.nbytes < _CACHE_BYTES:
            insertable = np.flatnonzero(rows[misses] == 0)
            self._rows[slots[misses[insertable]]] = self._pieces.extend(
                uncached.take(insertable)
            )
            self._ids.extend(id_arrays[1].take(insertable))
        elif len(misses) > len(pieces) / 2:
            self._forget()
        return pa.concat_arrays(id_arrays).take(order)

    def _forget(self) -> None:
        self._pieces, self._ids = _BytePool(), _BytePool()
        self._rows = np.zeros(1 << _SLOT_BITS, np.int32)


class _BytePool:
    """Contiguous storage for byte strings. Row 0 is an empty sentinel that matches no piece."""

    def __init__(self) -> None:
        self._content = bytearray()
        self._offsets = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._content) + 8 * len(self._offsets)

    def extend(self, values: pa.Array) -> np.ndarray:
        """Append the values and return their row indices."""
        first_row, (content, offsets) = len(self._offsets) - 1, flatten_bytes(values)
        self._offsets.frombytes((offsets[1:] + len(self._content)).tobytes())
        self._content += content.data
        return first_row + np.arange(len(values))

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        ).take(rows)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-string offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def word_ends(content: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets where a word ends before a space, newline, period or comma."""
    ends = np.zeros(len(content) + 1, bool)
    before = content[:-1]
    after = content[1:]
    ends[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    # The previous character must not be non-ASCII whitespace either (lead byte C2 or E1 to E3).
    ends[2:-1] &= content[:-2] != 0xC2
    ends[3:-1] &= (content[:-3] < 0xE1) | (content[:-3] > 0xE3)
    is_letter = (before | 0x20) - ord("a") < 26
    ends[1:-1] |= ((after == ord(".")) | (after == ord(","))) & is_letter
    return ends


def _hash_to_slots(pieces: pa.Array) -> np.ndarray:
    content, offsets = flatten_bytes(pieces)
    factors = _BYTE_FACTORS.take(
        concat_ranges(0, np.diff(offsets)) & (len(_BYTE_FACTORS) - 1)
    )
    return np.add.reduceat(content * factors, offsets[:-1], dtype=np.uint32) >> (
        32 - _SLOT_BITS
    )


def _split_pieces(texts: pa.Array, at_word_ends: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with each text's offset into the piece array."""
    content, offsets = flatten_bytes(texts)
    is_boundary = (
        word_ends(content) if at_word_ends else np.zeros(len(content) + 1, bool)
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(content, bounds).view(pa.large_string()), np.searchsorted(
        bounds, offsets
    )


def _is_split_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether splitting preserves token ids. If not, each text is encoded as one piece."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_boundary = any(
        token.rstrip or set(token.content) & set(" \n.,") for token in added_tokens
    )
    if spans_boundary or tokenizer.pre_tokenizer is None:
        return False
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    pieces = _split_pieces(pa.array([_PROBE_TEXT]), True)[0]
    piece_words = [word for piece in pieces.to_pylist() for word, _ in split(piece)]
    return piece_words == [word for word, _ in split(_PROBE_TEXT)]
