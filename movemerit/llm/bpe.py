"""Byte-level BPE encoding and decoding, with words split at boundaries no merge can cross.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can
join them, so the text on either side can be encoded independently. The resulting fragments are
short and often repeated, so they are deduplicated before merging.

Word boundaries come from the tokenizer's own normalizer and pre-tokenizer, so the ids match those
that the ``tokenizers`` library produces for the same file.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from movemerit.llm.batches import (
    with_batch_columns,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from movemerit.llm.pieces import (
    PieceEncoder,
    to_binary_array,
    flatten_bytes,
    broadcast_tokenizer,
)

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + n: byte for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_CODEPOINT_LIMIT = 0x100 + len(_CODEPOINT_TO_BYTE)


def encode(
    docs: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, and optionally the ``decoded`` text of those ids.

    No special tokens are added, but any that appear in the text map to their ids. Null text yields
    no ids. Each row is encoded independently, including duplicates.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(definition.value)
        ids = to_list_array(*codec.pieces.encode(texts))
        return [ids, codec.decode(ids)] if with_decoded else [ids]

    result_ddl = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return with_batch_columns(docs, "text", encode_batch, result_ddl)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``decoded`` text of ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    return with_batch_columns(
        df,
        "token_ids",
        lambda ids: [_get_codec(definition.value).decode(ids)],
        "decoded string",
    )


class BytePairCodec:
    """The merges and vocabulary of a byte-level BPE tokenizer, given as its JSON."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_supported(config)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocabulary.get(chr(codepoint) + end, -1)
                    for codepoint in range(_CODEPOINT_LIMIT)
                ],
                np.int32,
            )
            for end in ("", suffix)
        )
        self.joinable = np.zeros((_CODEPOINT_LIMIT, _CODEPOINT_LIMIT), bool)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        for token in vocabulary.keys() - self._added.keys():
            for pair in pairwise(map(ord, token.removesuffix(suffix))):
                self.joinable[pair] = True
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._joins_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            [self._spell(id_to_token.get(n)) for n in range(max(id_to_token) + 1)]
        )
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces = PieceEncoder(tokenizer, self._encode_pieces)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. If the tokenizer has no decoder, join its tokens with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = b"" if self._joins_bytes else b" "
        joined = pc.binary_join(to_list_array(tokens.drop_null(), offsets), separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        encoded_chunks = (
            self._encode_some(pieces[chunk]) for chunk in slice_by_size(pieces)
        )
        return pa.chunked_array(encoded_chunks, pa.large_binary()).combine_chunks()

    def _encode_some(self, pieces: pa.Array) -> list[bytes]:
        """Encode pieces after splitting on added tokens, which end up at the odd indices."""
        split_pieces = list(
            map(self._added_pattern.split, pieces.to_numpy(zero_copy_only=False))
        )
        plain_ids = iter(
            self._encode_plain([text for parts in split_pieces for text in parts[::2]])
        )
        encoded = []
        for parts in split_pieces:
            ids = [next(plain_ids)]
            for token in parts[1::2]:
                ids += array("i", [self._added[token]]).tobytes(), next(plain_ids)
            encoded.append(b"".join(ids))
        return encoded

    def _encode_plain(self, texts: list[str]) -> np.ndarray:
        words, text_bounds = [], [0]
        for text in texts:
            words += [word for word, _ in self._split(self._normalize(text))]
            text_bounds.append(len(words))
        codepoints = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        word_bounds = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner_ids[codepoints]
        last_indices = word_bounds[1:] - 1
        symbols[last_indices] = self._final_ids[codepoints[last_indices]]

        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[codepoints[:-1], codepoints[1:]]
        is_boundary[word_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        fragments = to_binary_array(symbols, bounds).dictionary_encode()
        merged = map(self._merge, fragments.dictionary.to_numpy(zero_copy_only=False))
        ids, offsets = flatten_bytes(
            pa.array(merged, pa.large_binary()).take(fragments.indices)
        )
        ids_per_text = to_binary_array(
            ids, offsets[np.searchsorted(bounds, word_bounds[text_bounds])]
        )
        return ids_per_text.to_numpy(zero_copy_only=False)

    def _merge(self, fragment: bytes) -> bytes:
        """Apply merges by rank, leftmost first, until none remain. Runs in O(n log n)."""
        ids = [None, *array("i", fragment), None]
        prev_index = [*range(-1, len(ids))]
        next_index = [*range(1, len(ids) + 1)]
        get_rule = self._merges.get
        heap = [
            (rule, left)
            for left, rule in enumerate(map(get_rule, pairwise(ids)))
            if rule
        ]
        heapify(heap)
        while heap:
            rule, left = heappop(heap)
            right = next_index[left]
            if get_rule((ids[left], ids[right])) is not rule:
                continue
            ids[left], ids[right] = rule[1], None
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if rule := get_rule((ids[prev_index[left]], ids[left])):
                heappush(heap, (rule, prev_index[left]))
            if rule := get_rule((ids[left], ids[successor])):
                heappush(heap, (rule, left))
        return array(
            "i", [token_id for token_id in ids if token_id is not None]
        ).tobytes()

    def _spell(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        if self._joins_bytes and token not in self._added:
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        return token.encode()


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BytePairCodec:
    """Return one codec per worker process, so its piece cache is reused across tasks."""
    return BytePairCodec(definition)


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("lstrip", "rstrip", "single_word") + ("normalized",) * bool(
        config["normalizer"]
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE with literal added tokens is supported"
        )
