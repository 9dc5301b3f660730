"""Shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017).

Each element generates a permutation of the signature's slots and assigns the candidate value
``j + r`` to the ``j``-th, with ``r`` uniform in [0, 1). No element can supply the minimum for many
slots, so for small sets the Jaccard similarity estimate has about half the variance of MinHash.
Candidate values increase with ``j``, so a signature is final as soon as all its slots are filled,
which takes one iteration for a long document.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from movemerit.llm.batches import distinct, lengths_to_offsets, concat_ranges
from movemerit.llm.hashing import GOLDEN_GAMMA, mix64, hash_windows, hash_words

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    shingles = hash_windows(padded, width)
    return [
        distinct(shingles[start : max(start, end - width + 1)])
        for start, end in pairwise(offsets)
    ]


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute ``n_slots`` values per set; a slot's match probability is the Jaccard similarity."""
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    signatures = np.full((len(sets), n_slots), _UNSET)

    def draw_candidates(
        rank: int, active: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's permutation swap offset from ``rank`` and its candidate value."""
        hashes = mix64(elements[active] + (rank + 1) * GOLDEN_GAMMA % 2**64)
        swap_offsets = ((hashes >> _FRACTION_BITS) * (n_slots - rank)) >> (
            64 - _FRACTION_BITS
        )
        return swap_offsets.view(np.int64), (hashes & (2**_FRACTION_BITS - 1)) | (
            rank << _FRACTION_BITS
        )

    def has_unset_slots(active: np.ndarray | slice) -> np.ndarray:
        return (signatures.max(axis=1) == _UNSET)[set_indices[active]]

    # The first iteration needs no permutations, so none are allocated for a long text's elements.
    swap_offsets, candidates = draw_candidates(0, slice(None))
    np.minimum.at(
        signatures.reshape(-1), set_indices * n_slots + swap_offsets, candidates
    )
    active = np.flatnonzero(has_unset_slots(slice(None)))
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
    )
    row_offsets = np.arange(len(active)) * n_slots
    permutations[row_offsets + swap_offsets[active]] = 0
    for rank in range(1, n_slots):
        if not len(active):
            break
        swap_offsets, candidates = draw_candidates(rank, active)
        current_indices = row_offsets + rank
        swap_indices = row_offsets + rank + swap_offsets
        target_slots, permutations[swap_indices] = (
            permutations[swap_indices],
            permutations[current_indices],
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_indices[active] * n_slots + target_slots,
            candidates,
        )
        still_active = has_unset_slots(active)
        active, row_offsets = active[still_active], row_offsets[still_active]
    return signatures


def rows_per_band(n_slots: int, similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size that stays within ``miss_rate`` at the given similarity."""
    band_sizes = range(1, n_slots + 1)
    return max(
        (n for n in band_sizes if (1 - similarity**n) ** (n_slots // n) <= miss_rate),
        default=1,
    )


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH bucket key per band of ``band_size`` slots for each signature."""
    n_bands = signatures.shape[1] // band_size
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_size):
        keys = mix64(
            keys * GOLDEN_GAMMA + signatures[:, row : n_bands * band_size : band_size]
        )
    return keys.view(np.int64)
