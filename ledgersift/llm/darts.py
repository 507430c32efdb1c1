"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each element defines a weight-by-rank plane. Hashing generates pseudorandom points ("darts") on it, averaging
one per unit square and shared by all sets. A dart hits a set if it lies below the set's weight for that
element. Each dart maps to one signature coordinate, which stores the hit with the lowest rank. The
probability that two sets agree in a coordinate equals their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_combine,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    hash_spans,
)
from ledgersift.llm.words import hash_words

# Poisson(1) CDF thresholds: a uniform 64-bit hash that exceeds n of them yields n darts.
_POISSON_LIMITS = (
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(16)]) * 2.0**64
).astype(np.uint64)
_NO_HIT_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class WeightedSets:
    """A batch of `size` non-empty sets: set `owners[i]` contains `elements[i]` with positive weight `weights[i]`."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, block: pa.Array, shingle_words: int) -> WeightedSets:
        """Build count-weighted sets of lowercase word shingles. A text shorter than `shingle_words` is one shingle."""
        words, offsets = hash_words(pc.utf8_lower(block), string.whitespace.encode())
        shingle_counts = np.maximum(np.diff(offsets) - shingle_words + 1, 1)
        text_indices = lengths_to_parent_indices(shingle_counts)
        starts = concat_ranges(offsets[:-1], shingle_counts)
        hashes = hash_spans(
            words, starts, np.minimum(starts + shingle_words, offsets[text_indices + 1])
        )
        for text_hashes in np.split(hashes, np.cumsum(shingle_counts)):
            text_hashes.sort()
        run_starts, counts = find_runs(text_indices, hashes)
        return cls(len(block), text_indices[run_starts], hashes[run_starts], counts)

    def strips(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each element into unit-weight strips and return their set indices, hashes and remaining weights."""
        counts = np.ceil(self.weights).astype(np.int64)
        element_idx = lengths_to_parent_indices(counts)
        level = concat_ranges(0, counts)
        return (
            self.owners[element_idx],
            hash_combine(self.elements[element_idx], level),
            self.weights[element_idx] - level,
        )

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return the minimum hit rank for each set and signature coordinate. The low bits identify the dart.

        Searches up to the rank expected to fill every coordinate, then extends the search for incomplete
        signatures. This takes about `num_hashes * log(num_hashes)` darts plus one per unit of weight.
        """
        set_indices, strips, heights = self.strips()
        min_ranks = np.full((self.size, num_hashes), _NO_HIT_SENTINEL)
        total_weights = np.bincount(self.owners, self.weights, self.size)
        next_rank = np.zeros(self.size, np.int64)
        target_hits = num_hashes * (math.log(num_hashes) + 1)
        while len(set_indices):
            num_ranks = np.ceil(target_hits / total_weights).astype(np.int64)
            strip_idx = lengths_to_parent_indices(num_ranks[set_indices])
            ranks = concat_ranges(next_rank[set_indices], num_ranks[set_indices])
            cell_hashes = hash_combine(strips[strip_idx], ranks)
            dart_counts = np.searchsorted(_POISSON_LIMITS, cell_hashes)
            cell_idx = lengths_to_parent_indices(dart_counts)
            darts = hash_combine(cell_hashes[cell_idx], concat_ranges(0, dart_counts))
            strip_idx = strip_idx[cell_idx]

            is_hit = (darts * GOLDEN_RATIO_64 >> 40) < heights[strip_idx] * 2.0**24
            coordinate = ((darts & 0xFFFFFF) * num_hashes >> 24).astype(np.int64)
            rank = ranks[cell_idx].astype(np.uint64) << 40 | darts >> 24
            np.minimum.at(
                min_ranks.ravel(),
                (set_indices[strip_idx] * num_hashes + coordinate)[is_hit],
                rank[is_hit],
            )

            next_rank = next_rank + num_ranks
            target_hits = 2 * num_hashes
            is_incomplete = (min_ranks == _NO_HIT_SENTINEL).any(axis=1)[set_indices]
            set_indices = set_indices[is_incomplete]
            strips = strips[is_incomplete]
            heights = heights[is_incomplete]
        return min_ranks
