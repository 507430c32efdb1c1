"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that accepts the unit vectors whose inner product with it meets a threshold.
A product code has two random codebooks, and its directions are all sums of one codeword from each. So B
inner products per codebook are enough to list which of B * B filters a vector passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

_TRIAL_BATCHES, _TRIALS_AT_ONCE = 200, 50
_MAX_CAP_FRACTION = 0.01


@dataclass(frozen=True)
class SphericalCapFilters:
    """Filters built from `codes` independent product codes, each with two codebooks of `words` Gaussian codewords."""

    codes: int
    words: int
    threshold: float

    @classmethod
    def tuned(
        cls, cap_fraction: float, cosine: float, recall: float
    ) -> SphericalCapFilters:
        """Build filters that each cover `cap_fraction` of the sphere and together reach `recall` for pairs at `cosine`.

        A vector passes one filter per code on average. Its inner products with Gaussian codewords are standard
        normal in any dimension, so a pair's collision probability is estimated by simulation without any data.
        """
        cap_fraction = min(cap_fraction, _MAX_CAP_FRACTION)
        single_code = cls(
            1,
            math.ceil(cap_fraction**-0.5),
            -math.sqrt(2) * NormalDist().inv_cdf(cap_fraction),
        )
        rng, collisions = np.random.default_rng(0), 0
        for _ in range(_TRIAL_BATCHES):
            scores, noise = rng.standard_normal(
                (2, _TRIALS_AT_ONCE, 2, single_code.words)
            )
            paired_scores = cosine * scores + math.sqrt(1 - cosine**2) * noise
            trial_idx, first_idx, second_idx = single_code._decode(scores)
            collisions += len(
                np.unique(
                    trial_idx[
                        paired_scores[trial_idx, 0, first_idx]
                        + paired_scores[trial_idx, 1, second_idx]
                        >= single_code.threshold
                    ]
                )
            )
        collision_prob = max(collisions, 1) / (_TRIAL_BATCHES * _TRIALS_AT_ONCE)
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            single_code.words,
            single_code.threshold,
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID for every filter that each vector passes, in ascending order."""
        scores = (
            unit_vectors
            @ codebooks(self, unit_vectors.shape[1])
            .reshape(-1, unit_vectors.shape[1])
            .T
        )
        score_idx, first_idx, second_idx = self._decode(
            scores.reshape(-1, 2, self.words)
        )
        row_idx, code_idx = np.divmod(score_idx, self.codes)
        return row_idx, (code_idx * self.words + first_idx) * self.words + second_idx

    def _decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List codeword pairs that meet the threshold, pruning first codewords that fail even with the best second."""
        score_idx, first_idx = np.nonzero(
            scores[:, 0] + scores[:, 1].max(axis=1, keepdims=True) >= self.threshold
        )
        candidate_idx, second_idx = np.nonzero(
            scores[score_idx, 0, first_idx, None] + scores[score_idx, 1]
            >= self.threshold
        )
        return score_idx[candidate_idx], first_idx[candidate_idx], second_idx


@lru_cache(maxsize=2)
def codebooks(filters: SphericalCapFilters, dimension: int) -> np.ndarray:
    """Generate codewords indexed by code, codebook and word. Seeded so that every process gets the same values."""
    return np.random.default_rng(dimension).standard_normal(
        (filters.codes, 2, filters.words, dimension)
    )
