"""A run-length Burrows-Wheeler (BWT) index with the suffix array sampled at run boundaries (Gagie et al., 2020).

Matching statistics are computed in streaming fashion as in Bannai et al. (2020) and Boucher et al. (2021),
vectorized across patterns.
"""

import numpy as np

from ledgersift.llm.arrays import lengths_to_offsets, find_runs


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique smallest symbol."""
    suffixes = np.arange(len(text))
    ranks = text.astype(np.int64)
    tied, prefix_length = suffixes.copy(), 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys, kind="stable")
        run_starts, run_lengths = find_runs(keys[order])
        suffixes[tied] = starts = starts[order]
        ranks[starts] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length = 2 * prefix_length
    return suffixes


class RunLengthIndex:
    """An index over a text of positive symbols below 2**31. Stores the text plus six integers per run.

    Runs are sorted by symbol and then by row, which is the order of their rows after a backward step (LF mapping).
    """

    def __init__(self, text: np.ndarray):
        self._text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(self._text)
        bwt = self._text[suffixes - 1].astype(np.int64)
        rows, lengths = find_runs(bwt)
        keys = bwt[rows] << 32 | rows
        order = np.argsort(keys)
        rows, lengths = rows[order], lengths[order]
        self._first_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._lengths = lengths
        self._next_rows = lengths_to_offsets(lengths)
        self._first_samples = suffixes[rows]
        self._last_samples = suffixes[rows + lengths - 1]
        self._symbols = self._first_keys >> 32

    @property
    def run_count(self) -> int:
        """The number of BWT runs, which scales with the text's non-repeated content rather than its length."""
        return len(self._lengths)

    def matching_statistics(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the text starting at each position of the ragged `patterns`."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        ends = offsets[1:][longest_first]
        lengths = lengths[longest_first]
        rows = np.zeros(len(ends), np.int64)
        match_lengths = np.zeros(len(ends), np.int64)
        positions = np.full(len(ends), len(self._text) - 1)
        statistics = np.zeros(len(patterns), np.int32)
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.count_nonzero(lengths >= step)
            cursors = ends[:active] - step
            rows, positions, match_lengths = self._step(
                patterns[cursors],
                rows[:active],
                positions[:active],
                match_lengths[:active],
            )
            statistics[cursors] = match_lengths
        return statistics

    def _step(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple:
        """Extend each match, given by its BWT row, text position and length, one symbol to the left.

        If the BWT has a different symbol in that row, the best match resumes from the nearest run of the symbol
        above or below, at the position given by the suffix array samples. A symbol with no run matches nothing.
        """
        keys = symbols << 32 | rows
        run = np.searchsorted(self._first_keys, keys, "right") - 1
        run_offset = keys - self._first_keys[run]
        can_extend = run_offset < self._lengths[run]
        new_rows = np.where(can_extend, self._next_rows[run] + run_offset, rows)
        new_positions = positions - can_extend
        new_lengths = (lengths + 1) * can_extend

        misses = np.flatnonzero(~can_extend)
        for run_shift, samples in enumerate((self._last_samples, self._first_samples)):
            candidates = misses[
                (self._symbols[run[misses] + run_shift] == symbols[misses])
                & (new_lengths <= lengths)[misses]
            ]
            sampled_positions = samples[run[candidates] + run_shift]
            candidate_lengths = (
                self._common_length(
                    positions[candidates], sampled_positions, lengths[candidates]
                )
                + 1
            )
            is_longer = candidate_lengths > new_lengths[candidates]
            improved = candidates[is_longer]
            new_rows[improved] = self._next_rows[run[improved] + 1] - 1 + run_shift
            new_positions[improved], new_lengths[improved] = (
                sampled_positions[is_longer] - 1,
                candidate_lengths[is_longer],
            )
        return new_rows, new_positions, new_lengths

    def _common_length(
        self, left_starts: np.ndarray, right_starts: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, up to `limit`, comparing in growing strides."""
        lengths, active, stride = (
            np.zeros(len(left_starts), np.int64),
            np.flatnonzero(limit),
            3,
        )
        while len(active):
            offsets = lengths[active, None] + np.arange(stride)
            left, right = (
                self._text.take(start[active, None] + offsets, mode="clip")
                for start in (left_starts, right_starts)
            )
            equal = np.logical_and.accumulate(left == right, axis=1)
            lengths[active] += equal.sum(axis=1)
            active, stride = (
                active[equal[:, -1] & (lengths[active] < limit[active])],
                5 * stride,
            )
        return np.minimum(lengths, limit)
