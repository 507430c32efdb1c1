"""Splits texts into overlapping phrases so that identical byte windows always fall in phrases with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its substrings of one third
the window length. A phrase is a run of consecutive windows that share an anchor position.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgersift.llm.arrays import (
    GOLDEN_RATIO_64,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_spans,
)
from ledgersift.llm.run_index import RunLengthIndex


class Phrases(NamedTuple):
    """Phrase i spans `windows[i]` windows from byte `start[i]` of text `owner[i]` and occurs `repeats[i]` times in a row."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    repeats: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def split_into_phrases(texts: pa.Array, window: int) -> Phrases:
    """Split non-null texts into phrases. Every window belongs to exactly one phrase."""
    data, offsets = to_ragged_bytes(texts)
    anchor_bytes = -(-window // 3)
    windows_per_text = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = concat_ranges(offsets[:-1], windows_per_text)
    anchors = _minimizer_positions(data, anchor_bytes, window)[starts]
    first_windows, window_counts = find_runs(anchors)
    starts = starts[first_windows]
    anchors = anchors[first_windows].astype(np.int64)
    text_idx = np.searchsorted(offsets, starts, "right") - 1

    spans = np.append(anchors, starts), np.append(
        anchors + anchor_bytes, starts + window_counts + window - 1
    )
    anchor_hashes, content_hashes = (
        hash_spans(data, *spans).view(np.int64).reshape(2, -1)
    )
    run_idx, repeats = find_runs(text_idx, content_hashes)
    return Phrases(
        text_idx[run_idx],
        (starts - offsets[text_idx])[run_idx],
        window_counts[run_idx],
        repeats,
        anchor_hashes[run_idx],
        content_hashes[run_idx],
    )


def flag_duplicate_windows(
    anchors: np.ndarray, data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Flag each byte in a ragged array of phrases that starts a window also found in an earlier phrase.

    Phrases with the same anchor must be adjacent and in corpus order. Each group is recursively halved, and
    each later half is matched against a run-length index of its earlier half. One index serves all halves
    of the same size, because each pair of halves encodes its bytes in a disjoint alphabet.
    """
    _, group_sizes = find_runs(anchors)
    ranks = concat_ranges(0, group_sizes)
    totals = np.repeat(group_sizes, group_sizes)
    lengths = np.diff(offsets)

    def encode_phrases(
        mask: np.ndarray, alphabet_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = concat_ranges(offsets[:-1][mask], lengths[mask])
        return (
            positions,
            np.repeat(alphabet_offsets[mask], lengths[mask]) + data[positions],
            lengths_to_offsets(lengths[mask]),
        )

    is_duplicate = np.zeros(len(data), bool)
    half_size = 1
    while half_size < group_sizes.max(initial=0):
        rank_in_pair = ranks % (2 * half_size)
        is_earlier = (rank_in_pair < half_size) & (
            ranks - rank_in_pair + half_size < totals
        )
        is_later = rank_in_pair >= half_size
        separators = np.cumsum(rank_in_pair == 0) * 257
        _, text, bounds = encode_phrases(is_earlier, separators + 1)
        index = RunLengthIndex(np.insert(text, bounds[:-1], separators[is_earlier]))
        query_positions, patterns, bounds = encode_phrases(is_later, separators + 1)
        is_duplicate[
            query_positions[index.matching_statistics(patterns, bounds) >= window]
        ] = True
        half_size *= 2
    return is_duplicate


def _minimizer_positions(
    data: np.ndarray, anchor_bytes: int, window: int
) -> np.ndarray:
    """Return the start position of the leftmost minimizer for the window at each byte."""
    hashes = _sliding_window_reduce(
        data.astype(np.uint64),
        anchor_bytes,
        lambda left, right: (left ^ left >> 29) * GOLDEN_RATIO_64 + right,
    )
    keys = (hashes * GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    return _sliding_window_reduce(keys, window - anchor_bytes + 1, np.minimum).astype(
        np.uint32
    )


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `merge`, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered = covered + step
    return values
