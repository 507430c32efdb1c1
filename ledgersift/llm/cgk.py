"""Approximate matching of word sequences using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits
the current word, and a random bit derived from the step and the word decides whether to advance. Two walks
misaligned by an edit drift until they resynchronize, so a small edit distance maps to a small
Hamming distance. A few sampled steps of a walk then serve as an LSH key (Zhang and Zhang, 2017).
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from ledgersift.llm.words import hash_words

# Each item is embedded using the largest window size that does not exceed its length. Distortion is quadratic
# in the edit distance, so items longer than `SEGMENT_WORDS` are split into equal segments and searched per segment.
WINDOW_SIZES = np.array([2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51])
SEGMENT_WORDS = 64
SAMPLED_STEPS = 3
SAMPLES_PER_WALK = 8

_NUM_TRIALS = 2_000
_WINDOW_BATCH_SIZE = 256
_BIGRAM_HASH_BITS = 22
_BITS_PER_SEGMENT = 1_024
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)


def hash_normalized_words(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the case-folded alphanumeric words in each text. Each ideograph or kana counts as one word."""
    normalized = pc.replace_substring(pc.utf8_lower(block), "ß", "ss")
    normalized = pc.replace_substring_regex(
        normalized,
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\p{L}\p{M}\p{N}]",
        r" \1 ",
    )
    return hash_words(normalized, _SEPARATORS)


@dataclass(frozen=True)
class RandomWalks:
    """CGK random walks: `coins[step, walk]` seeds each move, and `samples[walk, key]` lists a key's sampled steps."""

    coins: np.ndarray
    samples: np.ndarray

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys for each row of word hashes."""
        num_steps, num_walks = self.coins.shape
        padded = np.pad(windows, ((0, 0), (0, num_steps - windows.shape[1]))).ravel()
        positions = np.tile(np.arange(len(windows)) * num_steps, (num_walks, 1))
        embedded = np.empty((num_steps, num_walks, len(windows)), np.uint64)
        for step, seeds in enumerate(self.coins):
            embedded[step] = padded[positions]
            positions += (embedded[step] * seeds[:, None]).view(np.int64) < 0
        keys = np.arange(num_walks * SAMPLES_PER_WALK, dtype=np.uint64).reshape(
            num_walks, -1, 1
        )
        for sampled_steps in np.moveaxis(self.samples, 2, 0):
            keys = (
                keys * GOLDEN_RATIO_64
                + embedded[sampled_steps, np.arange(num_walks)[:, None]]
            )
        return keys.reshape(-1, len(windows)).T


@cache
def walks_for(size: int, edits: int, recall: float) -> RandomWalks:
    """Generate walks until a fraction `recall` of simulated windows retain a key after `edits` random edits."""
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(1, 1 << 64, (_NUM_TRIALS, size + edits), np.uint64)
    edited = np.array(
        [
            _apply_random_edits(words, size, edits, rng)[:size]
            for words in originals.tolist()
        ],
        np.uint64,
    )
    originals, seeds, samples = originals[:, :size], [], []
    while len(originals) > (1 - recall) * _NUM_TRIALS:
        seeds.append(rng.integers(1 << 64, size=(2 * size, 1), dtype=np.uint64) | 1)
        samples.append(
            [
                rng.choice(2 * size, SAMPLED_STEPS, replace=False)
                for _ in range(SAMPLES_PER_WALK)
            ]
        )
        walk = RandomWalks(seeds[-1], np.array(samples[-1:]))
        is_missed = (walk.keys(originals) != walk.keys(edited)).all(axis=1)
        originals, edited = originals[is_missed], edited[is_missed]
    return RandomWalks(np.hstack(seeds), np.array(samples))


def find_closest_match(pattern: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `words`, and the end of the first such span.

    Uses the bit-parallel algorithm of Myers (1999), which stores edit matrix columns as bit vectors of +1/-1 deltas.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    best_match = (len(pattern), 0)
    for end, word in enumerate(words, 1):
        equal = match_masks.get(word, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
        if distance < best_match[0]:
            best_match = distance, end
            if not distance:
                break
    return best_match


class ItemIndex:
    """LSH index over a bounded set of items, queried with sliding windows of text."""

    def __init__(
        self, items: pa.Array, max_edit_share: float, recall: float, min_words: int
    ):
        self._words, self._offsets = hash_normalized_words(items)
        self._lengths = np.diff(self._offsets)
        self._max_edits = _max_edit_distances(self._lengths, max_edit_share).tolist()

        num_segments = np.where(
            self._lengths >= min_words, -(-self._lengths // SEGMENT_WORDS), 0
        )
        self._item_of = lengths_to_parent_indices(num_segments)
        ordinal = concat_ranges(0, num_segments)
        length = self._lengths[self._item_of]
        num_segments = num_segments[self._item_of]
        self._shift = length * ordinal // num_segments
        starts = self._offsets[self._item_of] + self._shift
        sizes = length * (ordinal + 1) // num_segments - self._shift
        self._sizes = sizes
        self._max_segment_edits = _max_edit_distances(sizes, max_edit_share).tolist()

        # Bit b of an entry is set if a bigram or trigram with this hash occurs in an item of table b.
        self._known_pairs, self._known_triples = np.zeros(
            (2, 1 << _BIGRAM_HASH_BITS), np.uint16
        )
        self._tables = []
        window_sizes = WINDOW_SIZES[np.searchsorted(WINDOW_SIZES, sizes, "right") - 1]
        bigrams = _hash_bigrams(self._words)
        for table_idx, size in enumerate(np.unique(window_sizes).tolist()):
            segments = np.flatnonzero(window_sizes == size)
            table_bigrams = bigrams[
                concat_ranges(starts[segments], sizes[segments] - 1)
            ]
            self._known_pairs[table_bigrams] |= 1 << table_idx
            self._known_triples[
                _hash_trigrams(
                    bigrams, concat_ranges(starts[segments], sizes[segments] - 2)
                )
            ] |= (1 << table_idx)
            windows = self._words[starts[segments, None] + np.arange(size)]
            self._tables.append(
                _KeyTable(
                    segments,
                    windows,
                    sizes[segments],
                    table_bigrams,
                    max_edit_share,
                    recall,
                )
            )

    def matches(self, block: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(text, item, edits, end)` for the closest full match of each item found in a text."""
        return (
            (text, item, edits, end)
            for text, item, is_part, edits, end in self.leaks(block)
            if not is_part
        )

    def leaks(self, block: pa.Array) -> Iterator[tuple[int, int, bool, int, int]]:
        """Yield `(text, item, is_part, edits, end)` for each item's closest match, falling back to a segment match."""
        words, offsets = hash_normalized_words(block)
        candidates = set()
        for text, segment, item_bucket, segment_bucket in self._candidates(
            words, offsets
        ):
            item = int(self._item_of[segment])
            start = int(self._offsets[item])
            length = int(self._lengths[item])
            candidates.add(
                (text, item, False, start, length, self._max_edits[item], item_bucket)
            )
            if (size := int(self._sizes[segment])) < length:
                start += int(self._shift[segment])
                candidates.add(
                    (
                        text,
                        item,
                        True,
                        start,
                        size,
                        self._max_segment_edits[segment],
                        segment_bucket,
                    )
                )

        best_matches: dict[tuple[int, int], tuple[bool, int, int]] = {}
        for text, item, is_part, start, length, max_edits, bucket in candidates:
            pattern = self._words[start : start + length].tolist()
            span_start = max(bucket * length - 2 * max_edits, 0)
            span = words[offsets[text] : offsets[text + 1]][
                span_start : (bucket + 2) * length + 2 * max_edits
            ].tolist()
            # Each missing pattern word costs an edit, which gives a cheap lower bound on the edit distance.
            if len(set(pattern).difference(span)) > max_edits:
                continue
            edits, end = find_closest_match(pattern, span)
            if edits <= max_edits:
                match = is_part, edits, span_start + end
                best_matches[text, item] = min(
                    match, best_matches.get((text, item), match)
                )
        return ((*pair, *match) for pair, match in best_matches.items())

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int, int]]:
        """Return the `(text, segment, item bucket, segment bucket)` candidates whose LSH keys collide.

        Each bucket is the implied start position of the item or segment, floor-divided by its own length.
        """
        text_indices = lengths_to_parent_indices(np.diff(offsets))
        candidates = set()
        bigrams = _hash_bigrams(words)
        bigram_masks = self._known_pairs[bigrams]
        hits = np.flatnonzero(bigram_masks)
        hits = hits[text_indices[hits] == text_indices[hits + 1]]
        masks = bigram_masks[hits], self._known_triples[_hash_trigrams(bigrams, hits)]
        for table_idx, table in enumerate(self._tables):
            candidate_starts = table.hopeful_starts(
                *(hits[mask >> table_idx & 1 == 1] for mask in masks),
                text_indices,
                offsets,
            )
            for batch_start in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
                starts = candidate_starts[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE
                ]
                positions = starts[:, None] + np.arange(table.size)
                windows = words.take(positions, mode="clip") * (
                    positions < offsets[text_indices[starts] + 1, None]
                )
                window, segment = table.collisions(windows, starts, bigrams)
                text, item = text_indices[starts[window]], self._item_of[segment]
                position = starts[window] - offsets[text]
                buckets = (position - self._shift[segment]) // self._lengths[
                    item
                ], position // self._sizes[segment]
                candidates.update(
                    zip(*(column.tolist() for column in (text, segment, *buckets)))
                )
        return candidates


class _KeyTable:
    """Sorted LSH keys for segments with the same window size, bucketed by their leading bits."""

    def __init__(
        self,
        segments: np.ndarray,
        windows: np.ndarray,
        lengths: np.ndarray,
        bigrams: np.ndarray,
        max_edit_share: float,
        recall: float,
    ):
        edits = _max_edit_distances(lengths, max_edit_share)
        self.size = windows.shape[1]
        self._segments = segments
        self._reach = (lengths + edits).max()
        self._least_pairs = (lengths - 1 - 2 * edits).min()
        self._least_triples = (lengths - 2 - 3 * edits).min()
        self._pair_sets = np.zeros((len(segments), _BITS_PER_SEGMENT // 8), np.uint8)
        byte, bit = _bitset_positions(bigrams)
        np.bitwise_or.at(
            self._pair_sets, (lengths_to_parent_indices(lengths - 1), byte), bit
        )

        self._walks = walks_for(self.size, int(edits.max()), recall)
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        keys = np.vstack([self._walks.keys(batch) for batch in batches])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._rows = (order // keys.shape[1]).astype(np.int32)
        self._slot_bits = keys.size.bit_length()
        slot_counts = np.bincount(
            self._slots(self._keys), minlength=1 << self._slot_bits
        )
        self._slot_offsets = lengths_to_offsets(slot_counts).astype(np.int32)

    def hopeful_starts(
        self,
        bigram_hits: np.ndarray,
        trigram_hits: np.ndarray,
        text_indices: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return candidate window starts, given the positions of bigrams and trigrams that occur in any segment.

        An edit destroys at most two bigrams and three trigrams, so a match retains at least `_least_pairs` and
        `_least_triples` of them within `_reach` words of its start. This count filter has no false negatives.
        """
        last_hits = bigram_hits[self._least_pairs - 1 :]
        first_hits = bigram_hits[: len(last_hits)]
        previous_hits = np.append(-1, bigram_hits)[: len(last_hits)]
        min_starts = np.maximum.reduce(
            [
                last_hits + 2 - self._reach,
                previous_hits + 1,
                offsets[text_indices[last_hits]],
            ]
        )
        starts = concat_ranges(min_starts, np.maximum(first_hits + 1 - min_starts, 0))
        trigram_counts = np.searchsorted(
            trigram_hits, starts + self._reach - 2
        ) - np.searchsorted(trigram_hits, starts)
        return starts[trigram_counts >= self._least_triples]

    def collisions(
        self, windows: np.ndarray, starts: np.ndarray, bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and segment indices that share a key. `starts` holds each window's offset in `bigrams`.

        Keys of common words collide by chance, so enough of the segment's own bigrams must also occur near the window.
        """
        keys = self._walks.keys(windows).ravel("F")
        slots = self._slots(keys)
        slot_starts = self._slot_offsets[slots]
        counts = self._slot_offsets[slots + 1] - slot_starts
        query_idx = lengths_to_parent_indices(counts)
        stored_idx = concat_ranges(slot_starts, counts)
        is_equal = keys[query_idx] == self._keys[stored_idx]
        packed_pairs = np.sort(
            query_idx[is_equal] % len(windows) << 32 | self._rows[stored_idx[is_equal]]
        )
        window, row = np.divmod(packed_pairs[find_runs(packed_pairs)[0]], 1 << 32)

        nearby_bits = _bitset_positions(
            bigrams.take(starts + np.arange(self._reach - 1)[:, None], mode="clip")
        )
        overlap = sum(
            self._pair_sets[row, byte[window]] & bit[window] > 0
            for byte, bit in zip(*nearby_bits)
        )
        return (
            window[overlap >= self._least_pairs],
            self._segments[row[overlap >= self._least_pairs]],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - self._slot_bits).view(np.int64)


def _max_edit_distances(lengths: np.ndarray, max_edit_share: float) -> np.ndarray:
    return np.floor(np.round(lengths * max_edit_share, 9)).astype(np.int64)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * GOLDEN_RATIO_64 + words[1:] >> 64 - _BIGRAM_HASH_BITS).view(
        np.int64
    )


def _hash_trigrams(bigrams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    packed = bigrams[positions] << _BIGRAM_HASH_BITS | bigrams.take(
        positions + 1, mode="clip"
    )
    return (packed.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _BIGRAM_HASH_BITS).view(
        np.int64
    )


def _bitset_positions(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bigrams % _BITS_PER_SEGMENT // 8, (1 << bigrams % 8).astype(np.uint8)


def _apply_random_edits(
    words: list[int], prefix_length: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply `edits` random substitutions, insertions or deletions to the first `prefix_length` words, in place."""
    for position in sorted(
        rng.choice(prefix_length, edits, replace=False), reverse=True
    ):
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        words[position : position + num_removed] = rng.integers(
            1, 1 << 64, num_added, np.uint64
        ).tolist()
    return words
