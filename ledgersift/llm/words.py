"""Splits a block of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.arrays import to_ragged_bytes, lengths_to_offsets, hash_spans


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, split on ASCII whitespace: word i is `vocabulary[codes[i]]`, from text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split non-null `texts` into words. `counts` holds the word count of each text."""
        split = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(split.flatten(), "")
        encoded = split.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(split).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in `codes`, followed by the end offset of the last text."""
        return lengths_to_offsets(self.counts)

    def sums(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, which holds one number per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.owners, np.asarray(values, float)[self.codes], len(self.counts)
        )


def lookup_indices(value_set: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on `separators` and return a ragged array of 64-bit word hashes, with one list per text."""
    data, offsets = to_ragged_bytes(texts)
    in_word = np.isin(np.arange(256), list(separators), invert=True)[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
