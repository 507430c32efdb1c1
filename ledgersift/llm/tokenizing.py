"""Tokenizes documents and splits the token ids into pieces that fit a training sequence."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgersift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from ledgersift.llm.blocks import BLOCK_BYTES, Columns, map_blocks
from ledgersift.llm.corpus import texts
from ledgersift.llm.words import TokenizedTexts, lookup_indices

REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 256


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, piece_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize every text, append `end_id`, and split the ids into pieces of at most `piece_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. `tokenizer_file` is a local file in the `tokenizers` library's format
    and is broadcast to the executors. Special token strings in the input are encoded as ordinary text.

    A null or empty text yields one piece containing only `end_id`. Every row is tokenized, including duplicates
    and rows with a null id. Other columns are ignored; empty input gives empty output.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        ids, offsets = _get_cached_encoder(definition.value).encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // piece_tokens)
        doc_indices = lengths_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        starts = piece_indices * piece_tokens
        sizes = np.minimum(lengths[doc_indices] - starts, piece_tokens)
        return (
            block["doc"].field("doc_id").take(doc_indices),
            piece_indices,
            starts,
            sizes,
            to_binary_array(ids, lengths_to_offsets(sizes)),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_blocks(texts(documents), tokenize_block, schema, 2 * BLOCK_BYTES)


class Encoder:
    """Encodes texts as token ids, caching the ids per distinct word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = "  It's  one,\ttwo . 3 4\r\n\x0b\x0cthe end "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a ragged array of token ids."""
        if not self._by_word:
            ids = pa.array(
                [np.array(self._ids(text), np.uint32) for text in block.to_pylist()],
                self._word_ids.type,
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = TokenizedTexts.of(block)
        ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. If the cache exceeds its size limit, evict all other words."""
        vocab_indices = lookup_indices(vocabulary, self._words)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(uncached), WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, uncached])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._tokenize, batches)]
        )
        ids = self._word_ids.take(cache_indices)
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._words, self._word_ids = vocabulary, ids
        return ids

    def _tokenize(self, words: list[str]) -> pa.Array:
        """Tokenize the words as one string, which halves the cost, and assign tokens to words by start offset."""
        encoding = self._tokenizer.encode(
            " " + " ".join(words), add_special_tokens=False
        )
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        list_offsets = np.searchsorted(
            token_starts, lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        )
        return pa.LargeListArray.from_arrays(
            list_offsets, pa.array(encoding.ids, pa.uint32())
        )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return Encoder(definition)
