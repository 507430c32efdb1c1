"""A unigram model over a fixed subword vocabulary, marginalized over all segmentations of a word (Kudo, 2018)."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgersift.llm.arrays import to_ragged_bytes, lengths_to_offsets

NUM_CODE_POINTS = sys.maxunicode + 1
CHARACTER_BATCH_SIZE = 1 << 16

# Three reserved ids precede the piece ids: no matching piece, end of text, and an out-of-vocabulary character.
NO_PIECE, END, UNKNOWN = range(3)


@dataclass(frozen=True)
class PieceModel:
    """Natural-log probabilities of subword pieces, with a trie for matching them. Every word is prefixed with a space.

    Edge i of the trie leads to node i + 1 and is stored as `parent * NUM_CODE_POINTS + character`.
    """

    edges: pd.Index
    node_pieces: np.ndarray
    longest: int
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> PieceModel:
        """Build a model from log scores. `END` and `UNKNOWN` are initialized to the lowest piece score."""
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in scores:
            node = 0
            for character in piece:
                node = edges.setdefault(
                    node * NUM_CODE_POINTS + ord(character), len(edges) + 1
                )
            terminal_nodes.append(node)
        node_pieces = np.full(len(edges) + 1, NO_PIECE, np.int32)
        node_pieces[terminal_nodes] = UNKNOWN + 1 + np.arange(len(scores))
        min_score = min(scores.values())
        weights = np.array([-np.inf, min_score, min_score, *scores.values()])
        return cls(
            pd.Index(list(edges)),
            node_pieces,
            max(map(len, scores)),
            weights - np.logaddexp.reduce(weights),
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> PieceModel:
        """Load a SentencePiece model, keeping only the pieces that can occur within a word.

        Scores in a unigram model are log probabilities. Scores in a BPE model are integers that only
        rank the pieces, so the ranks are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=model_file)
        scores = {
            processor.id_to_piece(piece_id).replace(
                "\N{LOWER ONE EIGHTH BLOCK}", " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        scores = {
            piece: score for piece, score in scores.items() if " " not in piece[1:]
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {piece: -math.log(rank) for rank, piece in enumerate(ranked, 1)}
        return cls.of(scores)

    def updated(self, counts: np.ndarray, prior_pieces: float) -> PieceModel:
        """Return the posterior mean given `counts`, using this model as a prior with `prior_pieces` pseudocounts."""
        totals = counts + prior_pieces * np.exp(self.log_probabilities)
        with np.errstate(divide="ignore"):
            return replace(self, log_probabilities=np.log(totals / totals.sum()))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return each word's log marginal probability over all segmentations. An empty word marks the end of a text."""
        marginals = np.full(len(words), self.log_probabilities[END])
        for batch_indices, _, weights in self._lattices(words):
            marginals[batch_indices] = _forward(weights)[-1]
        return marginals

    def expected_counts(self, words: pa.Array, occurrences: np.ndarray) -> np.ndarray:
        """Compute the expected count of each piece id by forward-backward, weighting the words by `occurrences`."""
        counts = np.zeros(len(self.log_probabilities))
        counts[END] = occurrences[pc.binary_length(words).to_numpy() == 0].sum()
        for batch_indices, pieces, weights in self._lattices(words):
            log_alpha = _forward(weights)
            log_beta = _backward(weights)
            start, end_offset, word = arcs = np.nonzero(pieces)
            posteriors = np.exp(
                log_alpha[start, word]
                + weights[arcs]
                + log_beta[start + end_offset + 1, word]
                - log_alpha[-1, word]
            )
            counts += np.bincount(
                pieces[arcs], posteriors * occurrences[batch_indices][word], len(counts)
            )
        return counts

    def _lattices(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of equal-length words: their indices, and piece ids and weights by (start, length - 1, word)."""
        code_points = np.frombuffer(
            to_ragged_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        weights = self.log_probabilities.copy()
        weights[UNKNOWN] -= math.log(NUM_CODE_POINTS)
        for length in np.unique(lengths[lengths > 0]).tolist():
            word_indices = np.flatnonzero(lengths == length)
            batch_size = -(-CHARACTER_BATCH_SIZE // length)
            for batch_indices in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                char_matrix = code_points[
                    offsets[batch_indices] + np.arange(length)[:, None]
                ]
                pieces = self._pieces(np.insert(char_matrix, 0, ord(" "), axis=0))
                yield batch_indices, pieces, weights[pieces]

    def _pieces(self, char_matrix: np.ndarray) -> np.ndarray:
        """Match pieces by walking the trie from every position of `char_matrix`, which has one word per column."""
        code_points = char_matrix.ravel()
        n_words = char_matrix.shape[1]
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        layers = []
        while len(starts) and len(layers) < self.longest:
            nodes = (
                self.edges.get_indexer(
                    nodes * NUM_CODE_POINTS
                    + code_points[starts + len(layers) * n_words]
                )
                + 1
            )
            layers.append(np.full(len(code_points), NO_PIECE, np.int32))
            layers[-1][starts] = self.node_pieces[nodes]
            is_active = (nodes > 0) & (
                starts + len(layers) * n_words < len(code_points)
            )
            starts = starts[is_active]
            nodes = nodes[is_active]
        layers[0][layers[0] == NO_PIECE] = UNKNOWN
        return np.stack([layer.reshape(char_matrix.shape) for layer in layers], axis=1)


def _forward(weights: np.ndarray) -> np.ndarray:
    """Run the forward pass. Row t is the log marginal probability of the first t characters of each word."""
    n_chars, max_piece_length, n_words = weights.shape
    log_alpha = np.zeros((n_chars + 1, n_words))
    all_offsets = np.arange(max_piece_length)
    for end in range(n_chars):
        offsets = all_offsets[: end + 1]
        log_alpha[end + 1] = _log_sum_exp(
            log_alpha[end - offsets] + weights[end - offsets, offsets]
        )
    return log_alpha


def _backward(weights: np.ndarray) -> np.ndarray:
    """Run the backward pass. Row t is the log marginal probability of each word's suffix starting at character t."""
    n_chars, max_piece_length, n_words = weights.shape
    log_beta = np.zeros((n_chars + 1, n_words))
    for start in reversed(range(n_chars)):
        log_beta[start] = _log_sum_exp(
            weights[start, : n_chars - start]
            + log_beta[start + 1 : start + 1 + max_piece_length]
        )
    return log_beta


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp per column. `logaddexp` has less overhead per call; shifting by the max is faster per term."""
    if terms.shape[1] < 32:
        return np.logaddexp.reduce(terms)
    column_max = terms.max(axis=0)
    return column_max + np.log(np.exp(terms - column_max).sum(axis=0))
