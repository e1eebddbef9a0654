"""Marginal word probabilities under a unigram subword model, summed over all segmentations.

Each segmentation of a word is a path through a lattice whose nodes are byte boundaries and whose
edges are the matching subword pieces (Kudo, "Subword Regularization", 2018). The forward-backward
algorithm is vectorised across words and runs in log space.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lotwatch.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from lotwatch.llm.words import iter_slices

_LATTICE_BYTES = 1 << 20


class Vocabulary:
    """Subword pieces and their probabilities. Word-initial pieces start with a space.

    Missing single-byte pieces are added with the minimum weight (byte fallback), so any word can be segmented.
    """

    def __init__(self, weights: dict[bytes, float]) -> None:
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        self.pieces = [piece for piece in weights if b"\n" not in piece]
        self.probabilities = np.array([weights[piece] for piece in self.pieces], float)
        self.probabilities /= self.probabilities.sum()

        # Build a trie: the transition ``256 * node + byte`` at index i leads to node i. The root is -1.
        transitions, terminal_nodes = {}, []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions))
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions), -1)
        self._piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the non-special pieces of a SentencePiece model, weighted by their scores.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the
        pieces, so the ranks are converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls(dict(zip(pieces, weights)))

    def occurrences(self, data: np.ndarray) -> np.ndarray:
        """Return all piece matches as three rows: start, end and piece id. ``data`` must end with a newline."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        matches = [np.zeros((3, 0), np.int64)]
        while len(starts):
            length = len(matches)
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length - 1])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                np.stack(
                    [starts[matched], starts[matched] + length, piece_ids[matched]]
                )
            )
        return np.concatenate(matches, axis=1)


class Lattice:
    """Segmentation lattice for a batch of words, weighted by each piece's natural log probability."""

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
    ) -> None:
        # Pieces never contain a newline, so edges cannot cross word boundaries.
        lines = pc.binary_join_element_wise(" ", words, "\n", "")
        offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
        self._sources = offsets[:-1]
        self._sinks = offsets[1:] - 1
        word_ids = offsets_to_segment_ids(offsets)

        edges = vocabulary.occurrences(
            np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1])
        )
        depths = edges[1] - self._sources[word_ids[edges[1]]]
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._tails, self._heads, self._pieces = edges.take(depth_order, axis=1)
        self._levels = lengths_to_offsets(np.bincount(depths)).tolist()
        self._word_at = word_ids
        self._piece_count = len(log_probabilities)
        self._weights = log_probabilities[self._pieces]
        self._forward = self._sweep(
            self._sources, self._tails, self._heads, pairwise(self._levels)
        )

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward[self._sinks]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        backward = self._sweep(
            self._sinks,
            self._heads,
            self._tails,
            reversed(list(pairwise(self._levels))),
        )
        word_ids = self._word_at[self._tails]
        edge_log_probs = (
            self._forward[self._tails] + self._weights + backward[self._heads]
        )
        posteriors = np.exp(edge_log_probs - self.log_marginals()[word_ids])
        return np.bincount(
            self._pieces, posteriors * word_counts[word_ids], self._piece_count
        )

    def _sweep(
        self,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
        levels: Iterable[tuple],
    ) -> np.ndarray:
        log_probs = np.full(len(self._word_at), -np.inf)
        log_probs[origins] = 0
        for start, stop in levels:
            np.logaddexp.at(
                log_probs,
                heads[start:stop],
                log_probs[tails[start:stop]] + self._weights[start:stop],
            )
        return log_probs


def iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> Iterator[tuple[slice, Lattice]]:
    """Split ``words`` into chunks of bounded size and yield each chunk's row slice and lattice."""
    for row_slice, chunk in iter_slices(words, _LATTICE_BYTES):
        yield row_slice, Lattice(chunk, vocabulary, log_probabilities)
