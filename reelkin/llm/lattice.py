"""Subword segmentation lattice over a fixed vocabulary, with forward-backward computation in log space."""

import math
import re
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from reelkin.llm.batches import segment_offsets

# Words are prefixed with a space, so a piece containing any other whitespace can never match.
_WORD_PATTERN = re.compile(rb" \S*|\S+")
# One vectorized step costs about this many scalar steps, so the last few long words fall back to a scalar loop.
SCALAR_FALLBACK_WORDS = 8


class Vocabulary(NamedTuple):
    """Subword pieces as bytes, and their probabilities. A leading space marks the start of a word."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Normalize `weights`, giving missing single bytes the minimum weight so every word can be segmented."""
        min_weight = min(weights.values(), default=1.0)
        all_weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        pieces = sorted(filter(_WORD_PATTERN.fullmatch, all_weights))
        values = np.array([all_weights[piece] for piece in pieces])
        return cls(pieces, values / values.sum())

    @classmethod
    def from_model_file(cls, path: str) -> "Vocabulary":
        """Load the pieces and scores from a local SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = np.array([model.get_score(i) for i in ids])
        weights = (
            1 / np.arange(1, len(ids) + 1)
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        pieces = [
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in ids
        ]
        return cls.from_weights(dict(zip(pieces, weights)))


def build_piece_trie(pieces: list[bytes]) -> np.ndarray:
    """Build a trie as an array with one ``(parent row, last byte, piece id or -1)`` row per prefix, root first."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    prefix_to_row = {prefix: row for row, prefix in enumerate(prefixes)}
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    nodes = [
        (prefix_to_row[prefix[:-1]], prefix[-1], piece_to_id.get(prefix, -1))
        for prefix in prefixes[1:]
    ]
    return np.array([(0, 0, -1), *nodes], np.int32)


class Lattice:
    """Marginalizes over the segmentations of a batch of words, given the log probability of each piece."""

    def __init__(self, trie: np.ndarray, log_probabilities: np.ndarray):
        parents, last_bytes, self._pieces = trie.T
        self._children = np.zeros((len(trie), 256), np.min_scalar_type(len(trie)))
        self._children[parents[1:], last_bytes[1:]] = np.arange(1, len(trie))
        # Piece id -1 (no match) indexes the trailing -inf sentinel.
        self._weights = np.append(log_probabilities, -np.inf)

    def log_marginals(self, words: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all its segmentations."""
        starts, lengths, piece_ids = self._match(words)
        return _forward(
            _index_by_end_position(self._weights[piece_ids]), starts, lengths
        )[starts + lengths]

    def expected_counts(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighting words by `counts`."""
        starts, lengths, piece_ids = self._match(words)
        weights = self._weights[piece_ids]
        n_positions = piece_ids.shape[1]
        forward = _forward(_index_by_end_position(weights), starts, lengths)
        backward = _forward(
            weights[:, ::-1].copy(), n_positions - 1 - starts - lengths, lengths
        )[::-1]
        scaled_forward = forward + np.repeat(
            np.log(counts) - forward[starts + lengths], lengths + 1
        )
        rows, positions = np.nonzero(piece_ids >= 0)
        edge_counts = np.exp(
            scaled_forward[positions]
            + weights[rows, positions]
            + backward[positions + rows + 1]
        )
        return np.bincount(
            piece_ids[rows, positions], edge_counts, len(self._weights) - 1
        )

    def _match(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the words and return their start offsets, their lengths and a matrix of matching piece ids.

        Row r of the matrix holds the pieces of r + 1 bytes, indexed by start position, with -1 for no match.
        """
        text = np.frombuffer(b" " + b"\n ".join(words) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        rows = []
        positions = np.arange(len(text))
        nodes = self._children[0, text]
        while (active := np.flatnonzero(nodes)).size:
            positions = positions[active]
            nodes = nodes[active]
            rows.append(np.full(len(text), -1, np.int32))
            rows[-1][positions] = self._pieces[nodes]
            nodes = self._children[nodes, text[positions + len(rows)]]
        return segment_offsets(lengths + 1)[:-1], lengths, np.stack(rows)


def _index_by_end_position(weights_by_start: np.ndarray) -> np.ndarray:
    """Reindex piece weights from start position to end position."""
    return np.stack(
        [np.roll(row, length) for length, row in enumerate(weights_by_start, start=1)]
    )


def _forward(
    weights: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm on piece `weights` indexed by end position.

    Returns, for each position in each word, the log of the total weight of all paths from the start of the word.
    """
    log_alpha = np.zeros(weights.shape[1])
    piece_lengths = np.arange(1, len(weights) + 1)[:, None]
    for step in range(1, lengths.max() + 1):
        active = lengths >= step
        word_starts = word_starts[active]
        lengths = lengths[active]
        if len(word_starts) < SCALAR_FALLBACK_WORDS and step > len(weights):
            for start, stop in zip(word_starts + step, word_starts + lengths + 1):
                log_alpha[start:stop] = _forward_scalar(
                    weights[:, start:stop], log_alpha[start - len(weights) : start]
                )
            break
        positions = word_starts + step
        path_scores = log_alpha[positions - piece_lengths[:step]] + weights[:step].take(
            positions, axis=1
        )
        max_scores = path_scores.max(axis=0)
        log_alpha[positions] = max_scores + np.log(
            np.exp(path_scores - max_scores).sum(axis=0)
        )
    return log_alpha


def _forward_scalar(weights: np.ndarray, prev_scores: np.ndarray) -> list[float]:
    """Finish the `_forward` recurrence for one word, given the forward scores of the preceding positions."""
    log_alpha = prev_scores.tolist() + [-math.inf] * weights.shape[1]
    positions, rows = np.nonzero(np.isfinite(weights).T)
    for pos, row, weight in zip(
        (positions + len(prev_scores)).tolist(),
        rows.tolist(),
        weights[rows, positions].tolist(),
    ):
        path_score = log_alpha[pos - row - 1] + weight
        acc = log_alpha[pos]
        log_alpha[pos] = max(path_score, acc) + math.log1p(
            math.exp(-abs(path_score - acc))
        )
    return log_alpha[len(prev_scores) :]
