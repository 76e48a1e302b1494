"""Segmentation lattices for a SentencePiece vocabulary, stored as numpy arrays.

Nodes are byte positions and edges are pieces. A segmentation's probability is proportional to the
product of its pieces' weights. Some byte pairs never occur within a piece, so a text's lattice
splits into small independent lattices, roughly one per word. Each distinct word is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillback.llm.words import to_binary_array, concat_ranges, to_byte_buffer

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as bytes, with their log-weights and a lookup trie.

    Texts are not normalised and unknown characters fall back to byte pieces, so decoding is
    lossless.
    """

    spellings: pa.Array
    log_weight: np.ndarray
    is_character: np.ndarray
    byte_piece: np.ndarray
    prefix: str
    joins: np.ndarray
    child: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model file. The model must have byte fallback enabled."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        id_to_byte = {
            i: int(model.id_to_piece(i)[1:-1], 16) for i in ids if model.is_byte(i)
        }
        if len(id_to_byte) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        texts = [
            "" if any(check(i) for check in special_checks) else model.id_to_piece(i)
            for i in ids
        ]
        encoded_pieces = [text.replace(_SPACE_MARK, " ").encode() for text in texts]
        id_to_output = [
            bytes([id_to_byte[i]]) if i in id_to_byte else encoded_pieces[i]
            for i in ids
        ]
        bigram_mask = np.zeros((256, 256), bool)
        for piece_bytes in encoded_pieces:
            bigram_mask[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        return cls(
            pa.array(id_to_output, pa.large_binary()),
            _to_log_weights(np.array([model.get_score(i) for i in ids])),
            np.array([len(text) == 1 for text in texts]),
            np.array(sorted(id_to_byte, key=id_to_byte.get), np.int32),
            " " if model.normalize("a").startswith(_SPACE_MARK) else "",
            bigram_mask,
            *_build_trie(encoded_pieces),
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each slice ``ids[bounds[i]:bounds[i + 1]]`` to bytes and strip the prefix."""
        data, byte_offsets = to_byte_buffer(self.spellings.take(ids))
        decoded = to_binary_array(data, byte_offsets[bounds])
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)


class Lattice:
    """Segmentation lattices for a batch of texts.

    The outgoing edges of node ``n`` are ``first_edge[n]:first_edge[n + 1]``. Each edge has a
    ``piece``, a ``length`` in bytes, a ``target`` node (``end`` at the end of a word) and a
    transition ``log_prob`` from its source node, marginalized over all continuations.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float) -> None:
        prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
        data, self.text_bounds = to_byte_buffer(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_words = to_binary_array(data, boundaries).dictionary_encode()
        word_bytes, word_bounds = to_byte_buffer(encoded_words.dictionary)
        word_lengths = np.diff(word_bounds)
        remaining = np.repeat(word_lengths, word_lengths) - concat_ranges(word_lengths)

        # Number nodes by distance from the end of the word, the order used by the backward pass.
        min_dtype = np.min_scalar_type(word_lengths.max(initial=0))
        node_to_pos = np.argsort(remaining.astype(min_dtype), kind="stable")
        self.end = len(node_to_pos)
        pos_to_node = np.full(self.end + 1, self.end, np.int32)
        pos_to_node[node_to_pos] = np.arange(self.end)
        self._word_starts = boundaries[:-1]
        self._word_nodes = pos_to_node[word_bounds[:-1]][
            encoded_words.indices.to_numpy()
        ]
        pos_to_node[word_bounds] = self.end
        edges = _build_edges(
            vocabulary, word_bytes, node_to_pos, remaining[node_to_pos]
        )
        self.first_edge, self.piece, self.length = edges
        self.target = pos_to_node[
            np.repeat(node_to_pos, np.diff(self.first_edge)) + self.length
        ]
        self._weigh(
            alpha * vocabulary.log_weight[self.piece], np.cumsum(np.bincount(remaining))
        )

    def draw_paths(self, uniforms: np.ndarray) -> list[np.ndarray]:
        """Sample one segmentation per text as edge indices, given one uniform draw per byte."""
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        position = self._word_starts
        node = self._word_nodes
        while len(node):
            edge = self.first_edge.take(node)
            draw = uniforms.take(position)
            pending = np.flatnonzero(draw >= self._cumulative.take(edge))
            while len(pending):
                edge[pending] += 1
                pending = pending[
                    draw.take(pending) >= self._cumulative.take(edge.take(pending))
                ]
            sampled_edges[position] = edge
            node = self.target.take(edge)
            active = np.flatnonzero(node != self.end)
            position = position.take(active) + self.length.take(edge.take(active))
            node = node.take(active)
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges.take(piece_starts),
            np.searchsorted(piece_starts, self.text_bounds[1:-1]),
        )

    def _weigh(self, log_weight: np.ndarray, level_bounds: np.ndarray) -> None:
        first_edge = self.first_edge
        degree = np.diff(self.first_edge)
        log_beta = np.zeros(self.end + 1)
        for low, high in pairwise(level_bounds.tolist()):
            edges = slice(first_edge[low], first_edge[high])
            log_weight[edges] += log_beta[self.target[edges]]
            log_beta[low:high] = np.logaddexp.reduceat(
                log_weight[edges], first_edge[low:high] - first_edge[low]
            )
        self.log_prob = log_weight - np.repeat(log_beta[:-1], degree)
        self._cumulative = np.exp(self.log_prob)
        for offset in range(1, degree.max(initial=0)):
            edge = first_edge[:-1][degree > offset] + offset
            self._cumulative[edge] += self._cumulative[edge - 1]
        self._cumulative[first_edge[1:] - 1] = np.inf
        with np.errstate(divide="ignore"):
            self.log_other = np.log(-np.expm1(np.minimum(self.log_prob, 0)))


def _build_edges(
    vocabulary: Vocabulary,
    word_bytes: np.ndarray,
    node_to_pos: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each node's edges, longest first, by traversing the trie from all nodes at once."""
    node = np.arange(len(node_to_pos))
    state = np.zeros(len(node_to_pos), np.int32)
    needs_fallback, matches = np.ones(len(node_to_pos), bool), []
    while len(node):
        length = len(matches) + 1
        state = vocabulary.child[state, word_bytes[node_to_pos[node] + length - 1]]
        piece = vocabulary.piece_at[state]
        matches.append((node[piece >= 0], piece[piece >= 0], length))
        needs_fallback[node[(piece >= 0) & vocabulary.is_character[piece]]] = False
        active = (
            (state > 0) & (state < len(vocabulary.child)) & (remaining[node] > length)
        )
        node, state = node[active], state[active]
    fallback = (
        np.flatnonzero(needs_fallback),
        vocabulary.byte_piece[word_bytes[node_to_pos[needs_fallback]]],
        1,
    )
    matches = [*reversed(matches), fallback]
    degree = np.bincount(
        np.concatenate([nodes for nodes, _, _ in matches]), minlength=len(node_to_pos)
    )
    first_edge = np.concatenate([[0], np.cumsum(degree)])
    pieces = np.empty(first_edge[-1], np.int32)
    lengths = np.empty(first_edge[-1], np.int16)
    next_slot = first_edge.copy()
    for nodes, piece, length in matches:
        slots = next_slot[nodes]
        pieces[slots], lengths[slots], next_slot[nodes] = piece, length, slots + 1
    return first_edge, pieces, lengths


def _build_trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte transition table (0 if none) and the piece ID at each state (-1 if none).

    State 0 is the root. Leaf states are numbered last and have no row in the transition table.
    """
    inner_prefixes = sorted({piece[:i] for piece in pieces for i in range(len(piece))})
    state_ids = {
        prefix: i for i, prefix in enumerate(dict.fromkeys([*inner_prefixes, *pieces]))
    }
    transitions = np.zeros(
        (len(inner_prefixes), 256), np.min_scalar_type(len(state_ids))
    )
    state_to_piece = np.full(len(state_ids), -1, np.int32)
    for prefix, state_id in state_ids.items():
        if prefix:
            transitions[state_ids[prefix[:-1]], prefix[-1]] = state_id
    for piece_id, piece in enumerate(pieces):
        if piece:
            state_to_piece[state_ids[piece]] = piece_id
    return transitions, state_to_piece


def _to_log_weights(scores: np.ndarray) -> np.ndarray:
    """Return unigram log-probabilities unchanged, or convert BPE rank scores using Zipf's law."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    rank = np.minimum(-scores, len(scores)) + 1
    return -np.log(rank * np.log(len(scores)))
