"""SentencePiece segmentation lattice and path sampling.

Text is split into *segments* at byte boundaries that no piece can span. Segments are independent,
so the lattice is built once per distinct segment in a chunk, and sampling is vectorised over them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece

from shelfcast.llm.batches import (
    sizes_to_bounds,
    bounds_to_parent_indices,
    split_at_bounds,
)
from shelfcast.llm.vocabularies import read_vocabulary
from shelfcast.llm.words import GOLDEN_GAMMA, binary_array, mix64, concat_utf8

# SentencePiece's whitespace symbol and the decoded form of its unknown piece.
SPACE_SYMBOL = "▁"
UNKNOWN_SYMBOL = " ⁇ "

# This byte never occurs in valid UTF-8, so it is safe to use as a segment terminator.
STOP_BYTE = 0xFF


class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback, treated as a unigram language model.

    BPE models store ranks instead of scores, so their pieces are assigned Zipf probabilities.
    Text gets the usual leading space but is not normalised, so decoding is lossless.
    """

    def __init__(self, path: str | None = None):
        proto = read_vocabulary(path, "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "the model needs byte fallback, so that every text has a segmentation"
            )

        self.spellings = [
            model.id_to_piece(i).replace(SPACE_SYMBOL, " ").encode() for i in ids
        ]
        special_pieces = {
            i: b"" for i in ids if model.is_control(i) or model.is_unused(i)
        }
        special_pieces |= {
            i: bytes([value]) for value, i in enumerate(self.byte_ids.tolist())
        }
        special_pieces[model.unk_id()] = UNKNOWN_SYMBOL.encode()
        for i, piece_bytes in special_pieces.items():
            self.spellings[i] = piece_bytes
        self.normal_ids = [i for i in ids if i not in special_pieces]
        self.unknown_id = model.unk_id()

        self.scores = np.array([model.get_score(i) for i in ids])
        if (self.scores == self.scores.round()).all():
            order = np.argsort(-self.scores[self.normal_ids], kind="stable")
            zipf = 1 / np.arange(1, len(order) + 1)
            self.scores[np.array(self.normal_ids)[order]] = np.log(zipf / zipf.sum())
        self.scores[self.byte_ids] = self.scores[self.normal_ids].min()
        self.trie = _Trie({self.spellings[i]: i for i in self.normal_ids})

    @cached_property
    def spanned(self) -> np.ndarray:
        """Lookup table of the byte pairs that can occur inside one piece or UTF-8 character."""
        pair_mask = np.zeros((256, 256), np.bool_)
        pair_mask[:, 0x80:0xC0] = True
        joined = bytes([STOP_BYTE]).join(
            self.spellings[piece] for piece in self.normal_ids
        )
        symbols = np.frombuffer(joined, np.uint8)
        pair_mask[symbols[:-1], symbols[1:]] = True
        return pair_mask.ravel()

    @cached_property
    def is_character(self) -> np.ndarray:
        """Boolean mask of the single-character pieces."""
        return np.array(
            [len(piece.decode(errors="ignore")) == 1 for piece in self.spellings]
        )

    @cached_property
    def _spelling_column(self) -> pa.Array:
        return pa.array(self.spellings, pa.binary())

    def segment_edges(self, data: bytes) -> np.ndarray:
        """Return a mask of segment boundaries over offsets 0 to ``len(data)``, inclusive."""
        byte_pairs = np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
        return np.concatenate([[True], ~self.spanned[byte_pairs], [True]])

    def spell(self, ids: np.ndarray, bounds: Sequence[int]) -> list[bytes]:
        """Convert each id sequence to bytes. Out-of-range ids map to the unknown piece."""
        in_range = (ids >= 0) & (ids < len(self.spellings))
        pieces = self._spelling_column.take(np.where(in_range, ids, self.unknown_id))
        _, offsets, data = pieces.buffers()
        return split_at_bounds(
            data.to_pybytes(), np.frombuffer(offsets, np.int32, len(ids) + 1)[bounds]
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each id sequence, stripping the leading space and replacing invalid UTF-8."""
        return [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in self.spell(ids, bounds)
        ]


class _Trie:
    """A bitmap trie of the pieces, with nodes numbered in breadth-first order from root 0.

    Each node stores one bit per possible next byte. Children are numbered in bit order, so a
    popcount replaces a transition table that would be ten times larger.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        prefixes = {piece[:n] for piece in ids for n in range(len(piece) + 1)}
        nodes = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.piece_at = np.array([ids.get(prefix, -1) for prefix in nodes], np.int32)
        has_child = np.zeros(256 * len(nodes), np.bool_)
        has_child[
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        ] = True
        self._bits = np.packbits(has_child).view(">u8").astype(np.uint64)
        self._n_before = sizes_to_bounds(np.bitwise_count(self._bits)).astype(np.int32)

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by its byte and return the matching indices and their child nodes."""
        word_idx = nodes << 2 | symbols >> 6
        bits = self._bits.take(word_idx) >> (~symbols & 63)
        matched = np.flatnonzero(bits & np.uint64(1) != 0)
        children = self._n_before.take(word_idx.take(matched)) + np.bitwise_count(
            bits.take(matched)
        )
        return matched, children


class Lattice:
    """Segmentation lattice of concatenated texts, with paths weighted by probability ** alpha.

    Text ``t`` has the segments ``text_bounds[t]:text_bounds[t + 1]``, whose start nodes are in
    ``roots``. Node ``n`` has the outgoing edges ``edge_bounds[n]:edge_bounds[n + 1]``; nodes below
    ``n_ends`` are terminal and have none. Each edge has a ``piece``, a ``target`` node and
    ``log_prob``, the exact log probability of sampling it from its source node.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        data: bytes,
        byte_bounds: np.ndarray,
        alpha: float,
    ):
        is_boundary = vocabulary.segment_edges(data)
        is_boundary[byte_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        self.text_bounds = np.searchsorted(segment_bounds, byte_bounds)
        segments = binary_array(data, segment_bounds).dictionary_encode()
        self.n_ends = len(segments.dictionary)

        # Number nodes by distance from the segment end, so each level depends only on earlier ones.
        segment_bytes, bounds = concat_utf8(
            segments.dictionary, lead=bytes([STOP_BYTE])
        )
        symbols = np.roll(np.frombuffer(segment_bytes, np.uint8), -1)
        sizes = np.diff(bounds)
        levels = np.repeat(bounds[1:] - 1, sizes) - np.arange(len(symbols))
        level_bounds = sizes_to_bounds(np.bincount(levels))
        length_ranks = np.argsort(np.argsort(-sizes))
        nodes = (level_bounds[levels] + np.repeat(length_ranks, sizes)).astype(np.int32)
        self.roots = nodes[bounds[:-1]][segments.indices.to_numpy()]
        self._add_edges(vocabulary, symbols, nodes)
        self._weigh_edges(alpha * vocabulary.scores[self.piece], level_bounds)

    def _add_edges(
        self, vocabulary: PieceVocabulary, symbols: np.ndarray, nodes: np.ndarray
    ):
        """Match pieces at all offsets at once, with byte fallback for unknown characters."""
        needs_fallback = symbols != STOP_BYTE
        offsets = np.flatnonzero(needs_fallback)
        states = np.zeros_like(offsets)
        matches = []
        while len(offsets):
            active, states = vocabulary.trie.step(
                states, symbols[len(matches) :].take(offsets)
            )
            offsets = offsets.take(active)
            ids = vocabulary.trie.piece_at.take(states)
            complete = np.flatnonzero(ids >= 0)
            starts, ids = offsets.take(complete), ids.take(complete)
            needs_fallback[starts[vocabulary.is_character.take(ids)]] = False
            matches.append((starts, ids, len(matches) + 1))
        starts = np.flatnonzero(needs_fallback)
        matches.insert(0, (starts, vocabulary.byte_ids[symbols[starts]], 1))

        sources = [nodes.take(starts) for starts, _, _ in matches]
        self.edge_bounds = sizes_to_bounds(
            np.bincount(np.concatenate(sources), minlength=len(nodes))
        )
        self.piece, self.target = np.empty((2, self.edge_bounds[-1]), np.int32)
        # Fill in reverse so that the longest piece, usually the most probable, comes first.
        cursors = self.edge_bounds[1:].copy()
        for source, (starts, ids, size) in zip(sources, matches):
            cursors[source] = edges = cursors.take(source) - 1
            self.piece[edges], self.target[edges] = ids, nodes[size:].take(starts)

    def _weigh_edges(self, weights: np.ndarray, level_bounds: np.ndarray) -> None:
        """Run the backward algorithm in log space and normalise the edge weights per node."""
        log_beta = np.zeros(level_bounds[-1])
        for low, high in zip(level_bounds[1:-1].tolist(), level_bounds[2:].tolist()):
            start = self.edge_bounds[low]
            end = self.edge_bounds[high]
            level_weights = weights[start:end]
            level_weights += log_beta.take(self.target[start:end])
            log_beta[low:high] = np.logaddexp.reduceat(
                level_weights, self.edge_bounds[low:high] - start
            )
        self.source = bounds_to_parent_indices(self.edge_bounds)
        self.log_prob = weights - log_beta.take(self.source)
        self._chance = np.exp(self.log_prob)
        self._chance[self.edge_bounds[self.n_ends + 1 :] - 1] = np.inf

    def edges_of(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(self.edge_bounds[node], self.edge_bounds[node + 1])

    def choose(self, node: int, uniform: float) -> int:
        """Sample an outgoing edge of a node, given a uniform random value."""
        edge = self.edge_bounds[node]
        while uniform >= self._chance[edge]:
            uniform -= self._chance[edge]
            edge += 1
        return edge

    def walk(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per segment and return the concatenated edges and per-segment bounds.

        Each draw depends only on the text's seed, the segment's index in the text and the step.
        """
        text_idx = bounds_to_parent_indices(self.text_bounds)
        segments = np.arange(len(self.roots))
        rng_states = mix64(
            seeds[text_idx]
            + (segments - self.text_bounds[text_idx]).astype(np.uint64) * GOLDEN_GAMMA
        )
        nodes = self.roots
        steps = []
        n_steps = np.zeros(len(segments), np.int64)
        while len(segments):
            rng_states += GOLDEN_GAMMA
            draws = (mix64(rng_states) >> np.uint64(11)).view(np.int64) * 2.0**-53
            edges = self.edge_bounds.take(nodes)
            draws -= self._chance.take(edges)
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                draws[pending] = remainder = draws.take(pending) - self._chance.take(
                    next_edges
                )
                pending = pending.compress(remainder >= 0)
            steps.append((segments, edges))
            n_steps[segments] = len(steps)
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes >= self.n_ends)
            segments = segments.take(active)
            nodes = nodes.take(active)
            rng_states = rng_states.take(active)
        bounds = sizes_to_bounds(n_steps)
        path = np.empty(bounds[-1], np.int64)
        for step, (segments, edges) in enumerate(steps):
            path[step:][bounds.take(segments)] = edges
        return path, bounds
