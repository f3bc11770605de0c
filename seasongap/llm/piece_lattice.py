"""A SentencePiece vocabulary and the lattice of all segmentations of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from seasongap.llm.arrays import lengths_to_offsets, splitmix64, parent_indices, ranges
from seasongap.llm.texts import Texts

_SPACE_SIGN = "▁"


class Trie(NamedTuple):
    """Byte-level trie of all pieces. A node's child for a byte is in slot ``base[node] + byte``."""

    base: np.ndarray
    slot_parent: np.ndarray
    slot_child: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> "Trie":
        prefixes = sorted(
            {b""} | {p[:end] for p in pieces for end in range(1, len(p) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parent, byte = np.array(
            [(nodes[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:]]
        ).T
        min_byte = np.full(len(nodes), 255)
        max_byte = np.zeros(len(nodes), np.int64)
        np.minimum.at(min_byte, parent, byte)
        np.maximum.at(max_byte, parent, byte)
        starts = lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
        base = (256 + starts[:-1] - min_byte).astype(np.int32)
        slot_parent, slot_child = np.full((2, starts[-1] + 512), -1, np.int32)
        slot_parent[base[parent] + byte] = parent
        slot_child[base[parent] + byte] = np.arange(1, len(nodes))
        piece_ids = np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32)
        return cls(base, slot_parent, slot_child, piece_ids)


class Vocabulary(NamedTuple):
    """The bytes and log-probability of each piece ID, plus lookup structures for matching pieces.

    Texts get one leading space and are not normalized. Input that no piece covers falls back to the
    256 byte pieces, so every text round-trips exactly, even if it contains the whitespace marker.
    """

    surfaces: pa.LargeBinaryArray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    trie: Trie
    inner_pairs: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model file, which must have byte fallback enabled.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces,
        so their probabilities are derived from the rank using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_SIGN, " ").encode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.all(scores == np.round(scores)):
            ranked_ids = sorted(pieces.values(), key=lambda piece_id: -scores[piece_id])
            weights = np.full(len(ids), 1 / len(ids))
            weights[ranked_ids] = 1 / np.arange(1, len(ranked_ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls.of(pieces, byte_ids, scores)

    @classmethod
    def of(
        cls, pieces: dict[bytes, int], byte_ids: list[int], scores: np.ndarray
    ) -> "Vocabulary":
        surfaces = {piece_id: surface for surface, piece_id in pieces.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        inner_pairs = np.zeros(1 << 16, bool)
        inner_pairs[
            [a << 8 | b for surface in pieces for a, b in zip(surface, surface[1:])]
        ] = True
        surface_array = pa.array(
            [surfaces.get(i, b"") for i in range(len(scores))], pa.large_binary()
        )
        return cls(
            surface_array,
            scores,
            np.array(byte_ids, np.int32),
            Trie.of(pieces),
            inner_pairs,
        )

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of IDs to bytes. Control IDs and nulls decode to empty bytes."""
        pieces = Texts.of(self.surfaces.take(ids.flatten()))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = Texts(
            pieces.data, pieces.bounds[lengths_to_offsets(lengths)]
        ).to_arrow()
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )


class Paths(NamedTuple):
    """One lattice path per text: its ``edges`` and their starting byte offsets (``places``)."""

    places: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray


class Lattice:
    """All segmentations of a batch of texts, weighted with inverse temperature ``alpha``.

    Texts are split between adjacent bytes that never occur as a pair in any piece, giving
    independent units (mostly words). Each distinct unit is built once, with one node per byte.
    A node's outgoing edges are ``first_edge[node]:first_edge[node + 1]``, longest first.
    ``log_share`` is each edge's transition log-probability, marginalized over all continuations,
    so the transition probabilities along a path multiply to its exact probability.
    """

    def __init__(self, texts: Texts, vocabulary: Vocabulary, alpha: float):
        non_empty = np.diff(texts.bounds) > 0
        codes = np.insert(texts.codes, texts.bounds[:-1][non_empty], ord(" "))
        self.text_bounds = texts.bounds + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.inner_pairs.take(
            codes[:-1].astype(np.uint16) << 8 | codes[1:]
        )
        is_boundary[self.text_bounds] = True
        self.unit_bounds = np.flatnonzero(is_boundary)
        unit_ids, units = Texts(codes.tobytes(), self.unit_bounds).factorize()
        self.unit_nodes = units.bounds[unit_ids]
        bytes_left = np.repeat(units.bounds[1:], np.diff(units.bounds)) - np.arange(
            len(units.data)
        )
        self._find_edges(units.codes, bytes_left, vocabulary)
        self._weigh_edges(alpha * vocabulary.log_probabilities, bytes_left)

    def draw(self, seeds: np.ndarray) -> Paths:
        """Sample one path per text. Each path depends only on the text and its seed."""
        positions = self.unit_bounds[:-1]
        nodes = self.unit_nodes
        text_indices = parent_indices(np.searchsorted(positions, self.text_bounds))
        rng_streams = (splitmix64(seeds).view(np.int64) - self.text_bounds[:-1])[
            text_indices
        ]
        sampled_edges = np.full(self.unit_bounds[-1], -1, np.int32)
        while len(positions):
            uniform = (splitmix64(rng_streams + positions) >> np.uint64(11)) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(self._share_so_far[edges] <= uniform)
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    self._share_so_far[edges[pending]] <= uniform[pending]
                ]
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes >= 0)
            positions = positions[active] + self.length[edges[active]]
            nodes = nodes[active]
            rng_streams = rng_streams[active]
        positions = np.flatnonzero(sampled_edges >= 0)
        return Paths(
            positions,
            sampled_edges[positions],
            np.searchsorted(positions, self.text_bounds),
        )

    def _find_edges(
        self, codes: np.ndarray, bytes_left: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        """Walk the trie from all nodes at once. An edge's ``target`` is -1 at the end of a unit."""
        trie, matches = vocabulary.trie, []
        degree = np.zeros(len(codes), np.int32)
        nodes = np.arange(len(codes))
        states = np.zeros(len(codes), np.int32)
        length = 0
        while len(nodes):
            slots = trie.base.take(states) + codes.take(nodes + length)
            valid = np.flatnonzero(trie.slot_parent.take(slots) == states)
            nodes = nodes[valid]
            states = trie.slot_child.take(slots[valid])
            length = length + 1
            piece_ids = trie.piece.take(states)
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((nodes[terminal], piece_ids[terminal], length))
            degree[matches[-1][0]] += 1
            active = np.flatnonzero(bytes_left[nodes] > length)
            nodes, states = nodes[active], states[active]
        fallback_nodes = np.flatnonzero(degree == 0)
        matches.append((fallback_nodes, vocabulary.byte_ids[codes[fallback_nodes]], 1))

        self.first_edge = lengths_to_offsets(np.maximum(degree, 1))
        self.piece, self.length = np.empty((2, self.first_edge[-1]), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for nodes, piece_ids, length in matches:
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.piece[edges], self.length[edges] = piece_ids, length
        self.source = parent_indices(self.first_edge)
        self.target = np.where(
            self.length < bytes_left[self.source], self.source + self.length, -1
        )

    def _weigh_edges(self, scores: np.ndarray, bytes_left: np.ndarray) -> None:
        """Run the backward algorithm, batching nodes by distance from the end of their unit."""
        log_beta = np.zeros(len(bytes_left) + 1)
        self.log_share = np.empty(len(self.piece))
        degree = np.diff(self.first_edge)
        nodes = np.flatnonzero(bytes_left == 1)
        distance = 1
        while len(nodes):
            counts = degree[nodes]
            edges = ranges(self.first_edge[nodes], counts)
            starts = lengths_to_offsets(counts)[:-1]
            logits = scores[self.piece[edges]] + log_beta[self.target[edges]]
            max_logits = np.maximum.reduceat(logits, starts)
            logits -= np.repeat(max_logits, counts)
            log_norm = np.log(np.add.reduceat(np.exp(logits), starts))
            log_beta[nodes] = max_logits + log_norm
            self.log_share[edges] = logits - np.repeat(log_norm, counts)
            distance += 1
            nodes = nodes[bytes_left[nodes - 1] == distance] - 1

        self._share_so_far = np.exp(self.log_share)
        for rank in range(1, degree.max(initial=0) - 1):
            edges = self.first_edge[:-1][degree > rank + 1] + rank
            self._share_so_far[edges] += self._share_so_far[edges - 1]
        self._share_so_far[self.first_edge[1:] - 1] = np.inf
