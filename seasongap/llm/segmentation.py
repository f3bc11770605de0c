"""Sample distinct SentencePiece segmentations of texts, and decode them.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of
them without replacement. A* search finds these without enumerating the rest: noise is sampled
top-down, so the priority of a set of paths is exactly its maximum perturbed score (Maddison et
al., "A* Sampling", 2014; Kool et al., "Stochastic Beams and Where to Find Them", 2019).
"""

import heapq
import math
import random
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    parent_indices,
    make_struct_array,
)
from seasongap.llm.piece_lattice import Lattice, Paths, Vocabulary
from seasongap.llm.texts import Texts, iter_text_slices, configure_arrow_batch_size

SAMPLES = 3

# Piece probabilities are raised to this power. Lower values give more varied segmentations.
ALPHA = 0.5

_SAMPLES_TYPE = """ARRAY<STRUCT<
    ids: ARRAY<INT>, log_probability: DOUBLE, log_inclusion: DOUBLE, round_trip: BOOLEAN
>>"""


def sample_segmentations(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    k: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id`` and ``k`` distinct segmentation ``samples`` for each row of ``docs_df``.

    Each sample holds the piece ``ids`` of the full text and their ``log_probability`` (base e).
    ``log_inclusion`` is the log of its inclusion probability, for unbiased estimates by inverse
    probability weighting. ``round_trip`` is true if decoding the IDs reproduces the text.

    Noise is seeded by ``seed`` and ``doc_id``, so samples are identical across retries,
    partitionings and duplicate rows. Rows with a null ID share one seed. A text with fewer than
    ``k`` segmentations returns all of them; null or empty text returns one sample with no IDs.
    Empty input produces no rows, and extra columns are ignored.
    """
    if k < 1 or not 0 <= alpha <= 10:
        raise ValueError("k must be positive and alpha from 0 to 10")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                samples = _sample_batch(
                    texts, batch["seed"].to_numpy()[rows], vocabulary, k, alpha
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "samples": samples}
                )

    configure_arrow_batch_size(docs_df.sparkSession)
    row_seed = F.xxhash64(F.lit(seed), "doc_id").alias("seed")
    seeded_df = docs_df.select("doc_id", row_seed, F.col("text").cast("string"))
    id_type = seeded_df.schema["doc_id"].dataType.simpleString()
    return seeded_df.mapInArrow(encode, f"doc_id {id_type}, samples {_SAMPLES_TYPE}")


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece IDs to text. Nulls are preserved; invalid UTF-8 becomes U+FFFD."""

    def decode(pieces: pa.Array) -> pa.Array:
        return pc.if_else(pieces.is_valid(), vocabulary.decode(pieces), None).cast(
            pa.binary()
        )

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


class _Path(NamedTuple):
    """A segmentation. ``rest[step]`` is the log-probability of the suffix ``edges[step:]``."""

    places: np.ndarray
    edges: np.ndarray
    rest: np.ndarray


class _AStarSearch:
    """A* search for one text. Priority queue entries partition the segmentations not yet emitted.

    An entry is the set of paths that share the first ``step`` edges of an emitted path and then
    take ``edge``. If ``edge`` is None, it is the set that diverges at ``step`` or later.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice = lattice
        self.noise = random.Random(seed)
        self.queue, self.tie_breaks = [], count()

    def best(
        self, rollouts: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[list[_Path], float]:
        """Return up to ``len(rollouts)`` paths, best first, and the next-best perturbed score.

        A set's best child inherits its score, so from a popped entry A* proceeds directly to the
        end of the text along an ordinary random path. These ``rollouts`` are sampled in advance.
        """
        paths = [self._path(*rollouts[0])]
        root_score = self._gumbel()
        self._push(
            root_score,
            [(_log_complement(paths[0].rest[0]), 0, None)],
            paths[0],
            exact=False,
        )
        while self.queue and len(paths) < len(rollouts):
            neg_score, _, path, step, edge = heapq.heappop(self.queue)
            if edge is None:
                self._push(-neg_score, self._children(path, step), path, exact=True)
            else:
                paths.append(
                    path := self._branch(path, step, edge, *rollouts[len(paths)])
                )
                self._push(
                    -neg_score, [self._leaving(path, step + 1)], path, exact=False
                )
        return paths, -self.queue[0][0] if self.queue else -math.inf

    def _gumbel(self) -> float:
        return -math.log(-math.log(self.noise.random() or 2.0**-54))

    def _push(
        self, bound: float, subsets: list[tuple], path: _Path, exact: bool
    ) -> None:
        """Enqueue subsets with scores truncated at ``bound``. If ``exact``, the best equals it."""
        perturbed = [
            (log_mass + self._gumbel(), *entry)
            for log_mass, *entry in subsets
            if log_mass > -math.inf
        ]
        max_score = max(perturbed)[0] if exact and perturbed else math.inf
        for score, step, edge in perturbed:
            excess = bound - score + _log_complement(score - max_score)
            neg_score = max(excess, 0) + math.log1p(math.exp(-abs(excess))) - bound
            heapq.heappush(
                self.queue, (neg_score, next(self.tie_breaks), path, step, edge)
            )

    def _leaving(self, path: _Path, step: int) -> tuple:
        suffix_log_prob = path.rest.item(step)
        return (
            path.rest.item(0) - suffix_log_prob + _log_complement(suffix_log_prob),
            step,
            None,
        )

    def _children(self, path: _Path, step: int) -> list[tuple]:
        path_edge = path.edges.item(step)
        prefix_log_prob = path.rest.item(0) - path.rest.item(step)
        sibling_edges = (
            edge
            for edge in self._edges_of(self.lattice.source.item(path_edge))
            if edge != path_edge
        )
        branches = [
            (prefix_log_prob + self.lattice.log_share.item(edge), step, edge)
            for edge in sibling_edges
        ]
        return [*branches, self._leaving(path, step + 1)]

    def _edges_of(self, node: int) -> range:
        return range(
            self.lattice.first_edge.item(node), self.lattice.first_edge.item(node + 1)
        )

    def _branch(
        self,
        path: _Path,
        step: int,
        edge: int,
        rollout_positions: np.ndarray,
        rollout_edges: np.ndarray,
    ) -> _Path:
        """Branch off ``path`` at ``edge``, sample the rest of the unit, then follow the rollout."""
        lattice = self.lattice
        positions = [path.places.item(step)]
        edges = [edge]
        while (node := lattice.target.item(edges[-1])) >= 0:
            positions.append(positions[-1] + lattice.length.item(edges[-1]))
            out_edges = self._edges_of(node)
            edges.append(
                max(out_edges, key=lambda e: lattice.log_share.item(e) + self._gumbel())
            )
        resume_idx = rollout_positions.searchsorted(
            positions[-1] + lattice.length.item(edges[-1])
        )
        return self._path(
            np.concatenate(
                [path.places[:step], positions, rollout_positions[resume_idx:]]
            ),
            np.concatenate([path.edges[:step], edges, rollout_edges[resume_idx:]]),
        )

    def _path(self, positions: np.ndarray, edges: np.ndarray) -> _Path:
        suffix_log_probs = np.zeros(len(edges) + 1)
        self.lattice.log_share.take(edges[::-1]).cumsum(out=suffix_log_probs[1:])
        return _Path(positions, edges, suffix_log_probs[::-1])


def _log_complement(log_probability: float) -> float:
    """Compute log(1 - p) from log(p). Numerically stable for p close to 1."""
    return math.log(-math.expm1(log_probability)) if log_probability < 0 else -math.inf


def _log_inclusion(log_probability: float, threshold: float) -> float:
    """Return the log-probability that a path's perturbed score exceeds ``threshold``."""
    margin = log_probability - threshold
    return margin if margin < -30 else _log_complement(-math.exp(min(margin, 30)))


def _get_text_path(paths: Paths, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
    steps = slice(paths.bounds.item(text_idx), paths.bounds.item(text_idx + 1))
    return paths.places[steps], paths.edges[steps]


def _sample_batch(
    texts: Texts, seeds: np.ndarray, vocabulary: Vocabulary, k: int, alpha: float
) -> pa.Array:
    lattice = Lattice(texts, vocabulary, alpha)
    rollouts = [lattice.draw(seeds + sample_idx) for sample_idx in range(k)]
    edges, scores, counts = [], [], []
    for text_idx, seed in enumerate(seeds.view(np.uint64).tolist()):
        paths, threshold = _AStarSearch(lattice, seed).best(
            [_get_text_path(rollout, text_idx) for rollout in rollouts]
        )
        edges += [path.edges for path in paths]
        scores += [
            (p.rest.item(0), _log_inclusion(p.rest.item(0), threshold)) for p in paths
        ]
        counts.append(len(paths))

    ids = make_list_array(
        lattice.piece[np.concatenate(edges)], lengths_to_offsets(list(map(len, edges)))
    )
    log_probability, log_inclusion = np.array(scores).T
    original_texts = texts.to_arrow().take(parent_indices(lengths_to_offsets(counts)))
    samples = make_struct_array(
        ids=ids,
        log_probability=log_probability,
        log_inclusion=log_inclusion,
        round_trip=pc.equal(vocabulary.decode(ids), original_texts),
    )
    return make_list_array(samples, lengths_to_offsets(counts))
