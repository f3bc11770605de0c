"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run starts with all sets in one bucket. A bucket samples 1 / threshold positions of the MinHash
signature and is split by the value at each, so a pair at the threshold shares one child bucket on
average, while less similar pairs are quickly separated. Splitting stops at small buckets, which are
compared by brute force, and at large, dense buckets (``is_crowd``), whose members are too similar
for further splits to separate them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize_with_metrics
from seasongap.llm.arrays import lengths_to_offsets
from seasongap.llm.shingles import SIGNATURE_SIZE, least_connected
from seasongap.operators.joins import join_skewed, never_broadcast

# Splits between bucket size checks. Most sets are in singleton buckets by the first check.
SPLITS_PER_PASS = 3


@dataclass(frozen=True)
class ChosenPath:
    """Parameters of a Chosen Path search.

    A pair with similarity ``threshold`` is found with probability ``recall``, and more similar
    pairs with higher probability. Buckets of up to ``bucket_limit`` sets are compared by brute
    force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 256

    def __post_init__(self):
        if not (
            0.4 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "needs a threshold from 0.4 to 1, a recall below 1 and room for a pair"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions for a candidate pair.

        This cutoff uses a tenth of the false negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def expected_recall(self, runs: int, depth: int) -> float:
        """Return the probability that a pair at the threshold is a candidate at ``depth``."""
        agreement = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones_like(agreement)
        for _ in range(depth):
            child_prob = agreement * survival_prob
            survival_prob = 1 - (1 - child_prob) ** min_children * (
                1 - extra_child_prob * child_prob
            )
        detection_prob = self._agreement_odds() * (1 - (1 - survival_prob) ** runs)
        return detection_prob[self.min_agreement :].sum()

    def runs_needed(self, depth: int) -> int:
        return next(
            runs
            for runs in count(1)
            if self.expected_recall(runs, depth) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of matching signature positions for a pair at the threshold."""
        size, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)]
        )


class Buckets(NamedTuple):
    """Final bucket assignments.

    ``members`` has ``path``, ``node``, ``first`` (the bucket's minimum node) and ``is_crowd``.
    """

    members: DataFrame
    has_crowds: bool


def build_buckets(sets: DataFrame, search: ChosenPath) -> Buckets:
    """Bucket rows of ``node`` and ``signature``, using enough runs to reach the target recall.

    The number of runs depends on the split depth. Runs are batched into the same Spark jobs, and
    more are added whenever the completed runs are too few for the depth reached.
    """
    leaf_dfs = []
    runs = 0
    depth = 2 * SPLITS_PER_PASS
    has_dense_buckets = False
    while runs < (required_runs := search.runs_needed(depth)):
        roots = F.explode(
            F.sequence(F.lit(runs), F.lit(required_runs - 1)).cast("array<bigint>")
        )
        pending = sets.select(
            "node", "signature", roots.alias("path"), F.lit(2**62).alias("size")
        )
        for num_passes in count(1):
            buckets, metrics = materialize_with_metrics(
                _split_buckets(pending, search),
                crowds=F.count_if("is_crowd"),
                open=F.count_if("is_open"),
            )
            leaf_dfs.append(buckets.filter("NOT is_open").drop("size", "is_open"))
            depth = max(depth, num_passes * SPLITS_PER_PASS)
            has_dense_buckets |= metrics["crowds"] > 0
            if not metrics["open"]:
                break
            pending = buckets.filter("is_open").join(
                sets.select("node", "signature"), "node"
            )
        runs = required_runs
    return Buckets(reduce(DataFrame.unionByName, leaf_dfs), has_dense_buckets)


def build_candidate_edges(
    buckets: Buckets, sets: DataFrame, search: ChosenPath
) -> DataFrame:
    """Return ``high`` to ``low`` edges connecting all candidates, at most one per bucket member.

    In a small bucket, candidates are pairs with enough matching signature positions. In a dense
    bucket, every member is connected to the minimum node.
    """
    small_buckets = buckets.members.filter("NOT is_crowd").select("path", "node")
    small_bucket_edges = (
        small_buckets.join(sets.select("node", "signature"), "node")
        .groupBy("path")
        .agg(F.collect_list(F.struct("node", "signature")).alias("bucket"))
        .mapInArrow(
            partial(_brute_force_pairs, agreement=search.min_agreement),
            "high BIGINT, low BIGINT",
        )
    )
    return small_bucket_edges.union(
        buckets.members.filter("is_crowd").select("node", "first")
    )


def _split_buckets(df: DataFrame, search: ChosenPath) -> DataFrame:
    """Run one pass of splits and drop singleton buckets, without shuffling the signatures."""
    min_children, extra_child_prob = divmod(1 / search.threshold, 1)
    draw = F.pmod(F.xxhash64("path"), F.lit(2**30)) / 2**30
    children = F.sequence(
        F.lit(1), int(min_children) + (draw < extra_child_prob).cast("int")
    )
    position = F.pmod(F.xxhash64("path", "child"), F.lit(SIGNATURE_SIZE)).cast("int")
    for _ in range(SPLITS_PER_PASS):
        df = df.withColumn("child", F.explode(children))
        df = df.withColumn(
            "path", F.xxhash64("path", "child", F.get("signature", position))
        )

    members = never_broadcast(
        df.select("path", "node", F.col("size").alias("parent_size"))
    )
    sizes = members.groupBy("path").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    is_large = F.col("size") > search.bucket_limit
    # A bucket retains this much of its parent only if mean similarity is near or above threshold.
    is_dense = (
        F.col("size")
        >= F.col("parent_size") * (0.9 * search.threshold) ** SPLITS_PER_PASS
    )
    with_sizes = join_skewed(members, sizes.filter("size > 1"), "path")
    flags = {"is_crowd": is_large & is_dense, "is_open": is_large & ~is_dense}
    return with_sizes.withColumns(flags).drop("parent_size")


def _brute_force_pairs(
    batches: Iterator[pa.RecordBatch], agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare signatures within buckets and map each node to its component's minimum node.

    Members are compared at offsets 1, 2, ..., vectorized across all buckets in a batch.
    """
    for batch in batches:
        nodes, signatures = batch["bucket"].flatten().flatten()
        unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
        tokens = signatures.flatten().to_numpy().reshape(-1, SIGNATURE_SIZE)
        sizes = batch["bucket"].value_lengths().to_numpy()
        bucket_end = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        rows = np.arange(len(node_idx))
        labels = np.arange(len(unique_nodes))
        for offset in range(1, sizes.max(initial=0)):
            rows = rows[rows + offset < bucket_end[rows]]
            unlinked = rows[labels[node_idx[rows]] != labels[node_idx[rows + offset]]]
            matched = unlinked[
                (tokens[unlinked] == tokens[unlinked + offset]).sum(axis=1) >= agreement
            ]
            endpoints = labels[node_idx[matched]], labels[node_idx[matched + offset]]
            labels = least_connected(len(labels), *endpoints)[labels]
        yield pa.record_batch({"high": unique_nodes, "low": unique_nodes[labels]})
