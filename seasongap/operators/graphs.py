"""Resolve paths and connected components of any size in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, replacing the previous checkpoint. Convergence
metrics are collected during that write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import IterationCheckpoint
from seasongap.operators.joins import join_skewed

# Pointer jumps per iteration against the previous result. Three jumps quadruple the path length.
JUMPS_PER_PASS = 3


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``source`` to ``target`` pointers, one per source, to their terminal nodes.

    Returns each ``source`` with its final ``target`` and number of ``hops``. Both are null for a
    path that enters a cycle. If an iteration resolves no new path, all remaining paths must enter
    cycles, since any longer finite path would contain a subpath resolved in that iteration.
    """
    checkpoint = IterationCheckpoint(pointers.sparkSession)
    metric_exprs = {"ended": F.count_if("ended"), "all": F.count("*")}
    first_hops = pointers.select(
        "source",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    paths, previous_metrics = checkpoint.store_measuring(first_hops, **metric_exprs)
    while True:
        extended = paths
        for _ in range(JUMPS_PER_PASS):
            extended = _extend_paths(extended, paths)
        paths, metrics = checkpoint.store_measuring(extended, **metric_exprs)
        if metrics["ended"] in (previous_metrics["ended"], metrics["all"]):
            break
        previous_metrics = metrics
    resolved_cols = [
        F.when(F.col("ended"), F.col(name)).alias(name) for name in ("target", "hops")
    ]
    return paths.select("source", *resolved_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``high`` to ``low`` edges with the minimum node in their component.

    Returns ``node`` and ``root`` for every non-root node. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neighbors are only aggregated or joined, never collected into adjacency lists.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    # A step can only drop an edge or move it to lower nodes, so equal metrics imply convergence.
    metric_exprs = {
        "edges": F.count("*"),
        "height": F.sum(F.col("high").cast("decimal(28)") + F.col("low")).cast(
            "string"
        ),
    }
    edges, previous_metrics = checkpoint.store_measuring(
        edges.filter("high > low").distinct(), **metric_exprs
    )
    while True:
        edges, metrics = checkpoint.store_measuring(
            _small_star(_large_star(edges)), **metric_exprs
        )
        if metrics == previous_metrics:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        previous_metrics = metrics


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    extensions = known_paths.select(
        F.col("source").alias("via"), F.struct("target", "hops", "ended").alias("on")
    )
    return paths.join(extensions, F.col("target") == F.col("via"), "left").select(
        "source",
        F.coalesce("on.target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("on.hops")).alias("hops"),
        F.coalesce("on.ended", F.lit(True)).alias("ended"),
    )


def _find_min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the minimum of the node and its neighbors."""
    joined = join_skewed(edges, _find_min_neighbors(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to its minimum neighbor."""
    joined = join_skewed(edges, _find_min_neighbors(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
