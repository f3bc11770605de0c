"""Cluster incomplete seasons by gap pattern, such as started late or abandoned."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize_with_metrics
from seasongap.functions import masks
from seasongap.operators.episode_sets import find_partial_seasons
from seasongap.operators.library import SEASON_KEYS, Library
from seasongap.sources.tables import Tables

SHARE_COLUMNS = ["leading_share", "inner_share", "trailing_share"]
GRID_PARTITIONS = 4


def compute_gap_shares(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Compute each season's shares of aired episodes missing before, between and after owned ones."""
    block, missing = F.col("block"), F.col("lacking")
    leading = masks.count_numbers(
        masks.bits_below(block, missing, F.col("first_owned"))
    )
    trailing = masks.count_numbers(
        masks.bits_above(block, missing, F.col("last_owned"))
    )
    inner = masks.count_numbers(missing) - leading - trailing
    shares = (
        gap_count / masks.count_numbers("aired")
        for gap_count in (leading, inner, trailing)
    )
    return (
        find_partial_seasons(library, catalog, as_of)
        .groupBy(*SEASON_KEYS)
        .agg(*(share.alias(name) for share, name in zip(shares, SHARE_COLUMNS)))
    )


def cluster_gap_patterns(
    gap_shares: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign ``cluster_no`` using k-means, numbering clusters from least to most incomplete.

    Centroids are fitted on the shares rounded to two decimal places and weighted by frequency,
    which bounds the number of points per iteration.
    """
    gap_shares, metrics = materialize_with_metrics(gap_shares, seasons=F.count("*"))
    if not metrics["seasons"]:
        return gap_shares.withColumn("cluster_no", F.lit(0))
    grid = gap_shares.groupBy(
        *(F.round(name, 2).alias(name) for name in SHARE_COLUMNS)
    ).count()
    # Centroid initialization depends on partitioning and row order, so fix both for reproducibility.
    sorted_grid = grid.repartition(
        GRID_PARTITIONS, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    points = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        sorted_grid
    )
    # The block solver fails when there are fewer points than clusters.
    model = KMeans(
        k=num_clusters, weightCol="count", seed=seed, tol=1e-3, solver="row"
    ).fit(points)
    distances = [
        F.struct(
            sum(
                (F.col(name) - float(mean)) ** 2
                for name, mean in zip(SHARE_COLUMNS, centroid)
            ),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in enumerate(sorted(model.clusterCenters(), key=sum))
    ]
    return gap_shares.withColumn(
        "cluster_no", F.array_min(F.array(*distances))["cluster_no"]
    )


def gap_pattern_clusters(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster incomplete seasons into four gap patterns so that each can be handled in bulk."""
    tables = Tables(spark, data_dir)
    return cluster_gap_patterns(
        compute_gap_shares(tables.library(), tables.catalog(), as_of)
    )
