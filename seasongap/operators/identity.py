"""Entity resolution for IDs and shows that refer to the same series."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null, to_long
from seasongap.operators.catalog import count_aired, filter_regular_seasons
from seasongap.operators.graphs import connected_components, resolve_pointers
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import (
    SEASON_KEYS,
    TITLE_SEASON_KEYS,
    Library,
    cast_keys,
    count_local,
)


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Follow the latest merges to each retired ID's final ID and hop count (null for cycles)."""
    latest_redirects = (
        redirects.filter(all_not_null("new_series_id"))
        .groupBy(F.col("old_series_id").alias("source"))
        .agg(
            F.max(F.struct("merged_at", "new_series_id"))["new_series_id"].alias(
                "target"
            )
        )
    )
    return resolve_pointers(latest_redirects).select(
        F.col("source").alias("old_series_id"),
        F.col("target").alias("final_series_id"),
        F.col("hops").cast("int").alias("hops"),
    )


def classify_redirects(
    redirects: DataFrame, multilingual_catalog: DataFrame
) -> DataFrame:
    """Resolve redirects and classify each outcome as ``listed``, ``dangling`` or ``cycle``."""
    catalog_ids = multilingual_catalog.select(
        F.col("series_id").alias("final_series_id"), "series_id"
    )
    outcome = (
        F.when(F.col("final_series_id").isNull(), "cycle")
        .when(F.col("series_id").isNull(), "dangling")
        .otherwise("listed")
    )
    resolved = join_skewed(
        resolve_redirects(redirects), catalog_ids.distinct(), "final_series_id", "left"
    )
    return resolved.select(
        "old_series_id", "final_series_id", "hops", outcome.alias("outcome")
    )


def compute_redirected_coverage(
    library: Library, catalog: DataFrame, redirects: DataFrame, as_of: date
) -> DataFrame:
    """Compare per-season local counts under a retired ID with its final ID's aired counts."""
    local_counts = filter_regular_seasons(
        cast_keys(count_local(library))
    ).withColumnRenamed("series_id", "old_series_id")
    id_mapping = resolve_redirects(redirects).withColumnRenamed(
        "final_series_id", "series_id"
    )
    return (
        join_skewed(local_counts, id_mapping, "old_series_id")
        .transform(join_skewed, count_aired(catalog, as_of), SEASON_KEYS)
        .select(
            *TITLE_SEASON_KEYS, "series_key", "series_id", "local_count", "aired_count"
        )
    )


def cluster_shows(shows: DataFrame) -> DataFrame:
    """Cluster shows that are transitively linked by a shared title or series ID."""
    series_id = to_long("series_key")
    # Merge shows with the same title into one node first, so only shared series IDs need edges.
    min_show_by_title = (
        shows.filter(F.col("title") != "")
        .groupBy("title")
        .agg(F.min("idshow").alias("first"))
    )
    show_nodes = materialize(
        join_skewed(shows, min_show_by_title, "title", "left").select(
            "idshow",
            F.coalesce("first", "idshow").alias("node"),
            F.when(series_id > 0, series_id).alias("series_id"),
        )
    )
    min_node_by_series = show_nodes.groupBy("series_id").agg(F.min("node").alias("low"))
    linked_nodes = join_skewed(show_nodes, min_node_by_series, "series_id")
    edges = linked_nodes.select(F.col("node").alias("high"), "low")
    clustered = join_skewed(
        show_nodes, connected_components(edges), "node", "left"
    ).withColumn("cluster_id", F.coalesce("root", "node"))
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("show_count"),
        F.count_distinct("series_id").alias("series_count"),
    )
    return join_skewed(clustered, cluster_sizes, "cluster_id").select(
        "idshow", "cluster_id", "show_count", "series_count"
    )
