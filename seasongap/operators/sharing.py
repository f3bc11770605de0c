"""Compare libraries to find each one's missing episodes and which others can supply them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.parsing import all_not_null
from seasongap.operators.catalog import filter_regular_seasons
from seasongap.operators.episode_sets import BLOCK_KEYS, build_aired_masks
from seasongap.operators.joins import join_skewed, never_broadcast
from seasongap.operators.library import EPISODE_KEYS, SEASON_KEYS, Library, cast_keys

_LIBRARY_SEASON_KEYS = ["library_no", "idseason", "season"]


def find_missing_across_libraries(
    libraries: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return, per ``library_no``, the aired episodes missing from that library's series.

    All three tables in ``libraries`` have that column, and their IDs are scoped to it.
    ``source_count`` is the number of other libraries that have the episode, ``source_library`` is
    the lowest ``library_no`` among them, and ``source_idepisode`` is that library's lowest matching
    entry ID. Missing episodes are computed on bitmasks, roughly one per season.
    """
    seasons_with_shows = join_skewed(
        libraries.seasons, cast_keys(libraries.shows), ["idshow", "library_no"]
    )
    entries = cast_keys(libraries.episodes)
    episode = F.col("episode")
    season_masks = materialize(
        entries.groupBy(
            *_LIBRARY_SEASON_KEYS, masks.block_index(episode).alias("block")
        )
        .agg(masks.aggregate_mask(episode).alias("held"))
        .transform(join_skewed, seasons_with_shows, ["idseason", "library_no"])
        .filter(all_not_null(*BLOCK_KEYS))
        .select("library_no", "idseason", *BLOCK_KEYS, "held")
    )
    held_masks = season_masks.groupBy("library_no", *BLOCK_KEYS).agg(
        F.bit_or("held").alias("held")
    )
    library_series = held_masks.select("library_no", "series_id").distinct()
    missing_mask = masks.without(F.col("aired"), F.col("held"))
    incomplete_blocks = materialize(
        join_skewed(
            library_series,
            build_aired_masks(filter_regular_seasons(catalog), as_of),
            "series_id",
        )
        .join(held_masks, ["library_no", *BLOCK_KEYS], "left")
        .select("library_no", *BLOCK_KEYS, missing_mask.alias("lacking"))
        .filter("lacking != 0")
    )
    missing = incomplete_blocks.select(
        "library_no", *SEASON_KEYS, _explode_episode_mask(F.col("lacking"))
    )
    sources = _find_source_libraries(entries, season_masks, incomplete_blocks)
    return join_skewed(missing, sources, EPISODE_KEYS, "left").select(
        "library_no",
        *EPISODE_KEYS,
        F.zeroifnull("count").alias("source_count"),
        F.col("source.library_no").alias("source_library"),
        F.col("source.idepisode").alias("source_idepisode"),
    )


def _find_source_libraries(
    entries: DataFrame, season_masks: DataFrame, incomplete_blocks: DataFrame
) -> DataFrame:
    """Return, per missing episode, the ``count`` of libraries that have it and the lowest ``source``.

    The bitmasks identify the stored seasons that contain these episodes, so only their entries are
    kept. Spark deduplicates before the shuffle, which avoids hot keys, and the join reuses the
    window's sort order.
    """
    missing_masks = incomplete_blocks.groupBy(*BLOCK_KEYS).agg(
        F.bit_or("lacking").alias("wanted")
    )
    candidates = join_skewed(season_masks, missing_masks, BLOCK_KEYS).select(
        *_LIBRARY_SEASON_KEYS,
        "series_id",
        _explode_episode_mask(F.col("held").bitwiseAND(F.col("wanted"))),
    )
    join_keys = [*_LIBRARY_SEASON_KEYS, "episode"]
    dedup_window = Window.partitionBy(*join_keys).orderBy(F.asc_nulls_last("idepisode"))
    source_entries = (
        entries.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .join(never_broadcast(candidates), join_keys)
        .groupBy("library_no", *EPISODE_KEYS)
        .agg(F.min("idepisode").alias("idepisode"))
    )
    return source_entries.groupBy(*EPISODE_KEYS).agg(
        F.count("*").alias("count"),
        F.min(F.struct("library_no", "idepisode")).alias("source"),
    )


def _explode_episode_mask(mask: Column) -> Column:
    return F.explode(masks.to_numbers(F.col("block"), mask)).alias("episode")
