"""Library data quality checks: duplicates, orphans, unexpected episodes and inconsistent shows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.parsing import all_not_null, to_int
from seasongap.operators.catalog import has_aired
from seasongap.operators.episode_sets import BLOCK_KEYS, build_catalog_masks
from seasongap.operators.joins import join_salted, join_skewed, keep_matching
from seasongap.operators.library import (
    EPISODE_KEYS,
    SEASON_KEYS,
    SPECIALS_SEASON,
    Library,
    cast_keys,
    get_block_entries,
    held_episodes,
    join_seasons,
    aggregate_blocks,
    filter_valid_series_ids,
)


def find_duplicate_episodes(library: Library) -> DataFrame:
    """Find episodes with multiple entries and pick the most recently added entry to keep."""
    per_season = held_episodes(
        library,
        F.count_distinct("idepisode").alias("copies"),
        F.max(F.struct("dateadded", "idepisode")).alias("newest"),
    )
    return (
        filter_valid_series_ids(per_season)
        .groupBy(*EPISODE_KEYS)
        .agg(
            F.sum("copies").alias("copies"),
            F.count_distinct("idshow").alias("show_count"),
            F.max("newest")["idepisode"].alias("keep_idepisode"),
        )
        .filter("copies > 1")
    )


def find_unexpected_episodes(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Find local episodes of cataloged series that the catalog does not list as aired."""
    episode = F.col("episode")
    catalog_masks = build_catalog_masks(
        catalog, "listed", dated=all_not_null("first_aired"), aired=has_aired(as_of)
    )
    seasons = (
        catalog.select(*SEASON_KEYS).distinct().withColumn("season_listed", F.lit(True))
    )
    # Find the few blocks with unexpected episodes first, so that only their entries are counted.
    unexpected_blocks = materialize(
        cast_keys(aggregate_blocks(library))
        .filter(all_not_null("season"))
        .transform(join_skewed, catalog_masks, BLOCK_KEYS, "left")
        .filter(masks.without(F.col("held"), F.col("aired")) != 0)
        .transform(keep_matching, seasons, "series_id")
        .transform(join_skewed, seasons, SEASON_KEYS, "left")
    )
    reason = (
        F.when(F.col("season_listed").isNull(), "unknown_season")
        .when(~masks.contains(F.col("listed"), episode), "unknown_episode")
        .when(~masks.contains(F.col("dated"), episode), "undated")
        .otherwise("not_yet_aired")
    )
    return (
        get_block_entries(library, unexpected_blocks)
        .filter(~masks.contains(F.col("aired"), episode))
        .groupBy(*EPISODE_KEYS, reason.alias("reason"))
        .agg(F.count_distinct("idepisode").alias("copies"))
    )


def find_orphan_episodes(library: Library) -> DataFrame:
    """Find entries with no matching show, with the reason and their folder's most common season."""
    shows = library.shows.select("idshow", F.lit(True).alias("has_show"))
    flagged_seasons = library.seasons.withColumn("has_season", F.lit(True))
    seasons = join_skewed(flagged_seasons, shows, "idshow", "left")
    reason = (
        F.when(F.col("idseason").isNull(), "no_season_id")
        .when(F.col("has_season").isNull(), "unknown_season")
        .when(F.col("idshow").isNull(), "no_show_id")
        .otherwise("unknown_show")
    )
    orphans = materialize(
        join_salted(library.episodes, seasons, ["idseason"], "idepisode", "left")
        .filter(F.col("has_show").isNull())
        .select("idepisode", "folder", reason.alias("reason"))
        .distinct()
    )
    return suggest_seasons(orphans, library.episodes, seasons.filter("has_show"))


def suggest_seasons(
    orphans: DataFrame, episodes: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Replace each orphan's ``folder`` with that folder's most common season among ``seasons``."""
    suggestions = (
        keep_matching(episodes, orphans.filter(F.col("folder") != ""), "folder")
        .groupBy("folder", "idseason")
        .agg(F.count_distinct("idepisode").alias("entries"))
        .transform(join_skewed, seasons, "idseason", "left_semi")
        .groupBy("folder")
        .agg(
            F.min(F.struct(-F.col("entries"), "idseason"))["idseason"].alias(
                "suggested_idseason"
            )
        )
    )
    return join_skewed(orphans, suggestions, "folder", "left").drop("folder")


def find_empty_shows(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Find shows with no episodes and count their aired regular episodes (null if uncataloged)."""
    non_empty = (
        library.episodes.select("idseason").distinct().withColumn("filled", F.lit(True))
    )
    season_stats = (
        library.seasons.join(non_empty, "idseason", "left")
        .groupBy("idshow")
        .agg(F.count("*").alias("season_rows"), F.bool_or("filled").alias("filled"))
    )
    aired_counts = catalog.groupBy("series_id").agg(
        F.count_if(has_aired(as_of) & (F.col("season") != SPECIALS_SEASON)).alias(
            "aired_count"
        )
    )
    empty_shows = (
        cast_keys(library.shows)
        .join(season_stats, "idshow", "left")
        .filter(F.col("filled").isNull())
    )
    return join_skewed(empty_shows, aired_counts, "series_id", "left").select(
        "idshow",
        "title",
        "series_id",
        F.zeroifnull("season_rows").alias("season_rows"),
        "aired_count",
    )


def find_title_collisions(shows: DataFrame) -> DataFrame:
    """Find titles shared by multiple series. The audit checks such a title against only one."""
    show_counts = (
        filter_valid_series_ids(cast_keys(shows)).groupBy("title", "series_id").count()
    )
    return (
        show_counts.groupBy("title")
        .agg(
            F.sum("count").alias("show_count"),
            F.sort_array(F.collect_list("series_id")).alias("series_ids"),
        )
        .filter(F.size("series_ids") > 1)
    )


def find_split_series(library: Library) -> DataFrame:
    """Find series split across shows, and how many episodes a merge would add to the largest."""
    blocks = filter_valid_series_ids(cast_keys(aggregate_blocks(library))).filter(
        all_not_null("season", "held")
    )

    def count_episodes(*keys: str) -> DataFrame:
        merged = blocks.groupBy(*keys, "season", "block").agg(
            F.bit_or("held").alias("held")
        )
        return merged.groupBy(*keys).agg(masks.count_numbers("held").alias("episodes"))

    split_series = (
        count_episodes("series_id", "idshow", "title")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("show_count"),
            F.count_distinct(F.struct("title")).alias("title_count"),
            F.min(F.struct(-F.col("episodes"), "idshow", "episodes")).alias("main"),
        )
        .filter("show_count > 1")
    )
    return split_series.join(count_episodes("series_id"), "series_id").select(
        "series_id",
        "show_count",
        "title_count",
        F.col("episodes").alias("pooled_episodes"),
        F.col("main.idshow").alias("main_idshow"),
        (F.col("episodes") - F.col("main.episodes")).alias("gained_episodes"),
    )


def find_season_key_conflicts(episodes: DataFrame, seasons: DataFrame) -> DataFrame:
    """Find and classify season keys that differ from their season number cast to a string."""
    season_number = F.col("season_number")
    parsed_key = to_int("season_key")
    counts = episodes.groupBy("idseason", "season_key").agg(
        F.count_distinct("idepisode").alias("episode_count")
    )
    conflicts = join_seasons(counts, seasons.filter(season_number.isNotNull())).filter(
        ~F.col("season_key").eqNullSafe(season_number.cast("string"))
    )
    conflict_type = (
        F.when(parsed_key.isNull(), "unreadable")
        .when(parsed_key != season_number, "other_season")
        .otherwise("spelling")
    )
    return conflicts.select(
        "idseason",
        season_number.alias("season"),
        "season_key",
        conflict_type.alias("fault"),
        "episode_count",
    )
