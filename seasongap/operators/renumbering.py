"""Infer season and episode numbers for misnumbered library entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.filenames import (
    SEASON_EPISODE_PATTERN,
    SHORT_EPISODE_PATTERN,
    find_tag,
    extract_tag_number,
)
from seasongap.functions.parsing import all_not_null, to_date, to_int
from seasongap.functions.positions import decode_episode, encode_position, decode_season
from seasongap.operators.episode_sets import BLOCK_KEYS, build_catalog_masks
from seasongap.operators.joins import join_skewed, keep_matching
from seasongap.operators.library import (
    UNPARSEABLE_BLOCK,
    Library,
    cast_keys,
    get_block_entries,
    aggregate_blocks,
)


def hash_episode_name() -> Column:
    """Return a hash of the trimmed, lowercased episode name as ``name``, or null if it is blank."""
    name = F.lower(F.trim("episode_name"))
    return F.when(name != "", F.xxhash64(name)).alias("name")


def with_file_name_numbers(episodes: DataFrame) -> DataFrame:
    """Add ``other_numbers``, parsed from the file name, where they differ from the stored ones."""
    season = extract_tag_number("tag", 1)
    episode = extract_tag_number("tag", 2)
    matches_stored = to_int("season_key").eqNullSafe(season) & to_int(
        "episode_key"
    ).eqNullSafe(episode)
    numbers = F.struct(season.alias("season"), episode.alias("episode"))
    tagged = episodes.withColumn(
        "tag", find_tag("file_name", SEASON_EPISODE_PATTERN, SHORT_EPISODE_PATTERN)
    )
    return tagged.withColumn(
        "other_numbers", F.when(all_not_null("tag") & ~matches_stored, numbers)
    ).drop("tag")


def infer_numbers_from_file_names(episodes: DataFrame) -> DataFrame:
    """Return numbers parsed from file names where the stored numbers are unparseable or differ."""
    mismatched = with_file_name_numbers(episodes).filter(all_not_null("other_numbers"))
    return mismatched.select(
        "idepisode", "season_key", "episode_key", "other_numbers.*"
    ).distinct()


def build_unique_episode_lookup(
    catalog: DataFrame, *key_cols: str, among: DataFrame
) -> DataFrame:
    """Map each ``key_cols`` value that identifies exactly one episode of a series to its position.

    The lookup is restricted to keys present in ``among``.
    """
    position = encode_position(F.col("season"), F.col("episode"))
    return (
        keep_matching(
            catalog.filter(all_not_null("season", "episode")),
            among,
            ["series_id", *key_cols],
        )
        .groupBy("series_id", *key_cols)
        .agg(F.min(position).alias("position"), F.max(position).alias("rival"))
        .filter("position = rival")
        .drop("rival")
    )


def infer_numbers_from_air_dates(library: Library, catalog: DataFrame) -> DataFrame:
    """Infer numbers by unique air date for entries whose stored numbers are not in the catalog."""
    catalog_mask = F.col("listed")
    mismatched_blocks = materialize(
        cast_keys(aggregate_blocks(library))
        .filter(all_not_null("series_id"))
        .transform(
            join_skewed, build_catalog_masks(catalog, "listed"), BLOCK_KEYS, "left"
        )
        .filter(
            (F.col("block") == UNPARSEABLE_BLOCK)
            | (masks.without(F.col("held"), catalog_mask) != 0)
        )
    )
    misnumbered = materialize(
        get_block_entries(library, mismatched_blocks)
        .filter(~masks.contains(catalog_mask, F.col("episode")))
        .select("idepisode", "series_id", to_date("aired_text").alias("first_aired"))
        .distinct()
    )
    return match_by_air_date(misnumbered, catalog)


def match_by_air_date(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return entries whose series and ``first_aired`` match exactly one episode, with its numbers."""
    lookup = build_unique_episode_lookup(catalog, "first_aired", among=entries)
    position = F.col("position")
    return join_skewed(entries, lookup, ["series_id", "first_aired"]).select(
        *entries.columns,
        decode_season(position).alias("season"),
        decode_episode(position).alias("episode"),
    )
