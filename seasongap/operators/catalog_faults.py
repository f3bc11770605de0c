"""Detect catalog errors and changes that make the audit expect the wrong episodes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.numbers import collect_sorted_numbers
from seasongap.functions.parsing import all_not_null
from seasongap.operators.audit import missing_from_mask, expected_blocks
from seasongap.operators.catalog import (
    ENGLISH,
    count_aired,
    get_dated_episodes,
    filter_aired,
    has_aired,
    filter_language,
    filter_regular_seasons,
)
from seasongap.operators.episode_sets import BLOCK_KEYS
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import EPISODE_KEYS, SEASON_KEYS
from seasongap.operators.ordered import (
    max_before,
    number_chunk,
    with_running_aggregates,
)


def find_numbering_errors(catalog: DataFrame, as_of: date) -> DataFrame:
    """Find regular seasons whose aired rows are not uniquely numbered from 1 to the row count.

    ``phantom`` lists numbers that the audit expects but that no aired row has. ``overlooked``
    lists aired numbers outside the expected range, which the audit never checks.
    """
    episode = F.col("episode")
    block = F.col("block")
    listed = F.col("listed")
    blocks = materialize(
        filter_regular_seasons(filter_aired(catalog, as_of))
        .groupBy(*SEASON_KEYS, masks.block_index(episode).alias("block"))
        .agg(
            F.count("*").alias("entries"), masks.aggregate_mask(episode).alias("listed")
        )
    )
    entry_count = F.sum("entries")
    unnumbered_count = F.sum(F.when(block.isNull(), F.col("entries")).otherwise(0))
    distinct_count = masks.count_numbers(listed)
    is_sequential = (
        (distinct_count == entry_count)
        & (F.min(masks.lowest(block, listed)) == 1)
        & (F.max(masks.max_number(block, listed)) == entry_count)
    )
    seasons = blocks.groupBy(*SEASON_KEYS).agg(
        entry_count.alias("aired_count"),
        unnumbered_count.alias("unnumbered"),
        (entry_count - unnumbered_count - distinct_count).alias("repeated"),
        is_sequential.alias("in_order"),
    )
    invalid_seasons = seasons.filter("NOT in_order").drop("in_order")
    unlisted_numbers = (
        invalid_seasons.withColumn("block", F.explode(expected_blocks()))
        .join(blocks, BLOCK_KEYS, "left")
        .select(*invalid_seasons.columns, missing_from_mask(listed).alias("phantom"))
    )
    too_low = masks.bits_below(block, listed, F.lit(1))
    too_high = masks.bits_above(block, listed, F.col("aired_count"))
    out_of_range_numbers = join_skewed(blocks, invalid_seasons, SEASON_KEYS).select(
        *invalid_seasons.columns,
        masks.to_numbers(block, too_low.bitwiseOR(too_high)).alias("overlooked"),
    )
    return (
        unlisted_numbers.unionByName(out_of_range_numbers, allowMissingColumns=True)
        .groupBy(*invalid_seasons.columns)
        .agg(
            *(
                collect_sorted_numbers(name).alias(name)
                for name in ("phantom", "overlooked")
            )
        )
    )


def find_date_anomalies(catalog: DataFrame) -> DataFrame:
    """Find episodes dated before the previous dated episode in their season (likely typos)."""
    episodes = with_running_aggregates(
        get_dated_episodes(catalog),
        SEASON_KEYS,
        "episode",
        number_chunk("episode"),
        previous=max_before(F.struct("episode", "first_aired")),
    )
    return episodes.select(
        *EPISODE_KEYS,
        "first_aired",
        F.col("previous.episode").alias("previous_episode"),
        F.col("previous.first_aired").alias("previous_aired"),
        F.datediff("previous.first_aired", "first_aired").alias("days_back"),
    ).filter("days_back > 0")


def find_language_mismatches(multilingual_catalog: DataFrame, as_of: date) -> DataFrame:
    """Find regular seasons whose aired count in another language differs from the English count."""
    counts = count_aired(filter_regular_seasons(multilingual_catalog), as_of, "lang")
    english_counts = filter_language(counts).select(
        *SEASON_KEYS, F.col("aired_count").alias("english_count")
    )
    other_counts = counts.filter(F.col("lang") != ENGLISH).withColumnRenamed(
        "aired_count", "other_count"
    )
    return (
        join_skewed(other_counts, english_counts, SEASON_KEYS)
        .filter("english_count != other_count")
        .select(*SEASON_KEYS, "lang", "english_count", "other_count")
    )


def diff_snapshots(old: DataFrame, new: DataFrame, as_of: date) -> DataFrame:
    """Return episodes added, removed or redated between two flat snapshots, across all languages.

    ``flips_aired`` flags episodes that count as aired in only one of the snapshots.
    """
    keys = ["series_id", "lang", "season", "episode"]

    def label_snapshot(snapshot: DataFrame, label: str) -> DataFrame:
        return snapshot.filter(all_not_null(*keys)).select(
            *keys,
            F.lit(True).alias(f"in_{label}"),
            F.col("first_aired").alias(f"{label}_date"),
        )

    episodes = (
        label_snapshot(old, "old")
        .unionByName(label_snapshot(new, "new"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("in_old", "in_new", "old_date", "new_date")
            )
        )
    )
    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_date").eqNullSafe(F.col("new_date")), "redated")
    )
    return episodes.select(
        *keys,
        change_type.alias("difference"),
        "old_date",
        "new_date",
        (has_aired(as_of, "old_date") != has_aired(as_of, "new_date")).alias(
            "flips_aired"
        ),
    ).filter(all_not_null("difference"))
