"""Build and compare bitmask tables of held and aired episodes.

An episode is identified by series, season and episode number. It is *held* if any library row
references it, regardless of title or number formatting. An aired episode is *owned* if it is held,
and *lacking* (missing) if not. A series is *collected* if any of its episodes is held. An episode
with duplicate catalog entries uses the earliest date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.numbers import collect_sorted_numbers
from seasongap.functions.parsing import all_not_null
from seasongap.operators.catalog import (
    get_dated_episodes,
    filter_aired,
    filter_regular_seasons,
)
from seasongap.operators.joins import join_skewed, keep_matching
from seasongap.operators.library import (
    SEASON_KEYS,
    Library,
    cast_keys,
    aggregate_blocks,
)

BLOCK_KEYS = [*SEASON_KEYS, "block"]


def build_held_masks(library: Library, **conditions: Column) -> DataFrame:
    """Build the ``held`` bitmask per series, season and block, plus one mask per named condition.

    The result has about one row per season. It is materialized so that reusing it does not rescan
    the episodes.
    """
    blocks = cast_keys(aggregate_blocks(library, **conditions)).filter(
        all_not_null(*SEASON_KEYS, "held")
    )
    merged = blocks.groupBy(*BLOCK_KEYS).agg(
        *(F.bit_or(name).alias(name) for name in ("held", *conditions))
    )
    return materialize(merged)


def build_catalog_masks(
    catalog: DataFrame, name: str, **conditions: Column
) -> DataFrame:
    """Build episode bitmask ``name`` per series, season and block, plus one per named condition."""
    episode = F.col("episode")
    numbered = catalog.filter(all_not_null("season", "episode"))
    return numbered.groupBy(
        *SEASON_KEYS, masks.block_index(episode).alias("block")
    ).agg(
        masks.aggregate_mask(episode).alias(name),
        *(
            masks.aggregate_mask(F.when(condition, episode)).alias(alias)
            for alias, condition in conditions.items()
        ),
    )


def build_aired_masks(catalog: DataFrame, as_of: date) -> DataFrame:
    """Build the ``aired`` bitmask per series, season and block."""
    return build_catalog_masks(filter_aired(catalog, as_of), "aired")


def compare_masks(aired: DataFrame, held: DataFrame) -> DataFrame:
    """Split each block's ``aired`` mask into ``owned`` and ``lacking`` masks."""
    missing_mask = masks.without(F.col("aired"), F.col("held"))
    return aired.join(held, BLOCK_KEYS, "left").withColumns(
        {"lacking": missing_mask, "owned": masks.without(F.col("aired"), missing_mask)}
    )


def look_up(episodes: DataFrame, blocks: DataFrame, mask: str) -> DataFrame:
    """Add an ``is_<mask>`` flag for whether that mask in ``blocks`` contains the row's episode."""
    episode = F.col("episode")
    with_block = episodes.withColumn("block", masks.block_index(episode))
    joined = join_skewed(
        with_block, blocks.select(*BLOCK_KEYS, mask), BLOCK_KEYS, "left"
    )
    return joined.select(
        *episodes.columns, masks.contains(F.col(mask), episode).alias(f"is_{mask}")
    )


def exclude_held_episodes(episodes: DataFrame, held: DataFrame) -> DataFrame:
    """Return rows whose episode is not in the output of :func:`build_held_masks`."""
    return look_up(episodes, held, "held").filter("NOT is_held").drop("is_held")


def filter_collected_series(df: DataFrame, held: DataFrame) -> DataFrame:
    """Return rows whose series has any episode in the output of :func:`build_held_masks`."""
    return keep_matching(df, held, "series_id")


def find_missing_episodes(
    catalog: DataFrame, held: DataFrame, as_of: date
) -> DataFrame:
    """Return aired regular episodes that are not held, with their air dates."""
    return get_dated_episodes(exclude_held_episodes(filter_aired(catalog, as_of), held))


def collect_missing_numbers() -> Column:
    """Aggregate :func:`compare_masks` output into an ascending array of missing episode numbers."""
    return collect_sorted_numbers(masks.to_numbers(F.col("block"), F.col("lacking")))


def find_partial_seasons(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return :func:`compare_masks` blocks for regular seasons with both owned and missing episodes.

    Each block includes its season's ``first_owned`` and ``last_owned`` episode numbers.
    """
    blocks = compare_masks(
        build_aired_masks(filter_regular_seasons(catalog), as_of),
        build_held_masks(library),
    )
    block, owned = F.col("block"), F.col("owned")
    bounds = blocks.groupBy(*SEASON_KEYS).agg(
        F.min(masks.lowest(block, owned)).alias("first_owned"),
        F.max(masks.max_number(block, owned)).alias("last_owned"),
        F.bool_or(F.col("lacking") != 0).alias("has_gaps"),
    )
    return join_skewed(
        blocks,
        bounds.filter(all_not_null("first_owned") & F.col("has_gaps")),
        SEASON_KEYS,
    )
