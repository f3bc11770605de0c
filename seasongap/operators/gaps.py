"""Detect gaps by matching individual episodes, unlike the audit, which only compares counts.

See ``episode_sets`` for the definitions of held, owned, lacking and collected.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.filenames import (
    MULTI_EPISODE_PATTERN,
    find_tag,
    extract_tag_number,
)
from seasongap.functions.numbers import expected_numbers
from seasongap.functions.parsing import all_not_null
from seasongap.functions.positions import decode_episode, encode_position, decode_season
from seasongap.operators.catalog import filter_aired, has_aired, filter_regular_seasons
from seasongap.operators.episode_sets import (
    BLOCK_KEYS,
    build_aired_masks,
    find_partial_seasons,
    compare_masks,
    build_held_masks,
    find_missing_episodes,
    collect_missing_numbers,
    exclude_held_episodes,
    filter_collected_series,
)
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import (
    EPISODE_KEYS,
    SEASON_KEYS,
    SPECIALS_SEASON,
    Library,
    cast_keys,
    held_seasons,
    aggregate_blocks,
)
from seasongap.operators.ordered import (
    max_before,
    min_after,
    number_chunk,
    with_running_aggregates,
)


def wanted_episodes(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return aired regular episodes of collected series that are missing from the library."""
    held = build_held_masks(library)
    entries = filter_regular_seasons(filter_aired(catalog, as_of)).filter(
        all_not_null("episode")
    )
    missing = (
        exclude_held_episodes(entries, held)
        .groupBy(*EPISODE_KEYS)
        .agg(
            F.min("first_aired").alias("first_aired"),
            F.min_by("episode_name", F.struct("first_aired", "entry_id")).alias(
                "episode_name"
            ),
        )
    )
    library_seasons = (
        held.select(*SEASON_KEYS).distinct().withColumn("season_held", F.lit(True))
    )
    flagged = join_skewed(
        filter_collected_series(missing, held), library_seasons, SEASON_KEYS, "left"
    )
    return flagged.fillna({"season_held": False})


def find_upcoming_episodes(
    library: Library, catalog: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Find episodes of collected series that air within ``days`` and are not held yet.

    ``season_backlog`` counts the aired episodes already missing from the same season.
    """
    held = build_held_masks(library)
    missing = materialize(find_missing_episodes(catalog, held, as_of + timedelta(days)))
    backlog = missing.groupBy(*SEASON_KEYS).agg(
        F.count_if(has_aired(as_of)).alias("season_backlog")
    )
    upcoming = filter_collected_series(missing.filter(~has_aired(as_of)), held)
    return join_skewed(upcoming, backlog, SEASON_KEYS).select(
        *EPISODE_KEYS,
        "first_aired",
        F.datediff("first_aired", F.lit(as_of)).alias("days_ahead"),
        "season_backlog",
    )


def find_absent_seasons(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Find entirely missing aired seasons of series that have another season in the library."""
    held = materialize(held_seasons(library))
    aired = (
        filter_regular_seasons(filter_aired(catalog, as_of))
        .groupBy(*SEASON_KEYS)
        .agg(
            F.count("*").alias("aired_count"),
            F.min("first_aired").alias("first_aired"),
            F.max("first_aired").alias("last_aired"),
        )
    )
    return filter_collected_series(aired.join(held, SEASON_KEYS, "left_anti"), held)


def compute_specials_coverage(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Count how many aired specials are held per collected series, and list the missing ones."""
    held = build_held_masks(library)
    specials = build_aired_masks(
        catalog.filter(F.col("season") == SPECIALS_SEASON), as_of
    )
    coverage = (
        compare_masks(specials, held)
        .groupBy("series_id")
        .agg(
            masks.count_numbers("aired").alias("aired_specials"),
            masks.count_numbers("owned").alias("held_specials"),
            collect_missing_numbers().alias("missing"),
        )
    )
    return filter_collected_series(coverage, held)


def find_missing_ranges(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Group each season's missing episodes into ``leading``, ``inner`` or ``trailing`` ranges."""
    missing = find_partial_seasons(library, catalog, as_of).withColumn(
        "episode", F.explode(masks.to_numbers(F.col("block"), F.col("lacking")))
    )
    # Each missing episode n emits +1 at n and -1 at n + 1. These cancel except at range boundaries.
    episode = F.col("episode").cast("bigint")
    season_cols = [*SEASON_KEYS, "first_owned", "last_owned"]
    boundaries = (
        missing.select(
            *season_cols,
            F.posexplode(F.array(episode, episode + 1)).alias("closes", "edge"),
        )
        .groupBy(*season_cols, "edge")
        .agg(F.sum(1 - 2 * F.col("closes")).alias("step"))
        .filter("step != 0")
    )
    ranges = with_running_aggregates(
        boundaries,
        SEASON_KEYS,
        "edge",
        number_chunk("edge"),
        next_edge=min_after(F.col("edge")),
    )
    range_type = (
        F.when(F.col("edge") < F.col("first_owned"), "leading")
        .when(F.col("edge") > F.col("last_owned"), "trailing")
        .otherwise("inner")
    )
    return ranges.filter("step > 0").select(
        *SEASON_KEYS,
        F.col("edge").cast("int").alias("first_episode"),
        (F.col("next_edge") - 1).cast("int").alias("last_episode"),
        range_type.alias("place"),
    )


def find_numbering_gaps(library: Library) -> DataFrame:
    """Find skipped ranges below the highest number per show and regular season, with no catalog."""
    block, held = F.col("block"), F.col("held")
    group_keys = ["idshow", "season"]
    blocks = (
        filter_regular_seasons(cast_keys(aggregate_blocks(library)))
        .groupBy(*group_keys, "block")
        .agg(F.bit_or(masks.bits_above(block, held, F.lit(0))).alias("held"))
        .filter(held != 0)
    )
    with_previous_max = with_running_aggregates(
        blocks,
        group_keys,
        "block",
        number_chunk("block"),
        earlier=max_before(masks.max_number(block, held)),
    )
    run_starts = masks.to_numbers(block, masks.without(held, F.shiftleft(held, 1)))
    start = F.col("start")
    previous_in_block = masks.max_number(block, masks.bits_below(block, held, start))
    previous = F.coalesce(previous_in_block, "earlier", F.lit(0))
    gaps = with_previous_max.withColumn("start", F.explode(run_starts)).select(
        *group_keys,
        (previous + 1).alias("first_episode"),
        (start - 1).alias("last_episode"),
    )
    gap_size = F.col("last_episode").cast("bigint") - F.col("first_episode") + 1
    return gaps.withColumn("absent_count", gap_size).filter("absent_count > 0")


def find_viewing_blockers(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Find the first missing episode after the last watched one in each series.

    ``playable_before`` counts the owned episodes between the last watched episode and that gap.
    ``stranded_after`` counts those after the gap.
    """
    held = build_held_masks(library, watched=F.col("playcount") > 0)
    # Reindex blocks by series-wide position so that one mask comparison covers all seasons.
    first_position = encode_position(F.col("season"), masks.block_start(F.col("block")))
    blocks = compare_masks(
        build_aired_masks(filter_regular_seasons(catalog), as_of), held
    ).withColumn("block", masks.block_index(first_position))
    block = F.col("block")
    last_watched = F.col("bookmark")
    gap = F.col("gap")
    watch_progress = blocks.groupBy("series_id").agg(
        F.max(
            masks.max_number(block, F.col("owned").bitwiseAND(F.col("watched")))
        ).alias("bookmark")
    )
    remaining = join_skewed(
        blocks, watch_progress.filter(all_not_null("bookmark")), "series_id"
    ).withColumns(
        {
            name: masks.bits_above(block, F.col(name), last_watched)
            for name in ("owned", "lacking")
        }
    )
    first_gaps = remaining.groupBy("series_id").agg(
        F.min(masks.lowest(block, F.col("lacking"))).alias("gap")
    )
    return (
        join_skewed(remaining, first_gaps.filter(all_not_null("gap")), "series_id")
        .groupBy(
            "series_id",
            decode_season(gap).alias("season"),
            decode_episode(gap).alias("episode"),
        )
        .agg(
            masks.count_numbers(masks.bits_below(block, F.col("owned"), gap)).alias(
                "playable_before"
            ),
            masks.count_numbers(masks.bits_above(block, F.col("owned"), gap)).alias(
                "stranded_after"
            ),
        )
    )


def find_gaps_in_multi_episode_files(
    library: Library, held: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Find missing episodes covered by a file like ``S01E05-E07``, with the lowest ``idepisode``."""
    files = cast_keys(library.episodes).withColumn(
        "tag", find_tag("file_name", MULTI_EPISODE_PATTERN)
    )
    tag_indices = {"season": 1, "first": 2, "last": -1}
    spans = (
        files.filter(all_not_null("season", "episode", "tag"))
        .groupBy(
            "idseason",
            *(
                extract_tag_number("tag", index).alias(name)
                for name, index in tag_indices.items()
            ),
        )
        .agg(F.min("idepisode").alias("idepisode"))
    )
    block = F.col("block")
    first = F.col("first")
    last = F.col("last")
    spanned_blocks = cast_keys(library.with_show(spans)).withColumn(
        "block",
        F.explode(
            expected_numbers(masks.block_index(last), first=masks.block_index(first))
        ),
    )
    blocks = compare_masks(
        build_aired_masks(filter_regular_seasons(catalog), as_of), held
    )
    covered_mask = masks.bits_below(
        block, masks.bits_above(block, F.col("lacking"), first - 1), last + 1
    )
    return (
        join_skewed(spanned_blocks, blocks, BLOCK_KEYS)
        .withColumn("episode", F.explode(masks.to_numbers(block, covered_mask)))
        .groupBy(*EPISODE_KEYS)
        .agg(F.min("idepisode").alias("idepisode"))
    )
