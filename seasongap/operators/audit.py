"""Completeness audit: find seasons with fewer episodes than have aired and list the missing ones.

The rules are deliberately simple and differ from episode-level matching (see ``gaps``):

* A season is keyed by title and season key, both as exact strings. Shows that share a title merge.
* A season is incomplete if it has fewer rows than the catalog has aired rows. Duplicates and
  out-of-range numbers count, so a three-episode season with episodes 1, 1 and 3 is complete.
* Expected episode numbers run from 1 to the aired count. The catalog's own numbers are ignored.
* Episode numbers are looked up by series key, so they are combined across titles that share one.
* Specials and seasons with no episodes in the library are never audited.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.numbers import (
    expected_numbers,
    format_numbers,
    format_season_label,
    collect_sorted_numbers,
    missing_numbers,
)
from seasongap.operators.catalog import ENGLISH, count_aired, filter_regular_seasons
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import (
    SEASON_KEYS,
    SPECIALS_SEASON,
    STORED_SEASON_KEYS,
    TITLE_SEASON_KEYS,
    UNPARSEABLE_BLOCK,
    Library,
    cast_keys,
    collect_found,
    count_local,
    exclude_specials,
    merge_blocks_by_series_key,
    sum_local,
    aggregate_blocks,
    count_copies,
)

COVERAGE_COLUMNS = ["title", "series_id", "season_key", "local_count", "aired_count"]
REPORT_ORDER = ["title", "season", "season_key"]


def is_incomplete() -> Column:
    return F.col("local_count") < F.col("aired_count")


def filter_incomplete(coverage: DataFrame) -> DataFrame:
    """Return the seasons whose local count is below their aired count."""
    return coverage.filter(is_incomplete())


def join_aired_counts(local_counts: DataFrame, aired_counts: DataFrame) -> DataFrame:
    """Add the aired count to each library season, excluding specials. Null if not in catalog."""
    return join_skewed(
        exclude_specials(cast_keys(local_counts)), aired_counts, SEASON_KEYS, "left"
    )


def join_found_numbers(incomplete: DataFrame, found_numbers: DataFrame) -> DataFrame:
    """Add each season's library episode numbers, joining on series key and season key."""
    return join_skewed(incomplete, found_numbers, STORED_SEASON_KEYS)


def order_by_title(seasons: DataFrame) -> DataFrame:
    """Sort in report order: title (by code point, nulls first), season number, season key."""
    return seasons.orderBy(*REPORT_ORDER)


def filter_checked(seasons: DataFrame) -> DataFrame:
    """Return the seasons from :func:`join_aired_counts` that matched the catalog."""
    return seasons.filter(F.col("aired_count").isNotNull())


def season_coverage(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return local and aired counts for every regular library season found in the catalog."""
    return filter_checked(
        join_aired_counts(count_local(library), count_aired(catalog, as_of))
    )


def audit_totals(local_counts: DataFrame) -> DataFrame:
    """Count all library seasons and those that are checked against the catalog."""
    return cast_keys(local_counts).agg(
        F.count("*").alias("library_seasons"),
        F.count_if(F.col("season") != SPECIALS_SEASON).alias("checked_seasons"),
    )


def audit_findings(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return every season that is incomplete or fails validation.

    ``reason`` is the season's first validation error. If it is null, the season is incomplete and
    ``missing`` lists the missing episode numbers. Episode keys are only validated in incomplete
    seasons, so an unparseable key in a complete season is not an error.
    """
    return audit_episode_counts(aggregate_stored_episodes(library), catalog, as_of)


def audit_episode_counts(
    episode_counts: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Compute :func:`audit_findings` from the output of :func:`aggregate_stored_episodes`."""
    seasons = join_aired_counts(sum_local(episode_counts), count_aired(catalog, as_of))
    flagged = seasons.filter(F.col("aired_count").isNull() | is_incomplete())
    reason = (
        F.when(F.col("season").isNull(), "bad_season")
        .when(F.col("series_id").isNull(), "bad_series_id")
        .when(F.col("aired_count").isNull(), "not_in_catalog")
        .when(F.col("unreadable"), "bad_episode")
    )
    return (
        _with_missing(flagged, episode_counts)
        .withColumn("reason", reason)
        .drop("unreadable")
    )


def filter_reportable(findings: DataFrame) -> DataFrame:
    """Return the incomplete seasons that passed validation."""
    return findings.filter(F.col("reason").isNull()).drop("reason")


def rejected(findings: DataFrame) -> DataFrame:
    """Return the seasons that failed validation, with their raw keys and rejection reason."""
    invalid = findings.filter(F.col("reason").isNotNull())
    return invalid.select("title", "series_key", "season_key", "reason")


def report_columns() -> list[Column]:
    """Return the report's three string columns for the output of :func:`filter_reportable`."""
    return [
        F.col("title"),
        format_season_label("season_key", "local_count", "aired_count").alias(
            "season_label"
        ),
        format_numbers(F.col("missing")).alias("missing"),
    ]


def incomplete_report(findings: DataFrame) -> DataFrame:
    """Build the sorted report of incomplete seasons, e.g. title, ``01 (3/5)``, ``[2, 5]``."""
    return order_by_title(filter_reportable(findings)).select(*report_columns())


def strict_outcome(findings: DataFrame) -> DataFrame:
    """Return one row stating whether an all-or-nothing run can publish, or its first error."""
    is_rejected = F.col("reason").isNotNull()
    first_error = F.min(F.when(is_rejected, F.struct("title", "season_key", "reason")))
    can_publish = F.count_if(is_rejected) == 0
    return findings.agg(
        can_publish.alias("published"),
        F.count_if(is_rejected).alias("rejected_seasons"),
        *(
            first_error[field].alias(f"first_{field}")
            for field in ("title", "season_key", "reason")
        ),
        F.when(can_publish, F.count("*")).alias("report_rows"),
    )


def filter_incomplete_counts(
    episode_counts: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Sum the episode counts per season and return the seasons below their aired count."""
    return filter_incomplete(
        join_aired_counts(sum_local(episode_counts), count_aired(catalog, as_of))
    )


def incomplete_seasons(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return the report's seasons as typed records, including the episode numbers ``found``."""
    episode_counts = count_copies(library)
    incomplete = materialize(filter_incomplete_counts(episode_counts, catalog, as_of))
    parseable = join_found_numbers(
        incomplete, collect_found(episode_counts, incomplete)
    ).filter("NOT unreadable")
    missing = missing_numbers(expected_numbers(F.col("aired_count")), "found")
    return parseable.select(*COVERAGE_COLUMNS, "found", missing.alias("missing"))


def find_hidden_gaps(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Find seasons with gaps that pass the count check through duplicate or unexpected numbers."""
    episode_counts = aggregate_stored_episodes(library)
    complete_by_count = join_aired_counts(
        sum_local(episode_counts), count_aired(catalog, as_of)
    ).filter(~is_incomplete())
    with_gaps = _with_missing(complete_by_count, episode_counts).filter(
        F.size("missing") > 0
    )
    return with_gaps.select(*TITLE_SEASON_KEYS, "local_count", "aired_count", "missing")


def fallback_listings(
    multilingual_catalog: DataFrame, as_of: date, preferred_lang: str = ENGLISH
) -> DataFrame:
    """Pick the language with the most aired episodes for each season not in ``preferred_lang``."""
    sort_key = F.struct((-F.col("aired_count")).alias("fewer"), "lang", "aired_count")
    return (
        count_aired(filter_regular_seasons(multilingual_catalog), as_of, "lang")
        .groupBy(*SEASON_KEYS)
        .agg(
            F.min(sort_key).alias("best"),
            F.bool_or(F.col("lang") == preferred_lang).alias("preferred"),
        )
        .filter("NOT preferred")
        .select(*SEASON_KEYS, "best.lang", "best.aired_count")
    )


def fallback_coverage(
    library: Library,
    multilingual_catalog: DataFrame,
    as_of: date,
    preferred_lang: str = ENGLISH,
) -> DataFrame:
    """Audit seasons not listed in ``preferred_lang`` against their :func:`fallback_listings`."""
    fallbacks = fallback_listings(multilingual_catalog, as_of, preferred_lang)
    return filter_checked(join_aired_counts(count_local(library), fallbacks)).select(
        *TITLE_SEASON_KEYS,
        "series_id",
        "lang",
        "local_count",
        "aired_count",
        is_incomplete().alias("is_incomplete"),
    )


def compare_findings(old_findings: DataFrame, new_findings: DataFrame) -> DataFrame:
    """Diff two audits: return seasons that entered or left the report, or whose gaps changed."""
    before = filter_reportable(old_findings).select(
        *TITLE_SEASON_KEYS, F.col("missing").alias("old")
    )
    after = filter_reportable(new_findings).select(
        *TITLE_SEASON_KEYS, F.col("missing").alias("new")
    )
    merged = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*TITLE_SEASON_KEYS)
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
    )
    change_type = (
        F.when(F.col("old").isNull(), "entered")
        .when(F.col("new").isNull(), "left")
        .otherwise("changed")
    )
    return merged.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *TITLE_SEASON_KEYS,
        change_type.alias("movement"),
        missing_numbers("new", "old").alias("newly_missing"),
        missing_numbers("old", "new").alias("no_longer_missing"),
    )


def expected_blocks() -> Column:
    """Return the indexes of the bitmask blocks that cover episodes 1 to ``aired_count``."""
    return expected_numbers(masks.block_index(F.col("aired_count")), first=0)


def missing_from_mask(mask: Column) -> Column:
    """Return the numbers from 1 to ``aired_count`` in the row's ``block`` not set in ``mask``."""
    block = F.col("block")
    expected = expected_numbers(
        first=F.greatest(masks.block_start(block), F.lit(1)),
        last=F.least(masks.block_end(block), F.col("aired_count")),
    )
    return F.filter(expected, lambda number: ~masks.contains(mask, number))


def aggregate_stored_episodes(library: Library) -> DataFrame:
    """Materialize row counts and episode number bitmasks in a single scan of the episodes."""
    columns = ["title", *STORED_SEASON_KEYS, "block", "local_count", "held"]
    return materialize(aggregate_blocks(library).select(*columns))


def _with_missing(seasons: DataFrame, episode_counts: DataFrame) -> DataFrame:
    """Add ``missing`` and ``unreadable``, joining each season only to its expected blocks.

    Single-block seasons need no aggregation after the join, so only the rest are shuffled again.
    """
    season_blocks = seasons.withColumn("block", F.explode_outer(expected_blocks()))
    blocks = materialize(
        join_skewed(
            season_blocks,
            _aggregate_found_masks(episode_counts),
            [*STORED_SEASON_KEYS, "block"],
            "left",
        ).select(
            *seasons.columns,
            missing_from_mask(F.col("held")).alias("missing"),
            F.col("unreadable_rows").isNotNull().alias("unreadable"),
        )
    )
    is_multi_block = F.zeroifnull("aired_count") >= masks.BLOCK_SIZE
    multi_block_seasons = blocks.filter(is_multi_block).groupBy(*seasons.columns)
    aggregated = multi_block_seasons.agg(
        collect_sorted_numbers("missing").alias("missing"),
        F.bool_or("unreadable").alias("unreadable"),
    )
    return blocks.filter(~is_multi_block).unionByName(aggregated)


def _aggregate_found_masks(episode_counts: DataFrame) -> DataFrame:
    """Merge masks by series key. Block 0, joined by all listed seasons, has ``unreadable_rows``."""
    is_unparseable = F.col("block") == UNPARSEABLE_BLOCK
    remapped = episode_counts.withColumns(
        {
            "block": F.when(is_unparseable, 0).otherwise(F.col("block")),
            "local_count": F.when(is_unparseable, F.col("local_count")),
        }
    )
    return merge_blocks_by_series_key(remapped).withColumnRenamed(
        "held_rows", "unreadable_rows"
    )
