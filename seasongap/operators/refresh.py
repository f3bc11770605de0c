"""Incremental refresh between audit dates: apply table changes and recount affected seasons."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from seasongap.folders import materialize
from seasongap.operators.audit import join_aired_counts
from seasongap.operators.catalog import count_aired, has_aired, filter_language
from seasongap.operators.changes import CATALOG_FEED, LIBRARY_FEED
from seasongap.operators.joins import join_null_safe, keep_matching
from seasongap.operators.library import (
    SEASON_KEYS,
    TITLE_SEASON_KEYS,
    Library,
    cast_keys,
    count_local,
)


@dataclass(frozen=True)
class RefreshPeriod:
    """Library and catalog snapshots as of ``since``, and their changes up to ``until``."""

    library: Library
    all_languages: DataFrame
    library_changes: DataFrame
    catalog_changes: DataFrame
    since: date
    until: date

    @cached_property
    def library_deciding(self) -> DataFrame:
        return materialize(LIBRARY_FEED.deciding(self.library_changes))

    @cached_property
    def catalog_deciding(self) -> DataFrame:
        return materialize(CATALOG_FEED.deciding(self.catalog_changes))

    def catalog_before(self) -> DataFrame:
        return filter_language(self.all_languages)

    def catalog_after(self) -> DataFrame:
        return filter_language(
            CATALOG_FEED.apply(self.all_languages, self.catalog_deciding)
        )

    def library_after(self) -> Library:
        episodes = LIBRARY_FEED.apply(self.library.episodes, self.library_deciding)
        return self.library.holding(episodes)


def find_affected_seasons(
    previous_counts: DataFrame, period: RefreshPeriod
) -> DataFrame:
    """Find seasons that gained or lost an entry, or whose aired count may have changed."""
    library = period.library
    changed_entries = LIBRARY_FEED.touched(library.episodes, period.library_deciding)
    library_affected = library.with_show(
        changed_entries.select("idseason", "season_key").distinct()
    )

    changed_listings = CATALOG_FEED.touched(
        period.all_languages, period.catalog_deciding
    )
    newly_aired = period.catalog_before().filter(
        has_aired(period.since) != has_aired(period.until)
    )
    changed_seasons = (
        filter_language(changed_listings)
        .select(*SEASON_KEYS)
        .union(newly_aired.select(*SEASON_KEYS))
    )
    catalog_affected = keep_matching(previous_counts, changed_seasons, SEASON_KEYS)

    return (
        library_affected.select(*TITLE_SEASON_KEYS)
        .union(catalog_affected.select(*TITLE_SEASON_KEYS))
        .distinct()
    )


def recount_seasons(seasons: DataFrame, period: RefreshPeriod) -> DataFrame:
    """Recompute counts for ``seasons``. ``local_count`` is null if a season no longer exists."""
    local_counts = materialize(recount_held(seasons, period.library_after()))
    aired_counts = recount_aired(local_counts, period.catalog_after(), period.until)
    return join_null_safe(
        seasons,
        join_aired_counts(local_counts, aired_counts),
        TITLE_SEASON_KEYS,
        "left",
    )


def recount_held(seasons: DataFrame, library: Library) -> DataFrame:
    """Recompute local episode counts for only the titles and season keys in ``seasons``."""
    join_keys = ["idseason", "season_key"]
    matched_seasons = join_null_safe(library.directory(), seasons, ["title"])
    episodes = join_null_safe(
        library.episodes,
        materialize(matched_seasons.select(join_keys)),
        join_keys,
        "left_semi",
    )
    return count_local(library.holding(episodes))


def recount_aired(
    local_counts: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Recompute aired episode counts for only the seasons in ``local_counts``."""
    return count_aired(
        keep_matching(catalog, cast_keys(local_counts), SEASON_KEYS), as_of
    )
