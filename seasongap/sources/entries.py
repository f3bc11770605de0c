"""Persisted library and catalog tables, kept up to date by their change feeds."""

from pyspark.sql import DataFrame

from seasongap.folders import materialize
from seasongap.operators.changes import (
    CATALOG_FEED,
    LIBRARY_FEED,
    ChangeFeed,
    filter_active,
)
from seasongap.sources.store import KeyedTable

LIBRARY_ENTRY_SCHEMA = (
    "idepisode BIGINT, idseason BIGINT, season_key STRING, episode_key STRING"
)
CATALOG_ENTRY_SCHEMA = """
    entry_id BIGINT, series_id BIGINT, lang STRING, season INT, episode INT, first_aired DATE,
    episode_name STRING
"""
_VERSION_SCHEMA = "last_change_id BIGINT, changed_at TIMESTAMP_NTZ, is_removed BOOLEAN"


class EntryTable:
    """A table with one row per entry, including metadata for its latest applied change."""

    def __init__(self, path: str, feed: ChangeFeed, schema: str, snapshot: DataFrame):
        """Open the table at ``path``, initializing it from ``snapshot`` if it does not exist."""
        self._feed = feed
        self._table = KeyedTable(
            snapshot.sparkSession, path, f"{schema}, {_VERSION_SCHEMA}", [feed.key]
        )
        self._table.seed(feed.unchanged(snapshot))

    def read(self) -> DataFrame:
        """Return the active (non-deleted) entries with their ``last_change_id``."""
        return filter_active(self._table.read()).drop("changed_at", "is_removed")

    def merge(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert changes newer than the stored rows and return their ``ChangeFeed.movements``.

        Replaying a ``version`` writes nothing but returns the same movements, so a stream that
        stopped after updating this table but before updating a downstream table can recover.
        """
        version = self._table.next_version() if version is None else version
        existing_rows = self._table.matching(changes, version - 1)
        newer_changes = materialize(
            self._feed.newer(self._feed.deciding(changes), existing_rows)
        )
        self._table.merge(newer_changes, version=version)
        return self._feed.movements(newer_changes)


def library_entries(output_dir: str, episodes: DataFrame) -> EntryTable:
    """Open the library table, initializing it from the deduplicated episodes if needed."""
    snapshot = episodes.select(LIBRARY_FEED.key, *LIBRARY_FEED.values).distinct()
    return EntryTable(
        f"{output_dir}/library_entries", LIBRARY_FEED, LIBRARY_ENTRY_SCHEMA, snapshot
    )


def catalog_entries(output_dir: str, snapshot: DataFrame) -> EntryTable:
    """Open the catalog table, initializing it from ``snapshot`` (all languages) if needed."""
    return EntryTable(
        f"{output_dir}/catalog_entries", CATALOG_FEED, CATALOG_ENTRY_SCHEMA, snapshot
    )
