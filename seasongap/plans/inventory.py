"""Library inventory jobs that do not depend on the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.folders import materialize, new_scratch_path
from seasongap.operators import audit, library
from seasongap.sources.store import publish
from seasongap.sources.tables import Tables


def library_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per title and season, sorted by title, with the series key for lookups."""
    counts = library.count_local(Tables(spark, data_dir).library())
    return counts.orderBy(*library.TITLE_SEASON_KEYS)


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all seasons in the library and the seasons that the audit checks."""
    return audit.audit_totals(library.count_local(Tables(spark, data_dir).library()))


def held_numbers_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the library's episode numbers per series key and season key, across all titles."""
    return library.list_held_numbers(Tables(spark, data_dir).library())


def season_episode_lookup(
    spark: SparkSession, data_dir: str, series_key: str = "70001", season_key: str = "1"
) -> DataFrame:
    """Return all library entries for one season, regardless of title."""
    entries = library.filter_season(
        Tables(spark, data_dir).library(), series_key, season_key
    )
    return library.cast_keys(entries).select(
        "idepisode", "title", "episode_key", "episode"
    )


def held_episode_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a numbered listing of all library entries by title, season and episode."""
    listing = library.list_episodes(Tables(spark, data_dir).library())
    publish(listing, f"{output_dir or new_scratch_path(spark, 'inventory')}/listing")
    return listing


def typed_library_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the library with integer keys, quarantine unparseable entries, and return both sets."""
    output_dir = output_dir or new_scratch_path(spark, "inventory")
    typed_cols = ["idepisode", "idshow", "title", *library.EPISODE_KEYS, "row_count"]
    raw_key_cols = ["series_key", "season_key", "episode_key"]
    entries = library.build_typed_entries(Tables(spark, data_dir).library())
    entries = materialize(entries.select(*typed_cols, "fault", *raw_key_cols))
    is_valid = F.col("fault").isNull()
    publish(entries.filter(~is_valid), f"{output_dir}/library_quarantine")
    publish(entries.filter(is_valid).select(*typed_cols), f"{output_dir}/typed_library")
    return entries.select(*typed_cols, "fault")
