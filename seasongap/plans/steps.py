"""Intermediate audit results, for tracing why a season is or is not reported.

Each job is named after the audit step whose output it returns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize, new_scratch_path
from seasongap.functions import numbers
from seasongap.operators import audit, catalog, library
from seasongap.operators.library import (
    EPISODE_KEYS,
    STORED_SEASON_KEYS,
    TITLE_SEASON_KEYS,
)
from seasongap.plans import reports
from seasongap.sources.report_csv import read_report_csv
from seasongap.sources.tables import Tables

ENTRY_KEYS = ["idepisode", "idseason", "season_key", "episode_key"]


def project_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the episode columns used by the audit, with descriptive names."""
    return Tables(spark, data_dir).library_table("episodeview").select(*ENTRY_KEYS)


def join_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join episode row counts to existing seasons, adding each season's show ID."""
    counts = library.count_rows(project_library(spark, data_dir))
    joined = library.join_seasons(
        counts, Tables(spark, data_dir).library_table("seasons")
    )
    return joined.select("idseason", "season_key", "idshow", "local_count")


def join_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit's input: episodes that join to a show, with its title and series key."""
    return (
        Tables(spark, data_dir)
        .library()
        .rows()
        .select(*ENTRY_KEYS, "title", "series_key")
    )


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw keys alongside their parsed integer values."""
    typed = library.cast_keys(join_shows(spark, data_dir))
    return typed.select("idepisode", *STORED_SEASON_KEYS, "episode_key", *EPISODE_KEYS)


def order_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort episodes by title and raw season and episode keys."""
    episodes = join_shows(spark, data_dir).select(
        *TITLE_SEASON_KEYS, "episode_key", "idepisode"
    )
    return library.order_episodes(episodes, "idepisode")


def count_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per title and season key, including each group's representative series key."""
    return library.count_local(Tables(spark, data_dir).library())


def pick_series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected series key and the number of candidate keys per title and season."""
    local_library = Tables(spark, data_dir).library()
    seasons = local_library.with_show(library.count_rows(local_library.episodes))
    return seasons.groupBy(*TITLE_SEASON_KEYS).agg(
        library.pick_series_key("series_key").alias("series_key"),
        F.count_distinct("series_key").alias("key_count"),
    )


def exclude_specials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons to audit, excluding specials (season 0)."""
    seasons = library.exclude_specials(library.cast_keys(count_local(spark, data_dir)))
    return seasons.select(*TITLE_SEASON_KEYS, "season", "local_count")


def order_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons to audit in report order."""
    return audit.order_by_title(exclude_specials(spark, data_dir))


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the English catalog rows that the library is audited against."""
    return Tables(spark, data_dir).catalog().select(*EPISODE_KEYS, "first_aired")


def filter_aired(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Filter the catalog to episodes considered aired as of the audit date."""
    return catalog.filter_aired(scan_catalog(spark, data_dir), as_of)


def count_aired(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the aired episodes in each catalog season."""
    return catalog.count_aired(scan_catalog(spark, data_dir), as_of)


def join_catalog(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Join aired counts to the seasons to audit. Unmatched seasons get a null count."""
    seasons = audit.join_aired_counts(
        count_local(spark, data_dir), count_aired(spark, data_dir, as_of)
    )
    return seasons.select(*audit.COVERAGE_COLUMNS)


def format_season_label(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Format a label such as ``1 (3/5)`` for every audited season, complete or not."""
    label = numbers.format_season_label("season_key", "local_count", "aired_count")
    coverage = reports.season_coverage(spark, data_dir, as_of)
    return coverage.select("title", label.alias("season_label"))


def filter_incomplete(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return seasons that are incomplete by row count, before parsing their episode keys."""
    return audit.filter_incomplete(reports.season_coverage(spark, data_dir, as_of))


def collect_found(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Collect local episode numbers for the series key and season key of each incomplete season."""
    return library.collect_found(
        *_get_counts_and_incomplete_seasons(spark, data_dir, as_of)
    )


def join_found(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Join incomplete seasons to their local episode numbers and flag unparseable keys."""
    copy_counts, incomplete = _get_counts_and_incomplete_seasons(spark, data_dir, as_of)
    joined = audit.join_found_numbers(
        incomplete, library.collect_found(copy_counts, incomplete)
    )
    return joined.select(*TITLE_SEASON_KEYS, "found", "unreadable")


def expected_numbers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the expected episode numbers for each incomplete season."""
    expected = numbers.expected_numbers(F.col("aired_count")).alias("expected")
    return filter_incomplete(spark, data_dir, as_of).select(
        *TITLE_SEASON_KEYS, expected
    )


def sort_numbers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each reported season's missing episode numbers as a numerically sorted array."""
    tables = Tables(spark, data_dir)
    findings = audit.audit_findings(tables.library(), tables.catalog(), as_of)
    return audit.filter_reportable(findings).select(*TITLE_SEASON_KEYS, "missing")


def missing_numbers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Explode the report into one row per missing episode number."""
    seasons = reports.incomplete_seasons(spark, data_dir, as_of)
    missing = numbers.missing_numbers(
        numbers.expected_numbers(F.col("aired_count")), "found"
    )
    return seasons.select(*TITLE_SEASON_KEYS, F.explode(missing).alias("episode"))


def format_numbers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Format each reported season's missing episode numbers as a string, such as ``2, 5``."""
    formatted = numbers.format_numbers(F.col("missing"), brackets=False)
    return sort_numbers(spark, data_dir, as_of).withColumn("missing", formatted)


def write_report_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report as CSV and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "audit")
    reports.incomplete_report(spark, data_dir, as_of, output_dir)
    return read_report_csv(spark, f"{output_dir}/report")


def _get_counts_and_incomplete_seasons(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    copy_counts = library.count_copies(tables.library())
    return copy_counts, materialize(
        audit.filter_incomplete_counts(copy_counts, tables.catalog(), as_of)
    )
