"""Jobs that update stored tables and reports from the change feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import FEED_END_DATE, SNAPSHOT_DATE
from seasongap.folders import materialize, new_scratch_path
from seasongap.operators import audit
from seasongap.operators.catalog import count_aired
from seasongap.operators.changes import build_air_date_periods
from seasongap.operators.library import TITLE_SEASON_KEYS, count_local
from seasongap.operators.refresh import (
    RefreshPeriod,
    recount_seasons,
    find_affected_seasons,
)
from seasongap.sources.entries import catalog_entries, library_entries
from seasongap.sources.store import KeyedTable, publish
from seasongap.sources.tables import Tables

# Unmatched seasons are stored with a null aired count because a later change may resolve them.
COVERAGE_SCHEMA = """
    title STRING, season_key STRING, series_key STRING, series_id BIGINT, season INT,
    local_count BIGINT, aired_count BIGINT
"""


def get_coverage_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of local and aired episode counts per season, excluding specials."""
    return KeyedTable(
        spark, f"{output_dir}/coverage", COVERAGE_SCHEMA, TITLE_SEASON_KEYS
    )


def refresh_coverage(coverage: KeyedTable, period: RefreshPeriod) -> None:
    """Incrementally refresh coverage, recomputing only the seasons affected during the period.

    If the table does not exist, it is first initialized as of the start of the period. Counts are
    recomputed rather than adjusted by deltas, so the refresh is idempotent.
    """
    aired_counts = count_aired(period.catalog_before(), period.since)
    coverage.seed(audit.join_aired_counts(count_local(period.library), aired_counts))
    affected_seasons = materialize(find_affected_seasons(coverage.read(), period))
    coverage.merge(
        recount_seasons(affected_seasons, period), removed=F.col("local_count").isNull()
    )


def library_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the library change feed into the stored library and return its entries."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "updates")
    entries = library_entries(output_dir, tables.library_table("episodeview"))
    entries.merge(tables.library_changes())
    return entries.read()


def catalog_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the catalog change feed into the stored catalog and return its entries."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "updates")
    entries = catalog_entries(output_dir, tables.read("catalog_episodes"))
    entries.merge(tables.read("catalog_changes"))
    return entries.read()


def air_date_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each catalog entry's air date history, to help explain earlier audits."""
    tables = Tables(spark, data_dir)
    periods = build_air_date_periods(
        tables.read("catalog_episodes"), tables.read("catalog_changes")
    )
    return publish(
        periods, f"{output_dir or new_scratch_path(spark, 'updates')}/air_date_history"
    )


def incremental_coverage_refresh(
    spark: SparkSession,
    data_dir: str,
    since: date = SNAPSHOT_DATE,
    as_of: date = FEED_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored coverage from ``since`` to ``as_of`` and return it."""
    coverage = get_coverage_table(
        spark, output_dir or new_scratch_path(spark, "updates")
    )
    refresh_coverage(
        coverage, _load_refresh_period(Tables(spark, data_dir), since, as_of)
    )
    return audit.filter_checked(coverage.read()).select(*audit.COVERAGE_COLUMNS)


def report_changes(
    spark: SparkSession,
    data_dir: str,
    since: date = SNAPSHOT_DATE,
    as_of: date = FEED_END_DATE,
) -> DataFrame:
    """Diff the reports for ``since`` and ``as_of``: added or removed seasons and changed gaps."""
    period = _load_refresh_period(Tables(spark, data_dir), since, as_of)
    return audit.compare_findings(
        audit.audit_findings(period.library, period.catalog_before(), since),
        audit.audit_findings(period.library_after(), period.catalog_after(), as_of),
    )


def _load_refresh_period(tables: Tables, since: date, until: date) -> RefreshPeriod:
    return RefreshPeriod(
        library=tables.library(),
        all_languages=tables.read("catalog_episodes"),
        library_changes=tables.library_changes(),
        catalog_changes=tables.read("catalog_changes"),
        since=since,
        until=until,
    )
