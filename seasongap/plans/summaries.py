"""Completeness summary jobs: rollups, rankings, history and estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasongap.dates import SNAPSHOT_DATE
from seasongap.operators import estimates, rollups
from seasongap.operators.catalog import filter_language
from seasongap.plans.reports import season_coverage
from seasongap.sources.tables import Tables


def show_completeness(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Aggregate the audit by title, with the share of aired episodes in the library."""
    return rollups.compute_completeness_by_title(
        season_coverage(spark, data_dir, as_of)
    )


def quickest_seasons_to_complete(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the 100 incomplete seasons with the fewest missing episodes."""
    return rollups.rank_incomplete_seasons(season_coverage(spark, data_dir, as_of))


def completeness_by_network_genre(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count aired and missing episodes by network and genre, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    series = filter_language(tables.read("catalog_series"))
    return rollups.compute_completeness_by_network_genre(
        tables.library(), tables.catalog(), series, as_of
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize missing episodes by time since their air date."""
    tables = Tables(spark, data_dir)
    return rollups.compute_backlog_by_age(tables.library(), tables.catalog(), as_of)


def monthly_completeness_history(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute audit totals for each of the last 24 months from air and acquisition dates."""
    tables = Tables(spark, data_dir)
    return rollups.compute_monthly_history(tables.library(), tables.catalog(), as_of)


def approx_library_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the library's distinct episode and series counts at the end of each month."""
    return estimates.estimate_library_growth(Tables(spark, data_dir).library())


def approx_acquisition_delay(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate typical and tail delays from airing to acquisition, to identify overdue episodes."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_acquisition_delays(
        tables.library(), tables.catalog(), as_of
    )


def sampled_incomplete_share(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate the share of incomplete seasons from a 10% random sample of series."""
    return estimates.sample_incomplete_share(season_coverage(spark, data_dir, as_of))
