"""Jobs that detect data quality issues in the library's episodes and propose fixes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasongap.dates import SNAPSHOT_DATE
from seasongap.operators import alignment, library_faults, renumbering
from seasongap.sources.tables import Tables


def duplicate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate episodes, which inflate the audit's counts, and identify the entry to keep."""
    return library_faults.find_duplicate_episodes(Tables(spark, data_dir).library())


def unexpected_episodes(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find library episodes that are absent from the catalog or not listed as aired."""
    tables = Tables(spark, data_dir)
    return library_faults.find_unexpected_episodes(
        tables.library(), tables.catalog(), as_of
    )


def orphan_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries the audit drops because their season or show is missing, and suggest a season."""
    return library_faults.find_orphan_episodes(Tables(spark, data_dir).library())


def empty_shows(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find shows with no episodes in the library, along with their aired counts."""
    tables = Tables(spark, data_dir)
    return library_faults.find_empty_shows(tables.library(), tables.catalog(), as_of)


def season_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find season keys that do not match their season's number and so split or misassign seasons."""
    tables = Tables(spark, data_dir)
    episodes = tables.library_table("episodeview")
    seasons = tables.library_table("seasons")
    return library_faults.find_season_key_conflicts(episodes, seasons)


def filename_number_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbers parsed from file names where the stored numbers are unparseable or differ."""
    return renumbering.infer_numbers_from_file_names(
        Tables(spark, data_dir).library_table("episodeview")
    )


def air_date_number_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog numbers for misnumbered entries whose air date matches exactly one episode."""
    tables = Tables(spark, data_dir)
    return renumbering.infer_numbers_from_air_dates(tables.library(), tables.catalog())


def episode_order_alignment(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each library season's numbering scheme and missing episodes once aligned to aired order."""
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    aligned = alignment.align_episodes(tables.library(), catalog)
    return alignment.audit_aligned(aligned, catalog, as_of)


def episode_renumbering_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries to renumber to match the aired order, with the supporting evidence."""
    tables = Tables(spark, data_dir)
    return alignment.build_renumbering_plan(
        alignment.align_episodes(tables.library(), tables.catalog())
    )
