"""Jobs that find missing episodes and seasons, matching by number."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import new_scratch_path
from seasongap.operators import gaps
from seasongap.operators.episode_sets import build_held_masks
from seasongap.operators.explanations import explain_gaps
from seasongap.sources.store import publish
from seasongap.sources.tables import Tables


def wanted_episodes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the aired episodes missing from series in the library."""
    tables = Tables(spark, data_dir)
    wanted = gaps.wanted_episodes(tables.library(), tables.catalog(), as_of)
    return publish(
        wanted, f"{output_dir or new_scratch_path(spark, 'wants')}/wanted_episodes"
    )


def upcoming_episodes(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find episodes airing in the next 30 days that are not yet in the library."""
    tables = Tables(spark, data_dir)
    return gaps.find_upcoming_episodes(tables.library(), tables.catalog(), as_of)


def absent_seasons(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find aired seasons entirely missing from series in the library, which the report omits."""
    tables = Tables(spark, data_dir)
    return gaps.find_absent_seasons(tables.library(), tables.catalog(), as_of)


def specials_coverage(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize local and missing specials per library series. The report excludes specials."""
    tables = Tables(spark, data_dir)
    return gaps.compute_specials_coverage(tables.library(), tables.catalog(), as_of)


def missing_runs(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Group missing episodes into ranges at the start, middle or end of a season."""
    tables = Tables(spark, data_dir)
    return gaps.find_missing_ranges(tables.library(), tables.catalog(), as_of)


def holes_without_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the library's episode numbering, even for series not in the catalog."""
    return gaps.find_numbering_gaps(Tables(spark, data_dir).library())


def gaps_blocking_viewing(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find the next missing episode in each series and how soon the viewer will reach it."""
    tables = Tables(spark, data_dir)
    return gaps.find_viewing_blockers(tables.library(), tables.catalog(), as_of)


def gaps_in_multi_episode_files(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find false positives: episodes that appear missing but are part of a multi-episode file."""
    tables = Tables(spark, data_dir)
    library = tables.library()
    return gaps.find_gaps_in_multi_episode_files(
        library, build_held_masks(library), tables.catalog(), as_of
    )


def gap_explanations(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Classify wanted episodes as misfiled (with the matching library entry) or missing."""
    tables = Tables(spark, data_dir)
    return explain_gaps(tables.library(), tables.catalog(), as_of)
