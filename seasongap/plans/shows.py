"""Entity resolution jobs that match shows to catalog series and group related shows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasongap.dates import SNAPSHOT_DATE
from seasongap.operators import (
    identity,
    library_faults,
    near_duplicates,
    title_matching,
)
from seasongap.operators.link_check import check_series_links
from seasongap.operators.remedies import suggest_reject_remedies
from seasongap.sources.tables import Tables


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple series, which cause the audit to merge their seasons."""
    return library_faults.find_title_collisions(
        Tables(spark, data_dir).library_table("tvshow")
    )


def split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series split across multiple shows and report the gain from merging them."""
    return library_faults.find_split_series(Tables(spark, data_dir).library())


def show_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shows linked by shared titles or series IDs, which must be resolved together."""
    return identity.cluster_shows(Tables(spark, data_dir).library_table("tvshow"))


def near_duplicate_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find show pairs with nearly identical episodes, regardless of titles, keys and numbering."""
    return near_duplicates.find_near_duplicate_shows(Tables(spark, data_dir).library())


def series_id_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shows without a valid series key to a series by title, keeping only unique matches."""
    tables = Tables(spark, data_dir)
    shows = tables.library_table("tvshow")
    series = tables.read("catalog_series")
    return title_matching.match_equal_titles(shows, series)


def series_id_by_similar_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match shows without a valid series key to the closest series name within two edits."""
    tables = Tables(spark, data_dir)
    shows = tables.library_table("tvshow")
    series = tables.read("catalog_series")
    return title_matching.match_similar_titles(shows, series)


def series_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each show's episodes match its series key or a different series."""
    tables = Tables(spark, data_dir)
    return check_series_links(tables.library(), tables.catalog())


def reject_remedies(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Suggest the first fix that would allow each rejected season to be audited."""
    tables = Tables(spark, data_dir)
    reference_tables = map(
        tables.read, ("catalog_episodes", "catalog_series", "series_redirects")
    )
    return suggest_reject_remedies(tables.library(), *reference_tables, as_of)


def series_redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired catalog ID to its current series."""
    tables = Tables(spark, data_dir)
    redirects = tables.read("series_redirects")
    catalog = tables.read("catalog_episodes")
    return identity.classify_redirects(redirects, catalog)


def redirected_season_coverage(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute coverage for seasons with a retired series ID, using the redirect target."""
    tables = Tables(spark, data_dir)
    redirects = tables.read("series_redirects")
    return identity.compute_redirected_coverage(
        tables.library(), tables.catalog(), redirects, as_of
    )
