"""Filters and aggregations over the episode catalog.

A flat catalog has the columns ``series_id``, ``season``, ``episode`` and ``first_aired``. Operators
expect rows in a single language unless they explicitly compare languages.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.functions.parsing import all_not_null, to_date
from seasongap.operators.library import EPISODE_KEYS, SEASON_KEYS, SPECIALS_SEASON

ENGLISH = "en"


def filter_language(catalog: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Filter by exact, case-sensitive language code: ``'EN'`` does not match ``'en'``."""
    return catalog.filter(F.col("lang") == language)


def filter_regular_seasons(df: DataFrame) -> DataFrame:
    """Drop specials and rows with a null season."""
    return df.filter(F.col("season") != SPECIALS_SEASON)


def has_aired(as_of: date, date_col: str = "first_aired") -> Column:
    """Check whether the air date is strictly before ``as_of``. A null date counts as not aired."""
    return F.col(date_col).isNotNull() & (F.col(date_col) < F.lit(as_of))


def filter_aired(catalog: DataFrame, as_of: date) -> DataFrame:
    """Return the rows that aired before ``as_of``."""
    return catalog.filter(has_aired(as_of))


def count_aired(catalog: DataFrame, as_of: date, *group_cols: str) -> DataFrame:
    """Count aired rows per season, regardless of episode number. Unaired seasons get 0."""
    valid_rows = catalog.filter(F.col("season").isNotNull())
    return valid_rows.groupBy(*SEASON_KEYS, *group_cols).agg(
        F.count_if(has_aired(as_of)).alias("aired_count")
    )


def count_by_air_status(catalog: DataFrame, as_of: date) -> DataFrame:
    """Count aired, pending and undated rows per season."""
    valid_rows = catalog.filter(F.col("season").isNotNull())
    return valid_rows.groupBy(*SEASON_KEYS).agg(
        F.count_if(has_aired(as_of)).alias("aired_count"),
        F.count_if(F.col("first_aired") >= F.lit(as_of)).alias("pending_count"),
        F.count_if(F.col("first_aired").isNull()).alias("undated_count"),
    )


def get_dated_episodes(catalog: DataFrame) -> DataFrame:
    """Deduplicate numbered, dated regular-season episodes, keeping the earliest air date."""
    dated = filter_regular_seasons(catalog).filter(
        all_not_null("episode", "first_aired")
    )
    return dated.groupBy(*EPISODE_KEYS).agg(F.min("first_aired").alias("first_aired"))


def flatten_seasons(nested_catalog: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the nested ``seasons`` column to one row per episode. Invalid dates become null.

    A season without episodes is kept as a single placeholder row with ``is_episode`` set to false.
    """
    seasons = nested_catalog.select(*keep_cols, F.explode("seasons").alias("listing"))
    episodes = seasons.select(
        *keep_cols,
        "listing.season",
        F.posexplode_outer("listing.episodes").alias("place", "entry"),
    )
    return episodes.select(
        *keep_cols,
        "season",
        "entry.episode",
        to_date("entry.first_aired").alias("first_aired"),
        F.col("place").isNotNull().alias("is_episode"),
    )
