"""Match shows to catalog series by title when their series key is not in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions.titles import normalize_title
from seasongap.operators.edit_join import join_by_edit_distance
from seasongap.operators.joins import join_skewed, keep_matching
from seasongap.operators.library import cast_keys


def find_unlinked_shows(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Return shows whose series key does not match any catalog series."""
    catalog_ids = series.select("series_id").distinct()
    return join_skewed(cast_keys(shows), catalog_ids, "series_id", "left_anti").drop(
        "series_id"
    )


def match_equal_titles(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Count each unlinked show's matches by normalized title, with the series ID if unique."""
    return with_title_match(
        find_unlinked_shows(shows, series).select("idshow", "title"), series
    )


def with_title_match(df: DataFrame, series: DataFrame) -> DataFrame:
    """Match on normalized title, adding ``candidate_count`` and, if unique, the ``series_id``."""
    title_lookup = (
        series.groupBy(normalize_title("series_name").alias("reduced"))
        .agg(
            F.count_distinct("series_id").alias("candidates"),
            F.min("series_id").alias("least"),
        )
        .filter(F.col("reduced") != "")
    )
    normalized = df.withColumn("reduced", normalize_title("title"))
    return join_skewed(normalized, title_lookup, "reduced", "left").select(
        *df.columns,
        F.zeroifnull("candidates").alias("candidate_count"),
        F.when(F.col("candidates") == 1, F.col("least")).alias("series_id"),
    )


def match_similar_titles(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Fuzzy-match each unlinked show to the closest series name within an edit distance of two.

    There are no false negatives within that distance.
    """
    titles = find_unlinked_shows(shows, series).select(
        "idshow", _normalize_text("title").alias("title")
    )
    names = series.select("series_id", _normalize_text("series_name").alias("name"))
    candidate_pairs = materialize(
        join_by_edit_distance(titles.select("title"), names.select("name"))
    )
    # Pre-aggregate series with the same set of names to limit join fan-out, so a name shared by
    # many series joins to each title once.
    series_groups = (
        keep_matching(names, candidate_pairs, "name")
        .groupBy("series_id")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
        .groupBy("names")
        .agg(F.min("series_id").alias("series_id"), F.count("*").alias("members"))
        .withColumn("name", F.explode("names"))
    )
    best_matches = (
        join_skewed(candidate_pairs, series_groups, "name")
        .select("title", "edit_distance", "series_id", "members")
        .distinct()
        .groupBy("title", "edit_distance")
        .agg(
            F.min("series_id").alias("series_id"), F.sum("members").alias("tied_series")
        )
        .groupBy("title")
        .agg(F.min(F.struct("edit_distance", "series_id", "tied_series")).alias("best"))
    )
    return join_skewed(titles, best_matches, "title").select(
        "idshow", "best.series_id", "best.edit_distance", "best.tied_series"
    )


def _normalize_text(col_name: str) -> Column:
    return F.lower(F.trim(col_name))
