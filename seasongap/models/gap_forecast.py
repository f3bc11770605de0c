"""Predict how likely each missing episode is to be added without a search, based on filled gaps."""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.models.training import (
    is_held_out,
    fit_probability_column,
    publish_with_metrics,
)
from seasongap.operators.catalog import filter_regular_seasons
from seasongap.operators.changes import is_removal
from seasongap.operators.episode_sets import (
    build_aired_masks,
    compare_masks,
    build_held_masks,
    find_missing_episodes,
    look_up,
)
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import EPISODE_KEYS, SEASON_KEYS, Library
from seasongap.sources.tables import Tables

# A series counts as active if any episode was added within this window.
ACTIVITY_WINDOW = timedelta(days=30)


def build_gap_features(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Build numeric features, as known on ``as_of``, for each missing episode of a library series."""
    is_recent = F.col("dateadded").cast("date") >= F.lit(as_of - ACTIVITY_WINDOW)
    held_masks = build_held_masks(
        library, watched=F.col("playcount") > 0, recent=is_recent
    )
    block, owned = F.col("block"), F.col("owned")

    def episode_ratio(numerator_col: str, denominator_col: str) -> Column:
        return masks.count_numbers(numerator_col) / masks.count_numbers(denominator_col)

    blocks = compare_masks(
        build_aired_masks(filter_regular_seasons(catalog), as_of), held_masks
    )
    season_stats = blocks.groupBy(*SEASON_KEYS).agg(
        episode_ratio("owned", "aired").alias("season_share"),
        F.min(masks.lowest(block, owned)).alias("first_owned"),
        F.max(masks.max_number(block, owned)).alias("last_owned"),
    )
    completeness = blocks.groupBy("series_id").agg(
        episode_ratio("owned", "aired").alias("series_share")
    )
    engagement = held_masks.groupBy("series_id").agg(
        episode_ratio("watched", "held").alias("watched_share"),
        (F.count("recent") > 0).alias("is_active"),
    )
    features = {
        "log_age": F.log(F.datediff(F.lit(as_of), "first_aired")),
        "season_share": F.col("season_share"),
        "series_share": F.col("series_share"),
        "watched_share": F.col("watched_share"),
        "is_watched": F.col("watched_share") > 0,
        "is_active": F.col("is_active"),
        "is_begun": F.col("season_share") > 0,
        "is_leading": F.col("episode") < F.col("first_owned"),
        "is_trailing": F.col("episode") > F.col("last_owned"),
    }
    return (
        find_missing_episodes(catalog, held_masks, as_of)
        .transform(join_skewed, season_stats, SEASON_KEYS)
        .transform(join_skewed, completeness.join(engagement, "series_id"), "series_id")
        .select(
            *EPISODE_KEYS,
            *(
                F.zeroifnull(col.cast("double")).alias(name)
                for name, col in features.items()
            )
        )
    )


def forecast_gap_fills(
    library: Library, catalog: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Predict each gap's fill probability. ``changes`` is used only to derive the ``filled`` label."""
    gaps = build_gap_features(library, catalog, as_of)
    added_masks = build_held_masks(library.holding(changes.filter(~is_removal())))
    labelled = materialize(
        look_up(gaps, added_masks, "held").withColumnRenamed("is_held", "filled")
    )
    is_holdout = is_held_out("series_id")
    feature_columns = gaps.drop(*EPISODE_KEYS).columns
    probability = fit_probability_column(
        labelled.filter(~is_holdout), feature_columns, F.col("filled")
    )
    return labelled.select(
        *EPISODE_KEYS,
        is_holdout.alias("is_holdout"),
        "filled",
        probability.alias("fill_probability")
    )


def forecast_quality(held_out: DataFrame) -> DataFrame:
    """Compute the ROC AUC, which is null unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fill_probability")
    auc = evaluator.evaluate(
        held_out.withColumn("label", F.col("filled").cast("double"))
    )
    has_both_classes = F.bool_or("filled") & ~F.bool_and("filled")
    return held_out.agg(
        F.count("*").alias("gaps"),
        F.count_if("filled").alias("filled"),
        F.when(has_both_classes, auc).alias("roc_area"),
    )


def gap_fill_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which missing episodes will be added, so that searches can prioritize the rest."""
    tables = Tables(spark, data_dir)
    changes = tables.library_changes()
    forecast = forecast_gap_fills(tables.library(), tables.catalog(), changes, as_of)
    return publish_with_metrics(forecast, forecast_quality, "gap_forecast", output_dir)
