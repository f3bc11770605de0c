"""Estimate the number of aired episodes in a season from library data alone.

The baseline estimate is the highest held episode number that is plausible for the episode count.
Outliers far above it may be valid (only the end of a season is held) or not (101 for the first
episode). The model learns a weight for each outlier type, then the median residual for each feature
group: how much longer the series' other seasons are, whether the season has gaps, and whether it is
still airing. Medians minimize the absolute error. Sparse groups fall back to a coarser grouping.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.parsing import to_date
from seasongap.models.training import is_held_out, publish_with_metrics
from seasongap.operators.catalog import count_aired, filter_regular_seasons
from seasongap.operators.episode_sets import build_held_masks
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import SEASON_KEYS, Library, filter_valid_series_ids
from seasongap.sources.tables import Tables

# Ordered from finest to coarsest. Groups with too few examples fall back to the next level.
GROUPING_LEVELS = (
    ["is_airing", "has_holes", "deficit"],
    ["is_airing", "deficit_bits"],
    ["is_airing"],
)
MIN_EXAMPLES = 5
AIRING_WINDOW = timedelta(days=30)


def estimate_season_lengths(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the length of each library season that is not in the catalog or is held out.

    ``aired_count`` is the catalog's count for a holdout season. It is never used as a feature.
    """
    seasons = materialize(
        build_season_features(library, as_of).join(
            count_aired(catalog, as_of), SEASON_KEYS, "left"
        )
    )
    is_training = F.col("aired_count").isNotNull() & ~is_held_out("series_id")
    estimate = F.col("guess")
    residual = F.col("aired_count") - F.col("guess")

    def fit_group_medians(
        df: DataFrame, value: Column, group_cols: list[str]
    ) -> DataFrame:
        """Broadcast medians per group. Deficits keep four significant bits, so groups are few."""
        median = F.when(F.count(value) >= MIN_EXAMPLES, F.percentile_approx(value, 0.5))
        return F.broadcast(
            df.filter(is_training).groupBy(group_cols).agg(median.alias("median"))
        )

    # Without enough training examples, accept runs of outliers and ignore all other outliers.
    outlier_weight = F.coalesce(
        "median", F.col("far_kind").endswith("run").cast("double")
    )
    adjusted = (
        seasons.join(
            fit_group_medians(seasons, F.try_divide(residual, "beyond"), ["far_kind"]),
            "far_kind",
            "left",
        )
        .withColumn(
            "guess", estimate + F.greatest(outlier_weight, F.lit(0)) * F.col("beyond")
        )
        .drop("median")
    )
    predictions = adjusted.filter(~is_training).withColumn("correction", F.lit(None))
    for group_cols in GROUPING_LEVELS:
        predictions = predictions.join(
            fit_group_medians(adjusted, residual, group_cols), group_cols, "left"
        )
        predictions = predictions.withColumn(
            "correction", F.coalesce("correction", "median")
        ).drop("median")
    return predictions.select(
        *SEASON_KEYS,
        "held_episodes",
        F.col("aired_count").isNotNull().alias("is_holdout"),
        F.greatest(estimate + F.zeroifnull("correction"), F.lit(0.0)).alias(
            "estimated_aired"
        ),
        "aired_count",
    )


def build_season_features(library: Library, as_of: date) -> DataFrame:
    """Compute the distinct episode count, baseline ``guess`` and features per held regular season.

    ``beyond`` is the extra season length if its outlier numbers are valid. ``far_kind`` classifies
    them as ``coded`` (season-prefixed), ``stray``, ``opening run`` (season 1) or a later ``run``.
    """
    held_masks = build_held_masks(
        library, recent=to_date("aired_text") >= F.lit(as_of - AIRING_WINDOW)
    )
    blocks = filter_regular_seasons(filter_valid_series_ids(held_masks))
    block = F.col("block")
    held = F.col("held")
    count = F.col("held_episodes")
    counts = blocks.groupBy(*SEASON_KEYS).agg(
        masks.count_numbers(held).alias("held_episodes")
    )
    positive_mask = masks.bits_above(block, held, F.lit(0))
    inlier_mask = masks.bits_below(block, positive_mask, _max_plausible_span(count))
    outlier_mask = masks.without(positive_mask, inlier_mask)
    spans = (
        join_skewed(blocks, counts, SEASON_KEYS)
        .groupBy(*SEASON_KEYS, "held_episodes")
        .agg(
            F.min(masks.lowest(block, positive_mask)).alias("first"),
            F.max(masks.max_number(block, inlier_mask)).alias("last"),
            F.min(masks.lowest(block, outlier_mask)).alias("far_first"),
            F.max(masks.max_number(block, outlier_mask)).alias("far_last"),
            masks.count_numbers(outlier_mask).alias("far_count"),
            (F.count("recent") > 0).alias("is_airing"),
        )
    )
    next_season = F.try_add("season", F.lit(1)).alias("season")
    previous_seasons = spans.select(
        "series_id", next_season, F.coalesce("last", "far_last").alias("carried")
    )
    # Episode numbering that continues from the previous season does not start at 1.
    offset = F.when(F.col("first") - 1 == F.col("carried"), F.col("carried")).otherwise(
        0
    )
    estimates = spans.join(previous_seasons, SEASON_KEYS, "left").withColumn(
        "guess", F.greatest(count, F.col("last") - offset)
    )
    series_totals = estimates.groupBy("series_id").agg(
        F.sum("guess").alias("all_guesses"), F.count("*").alias("seasons")
    )
    estimate = F.col("guess")
    other_seasons_avg = F.try_divide(
        F.col("all_guesses") - estimate, F.col("seasons") - 1
    )
    deficit = F.greatest(F.floor(other_seasons_avg - estimate), F.lit(0))
    bit_length = F.length(F.bin(deficit))
    return join_skewed(estimates, series_totals, "series_id").select(
        *SEASON_KEYS,
        "held_episodes",
        "guess",
        F.greatest(F.col("far_last") - offset - estimate, F.lit(0)).alias("beyond"),
        _classify_outliers().alias("far_kind"),
        (deficit - deficit % F.pow(2, bit_length - 4)).cast("bigint").alias("deficit"),
        bit_length.alias("deficit_bits"),
        (estimate > count).alias("has_holes"),
        "is_airing",
    )


def _max_plausible_span(count: Column) -> Column:
    """Return the widest plausible range of episode numbers for ``count`` episodes."""
    return 3 * count + 20


def _classify_outliers() -> Column:
    first, last, count, season = map(
        F.col, ("far_first", "far_last", "far_count", "season")
    )
    return (
        F.when(
            (F.floor(first / 100) == season) & (F.floor(last / 100) == season), "coded"
        )
        .when((count < 3) | (last - first >= _max_plausible_span(count)), "stray")
        .when(season == 1, "opening run")
        .otherwise("run")
    )


def length_errors(held_out: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the estimate and, for comparison, of the held count."""
    return held_out.agg(
        F.count("*").alias("seasons"),
        F.avg(F.abs(F.col("estimated_aired") - F.col("aired_count"))).alias("error"),
        F.avg(F.abs(F.col("held_episodes") - F.col("aired_count"))).alias(
            "error_of_held_count"
        ),
    )


def season_length_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate aired counts for seasons missing from the catalog and report the holdout error."""
    tables = Tables(spark, data_dir)
    estimates = estimate_season_lengths(tables.library(), tables.catalog(), as_of)
    published = publish_with_metrics(
        estimates, length_errors, "season_lengths", output_dir
    )
    return published.drop("aired_count")
