"""Approximate statistics computed from sketches and samples."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasongap.folders import materialize_with_metrics
from seasongap.functions.parsing import all_not_null
from seasongap.operators.audit import is_incomplete
from seasongap.operators.catalog import get_dated_episodes, filter_aired
from seasongap.operators.library import (
    EPISODE_KEYS,
    Library,
    cast_keys,
    held_episodes,
    filter_valid_series_ids,
)
from seasongap.operators.ordered import with_row_numbers

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def estimate_library_growth(library: Library) -> DataFrame:
    """Return cumulative row counts and approximate distinct episode and series counts by month."""
    rows = filter_valid_series_ids(cast_keys(library.rows())).filter(
        all_not_null(*EPISODE_KEYS, "dateadded")
    )
    monthly = rows.groupBy(F.trunc("dateadded", "month").alias("month_start")).agg(
        F.count("*").alias("added"),
        F.hll_sketch_agg(F.xxhash64(*EPISODE_KEYS), SKETCH_BITS).alias("episodes"),
        F.hll_sketch_agg("series_id", SKETCH_BITS).alias("series"),
    )
    # An unpartitioned window is safe here: there is one row per month regardless of library size.
    cumulative_window = Window.orderBy("month_start")
    return monthly.select(
        "month_start",
        F.sum("added").over(cumulative_window).alias("held_rows"),
        F.hll_sketch_estimate(
            F.hll_union_agg("episodes").over(cumulative_window)
        ).alias("distinct_episodes"),
        F.hll_sketch_estimate(F.hll_union_agg("series").over(cumulative_window)).alias(
            "distinct_series"
        ),
    )


def estimate_acquisition_delays(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Estimate p50, p90 and p99 days from airing until an episode was first added, per air year."""
    first_added = (
        held_episodes(library, F.min("dateadded").alias("arrived"))
        .filter(all_not_null("arrived"))
        .groupBy(*EPISODE_KEYS)
        .agg(F.min("arrived").alias("arrived"))
    )
    levels = (50, 90, 99)
    percentiles = F.percentile_approx(
        F.datediff("arrived", "first_aired"),
        [level / 100 for level in levels],
        PERCENTILE_ACCURACY,
    )
    return (
        first_added.join(get_dated_episodes(filter_aired(catalog, as_of)), EPISODE_KEYS)
        .groupBy(F.year("first_aired").alias("air_year"))
        .agg(
            F.count("*").alias("episode_count"),
            *(
                percentiles[index].alias(f"p{level}_days")
                for index, level in enumerate(levels)
            ),
        )
    )


def sample_incomplete_share(
    coverage: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the share of incomplete seasons by sampling one in ``sampling_factor`` series.

    The sample size is rounded up. Selecting the series with the lowest hashes makes the size exact
    and the sample deterministic regardless of partitioning.
    """
    per_series = coverage.groupBy("series_id").agg(
        F.count("*").alias("seasons"), F.count_if(is_incomplete()).alias("incomplete")
    )
    series, metrics = materialize_with_metrics(per_series, count=F.count("*"))
    hash_ordered = series.orderBy(F.xxhash64("series_id", F.lit(seed)), "series_id")
    sample = with_row_numbers(hash_ordered, "draw").filter(
        (F.col("draw") - 1) * sampling_factor < metrics["count"]
    )
    return sample.agg(
        F.lit(metrics["count"]).cast("bigint").alias("series_count"),
        F.count("*").alias("sampled_series"),
        F.try_divide(F.sum("incomplete"), F.sum("seasons")).alias("incomplete_share"),
    )
