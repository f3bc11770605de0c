"""Impute missing air dates in the catalog from neighboring episodes.

A series' cadence is its most common number of days between episodes. Missing dates are
extrapolated at that cadence from the nearest episode with a known date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null
from seasongap.functions.positions import decode_episode, encode_position, decode_season
from seasongap.models.training import is_held_out, publish_with_metrics
from seasongap.operators.catalog import has_aired, filter_regular_seasons
from seasongap.operators.joins import join_skewed
from seasongap.operators.ordered import (
    max_before,
    min_after,
    number_chunk,
    with_running_aggregates,
)
from seasongap.sources.tables import Tables

DEFAULT_CADENCE_DAYS = 7
DAYS_PER_SEASON = 364
TOLERANCE_DAYS = 3


def estimate_air_dates(catalog: DataFrame, as_of: date) -> DataFrame:
    """Estimate the air date of each undated or holdout entry in the regular seasons.

    For holdout entries, ``first_aired`` is the ground truth and is never used as an input.
    """
    is_holdout = F.col("first_aired").isNotNull() & is_held_out("entry_id", one_in=10)
    entries = (
        filter_regular_seasons(catalog)
        .filter(all_not_null("episode"))
        .select(
            "entry_id",
            "series_id",
            "first_aired",
            encode_position(F.col("season"), F.col("episode")).alias("position"),
            is_holdout.alias("is_holdout"),
            F.when(~is_holdout, F.unix_date("first_aired")).alias("day"),
        )
    )
    dated_position = F.when(all_not_null("day"), F.struct("position", "day"))
    schedule = materialize(
        with_running_aggregates(
            entries.groupBy("series_id", "position").agg(F.min("day").alias("day")),
            ["series_id"],
            "position",
            number_chunk("position"),
            previous=max_before(dated_position),
            next=min_after(dated_position),
        )
    )
    interval_days = F.round(
        (F.col("day") - F.col("previous.day")) / _episode_offset("previous")
    )
    cadences = (
        schedule.filter(_season_offset("previous") == 0)
        .groupBy("series_id")
        .agg(
            F.mode(F.when(interval_days >= 0, interval_days), deterministic=True).alias(
                "cadence"
            )
        )
    )
    return (
        entries.filter(F.col("day").isNull())
        .drop("day")
        .transform(join_skewed, schedule, ["series_id", "position"])
        .transform(join_skewed, cadences, "series_id", "left")
        .withColumn(
            "estimated_date",
            _to_clamped_date(F.coalesce("day", _estimate_from_neighbors())),
        )
        .select(
            "entry_id",
            "is_holdout",
            "estimated_date",
            has_aired(as_of, "estimated_date").alias("likely_aired"),
            "first_aired",
        )
    )


def dating_accuracy(held_out: DataFrame) -> DataFrame:
    """Compute the fraction of estimates within ``TOLERANCE_DAYS`` of the actual air date."""
    is_close = F.abs(F.datediff("estimated_date", "first_aired")) <= TOLERANCE_DAYS
    return held_out.agg(
        F.count("*").alias("entries"),
        F.try_divide(F.count_if(is_close), F.count("*")).alias("accuracy"),
    )


def air_date_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute dates for undated episodes, which the audit treats as unaired; report holdout accuracy."""
    estimates = estimate_air_dates(Tables(spark, data_dir).catalog(), as_of)
    published = publish_with_metrics(
        estimates, dating_accuracy, "air_dates", output_dir
    )
    return published.drop("first_aired")


def _season_offset(neighbor: str) -> Column:
    return decode_season(F.col("position")).cast("double") - decode_season(
        F.col(f"{neighbor}.position")
    )


def _episode_offset(neighbor: str) -> Column:
    return decode_episode(F.col("position")).cast("double") - decode_episode(
        F.col(f"{neighbor}.position")
    )


def _estimate_from_neighbors() -> Column:
    """Extrapolate the epoch day from the nearest dated neighbor, preferring the earlier on ties."""
    cadence = F.coalesce("cadence", F.lit(DEFAULT_CADENCE_DAYS))

    def extrapolate_from(neighbor: str) -> Column:
        season_offset = _season_offset(neighbor)
        episode_offset = _episode_offset(neighbor)
        day = (
            F.col(f"{neighbor}.day")
            + season_offset * DAYS_PER_SEASON
            + episode_offset * cadence
        )
        candidate = F.struct(
            F.abs(season_offset),
            F.abs(episode_offset),
            f"{neighbor}.position",
            day.alias("day"),
        )
        return F.when(all_not_null(neighbor), candidate)

    return F.least(extrapolate_from("previous"), extrapolate_from("next"))["day"]


def _to_clamped_date(day: Column) -> Column:
    """Convert an epoch day to a date, clamping out-of-range values from extreme episode numbers."""
    min_day = F.unix_date(F.lit("0001-01-01").cast("date"))
    max_day = F.unix_date(F.lit(date.max))
    clamped = F.when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)
    return F.date_from_unix_date(clamped.cast("int"))
