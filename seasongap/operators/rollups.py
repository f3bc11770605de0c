"""Aggregate completeness metrics by title, network and genre, age, and month."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasongap.functions import masks
from seasongap.operators.audit import filter_incomplete, is_incomplete
from seasongap.operators.catalog import filter_aired, filter_regular_seasons
from seasongap.operators.episode_sets import (
    build_aired_masks,
    build_catalog_masks,
    compare_masks,
    build_held_masks,
    filter_collected_series,
)
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import (
    SEASON_KEYS,
    TITLE_SEASON_KEYS,
    Library,
    cast_keys,
)

# Backlog age bands, mapped to their inclusive lower bound in days.
AGE_BANDS = {"1-7": 1, "8-30": 8, "31-365": 31, "366+": 366}


def shortfall() -> Column:
    """Return aired count minus local count, floored at zero so a surplus never offsets a gap."""
    return F.greatest(F.col("aired_count") - F.col("local_count"), F.lit(0))


def compute_completeness_by_title(coverage: DataFrame) -> DataFrame:
    """Return checked and incomplete season counts and the episode completeness ratio per title."""
    title_totals = coverage.groupBy("title").agg(
        F.count("*").alias("checked_seasons"),
        F.count_if(is_incomplete()).alias("incomplete_seasons"),
        F.sum("aired_count").alias("aired_total"),
        F.sum(shortfall()).alias("shortfall"),
    )
    return title_totals.withColumn(
        "completeness", 1 - F.try_divide("shortfall", "aired_total")
    )


def rank_incomplete_seasons(coverage: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the ``top_n`` incomplete seasons by smallest shortfall, with longer seasons first on ties."""
    sort_keys = ["shortfall", F.desc("aired_count"), "title", "season_key"]
    seasons = filter_incomplete(coverage).withColumn("shortfall", shortfall())
    top_seasons = seasons.orderBy(*sort_keys).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return top_seasons.select(
        rank.alias("place"), *TITLE_SEASON_KEYS, "aired_count", "shortfall"
    )


def compute_completeness_by_network_genre(
    library: Library, catalog: DataFrame, series: DataFrame, as_of: date
) -> DataFrame:
    """Count aired and missing episodes of library series by network and genre, with all subtotals.

    A cube over exploded genres would count a series once per genre in the network subtotals and
    the grand total, so only the row for its first genre contributes to those.
    """
    held_masks = build_held_masks(library)
    series_totals = (
        compare_masks(
            build_aired_masks(filter_regular_seasons(catalog), as_of), held_masks
        )
        .groupBy("series_id")
        .agg(*(masks.count_numbers(name).alias(name) for name in ("aired", "lacking")))
    )
    dimensions = series.select("series_id", "network", "genres")
    by_genre = (
        filter_collected_series(series_totals, held_masks)
        .join(dimensions, "series_id", "left")
        .select(
            "*", F.posexplode_outer(F.array_distinct("genres")).alias("place", "genre")
        )
    )
    with_genre = ["network_genre", "genre"]
    without_genre = ["network", "total"]
    breakdowns = F.when(F.col("place") > 0, F.lit(with_genre)).otherwise(
        F.lit(with_genre + without_genre)
    )
    breakdown = F.col("breakdown")
    group_cols = [
        F.when(breakdown.contains(dim), F.col(dim)).alias(dim)
        for dim in ("network", "genre")
    ]
    return (
        by_genre.withColumn("breakdown", F.explode(breakdowns))
        .groupBy("breakdown", *group_cols)
        .agg(
            F.count("*").alias("series_count"),
            F.sum("aired").alias("aired_episodes"),
            F.sum("lacking").alias("missing_episodes"),
        )
    )


def compute_backlog_by_age(
    library: Library, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Count aired and missing episodes of library series, banded by days since airing."""
    held_masks = build_held_masks(library)
    age_days = F.datediff(F.lit(as_of), "first_aired")
    age_filters = {f"reached_{days}": age_days >= days for days in AGE_BANDS.values()}
    aired_masks = build_catalog_masks(
        filter_regular_seasons(filter_aired(catalog, as_of)), "aired", **age_filters
    )
    # Assign each episode to the oldest band whose threshold its earliest air date meets.
    threshold_masks = [*map(F.col, age_filters), F.lit(0)]
    bands = []
    for band, (current_mask, older_mask) in zip(AGE_BANDS, pairwise(threshold_masks)):
        band_mask = masks.without(current_mask, older_mask)
        missing_count = masks.count_numbers(band_mask.bitwiseAND(F.col("lacking")))
        bands.append(
            F.struct(F.lit(band), masks.count_numbers(band_mask), missing_count)
        )
    per_series = (
        compare_masks(aired_masks, held_masks)
        .groupBy("series_id")
        .agg(F.array(*bands).alias("bands"))
    )
    return (
        filter_collected_series(per_series, held_masks)
        .select(F.inline("bands").alias("age_band", "aired", "lacking"))
        .filter("aired > 0")
        .groupBy("age_band")
        .agg(
            F.sum("aired").alias("aired_episodes"),
            F.sum("lacking").alias("missing_episodes"),
            F.count_if(F.col("lacking") > 0).alias("affected_series"),
        )
    )


def compute_monthly_history(
    library: Library, catalog: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Return audit totals on the first day of each of the last ``months`` months up to ``as_of``.

    Both tables are scanned once and pre-aggregated by the month in which each row takes effect,
    so only seasons, not episodes, are exploded per month.
    """
    start_date = F.add_months(F.lit(as_of.replace(day=1)), 1 - months)

    def get_next_month_index(day: Column) -> Column:
        return (
            (F.year(day) - F.year(start_date)) * 12
            + F.month(day)
            - F.month(start_date)
            + 1
        )

    effective_month = F.greatest(get_next_month_index(F.col("dateadded")), F.lit(0))
    additions = library.episodes.groupBy(
        "idseason", "season_key", effective_month.alias("since")
    ).count()
    monthly_deltas = (
        library.with_show(additions.filter(F.col("since") < months))
        .groupBy(*TITLE_SEASON_KEYS, "since")
        .agg(F.sum("count").alias("added"), F.min("series_key").alias("least_key"))
    )
    season_window = Window.partitionBy(*TITLE_SEASON_KEYS).orderBy("since")
    validity_intervals = monthly_deltas.select(
        "season_key",
        "since",
        F.lead("since", default=months).over(season_window).alias("until"),
        F.sum("added").over(season_window).alias("local_count"),
        F.min("least_key").over(season_window).alias("series_key"),
    )
    aired_by_month = [
        F.count_if(F.col("aired_from") <= month) for month in range(months)
    ]
    aired_counts = (
        filter_regular_seasons(catalog)
        .withColumn("aired_from", get_next_month_index(F.col("first_aired")))
        .groupBy(*SEASON_KEYS)
        .agg(F.array(*aired_by_month).alias("aired_by_month"))
    )
    totals = (
        cast_keys(validity_intervals)
        .transform(join_skewed, aired_counts, SEASON_KEYS)
        .withColumn("month", F.explode(F.sequence("since", F.col("until") - 1)))
        .withColumn("aired_count", F.get("aired_by_month", "month"))
        .groupBy("month")
        .agg(
            F.count("*").alias("checked_seasons"),
            F.count_if(is_incomplete()).alias("incomplete_seasons"),
            F.sum(shortfall()).alias("shortfall"),
        )
    )
    month_indexes = catalog.sparkSession.range(0, months, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
    date_spine = month_indexes.withColumn(
        "audit_date", F.add_months(start_date, "month")
    )
    return date_spine.join(totals, "month", "left").drop("month").fillna(0)
