"""Streaming jobs that maintain held counts, aired counts and missing episodes per season."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import FEED_END_DATE, SNAPSHOT_DATE
from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null
from seasongap.operators.audit import (
    COVERAGE_COLUMNS,
    is_incomplete,
    join_aired_counts,
    filter_checked,
)
from seasongap.operators.catalog import (
    count_aired,
    has_aired,
    filter_language,
    filter_regular_seasons,
)
from seasongap.operators.episode_sets import (
    build_aired_masks,
    compare_masks,
    build_held_masks,
    collect_missing_numbers,
)
from seasongap.operators.joins import join_null_safe, keep_matching
from seasongap.operators.library import (
    SEASON_KEYS,
    Library,
    cast_keys,
    count_local,
    held_seasons,
    sum_local,
)
from seasongap.plans.updates import get_coverage_table
from seasongap.sources.entries import catalog_entries, library_entries
from seasongap.sources.store import KeyedTable, materialize_lookup_table
from seasongap.sources.tables import Tables
from seasongap.streaming.job import FILES_PER_BATCH, StreamJob


class SeasonCoverage(StreamJob):
    """Adds each batch of scanned episodes to the stored counts of the affected seasons."""

    name = "season_coverage"

    def __init__(
        self,
        seasons: DataFrame,
        shows: DataFrame,
        aired_counts: DataFrame,
        output_dir: str | None,
    ):
        super().__init__(shows.sparkSession, output_dir)
        self._seasons, self._shows = seasons, shows
        self._aired = materialize_lookup_table(aired_counts, SEASON_KEYS)
        self._coverage = get_coverage_table(self.spark, self.folder)

    def update(self, batch_df: DataFrame, version: int) -> None:
        delta_df = materialize(
            count_local(Library(batch_df, self._seasons, self._shows))
        )
        previous_df = self._coverage.matching(delta_df, version - 1)
        totals_df = sum_local(
            delta_df.unionByName(previous_df.select(*delta_df.columns))
        )
        aired_df = self._aired.covering(cast_keys(totals_df))
        self._coverage.merge(join_aired_counts(totals_df, aired_df), version=version)

    def result(self) -> DataFrame:
        checked_df = filter_checked(self._coverage.read())
        return checked_df.select(
            *COVERAGE_COLUMNS, is_incomplete().alias("is_incomplete")
        )


class MissingEpisodes(StreamJob):
    """Applies library changes and recomputes missing episodes for the old and new seasons.

    Entries are keyed by ID. A second table holds their copy counts, bucketed by season, so a batch
    can look up the episodes in its affected seasons without scanning other entries.
    """

    name = "missing_episodes"
    schema = "series_id BIGINT, season INT, missing ARRAY<INT>"
    copy_keys = ("idseason", "season_key", "episode_key")
    copy_schema = "idseason BIGINT, season_key STRING, episode_key STRING, count BIGINT"

    def __init__(
        self, library: Library, catalog: DataFrame, as_of: date, output_dir: str | None
    ):
        super().__init__(catalog.sparkSession, output_dir)
        self._library = library
        self._aired = materialize_lookup_table(
            build_aired_masks(filter_regular_seasons(catalog), as_of), SEASON_KEYS
        )
        self._entries = library_entries(self.folder, library.episodes)
        self._copies = KeyedTable(
            self.spark,
            f"{self.folder}/copies",
            self.copy_schema,
            self.copy_keys,
            ["idseason"],
        )
        self._missing = KeyedTable(
            self.spark, f"{self.folder}/missing", self.schema, SEASON_KEYS
        )
        if self._missing.next_version() == 0:
            self._copies.seed(self._entries.read().groupBy(*self.copy_keys).count())
            self._missing.seed(
                _list_missing(self._aired.read(), build_held_masks(library))
            )

    def update(self, batch_df: DataFrame, version: int) -> None:
        signed_df = self._entries.merge(batch_df, version)
        self._count_copies(signed_df, version)
        affected_df = materialize(held_seasons(self._library.holding(signed_df)))
        series_seasons_df = keep_matching(
            cast_keys(self._library.directory()), affected_df, "series_id"
        )
        held_df = build_held_masks(
            self._library.holding(self._copies.matching(series_seasons_df, version))
        )
        missing_df = _list_missing(self._aired.covering(affected_df), held_df)
        self._missing.merge(
            affected_df.join(missing_df, SEASON_KEYS, "left"),
            F.col("missing").isNull(),
            version,
        )

    def result(self) -> DataFrame:
        return self._missing.read()

    def _count_copies(self, signed_df: DataFrame, version: int) -> None:
        delta_df = signed_df.groupBy(*self.copy_keys).agg(F.sum("sign").alias("count"))
        stored_df = self._copies.covering(signed_df, version - 1)
        previous_df = join_null_safe(stored_df, delta_df, self.copy_keys, "left_semi")
        totals_df = (
            delta_df.unionByName(previous_df)
            .groupBy(*self.copy_keys)
            .agg(F.sum("count").alias("count"))
        )
        self._copies.merge(totals_df, F.col("count") == 0, version)


def _list_missing(aired_df: DataFrame, held_df: DataFrame) -> DataFrame:
    incomplete_df = keep_matching(
        compare_masks(aired_df, held_df).filter("lacking != 0"), held_df, SEASON_KEYS
    )
    return incomplete_df.groupBy(*SEASON_KEYS).agg(
        collect_missing_numbers().alias("missing")
    )


class AiredCounts(StreamJob):
    """Applies catalog changes, decrementing each old season's counts and incrementing the new."""

    name = "aired_counts"
    schema = "series_id BIGINT, season INT, listed_count BIGINT, aired_count BIGINT"

    def __init__(self, all_languages: DataFrame, as_of: date, output_dir: str | None):
        super().__init__(all_languages.sparkSession, output_dir)
        self._as_of = as_of
        self._entries = catalog_entries(self.folder, all_languages)
        self._counts = KeyedTable(
            self.spark, f"{self.folder}/counts", self.schema, SEASON_KEYS
        )
        self._counts.seed(self._count(all_languages.withColumn("sign", F.lit(1))))

    def update(self, batch_df: DataFrame, version: int) -> None:
        delta_df = self._count(self._entries.merge(batch_df, version))
        previous_df = self._counts.matching(delta_df, version - 1)
        totals_df = (
            delta_df.unionByName(previous_df)
            .groupBy(*SEASON_KEYS)
            .agg(*(F.sum(name).alias(name) for name in ("listed_count", "aired_count")))
        )
        self._counts.merge(totals_df, F.col("listed_count") == 0, version)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _count(self, signed_df: DataFrame) -> DataFrame:
        aired_delta = F.when(has_aired(self._as_of), F.col("sign")).otherwise(0)
        return (
            filter_language(signed_df)
            .filter(all_not_null("season"))
            .groupBy(*SEASON_KEYS)
            .agg(
                F.sum("sign").alias("listed_count"),
                F.sum(aired_delta).alias("aired_count"),
            )
        )


def stream_season_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain held versus aired counts per season while streaming the initial library scan."""
    tables = Tables(spark, data_dir)
    seasons = tables.library_table("seasons")
    shows = tables.library_table("tvshow")
    job = SeasonCoverage(
        seasons, shows, count_aired(tables.catalog(), as_of), output_dir
    )
    return job.catch_up(tables.stream("episodeview", files_per_batch))


def stream_missing_episodes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_END_DATE,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each held season's missing episodes as entries are added, moved or removed."""
    tables = Tables(spark, data_dir)
    job = MissingEpisodes(tables.library(), tables.catalog(), as_of, output_dir)
    return job.catch_up(tables.stream("library_changes", files_per_batch))


def stream_aired_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_END_DATE,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain listed and aired counts per season from the catalog's change feed."""
    tables = Tables(spark, data_dir)
    job = AiredCounts(tables.read("catalog_episodes"), as_of, output_dir)
    return job.catch_up(tables.stream("catalog_changes", files_per_batch))
