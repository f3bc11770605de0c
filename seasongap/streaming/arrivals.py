"""Streaming jobs for episode arrivals: gap-filled alerts and listing-to-arrival latency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null
from seasongap.functions.times import to_interval
from seasongap.operators.catalog import filter_language
from seasongap.operators.changes import is_addition, is_removal
from seasongap.operators.episode_sets import build_held_masks, find_missing_episodes
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import (
    EPISODE_KEYS,
    Library,
    cast_keys,
    held_episodes,
    join_seasons,
    join_shows,
)
from seasongap.operators.ordered import min_after, time_chunk, with_running_aggregates
from seasongap.sources.store import KeyedTable, materialize_lookup_table
from seasongap.sources.tables import Tables
from seasongap.streaming.job import FILES_PER_BATCH, StreamJob

ARRIVAL_DEADLINE = timedelta(weeks=2)


class GapFilledAlerts(StreamJob):
    """Stores one alert per filled gap, updating it if an earlier change arrives out of order."""

    name = "gap_filled_alerts"
    schema = """
        series_id BIGINT, season INT, episode INT, change_id BIGINT, days_outstanding INT,
        changed_at TIMESTAMP_NTZ
    """

    def __init__(
        self, library: Library, catalog: DataFrame, as_of: date, output_dir: str | None
    ):
        super().__init__(catalog.sparkSession, output_dir)
        self._library = library
        self._gaps = materialize_lookup_table(
            find_missing_episodes(catalog, build_held_masks(library), as_of),
            EPISODE_KEYS,
        )
        self._alerts = KeyedTable(
            self.spark, f"{self.folder}/alerts", self.schema, EPISODE_KEYS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~is_removal())

    def update(self, batch_df: DataFrame, version: int) -> None:
        sort_key = F.struct("changed_at", "change_id")
        arrivals_df = (
            held_episodes(
                self._library.holding(batch_df), F.min(sort_key).alias("first")
            )
            .groupBy(*EPISODE_KEYS)
            .agg(F.min("first").alias("first"))
        )
        filled_df = arrivals_df.join(self._gaps.covering(arrivals_df), EPISODE_KEYS)
        alerts_df = self._alerts.covering(arrivals_df, version - 1)
        joined_df = filled_df.join(
            alerts_df.select(*EPISODE_KEYS, sort_key.alias("announced")),
            EPISODE_KEYS,
            "left",
        )
        upserts_df = joined_df.filter("announced IS NULL OR first < announced")
        days_outstanding = F.datediff("first.changed_at", "first_aired")
        self._alerts.merge(
            upserts_df.select(
                *EPISODE_KEYS, "first.*", days_outstanding.alias("days_outstanding")
            ),
            version=version,
        )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("changed_at")


class ListingToArrival(StreamJob):
    """Matches each new catalog listing to the episode's next arrival within the deadline.

    A stream-stream join would pair every listing with every copy, and would need a watermark to
    emit unmatched listings. Instead, both event types are stored, and matches are recomputed in
    event-time order for the episodes affected by each batch.
    """

    name = "listing_to_arrival"
    event_schema = """
        is_arrival BOOLEAN, change_id BIGINT, series_id BIGINT, season INT, episode INT,
        changed_at TIMESTAMP_NTZ
    """
    match_schema = """
        listing_id BIGINT, series_id BIGINT, season INT, episode INT,
        arrival_id BIGINT, wait_seconds BIGINT
    """

    def __init__(self, seasons: DataFrame, shows: DataFrame, output_dir: str | None):
        super().__init__(shows.sparkSession, output_dir)
        self._series = cast_keys(join_shows(seasons, shows)).select(
            "idseason", "series_id"
        )
        event_keys = ["is_arrival", "change_id"]
        self._events = KeyedTable(
            self.spark,
            f"{self.folder}/events",
            self.event_schema,
            event_keys,
            lookup=EPISODE_KEYS,
        )
        self._matches = KeyedTable(
            self.spark, f"{self.folder}/matches", self.match_schema, ["listing_id"]
        )

    @staticmethod
    def events(catalog_changes: DataFrame, library_changes: DataFrame) -> DataFrame:
        """Union the additions from both change feeds into this job's input stream."""
        common_cols = ["change_id", "season", "episode", "changed_at"]
        listings_df = filter_language(catalog_changes.filter(is_addition())).select(
            *common_cols, "series_id", F.lit(False).alias("is_arrival")
        )
        arrivals_df = cast_keys(library_changes.filter(is_addition())).select(
            *common_cols, "idseason", F.lit(True).alias("is_arrival")
        )
        events_df = listings_df.unionByName(arrivals_df, allowMissingColumns=True)
        return events_df.filter(all_not_null("season", "episode"))

    def update(self, batch_df: DataFrame, version: int) -> None:
        deduped_df = batch_df.distinct()
        arrivals_df = join_seasons(
            deduped_df.filter("is_arrival").drop("series_id"), self._series
        )
        events_df = materialize(
            deduped_df.filter("NOT is_arrival")
            .unionByName(arrivals_df)
            .filter(all_not_null("series_id"))
        )
        self._events.merge(events_df, version=version)
        history_df = self._events.matching(events_df, version)
        self._matches.merge(_match_listings(history_df), version=version)

    def result(self) -> DataFrame:
        return self._matches.read()


def _match_listings(events_df: DataFrame) -> DataFrame:
    join_keys = [*EPISODE_KEYS, "changed_at"]
    event_times_df = events_df.groupBy(*join_keys).agg(
        F.min(F.when(F.col("is_arrival"), F.col("change_id"))).alias("change_id")
    )
    arrival = F.when(all_not_null("change_id"), F.struct("changed_at", "change_id"))
    next_arrivals_df = with_running_aggregates(
        event_times_df,
        EPISODE_KEYS,
        "changed_at",
        time_chunk("changed_at"),
        later=min_after(arrival),
    ).select(*join_keys, F.coalesce(arrival, "later").alias("next"))
    listings_df = join_skewed(
        events_df.filter("NOT is_arrival"), next_arrivals_df, join_keys
    )
    wait_time = F.col("next.changed_at") - F.col("changed_at")
    is_within_deadline = wait_time <= to_interval(ARRIVAL_DEADLINE)
    return listings_df.select(
        F.col("change_id").alias("listing_id"),
        *EPISODE_KEYS,
        F.when(is_within_deadline, F.col("next.change_id")).alias("arrival_id"),
        F.when(is_within_deadline, wait_time.cast("bigint")).alias("wait_seconds"),
    )


def stream_gap_filled_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per missing episode that arrives, with the number of days outstanding."""
    tables = Tables(spark, data_dir)
    job = GapFilledAlerts(tables.library(), tables.catalog(), as_of, output_dir)
    return job.catch_up(tables.stream("library_changes", files_per_batch))


def stream_listing_to_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match new listings to arrivals, leaving the arrival null if none occurs within two weeks."""
    tables = Tables(spark, data_dir)
    seasons = tables.library_table("seasons")
    shows = tables.library_table("tvshow")
    events_df = ListingToArrival.events(
        tables.stream("catalog_changes", files_per_batch),
        tables.stream("library_changes", files_per_batch),
    )
    return ListingToArrival(seasons, shows, output_dir).catch_up(events_df)
