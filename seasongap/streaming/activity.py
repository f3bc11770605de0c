"""Library activity metrics: hourly change counts and import sessions per show."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null
from seasongap.functions.times import hour_start, to_interval, time_bucket
from seasongap.operators.changes import is_addition
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import join_seasons
from seasongap.operators.ordered import max_before, with_running_aggregates
from seasongap.sources.store import KeyedTable
from seasongap.sources.tables import Tables
from seasongap.streaming.job import FILES_PER_BATCH, StreamJob

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)


class LibraryActivity(StreamJob):
    """Counts distinct changes, distinct entries and late changes per hour and change kind."""

    name = "library_activity"
    keys = ("hour_start", "change_kind")
    schema = """
        hour_start TIMESTAMP_NTZ, change_kind STRING,
        change_count BIGINT, entry_count BIGINT, late_count BIGINT
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self._hours = KeyedTable(spark, f"{self.folder}/hours", self.schema, self.keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Structured Streaming does not support distinct counts. Explode each row into a change ID
        # and an entry ID, then deduplicate and count.
        exploded_df = stream_df.select(
            hour_start(F.col("changed_at")).alias("hour_start"),
            "change_kind",
            (
                F.col("received_at") - F.col("changed_at")
                > to_interval(LATENESS_THRESHOLD)
            ).alias("is_late"),
            F.explode(
                F.create_map(F.lit("change"), "change_id", F.lit("entry"), "idepisode")
            ),
        )
        is_change = F.col("key") == "change"
        return (
            exploded_df.dropDuplicates([*self.keys, "key", "value"])
            .groupBy(*self.keys)
            .agg(
                F.count_if(is_change).alias("change_count"),
                F.count_if(~is_change).alias("entry_count"),
                F.count_if(is_change & F.col("is_late")).alias("late_count"),
            )
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        # Spark commits state only if the batch is consumed, so materialize it even on a replay.
        self._hours.merge(materialize(batch_df, self.spark), version=version)

    def result(self) -> DataFrame:
        return self._hours.read()


class ImportSessions(StreamJob):
    """Sessionizes each show's additions, starting a new session after a gap of over 30 minutes.

    Additions are pre-aggregated into time slots as long as the gap. A slot never spans two
    sessions, so sessions are rebuilt from slots alone: at most 48 per show per day at any volume.
    """

    name = "import_sessions"
    slot_schema = """
        idseason BIGINT, slot BIGINT, idshow BIGINT,
        first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, added BIGINT
    """
    session_schema = """
        idshow BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
        added_count BIGINT, season_count BIGINT
    """

    def __init__(self, seasons: DataFrame, output_dir: str | None):
        super().__init__(seasons.sparkSession, output_dir)
        self._seasons = seasons.filter(all_not_null("idshow"))
        self._slots = KeyedTable(
            self.spark,
            f"{self.folder}/slots",
            self.slot_schema,
            ["idseason", "slot"],
            ["idshow"],
        )
        self._sessions = KeyedTable(
            self.spark, f"{self.folder}/sessions", self.session_schema, ["idshow"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(is_addition() & all_not_null("idseason"))
            .dropDuplicates(["change_id"])
            .groupBy(
                "idseason", time_bucket(F.col("changed_at"), SESSION_GAP).alias("slot")
            )
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
                F.count("*").alias("added"),
            )
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        slots_df = join_seasons(materialize(batch_df, self.spark), self._seasons)
        self._slots.merge(slots_df, version=version)
        history_df = self._slots.matching(slots_df, version)
        self._sessions.merge(_merge_slots_into_sessions(history_df), version=version)

    def result(self) -> DataFrame:
        return self._sessions.read()


def _merge_slots_into_sessions(slots_df: DataFrame) -> DataFrame:
    """Merge each show's slots into sessions, sorting in chunks of 1,024 slots (about 3 weeks)."""
    window_args = (["idshow"], "slot", F.shiftright("slot", 10))
    bounds_df = slots_df.groupBy("idshow", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    is_same_session = F.col("first_at") - F.col("previous") <= to_interval(SESSION_GAP)
    session_start = F.when(is_same_session, None).otherwise(F.col("first_at"))
    lagged_df = materialize(
        with_running_aggregates(
            bounds_df, *window_args, previous=max_before(F.col("last_at"))
        )
    )
    starts_df = with_running_aggregates(
        lagged_df, *window_args, opened=max_before(session_start)
    ).select("idshow", "slot", F.coalesce(session_start, "opened").alias("started_at"))
    return (
        join_skewed(slots_df, starts_df, ["idshow", "slot"])
        .groupBy("idshow", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("added").alias("added_count"),
            F.count_distinct("idseason").alias("season_count"),
        )
    )


def stream_library_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count total and late changes per hour, to show when the library has stopped changing."""
    changes_df = Tables(spark, data_dir).stream("library_changes", files_per_batch)
    return LibraryActivity(spark, output_dir).catch_up(changes_df)


def stream_import_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize episode additions per show, so that a show is re-audited once per session."""
    tables = Tables(spark, data_dir)
    job = ImportSessions(tables.library_table("seasons"), output_dir)
    return job.catch_up(tables.stream("library_changes", files_per_batch))
