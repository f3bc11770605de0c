"""Change data capture (CDC): resolve the latest change per entry and build entry history.

A change either upserts an entry with its full new values or deletes it. Changes to the same entry
are resolved last-write-wins by ``changed_at``, with ties going to the highest ``change_id``.
Out-of-order and duplicate deliveries do not affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    time_chunk,
    with_running_aggregates,
)


def is_removal() -> Column:
    return F.col("change_kind") == "remove"


def is_addition() -> Column:
    return F.col("change_kind") == "add"


def filter_active(entries: DataFrame) -> DataFrame:
    """Return the entries that have not been removed."""
    return entries.filter(~F.col("is_removed"))


@dataclass(frozen=True)
class ChangeFeed:
    """A table's change feed, which sets ``values`` by ``key`` and preserves the ``kept`` columns.

    The methods operate on *versioned entries*, which also have the ``changed_at`` and
    ``last_change_id`` of their latest change and an ``is_removed`` flag. Removed entries are
    retained as tombstones so that a late-arriving older change cannot restore them.
    """

    key: str
    values: tuple[str, ...]
    kept: tuple[str, ...] = ()

    def unchanged(self, snapshot: DataFrame) -> DataFrame:
        """Convert snapshot rows to entries with a null version, which any change supersedes."""
        return snapshot.select(
            self.key,
            *self.values,
            *self.kept,
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("bigint").alias("last_change_id"),
            F.lit(False).alias("is_removed"),
        )

    def deciding(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key as a versioned entry."""
        change = F.struct(
            "changed_at",
            F.col("change_id").alias("last_change_id"),
            is_removal().alias("is_removed"),
            *self.values,
        )
        return (
            changes.groupBy(self.key)
            .agg(F.max(change).alias("last"))
            .select(self.key, "last.*")
        )

    def newer(self, latest_changes: DataFrame, stored_entries: DataFrame) -> DataFrame:
        """Return changes newer than the stored entry, attaching that entry as struct ``was``."""
        joined = latest_changes.join(
            stored_entries.select(
                self.key, F.struct(*stored_entries.columns).alias("was")
            ),
            self.key,
            "left",
        )
        version_cols = ("changed_at", "last_change_id")
        is_newer = F.struct(*version_cols) > F.struct(
            *(f"was.{name}" for name in version_cols)
        )
        return joined.filter(is_newer).select(
            "*", *(f"was.{name}" for name in self.kept)
        )

    def apply(self, snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Apply upserts and deletes to a snapshot. Unchanged rows are kept, including duplicates."""
        columns = [self.key, *self.values]
        unchanged_rows = snapshot.select(*columns).join(
            latest_changes, self.key, "left_anti"
        )
        return unchanged_rows.unionByName(
            filter_active(latest_changes).select(*columns)
        )

    def touched(self, snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Return both the snapshot values and the new values of changed entries."""
        old_values = snapshot.join(latest_changes, self.key, "left_semi").select(
            *self.values
        )
        return old_values.unionByName(
            filter_active(latest_changes).select(*self.values)
        )

    def movements(self, newer_changes: DataFrame) -> DataFrame:
        """Convert :meth:`newer` output to deltas: ``sign`` is 1 for new values and -1 for old."""
        additions = filter_active(newer_changes).select(
            *self.values, F.lit(1).alias("sign")
        )
        retractions = filter_active(newer_changes.select("was.*")).select(
            *self.values, F.lit(-1).alias("sign")
        )
        return additions.unionByName(retractions)


LIBRARY_FEED = ChangeFeed("idepisode", ("idseason", "season_key", "episode_key"))
CATALOG_FEED = ChangeFeed(
    "entry_id",
    ("series_id", "lang", "season", "episode", "first_aired"),
    kept=("episode_name",),
)


def diff_library_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and updated library entries with their ``old_`` and new values.

    Duplicate rows of an entry are partially aggregated before the single shuffle.
    """
    value_cols = LIBRARY_FEED.values
    entry = F.struct(*value_cols)
    paired = (
        old.select("idepisode", entry.alias("old"))
        .unionByName(
            new.select("idepisode", entry.alias("new")), allowMissingColumns=True
        )
        .groupBy("idepisode")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    before, after = F.col("old"), F.col("new")
    change_kind = (
        F.when(before.isNull(), "add")
        .when(after.isNull(), "remove")
        .otherwise("update")
    )
    return paired.filter(~before.eqNullSafe(after)).select(
        "idepisode",
        change_kind.alias("change_kind"),
        *(before[name].alias(f"old_{name}") for name in value_cols),
        "new.*",
    )


def build_air_date_periods(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build numbered validity periods (SCD Type 2) for each catalog entry's air date.

    ``valid_from`` is null for a period from the snapshot, and ``valid_to`` is null for an open one.
    Only changed entries are sorted, in hourly chunks to limit skew from heavily edited entries.
    """
    snapshot = catalog.select(
        "entry_id",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.struct(F.lit(True).alias("is_present"), "first_aired").alias("state"),
    )
    changed_ids = changes.select("entry_id").distinct()
    new_state = F.struct(
        (~is_removal()).alias("is_present"),
        F.when(~is_removal(), F.col("first_aired")).alias("first_aired"),
    )
    states = (
        changes.groupBy("entry_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(new_state, "change_id").alias("state"))
        .unionByName(snapshot.join(changed_ids, "entry_id", "left_semi"))
    )
    window_args = (["entry_id"], "valid_from", time_chunk("valid_from"))
    transitions = (
        with_running_aggregates(
            states, *window_args, previous=max_before(F.struct("valid_from", "state"))
        )
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    changed = with_running_aggregates(
        materialize(transitions),
        *window_args,
        valid_to=min_after(F.col("valid_from")),
        earlier=sum_before(F.col("state.is_present").cast("int")),
    )
    unchanged = snapshot.join(changed_ids, "entry_id", "left_anti")
    periods = changed.filter("state.is_present").unionByName(
        unchanged, allowMissingColumns=True
    )
    return periods.select(
        "entry_id",
        (F.zeroifnull("earlier") + 1).cast("int").alias("period_no"),
        "state.first_aired",
        "valid_from",
        "valid_to",
    )
