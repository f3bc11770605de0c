"""Check that merge and stream results are unaffected by batching, order, replays and failures."""

from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from seasongap.folders import Folder
from seasongap.plans import updates
from seasongap.plans.schedule import read_audit_history, run_scheduled_audit
from seasongap.registry import get_all_jobs
from seasongap.sources import store
from seasongap.sources.store import VersionedFolder
from seasongap.sources.tables import Tables
from seasongap.statements import load_statement
from seasongap.streaming.activity import LibraryActivity
from tests.awkward import generate_edge_case_tables
from tests.shelf import SeasonSpec, build_sample_tables
from tests.support import bag, read_files_recursively, run_sql, write_rows, write_tables

JOBS = get_all_jobs()
TABLES = generate_edge_case_tables(seed=1)

# Maps each streaming job to its source tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_season_coverage": (["episodeview"], "coverage"),
    "stream_missing_episodes": (["library_changes"], "missing"),
    "stream_aired_counts": (["catalog_changes"], "counts"),
    "stream_gap_filled_alerts": (["library_changes"], "alerts"),
    "stream_library_activity": (["library_changes"], "hours"),
    "stream_import_sessions": (["library_changes"], "sessions"),
    "stream_listing_to_arrival": (["catalog_changes", "library_changes"], "matches"),
}


class FeedSimulator:
    """Write the edge-case tables, delivering ``feeds`` in three batches out of event-time order."""

    def __init__(self, folder, feeds):
        self.data_dir = write_tables(folder, **(TABLES | dict.fromkeys(feeds)))
        self._folder = folder
        self._feeds = feeds
        self._parts = count()

    def deliver_next(self):
        part = next(self._parts)
        for feed in self._feeds:
            path = self._folder / f"{feed}.parquet" / f"part-{part}.parquet"
            write_rows(path, feed, TABLES[feed][part::3])


@contextmanager
def stopped_before_committing(table: str):
    """Inject a failure after the table's next version is written but before it is committed."""
    original_touch = Folder.touch

    def fail_on_commit(folder, name):
        if folder.path.endswith(f"/{table}") and "changes" in name:
            raise InterruptedError("stopped by the test")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "touch", fail_on_commit)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_data_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    # Lower the thresholds so that even these small tables are bucketed and compacted.
    monkeypatch.setattr(store, "BUCKET_BYTES", 1200)
    monkeypatch.setattr(store, "MERGES_PER_COMPACTION", 2)
    feeds, last_table = STREAMS[name]
    simulator = FeedSimulator(tmp_path / "in", feeds)

    def run_stream():
        return JOBS[name](
            spark, simulator.data_dir, output_dir=str(tmp_path), files_per_batch=1
        )

    simulator.deliver_next()
    run_stream()
    simulator.deliver_next()
    with stopped_before_committing(last_table):
        run_stream()
    simulator.deliver_next()

    assert bag(run_stream().collect()) == bag(
        run_sql(awkward_dir, load_statement(name))
    )


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    simulator = FeedSimulator(tmp_path / "in", ["library_changes"])
    simulator.deliver_next()
    job = LibraryActivity(spark, str(tmp_path))

    query = job.start(
        Tables(spark, simulator.data_dir).stream("library_changes", 9), "1 second"
    )
    try:
        for _ in range(2):
            simulator.deliver_next()
            query.processAllAvailable()
    finally:
        query.stop()

    expected = run_sql(awkward_dir, load_statement("stream_library_activity"))
    assert bag(job.result().collect()) == bag(expected)


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [
        ("library_change_merge", "library_changes", "library_entries"),
        ("catalog_change_merge", "catalog_changes", "catalog_entries"),
    ],
)
def test_merge_handles_out_of_order_changes_replays_and_failure(
    spark, awkward_dir, tmp_path, name, feed, table
):
    changes = sorted(
        TABLES[feed], key=lambda row: (row["changed_at"], row["change_id"])
    )
    older_dir = write_tables(
        tmp_path / "older", **(TABLES | {feed: changes[: len(changes) // 2]})
    )
    newer_dir = write_tables(
        tmp_path / "newer", **(TABLES | {feed: changes[len(changes) // 2 :]})
    )
    expected = bag(run_sql(awkward_dir, load_statement(name)))

    def run_merge(data_dir):
        return bag(JOBS[name](spark, data_dir, output_dir=str(tmp_path)).collect())

    run_merge(newer_dir)
    with stopped_before_committing(table):
        run_merge(older_dir)

    assert run_merge(older_dir) == expected
    assert run_merge(awkward_dir) == expected


def test_refresh_is_incremental_restartable_and_idempotent(spark, sample_dir, tmp_path):
    expected = bag(run_sql(sample_dir, load_statement("incremental_coverage_refresh")))

    def run_refresh():
        result = updates.incremental_coverage_refresh(
            spark, sample_dir, output_dir=str(tmp_path)
        )
        return bag(result.collect())

    with stopped_before_committing("coverage"):
        run_refresh()

    assert run_refresh() == expected
    assert run_refresh() == expected
    snapshot, delta, _ = VersionedFolder(spark, tmp_path / "coverage").live()
    recounted_df = spark.read.parquet(delta.path).filter(~F.col("_removed"))
    assert recounted_df.count() < 0.7 * spark.read.parquet(snapshot.path).count()


def test_scheduled_audit_tracks_streaks_and_is_restartable_and_idempotent(
    spark, tmp_path
):
    output_dir = tmp_path / "out"

    def run_audit(month: int, *episodes: int) -> None:
        seasons = [SeasonSpec(None, "101", "1", list(episodes), "PPP")]
        tables = Tables(
            spark,
            write_tables(
                tmp_path / f"in{len(episodes)}", **build_sample_tables(seasons)
            ),
        )
        run_scheduled_audit(
            tables.library(), tables.catalog(), output_dir, date(2021, month, 1)
        )

    run_audit(1, 1)
    run_audit(2, 1, 2, 3)
    run_audit(3, 1)
    with stopped_before_committing("history"):
        run_audit(5, 1, 2)
    run_audit(5, 1, 2)
    expected_files = read_files_recursively(output_dir)
    run_audit(3, 1, 2)
    with pytest.raises(ValueError, match="already has a run after"):
        run_audit(4, 1)

    assert read_files_recursively(output_dir) == expected_files
    assert expected_files[output_dir / "incomplete_tv_shows.csv"].splitlines()[1:] == [
        b",1 (2/3),[3]"
    ]
    history = read_audit_history(spark, output_dir).collect()
    findings = sorted(
        (row.audit_date.month, row.missing, row.reported_since.month) for row in history
    )
    assert findings == [(1, "[2, 3]", 1), (3, "[2, 3]", 3), (5, "[3]", 3)]
