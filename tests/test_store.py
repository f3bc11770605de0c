"""Test result storage: atomic writes, merges, idempotent replays and compaction."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seasongap.folders import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from seasongap.plans import catalogs, inventory, reports, updates, wants
from seasongap.sources import store
from seasongap.sources.store import KeyedTable, VersionedFolder, publish, read_published
from tests.support import bag, read_rows

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path, SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_failed_write_preserves_previous_result_and_can_be_retried(spark, tmp_path):
    publish(spark.range(3), tmp_path)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        publish(
            spark.range(5).filter(F.assert_true(F.col("id") < 4, "stopped").isNull()),
            tmp_path,
        )

    assert read_published(spark, tmp_path).count() == 3
    publish(spark.range(5), tmp_path)
    assert read_published(spark, tmp_path).count() == 5


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path)

    publish(spark.range(3), tmp_path)

    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_merge_upserts_and_deletes_all_rows_for_a_key(table, rows):
    table.seed(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("kept", 0)))
    table.merge(rows(("a", 5), (None, 6), ("c", 7), ("c", 8)))
    table.merge(
        rows(("b", None), (None, None), ("a", 9)), removed=F.col("value").isNull()
    )

    assert bag(table.read().collect()) == bag(
        [("a", 9), ("c", 7), ("c", 8), ("kept", 0)]
    )
    assert (None, 6) in table.read(version=1).collect()


def test_merge_and_seed_skip_committed_versions(table, rows):
    table.merge(rows(("a", 1)), version=1)
    table.merge(rows(("a", 2)), version=1)
    table.seed(rows(("b", 3)))

    assert table.read().collect() == [("a", 1)]
    assert table.read(version=0).isEmpty()


def test_compaction_preserves_rows_and_earlier_versions(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGES_PER_COMPACTION", 2)
    table.seed(rows(("a", 0), ("b", 0)))
    table.merge(rows(("b", 0)), removed=True)
    table.merge(rows(("c", 2)))
    table.merge(rows(("a", 3)))

    versions = VersionedFolder(spark, tmp_path).live()
    assert [(version.number, version.is_full) for version in versions] == [
        (2, True),
        (3, False),
    ]
    assert bag(table.read().collect()) == bag([("a", 3), ("c", 2)])
    assert table.read(version=1).collect() == [("a", 0)]


def test_large_table_reads_and_compacts_only_affected_buckets(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(store, "MERGES_PER_COMPACTION", 2)
    table.seed(
        spark.range(5000).selectExpr(
            "nullif(string(id), '0') AS key", "int(id) AS value"
        )
    )
    initial_files = set(table.read().inputFiles())

    table.merge(rows(("7", -7)))
    matched_df = table.matching(rows(("7", 0), (None, 0)))
    assert bag(matched_df.collect()) == bag([("7", -7), (None, 0)])
    assert len(matched_df.inputFiles()) <= 3 and len(initial_files) > 12

    table.merge(rows(("8", 0)), removed=True)
    assert len(VersionedFolder(spark, tmp_path).live()) == 1
    assert 1 <= len(set(table.read().inputFiles()) - initial_files) <= 2
    assert sorted(row.value for row in table.read().collect()) == [
        -7,
        *range(7),
        *range(9, 5000),
    ]


def test_bucket_count_grows_with_table_size(spark, table, rows, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_BYTES", 3000)
    table.merge(rows(("first", -1)))
    table.merge(spark.range(5000).selectExpr("string(id) AS key", "int(id) AS value"))

    matched_df = table.matching(rows(("first", 0)))

    assert matched_df.collect() == [("first", -1)] and len(matched_df.inputFiles()) == 1
    assert table.read().count() == 5001 and table.merged_since(1).count() == 5000


def test_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint(spark)
    first_df = checkpoint.store(spark.range(3))

    second_df = checkpoint.store(first_df.union(first_df))

    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())
    assert second_df.count() == 6


def test_materialize_writes_under_checkpoint_root(spark):
    root = Path(urlparse(get_checkpoint_root(spark)).path)

    files = materialize(spark.range(3)).inputFiles()

    assert files and all(root in Path(urlparse(file).path).parents for file in files)


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = materialize(outer_df).inputFiles()

    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("job", "stored_as"),
    [
        (reports.audit_rejects, "rejects"),
        (wants.wanted_episodes, "wanted_episodes"),
        (catalogs.catalog_tree_load, "flat_catalog"),
        (updates.air_date_history, "air_date_history"),
    ],
)
def test_job_overwrites_published_result(spark, awkward_dir, tmp_path, job, stored_as):
    publish(spark.range(3), tmp_path / stored_as)

    result = job(spark, awkward_dir, output_dir=str(tmp_path)).collect()

    assert result and bag(read_published(spark, tmp_path / stored_as).collect()) == bag(
        result
    )


def test_typed_load_quarantines_invalid_entries(spark, awkward_dir, tmp_path):
    entries = inventory.typed_library_load(spark, awkward_dir, str(tmp_path)).collect()

    valid_rows = read_published(spark, tmp_path / "typed_library").collect()
    invalid_rows = read_published(spark, tmp_path / "library_quarantine").collect()
    source_by_id = {
        row["idepisode"]: row for row in read_rows(awkward_dir, "episodeview")
    }
    assert bag(valid_rows) == bag(entry[:-1] for entry in entries if not entry.fault)
    assert bag(row[:8] for row in invalid_rows) == bag(
        entry for entry in entries if entry.fault
    )
    assert all(
        row.episode_key == source_by_id[row.idepisode]["c13"] for row in invalid_rows
    )


def test_listing_files_are_ordered_by_line_number(
    spark, awkward_dir, tmp_path, many_partitions
):
    row_count = inventory.held_episode_listing(
        spark, awkward_dir, str(tmp_path)
    ).count()

    files = sorted(tmp_path.glob("listing/*/*.parquet"))
    line_numbers = [
        n for file in files for n in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert len(files) > 1 and line_numbers == list(range(1, row_count + 1))
