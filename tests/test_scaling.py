"""Check physical plan properties that determine how jobs scale on large, skewed tables."""

import re
import sqlite3
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize
from seasongap.operators.audit import audit_findings
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import (
    LIBRARY_TABLES,
    Library,
    count_local,
    aggregate_blocks,
)
from seasongap.operators.link_check import check_series_links
from seasongap.operators.refresh import recount_aired, recount_held
from seasongap.operators.sharing import find_missing_across_libraries
from seasongap.plans import inventory, reports, wants
from seasongap.sources.sqlite import scan_sqlite_files
from seasongap.sources.tables import Tables


def executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_library(spark) -> Library:
    """Build a library in which one season has 2,000 copies of each of 100 episodes."""
    episodes = spark.range(200_000).selectExpr(
        "id AS idepisode",
        "id DIV 200000 AS idseason",
        "'1' AS c12",
        "string(id % 100) AS c13",
    )
    seasons = spark.range(2).selectExpr("id AS idseason", "id AS idshow")
    shows = spark.range(2).selectExpr("id AS idshow", "'Bulletin' AS c00", "'7' AS c12")
    return Library.from_tables(episodes, seasons, shows)


@pytest.fixture
def large_table_settings(configure):
    """Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


@pytest.fixture
def scans(spark, large_table_settings, configure):
    """Return a function that lists a table's file scans during the test, including eager jobs."""
    configure({"spark.sql.ui.explainMode": "simple"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_runs() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = status_store.executionsList(
            max(status_store.executionsCount() - 50, 0), 50
        )
        return [runs.apply(n) for n in range(runs.size())]

    prior_ids = {run.executionId() for run in get_recent_runs()}

    def list_scans(table: str) -> list[str]:
        plans = (
            run.physicalPlanDescription()
            for run in get_recent_runs()
            if run.executionId() not in prior_ids
        )
        lines = (
            line
            for plan in plans
            for line in plan.split("== Initial Plan ==")[-1].split("\n")
        )
        return [
            line for line in lines if "FileScan" in line and f"/{table}.parquet" in line
        ]

    return list_scans


@pytest.fixture
def shuffled_rows(spark, large_table_settings):
    """Return a function that runs a job and counts its shuffled rows, including eager steps."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_runs() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = status_store.executionsList(
            max(status_store.executionsCount() - 50, 0), 50
        )
        return {run.executionId(): run for run in map(runs.apply, range(runs.size()))}

    def get_records_written(run) -> int:
        metric_ids = re.findall(
            r"shuffle records written,(\d+)", run.metrics().toString()
        )
        metrics_text = status_store.executionMetrics(run.executionId()).mkString("\n")
        counts = dict(re.findall(r"^(\d+) -> ([\d,]+)$", metrics_text, re.MULTILINE))
        return sum(
            int(counts.get(metric, "0").replace(",", "")) for metric in set(metric_ids)
        )

    def count_shuffled_rows(job) -> int:
        prior_runs = get_recent_runs()
        job().collect()
        return sum(
            get_records_written(run)
            for run_id, run in get_recent_runs().items()
            if run_id not in prior_runs
        )

    return count_shuffled_rows


def make_complete_collection(
    spark, series: int, length: int
) -> tuple[Library, DataFrame]:
    """Build a catalog of single-season series and a library containing all their episodes."""
    catalog = spark.range(series * length, numPartitions=2).selectExpr(
        f"id DIV {length} AS series_id",
        "1 AS season",
        f"int(id % {length} + 1) AS episode",
        "DATE '2020-01-01' AS first_aired",
        "'Part ' || id AS episode_name",
    )
    episodes = catalog.selectExpr(
        f"series_id * {length} + episode AS idepisode",
        "series_id AS idseason",
        "episode_name AS c00",
        "first_aired AS c05",
        "season AS c12",
        "episode AS c13",
    )
    seasons = spark.range(series).selectExpr("id AS idseason", "id AS idshow")
    shows = spark.range(series).selectExpr(
        "id AS idshow", "'Show ' || id AS c00", "id AS c12"
    )
    return Library.from_tables(episodes, seasons, shows), catalog


@pytest.mark.parametrize(
    ("join", "is_split"), [(join_skewed, True), (DataFrame.join, False)]
)
def test_skew_join_against_aggregate_splits_hot_key(
    spark, large_table_settings, join, is_split
):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 60_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )

    plan = executed_plan(join(df, df.groupBy("key").count(), "key"))

    assert ("skew=true" in plan) == is_split


def test_skewed_season_is_spread_across_partitions(
    spark, large_table_settings, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})

    sizes = (
        make_skewed_library(spark)
        .rows()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )

    assert sum(size for _, size in sizes) == 200_000
    assert max(size for _, size in sizes) < 70_000


def test_duplicates_aggregate_to_one_row_per_block(spark):
    blocks = aggregate_blocks(make_skewed_library(spark))

    counts = blocks.select("block", "local_count", F.bit_count("held"))
    assert sorted(counts.collect()) == [(0, 128_000, 64), (1, 72_000, 36)]


def test_coverage_prunes_scans_and_forces_no_broadcast(
    spark, sample_dir, large_table_settings
):
    plan = executed_plan(reports.season_coverage(spark, sample_dir))

    assert "ReadSchema: struct<idseason:bigint,c12:string>" in plan
    assert "EqualTo(lang,en)" in plan
    for node in ("Broadcast", "Cartesian", "Python", "SinglePartition"):
        assert node not in plan


def test_season_lookup_pushes_filters_down_to_scans(spark, sample_dir, scans):
    inventory.season_episode_lookup(spark, sample_dir).collect()

    (episode_scan,), (show_scan,) = scans("episodeview"), scans("tvshow")
    assert "EqualTo(c12,1)" in episode_scan and "EqualTo(c12,70001)" in show_scan


def test_incomplete_seasons_scans_each_table_once(spark, sample_dir, scans):
    reports.incomplete_seasons(spark, sample_dir).collect()

    assert [len(scans(table)) for table in (*LIBRARY_TABLES, "catalog_episodes")] == [
        1,
        1,
        1,
        1,
    ]


def test_gap_explanations_scans_episodes_three_times(spark, sample_dir, scans):
    wants.gap_explanations(spark, sample_dir).collect()

    assert len(scans("episodeview")) == 3


def test_refresh_applies_semi_join_before_aggregation(
    spark, sample_dir, large_table_settings
):
    tables = Tables(spark, sample_dir)
    changed_seasons = materialize(
        count_local(tables.library()).filter("season_key = '1'").limit(5)
    )

    local_counts = recount_held(
        changed_seasons.select("title", "season_key"), tables.library()
    )
    aired_counts = recount_aired(changed_seasons, tables.catalog(), SNAPSHOT_DATE)

    for plan in map(executed_plan, (local_counts, aired_counts)):
        assert plan.rindex("partial_count") < plan.index("LeftSemi")


def test_audit_reads_each_episode_once(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    library = tables.library()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tracked_df = library.episodes.mapInArrow(count_rows, library.episodes.schema)
    reports.run_audit(
        library.holding(tracked_df), tables.catalog(), str(tmp_path)
    ).report.collect()

    assert rows_read.value == library.episodes.count()


@pytest.mark.parametrize(("count", "is_broadcast"), [(10, True), (50_000, False)])
def test_sqlite_tables_are_broadcast_only_if_small(
    spark, configure, tmp_path, count, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    path = str(tmp_path / "library.db")
    schemas = dict.fromkeys(
        ("episodeview", "seasons"), pa.schema({"idseason": pa.int64()})
    )
    with closing(sqlite3.connect(path)) as conn, conn:
        for table in schemas:
            conn.execute(f"CREATE TABLE {table} (idseason INTEGER)")
            conn.executemany(f"INSERT INTO {table} VALUES (?)", zip(range(count)))
    files = spark.createDataFrame([(0, path), (1, path)], "library_no INT, path STRING")

    tables = scan_sqlite_files(files, schemas)
    joined = tables["episodeview"].join(tables["seasons"], ["library_no", "idseason"])

    assert ("BroadcastExchange" in executed_plan(joined)) == is_broadcast
    assert sorted(joined.collect()) == [
        (library, n) for library in (0, 1) for n in range(count)
    ]


def test_link_check_shuffles_episodes_four_times_and_catalog_twice(
    spark, shuffled_rows
):
    library, catalog = make_complete_collection(spark, series=200, length=50)
    shows_with_null_key = library.shows.withColumn(
        "series_key", F.expr("nullif(series_key, '7')")
    )
    library = Library(library.episodes, library.seasons, shows_with_null_key)

    assert shuffled_rows(lambda: check_series_links(library, catalog)) < 6.5 * 10_000


def test_link_check_avoids_fan_out_when_show_matches_many_series(spark, shuffled_rows):
    library, catalog = make_complete_collection(spark, series=200, length=10)
    mixed_library = library.holding(
        library.episodes.withColumn("idseason", F.lit(0).cast("bigint"))
    )

    assert shuffled_rows(lambda: check_series_links(mixed_library, catalog)) < 25 * 2000


def test_library_comparison_shuffles_episodes_once(spark, shuffled_rows):
    library, catalog = make_complete_collection(spark, series=200, length=50)
    tables = (
        library.episodes.filter("episode_key <> '7'"),
        library.seasons,
        library.shows,
    )
    libraries = Library(*(table.withColumn("library_no", F.lit(0)) for table in tables))

    num_shuffled = shuffled_rows(
        lambda: find_missing_across_libraries(libraries, catalog, SNAPSHOT_DATE)
    )

    assert 9_800 <= num_shuffled < 1.5 * 9_800


def test_incomplete_seasons_are_looked_up_once_without_reaggregation(
    spark, shuffled_rows
):
    library, catalog = make_complete_collection(spark, series=1000, length=10)
    incomplete = library.holding(library.episodes.filter("episode_key <> '7'"))

    assert (
        shuffled_rows(lambda: audit_findings(incomplete, catalog, SNAPSHOT_DATE))
        <= 12 * 1000
    )
