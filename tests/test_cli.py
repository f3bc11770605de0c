"""Tests for the CLI, run in-process with the shared test Spark session."""

from pathlib import Path

import pytest

from seasongap.cli import main
from seasongap.operators.library import LIBRARY_TABLES
from seasongap.registry import get_all_jobs
from seasongap.sources.store import read_published
from tests.shelf import SAMPLE_SEASONS, SAMPLE_REPORT, SeasonSpec, build_sample_tables
from tests.support import write_sqlite_library, write_tables


@pytest.fixture
def sources(tmp_path) -> tuple[str, str]:
    """Return the paths of a SQLite-only library and a directory containing the catalog."""
    tables = build_sample_tables(SAMPLE_SEASONS)
    db_path = write_sqlite_library(tmp_path / "library.db", tables)
    return str(db_path), write_tables(
        tmp_path / "in", **tables | dict.fromkeys(LIBRARY_TABLES)
    )


@pytest.mark.parametrize("mode", ["--single-file", "--history"])
def test_latest_report_path_is_stable(spark, sources, tmp_path, capsys, mode):
    db_path, data_dir = sources
    command = [
        "audit",
        f"--sqlite={db_path}",
        f"--catalog={data_dir}/catalog_episodes.parquet",
    ]
    report_path = tmp_path / "incomplete_tv_shows.csv"

    for as_of in ("2019-01-01", "2020-06-01"):
        assert main([*command, f"--output={tmp_path}", f"--as-of={as_of}", mode]) == 0

    assert capsys.readouterr().out.split() == [str(report_path)] * 2
    assert report_path.read_bytes() == SAMPLE_REPORT
    assert spark.read.csv(str(report_path), header=True).count() == 13


def test_jobs_run_on_sqlite_library_as_of_today(spark, sources, tmp_path):
    db_path, data_dir = sources
    path_args = [f"--sqlite={db_path}", f"--output={tmp_path}"]

    main(
        [
            "run",
            "season_episode_lookup",
            *path_args,
            "--series-key=110",
            "--season-key=01",
        ]
    )
    main(["run", "wanted_episodes", *path_args, f"--tables={data_dir}"])

    lookup_df = read_published(spark, tmp_path / "results" / "season_episode_lookup")
    assert lookup_df.select("title", "episode").collect() == [("Hotel", 2)]
    wanted_df = read_published(spark, tmp_path / "results" / "wanted_episodes")
    # Episodes 3 and 4 aired in June and December 2020.
    assert sorted(
        row.episode for row in wanted_df.filter("series_id = 102").collect()
    ) == [2, 3, 4]


def test_sync_and_compare_print_output_paths(spark, sources, tmp_path, capsys):
    db_path, data_dir = sources
    catalog_path = f"{data_dir}/catalog_episodes.parquet"

    main(["sync", f"--sqlite={db_path}", f"--output={tmp_path}"])
    main(["compare", db_path, f"--catalog={catalog_path}", f"--output={tmp_path}"])

    import_dir, missing_episodes_dir = map(Path, capsys.readouterr().out.split())
    assert (import_dir / "episodeview.parquet").is_dir() and (
        missing_episodes_dir / "library_no=0"
    ).is_dir()


def test_strict_audit_fails_on_invalid_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", **build_sample_tables([SeasonSpec("Mike", "tt1", "1", [1])])
    )
    source_args = [
        "--tables",
        data_dir,
        "--catalog",
        f"{data_dir}/catalog_episodes.parquet",
    ]

    assert main(["audit", *source_args, f"--output={tmp_path}/out", "--strict"]) == 1
    assert not (tmp_path / "out").exists()


def test_run_forwards_job_options_and_publishes_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **build_sample_tables(SAMPLE_SEASONS))
    options = ["--series-key=110", "--season-key=01"]

    main(
        [
            "run",
            "season_episode_lookup",
            f"--tables={data_dir}",
            f"--output={tmp_path}",
            *options,
        ]
    )

    published_df = read_published(spark, tmp_path / "results" / "season_episode_lookup")
    assert published_df.select("title", "episode").collect() == [("Hotel", 2)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])

    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
