"""Test the audit end to end, from input tables to output files, against hand-computed results."""

import csv
import io
from operator import mul
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasongap.operators.audit import (
    audit_findings,
    incomplete_seasons,
    filter_reportable,
    strict_outcome,
)
from seasongap.operators.library import project_library
from seasongap.plans import reports
from seasongap.schemas import MissingColumnsError
from seasongap.sources.store import read_published
from seasongap.sources.tables import Tables
from tests.shelf import (
    AS_OF,
    SAMPLE_SEASONS,
    SAMPLE_REPORT,
    SeasonSpec,
    build_sample_tables,
)
from tests.support import bag, read_files_recursively, plain, write_tables

HEADER_LINE = SAMPLE_REPORT.splitlines(keepends=True)[0]


@pytest.fixture
def audit(spark, tmp_path, tmp_path_factory):
    """Return a function that audits a list of seasons and writes its output to tmp_path."""

    def run(seasons, as_of=AS_OF, **options):
        tables = Tables(
            spark,
            write_tables(tmp_path_factory.mktemp("in"), **build_sample_tables(seasons)),
        )
        return reports.run_audit(
            tables.library(), tables.catalog(), tmp_path, as_of, **options
        )

    return run


def read_report_files(run) -> list[bytes]:
    path = Path(run.report_path)
    return [
        file.read_bytes()
        for file in ([path] if path.is_file() else sorted(path.glob("part-*")))
    ]


def test_report_matches_expected_bytes(audit):
    run = audit(SAMPLE_SEASONS, single_file=True)

    assert read_report_files(run) == [SAMPLE_REPORT]
    assert run.rejects.isEmpty()


def test_report_part_files_have_headers_and_preserve_sort_order(audit, many_partitions):
    parts = read_report_files(audit(SAMPLE_SEASONS))

    assert len(parts) > 1
    assert all(part.startswith(HEADER_LINE) for part in parts)
    assert (
        HEADER_LINE + b"".join(part.removeprefix(HEADER_LINE) for part in parts)
        == SAMPLE_REPORT
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_library_writes_header_only(audit, single_file):
    assert read_report_files(audit([], single_file=single_file)) == [HEADER_LINE]


def test_audit_date_defaults_to_today(audit):
    run = audit([SeasonSpec("Bravo", "102", "1", [1], "PPTFN")], as_of=None)

    assert plain(run.report.collect()) == [("Bravo", "1 (1/4)", "[2, 3, 4]")]


def test_invalid_seasons_are_stored_with_first_rejection_reason(spark, audit, tmp_path):
    invalid_cases = [
        (SeasonSpec("Mike", "tt1", "", ["x"]), "bad_season"),
        (SeasonSpec("Mike", "tt1", None, [1]), "bad_season"),
        (SeasonSpec("Mike", "tt1", "1", ["x"]), "bad_series_id"),
        (SeasonSpec(None, None, "1", [1]), "bad_series_id"),
        (SeasonSpec("Oscar", "101", "7", ["x"]), "not_in_catalog"),
        (SeasonSpec("Papa", "120", "1", ["1.0"], "PP"), "bad_episode"),
        (SeasonSpec("Papa HD", "120", "1", [2]), "bad_episode"),
        (SeasonSpec("Quebec", "121", "-1", [None], "PP"), "bad_episode"),
    ]

    run = audit(
        SAMPLE_SEASONS + [season for season, _ in invalid_cases], single_file=True
    )

    rejects = read_published(spark, tmp_path / "rejects")
    assert bag(rejects.collect()) == bag(
        (*season[:3], reason) for season, reason in invalid_cases
    )
    assert read_report_files(run) == [SAMPLE_REPORT]


def test_short_and_long_seasons_are_audited_consistently(audit):
    seasons = [
        SeasonSpec("Short", "1", "1", [-1, *range(2, 62)], "P" * 63),
        SeasonSpec(None, "2", "1", [*range(2, 64), 2], "P" * 64),
        SeasonSpec("Long", "3", "1", [*range(1, 64), *range(128, 131)], "P" * 130),
        SeasonSpec("Long and garbled", "4", "1", [*range(64, 70), None], "P" * 70),
        SeasonSpec("Only garbled", "5", "1", ["x"], "PP"),
        SeasonSpec("Unaired", "6", "1", ["x"], "FF"),
        SeasonSpec("Unlisted", "7", "1", ["x", 1]),
        SeasonSpec("Unkeyed", None, None, [None]),
    ]

    findings = audit(seasons).findings.select("title", "missing", "reason")

    assert bag(findings.collect()) == bag(
        [
            ("Short", [1, 62, 63], None),
            (None, [1, 64], None),
            ("Long", [*range(64, 128)], None),
            ("Long and garbled", [*range(1, 64), 70], "bad_episode"),
            ("Only garbled", [1, 2], "bad_episode"),
            ("Unlisted", [], "not_in_catalog"),
            ("Unkeyed", [], "bad_season"),
        ]
    )


def test_strict_mode_publishes_only_without_rejects(audit, tmp_path, caplog):
    successful_run = audit(SAMPLE_SEASONS, strict=True, single_file=True)
    files_before = read_files_recursively(tmp_path)
    aborted_run = audit(
        [*SAMPLE_SEASONS, SeasonSpec("Mike", "tt1", "1", [1])], strict=True
    )

    assert read_report_files(successful_run) == [SAMPLE_REPORT]
    assert strict_outcome(successful_run.findings).first() == (
        True,
        0,
        None,
        None,
        None,
        13,
    )
    outcome = strict_outcome(aborted_run.findings).first()
    assert outcome == (False, 1, "Mike", "1", "bad_series_id", None)
    assert aborted_run.report_path is None
    assert read_files_recursively(tmp_path) == files_before
    assert "bad_series_id" in caplog.text


def test_nested_catalog_rejects_unmatched_seasons_but_not_empty_ones(spark, tmp_path):
    seasons = [SeasonSpec("Alpha", "101", key, [1]) for key in "1234"]
    dates = ["2020-01-01", "2020-01-08", "2013", None]
    nested_seasons = [
        {"season": 1, "episodes": [{"first_aired": text} for text in dates]},
        {"season": 2, "episodes": []},
        {"season": 3, "episodes": None},
    ]
    series = [{"series_id": 101, "lang": "en", "seasons": nested_seasons}]
    data_dir = write_tables(
        tmp_path / "in", **build_sample_tables(seasons), catalog_series=series
    )

    result = reports.nested_catalog_audit(spark, data_dir, output_dir=str(tmp_path))

    assert plain(result.collect()) == [("Alpha", "1", 1, 2, (2,))]
    rejects = read_published(spark, tmp_path / "rejects")
    assert plain(rejects.collect()) == [("Alpha", "101", "4", "not_in_catalog")]


def test_library_requires_only_audit_columns_regardless_of_case_or_type(spark):
    source_df = spark.range(1).select(
        F.col("id").alias("idSeason"), F.lit(2).alias("C12"), "id"
    )

    with pytest.raises(
        MissingColumnsError, match="episodeview lacks the required columns: c13"
    ):
        project_library(source_df, "episodeview")
    episodes = project_library(source_df.withColumn("c13", F.lit("3")), "episodeview")
    assert episodes.first().asDict() == {
        "idseason": 0,
        "season_key": "2",
        "episode_key": "3",
    }


SEASON_STRATEGY = st.builds(
    SeasonSpec,
    title=st.sampled_from([None, "A", "a", "B", "C"]),
    series_key=st.sampled_from(["1", "01", "2", "10"]),
    season_key=st.sampled_from(["1", " 1", "2", "3", "00", "-1"]),
    held=st.lists(st.integers(-2, 135), max_size=20),
    listed=st.builds(mul, st.sampled_from(["P", "PN", "PTF"]), st.integers(0, 70)),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(seasons=st.lists(SEASON_STRATEGY, min_size=12, max_size=20))
def test_missing_episodes_equal_aired_minus_found(spark, tmp_path_factory, seasons):
    tables = Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("in"), **build_sample_tables(seasons)),
    )
    library = tables.library()
    catalog = tables.catalog()

    records = incomplete_seasons(library, catalog, AS_OF).collect()
    repartitioned_library = library.holding(library.episodes.repartition(5))
    findings = filter_reportable(audit_findings(repartitioned_library, catalog, AS_OF))

    for record in records:
        aired = range(1, record.aired_count + 1)
        assert record.missing == [
            episode for episode in aired if episode not in record.found
        ]
    assert bag(findings.select("title", "season_key", "missing").collect()) == bag(
        (record.title, record.season_key, record.missing) for record in records
    )
