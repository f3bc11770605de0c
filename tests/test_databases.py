"""Tests for SQLite and JDBC libraries. Both databases are embedded, so no server is needed."""

import sqlite3
import uuid
from contextlib import closing
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from seasongap.folders import Folder
from seasongap.operators.library import AUDIT_COLUMNS, Library
from seasongap.operators.sharing import find_missing_across_libraries
from seasongap.plans import reports
from seasongap.plans.databases import (
    audit_library_files,
    import_library,
    imported_changes,
)
from seasongap.schemas import MissingColumnsError
from seasongap.sources import sqlite
from seasongap.sources.sqlite import (
    UnreadableLibraryError,
    scan_library_sqlite,
    sqlite_scans,
)
from seasongap.sources.tables import Tables
from tests.shelf import (
    AS_OF,
    SAMPLE_SEASONS,
    SAMPLE_REPORT,
    SeasonSpec,
    build_sample_tables,
)
from tests.support import (
    bag,
    read_files_recursively,
    write_sqlite_library,
    write_tables,
)

EDGE_CASE_IDS = [None, -(2**40), -1, 0, 1, 1, 1, 2, 7, 2**40]


def read_report_bytes(run) -> bytes:
    return Path(run.report_path).read_bytes()


def load_derby(spark, tmp_path, **tables) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(f"{url};create=true", name)
    return url


@pytest.fixture
def shelf(spark, tmp_path):
    return Tables(
        spark, write_tables(tmp_path / "in", **build_sample_tables(SAMPLE_SEASONS))
    )


def test_sqlite_audit_reads_view_and_leaves_file_unchanged(spark, shelf, tmp_path):
    path = write_sqlite_library(
        tmp_path / "my videos #1" / "library.db", build_sample_tables(SAMPLE_SEASONS)
    )
    files_before = read_files_recursively(path.parent)

    run = reports.audit_sqlite_library(
        spark,
        path,
        shelf.path("catalog_episodes"),
        tmp_path / "out",
        as_of=AS_OF,
        single_file=True,
    )

    assert read_report_bytes(run) == SAMPLE_REPORT
    assert read_files_recursively(path.parent) == files_before


@pytest.mark.parametrize("table", ["plain", "viewed", "nothing"])
def test_sqlite_scan_reads_every_row_once(spark, tmp_path, table):
    rows = [
        (idseason, f"row {n}")
        for n, idseason in enumerate([*EDGE_CASE_IDS, "no id", 2.5])
    ]
    with closing(sqlite3.connect(tmp_path / "odd.db")) as connection, connection:
        connection.executescript("""
            CREATE TABLE plain (idSeason INTEGER, c00 TEXT);
            CREATE VIEW viewed AS SELECT * FROM plain;
            CREATE VIEW "nothing" AS SELECT * FROM plain WHERE 0;
        """)
        connection.executemany("INSERT INTO plain VALUES (?, ?)", rows)

    scanned_df = scan_library_sqlite(spark, tmp_path / "odd.db", table, partitions=4)

    expected = [(key if isinstance(key, int) else None, text) for key, text in rows]
    assert bag(scanned_df.collect()) == bag([] if table == "nothing" else expected)
    assert scanned_df.rdd.getNumPartitions() == (1 if table == "nothing" else 4)


def test_sqlite_scan_reports_missing_file_table_or_column(spark, tmp_path):
    path = write_sqlite_library(
        tmp_path / "library.db", build_sample_tables(SAMPLE_SEASONS)
    )

    with pytest.raises(FileNotFoundError):
        scan_library_sqlite(spark, tmp_path / "other.db", "tvshow")
    with pytest.raises(LookupError, match="no table movies"):
        scan_library_sqlite(spark, path, "movies")
    with pytest.raises(MissingColumnsError, match="c99"):
        scan_library_sqlite(spark, path, "tvshow", ["c00", "c99"])


def test_jdbc_audit_matches_sample_report(spark, shelf, tmp_path):
    library = {
        name: shelf.read(name).select(*columns)
        for name, columns in AUDIT_COLUMNS.items()
    }
    url = load_derby(spark, tmp_path, **library)
    catalog_path = shelf.path("catalog_episodes")

    # The password is a dummy value. Derby uses the username as the schema name.
    run = reports.audit_database_library(
        spark,
        url,
        "app",
        "not-a-secret",
        catalog_path,
        tmp_path,
        as_of=AS_OF,
        single_file=True,
    )

    assert read_report_bytes(run) == SAMPLE_REPORT


def test_connection_failure_aborts_before_any_write(spark, shelf, tmp_path):
    url = load_derby(spark, tmp_path)

    with pytest.raises(Py4JJavaError, match="not found"):
        reports.audit_database_library(
            spark, url, None, None, shelf.path("catalog_episodes"), tmp_path / "out"
        )

    assert not (tmp_path / "out").exists()


def test_import_derives_change_feed_and_recovers_from_failure(
    spark, shelf, tmp_path, monkeypatch
):
    tables = build_sample_tables([SeasonSpec("Alpha", "101", "1", [1, 2, 3, None])])
    path = write_sqlite_library(tmp_path / "library.db", tables)

    def run_import() -> list:
        return import_library(
            spark, sqlite_scans(spark, path), tmp_path
        ).differences.collect()

    assert run_import() == []
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript("""
            UPDATE episode SET c13 = '01' WHERE idEpisode = 0;
            DELETE FROM episode WHERE idEpisode = 1;
            UPDATE episode SET c13 = '' WHERE idEpisode = 3;
            INSERT INTO episode (idEpisode) VALUES (9);
        """)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "touch", lambda *_: 1 / 0)
        run_import()

    assert sorted(run_import()) == [
        (0, "update", 0, "1", "1", 0, "1", "01"),
        (1, "remove", 0, "1", "2", None, None, None),
        (3, "update", 0, "1", None, 0, "1", ""),
        (9, "add", None, None, None, None, None, None),
    ]
    assert run_import() == []
    changes_df = imported_changes(spark, tmp_path)
    assert (
        changes_df.dtypes == shelf.read("library_changes").dtypes
        and changes_df.count() == 4
    )


def test_audit_finds_missing_episodes_in_other_libraries(
    spark, shelf, tmp_path, monkeypatch
):
    monkeypatch.setattr(sqlite, "FILE_BYTES_PER_RANGE", 5000)
    # All three files use the same show, season and entry ids.
    libraries = [
        [
            SeasonSpec("Alpha", "101", "1", [1, 2, 3, 4]),
            SeasonSpec("Alpha", "101", "2", [1, 2]),
        ],
        [
            SeasonSpec("Bravo", "102", "1", [1, "x"]),
            SeasonSpec("A", "101", "01", [2, 2, 3, 4]),
        ],
        [SeasonSpec("Golf", "108", "0", [1])],
    ]
    paths = [
        write_sqlite_library(
            tmp_path / "files" / f"{n}.db", build_sample_tables(seasons)
        )
        for n, seasons in enumerate(libraries)
    ]
    files_df = spark.createDataFrame(
        list(enumerate(map(str, paths))), "library_no INT, path STRING"
    )
    files_before = read_files_recursively(tmp_path / "files")

    audit_library_files(files_df.limit(1), shelf.catalog(), tmp_path, AS_OF)
    missing_df = audit_library_files(files_df, shelf.catalog(), tmp_path, AS_OF)

    assert sorted(missing_df.collect()) == [
        (0, 101, 1, 5, 0, None, None),
        (0, 101, 3, 1, 0, None, None),
        (0, 101, 3, 2, 0, None, None),
        (1, 101, 1, 1, 1, 0, 0),
        (1, 101, 1, 5, 0, None, None),
        (1, 101, 2, 1, 1, 0, 4),
        (1, 101, 2, 2, 1, 0, 5),
        (1, 101, 3, 1, 0, None, None),
        (1, 101, 3, 2, 0, None, None),
        (1, 102, 1, 2, 0, None, None),
        (2, 108, 1, 1, 0, None, None),
        (2, 108, 1, 2, 0, None, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/missing/library_no=0").count() == 3
    assert read_files_recursively(tmp_path / "files") == files_before


def test_cross_library_lookup_handles_duplicate_and_null_ids(spark):
    def make_df(rows: list[tuple], columns: str):
        return spark.createDataFrame(rows, f"library_no INT, {columns}")

    # Show 1 of library 1 is stored under two series keys, and library 2 has only null entry ids.
    shows = [
        (0, 1, "7"),
        (1, 1, "7"),
        (1, 1, "8"),
        (1, 2, None),
        (2, 1, "7"),
        (3, 1, "8"),
    ]
    seasons = [
        (0, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 1),
        (3, 1, 1),
    ]
    episodes = [
        *[
            (0, 1, 1, "0", "1"),
            (0, 2, None, "1", "1"),
            (0, 3, 1, None, "1"),
            (0, 4, 1, "1", "x"),
        ],
        *[
            (1, None, 1, "1", "1"),
            (1, 9, 2, "1", "1"),
            (1, 8, 2, "01", "1"),
            (1, 5, 3, "1", "2"),
        ],
        *[(1, None, 1, "1", "64"), (1, 6, 1, "1", "64"), (1, 6, 1, "1", "64")],
        *[(2, None, 1, "1", "1"), (2, None, 1, "1", "-1"), (3, 1, 1, "1", None)],
    ]
    libraries = Library(
        make_df(
            episodes,
            "idepisode BIGINT, idseason BIGINT, season_key STRING, episode_key STRING",
        ),
        make_df(seasons, "idseason BIGINT, idshow BIGINT"),
        make_df(shows, "idshow BIGINT, series_key STRING"),
    )
    catalog_rows = [(7, -1), (7, 1), (7, 1), (7, 2), (7, 64), (7, None), (8, 1), (8, 2)]
    catalog_df = spark.createDataFrame(
        catalog_rows, "series_id BIGINT, episode INT"
    ).selectExpr("*", "1 AS season", "DATE '2020-01-01' AS first_aired")

    assert sorted(
        find_missing_across_libraries(libraries, catalog_df, AS_OF).collect()
    ) == [
        (0, 7, 1, -1, 1, 2, None),
        (0, 7, 1, 1, 2, 1, 8),
        (0, 7, 1, 2, 0, None, None),
        (0, 7, 1, 64, 1, 1, 6),
        (1, 7, 1, -1, 1, 2, None),
        (1, 7, 1, 2, 0, None, None),
        (1, 8, 1, 2, 0, None, None),
        (2, 7, 1, 2, 0, None, None),
        (2, 7, 1, 64, 1, 1, 6),
    ]


def test_unreadable_library_error_includes_file_name(spark, shelf, tmp_path):
    valid_path = write_sqlite_library(
        tmp_path / "sound.db", build_sample_tables(SAMPLE_SEASONS)
    )
    with closing(sqlite3.connect(tmp_path / "faulty.db")) as connection:
        connection.execute("CREATE TABLE tvshow (idshow, c00)")
    rows = [(0, str(valid_path)), (1, str(tmp_path / "faulty.db"))]
    files_df = spark.createDataFrame(rows, "library_no INT, path STRING")

    with pytest.raises(UnreadableLibraryError, match="faulty.db: tvshow lacks .* c12"):
        audit_library_files(files_df, shelf.catalog(), tmp_path / "out")

    assert not (tmp_path / "out").exists()
