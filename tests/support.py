"""Test helpers for writing small input tables and comparing results."""

import sqlite3
from collections import Counter
from collections.abc import Iterable
from contextlib import closing
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

CHANGE_TIMESTAMP_COLUMNS = "changed_at TIMESTAMP, received_at TIMESTAMP"

TABLE_COLUMNS = {
    "tvshow": "idshow BIGINT, c00 TEXT, c01 TEXT, c05 TEXT, c08 TEXT, c12 TEXT, c14 TEXT",
    "seasons": "idseason BIGINT, idshow BIGINT, season INT",
    "episodeview": """
        idepisode BIGINT, idseason BIGINT, c00 TEXT, c05 TEXT, c12 TEXT, c13 TEXT,
        strpath TEXT, strfilename TEXT, playcount INT, dateadded TIMESTAMP""",
    "library_changes": f"""
        change_id BIGINT, idepisode BIGINT, change_kind TEXT, idseason BIGINT, c12 TEXT, c13 TEXT,
        {CHANGE_TIMESTAMP_COLUMNS}""",
    "catalog_episodes": """
        entry_id BIGINT, series_id BIGINT, lang TEXT, season INT, episode INT, first_aired DATE,
        episode_name TEXT""",
    "catalog_series": """
        series_id BIGINT, lang TEXT, series_name TEXT, network TEXT, genres TEXT[], overview TEXT,
        seasons STRUCT(season INT, episodes STRUCT(episode INT, first_aired TEXT)[])[]""",
    "catalog_responses": """
        fetch_id BIGINT, series_id BIGINT, lang TEXT, fetched_at TIMESTAMP, http_status INT,
        payload TEXT""",
    "catalog_changes": f"""
        change_id BIGINT, entry_id BIGINT, change_kind TEXT, series_id BIGINT, lang TEXT,
        season INT, episode INT, first_aired DATE, {CHANGE_TIMESTAMP_COLUMNS}""",
    "series_redirects": "old_series_id BIGINT, new_series_id BIGINT, merged_at TIMESTAMP",
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the table's schema. Missing fields are null."""
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE shape ({TABLE_COLUMNS[table]})")
        schema = pa.table(conn.table("shape")).schema
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streams ignore hidden files, so write to one and rename it to avoid partial reads.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write all input tables. Omitted tables are empty, and tables passed as None are skipped."""
    for table in TABLE_COLUMNS:
        if (rows := tables.get(table, [])) is not None:
            write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def write_sqlite_library(path: Path, tables: dict[str, list[dict]]) -> Path:
    """Write a SQLite library in media center format, with mixed-case names and an episode view."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.executescript("""
            CREATE TABLE tvshow (idShow INTEGER PRIMARY KEY, c00 TEXT COLLATE NOCASE, c12 TEXT);
            CREATE TABLE seasons (idSeason INTEGER PRIMARY KEY, idShow INTEGER);
            CREATE TABLE episode (idEpisode INTEGER PRIMARY KEY, idSeason INTEGER, c12, c13);
            CREATE VIEW episodeview AS SELECT * FROM episode;
        """)
        conn.executemany(
            "INSERT INTO tvshow VALUES (:idshow, :c00, :c12)", tables["tvshow"]
        )
        conn.executemany(
            "INSERT INTO seasons VALUES (:idseason, :idshow)", tables["seasons"]
        )
        conn.executemany(
            "INSERT INTO episode VALUES (:idepisode, :idseason, :c12, :c13)",
            tables["episodeview"],
        )
    return path


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in data_dir."""
    with duckdb.connect() as conn:
        for table in TABLE_COLUMNS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))


def plain(rows: Iterable | pa.Table) -> list[tuple]:
    """Normalize Spark, DuckDB or Python rows to comparable, hashable tuples."""
    if isinstance(rows, pa.Table):
        rows = (row.values() for row in rows.to_pylist())
    return [tuple(map(_normalize_value, row)) for row in rows]


def bag(rows: Iterable | pa.Table) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(plain(rows))


def read_files_recursively(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 12) if isinstance(value, float) else value
