"""Parallel, read-only access to libraries stored in SQLite files.

Each file must be at a path accessible to every executor and must not be modified during the read.
"""

import math
import sqlite3
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seasongap.folders import materialize, materialize_with_metrics
from seasongap.schemas import require_columns
from seasongap.sources.database import Scans, split_column

# Pickle the readers by value so executors do not need this package installed.
for module in (__name__, require_columns.__module__, split_column.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[module])

ROWS_PER_BATCH = 20_000

# Multi-file scans split each table into one row range per this many bytes of its file.
FILE_BYTES_PER_RANGE = 32 << 20
RANGES_PER_TASK = 16

_PART_SCHEMA = pa.schema(
    {
        "library_no": pa.int32(),
        **dict.fromkeys(("path", "table", "rows", "fault"), pa.string()),
    }
)


class UnreadableLibraryError(ValueError):
    """Raised when a file in a multi-file scan cannot be opened or is missing a table or column."""


def sqlite_scans(
    spark: SparkSession, path: str, partitions: int | None = None
) -> Scans:
    """Return a function that scans tables in the given SQLite file."""
    return partial(scan_library_sqlite, spark, path, partitions=partitions)


def scan_library_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read ``columns`` (default: all) from a table or view, with one task per row range.

    Columns declared as integers are read as integers, and all others as strings. Tables are
    partitioned by ``rowid`` to avoid skew from hot keys, and views by their most granular ID.
    """
    path = Path(path).resolve()
    with _open_connection(path) as conn:
        column_types = _get_column_types(conn, table, columns or ())
        predicates = _build_range_predicates(
            conn, table, partitions or spark.sparkContext.defaultParallelism
        )
    names = [name.lower() for name in columns or column_types]
    schema = pa.schema(
        (n, pa.int64() if "INT" in column_types[n] else pa.string()) for n in names
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _read_batches(path, table, schema, predicates[row["id"]])

    range_ids = spark.range(0, len(predicates), numPartitions=len(predicates))
    return range_ids.mapInArrow(read_ranges, from_arrow_schema(schema))


def scan_sqlite_files(
    files: DataFrame, tables: Mapping[str, pa.Schema]
) -> dict[str, DataFrame]:
    """Read the same ``tables`` from every ``path`` in ``files``, adding its ``library_no``.

    Tasks first validate each file and split its tables into row ranges, so large files are also
    read in parallel. If a file fails validation, the error names it and no data is loaded.

    Each table is materialized to shared storage so Spark has accurate size statistics. Otherwise,
    Spark would estimate its size from the list of ranges and broadcast it in joins regardless of
    its actual size.
    """

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            rows = [
                (file["library_no"], file["path"], *split)
                for split in _parts(file["path"], tables)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_PART_SCHEMA)

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    splits, metrics = materialize_with_metrics(
        files.repartition(parallelism).mapInArrow(
            plan_splits, from_arrow_schema(_PART_SCHEMA)
        ),
        ranges=F.count("*"),
        faults=F.count("fault"),
        first=F.min(F.concat("path", F.lit(": "), "fault")),
    )
    if metrics["faults"]:
        raise UnreadableLibraryError(
            "{first} ({faults} of the files failed)".format(**metrics)
        )

    def scan_table(table: str, schema: pa.Schema) -> DataFrame:
        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in _iter_rows(batches):
                for batch in _read_batches(split["path"], table, schema, split["rows"]):
                    library_no = pa.scalar(split["library_no"], pa.int32())
                    yield batch.append_column(
                        "library_no", pa.repeat(library_no, len(batch))
                    )

        num_partitions = max(
            parallelism, metrics["ranges"] // len(tables) // RANGES_PER_TASK
        )
        table_splits = splits.where(F.col("table") == table).repartition(num_partitions)
        return table_splits.mapInArrow(
            read_splits, from_arrow_schema(schema).add("library_no", "integer")
        )

    return {
        table: materialize(scan_table(table, schema))
        for table, schema in tables.items()
    }


@contextmanager
def _open_connection(path: str | Path) -> Iterator[sqlite3.Connection]:
    uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        yield conn


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _get_column_types(
    conn: sqlite3.Connection, table: str, required: Sequence[str] = ()
) -> dict[str, str]:
    """Return each column's declared type, raising if the table or a required column is missing."""
    column_types = dict(
        conn.execute(
            "SELECT lower(name), upper(type) FROM pragma_table_info(?)", [table]
        )
    )
    if not column_types:
        raise LookupError(f"the file has no table {table}")
    require_columns(table, column_types, required)
    return column_types


def _parts(path: str, tables: Mapping[str, pa.Schema]) -> list[tuple]:
    """Return ``(table, predicate, None)`` per split, or one ``(None, None, error)`` on failure."""
    try:
        with _open_connection(path) as conn:
            num_ranges = math.ceil(Path(path).stat().st_size / FILE_BYTES_PER_RANGE)
            for table, schema in tables.items():
                _get_column_types(conn, table, schema.names)
            return [
                (table, predicate, None)
                for table in tables
                for predicate in _build_range_predicates(conn, table, num_ranges)
            ]
    except (OSError, LookupError, ValueError, sqlite3.Error) as error:
        return [(None, None, str(error))]


def _read_batches(
    path: str | Path, table: str, schema: pa.Schema, predicate: str
) -> Iterator[pa.RecordBatch]:
    with _open_connection(path) as conn:
        columns = ", ".join(map(_build_cast_expression, schema))
        cursor = conn.execute(
            f"SELECT {columns} FROM {_quote_identifier(table)} WHERE {predicate}"
        )
        while rows := cursor.fetchmany(ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=schema)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _build_cast_expression(field: pa.Field) -> str:
    """Build SQL that coerces a column to the field's type, since SQLite does not enforce types."""
    column = _quote_identifier(field.name)
    if field.type == pa.string():
        return f"CAST({column} AS TEXT)"
    return f"CASE WHEN typeof({column}) = 'integer' THEN {column} END"


def _has_rowid(conn: sqlite3.Connection, table: str) -> bool:
    """Check whether the table has a usable ``rowid``.

    Selecting ``rowid`` from a view raises an error or returns null, depending on the SQLite version.
    """
    try:
        first_row = conn.execute(
            f"SELECT rowid FROM {_quote_identifier(table)} LIMIT 1"
        ).fetchone()
    except sqlite3.OperationalError:
        return False
    return first_row != (None,)


def _build_range_predicates(
    conn: sqlite3.Connection, table: str, count: int
) -> list[str]:
    """Build disjoint predicates that cover all rows, including null and non-numeric keys."""
    if _has_rowid(conn, table):
        key = "rowid"
    else:
        key = _quote_identifier(split_column(table, _get_column_types(conn, table)))
    integer_rows_sql = (
        f"FROM {_quote_identifier(table)} WHERE typeof({key}) = 'integer'"
    )
    bounds_query = f"SELECT (SELECT min({key}) {integer_rows_sql}), (SELECT max({key}) {integer_rows_sql})"
    min_key, max_key = conn.execute(bounds_query).fetchone()
    if min_key is None or count < 2:
        return ["1"]
    boundaries = sorted(
        {min_key + (max_key + 1 - min_key) * i // count for i in range(1, count)}
    )
    inner_predicates = [
        f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(boundaries)
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]
