"""Import a library database for downstream jobs, or audit multiple library databases at once."""

from datetime import UTC, date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.operators.changes import diff_library_entries
from seasongap.operators.library import (
    AUDIT_COLUMNS,
    LIBRARY_TABLES,
    Library,
    project_library,
)
from seasongap.operators.sharing import find_missing_across_libraries
from seasongap.schemas import require_columns
from seasongap.sources.database import Scans
from seasongap.sources.sqlite import scan_sqlite_files
from seasongap.sources.store import VersionedFolder, publish_at
from seasongap.sources.tables import Tables

# Episode entries require an ID in addition to the audit columns.
REQUIRED_COLUMNS = AUDIT_COLUMNS | {
    "episodeview": ("idepisode", *AUDIT_COLUMNS["episodeview"])
}


class LibraryImport(NamedTuple):
    """Result of an import: the table directory and the entry changes since the previous import."""

    data_dir: str
    differences: DataFrame


def import_library(spark: SparkSession, scan: Scans, output_dir: str) -> LibraryImport:
    """Write a full snapshot of a database's three library tables to a directory any job can read.

    ``scan`` comes from ``sqlite_scans`` or ``jdbc_scans``. The database has no change feed, so one
    is derived by diffing the entries against the previous import; the first import emits no
    changes. Tables and changes are committed atomically, so a failed import leaves neither behind.
    """
    scans = {table: scan(table, None) for table in LIBRARY_TABLES}
    for table, df in scans.items():
        require_columns(table, df.columns, REQUIRED_COLUMNS[table])
    imports = VersionedFolder(spark, f"{output_dir}/library")
    previous_imports = imports.live()
    import_number = imports.next_number()

    def write_snapshot(folder: str) -> None:
        for table, df in scans.items():
            df.toDF(*map(str.lower, df.columns)).write.parquet(
                f"{folder}/{table}.parquet"
            )
        new_entries = Tables(spark, folder).library_table("episodeview")
        if previous_imports:
            old_entries = Tables(spark, previous_imports[-1].path).library_table(
                "episodeview"
            )
        else:
            old_entries = new_entries = new_entries.limit(0)
        diff_library_entries(old_entries, new_entries).write.parquet(
            f"{folder}/differences"
        )
        feed = _to_change_feed(
            spark.read.parquet(f"{folder}/differences"), import_number
        )
        feed.write.parquet(f"{folder}/feed")

    folder = imports.replace(write_snapshot)
    return LibraryImport(folder, spark.read.parquet(f"{folder}/differences"))


def imported_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the change feed of all committed imports, with the columns of ``library_changes``."""
    imports = VersionedFolder(spark, f"{output_dir}/library").committed()
    return spark.read.parquet(*(f"{version.path}/feed" for version in imports))


def audit_library_files(
    files: DataFrame, catalog: DataFrame, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find each SQLite library's missing episodes and which other library has them.

    ``files`` has ``library_no`` and ``path`` columns, and ``as_of`` defaults to today. The result
    overwrites ``output_dir/missing``, with one ``library_no=<number>`` partition per library.
    """
    schemas = {
        table: pa.schema(
            (name, pa.int64() if name.startswith("id") else pa.string())
            for name in columns
        )
        for table, columns in REQUIRED_COLUMNS.items()
    }
    scans = scan_sqlite_files(files, schemas)
    spark = files.sparkSession
    libraries = Library(
        *(project_library(scans[name], name, "library_no") for name in LIBRARY_TABLES)
    )
    missing = find_missing_across_libraries(libraries, catalog, as_of or date.today())
    writer = missing.hint("rebalance", "library_no").write.partitionBy("library_no")
    folder = publish_at(spark, output_dir, "missing", writer.parquet)
    return spark.read.schema(missing.schema).parquet(folder).select(missing.columns)


def _to_change_feed(differences: DataFrame, import_number: int) -> DataFrame:
    now = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
    return differences.select(
        F.xxhash64(F.lit(import_number), "idepisode").alias("change_id"),
        "idepisode",
        "change_kind",
        "idseason",
        F.col("season_key").alias("c12"),
        F.col("episode_key").alias("c13"),
        now.alias("changed_at"),
        now.alias("received_at"),
    )
