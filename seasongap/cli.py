"""CLI to ``audit``, ``sync`` or ``compare`` libraries, or ``run`` any job by name."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasongap.operators.library import AUDIT_COLUMNS, Library
from seasongap.plans.catalogs import load_live_catalog
from seasongap.plans.databases import audit_library_files, import_library
from seasongap.plans.reports import run_audit
from seasongap.plans.schedule import run_scheduled_audit
from seasongap.registry import Job, get_all_jobs
from seasongap.session import build_session
from seasongap.sources.database import Scans, jdbc_scans, snapshot_library
from seasongap.sources.report_csv import FILE_NAME
from seasongap.sources.service import CatalogService
from seasongap.sources.sqlite import sqlite_scans
from seasongap.sources.store import VersionedFolder
from seasongap.sources.tables import Tables, scan_catalog

# Read secrets from environment variables to keep them out of process lists and shell history.
PASSWORD_VARIABLE = "SEASONGAP_DB_PASSWORD"
API_KEY_VARIABLE = "SEASONGAP_API_KEY"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output path, and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("seasongap").setLevel(logging.INFO)
    parser = argparse.ArgumentParser(
        prog="seasongap",
        description="Find what a library is missing.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)
    _add_audit_command(
        subparsers.add_parser("audit", help="write the report of incomplete seasons")
    )
    _add_sync_command(
        subparsers.add_parser("sync", help="import a database and list its changes")
    )
    _add_compare_command(
        subparsers.add_parser("compare", help="audit many SQLite libraries at once")
    )
    run_parser = subparsers.add_parser(
        "run", help="run any job over Parquet tables or a database"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_all_jobs().items()):
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_command(
            job_subparsers.add_parser(name, help=summary, description=summary), job
        )
    arguments = parser.parse_args(argv)
    return arguments.command(build_session(), arguments)


def _add_database_arguments(parser: argparse.ArgumentParser, exclusive_group) -> None:
    exclusive_group.add_argument(
        "--sqlite", metavar="FILE", help="the library as a SQLite file"
    )
    exclusive_group.add_argument(
        "--jdbc", metavar="URL", help="the library in a SQL database"
    )
    parser.add_argument(
        "--user", help=f"database user; the password is in ${PASSWORD_VARIABLE}"
    )


def _open_database(spark: SparkSession, arguments: argparse.Namespace) -> Scans | None:
    if arguments.sqlite:
        return sqlite_scans(spark, arguments.sqlite)
    if arguments.jdbc:
        return jdbc_scans(
            spark, arguments.jdbc, arguments.user, os.getenv(PASSWORD_VARIABLE)
        )
    return None


def _add_audit_command(parser: argparse.ArgumentParser) -> None:
    library_group = parser.add_mutually_exclusive_group(required=True)
    library_group.add_argument(
        "--tables", metavar="DIR", help="the library as Parquet tables"
    )
    _add_database_arguments(parser, library_group)
    catalog_group = parser.add_mutually_exclusive_group(required=True)
    catalog_group.add_argument("--catalog", metavar="PATH", help="a catalog snapshot")
    catalog_group.add_argument(
        "--service",
        metavar="URL",
        help=f"a catalog service, with {{series_id}} and {{lang}}; key in ${API_KEY_VARIABLE}",
    )
    parser.add_argument("--output", metavar="DIR", required=True)
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the audit date (default: today)"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict", action="store_true", help="write nothing if a season is faulty"
    )
    mode_group.add_argument(
        "--history", action="store_true", help="write one file and keep every run"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write the report as one file"
    )
    parser.set_defaults(command=_audit)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    library = _open_library(spark, arguments)
    catalog_df = _open_catalog(spark, library, arguments)
    if arguments.history:
        run_scheduled_audit(library, catalog_df, arguments.output, arguments.as_of)
        print(f"{arguments.output}/{FILE_NAME}")
        return 0
    audit_result = run_audit(
        library,
        catalog_df,
        arguments.output,
        as_of=arguments.as_of,
        single_file=arguments.single_file,
        strict=arguments.strict,
    )
    if audit_result.report_path is None:
        return 1
    print(audit_result.report_path)
    return 0


def _open_library(spark: SparkSession, arguments: argparse.Namespace) -> Library:
    if scans := _open_database(spark, arguments):
        return snapshot_library(scans, AUDIT_COLUMNS)
    return Tables(spark, arguments.tables).library()


def _open_catalog(
    spark: SparkSession, library: Library, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.catalog:
        return scan_catalog(spark, arguments.catalog)
    service = CatalogService(arguments.service, os.getenv(API_KEY_VARIABLE))
    return load_live_catalog(library, service, f"{arguments.output}/catalog")


def _add_sync_command(parser: argparse.ArgumentParser) -> None:
    _add_database_arguments(parser, parser.add_mutually_exclusive_group(required=True))
    parser.add_argument("--output", metavar="DIR", required=True)
    parser.set_defaults(command=_sync)


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> int:
    print(
        import_library(
            spark, _open_database(spark, arguments), arguments.output
        ).data_dir
    )
    return 0


def _add_compare_command(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "files", metavar="FILE", nargs="+", help="SQLite libraries, numbered from 0"
    )
    parser.add_argument(
        "--catalog", metavar="PATH", required=True, help="a catalog snapshot"
    )
    parser.add_argument("--output", metavar="DIR", required=True)
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the audit date (default: today)"
    )
    parser.set_defaults(command=_compare)


def _compare(spark: SparkSession, arguments: argparse.Namespace) -> int:
    indexed_paths = list(enumerate(map(os.path.abspath, arguments.files)))
    files_df = spark.createDataFrame(indexed_paths, "library_no INT, path STRING")
    catalog_df = scan_catalog(spark, arguments.catalog)
    audit_library_files(files_df, catalog_df, arguments.output, arguments.as_of)
    print(f"{arguments.output}/missing")
    return 0


def _add_job_command(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job-specific parameter. Dates other than ``as_of`` are required."""
    parser.add_argument(
        "--tables", metavar="DIR", help="the tables that no database supplies"
    )
    _add_database_arguments(parser, parser.add_mutually_exclusive_group())
    parser.add_argument("--output", metavar="DIR", required=True, dest="output_dir")
    for name, parameter in _get_job_parameters(job).items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "as_of":
            parser.add_argument(
                option,
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        elif isinstance(default, date):
            parser.add_argument(option, type=date.fromisoformat, required=True)
        elif name != "output_dir":
            parser.add_argument(
                option, type=type(default), default=default, help=f"default: {default}"
            )
    parser.set_defaults(command=_run_job, job=job, refuse=parser.error)


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    input_dirs = [arguments.tables] if arguments.tables else []
    if scans := _open_database(spark, arguments):
        input_dirs.insert(
            0, import_library(spark, scans, arguments.output_dir).data_dir
        )
    if not input_dirs:
        arguments.refuse("one of the arguments --tables --sqlite --jdbc is required")
    job = arguments.job
    result_df = job(
        spark,
        input_dirs,
        **{name: getattr(arguments, name) for name in _get_job_parameters(job)},
    )
    output_folder = VersionedFolder(
        spark, f"{arguments.output_dir}/results/{job.__name__}"
    )
    print(output_folder.replace(result_df.write.parquet))
    return 0
