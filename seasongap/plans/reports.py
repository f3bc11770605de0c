"""End-to-end audit jobs that produce the CSV report and rejects table from a library and catalog."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import SNAPSHOT_DATE
from seasongap.folders import materialize, materialize_with_metrics, new_scratch_path
from seasongap.operators import audit
from seasongap.operators.library import AUDIT_COLUMNS, TITLE_SEASON_KEYS, Library
from seasongap.sources.database import jdbc_scans, snapshot_library
from seasongap.sources.report_csv import place_report_file, write_report_csv
from seasongap.sources.sqlite import sqlite_scans
from seasongap.sources.store import publish
from seasongap.sources.tables import Tables, scan_catalog

log = logging.getLogger(__name__)


class AuditRun(NamedTuple):
    """Result of an audit: its findings and the report directory or file (``None`` if aborted)."""

    findings: DataFrame
    report_path: str | None

    @property
    def report(self) -> DataFrame:
        return audit.incomplete_report(self.findings)

    @property
    def rejects(self) -> DataFrame:
        return audit.rejected(self.findings)


def run_audit(
    library: Library,
    catalog: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    single_file: bool = False,
    strict: bool = False,
) -> AuditRun:
    """Audit the library as of a date (default: today) and write ``report`` and ``rejects``.

    Seasons that cannot be evaluated go to the rejects table. In ``strict`` mode, any such season
    aborts the run instead: the first rejection is logged and nothing is written. With
    ``single_file``, the report also overwrites ``incomplete_tv_shows.csv`` in ``output_dir``.
    """
    findings, counts = materialize_with_metrics(
        audit.audit_findings(library, catalog, as_of or date.today()),
        incomplete=F.count_if(F.col("reason").isNull()),
        rejected=F.count("reason"),
    )
    log.info(
        "%(incomplete)d seasons are incomplete, and %(rejected)d cannot be judged.",
        counts,
    )
    if strict and counts["rejected"]:
        log.warning(
            "Report withheld: %(first_reason)s in season %(first_season_key)r of %(first_title)r.",
            audit.strict_outcome(findings).first().asDict(),
        )
        return AuditRun(findings, None)
    publish(audit.rejected(findings), f"{output_dir}/rejects")
    report_path = write_report_csv(
        audit.filter_reportable(findings), f"{output_dir}/report", single_file
    )
    if single_file:
        report_path = place_report_file(findings.sparkSession, report_path, output_dir)
    return AuditRun(findings, report_path)


def audit_sqlite_library(
    spark: SparkSession,
    library_path: str,
    catalog_path: str,
    output_dir: str,
    **options,
) -> AuditRun:
    """Audit a library in a SQLite file, forwarding ``options`` to :func:`run_audit`."""
    catalog = scan_catalog(spark, catalog_path)
    library = snapshot_library(sqlite_scans(spark, library_path), AUDIT_COLUMNS)
    return run_audit(library, catalog, output_dir, **options)


def audit_database_library(
    spark: SparkSession,
    url: str,
    user: str | None,
    password: str | None,
    catalog_path: str,
    output_dir: str,
    **options,
) -> AuditRun:
    """Audit a library read over JDBC, forwarding ``options`` to :func:`run_audit`."""
    catalog = scan_catalog(spark, catalog_path)
    library = snapshot_library(jdbc_scans(spark, url, user, password), AUDIT_COLUMNS)
    return run_audit(library, catalog, output_dir, **options)


def incomplete_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the report of incomplete seasons and their missing episode numbers."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "audit")
    return run_audit(tables.library(), tables.catalog(), output_dir, as_of).report


def strict_audit_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the report only if no season is rejected, and return a one-row run summary."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "audit")
    run = run_audit(tables.library(), tables.catalog(), output_dir, as_of, strict=True)
    return audit.strict_outcome(run.findings)


def nested_catalog_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit against the nested catalog snapshot, write the rejects, and return incomplete seasons."""
    tables = Tables(spark, data_dir)
    catalog = scan_catalog(spark, tables.path("catalog_series"))
    findings = materialize(audit.audit_findings(tables.library(), catalog, as_of))
    publish(
        audit.rejected(findings),
        f"{output_dir or new_scratch_path(spark, 'audit')}/rejects",
    )
    return audit.filter_reportable(findings).select(
        *TITLE_SEASON_KEYS, "local_count", "aired_count", "missing"
    )


def audit_rejects(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return all seasons that cannot be evaluated, so they can be fixed in one pass."""
    tables = Tables(spark, data_dir)
    findings = audit.audit_findings(tables.library(), tables.catalog(), as_of)
    return publish(
        audit.rejected(findings),
        f"{output_dir or new_scratch_path(spark, 'audit')}/rejects",
    )


def incomplete_seasons(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the report's seasons as typed records.

    Each record has the local and aired counts and the found and missing episode numbers.
    """
    tables = Tables(spark, data_dir)
    return audit.incomplete_seasons(tables.library(), tables.catalog(), as_of)


def season_coverage(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return local and aired episode counts for every regular season, including complete ones."""
    tables = Tables(spark, data_dir)
    coverage = audit.season_coverage(tables.library(), tables.catalog(), as_of)
    return coverage.select(*audit.COVERAGE_COLUMNS)


def hidden_gaps(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find seasons the report omits because duplicate or unexpected episodes inflate their count."""
    tables = Tables(spark, data_dir)
    return audit.find_hidden_gaps(tables.library(), tables.catalog(), as_of)


def language_fallback_coverage(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Evaluate seasons with no English listing against their most complete other-language listing."""
    tables = Tables(spark, data_dir)
    return audit.fallback_coverage(
        tables.library(), tables.read("catalog_episodes"), as_of
    )
