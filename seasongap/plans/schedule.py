"""Scheduled audits that write the latest report to a fixed path and keep a report history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import FEED_END_DATE, SNAPSHOT_DATE
from seasongap.folders import new_scratch_path, scratch_scope
from seasongap.operators import audit
from seasongap.operators.catalog import filter_language
from seasongap.operators.changes import CATALOG_FEED, LIBRARY_FEED
from seasongap.operators.joins import join_null_safe
from seasongap.operators.library import TITLE_SEASON_KEYS, Library
from seasongap.plans.reports import run_audit
from seasongap.sources.store import VersionedFolder
from seasongap.sources.tables import Tables


def run_scheduled_audit(
    library: Library, catalog: DataFrame, output_dir: str, as_of: date | None = None
) -> None:
    """Run the audit for ``as_of`` (default: today) and write the report, rejects and history.

    The history is committed last, and dates already in it are not audited again. An interrupted
    run is therefore safe to retry, and late-arriving data never changes a completed run.
    """
    spark = catalog.sparkSession
    as_of = as_of or date.today()
    history = VersionedFolder(spark, f"{output_dir}/history")
    previous_run = next(history.committed(up_to=as_of.toordinal()), None)
    if previous_run and previous_run.number == as_of.toordinal():
        return
    if history.next_number() > as_of.toordinal():
        raise ValueError(f"{output_dir} already has a run after {as_of}")
    with scratch_scope():
        run = run_audit(library, catalog, output_dir, as_of, single_file=True)
        report, reported_since = audit.filter_reportable(run.findings), F.lit(as_of)
        if previous_run:
            previous_report = spark.read.parquet(previous_run.path).select(
                *TITLE_SEASON_KEYS, "reported_since"
            )
            report = join_null_safe(report, previous_report, TITLE_SEASON_KEYS, "left")
            reported_since = F.coalesce("reported_since", reported_since)
        history_rows = report.select(
            F.lit(as_of).alias("audit_date"),
            *audit.report_columns(),
            reported_since.alias("reported_since"),
            "season_key",
        )
        history.commit(
            history_rows.write.parquet, is_full=False, number=as_of.toordinal()
        )


def read_audit_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report rows of all committed runs.

    ``reported_since`` is the date since which the season has been continuously reported.
    """
    runs = VersionedFolder(spark, f"{output_dir}/history").committed()
    return spark.read.parquet(*(run.path for run in runs)).drop("season_key")


def scheduled_audit_runs(
    spark: SparkSession,
    data_dir: str,
    since: date = SNAPSHOT_DATE,
    as_of: date = FEED_END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the audit on ``since`` and the first of each later month, and return the history.

    Each run applies only the changes received before its audit date.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "audit")
    library = tables.library()
    catalog_snapshot = tables.read("catalog_episodes")
    library_changes = tables.library_changes()
    catalog_changes = tables.read("catalog_changes")
    audit_date = since
    while audit_date <= as_of:
        is_received = F.col("received_at").cast("date") < F.lit(audit_date)
        episodes = LIBRARY_FEED.apply(
            library.episodes, LIBRARY_FEED.deciding(library_changes.filter(is_received))
        )
        catalog = CATALOG_FEED.apply(
            catalog_snapshot, CATALOG_FEED.deciding(catalog_changes.filter(is_received))
        )
        run_scheduled_audit(
            library.holding(episodes), filter_language(catalog), output_dir, audit_date
        )
        audit_date = (audit_date.replace(day=1) + timedelta(days=31)).replace(day=1)
    return read_audit_history(spark, output_dir)
