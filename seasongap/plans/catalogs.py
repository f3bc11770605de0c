"""Jobs that fetch, load and validate the episode catalog."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.dates import FEED_END_DATE, SNAPSHOT_DATE
from seasongap.folders import materialize, materialize_with_metrics, new_scratch_path
from seasongap.operators import catalog, catalog_faults, responses
from seasongap.operators.library import Library
from seasongap.sources.service import CatalogService, fetch_responses
from seasongap.sources.store import KeyedTable, VersionedFolder, publish, read_published
from seasongap.sources.tables import Tables, scan_catalog

FETCHED_EPISODES_SCHEMA = """
    series_id BIGINT, lang STRING, fetch_id BIGINT, season INT, episode INT, first_aired DATE,
    fetched_at TIMESTAMP_NTZ, is_episode BOOLEAN
"""
RESPONSES_SCHEMA = """
    fetch_id BIGINT, series_id BIGINT, lang STRING, fetched_at TIMESTAMP_NTZ, http_status INT,
    payload STRING
"""
BAD_RESPONSES_SCHEMA = f"{RESPONSES_SCHEMA}, reason STRING"


def fetch_catalog(
    library: Library,
    service: CatalogService,
    output_dir: str,
    fresh_from: date = date.max,
) -> DataFrame:
    """Request each series the audit needs from the service once, and return the response log.

    Series with a successful response logged since ``fresh_from`` are skipped. The request list is
    written first, with each request assigned a target log version. After an interruption, the next
    call only completes the pending requests in that list.
    """
    spark = library.shows.sparkSession
    response_log = _get_response_log(spark, output_dir)
    requests_path = f"{output_dir}/requests"
    first_version = response_log.next_version()
    last_version = None
    if VersionedFolder(spark, requests_path).live():
        requests = read_published(spark, requests_path)
        last_version = requests.agg(F.max("version")).first()[0]
    if last_version is None or last_version < first_version:
        stale = responses.find_stale_series(library, response_log.read(), fresh_from)
        pending, metrics = materialize_with_metrics(
            stale.select("series_id"), series=F.count("*")
        )
        num_commits = max(1, math.ceil(metrics["series"] / service.series_per_commit))
        version = first_version + F.pmod(F.xxhash64("series_id"), F.lit(num_commits))
        planned = pending.withColumn("version", version).sortWithinPartitions("version")
        requests = publish(planned, requests_path)
        last_version = first_version + num_commits - 1
    for version in range(first_version, last_version + 1):
        batch = requests.filter(F.col("version") == version)
        response_log.merge(fetch_responses(batch, service), version=version)
    return response_log.read()


def ingest_responses(raw_responses: DataFrame, output_dir: str) -> DataFrame:
    """Upsert raw responses into the stored episode table and return it as a flat catalog.

    The latest valid response replaces all rows for its series and language. Invalid responses are
    quarantined with a reason. The load is idempotent: replaying the same or older responses has
    no effect.
    """
    spark = raw_responses.sparkSession
    episodes = KeyedTable(
        spark, f"{output_dir}/episodes", FETCHED_EPISODES_SCHEMA, responses.LISTING_KEYS
    )
    quarantine = KeyedTable(
        spark, f"{output_dir}/bad_responses", BAD_RESPONSES_SCHEMA, ["fetch_id"]
    )
    validated = materialize(responses.validate_responses(raw_responses))
    quarantine.merge(
        validated.filter(F.col("reason").isNotNull()).drop("seasons").distinct()
    )
    episodes.merge(responses.get_updated_listings(validated, episodes.read()))
    return episodes.read()


def load_live_catalog(
    library: Library,
    service: CatalogService,
    output_dir: str,
    fresh_from: date = date.max,
) -> DataFrame:
    """Fetch and ingest the library's series, keeping the last valid response if a request fails.

    Ingestion is incremental: only responses not ingested by a previous run are parsed.
    """
    spark = library.shows.sparkSession
    fetch_catalog(library, service, output_dir, fresh_from)
    response_log = _get_response_log(spark, output_dir)
    checkpoint = VersionedFolder(spark, f"{output_dir}/ingested")
    episodes = ingest_responses(
        response_log.merged_since(checkpoint.next_number()), output_dir
    )
    checkpoint.commit(lambda folder: None, number=response_log.next_version() - 1)
    return catalog.filter_language(episodes)


def _get_response_log(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/responses", RESPONSES_SCHEMA, ["fetch_id"])


def catalog_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the logged catalog service responses and return the episodes they list."""
    raw_responses = Tables(spark, data_dir).read("catalog_responses")
    # Spread the work across all cores: JSON compresses so well that a few small files can take
    # minutes to parse.
    parallelism = spark.sparkContext.defaultParallelism
    if raw_responses.rdd.getNumPartitions() < parallelism:
        raw_responses = raw_responses.repartition(parallelism)
    stored = ingest_responses(
        raw_responses, output_dir or new_scratch_path(spark, "catalog")
    )
    return stored.filter("is_episode").drop("fetched_at", "is_episode")


def catalog_refresh_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_END_DATE,
    max_age_days: int = 7,
) -> DataFrame:
    """Return the series the next audit must refetch because their response is stale or missing."""
    tables = Tables(spark, data_dir)
    fresh_from = as_of - timedelta(max_age_days)
    return responses.find_stale_series(
        tables.library(), tables.read("catalog_responses"), fresh_from
    )


def catalog_tree_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the nested snapshot as a flat English episode table with parsed dates."""
    flat_catalog = scan_catalog(spark, Tables(spark, data_dir).path("catalog_series"))
    return publish(
        flat_catalog, f"{output_dir or new_scratch_path(spark, 'catalog')}/flat_catalog"
    )


def season_aired_counts(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count aired, pending and undated episodes per catalog season."""
    return catalog.count_by_air_status(Tables(spark, data_dir).catalog(), as_of)


def catalog_numbering_faults(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find seasons whose episodes are not numbered 1 to N, so the audit expects the wrong numbers."""
    return catalog_faults.find_numbering_errors(
        Tables(spark, data_dir).catalog(), as_of
    )


def catalog_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes dated before the preceding episode, which can distort aired counts."""
    return catalog_faults.find_date_anomalies(Tables(spark, data_dir).catalog())


def catalog_language_disagreements(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find seasons whose aired count in another language differs from the English count."""
    all_languages = Tables(spark, data_dir).read("catalog_episodes")
    return catalog_faults.find_language_mismatches(all_languages, as_of)


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find episodes added, removed or redated between the older nested snapshot and the flat one."""
    tables = Tables(spark, data_dir)
    old_snapshot = catalog.flatten_seasons(
        tables.read("catalog_series"), "series_id", "lang"
    )
    return catalog_faults.diff_snapshots(
        old_snapshot, tables.read("catalog_episodes"), as_of
    )
