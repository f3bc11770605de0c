"""Validate raw catalog service responses and find series that need to be refetched."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.operators.catalog import (
    flatten_seasons,
    filter_language,
    filter_regular_seasons,
)
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import Library, held_seasons, filter_valid_series_ids

HTTP_OK = 200
LISTING_KEYS = ["series_id", "lang"]

_SEASONS_SCHEMA_TEMPLATE = (
    "ARRAY<STRUCT<season: INT, episodes: ARRAY<STRUCT<episode: INT, first_aired: {}>>>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add parsed ``seasons`` to valid responses and a rejection ``reason`` to invalid ones.

    The raw payload is retained only for invalid responses.
    """
    payload = F.col("payload")
    # Parse dates as VARIANT because a STRING field would silently accept numbers and objects.
    schema = f"seasons {_SEASONS_SCHEMA_TEMPLATE.format('VARIANT')}, _unparsed STRING"
    parsed = responses.withColumn(
        "tree", F.from_json(payload, schema, _STRICT_JSON_OPTIONS)
    )
    seasons = F.col("tree.seasons")
    reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "error_status")
        .when(~_is_single_json_object(payload), "not_a_json_object")
        .when(
            F.col("tree._unparsed").isNotNull() | _has_non_text_date(seasons),
            "wrong_shape",
        )
        .when(seasons.isNull(), "no_seasons")
    )
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "fetch_id",
        *LISTING_KEYS,
        "fetched_at",
        "http_status",
        "reason",
        F.when(~is_valid, payload).alias("payload"),
        F.when(is_valid, seasons.cast(_SEASONS_SCHEMA_TEMPLATE.format("STRING"))).alias(
            "seasons"
        ),
    )


def get_updated_listings(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Flatten the latest valid response per series and language, if newer than the stored one."""
    recency = F.struct("fetched_at", "fetch_id")
    latest = (
        validated.filter(F.col("reason").isNull())
        .groupBy(*LISTING_KEYS)
        .agg(
            F.max_by(F.struct("fetched_at", "fetch_id", "seasons"), recency).alias(
                "answer"
            )
        )
        .select(*LISTING_KEYS, "answer.*")
    )
    stored_versions = stored.select(*LISTING_KEYS, recency.alias("loaded")).distinct()
    updates = latest.join(stored_versions, LISTING_KEYS, "left").filter(
        F.col("loaded").isNull() | (recency > F.col("loaded"))
    )
    # Emit a placeholder row for a response with no seasons, so it still replaces older listings.
    padded_seasons = F.when(F.size("seasons") > 0, F.col("seasons")).otherwise(
        F.array(F.lit(None))
    )
    return flatten_seasons(
        updates.withColumn("seasons", padded_seasons),
        *LISTING_KEYS,
        "fetched_at",
        "fetch_id",
    )


def get_required_series(library: Library) -> DataFrame:
    """Return each series the audit needs from the catalog, with its season count in the library."""
    seasons = filter_regular_seasons(filter_valid_series_ids(held_seasons(library)))
    return seasons.groupBy("series_id").agg(F.count("*").alias("held_seasons"))


def find_stale_series(
    library: Library, responses: DataFrame, fresh_from: date
) -> DataFrame:
    """Return library series with no successful English response since ``fresh_from``.

    ``failed_since`` counts the failed requests since the last success.
    """
    english_responses = filter_language(responses)
    last_success = F.col("last_success")
    successes = (
        english_responses.filter(F.col("http_status") == HTTP_OK)
        .groupBy("series_id")
        .agg(F.max("fetched_at").alias("last_success"))
    )
    failures = (
        english_responses.filter(~F.col("http_status").eqNullSafe(HTTP_OK))
        .select("series_id", "fetch_id", "fetched_at")
        .distinct()
        .transform(join_skewed, successes, "series_id", "left")
        .filter(last_success.isNull() | (F.col("fetched_at") > last_success))
        .groupBy("series_id")
        .agg(F.count("*").alias("failed_since"))
    )
    return (
        get_required_series(library)
        .join(successes, "series_id", "left")
        .filter(last_success.isNull() | (last_success.cast("date") < F.lit(fresh_from)))
        .join(failures, "series_id", "left")
        .fillna({"failed_since": 0})
    )


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is a single JSON object with no trailing content.

    ``from_json`` stops after the first value, so the payload is wrapped in an array and followed by
    a sentinel, which must be the second element. The sentinel is the payload's own MD5 digest,
    which the payload cannot contain.
    """
    digest = F.md5(payload)
    json_array = F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]'))
    ends_with_brace = F.rtrim(payload, F.lit(" \t\r\n")).endswith("}")
    return F.coalesce(
        (F.get_json_object(json_array, "$[1]") == digest) & ends_with_brace,
        F.lit(False),
    )


def _has_non_text_date(seasons: Column) -> Column:
    def is_not_text(episode: Column) -> Column:
        return ~F.schema_of_variant(episode["first_aired"]).isin("STRING", "VOID")

    return F.exists(seasons, lambda season: F.exists(season["episodes"], is_not_text))
