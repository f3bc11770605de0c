"""Suggest fixes that would allow rejected seasons to be audited."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.operators.audit import (
    fallback_listings,
    is_incomplete,
    audit_episode_counts,
    aggregate_stored_episodes,
)
from seasongap.operators.catalog import count_aired, filter_language
from seasongap.operators.identity import resolve_redirects
from seasongap.operators.joins import join_null_safe, join_skewed
from seasongap.operators.library import (
    SEASON_KEYS,
    TITLE_SEASON_KEYS,
    UNPARSEABLE_BLOCK,
    Library,
)
from seasongap.operators.title_matching import with_title_match


def suggest_reject_remedies(
    library: Library,
    all_languages: DataFrame,
    series: DataFrame,
    redirects: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return each rejected season with the first ``remedy`` valid at ``as_of`` (default: today).

    ``redirect``
        The series id was retired, and its redirect target lists the season in English.
    ``title_match``
        Exactly one series matches the title, and it lists the season in English.
    ``other_language``
        The linked series lists the season in another language.
    ``none``
        The rejection is not a lookup failure, or no remedy applies. A remedy does not apply if it
        leaves the season incomplete and some of the season's episode numbers are unparseable.
    """
    as_of = as_of or date.today()
    english_catalog = filter_language(all_languages)
    blocks = aggregate_stored_episodes(library)
    unparseable = (
        blocks.filter(F.col("block") == UNPARSEABLE_BLOCK)
        .select(*TITLE_SEASON_KEYS)
        .distinct()
    )
    audit_rejects = audit_episode_counts(blocks, english_catalog, as_of).filter(
        "reason IS NOT NULL"
    )
    flagged_rejects = join_null_safe(
        audit_rejects,
        unparseable.withColumn("garbled", F.lit(True)),
        TITLE_SEASON_KEYS,
        "left",
    )
    rejects = materialize(
        flagged_rejects.select(
            *TITLE_SEASON_KEYS, *SEASON_KEYS, "reason", "local_count", "garbled"
        )
    )

    unmatched = rejects.filter(F.col("reason").isin("bad_series_id", "not_in_catalog"))
    redirect_targets = resolve_redirects(redirects).withColumnRenamed(
        "final_series_id", "series_id"
    )
    redirect_sources = unmatched.withColumnRenamed("series_id", "old_series_id")
    aired_counts = count_aired(english_catalog, as_of, "lang")
    remedy_inputs = {
        "redirect": (
            join_skewed(redirect_sources, redirect_targets, "old_series_id"),
            aired_counts,
        ),
        "title_match": (
            with_title_match(unmatched.drop("series_id"), series),
            aired_counts,
        ),
        "other_language": (unmatched, fallback_listings(all_languages, as_of)),
    }

    def evaluate_remedy(rank: int, remedy: str) -> DataFrame:
        remedy_columns = F.lit(rank).alias("rank"), F.lit(remedy).alias("remedy")
        fixable_seasons = join_skewed(*remedy_inputs[remedy], SEASON_KEYS).filter(
            F.col("garbled").isNull() | ~is_incomplete()
        )
        return fixable_seasons.select(
            *TITLE_SEASON_KEYS,
            F.struct(*remedy_columns, "series_id", "lang", "aired_count").alias(
                "repair"
            ),
        )

    candidates = reduce(
        DataFrame.union,
        (evaluate_remedy(*ranked) for ranked in enumerate(remedy_inputs)),
    )
    best_remedies = candidates.groupBy(*TITLE_SEASON_KEYS).agg(
        F.min("repair").alias("repair")
    )
    return join_null_safe(rejects, best_remedies, TITLE_SEASON_KEYS, "left").select(
        *TITLE_SEASON_KEYS,
        "reason",
        "local_count",
        F.coalesce("repair.remedy", F.lit("none")).alias("remedy"),
        *(f"repair.{name}" for name in ("series_id", "lang", "aired_count")),
    )
