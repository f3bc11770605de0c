"""Match apparently missing episodes to library entries that may contain them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions.filenames import MULTI_EPISODE_PATTERN
from seasongap.functions.parsing import all_not_null, to_date
from seasongap.operators.catalog import has_aired, filter_regular_seasons
from seasongap.operators.episode_sets import (
    build_catalog_masks,
    build_held_masks,
    look_up,
    exclude_held_episodes,
    filter_collected_series,
)
from seasongap.operators.gaps import find_gaps_in_multi_episode_files
from seasongap.operators.joins import join_skewed
from seasongap.operators.library import EPISODE_KEYS, Library, cast_keys, join_seasons
from seasongap.operators.library_faults import suggest_seasons
from seasongap.operators.renumbering import (
    hash_episode_name,
    match_by_air_date,
    with_file_name_numbers,
)


def explain_gaps(library: Library, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return each wanted episode's first matching ``explanation`` and its lowest ``idepisode``.

    ``inside_file``
        A multi-episode file in the library covers the episode.
    ``file_name``
        An entry of the series matches by the numbers in its file name, but not its library numbers.
    ``name_and_date``
        An entry of the series matches by name and air date, regardless of numbering.
    ``air_date``
        An entry with numbers not in the catalog matches by an air date unique to the episode.
    ``orphan``
        An entry without a show matches by number and is in one of the series' folders.
    ``absent``
        No rule matches, so the episode has to be acquired.

    The episodes are scanned three times: for the held masks, for the few candidate entries, and
    for the seasons in the orphaned entries' folders.
    """
    held = build_held_masks(library)
    season_lookup = materialize(
        cast_keys(library.directory()).select("idseason", "idshow", "series_id")
    )
    missing = filter_collected_series(
        exclude_held_episodes(filter_regular_seasons(catalog), held), held
    )
    gaps = materialize(
        missing.filter(all_not_null("episode")).select(
            *EPISODE_KEYS, hash_episode_name(), "first_aired"
        )
    )
    candidates = materialize(
        _find_candidate_entries(library.episodes, season_lookup, gaps)
    )

    join_keys = ["series_id", "name", "first_aired"]
    name_date_lookup = candidates.groupBy(*join_keys).agg(
        F.min("idepisode").alias("idepisode")
    )
    listed = build_catalog_masks(catalog, "listed")
    unlisted = look_up(candidates.filter("on_gap_date"), listed, "listed").filter(
        "NOT is_listed"
    )
    orphans = candidates.filter("idshow IS NULL").select(
        "idepisode", "season", "episode", "folder"
    )
    season_suggestions = suggest_seasons(orphans, library.episodes, season_lookup)
    matches_by_rule = {
        "inside_file": find_gaps_in_multi_episode_files(
            library.holding(candidates.drop("idshow", "series_id")), held, gaps, as_of
        ),
        "file_name": candidates.select("idepisode", "series_id", "other_numbers.*"),
        "name_and_date": join_skewed(gaps, name_date_lookup, join_keys),
        "air_date": match_by_air_date(
            unlisted.select("idepisode", "series_id", "first_aired"), catalog
        ),
        "orphan": join_seasons(
            season_suggestions.withColumnRenamed("suggested_idseason", "idseason"),
            season_lookup,
        ),
    }
    ranked_matches = (
        df.select(
            *EPISODE_KEYS,
            "idepisode",
            F.lit(rank).alias("rank"),
            F.lit(rule).alias("kind"),
        )
        for rank, (rule, df) in enumerate(matches_by_rule.items())
    )
    top_match = F.min(F.struct("rank", "kind", "idepisode")).alias("lead")
    best_matches = (
        reduce(DataFrame.union, ranked_matches).groupBy(*EPISODE_KEYS).agg(top_match)
    )
    wanted = gaps.filter(has_aired(as_of)).select(*EPISODE_KEYS).distinct()
    return wanted.join(best_matches, EPISODE_KEYS, "left").select(
        *EPISODE_KEYS,
        F.coalesce("lead.kind", F.lit("absent")).alias("explanation"),
        "lead.idepisode",
    )


def _find_candidate_entries(
    episodes: DataFrame, season_lookup: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Find entries with no show, a gap's air date, or a file name referencing other episodes."""
    gap_dates = gaps.select(
        "series_id", "first_aired", F.lit(True).alias("on_gap_date")
    ).distinct()
    entries = with_file_name_numbers(cast_keys(episodes)).select(
        *("idepisode", "idseason", "season", "episode", "other_numbers", "folder"),
        F.when(
            F.col("file_name").rlike(MULTI_EPISODE_PATTERN), F.col("file_name")
        ).alias("file_name"),
        hash_episode_name(),
        to_date("aired_text").alias("first_aired"),
    )
    return (
        join_skewed(entries, season_lookup, "idseason", "left")
        .transform(join_skewed, gap_dates, ["series_id", "first_aired"], "left")
        .filter(
            ~all_not_null("idshow")
            | F.col("on_gap_date")
            | all_not_null("other_numbers")
            | all_not_null("file_name")
        )
    )
