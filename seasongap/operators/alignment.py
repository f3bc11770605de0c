"""Align shows numbered in disc or running (absolute) order with the catalog's aired order.

Each entry, whether or not its numbers can be parsed, is matched by the first rule that applies:

``name_and_date``
    Its episode name and air date together match exactly one episode of its series.
``as_filed``
    The catalog episode with its stored numbers has the same name or air date.
``name``, ``date``
    That field alone matches exactly one episode.
``sequence``
    The entries matched above with the same number, or else its nearest matched neighbors in the
    season, all have the same offset, and applying that offset gives an episode in the catalog.
``as_filed``
    Its stored numbers exist in the catalog.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import ScratchFolder, materialize, scratch_scope
from seasongap.functions import masks
from seasongap.functions.numbers import collect_sorted_numbers
from seasongap.functions.parsing import all_not_null, to_date
from seasongap.functions.positions import decode_episode, encode_position, decode_season
from seasongap.operators.catalog import filter_regular_seasons
from seasongap.operators.episode_sets import (
    BLOCK_KEYS,
    build_aired_masks,
    build_catalog_masks,
    look_up,
)
from seasongap.operators.joins import join_skewed, keep_matching
from seasongap.operators.library import EPISODE_KEYS, SEASON_KEYS, Library, cast_keys
from seasongap.operators.ordered import (
    max_before,
    min_after,
    number_chunk,
    with_running_aggregates,
)
from seasongap.operators.renumbering import (
    build_unique_episode_lookup,
    hash_episode_name,
)

ENTRY_COLUMNS = ("idepisode", "idshow", *EPISODE_KEYS, "filed")
SHOW_SEASON_KEY = ["idshow", *SEASON_KEYS]
MATCH_COLUMNS = ("name", "first_aired")
MATCH_RULES = {
    "name_and_date": MATCH_COLUMNS,
    "name": ("name",),
    "date": ("first_aired",),
}

# A single misnumbered episode is treated as a mistake. This many or more indicate another ordering.
MIN_REORDERED = 2


class Alignment(NamedTuple):
    """The mapping of library entries to catalog positions.

    Most entries match the catalog on their stored numbers and all available metadata. These are
    kept only as per-show ``in_place`` bitmasks. Each row of ``others`` has its ``filed`` position,
    ``aligned`` position and match rule (``evidence``). Unparseable or unmatched positions are null.
    """

    in_place: DataFrame
    others: DataFrame


def align_episodes(library: Library, catalog: DataFrame) -> Alignment:
    """Align every entry whose show has a series id. Duplicate rows count once."""
    catalog_episodes = catalog.select(*EPISODE_KEYS, hash_episode_name(), "first_aired")
    number_matches = materialize(_match_by_stored_numbers(library, catalog_episodes))
    in_place = number_matches.filter("doubt IS NULL").drop("doubt")
    unconfirmed = number_matches.filter(all_not_null("doubt")).select(
        *SHOW_SEASON_KEY, "doubt.*"
    )

    result_folder = ScratchFolder(catalog.sparkSession)
    with scratch_scope():
        metadata_matches = materialize(
            _match_by_metadata(unconfirmed, catalog_episodes)
        )
        matched = metadata_matches.filter(all_not_null("aligned"))
        unmatched = metadata_matches.filter("aligned IS NULL").select(*ENTRY_COLUMNS)
        sequence_matches = _match_by_sequence(
            unmatched, Alignment(in_place, matched), catalog
        )
        return Alignment(in_place, result_folder.store(matched.union(sequence_matches)))


def build_renumbering_plan(alignment: Alignment) -> DataFrame:
    """Return the entries that need renumbering. Unparseable ``filed`` numbers are null."""
    target = F.col("aligned")
    return alignment.others.filter(
        all_not_null("aligned") & ~target.eqNullSafe(F.col("filed"))
    ).select(
        "idepisode",
        "idshow",
        "series_id",
        F.col("season").alias("filed_season"),
        F.col("episode").alias("filed_episode"),
        decode_season(target).alias("season"),
        decode_episode(target).alias("episode"),
        "evidence",
    )


def audit_aligned(alignment: Alignment, catalog: DataFrame, as_of: date) -> DataFrame:
    """Report each held regular season's ordering and missing episodes before and after alignment.

    An episode counts as renumbered if none of its copies is stored at its aligned position. The
    order is ``running`` if those with parseable numbers all have the same positive offset, ``disc``
    if they are reordered in any other way, and ``aired`` otherwise.
    """
    filed, target = F.col("filed"), F.col("aligned")
    shift = F.when(filed != target, F.try_subtract(filed, target))
    confirmed = alignment.in_place.withColumns(
        dict.fromkeys(("filed", "aligned"), F.col("in_place"))
    )
    filed_masks = _select_block_keys(
        alignment.others, filed, filed=masks.bit_mask(filed)
    )
    aligned_masks = _select_block_keys(
        alignment.others,
        target,
        aligned=masks.bit_mask(target),
        in_place=masks.bit_mask(F.when(filed == target, target)),
        elsewhere=masks.bit_mask(F.when(filed != target, target)),
        shift=shift,
    )
    held_masks = (
        confirmed.unionByName(filed_masks, allowMissingColumns=True)
        .unionByName(aligned_masks, allowMissingColumns=True)
        .groupBy(*BLOCK_KEYS)
        .agg(
            *(
                F.bit_or(name).alias(name)
                for name in ("filed", "aligned", "in_place", "elsewhere")
            ),
            F.min("shift").alias("least_shift"),
            F.max("shift").alias("greatest_shift"),
        )
    )

    def collect_missing(mask_col: str) -> Column:
        missing_mask = masks.without(F.col("aired"), F.col(mask_col))
        return collect_sorted_numbers(masks.to_numbers(F.col("block"), missing_mask))

    def count_renumbered(mask_col: str) -> Column:
        return masks.count_numbers(masks.without(F.col(mask_col), F.col("in_place")))

    min_shift = F.min("least_shift")
    filing_order = (
        F.when(count_renumbered("elsewhere") < MIN_REORDERED, "aired")
        .when((min_shift == F.max("greatest_shift")) & (min_shift > 0), "running")
        .otherwise("disc")
    )
    blocks = build_aired_masks(filter_regular_seasons(catalog), as_of).join(
        held_masks, BLOCK_KEYS, "left"
    )
    seasons = blocks.groupBy(*SEASON_KEYS).agg(
        filing_order.alias("filing_order"),
        masks.count_numbers("aired").alias("aired_episodes"),
        count_renumbered("aligned").alias("renumbered_episodes"),
        collect_missing("filed").alias("missing_as_filed"),
        collect_missing("aligned").alias("missing"),
        F.count(F.coalesce("filed", "aligned")).alias("held_blocks"),
    )
    return seasons.filter("held_blocks > 0").drop("held_blocks")


def _match_by_stored_numbers(
    library: Library, catalog_episodes: DataFrame
) -> DataFrame:
    """Join the catalog on stored numbers. Confirmed entries become masks, the rest ``doubt``."""
    air_date = to_date("aired_text").alias("first_aired")
    projected = cast_keys(library.episodes).select(
        "idepisode", "idseason", "season", "episode", hash_episode_name(), air_date
    )
    entries = cast_keys(library.rows(projected)).filter(all_not_null("series_id"))

    def build_conditions(*names: str) -> list[Column]:
        return [F.col(name) == F.col(f"listed_{name}") for name in names]

    prefixed_catalog = catalog_episodes.toDF(
        *(f"listed_{name}" for name in catalog_episodes.columns)
    )
    same_name, same_date = build_conditions(*MATCH_COLUMNS)
    joined = entries.join(
        prefixed_catalog,
        [*build_conditions(*EPISODE_KEYS), same_name | same_date],
        "left",
    )
    has_match = all_not_null("listed_series_id")
    is_confirmed = (
        has_match
        & (same_name | ~all_not_null("name"))
        & (same_date | ~all_not_null("first_aired"))
    )
    entry = F.struct(
        "idepisode", "episode", *MATCH_COLUMNS, has_match.alias("partly_agrees")
    )
    unconfirmed_entry = F.when(is_confirmed, None).otherwise(entry).alias("doubt")
    episode = F.col("episode")
    blocks = joined.groupBy(
        *SHOW_SEASON_KEY, masks.block_index(episode).alias("block"), unconfirmed_entry
    )
    return blocks.agg(masks.aggregate_mask(episode).alias("in_place"))


def _build_placement(position: Column, rule_name: str) -> Column:
    placement = F.struct(position.alias("aligned"), F.lit(rule_name).alias("evidence"))
    return F.when(position.isNotNull(), placement)


def _match_by_metadata(
    unconfirmed: DataFrame, catalog_episodes: DataFrame
) -> DataFrame:
    entries = unconfirmed.withColumn(
        "filed", encode_position(F.col("season"), F.col("episode"))
    )
    for rule_name, match_cols in MATCH_RULES.items():
        lookup = build_unique_episode_lookup(
            catalog_episodes, *match_cols, among=unconfirmed
        ).select(
            "series_id",
            *match_cols,
            _build_placement(F.col("position"), rule_name).alias(f"by_{rule_name}"),
        )
        entries = join_skewed(entries, lookup, ["series_id", *match_cols], "left")
    as_filed_match = F.when(
        F.col("partly_agrees"), _build_placement(F.col("filed"), "as_filed")
    )
    match = F.coalesce("by_name_and_date", as_filed_match, "by_name", "by_date")
    return entries.withColumn("match", match).select(*ENTRY_COLUMNS, "match.*")


def _match_by_sequence(
    unmatched: DataFrame, alignment: Alignment, catalog: DataFrame
) -> DataFrame:
    """Match by neighbor offsets, using one anchor per stored number in seasons with any offset."""
    filed, shift = F.col("filed"), F.col("shift")
    matched = alignment.others.filter(all_not_null("filed")).withColumn(
        "shift", F.try_subtract("aligned", filed)
    )
    shifted = matched.filter(shift != 0)
    confirmed = (
        keep_matching(alignment.in_place, shifted, SHOW_SEASON_KEY)
        .withColumn(
            "episode", F.explode(masks.to_numbers(F.col("block"), F.col("in_place")))
        )
        .withColumns(
            {
                "filed": encode_position(F.col("season"), F.col("episode")),
                "shift": F.lit(0),
            }
        )
    )
    unmatched_positions = unmatched.filter(all_not_null("filed")).withColumn(
        "is_open", F.lit(True)
    )
    positions = materialize(
        keep_matching(matched, shifted, SHOW_SEASON_KEY)
        .unionByName(confirmed, allowMissingColumns=True)
        .unionByName(unmatched_positions, allowMissingColumns=True)
        .groupBy(*SHOW_SEASON_KEY, "filed")
        .agg(
            F.when(F.min(shift) == F.max(shift), F.min(shift)).alias("shift"),
            F.bool_or("is_open").alias("is_open"),
        )
    )
    anchor = F.when(all_not_null("shift"), F.struct(filed, shift))
    neighbor_aggs = {"before": max_before(anchor), "after": min_after(anchor)}
    shift_cols = ("before.shift", "after.shift")
    inferred_shift = F.coalesce(
        shift,
        F.when(F.least(*shift_cols) == F.greatest(*shift_cols), F.least(*shift_cols)),
    )
    candidates = F.array(
        _build_placement(F.try_add(filed, inferred_shift), "sequence"),
        _build_placement(filed, "as_filed"),
    )
    target = F.col("guess.aligned")
    placements = (
        with_running_aggregates(
            positions, SHOW_SEASON_KEY, "filed", number_chunk(filed), **neighbor_aggs
        )
        .filter("is_open")
        .select(
            "idshow",
            "series_id",
            "filed",
            F.posexplode(candidates).alias("rank", "guess"),
        )
        .withColumns(
            {"season": decode_season(target), "episode": decode_episode(target)}
        )
        .transform(look_up, build_catalog_masks(catalog, "listed"), "listed")
        .filter("is_listed")
        .groupBy("idshow", "filed")
        .agg(F.min_by("guess", "rank").alias("match"))
    )
    return join_skewed(unmatched, placements, ["idshow", "filed"], "left").select(
        *ENTRY_COLUMNS, "match.*"
    )


def _select_block_keys(
    entries: DataFrame, position: Column, **extra_cols: Column
) -> DataFrame:
    return entries.select(
        "series_id",
        decode_season(position).alias("season"),
        masks.block_index(decode_episode(position)).alias("block"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )
