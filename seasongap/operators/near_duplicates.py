"""Detect shows with nearly identical episodes using an exact set-similarity join.

Identical sets are deduplicated before the search. Prefix filtering requires candidates to share one
of their rarest items (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007), so common
items such as a pilot do not generate candidate pairs. No set is ever collected into a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.operators.joins import join_salted, join_skewed
from seasongap.operators.library import Library

# Items of similar frequency are hashed into this many tiers of the frequency ordering.
TIERS_PER_FREQUENCY = 64


def find_near_duplicate_shows(
    library: Library, threshold: float = 0.8, min_episodes: int = 3
) -> DataFrame:
    """Find show pairs whose (episode name, air date) sets meet a Jaccard ``threshold``."""
    show_items = materialize(_extract_show_items(library))
    members = materialize(_group_equal_sets(show_items, min_episodes))
    sets = members.filter("idshow = set_id").select("idshow", "set_id", "size")
    similar_pairs = _find_similar_sets(
        join_skewed(show_items, sets, "idshow").drop("idshow"), threshold
    )
    identical_pairs = (
        members.filter("idshow != set_id")
        .select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"))
        .distinct()
        .withColumn("similarity", F.lit(1.0))
    )
    pairs = similar_pairs.unionByName(identical_pairs)
    for side in "ab":
        shows = members.select(
            F.col("set_id").alias(f"set_{side}"), F.col("idshow").alias(side)
        )
        pairs = join_skewed(pairs, shows, f"set_{side}")
    return pairs.filter("set_a != set_b OR a < b").select(
        F.least("a", "b").alias("idshow_a"),
        F.greatest("a", "b").alias("idshow_b"),
        "similarity",
    )


def _extract_show_items(library: Library) -> DataFrame:
    """Return each show's distinct items. A length prefix makes the name/date boundary unambiguous."""
    name = F.col("episode_name")
    air_date = F.col("aired_text")
    valid_episodes = library.episodes.filter((name != "") & (air_date != ""))
    item = F.concat_ws(":", F.length(name), name, air_date)
    return library.rows(valid_episodes).select("idshow", item.alias("item")).distinct()


def _group_equal_sets(show_items: DataFrame, min_size: int) -> DataFrame:
    """Return each show's set ``size`` and ``set_id``, the lowest show id with an identical set."""
    digests = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)
    }
    shows = (
        show_items.groupBy("idshow")
        .agg(
            F.count("*").alias("size"),
            *(digest.alias(name) for name, digest in digests.items()),
        )
        .filter(F.col("size") >= min_size)
    )
    fingerprint = ["size", *digests]
    sets = shows.groupBy(*fingerprint).agg(F.min("idshow").alias("set_id"))
    return join_skewed(shows, sets, fingerprint).select("idshow", "set_id", "size")


def _find_similar_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Return the unique pairs of sets that meet the threshold, with their exact similarity."""
    tier = F.floor(F.log2("count")) * TIERS_PER_FREQUENCY + F.pmod(
        F.xxhash64("item"), F.lit(TIERS_PER_FREQUENCY)
    )
    tiers = (
        items.groupBy("item")
        .count()
        .filter("count > 1")
        .select("item", tier.alias("tier"))
    )
    shared_items = materialize(join_skewed(items, tiers, "item"))
    candidates = _generate_candidate_pairs(shared_items, threshold)
    overlaps = (
        join_skewed(candidates, _select_join_side(shared_items, "a"), "set_a")
        .join(_select_join_side(shared_items, "b"), ["set_b", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
    )
    similarity = _jaccard(F.col("count"), "size_a", "size_b").alias("similarity")
    return overlaps.select("set_a", "set_b", similarity).filter(
        F.col("similarity") >= threshold
    )


def _generate_candidate_pairs(shared_items: DataFrame, threshold: float) -> DataFrame:
    """Generate pairs of sets, smaller first, whose prefixes (rarest items) overlap.

    ``reach`` counts a set's items in a given tier and all more frequent tiers. It is an upper bound
    on the overlap with any set whose rarest item in common with it is in that tier.
    """
    tier_window = Window.partitionBy("set_id").orderBy(F.desc("tier"))
    prefix_tiers = (
        shared_items.groupBy("set_id", "size", "tier")
        .count()
        .withColumn("reach", F.sum("count").over(tier_window))
        .filter(F.col("reach") / F.col("size") >= threshold)
    )
    prefixes = join_skewed(shared_items.drop("size"), prefix_tiers, ["set_id", "tier"])
    smaller_set_prefixes = prefixes.filter(
        _jaccard(F.col("reach"), "size", "size") >= threshold
    )
    return (
        _select_join_side(smaller_set_prefixes, "a", "size", "reach")
        .transform(
            join_salted,
            _select_join_side(prefixes, "b", "size", "reach"),
            ["item"],
            "set_a",
            counted=shared_items,
        )
        .filter(F.array("size_a", "set_a") < F.array("size_b", "set_b"))
        .filter(
            _jaccard(F.least("reach_a", "reach_b"), "size_a", "size_b") >= threshold
        )
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _jaccard(overlap: Column, size: str, other_size: str) -> Column:
    return overlap / (F.col(size) + F.col(other_size) - overlap)


def _select_join_side(items: DataFrame, side: str, *columns: str) -> DataFrame:
    suffixed = (F.col(name).alias(f"{name}_{side}") for name in columns)
    return items.select("item", F.col("set_id").alias(f"set_{side}"), *suffixed)
