"""Validate each show's series key by matching its episodes against the catalog.

A show is matched on its distinct (episode name, air date) pairs. A series' support is the number of
those pairs it lists exactly, and it has majority support if that is more than half of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null, to_date
from seasongap.operators.joins import join_skewed, keep_matching
from seasongap.operators.library import Library, cast_keys, join_seasons

# Fewer pairs than this could match another series by chance.
MIN_PAIRS = 3


def check_series_links(library: Library, catalog: DataFrame) -> DataFrame:
    """Return each show's ``verdict``, plus the ``evident_series_id`` and its ``support``, if any.

    The verdict is ``confirmed`` if the linked series has majority support, ``other_series`` if
    instead another series has it and outscores all others, and ``undecided`` otherwise. One join on
    the linked series confirms most shows, so only the rest are matched against the full catalog.
    """
    episodes = library.episodes.withColumn("first_aired", to_date("aired_text"))
    season_lookup = cast_keys(library.directory())
    local_pairs = join_seasons(
        _select_episode_pairs(episodes, "idseason").distinct(), season_lookup
    )
    catalog_pairs = _select_episode_pairs(catalog, "series_id")
    show_pairs = materialize(_with_support(local_pairs, catalog_pairs))
    link_support = materialize(
        show_pairs.groupBy("idshow").agg(
            F.count("*").alias("pair_count"), F.count("supports").alias("support")
        )
    )
    # Materialize so that Spark knows the size before deciding whether to shuffle ``show_pairs``.
    unconfirmed_shows = materialize(
        link_support.filter(
            ~_has_majority_support() & (F.col("pair_count") >= MIN_PAIRS)
        ).drop("support")
    )
    unconfirmed_pairs = materialize(
        join_skewed(show_pairs.select("idshow", "pair"), unconfirmed_shows, "idshow")
    )
    alternatives = _find_best_series(unconfirmed_pairs, catalog_pairs)

    shows = (
        cast_keys(library.shows)
        .join(link_support, "idshow", "left")
        .join(alternatives, "idshow", "left")
    )
    verdict = F.when(_has_majority_support(), "confirmed").when(
        all_not_null("other"), "other_series"
    )
    matched_series = F.when(
        _has_majority_support(), F.struct("support", "series_id")
    ).otherwise(F.col("other"))
    return shows.select(
        "idshow",
        F.col("series_id").alias("keyed_series_id"),
        F.zeroifnull("pair_count").alias("pair_count"),
        verdict.otherwise("undecided").alias("verdict"),
        matched_series["series_id"].alias("evident_series_id"),
        matched_series["support"].alias("support"),
    )


def _has_majority_support() -> Column:
    return 2 * F.col("support") > F.col("pair_count")


def _select_episode_pairs(df: DataFrame, id_column: str) -> DataFrame:
    pair = F.concat(
        F.col("first_aired").cast("string"), F.lit(" "), "episode_name"
    ).alias("pair")
    valid_df = df.filter((F.col("episode_name") != "") & all_not_null("first_aired"))
    return valid_df.select(id_column, pair)


def _with_support(local_pairs: DataFrame, catalog_pairs: DataFrame) -> DataFrame:
    """Return each show's distinct pairs. ``supports`` is 1 if in its linked series, else null.

    Both sides are deduplicated in windows over the join keys, so each is shuffled and sorted once.
    Duplicates cannot skew a key: ``local_pairs`` is distinct per season, and Spark also applies the
    first-row filter to ``catalog_pairs`` before the shuffle.
    """
    join_keys = ["series_id", "pair"]
    window = Window.partitionBy(*join_keys)
    is_duplicate = (
        F.lag("idshow").over(window.orderBy("idshow")).eqNullSafe(F.col("idshow"))
    )
    deduplicated = local_pairs.withColumn("is_repeat", is_duplicate).filter(
        "NOT is_repeat"
    )
    ranked_catalog = catalog_pairs.withColumn(
        "supports", F.row_number().over(window.orderBy("pair"))
    )
    joined = deduplicated.join(ranked_catalog.filter("supports = 1"), join_keys, "left")
    return joined.select("idshow", "pair", "supports")


def _find_best_series(local_pairs: DataFrame, catalog_pairs: DataFrame) -> DataFrame:
    """Return each show's top series as ``other``, if it has majority support and is not tied.

    A series with majority support must list a pair from the rarer half, so only those generate
    candidates. Common pairs, such as a pilot with a placeholder date, are only used to verify them.
    The catalog is first filtered to the relevant pairs, so it is shuffled in full only once.
    """
    catalog_pairs = materialize(
        keep_matching(catalog_pairs, local_pairs, "pair").distinct()
    )
    pair_frequencies = catalog_pairs.groupBy("pair").count()
    tiered_pairs = materialize(
        join_skewed(local_pairs, pair_frequencies, "pair").withColumn(
            "tier", F.floor(F.log2("count"))
        )
    )
    tier_window = Window.partitionBy("idshow").orderBy(F.desc("tier"))
    rare_tiers = (
        tiered_pairs.groupBy("idshow", "pair_count", "tier")
        .count()
        .withColumn("support", F.sum("count").over(tier_window))
        .filter(_has_majority_support())
    )
    rare_matches = join_skewed(
        keep_matching(tiered_pairs, rare_tiers, ["idshow", "tier"]),
        catalog_pairs,
        "pair",
    )
    common_counts = rare_tiers.groupBy("idshow").agg(
        F.min(F.expr("support - count")).alias("common")
    )
    # Prune candidates that cannot reach a majority even if they match every common pair.
    candidates = (
        join_skewed(
            rare_matches.groupBy("idshow", "pair_count", "series_id").count(),
            common_counts,
            "idshow",
        )
        .withColumn("support", F.col("count") + F.col("common"))
        .filter(_has_majority_support())
    )
    verified = (
        join_skewed(tiered_pairs, candidates.select("idshow", "series_id"), "idshow")
        .transform(join_skewed, catalog_pairs, ["series_id", "pair"], "left_semi")
        .groupBy("idshow", "pair_count", "series_id")
        .agg(F.count("*").alias("support"))
        .filter(_has_majority_support())
    )
    best_matches = verified.groupBy("idshow").agg(
        F.max(F.struct("support", "series_id")).alias("other"),
        F.min(F.struct(-F.col("support"), "series_id")).alias("rival"),
    )
    return best_matches.filter("other.series_id = rival.series_id").drop("rival")
