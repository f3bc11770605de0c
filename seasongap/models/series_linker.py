"""Link library shows to catalog series with a model trained on already linked shows.

Shows and series get the same blocking keys: the title, its character n-grams, the plot sentences
and the premiere date, alone or combined with studio, year and genres. Each of a show's keys votes
for the series that share it, weighted by inverse block size. In oversized blocks, the vote goes
only to the series with the nearest premiere dates before and after the show's. No key is dropped,
yet the cost is linear in both tables. A logistic regression learns the weight of each blocking
rule.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions.parsing import all_not_null, null_if_empty, to_date
from seasongap.functions.titles import tokenize_title
from seasongap.models.training import (
    is_held_out,
    fit_probability_column,
    publish_with_metrics,
)
from seasongap.operators.joins import join_skewed, keep_matching, never_broadcast
from seasongap.operators.library import SPECIALS_SEASON, cast_keys
from seasongap.operators.ordered import max_before, min_after, with_running_aggregates
from seasongap.sources.tables import Tables

# Character n-grams still match when another part of the word has a typo or a foreign suffix.
FRAGMENT_LENGTH = 6

MIN_CONFIDENCE = 0.1

# Blocks with more series than this are narrowed down by premiere date.
MAX_BLOCK_SIZE = 4
UNKNOWN_DAY = -(1 << 30)

# Each rule names an array column, then any scalar columns combined with each element to form a key.
BLOCKING_RULES = (
    ("titles",),
    ("titles", "studio"),
    ("titles", "year"),
    ("fragments",),
    ("fragments", "premiere"),
    ("fragments", "studio", "genres"),
    ("sentences",),
    ("premieres", "studio"),
    ("premieres", "studio", "genres"),
)


def link_shows(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Predict a series, with a confidence score, for every unlinked or holdout show.

    ``linked_id`` is the series referenced by a holdout show's key. It is never used as a feature.
    """
    catalog_ids = series.select(
        "series_id", F.col("series_id").alias("linked_id")
    ).distinct()
    shows_with_links = join_skewed(cast_keys(shows), catalog_ids, "series_id", "left")
    show_profiles = materialize(_build_show_profiles(shows_with_links))
    series_profiles = materialize(_build_series_profiles(series))
    candidates = materialize(_build_candidate_pairs(show_profiles, series_profiles))

    is_training = F.col("linked_id").isNotNull() & ~is_held_out("idshow")
    feature_cols = candidates.drop("idshow", "series_id", "linked_id").columns
    is_match = F.col("series_id") == F.col("linked_id")
    confidence = fit_probability_column(
        candidates.filter(is_training), feature_cols, is_match
    )
    best_matches = (
        candidates.filter(~is_training)
        .withColumn("confidence", confidence)
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
        .groupBy("idshow")
        .agg(F.max(F.struct("confidence", "vote_share", "series_id")).alias("best"))
    )
    return (
        show_profiles.filter(~is_training)
        .join(best_matches, "idshow", "left")
        .select(
            "idshow",
            F.col("linked_id").isNotNull().alias("is_holdout"),
            F.col("best.series_id").alias("predicted_series_id"),
            "best.confidence",
            "linked_id",
        )
    )


def linking_accuracy(held_out: DataFrame) -> DataFrame:
    is_correct = F.col("predicted_series_id").eqNullSafe(F.col("linked_id"))
    return held_out.agg(
        F.count("*").alias("shows"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def show_series_linker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a series for unlinked shows and report the holdout accuracy."""
    tables = Tables(spark, data_dir)
    links = link_shows(tables.library_table("tvshow"), tables.read("catalog_series"))
    published = publish_with_metrics(
        links, linking_accuracy, "series_links", output_dir
    )
    return published.drop("linked_id")


def _build_show_profiles(shows: DataFrame) -> DataFrame:
    normalized = shows.withColumns(
        {"premiere": to_date("premiere_text"), "genres": F.split("genre_text", " / ")}
    )
    return _build_profiles(normalized, "idshow", "linked_id")


def _build_series_profiles(series: DataFrame) -> DataFrame:
    regular_seasons = F.filter(
        "seasons", lambda season: season["season"] != SPECIALS_SEASON
    )
    air_dates = F.flatten(F.array_compact(regular_seasons["episodes"]))["first_aired"]
    normalized = series.withColumnsRenamed(
        {"series_name": "title", "overview": "plot", "network": "studio"}
    ).withColumn("premiere", F.array_min(F.transform(air_dates, to_date)))
    return _build_profiles(normalized, "series_id")


def _build_profiles(df: DataFrame, *id_cols: str) -> DataFrame:
    sentences = F.array_remove(F.split(F.trim("plot"), r"[.!?]+\s*"), "")
    return df.select(
        *id_cols,
        "premiere",
        tokenize_title("title").alias("words"),
        F.array_distinct(F.transform(sentences, lambda text: F.xxhash64(text))).alias(
            "sentences"
        ),
        null_if_empty("studio").alias("studio"),
        null_if_empty(
            F.array_join(F.sort_array(F.array_distinct("genres")), "/")
        ).alias("genres"),
    )


def _build_blocking_keys(profiles: DataFrame, id_col: str) -> DataFrame:
    """Return one row per profile and blocking key: rule (``kind``), hash and premiere ``day``."""

    def build_ngrams(word: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(word) - FRAGMENT_LENGTH + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.substr(word, start, F.lit(FRAGMENT_LENGTH))
        )

    def hash_keys(rule_id: int, array_col: str, *scalar_cols: str) -> Column:
        hashes = F.transform(
            array_col, lambda value: F.xxhash64(F.lit(rule_id), value, *scalar_cols)
        )
        for name in scalar_cols:
            hashes = F.when(F.col(name).isNotNull(), hashes)
        return hashes

    key_inputs = profiles.withColumns(
        {
            "titles": F.array_remove(
                F.array(F.concat_ws("", F.sort_array("words"))), ""
            ),
            "fragments": F.array_distinct(
                F.flatten(F.transform("words", build_ngrams))
            ),
            "premieres": F.array_compact(F.array("premiere")),
            "year": F.year("premiere"),
        }
    )
    key_arrays = F.array(
        *(hash_keys(rule_id, *rule) for rule_id, rule in enumerate(BLOCKING_RULES))
    )
    day = F.coalesce(F.unix_date("premiere"), F.lit(UNKNOWN_DAY)).alias("day")
    keys_by_rule = key_inputs.select(
        id_col, day, F.posexplode(key_arrays).alias("kind", "clues")
    )
    return keys_by_rule.select(id_col, "day", "kind", F.explode("clues").alias("clue"))


def _match_blocking_keys(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Join shows to series by blocking key, with its rule (``kind``) and size (``sharing``)."""
    # A series has one profile per language, so deduplicate to count it once per blocking key.
    series_keys = materialize(
        _build_blocking_keys(series, "series_id")
        .groupBy("clue", "series_id")
        .agg(F.max("day").alias("day"))
    )
    block_sizes = series_keys.groupBy("clue").agg(F.count("*").alias("sharing"))
    show_keys = materialize(
        join_skewed(
            _build_blocking_keys(shows, "idshow"), never_broadcast(block_sizes), "clue"
        )
    )
    small_block_matches = join_skewed(
        show_keys.filter(F.col("sharing") <= MAX_BLOCK_SIZE),
        series_keys.drop("day"),
        "clue",
    )

    hot_keys = show_keys.filter(F.col("sharing") > MAX_BLOCK_SIZE)
    premiere_days = (
        keep_matching(series_keys, hot_keys, "clue")
        .unionByName(hot_keys.select("clue", "day"), allowMissingColumns=True)
        .groupBy("clue", "day")
        .agg(F.min("series_id").alias("series_id"), F.count("series_id").alias("tied"))
    )
    premiere = F.when(all_not_null("series_id"), F.struct("day", "series_id", "tied"))
    neighbor_aggs = {"before": max_before(premiere), "after": min_after(premiere)}
    neighbors = F.explode(
        F.array_compact(F.array(F.coalesce(premiere, "before"), "after"))
    )
    nearest_series = (
        with_running_aggregates(
            premiere_days, ["clue"], "day", F.shiftright("day", 12), **neighbor_aggs
        )
        .select("clue", "day", neighbors.alias("near"))
        .select(
            "clue", "day", "near.series_id", (F.col("near.tied") + 1).alias("sharing")
        )
    )
    return small_block_matches.unionByName(
        join_skewed(hot_keys.drop("sharing"), nearest_series, ["clue", "day"])
    )


def _build_candidate_pairs(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Return every show-series pair matched on a blocking key, with the pair's features."""
    vote_cols = ["_".join(("votes", *rule)) for rule in BLOCKING_RULES]
    weights = [
        F.when(F.col("kind") == rule_id, 1 / F.col("sharing"))
        for rule_id in range(len(vote_cols))
    ]
    scores = [F.log1p(F.zeroifnull(F.sum(weight))) for weight in weights]
    votes = materialize(
        _match_blocking_keys(shows, series)
        .groupBy("idshow", "series_id")
        .agg(
            sum(scores).alias("weight"),
            *(score.alias(n) for score, n in zip(scores, vote_cols)),
        )
    )
    totals = votes.groupBy("idshow").agg(F.sum("weight").alias("total"))
    days_apart = F.abs(F.datediff("show.premiere", "series.premiere"))
    similarities = {
        "same_studio": F.col("show.studio") == F.col("series.studio"),
        "same_genres": F.col("show.genres") == F.col("series.genres"),
        "near_premiere": 1 / (1 + F.log1p(days_apart)),
        "shared_words": F.try_divide(
            F.size(F.array_intersect("show.words", "series.words")),
            F.size(F.array_union("show.words", "series.words")),
        ),
    }
    # A series has one profile per language, so take the highest similarity across its profiles.
    return (
        votes.join(series.alias("series"), "series_id")
        .join(shows.alias("show"), "idshow")
        .join(totals, "idshow")
        .groupBy("idshow", "linked_id", "series_id", *vote_cols)
        .agg(
            F.max(F.col("weight") / F.col("total")).alias("vote_share"),
            *(
                F.zeroifnull(F.max(value.cast("double"))).alias(n)
                for n, value in similarities.items()
            ),
        )
    )
