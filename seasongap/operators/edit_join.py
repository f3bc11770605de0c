"""Exact similarity join for strings within an edit distance of two.

Two edits affect at most two segments of a name. Each name therefore gets one signature per pair of
omitted segments, and each title gets one for every way those two segments could have lost or
gained a character. A matching pair always shares a signature, which serves as the blocking key.

Hot signatures, shared by many titles and names (e.g. with a long common prefix), are not joined
directly. Their omitted segments must also be within two edits, so they are used to refine the
signatures in the next iteration.
"""

from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize, materialize_with_metrics
from seasongap.operators.joins import join_skewed, keep_matching, never_broadcast

MAX_EDITS = 2

# More segments make signatures more selective and more numerous. With six, each covers two thirds.
NUM_SEGMENTS = 6

# A layout holds the indices of the two omitted segments and their length deltas from the name.
LAYOUT_FIELDS = ("first", "second", "first_growth", "second_growth")
NAME_LAYOUTS = [(*pair, 0, 0) for pair in combinations(range(NUM_SEGMENTS), MAX_EDITS)]
TITLE_LAYOUTS = [
    (*pair, *length_deltas)
    for pair in combinations(range(NUM_SEGMENTS), MAX_EDITS)
    for length_deltas in product((-1, 0, 1), repeat=MAX_EDITS)
]


def join_by_edit_distance(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Return distinct non-empty ``title``/``name`` pairs with ``edit_distance <= MAX_EDITS``."""
    distance = F.levenshtein("title", "name", MAX_EDITS).alias("edit_distance")
    scored_pairs = generate_candidate_pairs(titles, names).select("*", distance)
    return scored_pairs.filter("edit_distance >= 0").distinct()


def generate_candidate_pairs(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Generate candidate ``title``/``name`` pairs that include every true match at least once."""
    titles, names = _init_signatures(titles, "title"), _init_signatures(names, "name")
    candidates = []
    while True:
        titles, names = _extend_signatures(
            titles, "title", TITLE_LAYOUTS
        ), _extend_signatures(names, "name", NAME_LAYOUTS)
        shared, metrics = materialize_with_metrics(
            _find_shared_signatures(titles, names), crowded=F.count_if("is_crowded")
        )
        hot_signatures, cold_signatures = shared.filter("is_crowded"), shared.filter(
            "NOT is_crowded"
        )
        join_inputs = (
            keep_matching(df, cold_signatures, "signature") for df in (titles, names)
        )
        candidates.append(
            join_skewed(*map(never_broadcast, join_inputs), "signature").select(
                "title", "name"
            )
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.union, candidates)
        titles, names = (
            materialize(keep_matching(df, hot_signatures, "signature").distinct())
            for df in (titles, names)
        )


def _init_signatures(df: DataFrame, text_col: str) -> DataFrame:
    distinct_texts = df.select(text_col).filter(F.col(text_col) != "").distinct()
    return distinct_texts.withColumns({"signature": F.lit(0), "rest": F.col(text_col)})


def _extend_signatures(df: DataFrame, text_col: str, layouts: list[tuple]) -> DataFrame:
    """Hash each layout's retained segments into ``signature``, leaving omitted ones in ``rest``."""
    rest = F.col("rest")
    first, second, first_delta, second_delta = map(F.col, LAYOUT_FIELDS)
    length = F.length(rest) - first_delta - second_delta

    def segment_offset(segment: Column) -> Column:
        return F.floor(length * segment / NUM_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        segment_offset(first),
        segment_offset(first + 1) + first_delta,
        segment_offset(second) + first_delta,
        segment_offset(second + 1) + first_delta + second_delta,
        F.length(rest),
    ]
    head, first_omitted, middle, second_omitted, tail = (
        F.substr(rest, a + 1, b - a) for a, b in pairwise(offsets)
    )
    exploded_layouts = F.inline(F.expr(f"array{tuple(layouts)}")).alias(*LAYOUT_FIELDS)
    signature = F.xxhash64("signature", length, first, second, head, middle, tail)
    return (
        df.select("*", exploded_layouts)
        .filter((length >= 0) & (offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4]))
        .select(
            text_col,
            signature.alias("signature"),
            F.concat(first_omitted, second_omitted).alias("rest"),
        )
    )


def _find_shared_signatures(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Find shared signatures, flagging hot ones where refining yields fewer rows than joining."""
    title_stats = titles.groupBy("signature").agg(F.count("*").alias("titles"))
    name_stats = names.groupBy("signature").agg(
        F.count("*").alias("names"), F.max(F.length("rest")).alias("left_out")
    )
    refinement_cost = F.col("titles") * len(TITLE_LAYOUTS) + F.col("names") * len(
        NAME_LAYOUTS
    )
    is_hot = (F.col("left_out") > MAX_EDITS) & (
        F.col("titles") > refinement_cost / F.col("names")
    )
    shared = title_stats.join(never_broadcast(name_stats), "signature")
    return shared.select("signature", is_hot.alias("is_crowded"))
