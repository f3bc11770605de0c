"""Detect benchmark contamination with suffix arrays and drop the affected training documents.

Each task splits its documents into shards and builds a word-level suffix array for each. Every
suffix of every benchmark item is looked up in every shard, so the corpus is never shuffled. Words
are runs of letters, digits and non-ASCII characters, and are compared exactly after ASCII
lowercasing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import IterationCheckpoint
from seasongap.llm.arrays import (
    group_into_lists,
    parent_indices_at,
    ranges,
    run_starts,
    make_struct_array,
)
from seasongap.llm.columns import string_or_empty, unique_column_name
from seasongap.llm.texts import NOT_ALPHANUMERIC, Texts, apply_text_udf, split_words

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

# Maximum bytes of benchmark text per broadcast. Larger benchmarks are searched block by block.
BLOCK_BYTES = 16 << 20

_MATCH_RESULT_SCHEMA = """
    n_words BIGINT,
    matches ARRAY<STRUCT<start: BIGINT, length: BIGINT, item_id: STRING, item_start: BIGINT>>
"""


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``n_hit`` for each row of ``docs``.

    A match is a word sequence that appears verbatim in a ``benchmark`` item and cannot be extended
    in either direction. It spans at least ``window`` words, or all of a shorter item. ``matches``
    holds each match's ``start`` and ``length`` in words, its ``item_id`` as a string and its
    ``item_start``. ``n_hit`` counts the words covered by at least one match.

    Null or empty texts and items have no words and never match. Duplicate items count once, and
    items with null IDs are matched normally. Duplicate documents produce duplicate rows, empty
    input produces empty output, and other columns are ignored.
    """
    with_matches = _add_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, "found", window, block_bytes
    )
    result = with_matches.select(
        "doc_id", "found.n_words", F.sort_array("found.matches").alias("matches")
    )
    return result.withColumn("n_hit", _count_covered_words(F.col("matches")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no match, unchanged. Null and empty texts are kept."""
    match_col = unique_column_name(docs, "found")
    with_matches = _add_benchmark_matches(
        docs, benchmark, match_col, window, block_bytes
    )
    return with_matches.filter(F.size(F.col(match_col)["matches"]) == 0).drop(match_col)


def longest_match_per_item(matches: DataFrame) -> DataFrame:
    """Return each leaked item's longest match, breaking ties by lowest ``doc_id``, then start."""
    exploded = matches.select("doc_id", F.inline("matches"))
    match = F.struct("length", "doc_id", "start", "item_start")
    longest = F.min_by(
        match, F.struct(-F.col("length"), "doc_id", "start", "item_start")
    )
    return (
        exploded.groupBy("item_id")
        .agg(longest.alias("best"))
        .select("item_id", "best.*")
    )


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    Word IDs must be less than ``len(words)``, and the last one must be unique. Each iteration sorts
    only the suffixes that are still tied.
    """
    size = len(words)
    order = np.arange(size)
    tied = np.arange(size)
    rank = words.copy()
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + step, mode="clip")
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_idx]
        is_run_start = run_starts(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step *= 2
    return order


class _Shard:
    """Suffix array over concatenated documents, each terminated by a unique sentinel ID."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.suffixes = suffix_array(words)
        # Suffix ranks, grouped by preceding word.
        self.ranks_after = np.sort(
            words[self.suffixes - 1] * len(words) + np.arange(len(words))
        )

    def first_at_least(
        self, word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each suffix range for the lower bound of ``word`` at offset ``depth``.

        The suffixes in a range must share their first ``depth`` words.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.words[self.suffixes[middle] + depth] < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low

    def beginnings(
        self, prev_word: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and position of each left-maximal match.

        These are the suffixes not preceded by their range's ``prev_word``.
        """
        range_idx = np.repeat(np.arange(len(low)), high - low)
        positions = self.suffixes[ranges(low, high - low)]
        is_left_maximal = self.words[positions - 1] != prev_word[range_idx]
        return range_idx[is_left_maximal], positions[is_left_maximal]

    def has_beginning(
        self, prev_word: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return whether each range has any :meth:`beginnings`, without scanning its suffixes."""
        group_offset = prev_word.astype(np.int64) * len(self.words)
        first, last = np.searchsorted(
            self.ranks_after, [group_offset + low, group_offset + high]
        )
        return last - first < high - low

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the shard position, length and ``query`` start of each maximal exact match.

        Only matches of at least ``min_lengths`` words are returned. Each query suffix's range is
        narrowed one word at a time, so a position that leaves it has matched exactly the words
        consumed so far. ``query`` uses -1 after each item and for words missing from the shard.
        """
        matches = [np.empty((3, 0), np.int64)]
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.words))
        depth = 0
        while len(starts):
            word = query[starts + depth]
            prev_word = query[starts - 1]
            new_low = self.first_at_least(word, depth, low, high)
            new_high = self.first_at_least(word + 1, depth, new_low, high)
            eligible = np.flatnonzero(min_lengths <= depth)
            for begin, end in ((low, new_low), (new_high, high)):
                range_idx, positions = self.beginnings(
                    prev_word[eligible], begin[eligible], end[eligible]
                )
                matches.append(
                    np.stack(
                        [
                            positions,
                            np.full_like(positions, depth),
                            starts[eligible][range_idx],
                        ]
                    )
                )
            # Prune ranges with no left-maximal match: an earlier query suffix already covers them.
            active = self.has_beginning(prev_word, new_low, new_high)
            starts, min_lengths, low, high = (
                x[active] for x in (starts, min_lengths, new_low, new_high)
            )
            depth += 1
        return np.concatenate(matches, axis=1)


def _add_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add the match results as the struct column ``output_col``.

    Rows are checkpointed between benchmark blocks so that a task holds only one block at a time.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    search_cols = (
        _build_search_column(block, window)
        for block in _split_benchmark(benchmark, block_bytes)
    )
    result = docs.withColumn(output_col, next(search_cols))
    checkpoint = IterationCheckpoint(docs.sparkSession)
    for search_col in search_cols:
        matches = F.concat(F.col(output_col)["matches"], search_col["matches"])
        result = checkpoint.store(result).withColumn(
            output_col, F.col(output_col).withField("matches", matches)
        )
    return result


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the benchmark into blocks of about ``block_bytes`` and deduplicate each."""
    items = benchmark.select(
        F.col("item_id").cast("string"), string_or_empty("text").alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).distinct()


def _build_search_column(block: DataFrame, window: int) -> Column:
    items = block.toArrow()
    words = split_words(Texts.of(items["text"]).lower(), NOT_ALPHANUMERIC)
    broadcast = block.sparkSession.sparkContext.broadcast(
        (
            items["item_id"].combine_chunks(),
            words.vocabulary.to_arrow(),
            words.ids,
            words.bounds,
        )
    )
    return apply_text_udf(
        lambda texts: _search_shard(texts, window, *broadcast.value),
        _MATCH_RESULT_SCHEMA,
        SHARD_BYTES,
    )


def _search_shard(
    texts: Texts,
    window: int,
    item_ids: pa.Array,
    item_vocabulary: pa.Array,
    item_words: np.ndarray,
    item_bounds: np.ndarray,
) -> pa.Array:
    words = split_words(texts.lower(), NOT_ALPHANUMERIC)
    shard_words = np.insert(
        words.ids, words.bounds[1:], words.vocabulary.size + np.arange(texts.size)
    )
    text_starts = words.bounds + np.arange(len(words.bounds))

    vocab_map = (
        pc.index_in(item_vocabulary, words.vocabulary.to_arrow())
        .fill_null(-1)
        .to_numpy()
    )
    query = np.insert(vocab_map[item_words], item_bounds[1:], -1)
    item_starts = item_bounds + np.arange(len(item_bounds))
    item_lengths = np.diff(item_bounds)
    min_lengths = np.clip(item_lengths, 1, window)
    suffix_counts = item_lengths - min_lengths + 1
    positions, match_lengths, starts = _Shard(shard_words).maximal_matches(
        query,
        ranges(item_starts[:-1], suffix_counts),
        np.repeat(min_lengths, suffix_counts),
    )

    text_idx = parent_indices_at(text_starts, positions)
    item_idx = parent_indices_at(item_starts, starts)
    matches = make_struct_array(
        start=positions - text_starts[text_idx],
        length=match_lengths,
        item_id=item_ids.take(item_idx),
        item_start=starts - item_starts[item_idx],
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        matches=group_into_lists(matches, text_idx, texts.size),
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("bigint").alias("covered"),
            max_end.cast("bigint").alias("reach"),
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], match["start"]), max_end
        )

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_match)["covered"]
