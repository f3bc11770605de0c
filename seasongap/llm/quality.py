"""Document quality rules, evaluated once and stored in a metrics table for downstream queries.

The table holds each document's metrics and one failure bit per rule. A policy is a pair of
bitmasks, so applying a different policy or running a rule ablation never rescans the text.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.llm.arrays import (
    factorize,
    segment_reduce,
    parent_indices,
    parent_indices_at,
    run_starts,
    make_struct_array,
    segment_sum,
)
from seasongap.llm.texts import WHITESPACE, Texts, Words, apply_text_udf, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "top_word_count",
)

# Failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "stuttering": "100 * n_stutters > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "one_word_dominates": "100 * top_word_count > 20 * n_words",
    "mostly_digits": "100 * n_digits > 30 * word_chars",
    "exclaiming": "100 * n_exclamations > 10 * n_words",
}

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    bits = {name: 1 << bit for bit, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def fails_any(rules: Iterable[str]) -> Column:
    return F.col("failures").bitwiseAND(mask(rules)) != 0


@dataclass(frozen=True)
class Policy:
    """Accepts documents that fail no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        within_tolerance = (
            F.bit_count(failures.bitwiseAND(mask(self.minor))) <= self.tolerance
        )
        return (failures.bitwiseAND(mask(self.fatal)) == 0) & within_tolerance


MINIMAL_POLICY = Policy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *MINIMAL_POLICY.fatal,
        "short_words",
        "long_words",
        "symbols",
        "shouting",
        "stuttering",
    ),
    minor=("repeated_lines", "one_word_dominates", "mostly_digits", "exclaiming"),
    tolerance=1,
)


def build_quality_metrics(docs_df: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return each row's ``doc_id``, quality metrics and ``failures`` bitmask.

    Output goes to ``path``, which must not exist yet, or to scratch storage by default. Words are
    split on ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text, and ``n_stutters`` counts words identical to the previous word.

    Null or empty text has all-zero metrics and fails ``too_short``. Null IDs and duplicate rows are
    preserved, empty input produces an empty table, and extra columns are ignored.
    """
    metrics = apply_text_udf(
        _compute_metrics, ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    )
    failures = sum(
        F.expr(condition).cast("bigint") * mask([name])
        for name, condition in RULES.items()
    )
    metrics_df = docs_df.select("doc_id", metrics.alias("measured")).select(
        "doc_id", "measured.*"
    )
    result_df = metrics_df.withColumn("failures", failures)
    if path is None:
        return materialize(result_df)
    result_df.write.parquet(path)
    return docs_df.sparkSession.read.parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and comma-separated ``failed_rules`` to the metrics."""
    failed_rules = F.concat_ws(
        ",", *(F.when(fails_any([name]), name) for name in RULES)
    )
    passes_policy = policy.keeps(F.col("failures"))
    return metrics_df.withColumns(
        {
            "kept": passes_policy,
            "policy_version": F.lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def ablate_rules(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count, per ``rule``, the failing documents and those ``policy`` rejects only because of it.

    Returns ``n_failed``, ``n_regained`` and ``words_regained``, or no rows for empty input.
    The metrics are pre-aggregated to one row per distinct failure bitmask.
    """
    failure_counts_df = metrics_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit"))
        for name in RULES
    ]
    failures = F.col("failures")
    bit = F.col("bit").cast("bigint")
    is_regained = policy.keeps(failures.bitwiseAND(F.bitwise_not(bit))) & ~policy.keeps(
        failures
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts_df.select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            sum_if("docs", failures.bitwiseAND(bit) != 0).alias("n_failed"),
            sum_if("docs", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
        )
    )


def _compute_metrics(texts: Texts) -> pa.Array:
    words = split_words(texts, WHITESPACE)
    # Assign an ID to each (text, word) pair, so equal IDs mean the same word in the same text.
    text_word_ids, _ = factorize(
        parent_indices(words.bounds) * words.vocabulary.size + words.ids
    )
    n_lines, n_distinct_lines = _count_lines(texts, words)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(texts.among(byte_values)), texts.bounds)
        )

    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(texts.bounds)
        - count_bytes(WHITESPACE + _CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_exclamations=count_bytes(b"!"),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=segment_sum(_in_repeated_phrase(text_word_ids), words.bounds),
        n_stutters=segment_sum(~run_starts(text_word_ids), words.bounds),
        top_word_count=segment_reduce(
            np.maximum, np.bincount(text_word_ids)[text_word_ids], words.bounds
        ),
    )


def _in_repeated_phrase(text_word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams. IDs are per text, so n-grams spanning texts never repeat."""
    ngram_ids = text_word_ids
    for offset in range(1, PHRASE_WORDS):
        ngram_ids, _ = factorize(
            ngram_ids[:-1] * len(text_word_ids) + text_word_ids[offset:]
        )
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(text_word_ids), bool)
    is_covered[starts[:, None] + np.arange(PHRASE_WORDS)] = True
    return is_covered


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    newlines = np.flatnonzero(texts.codes == ord("\n"))
    starts = np.union1d(texts.bounds, newlines + 1)
    lines = Texts(
        texts.data.replace(b"\n", b""), starts - np.searchsorted(newlines, starts)
    )
    line_ids, distinct_lines = lines.factorize()
    nonblank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, starts)))
    text_idx = parent_indices_at(texts.bounds, starts[nonblank_idx])
    _, first_idx = np.unique(
        text_idx * distinct_lines.size + line_ids[nonblank_idx], return_index=True
    )
    return np.bincount(text_idx, minlength=texts.size), np.bincount(
        text_idx[first_idx], minlength=texts.size
    )
