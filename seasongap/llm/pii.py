"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Spans that match a strict format are always accepted. Loose candidates are scored on format and
context by gradient-boosted trees, and accepted if their calibrated probability meets the threshold
for their kind. The trees are trained on a size-limited sample and embedded in the query as a
literal, so detection is a single projection of built-in Spark functions, with no shuffle.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.llm.columns import bind_once, string_or_empty, running, substrings
from seasongap.llm.learning import SparseMatrix, Tree, fit_boosted_trees, fit_logistic
from seasongap.llm.pii_candidates import (
    STRICT_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    features,
    find_candidate_spans,
)

MAX_EXAMPLES = 20_000
TREES, DEPTH, LEARNING_RATE = 50, 5, 0.3
PRECISION = 0.98


class Detector(NamedTuple):
    """A tree ensemble with its Platt scaling parameters and a decision threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, span: Column) -> Column:
        trees = F.from_json(
            F.lit(json.dumps([tree._asdict() for tree in self.trees])),
            "ARRAY<STRUCT<features: ARRAY<INT>, cuts: ARRAY<INT>, leaves: ARRAY<DOUBLE>>>",
        )
        n_internal_nodes = len(self.trees[0].cuts)
        levels = F.lit(list(range(n_internal_nodes.bit_length())))

        def predict_margin(feature_values: Column) -> Column:
            def predict_tree(tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    go_right = (
                        feature_values[tree["features"][node]] > tree["cuts"][node]
                    )
                    return 2 * node + 1 + go_right.cast("int")

                return tree["leaves"][
                    F.aggregate(levels, F.lit(0), descend) - n_internal_nodes
                ]

            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
            )

        return 1 / (
            1
            + F.exp(
                -self.slope * bind_once(features(span), predict_margin) - self.intercept
            )
        )

    def spans(self, text: Column) -> Column:
        """Return all strict matches, plus accepted loose ones not nested in an accepted span."""
        thresholds = F.create_map(
            *(F.lit(x) for pair in self.thresholds.items() for x in pair)
        )

        def score_span(span: Column) -> Column:
            is_strict = span["kind"].isin(
                *(generator.kind for generator in STRICT_GENERATORS)
            )
            probability = F.when(is_strict, 1.0).otherwise(self.probability(span))
            fields = (span[name].alias(name) for name in ("kind", "start", "end"))
            return F.struct(
                *fields, is_strict.alias("certain"), probability.alias("probability")
            )

        accepted = F.filter(
            F.transform(
                find_candidate_spans(text, STRICT_GENERATORS + LOOSE_GENERATORS),
                score_span,
            ),
            lambda span: span["certain"]
            | (span["probability"] >= thresholds[span["kind"]]),
        )
        pruned = F.filter(
            _with_previous_max_end(accepted),
            lambda s: s["certain"] | (s["end"] > s["reach"]),
        )
        result = F.transform(pruned, lambda span: span.dropFields("reach"))
        return _sort_spans(
            result,
            lambda s: [F.array_position(F.lit(list(KINDS)), s["kind"]), s["start"]],
        )


def train_detector(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, precision: float = PRECISION
) -> Detector:
    """Train on at most ``max_examples`` candidates from rows of ``text`` and labeled ``spans``.

    A candidate is positive if a labeled span has the same ``kind``, ``start`` and ``end``. A
    quarter of the texts is held out from tree training. This holdout is used to calibrate the
    margin with Platt scaling, and to pick each kind's lowest threshold (at least 0.5) that
    meets ``precision``.
    """
    text = string_or_empty("text")
    span = F.col("span")

    def matches_candidate(true_span: Column) -> Column:
        same_offsets = (true_span["start"] == span["start"]) & (
            true_span["end"] == span["end"]
        )
        return same_offsets & (true_span["kind"] == span["kind"])

    candidates_df = examples.select(
        F.xxhash64(text).alias("key"),
        "spans",
        F.explode_outer(find_candidate_spans(text, LOOSE_GENERATORS)).alias("span"),
    )
    sample = (
        candidates_df.filter(span.isNotNull())
        .select(
            "key",
            "span",
            F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
                "right"
            ),
        )
        .orderBy("key", "span.kind", "span.start", "right")
        .limit(max_examples)
        .select(
            F.pmod("key", F.lit(4)) == 0,
            "span.kind",
            features(span),
            F.col("right").cast("double"),
        )
        .collect()
    )
    if not sample:
        raise ValueError("the examples hold no candidate to learn from")
    held_out, kinds, rows, labels = map(np.array, zip(*sample))
    trees = fit_boosted_trees(
        rows[~held_out], labels[~held_out], TREES, DEPTH, LEARNING_RATE
    )

    kinds, labels = kinds[held_out], labels[held_out]
    margins = SparseMatrix.of(
        sum(tree.predict(rows[held_out]) for tree in trees)[:, None]
    )
    calibrator = fit_logistic(margins, labels, penalty=1.0)
    probabilities = calibrator.probabilities(margins)
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in (generator.kind for generator in LOOSE_GENERATORS)
    }
    return Detector(
        trees, float(calibrator.weights[0]), calibrator.intercept, thresholds
    )


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target ``precision``."""
    candidate_thresholds = np.nextafter(
        np.sort(probabilities[(labels == 0) & (probabilities >= 0.5)]), 2
    )
    for threshold in (0.5, *candidate_thresholds):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            break
    return float(threshold)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (sorted by kind, then start) for each row of ``docs``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability``, and a
    ``certain`` flag for strict matches. Spans may overlap. Null and empty texts have no spans.
    Null IDs and duplicate rows are processed normally, empty input produces empty output, and
    other columns are ignored.
    """
    return docs.select(
        "doc_id", bind_once(string_or_empty("text"), detector.spans).alias("spans")
    )


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Spans are fully redacted even when they overlap. Null texts stay null, and all rows and
    other columns are preserved.
    """
    return docs.withColumn(
        "text",
        bind_once(F.col("text"), lambda text: redact(text, detector.spans(text))),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace ``spans`` with placeholders. Nested spans do not get their own placeholder."""

    def gap_before(span: Column) -> Column:
        end = F.greatest(span["reach"], span["start"])
        return F.struct(span["reach"].alias("start"), end.alias("end"))

    def append_placeholder(gap: Column, span: Column) -> Column:
        return F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))

    def replace_spans(outer_spans: Column) -> Column:
        parts = F.zip_with(
            substrings(text, F.transform(outer_spans, gap_before)),
            outer_spans,
            append_placeholder,
        )
        suffix = F.substr(text, F.array_max(outer_spans["end"]) + 1)
        return F.when(
            F.size(outer_spans) > 0, F.concat(F.array_join(parts, ""), suffix)
        ).otherwise(text)

    return bind_once(
        F.filter(
            _with_previous_max_end(spans), lambda span: span["end"] > span["reach"]
        ),
        replace_spans,
    )


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = F.transform(
        spans, lambda span: F.struct(*key_fn(span), span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def _with_previous_max_end(spans: Column) -> Column:
    """Sort spans by start and add ``reach``, the maximum end offset of all preceding spans.

    Ties are ordered longest first, then strict before loose, then by descending probability.
    """

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(running(sorted_spans["end"], F.greatest), 0)
        prev_max_ends = F.slice(max_ends, 1, F.size(sorted_spans))
        return F.zip_with(
            sorted_spans, prev_max_ends, lambda span, end: span.withField("reach", end)
        )

    sorted_spans = _sort_spans(
        spans, lambda s: [s["start"], -s["end"], ~s["certain"], -s["probability"]]
    )
    return bind_once(sorted_spans, add_max_end)
