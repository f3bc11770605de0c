"""Toxicity classification using a classifier chain with one linear model per category.

Each model takes a text's word and prefix features plus the predicted probabilities of the preceding
categories. Training uses out-of-fold probabilities to avoid label leakage, so each model weights
them according to how reliable they are on unseen texts.

Spark draws a bounded sample of the labelled documents and runs feature selection on it. Only the
selected features are collected to the driver for fitting. Scoring is one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize, scratch_scope
from seasongap.llm.arrays import (
    lengths_to_offsets,
    factorize,
    find_sorted,
    group_into_lists,
    splitmix64,
    parent_indices,
    ranges,
    run_starts,
    make_struct_array,
)
from seasongap.llm.columns import string_or_empty
from seasongap.llm.learning import LinearModel, SparseMatrix, fit_logistic
from seasongap.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    apply_text_udf,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)

# Limits on the rows, columns and nonzero values of the training matrix collected to the driver.
MAX_EXAMPLES = 30_000
MAX_FEATURES = 4096
MAX_VALUES = 1_000_000

FOLDS = 3
THRESHOLD = 0.5

# Word prefixes of these byte lengths are also features, so inflected forms share weights.
STEM_BYTES = (4, 5, 6, 7, 8)

# A feature is selected for a category if it raises the odds by more than MIN_LIFT times, with a
# log-likelihood ratio of at least MIN_EVIDENCE. This excludes common words, which only reflect
# text length.
MIN_LIFT = 2
MIN_EVIDENCE = 5.0
PENALTY = 0.1

# Keywords for each abuse category. Only used to categorize examples already labelled toxic.
SEED_WORDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "moron", "stupid"),
    "dehumanizing": ("filth", "parasite", "scum", "subhuman", "trash", "vermin"),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# An example's stratum: its fold and the bitmasks of its positive and negative labels.
_STRATUM_COLUMNS = ("fold", "yes", "no")


class ClassifierChain(NamedTuple):
    """One model per category, over the sorted ``features`` hashes and the preceding predictions."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: list[LinearModel]

    def probabilities(self, texts: Texts) -> pa.StructArray:
        inputs = _vectorize(texts, self.features)
        predictions = []
        for model in self.links:
            predictions.append(model.probabilities(inputs))
            inputs = inputs.beside(predictions[-1][:, None])
        return make_struct_array(**dict(zip(self.categories, predictions)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ClassifierChain:
    """Train a classifier chain from a binary ``toxic`` label per ``doc_id``.

    Toxic examples are categorized using ``SEED_WORDS``, and the last model predicts ``toxic``
    itself. For per-category labels, use :func:`sample_examples` and :func:`train_chain`.
    """
    examples = sample_examples(docs, labels, ["toxic"], max_examples)
    return train_chain(
        with_seeded_categories(examples, SEED_WORDS), [*SEED_WORDS, "toxic"]
    )


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids, returning ``text`` and 0, 1 or null per category.

    Sampling is hash-based, so it does not depend on row order. Null ids are dropped. Conflicting
    labels for an id resolve to 1, and multiple texts resolve to the lexicographically smallest.
    """
    valid_labels = labels.dropna(subset=["doc_id"]).dropna(
        how="all", subset=list(categories)
    )
    label_aggs = [
        F.max((F.col(name).cast("int") > 0).cast("int")).alias(name)
        for name in categories
    ]
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter by hash so that only likely candidates reach the single task that sorts them.
    num_ids = valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    candidates = valid_labels.filter(sample_key * num_ids <= 2 * max_examples + 100)
    sampled = (
        candidates.groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", string_or_empty("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return (
        texts.groupBy("doc_id", *categories)
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def with_seeded_categories(
    examples: DataFrame, seed_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a label column per category, set to 1 for toxic examples containing one of its seed words."""
    words = F.split(F.lower("text"), r"\P{L}+")
    return examples.withColumns(
        {
            name: (
                (F.col("toxic") == 1) & F.arrays_overlap(words, F.lit(list(keywords)))
            ).cast("int")
            for name, keywords in seed_words.items()
        }
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    num_folds: int = FOLDS,
    max_features: int = MAX_FEATURES,
) -> ClassifierChain:
    """Fit one model per category, in the given order, on the output of :func:`sample_examples`.

    A null label excludes an example from that category's model only. Identical texts share a fold.
    A category with no positive examples, or no examples at all, always gets a negative prediction.
    """

    def label_bitmask(label: int) -> Column:
        flags = (F.col(name).eqNullSafe(label).cast("bigint") for name in categories)
        return sum(F.shiftleft(flag, bit) for bit, flag in enumerate(flags))

    stratum = (
        F.pmod(F.xxhash64("text"), F.lit(num_folds)),
        label_bitmask(1),
        label_bitmask(0),
    )
    configure_arrow_batch_size(examples.sparkSession)
    with scratch_scope():
        sample = materialize(
            examples.select("text", *stratum).toDF("text", *_STRATUM_COLUMNS)
        )
        features, feature_masks = _select_features(
            sample, len(categories), num_folds, max_features
        )
        inputs, fold_ids, labels = _collect_vectors(sample, features, len(categories))

    models, oof_predictions = [], np.empty((len(fold_ids), 0))
    for targets, masks in zip(labels.T, feature_masks):
        models.append(
            fit_logistic(
                inputs.only_columns(masks[-1]).beside(oof_predictions), targets, PENALTY
            )
        )
        if len(models) < len(categories):
            fold_inputs = (
                inputs.only_columns(mask).beside(oof_predictions) for mask in masks[:-1]
            )
            oof_predictions = np.column_stack(
                [oof_predictions, predict_out_of_fold(fold_inputs, fold_ids, targets)]
            )
    return ClassifierChain(tuple(categories), features, models)


def predict_out_of_fold(
    fold_inputs: Iterable[SparseMatrix], fold_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    predictions = np.zeros(len(labels))
    for fold, inputs in enumerate(fold_inputs):
        is_holdout = fold_ids == fold
        model = fit_logistic(inputs, np.where(is_holdout, np.nan, labels), PENALTY)
        predictions[is_holdout] = model.probabilities(inputs)[is_holdout]
    return predictions


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``flagged`` and the ``<category>_probability`` columns for each input row.

    A text is flagged if the probability of the last category is at least ``threshold``. Null and
    empty texts have no features and get the baseline probabilities. Null ids and duplicate rows
    are scored normally, empty input produces empty output, and other columns are ignored.
    """
    scores = F.col("scores")
    return docs.select("doc_id", _predict_probabilities(chain).alias("scores")).select(
        "doc_id",
        (scores[chain.categories[-1]] >= threshold).alias("flagged"),
        *(scores[name].alias(f"{name}_probability") for name in chain.categories),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would flag, leaving the rest unchanged."""
    return docs.filter(_predict_probabilities(chain)[chain.categories[-1]] < threshold)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    return apply_text_udf(
        chain.probabilities, ", ".join(f"`{name}` DOUBLE" for name in chain.categories)
    )


def _word_features(vocabulary: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and feature hashes, ordered by word id."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(vocabulary.byte_hashes()))
    starts = vocabulary.bounds[:-1]
    lengths = np.diff(vocabulary.bounds)
    sizes = np.column_stack([lengths, np.tile(STEM_BYTES, (vocabulary.size, 1))])
    word_ids, feature_types = np.nonzero(sizes <= lengths[:, None])
    hashes = (
        prefix_sums[starts[word_ids] + sizes[word_ids, feature_types]]
        - prefix_sums[starts[word_ids]]
    )
    hashes[feature_types == 0] = splitmix64(hashes[feature_types == 0])
    return word_ids, hashes.view(np.int64)


def _extract_features(
    texts: Texts, selected_features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text ids, feature hashes and weights for the distinct words in each text.

    Weights use sublinear term frequency and are normalized by text length.
    """
    words = split_words(texts.lower(), NOT_ALPHANUMERIC)
    word_ids, hashes = _word_features(words.vocabulary)
    if selected_features is not None:
        is_selected = pc.is_in(hashes, pa.array(selected_features)).to_numpy(
            zero_copy_only=False
        )
        word_ids = word_ids[is_selected]
        hashes = hashes[is_selected]
    vocab_size = words.vocabulary.size
    features_per_word = np.bincount(word_ids, minlength=vocab_size)
    pair_keys = (parent_indices(words.bounds) * vocab_size + words.ids)[
        features_per_word[words.ids] > 0
    ]
    unique_keys, term_freqs = np.unique(pair_keys, return_counts=True)
    text_ids, word_ids = np.divmod(unique_keys, max(vocab_size, 1))
    weights = (1 + np.log(term_freqs)) / np.sqrt(
        1 + np.diff(words.bounds)[text_ids] / 100
    )
    counts = features_per_word[word_ids]
    features = hashes[ranges(lengths_to_offsets(features_per_word)[word_ids], counts)]
    return np.repeat(text_ids, counts), features, np.repeat(weights, counts)


def _vectorize(texts: Texts, features: np.ndarray) -> SparseMatrix:
    text_ids, hashes, weights = _extract_features(texts, features)
    cell_ids, flat_indices = factorize(
        text_ids * len(features) + find_sorted(features, hashes)
    )
    rows, columns = np.divmod(flat_indices, max(len(features), 1))
    values = np.bincount(cell_ids, weights).astype(float)
    return SparseMatrix(rows, columns, values, (texts.size, len(features)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies by feature and stratum for each slice of texts."""
    for batch in batches:
        stratum_keys = np.column_stack([batch[name] for name in _STRATUM_COLUMNS])
        strata, row_strata = np.unique(stratum_keys, axis=0, return_inverse=True)
        for rows, texts in iter_text_slices(batch["text"]):
            text_ids, hashes, _ = _extract_features(texts)
            hash_ids, unique_hashes = factorize(hashes)
            pair_keys = np.sort(hash_ids * texts.size + text_ids)
            feature_ids, text_ids = np.divmod(
                pair_keys[run_starts(pair_keys)], texts.size
            )
            group_keys = feature_ids * len(strata) + row_strata.ravel()[rows][text_ids]
            group_keys, doc_freqs = np.unique(group_keys, return_counts=True)
            feature_ids, stratum_ids = np.divmod(group_keys, len(strata))
            columns = [unique_hashes[feature_ids], doc_freqs, *strata[stratum_ids].T]
            yield pa.record_batch(columns, ["feature", "docs", *_STRATUM_COLUMNS])


def _select_features(
    sample: DataFrame, num_categories: int, num_folds: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most predictive features and a feature mask for each fit.

    Masks are indexed by category and holdout fold, where the last fold index is the fit on all
    data. Labels from the holdout fold are excluded when scoring features for that fit.
    """
    fits = list(product(range(num_categories), range(num_folds + 1)))

    def count_labelled_docs(mask_col: str, category: int, holdout_fold: int) -> Column:
        count_sql = f"sum(if(getbit({mask_col}, {category}) = 1 AND fold != {holdout_fold}, docs, 0))"
        return F.expr(count_sql).alias(f"{mask_col}_{category}_{holdout_fold}")

    count_aggs = [
        count_labelled_docs(mask_col, *fit)
        for fit in fits
        for mask_col in ("yes", "no")
    ]
    totals = sample.withColumn("docs", F.lit(1)).agg(*count_aggs).fillna(0).first()

    def log_likelihood_ratio(category: int, holdout_fold: int) -> Column:
        pos_col, neg_col = (
            f"{mask_col}_{category}_{holdout_fold}" for mask_col in ("yes", "no")
        )
        min_rate = 1 / (1 + (totals[neg_col] + 1) / (totals[pos_col] + 1) / MIN_LIFT)
        pos_rate = f"(({pos_col} + 1e-9) / ({pos_col} + {neg_col} + 2e-9))"
        llr = f"{pos_col} * ln({pos_rate} / {min_rate}D) + {neg_col} * ln((1 - {pos_rate}) / {1 - min_rate}D)"
        return F.expr(f"if({pos_rate} > {min_rate}D, {llr}, 0)")

    schema = ", ".join(
        f"{name} BIGINT" for name in ("feature", "docs", *_STRATUM_COLUMNS)
    )
    # The counts are already pre-aggregated, so shuffle them without another map-side aggregation.
    partial_counts = sample.mapInArrow(_count_features, schema).repartition("feature")
    top_features = (
        partial_counts.groupBy("feature")
        .agg(*count_aggs, F.sum("docs").alias("docs"))
        .select(
            "feature",
            "docs",
            F.array(*(log_likelihood_ratio(*fit) for fit in fits)).alias("evidence"),
        )
        .filter(F.array_max("evidence") >= MIN_EVIDENCE)
        .orderBy(F.array_max("evidence").desc(), "feature")
        .limit(max_features)
        .collect()
    )
    cumulative_nnz = accumulate(row.docs for row in top_features)
    selected = sorted(
        row for row, nnz in zip(top_features, cumulative_nnz) if nnz <= MAX_VALUES
    )
    feature_masks = np.array([row.evidence for row in selected]).T >= MIN_EVIDENCE
    hashes = np.array([row.feature for row in selected], np.int64)
    return hashes, feature_masks.reshape(num_categories, num_folds + 1, len(hashes))


def _collect_vectors(
    sample: DataFrame, features: np.ndarray, num_categories: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, fold ids and labels, sorted by content hash for determinism."""

    def to_sparse_vectors(texts: Texts) -> pa.Array:
        matrix = _vectorize(texts, features)
        cells = make_struct_array(column=matrix.columns, value=matrix.values)
        return group_into_lists(cells, matrix.rows, texts.size)

    cells = apply_text_udf(
        to_sparse_vectors, "ARRAY<STRUCT<column: BIGINT, value: DOUBLE>>"
    ).alias("cells")
    sort_key = F.xxhash64("text", *_STRATUM_COLUMNS).alias("key")
    table = sample.select(sort_key, cells, *_STRATUM_COLUMNS).toArrow().sort_by("key")
    rows = parent_indices(
        lengths_to_offsets(pc.list_value_length(table["cells"]).to_numpy())
    )
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(table["cells"]).flatten()
    )
    fold_ids, pos_mask, neg_mask = (
        table[name].to_numpy()[:, None] for name in _STRATUM_COLUMNS
    )
    bits = np.arange(num_categories)
    labels = np.where((pos_mask | neg_mask) >> bits & 1, pos_mask >> bits & 1, np.nan)
    return (
        SparseMatrix(rows, columns, values, (len(table), len(features))),
        fold_ids.ravel(),
        labels,
    )
