import random

import numpy as np
import pytest

from seasongap.llm.learning import SparseMatrix
from seasongap.llm.toxicity import (
    drop_toxic,
    predict_out_of_fold,
    sample_examples,
    score_toxicity,
    train_chain,
    train_toxicity,
)
from seasongap.sources.tables import Tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    get_executed_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import bag

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_synthetic_examples(seed: int, count: int) -> list[tuple]:
    """Generate labelled texts with placeholder insults and threats. Texts with both are severe."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        insult = rng.random() < 0.3
        threat = rng.random() < 0.3
        words = (
            generate_words(rng, 40)
            + [f"blorp{rng.randrange(999)}"] * insult
            + ["zang"] * threat
        )
        rows.append((" ".join(words), int(insult), int(threat), int(insult and threat)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        *generate_synthetic_examples(1, 600),
        ("zang", None, 1, None),
        (None, 0, 0, 0),
    ]
    examples = spark.createDataFrame(
        rows, "text STRING, insult INT, threat INT, severe INT"
    )
    return train_chain(examples, CATEGORIES)


def test_predicts_every_category_correctly_on_unseen_texts(spark, chain):
    examples = generate_synthetic_examples(2, 300)

    scores = score_toxicity(make_df(spark, [text for text, *_ in examples]), chain)

    predicted = [
        tuple(int(p >= 0.5) for p in row[2:]) for row in sorted(scores.collect())
    ]
    assert predicted == [tuple(labels) for _, *labels in examples]
    assert "Exchange" not in get_executed_plan(scores)


def test_chained_classifiers_use_upstream_probabilities(chain):
    upstream_weights = [
        classifier.weights[len(chain.features) :] for classifier in chain.links
    ]

    assert (
        list(map(len, upstream_weights)) == [0, 1, 2] and upstream_weights[2].min() > 1
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.arange(60) % 2 * 1.0
    folds = np.arange(60) % 3
    one_hot_features = SparseMatrix.of(np.eye(60))

    assert np.allclose(
        predict_out_of_fold([one_hot_features] * 3, folds, labels), 0.5, atol=0.05
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    tables = Tables(spark, data_root / "sf0.1")
    docs = tables.read("documents")
    labels = tables.read("labels")

    chain = train_toxicity(docs, labels.filter("doc_id % 4 != 0"))

    predictions_df = score_toxicity(docs, chain).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = bag(predictions_df.select("flagged", "toxic").collect())
    assert confusion_matrix[True, 1] >= 0.85 * (
        confusion_matrix[True, 1] + confusion_matrix[False, 1]
    )
    assert confusion_matrix[True, 0] <= 0.01 * (
        confusion_matrix[True, 0] + confusion_matrix[False, 0]
    )


def test_sampling_respects_limit_and_handles_duplicate_and_null_labels(spark):
    docs = make_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")]
    )
    labels = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 0), (4, 0)],
        LABELS_SCHEMA,
    )

    examples = sample_examples(docs, labels, ["toxic"]).collect()

    assert bag(examples) == bag([(1, "a"), (0, ""), (0, "e")])
    assert sample_examples(docs, labels, ["toxic"], max_examples=2).count() == 2


def test_only_flagged_rows_are_dropped(spark, chain, odd_docs):
    docs = odd_docs.union(
        with_conflicting_columns(make_df(spark, [(6, "blorp1 and zang")]))
    )

    filtered_df = drop_toxic(docs, chain)

    assert filtered_df.columns == docs.columns and bag(filtered_df.collect()) == bag(
        odd_docs.collect()
    )


def test_no_rows_are_flagged_without_training_labels(spark, odd_docs, no_docs):
    chain = train_toxicity(odd_docs, make_df(spark, [], LABELS_SCHEMA))

    flags = [row.flagged for row in score_toxicity(odd_docs, chain).collect()]
    assert flags == [False] * len(EDGE_CASE_ROWS)
    assert score_toxicity(no_docs, chain).collect() == []
