import numpy as np

from seasongap.llm.learning import (
    SparseMatrix,
    fit_boosted_trees,
    fit_logistic,
    sigmoid,
)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    labels = (rng.random(len(features)) < sigmoid(features @ [2, -1, 0] + 0.5)).astype(
        float
    )
    labels[::7] = np.nan

    model = fit_logistic(SparseMatrix.of(features), labels, penalty=0.1)

    assert np.allclose([*model.weights, model.intercept], [2, -1, 0, 0.5], atol=0.1)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, size=(3000, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 3] > 6)

    trees = fit_boosted_trees(
        features[:2000], labels[:2000], count=20, depth=3, rate=0.3
    )

    assert np.array_equal(
        sum(tree.predict(features[2000:]) for tree in trees) > 0, labels[2000:]
    )
