"""Training: the fitted model meets the L1 optimality conditions and learns the samples."""

import numpy as np
import pytest

from modelgate.operators import training

from modelgate.operators.training import accuracy, compare_strengths, cross_validate, fit_l1, train_classifier
from modelgate.operators.metrics import stratified_folds
from modelgate.plans.samples import labelled_rows


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def test_fit_meets_l1_optimality(spark):
    rng = np.random.default_rng(0)
    n, d = 300, 5
    x = rng.normal(size=(n, d)) * 3
    y = np.argmax(x[:, :3] + rng.normal(size=(n, 3)) * 0.5, axis=1) * 2 + 1  # labels 1, 3, 5
    df = spark.createDataFrame([(int(y[i]), [float(v) for v in x[i]]) for i in range(n)],
                               "label long, features array<double>")
    C = 0.05
    fit = train_classifier(df, C=C, tol=1e-9, max_iter=500)
    assert fit.model.classes == (1, 3, 5)
    w, b = fit.model.weights, fit.model.intercepts
    onehot = np.eye(3)[np.searchsorted([1, 3, 5], y)]
    grad = (_softmax(x @ w.T + b) - onehot).T @ x / n   # gradient of the mean log loss
    lam = 1.0 / (C * n)
    nz = w != 0
    assert np.allclose(grad[nz], -lam * np.sign(w[nz]), atol=lam * 0.05)
    assert np.all(np.abs(grad[~nz]) <= lam * 1.05)
    assert np.allclose(((_softmax(x @ w.T + b) - onehot)).mean(axis=0), 0, atol=1e-3)


def test_samples_are_learned(spark, sf001):
    train = labelled_rows(spark, sf001, "train")
    test = labelled_rows(spark, sf001, "test")
    fit = train_classifier(train, C=0.01)
    assert fit.n_rows == train.count()
    assert accuracy(test, fit.model) >= 0.85
    assert 0 < (fit.model.weights != 0).sum() < fit.model.weights.size


def test_cross_validate_selected_folds(spark, sf001):
    rows = stratified_folds(labelled_rows(spark, sf001, "test"), "label", "sample_id", 5)
    res = cross_validate(rows, folds=[0, 3])
    assert [r["fold"] for r in res] == [0, 3]
    total = rows.count()
    assert all(r["n_train"] + r["n_test"] == total for r in res)
    assert all(r["macro_precision"] >= 0.8 for r in res)


@pytest.mark.parametrize("first_rows", [100, 20_000])
def test_strengths_compared_together_score_like_fits_of_their_own(spark, monkeypatch, first_rows):
    monkeypatch.setattr(training, "_FIRST_ROWS", first_rows)
    monkeypatch.setattr(training, "_ROWS_PER_SHARED_TASK", 300)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 4)) * [1, 5, 20, 0] + 3
    # Label 9 stands in one fold only.
    y, fold = np.where(x[:, 0] + x[:, 1] / 5 + rng.normal(size=900) > 3.6, 7, 2), np.arange(900) % 3
    y[[3, 6]] = 9
    df = spark.createDataFrame([(int(f), int(c), [float(v) for v in r]) for f, c, r in zip(fold, y, x)], "fold int, label long, features array<double>")

    def alone(C, f):
        classes, places = np.unique(y[fold != f], return_inverse=True)
        w, b = fit_l1(x[fold != f], places, len(classes), C, 1000, 1e-9)
        found, true = classes[(x[fold == f] @ w.T + b).argmax(axis=1)], y[fold == f]
        return np.mean([(true[found == c] == c).mean() if (found == c).any() else 0 for c in set(found) | set(true)])

    scores = compare_strengths(df, [0.001, 0.1], tol=1e-9)
    assert scores == {C: pytest.approx(np.mean([alone(C, f) for f in range(3)]), abs=0.005) for C in (0.001, 0.1)}
