"""Predictions of stored linear classifiers as column expressions.

A stored model is a class list, a row-major weight matrix (one row of
``n_features`` per class) and one intercept per class. The prediction is the
class with the largest ``w_k . x + b_k``; ties go to the earlier class.

Two forms:

* ``fixed_model_prediction``: one model known when the plan is built. Its
  weights become literals, and only the non-zero ones (an L1 model is sparse)
  enter the expression, which Spark compiles into generated code.
* ``row_model_prediction``: the model differs by row (after a join to the
  model table), so the weights are array columns folded with higher-order
  functions.

Both add the weighted terms in feature order and then the intercept, so they
give the same numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A multiclass linear classifier held on the driver (a few KB)."""

    classes: tuple
    weights: np.ndarray  # shape (n_classes, n_features)
    intercepts: np.ndarray  # shape (n_classes,)
    model_name: str | None = None
    version: int | None = None
    model_path: str | None = None

    @property
    def n_features(self) -> int:
        return int(self.weights.shape[1])

    @classmethod
    def from_row(cls, row) -> "LinearModel":
        """Build from a row shaped like the model store table."""
        classes = tuple(int(c) for c in row["classes"])
        n = int(row["n_features"])
        w = np.asarray(row["weights"], dtype=np.float64).reshape(len(classes), n)
        b = np.asarray(row["intercepts"], dtype=np.float64)
        return cls(classes, w, b, row["model_name"], int(row["version"]), row["model_path"])

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        scores = x @ self.weights.T + self.intercepts
        return np.asarray(self.classes)[np.argmax(scores, axis=1)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _argmax_class(scores: Column, classes: Column) -> Column:
    idx = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.element_at(classes, idx)


def fixed_model_scores(features, model: LinearModel) -> Column:
    x = _col(features)
    per_class = []
    for k in range(len(model.classes)):
        terms = [F.lit(float(w)) * x[i] for i, w in enumerate(model.weights[k]) if w != 0.0]
        total = F.lit(0.0)
        for t in terms:
            total = total + t
        per_class.append(total + F.lit(float(model.intercepts[k])))
    return F.array(*per_class)


def fixed_model_prediction(features, model: LinearModel) -> Column:
    """Predicted class (BIGINT) of one known model for an ``array<double>`` column."""
    classes = F.array(*[F.lit(int(c)).cast("bigint") for c in model.classes])
    return _argmax_class(fixed_model_scores(features, model), classes)


def row_model_scores(features, weights, intercepts, n_features) -> Column:
    x, w, b, n = _col(features), _col(weights), _col(intercepts), _col(n_features)
    return F.transform(
        b,
        lambda bk, k: F.aggregate(
            F.sequence(F.lit(0), n - 1), F.lit(0.0),
            lambda acc, i: acc + w[k * n + i].cast("double") * x[i]) + bk.cast("double"))


def row_model_prediction(features, classes, weights, intercepts, n_features) -> Column:
    """Predicted class when each row carries its model's arrays."""
    return _argmax_class(row_model_scores(features, weights, intercepts, n_features), _col(classes))
