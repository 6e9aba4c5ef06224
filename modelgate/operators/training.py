"""Fitting L1 logistic regression with MLlib, and cross-validation.

The model minimises ``C * sum(multinomial log loss) + sum(|w|)`` with an
unpenalised intercept per class on the raw feature values. MLlib minimises
``mean(loss) + regParam * |w|_1``, so ``regParam = 1 / (C * n)`` where ``n``
is the number of rows of that fit, and standardisation is off. The solver
runs to convergence (OWL-QN); each iteration is one distributed pass.

Labels are indexed by their position in the sorted class list, which is
stored with the model, and predictions map back to labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.linear import LinearModel, fixed_model_prediction
from .metrics import confusion_counts, macro_precision


@dataclass
class FitResult:
    model: LinearModel
    mllib_model: LogisticRegressionModel
    n_rows: int
    reg_param: float


# Rows per training partition: 64 doubles a row makes this about 128 MB of
# vectors, enough work per task that each optimiser pass is not dominated by
# task start-up, while large inputs still spread over the whole cluster.
ROWS_PER_PARTITION = 250_000


def train_classifier(df: DataFrame, label: str = "label", features: str = "features",
                     C: float = 0.01, max_iter: int = 200, tol: float = 1e-6,
                     persist: bool = True) -> FitResult:
    """Fit a multiclass L1 logistic regression on ``(label, features array<double>)`` rows.

    The rows are cached once (pass ``persist=False`` when ``df`` is already
    cheap to read, such as a filter of a cached table); every optimiser
    iteration then reads them in ``ceil(n / ROWS_PER_PARTITION)`` tasks.
    """
    data = df.select(F.col(label).cast("bigint").alias("label"), F.col(features).alias("features"))
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.groupBy("label").count().collect()
        classes = sorted(int(r["label"]) for r in stats)
        n = sum(int(r["count"]) for r in stats)
        if n == 0:
            raise ValueError("no training rows")
        class_array = F.array(*[F.lit(c).cast("bigint") for c in classes])
        parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
        indexed = data.coalesce(parts).select(
            (F.array_position(class_array, F.col("label")) - 1).cast("double").alias("label_idx"),
            array_to_vector("features").alias("vec"))
        reg_param = 1.0 / (C * n)
        lr = LogisticRegression(featuresCol="vec", labelCol="label_idx", family="multinomial",
                                elasticNetParam=1.0, regParam=reg_param, standardization=False,
                                fitIntercept=True, maxIter=max_iter, tol=tol)
        mllib_model = lr.fit(indexed)
        if mllib_model.summary.totalIterations >= max_iter:
            raise RuntimeError(f"training did not converge within {max_iter} iterations")
        weights = mllib_model.coefficientMatrix.toArray()
        intercepts = mllib_model.interceptVector.toArray()
        model = LinearModel(tuple(classes), np.asarray(weights, dtype=np.float64),
                            np.asarray(intercepts, dtype=np.float64))
        return FitResult(model, mllib_model, n, reg_param)
    finally:
        if persist:
            data.unpersist()


# Largest number of rows that one task fits a model on: 128 MB of 64 pixels each.
ROWS_PER_TASK = 250_000
_FITTED_SCHEMA = "model_name string, n_rows bigint, classes array<bigint>, weights array<double>, intercepts array<double>"


def train_by_key(df: DataFrame, key: str = "model_name", label: str = "label", features: str = "features",
                 C: float = 0.01, max_iter: int = 1000, tol: float = 1e-7) -> Iterator[tuple[LinearModel, int]]:
    """Fit a model per ``key`` with the objective of ``train_classifier``.

    Yields each model (named by its key) with its number of rows, by key. Keys with fewer than two
    labels are skipped. All ``features`` have one length.

    The rows of a key meet in one task, which fits its model, so many models take one job. A key with
    more than ``ROWS_PER_TASK`` rows is fitted by MLlib, with its rows spread over the cluster.
    """
    data = df.select(F.col(key).cast("string").alias("key"), F.col(label).cast("bigint").alias("label"),
                     F.col(features).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = (data.filter(F.col("key").isNotNull()).groupBy("key")
                 .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("n_labels")).filter(F.col("n_labels") > 1))
        large = [r["key"] for r in sizes.filter(F.col("n") > ROWS_PER_TASK).select("key").collect()]
        small = data.join(sizes.filter(F.col("n") <= ROWS_PER_TASK).select("key"), "key", "left_semi")
        # A number of partitions of its own keeps the fits from being merged into few tasks.
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fitted = small.repartition(parts, "key").groupBy("key").applyInArrow(_fit_group(C, max_iter, tol), _FITTED_SCHEMA).toArrow()
        found = []
        for r in (row for batch in fitted.to_batches(max_chunksize=1000) for row in batch.to_pylist()):
            weights = np.array(r["weights"]).reshape(len(r["classes"]), -1)
            found.append((LinearModel(tuple(r["classes"]), weights, np.array(r["intercepts"]), model_name=r["model_name"]), r["n_rows"]))

        def spread(k):
            fit = train_classifier(data.filter(F.col("key") == k), C=C, max_iter=max_iter, persist=False)
            return replace(fit.model, model_name=k), fit.n_rows

        with ThreadPoolExecutor(max_workers=4) as pool:
            found += pool.map(spread, large)
        yield from sorted(found, key=lambda f: f[0].model_name)
    finally:
        data.unpersist()


def _fit_group(C: float, max_iter: int, tol: float):
    def fit(rows: pa.Table) -> pa.Table:
        classes, y = np.unique(rows["label"].to_numpy(), return_inverse=True)
        x = pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)
        weights, intercepts = fit_l1(x, y, len(classes), C, max_iter, tol)
        return pa.table({"model_name": rows["key"][:1].cast(pa.string()), "n_rows": [len(rows)], "classes": [classes],
                         "weights": [weights.reshape(-1)], "intercepts": [intercepts]})
    return fit


def fit_l1(x: np.ndarray, y: np.ndarray, k: int, C: float, max_iter: int, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts that minimise ``C * sum(log loss) + sum(|w|)``; ``y`` holds places among ``k`` classes.

    OWL-QN, the method of MLlib, on centred features of unit spread; the penalty of a weight is
    scaled with its feature, so the optimum is that of the raw features.
    """
    n, d = x.shape
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1
    z = np.hstack([(x - mean) / spread, np.ones((n, 1))])

    def loss(w):
        s = z @ w.T
        s -= s.max(axis=1, keepdims=True)
        p = np.exp(s)
        total = p.sum(axis=1)
        value = (np.log(total) - s[np.arange(n), y]).mean()
        p /= total[:, None]
        p[np.arange(n), y] -= 1
        return value, p.T @ z / n

    steps = _descend(np.bincount(y, minlength=k), spread, C, max_iter, tol)
    w = next(steps)
    try:
        while True:
            w = steps.send(loss(w))
    except StopIteration as end:
        w = end.value
    weights = w[:, :-1] / spread
    return weights, w[:, -1] - weights @ mean


_NEVER = -1e30   # intercept of a class without rows


def _descend(class_sizes: np.ndarray, spread: np.ndarray, C: float, max_iter: int, tol: float, start: np.ndarray | None = None):
    """The steps of ``fit_l1``: yields weights, is sent their mean log loss and its gradient, and returns the best ones.

    Whoever holds the rows works out the loss, so that they can be spread over the cluster. ``start`` holds
    weights to begin with; its classes without rows begin as without it.
    """
    n = class_sizes.sum()
    penalty = np.append(1 / (C * n * spread), 0)

    def ask(w):
        value, grad = yield w
        return value + (penalty * np.abs(w)).sum(), grad

    w = np.zeros((len(class_sizes), len(spread) + 1))
    # A class without rows is never predicted.
    w[:, -1] = np.where(class_sizes > 0, np.log(np.maximum(class_sizes, 1) / n), _NEVER)
    if start is not None:
        w = np.where(start[:, -1:] > _NEVER / 2, start, w)
    value, grad = yield from ask(w)
    pairs, still = [], 0
    for _ in range(max_iter):
        # The steepest slope that the kink of |w| at 0 leaves.
        slope = np.where(w != 0, grad + penalty * np.sign(w), np.sign(grad) * np.maximum(np.abs(grad) - penalty, 0))
        step, kept = -slope, []
        for s, g in reversed(pairs):
            a = (s * step).sum() / (s * g).sum()
            step = step - a * g
            kept.append(a)
        if pairs:
            s, g = pairs[-1]
            step = step * ((s * g).sum() / (g * g).sum())
        for (s, g), a in zip(pairs, reversed(kept)):
            step = step + s * (a - (g * step).sum() / (s * g).sum())
        step = np.where(step * slope < 0, step, 0)
        side = np.where(w != 0, np.sign(w), -np.sign(slope))
        size = 1.0 if pairs else 1 / max(1.0, np.linalg.norm(slope))
        while size > 1e-10:
            # Weights stop at 0 rather than change their sign.
            new = w + size * step
            new = np.where((new * side < 0) & (penalty > 0), 0, new)
            new_value, new_grad = yield from ask(new)
            if new_value <= value + 1e-4 * (slope * (new - w)).sum():
                break
            size /= 2
        else:
            if not pairs:
                break
            pairs = []
            continue
        s, g = new - w, new_grad - grad
        if (s * g).sum() > 1e-12 * (g * g).sum():
            pairs = [*pairs[-9:], (s, g)]
        still = still + 1 if value - new_value <= tol * abs(new_value) else 0
        w, value, grad = new, new_value, new_grad
        if still == 3:
            break
    else:
        raise RuntimeError(f"training did not converge within {max_iter} iterations")
    return w


def accuracy(df: DataFrame, model: LinearModel, label: str = "label", features: str = "features") -> float:
    """Share of rows whose prediction equals the label."""
    row = (df.select((fixed_model_prediction(features, model) == F.col(label)).cast("double").alias("ok"))
           .agg(F.avg("ok")).first())
    return float(row[0]) if row[0] is not None else float("nan")


def evaluate(df: DataFrame, model: LinearModel, label: str = "label", features: str = "features") -> DataFrame:
    """Macro precision, accuracy and row count of ``model`` on labelled rows."""
    scored = df.select(F.col(label).cast("bigint").alias("label"),
                       fixed_model_prediction(features, model).alias("prediction"))
    return macro_precision(confusion_counts(scored))


def cross_validate(folded: DataFrame, C: float = 0.01, folds=None, label: str = "label",
                   features: str = "features", max_iter: int = 200, parallelism: int = 5,
                   persist: bool = True) -> list[dict]:
    """Refit on all other folds and score each held-out fold.

    ``folded`` carries a ``fold`` column (see ``stratified_folds``). Only the
    folds in ``folds`` are fitted (all by default); ``regParam`` follows each
    fit's own row count. Up to ``parallelism`` folds are fitted at once, as
    concurrent Spark jobs sharing the cluster. Pass ``persist=False`` when
    ``folded`` is cached.
    """
    data = folded.select("fold", F.col(label).alias("label"), F.col(features).alias("features"))
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if folds is None:
            folds = sorted(r["fold"] for r in data.select("fold").distinct().collect())

        def one(f):
            fit = train_classifier(data.filter(F.col("fold") != f), C=C, max_iter=max_iter, persist=False)
            m = evaluate(data.filter(F.col("fold") == f), fit.model).first()
            return {"fold": int(f), "n_train": fit.n_rows, "n_test": int(m["n_rows"] or 0),
                    "macro_precision": None if m["macro_precision"] is None else float(m["macro_precision"]),
                    "accuracy": None if m["accuracy"] is None else float(m["accuracy"])}

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(folds)))) as pool:
            return list(pool.map(one, folds))
    finally:
        if persist:
            data.unpersist()


# Rows of one task when many fits share their passes over the data: 25 MB of 64 pixels each.
_ROWS_PER_SHARED_TASK = 50_000
# Rows of one matrix product: their scores by all fits stay in the processor's cache.
_ROWS_PER_PRODUCT = 1000
# Rows that each fit begins with, in one task.
_FIRST_ROWS = 20_000


def _pack_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each fold in a batch as one row of two packed arrays."""
    for batch in batches:
        fold, labels = batch.column("fold").to_numpy(), batch.column("label").to_numpy()
        x = pc.list_flatten(batch.column("features")).to_numpy().reshape(len(batch), -1)
        for f in np.unique(fold):
            yield pa.RecordBatch.from_pydict({"fold": pa.array([f], pa.int32()), "labels": [labels[fold == f].tobytes()], "x": [x[fold == f].tobytes()]})


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for fold, labels, x in zip(*(batch.column(c) for c in ("fold", "labels", "x"))):
            y = np.frombuffer(labels.as_buffer(), np.int64)
            x = np.frombuffer(x.as_buffer(), np.float64).reshape(len(y), -1)
            for at in range(0, len(y), _ROWS_PER_PRODUCT):
                yield fold.as_py(), y[at:at + _ROWS_PER_PRODUCT], x[at:at + _ROWS_PER_PRODUCT]


def _sum_losses(classes: np.ndarray, left_out: np.ndarray, weights: np.ndarray):
    """Log loss of each fit and its gradient, summed over the rows outside the fold that it leaves out."""
    def run(batches):
        m, k, d = weights.shape
        loss, grad = np.zeros(m), np.zeros((m, k, d))
        for fold, labels, x in _tiles(batches):
            own, row, y = np.flatnonzero(left_out != fold), np.arange(len(x)), np.searchsorted(classes, labels)
            w = weights[own].reshape(-1, d)
            s = (x @ w[:, :-1].T + w[:, -1]).reshape(len(x), len(own), k)
            s -= s.max(axis=2, keepdims=True)
            right = s[row, :, y]
            p = np.exp(s, out=s)
            total = p.sum(axis=2)
            loss[own] += (np.log(total) - right).sum(axis=0)
            p /= total[:, :, None]
            p[row, :, y] -= 1
            p = p.reshape(len(x), -1)
            grad[own] += np.hstack([p.T @ x, p.sum(axis=0)[:, None]]).reshape(-1, k, d)
        yield pa.RecordBatch.from_pydict({"loss": [loss.tobytes()], "grad": [grad.tobytes()]})
    return run


def _count_held_out(classes: np.ndarray, left_out: np.ndarray, weights: np.ndarray):
    """Confusion counts of each fit on the fold that it leaves out."""
    def run(batches):
        k = len(classes)
        counts = np.zeros((len(weights), k * k), np.int64)
        for fold, labels, x in _tiles(batches):
            for i in np.flatnonzero(left_out == fold):
                found = (x @ weights[i, :, :-1].T + weights[i, :, -1]).argmax(axis=1)
                counts[i] += np.bincount(np.searchsorted(classes, labels) * k + found, minlength=k * k)
        fit, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"fit": fit, "label": classes[pair // k], "prediction": classes[pair % k], "n_rows": counts[fit, pair]})
    return run


def _first_fits(spark, packed, classes, fits, max_iter, tol) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Weights and intercepts by place of ``fits`` (C, left-out fold, rows), each fitted on a few of its rows."""
    share = _FIRST_ROWS / packed.select(F.sum(F.octet_length("labels") / 8)).first()[0]

    def pick(batches):
        for fold, labels, x in _tiles(batches):
            some = np.random.default_rng(len(labels)).random(len(labels)) < share
            if some.any():
                yield pa.RecordBatch.from_pydict({"fold": pa.array([fold], pa.int32()), "labels": [labels[some].tobytes()], "x": [x[some].tobytes()]})

    first = spark.sparkContext.broadcast(packed.mapInArrow(pick, packed.schema).toArrow())

    def fit(batches):
        tiles = list(_tiles(first.value.to_batches()))
        for i in (i for batch in batches for i in batch.column("id").to_pylist()):
            C, left_out, n = fits[i]
            own = [(labels, x) for fold, labels, x in tiles if fold != left_out]
            if own:
                y, x = np.searchsorted(classes, np.concatenate([o[0] for o in own])), np.concatenate([o[1] for o in own])
                # The penalty weighs as much a row as in the whole fit.
                weights, intercepts = fit_l1(x, y, len(classes), C * n / len(y), max_iter, tol)
                yield pa.RecordBatch.from_pydict({"fit": [i], "weights": [weights.reshape(-1)], "intercepts": [intercepts]})

    found = spark.range(0, len(fits), 1, len(fits)).mapInArrow(fit, "fit bigint, weights array<double>, intercepts array<double>").collect()
    first.destroy()
    return {r["fit"]: (np.array(r["weights"]).reshape(len(classes), -1), np.array(r["intercepts"])) for r in found}


def compare_strengths(folded: DataFrame, c_params: Sequence[float], max_iter: int = 1000, tol: float = 1e-6) -> dict[float, float]:
    """Mean macro precision over all held-out folds for each ``C``, by models fitted on the other folds.

    ``folded`` has ``fold, label, features``. Each fit has the objective of ``train_classifier`` and runs to
    convergence on all its rows. All fits take their steps together: one pass over the rows serves every ``C``
    and fold. They begin where a fit on a few rows ended, which saves most of the passes.
    """
    data = folded.select("fold", F.col("label").cast("bigint").alias("label"), "features")
    parts = max(1, math.ceil(data.count() / _ROWS_PER_SHARED_TASK))
    packed = data.repartition(parts).mapInArrow(_pack_folds, "fold int, labels binary, x binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def describe(batches):
            for fold, labels, x in _tiles(batches):
                found, sizes = np.unique(labels, return_counts=True)
                mean = x.mean(axis=0)
                yield pa.RecordBatch.from_pydict({"fold": pa.array([fold], pa.int32()), "labels": [found], "sizes": [sizes], "mean": [mean], "square": [((x - mean) ** 2).sum(axis=0)]})

        tiles = packed.mapInArrow(describe, "fold int, labels array<bigint>, sizes array<bigint>, mean array<double>, square array<double>")
        found = (tiles.select("fold", F.explode(F.arrays_zip("labels", "sizes")).alias("c"))
                 .groupBy("fold", F.col("c.labels").alias("label")).agg(F.sum("c.sizes").alias("n")).collect())
        if not found:
            raise ValueError("no training rows")
        classes, folds = (np.unique([r[c] for r in found]) for c in ("label", "fold"))
        sizes = np.zeros((len(folds), len(classes)), np.int64)
        for r in found:
            sizes[np.searchsorted(folds, r["fold"]), np.searchsorted(classes, r["label"])] = r["n"]
        by_pixel = (tiles.select(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"), F.posexplode(F.arrays_zip("mean", "square")).alias("i", "p"))
                    .groupBy("i").agg((F.sum(F.col("n") * F.col("p.mean")) / F.sum("n")).alias("mean"),
                                      (F.sum("p.square") / F.sum("n")).alias("inside"), F.var_pop("p.mean").alias("between")).orderBy("i").collect())
        mean = np.array([r["mean"] for r in by_pixel])
        # Only a scale for the steps; the optimum does not depend on it.
        spread = np.sqrt([r["inside"] + r["between"] for r in by_pixel])
        spread[spread == 0] = 1

        def plain(w):
            """Weights for the features as they are."""
            return np.hstack([w[:, :-1] / spread, (w[:, -1] - (w[:, :-1] / spread) @ mean)[:, None]])

        fits = [(c, f) for c in c_params for f in range(len(folds))]
        left_out, rows = np.array([folds[f] for _, f in fits]), [sizes.sum(axis=0) - sizes[f] for _, f in fits]
        first = _first_fits(folded.sparkSession, packed, classes, [(c, int(folds[f]), int(n.sum())) for (c, f), n in zip(fits, rows)], max_iter, tol)
        start = {i: np.hstack([w * spread, (b + w @ mean)[:, None]]) for i, (w, b) in first.items()}
        steps = [_descend(n, spread, c, max_iter, tol, start.get(i)) for i, ((c, _), n) in enumerate(zip(fits, rows))]
        at, going = [next(s) for s in steps], list(range(len(fits)))
        while going:
            run = _sum_losses(classes, left_out[going], np.array([plain(at[i]) for i in going]))
            sums = packed.mapInArrow(run, "loss binary, grad binary").collect()
            loss = sum(np.frombuffer(r["loss"]) for r in sums)
            grad = sum(np.frombuffer(r["grad"]) for r in sums).reshape(len(going), len(classes), -1)
            for j, i in enumerate(list(going)):
                g = np.hstack([(grad[j, :, :-1] - grad[j, :, -1:] * mean) / spread, grad[j, :, -1:]])
                try:
                    at[i] = steps[i].send((loss[j] / rows[i].sum(), g / rows[i].sum()))
                except StopIteration as end:
                    at[i] = end.value
                    going.remove(i)
        counts = packed.mapInArrow(_count_held_out(classes, left_out, np.array([plain(w) for w in at])), "fit bigint, label bigint, prediction bigint, n_rows bigint")
        scores = macro_precision(counts.groupBy("fit", "label", "prediction").agg(F.sum("n_rows").alias("n_rows")), by=["fit"]).collect()
        return {c: fmean(r["macro_precision"] for r in scores if fits[r["fit"]][0] == c) for c in c_params}
    finally:
        packed.unpersist()
