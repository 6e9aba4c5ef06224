"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows ``X`` are reduced to a small upper bidiagonal matrix ``B`` with
``X V = U B``, by products ``X v`` and ``X' u`` in turn. The singular values of ``B``
are those of ``X``, and its right vectors turn ``V`` into the principal components.

One Spark job makes one step. The left vectors ``u`` have an entry per row, so they
never leave the tasks: each is ``X w`` for a short ``w`` that the driver keeps, and tasks
compute the entries again from their rows. In one pass a task forms ``r = X v`` and its
share of ``X' r``, ``U' r`` and ``r' r``. From the sums the driver takes off what ``r``
has in common with all earlier ``u``, and ``X' u`` with all earlier ``v`` (full
reorthogonalisation). It holds a few numbers per dimension and step, never a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelgate.llm.tables import written

BLOCK_ROWS = 4096
_TINY = 1e-12           # of the largest singular value: what counts as no variance
_SETTLED = 1e-15        # error of the wanted components, in the same measure, that ends the steps early


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Every entry ``c`` as the whole number ``floor(scale * c) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def complete(vector: Column) -> Column:
    """True for vectors with a finite number in every place."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            x = batch.column(0).slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"block": pa.array([x.astype("<i8").tobytes()], pa.binary())})


def _sums(blocks: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up a short vector of numbers that ``partial`` gives for each block."""
    def run(batches):
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = partial(np.frombuffer(block.as_py(), "<i8"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    found = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(found)])


@dataclass(frozen=True)
class Whitening:
    """Mean and components of a set of vectors; ``components`` has one unit vector per row."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        # Whole numbers first, so that a large mean costs no precision.
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)


def _free_direction(v: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A random unit vector at right angles to the rows of ``v``."""
    new = random.normal(size=v.shape[1])
    for _ in range(3):
        new -= v.T @ (v @ new)
        new /= np.linalg.norm(new)
    return new


def _bidiagonalise(step: Callable, size: int, scale: float, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows (largest first) and their right vectors, one per row.

    ``step(v, w)`` gives ``X' X v``, ``(X w)' X v`` for every row of ``w``, and ``|X v|^2``.
    """
    random = np.random.default_rng(seed)
    v = _free_direction(np.zeros((0, size)), random)[None]
    w = np.zeros((0, size))                 # u_i = X w_i
    back = np.zeros((0, size))              # X' u_i
    b = np.zeros((size, size))
    for j in range(size):
        product, common, square = step(v[j], w)
        if j:
            b[j - 1, j] = common[-1]        # the others are rounding, which r loses here
        b[j, j] = alpha = np.sqrt(max(square - common @ common, 0.0))
        if alpha > _TINY * scale:
            u = (v[j] - common @ w) / alpha
            towards = (product - common @ back) / alpha
        else:                               # X v_j lies among the earlier u
            b[j, j], u, towards = 0.0, np.zeros(size), np.zeros(size)
        w, back = np.vstack([w, u]), np.vstack([back, towards])
        if j + 1 == size:
            break
        following = towards.copy()
        for _ in range(2):
            following -= v.T @ (v @ following)
        beta = np.linalg.norm(following)
        if j + 1 >= wanted and beta > _TINY * scale:
            left, values, _ = np.linalg.svd(b[:j + 1, :j + 1])
            if (beta * np.abs(left[j, :wanted])).max() <= _SETTLED * values[0]:
                break
        v = np.vstack([v, following / beta if beta > _TINY * scale else _free_direction(v, random)])
    _, values, right = np.linalg.svd(b[:len(v), :len(v)])
    return values, right @ v


def _identity_error(blocks: DataFrame, fit: Whitening) -> float:
    """Largest entry of the covariance of whitened vectors minus the identity."""
    size, k = len(fit.sums), len(fit.variances)

    def partial(x):
        white = fit.apply(x.reshape(-1, size))
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    out = _sums(blocks, partial, "double") / fit.n
    mean = out[k * k:]
    return float(np.abs(out[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def fit_whitening(vectors: DataFrame, components: int = 16, seed: int = 0) -> Whitening | None:
    """Principal components of the only column of ``vectors``, arrays of whole numbers of one length.

    Every row counts once. Returns fewer components where fewer directions have any
    variance, and None without rows.
    """
    blocks = written(vectors.mapInArrow(_blocks, "block binary"), "blocks").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        head = vectors.first()
        if head is None:
            return None
        size = len(head[0])
        totals = _sums(blocks, lambda x: np.append(x.reshape(-1, size).sum(axis=0), len(x) // size), "long")
        n, sums = int(totals[-1]), totals[:-1]
        plain = Whitening(n, sums, np.eye(size), np.ones(size), 0.0)
        spread = float(_sums(blocks, lambda x: np.array([(plain.centred(x.reshape(-1, size)) ** 2).sum()]), "double")[0])

        def step(v, w):
            sides = np.vstack([w, v])

            def partial(x):
                rows = plain.centred(x.reshape(-1, size))
                seen = rows @ sides.T
                r = seen[:, -1]
                return np.concatenate([rows.T @ r, seen.T @ r])

            out = _sums(blocks, partial, "double")
            return out[:size], out[size:-1], out[-1]

        values, right = _bidiagonalise(step, size, np.sqrt(spread), min(components, size), seed)
        kept = np.flatnonzero(values > _TINY * max(np.sqrt(spread), 1e-300))[:components]
        fit = Whitening(n, sums, right[kept], values[kept] ** 2 / n, spread / n)
        return replace(fit, identity_error=_identity_error(blocks, fit)) if len(kept) else fit
    finally:
        blocks.unpersist()


def _deviations(x: np.ndarray, fit: Whitening) -> list[int]:
    """``sum((n x - S)^2)`` of each row, exactly; in Python's integers where 64 bits may not do."""
    apart = np.abs(fit.centred(x)).max(initial=0.0) * fit.n
    if apart * apart * x.shape[1] < 2.0 ** 62 and np.abs(x).max(initial=0) * float(fit.n) < 2.0 ** 62:
        return ((fit.n * x - fit.sums) ** 2).sum(axis=1).tolist()
    return [sum((fit.n * a - s) ** 2 for a, s in zip(row, fit.sums.tolist())) for row in x.tolist()]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project every vector on the principal components and give each unit variance.

    Entries become whole numbers first (``fixed_point``), so that sums are exact and do not
    depend on the order of rows. The fit counts each distinct vector once; all rows are projected.
    Returns a row per vector and component (numbered from 1 by falling variance): ``id_col,
    component, n, deviation, whitened, explained, identity_error``, where ``n`` counts distinct
    vectors, ``deviation`` is the exact squared distance from the mean times ``n`` squared
    (decimal), ``explained`` the component's share of the variance and ``identity_error`` how far
    the whitened covariance is from the identity.

    Vectors that are null or empty or hold a null or non-finite entry have no rows, and so do those
    of another length than the most common one (ties: the longest). Directions without variance
    are no components: vectors that are all equal give no rows. Repeated ids and null ids are
    kept, and other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(complete(F.col(vector_col))).select(
        F.col(id_col), fixed_point(F.col(vector_col), scale, offset).alias("x"))
    schema = (f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.filter(F.size("x") == size)
    distinct = written(rows.select("x").distinct(), "distinct_vectors")
    fit = fit_whitening(distinct, components)
    if not len(fit.variances):
        return spark.createDataFrame([], schema)
    k, share = len(fit.variances), fit.variances / fit.total_variance

    def project(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = _matrix(part.column(1), size)
                each = np.repeat(np.arange(len(x)), k)
                exact = pa.array(_deviations(x, fit), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), fit.n)), exact.take(pa.array(each)), pa.array(fit.apply(x).ravel()),
                     pa.array(np.tile(share, len(x))), pa.array(np.full(len(each), fit.identity_error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
