"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelgate.llm.block_search import best, search_in_blocks

TABLES, FUNCTIONS = 6, 12
WIDTH = 1.8         # of a slot, in typical neighbour distances
RECALL = 0.99       # of a sample's true neighbours to reach before probing stops
_SAMPLE = 32


def _below(z: np.ndarray) -> np.ndarray:
    """Nearly the chance that a normal variable is below ``z``."""
    return 1 / (1 + np.exp(np.clip(-1.702 * z, -700, 700)))


def _effort(queries: np.ndarray, vectors: np.ndarray, scale: float, seed: int) -> np.ndarray:
    """How far each query has to probe one hash table until it meets each vector.

    The effort is the share of the estimated chance of success in the buckets
    visited before.

    A projection moves by a normal amount of the order of the distance between
    two vectors, so the chance that a neighbour lies in a slot follows from where
    the query's own projection is. Buckets are visited from the likeliest on.
    """
    random, width = np.random.default_rng(seed), WIDTH * scale
    directions = random.normal(size=(vectors.shape[1], FUNCTIONS))
    shift = random.uniform(0, width, FUNCTIONS)
    slots = np.floor((vectors @ directions + shift) / width).astype(np.int64)
    buckets, bucket_of = np.unique(slots, axis=0, return_inverse=True)
    at, low = queries @ directions + shift, buckets.min()
    edges = np.arange(low, buckets.max() + 2) * width
    chance = np.zeros((len(queries), len(buckets)))
    for j in range(FUNCTIONS):
        below = _below((edges - at[:, [j]]) / scale)
        chance += np.log(np.maximum(np.diff(below), 1e-300))[:, buckets[:, j] - low]
    chance = np.exp(chance - chance.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    order = np.argsort(-chance, axis=1)
    sorted_chance = np.take_along_axis(chance, order, 1)
    effort = np.empty(chance.shape, np.float32)
    np.put_along_axis(effort, order, (np.cumsum(sorted_chance, 1) - sorted_chance).astype(np.float32), 1)
    return effort[:, bucket_of.ravel()]


def _search(queries: pa.Array, vectors: pa.Array, ids: np.ndarray, k: int):
    size_of = [np.diff(a.offsets.to_numpy()) for a in (queries, vectors)]
    results = []
    for size in np.intersect1d(*size_of):
        q, v = (np.flatnonzero(s == size) for s in size_of)
        asked, known = (a.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size).astype(np.float64)
                        for a, rows in ((queries, q), (vectors, v)))
        most = min(k, len(known))
        sample = np.arange(0, len(asked), max(1, len(asked) // _SAMPLE))[:_SAMPLE]
        far = np.array([np.linalg.norm(known - asked[i], axis=1) for i in sample])
        near = np.argpartition(far, most - 1, axis=1)[:, :most]
        scale = float(np.median(np.take_along_axis(far, near, 1).max(axis=1))) or 1.0
        effort = _effort(asked, known, scale, 0)
        for table in range(1, TABLES):
            np.minimum(effort, _effort(asked, known, scale, table), out=effort)
        enough = np.quantile(np.take_along_axis(effort[sample], near, 1), RECALL, method="higher")
        for i, needed in enumerate(effort):
            # A query that meets too few vectors probes on until it has enough.
            place = np.flatnonzero(needed <= max(enough, np.partition(needed, most - 1)[most - 1]))
            distance = np.sqrt(((known[place] - asked[i]) ** 2).sum(axis=1))
            top = best(distance, ids[v[place]], k)
            results.append((np.full(len(top), q[i]), v[place[top]], distance[top]))
    if not results:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(*results))


def usable(vector: Column) -> Column:
    """True for vectors with a finite value in every place and at least one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", block_rows: int = 16_384, block_queries: int = 512) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on the columns of ``vectors``. Every vector is
    indexed. Each block of queries probes as far as a sample of 32 of them needs to
    meet 99% of its true neighbours, so most results are the true ones, not surely
    all; the scores are exact. Vectors that are null, zero or have a null or non-finite value take no
    part, and vectors are only compared with others of their length. Repeated rows
    count once, equal distances go by id, and a query never finds its own id.
    """
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("value"),
                       F.coalesce(is_query, F.lit(False)).alias("asks"))
    return search_in_blocks(rows, F.col("asks"), k, _search, block_rows, block_queries)
