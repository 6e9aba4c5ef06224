"""Exact nearest binary codes by Hamming distance with multi-index hashing."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelgate.llm.block_search import best, search_in_blocks

_SEGMENT = 16


@cache
def _flips() -> list[np.ndarray]:
    """All 16-bit patterns by number of set bits."""
    patterns = np.arange(1 << _SEGMENT)
    count = np.bitwise_count(patterns)
    return [patterns[count == r] for r in range(_SEGMENT + 1)]


def _as_matrix(codes: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """Codes of ``size`` bytes as rows of 16-bit segments, padded with a zero byte if odd."""
    data = np.frombuffer(b"".join(codes.take(pa.array(rows)).to_pylist()), np.uint8).reshape(-1, size)
    return np.ascontiguousarray(np.pad(data, ((0, 0), (0, size % 2)))).view("<u2")


def _nearest(query: np.ndarray, codes: np.ndarray, order: list[np.ndarray], start: list[np.ndarray],
             ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Grow the radius around each segment until the ``k`` best are provably complete.

    A code that differs from the query by fewer than ``segments * (radius + 1)``
    bits is within the radius in at least one segment.
    """
    met = np.zeros(len(codes), bool)
    place, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for radius, flips in enumerate(_flips()):
        for segment, key in enumerate(query):
            keys = flips ^ int(key)
            begin = start[segment][keys]
            count = start[segment][keys + 1] - begin
            begin, count = begin[count > 0], count[count > 0]
            ahead = np.cumsum(count) - count
            met[order[segment][np.arange(count.sum()) + np.repeat(begin - ahead, count)]] = True
        place = np.flatnonzero(met)
        distance = np.bitwise_count(codes[place] ^ query).sum(axis=1, dtype=np.int64)
        if len(place) >= k and np.partition(distance, k - 1)[k - 1] < len(query) * (radius + 1):
            break
    top = best(distance, ids[place], k)
    return place[top], distance[top]


def _search(queries: pa.Array, codes: pa.Array, ids: np.ndarray, k: int):
    size_of = [np.array([len(c) for c in a.to_pylist()]) for a in (queries, codes)]
    results = []
    for size in np.intersect1d(*size_of):
        q, v = (np.flatnonzero(s == size) for s in size_of)
        asked, known = _as_matrix(queries, q, int(size)), _as_matrix(codes, v, int(size))
        order = [np.argsort(column, kind="stable") for column in known.T]
        start = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=1 << _SEGMENT))]) for column in known.T]
        for i, query in enumerate(asked):
            place, distance = _nearest(query, known, order, start, ids[v], k)
            results.append((np.full(len(place), q[i]), v[place], distance))
    if not results:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(*results))


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", code_col: str = "code",
                  block_rows: int = 65_536, block_queries: int = 512) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance: ``query_id, rank, vec_id, score``.

    The result is exact. ``is_query`` is a condition on the columns of ``codes``.
    Null and empty codes take no part, and codes are only compared with others of
    their length. Repeated rows count once, equal distances go by id, and a query
    never finds its own id.
    """
    rows = codes.filter((F.length(code_col) > 0) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("value"),
                       F.coalesce(is_query, F.lit(False)).alias("asks"))
    return search_in_blocks(rows, F.col("asks"), k, _search, block_rows, block_queries)


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One bit for each component of a vector: 1 when it is positive. Null vectors have no code."""
    id_type = vectors.schema[id_col].dataType.simpleString()

    def pack(batches):
        for batch in batches:
            codes = [None if v is None else np.packbits(np.nan_to_num(np.array(v, np.float64)) > 0).tobytes()
                     for v in (x.values and x.values.to_numpy(zero_copy_only=False) for x in batch["vector"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes, pa.binary())], [id_col, "code"])

    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .mapInArrow(pack, f"`{id_col}` {id_type}, code binary"))
