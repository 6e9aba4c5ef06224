"""Nearest neighbours of a set of queries among all rows of a table, block by block.

Equal values are searched once, for the least ids that have them. Values and
queries are dealt into blocks of bounded size, each pair of blocks is a task,
and the best of all blocks are merged by partial ranking.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelgate.llm.grouped import sorted_groups
from modelgate.llm.tables import written

#: Takes query values, all values, the ids of all values and a number of results. Returns for
#: each result the place of its query, the place of its value, and their distance.
Search = Callable[[pa.Array, pa.Array, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def best(distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` least distances, ties by id."""
    if len(distance) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
    else:
        near = np.arange(len(distance))
    return near[np.lexsort((ids[near], distance[near]))[:k]]


def search_in_blocks(rows: DataFrame, is_query: Column, k: int, search: Search,
                     block_rows: int, block_queries: int) -> DataFrame:
    """The ``k`` nearest rows of each query other than itself: ``query_id, rank, vec_id, score``.

    ``rows`` has an integer ``id`` and a ``value`` without nulls; repeated rows
    count once. Equally near rows come in order of id.
    """
    first = F.dense_rank().over(Window.partitionBy("value").orderBy("id"))
    values = written(rows.withColumn("place", first).filter(F.col("place") <= k + 1).groupBy("value")
                     .agg(F.sort_array(F.collect_set("id")).alias("ids"))
                     .select(F.get("ids", F.lit(0)).alias("lead"), "ids", "value"), "values")
    queries = written(rows.filter(is_query).select("id", "value").distinct().join(values, "value")
                      .select(F.col("id").alias("query_id"), F.col("lead").alias("query")), "queries")
    asked = values.join(queries.select(F.col("query").alias("lead")).distinct(), "lead")
    blocks = math.ceil(values.count() / block_rows) or 1
    query_blocks = math.ceil(asked.count() / block_queries) or 1

    def dealt(table: DataFrame, asks: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own = F.pmod(F.xxhash64("lead"), F.lit(query_blocks if asks else blocks)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit((blocks if asks else query_blocks) - 1)))
        named = ("query_block", "block") if asks else ("block", "query_block")
        return (table.select("lead", "value", own.alias(named[0]), other.alias(named[1]))
                .select("block", "query_block", F.lit(asks).alias("asks"), "lead", "value"))

    pair = ["block", "query_block"]

    def compare(batches):
        for group in sorted_groups(batches, pair):
            group = group.combine_chunks()
            asks = group["asks"].to_numpy()
            leads = group["lead"].to_numpy()
            value = group["value"].combine_chunks()
            if asks.any() and not asks.all():
                query, found, distance = search(value.filter(pa.array(asks)), value.filter(pa.array(~asks)),
                                                leads[~asks], k + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leads[asks][query]), pa.array(leads[~asks][found]), pa.array(distance, pa.float64())],
                    ["query", "lead", "score"])

    found = (dealt(values, False).union(dealt(asked, True)).repartition(blocks * query_blocks, *pair)
             .sortWithinPartitions(*pair).mapInArrow(compare, "query long, lead long, score double"))

    def ranked(table: DataFrame, by: str, tie: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(by).orderBy("score", tie))
        return table.withColumn("rank", place).filter(F.col("rank") <= most)

    merged = (ranked(found, "query", "lead", k + 1).drop("rank").join(values.select("lead", "ids"), "lead")
              .select("query", "score", F.explode("ids").alias("vec_id")))
    merged = ranked(merged, "query", "vec_id", k + 1).drop("rank")
    return (ranked(merged.join(queries, "query").filter("vec_id <> query_id"), "query_id", "vec_id", k)
            .select("query_id", "rank", "vec_id", "score"))
