"""Joins of many rows to a table in which a few keys stand for most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares that the rows of one key are split into, so that a hot key is never one task.
KEY_SHARES = 8


def join_in_shares(rows: DataFrame, table: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the rows of ``table`` with the same ``keys``; both are shuffled.

    ``table`` is repeated for every share. Spark estimates its size from the files it is made of,
    which may be far too low, so the hint keeps it from being collected for a broadcast.
    """
    shares = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(KEY_SHARES - 1))))
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(KEY_SHARES)).cast("int")
    return rows.withColumn("_share", share).join(shares.hint("merge"), [*keys, "_share"], how).drop("_share")
