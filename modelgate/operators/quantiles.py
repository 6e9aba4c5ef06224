"""Exact percentiles of large groups, by counting instead of sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 64     # ranges for each doubling of a value, so that a range spans under 2% of it


def _range_of(value: Column) -> Column:
    """Number of the range that a whole number lies in; rises with the value."""
    size = F.abs(value).cast("double") + 1
    step = F.floor(F.log2(size) * _STEPS).cast("long") + 1
    return F.when(value < 0, -step).otherwise(step)


def exact_percentile(rows: DataFrame, keys: Sequence[str], value: str, percent: int, out: str = "percentile") -> DataFrame:
    """Per group, the smallest ``value`` that at least ``percent`` of its values don't exceed.

    ``value`` is a whole number; nulls don't count, and groups without values have no row.
    Values are first counted by range. Only the one range of each group that holds the wanted
    rank is then looked into, by distinct value, so no task ever sorts a whole group.
    """
    keys = list(keys)
    counts = (rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", _range_of(F.col(value))))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
    group, upwards = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_range")
    rank = F.floor((F.sum("_in_range").over(group) * percent + 99) / 100)
    wanted = (ranges.withColumn("_rank", F.greatest(rank, F.lit(1)))
              .withColumn("_below", F.sum("_in_range").over(upwards) - F.col("_in_range"))
              .filter((F.col("_below") < F.col("_rank")) & (F.col("_rank") <= F.col("_below") + F.col("_in_range")))
              .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_range").alias("_wanted"), "_rank", "_below"))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    inside = counts.join(wanted, [*same, F.col("_range") == F.col("_wanted")])
    reached = F.col("_below") + F.sum("_n").over(Window.partitionBy(*keys).orderBy(value))
    return (inside.withColumn("_reached", reached).filter(F.col("_reached") >= F.col("_rank"))
            .groupBy(*keys).agg(F.min(value).alias(out)))
