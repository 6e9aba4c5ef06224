"""Mixing sources to target weights in equal blocks of words.

Each source has a target number of words. The targets are met in blocks of
equal size, handed out one by one to the highest quotient ``target / (2k + 1)``
of a party that has ``k`` blocks already (Sainte-Lague), first among sources and
then among the shards of each source. A shard takes its blocks from the start
of its documents in a seeded order, going round again when the quota is larger
than the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelgate.llm.tables import written

BLOCK_WORDS = 16
SHARD_WORDS = 100_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Together
    they are to give as many words as there are. No target exceeds ``most`` times
    its source; what is cut off goes to the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    # With the sources that reach their limit first in front, each row's rate is
    # what is left for a unit of weight once all rows before it are at their limit.
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    rated = weighed.withColumn("rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                               / F.sum("weight").over(after)).withColumn("place", F.row_number().over(by_limit))
    final = F.min_by(F.when(F.col("rate") * F.col("weight") <= limit, F.col("rate")),
                     F.when(F.col("rate") * F.col("weight") <= limit, F.col("place"))).over(everything)
    return rated.withColumn("target", F.least(limit, F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))).drop(
        "weight", "rate", "place")


def apportion(parties: DataFrame, within: list[str], party: list[str], share: str, seats: str) -> DataFrame:
    """Hand out ``seats`` whole seats within each group by the highest quotients of ``share``.

    Returns the parties with ``quota``. Each party surely has nearly its exact
    share; only the few seats around it are ranked, not all seats.
    """
    group = Window.partitionBy(*(within or [F.lit(0)]))
    exact = F.when(F.sum(share).over(group) > 0, F.col(share) * F.col(seats) / F.sum(share).over(group)).otherwise(0.0)
    slack = F.col("_exact") * F.count("*").over(group) / F.greatest(2 * F.col(seats), F.lit(1))
    bounded = (parties.withColumn("_exact", exact)
               .withColumn("_sure", F.greatest(F.floor(F.col("_exact") - slack) - 1, F.lit(0)))
               .withColumn("_most", F.ceil(F.col("_exact") + slack) + 1)
               .withColumn("_open", F.col(seats) - F.sum("_sure").over(group)))
    ranked = (bounded.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
              .withColumn("_place", F.row_number().over(group.orderBy(
                  F.desc(F.col(share) / (2 * F.col("_seat") + 1)), *[F.asc_nulls_last(c) for c in party]))))
    won = F.sum(((F.col("_place") <= F.col("_open")) & (F.col(share) > 0)).cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def _mixed(documents: DataFrame, weights: Sequence[float], most: int, seed: int, id_col: str, text_col: str,
           source_col: str, whole: bool) -> DataFrame:
    """``id, size, source_size, target, taken`` of each row, and with ``whole`` all its columns as ``row``."""
    count = F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")
    sized = documents.select(F.col(id_col).alias("id"), *([F.struct(*documents.columns).alias("row")] if whole else []),
                             F.col(source_col).alias("source"), count.alias("size"))
    counted = written(sized.select("id", "source", "size"), "sizes")
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    seats = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("long")
    sources = written(apportion(targets.withColumn("seats", seats), [], ["source"], "target", "seats")
                      .select("source", "source_size", "target", F.col("quota").alias("source_quota"),
                              shards.alias("shards")), "sources")

    def in_shards(rows: DataFrame) -> DataFrame:
        return (rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                .drop("_source").withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("shards"))))

    sizes = in_shards(counted).groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = written(apportion(sizes, ["source"], ["shard"], "shard_size", "source_quota")
                     .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "quota"),
                     "quotas")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size")
    words = F.least(F.col("quota") * BLOCK_WORDS, most * F.col("shard_size"))
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rounds = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = words - rounds * F.col("shard_size")
    return (in_shards(sized if whole else counted)
            .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
            .withColumn("taken", rounds * F.col("size") + F.least(F.greatest(rest - before, F.lit(0)), F.col("size")))
            .withColumn("taken", F.col("taken").cast("long")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Say how many words the mix takes from each document.

    Returns the id with ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` (both of the row's source) and ``taken``, which counts repeated words
    each time. No document gives more than ``most`` times its size. The first document
    beyond a shard's quota gives its first words only. The same rows, ids and seed
    give the same mix. Repeated rows count separately; other columns are ignored.
    """
    mix = _mixed(documents, weights, most, seed, id_col, text_col, source_col, whole=False)
    return mix.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_texts(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix: each as often as it is taken, with its columns as they were.

    Documents that give nothing are left out, and one that gives a part of its
    words comes with its text up to there.
    """
    mix = _mixed(documents, weights, most, seed, id_col, text_col, source_col, whole=True).filter("taken > 0")
    copies = mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left, text = F.col("taken") - (F.col("copy") - 1) * F.col("size"), F.col("row")[text_col]
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0)), 1,
                                 left.cast("int")), "")
    whole_or_start = F.when(left >= F.col("size"), text).otherwise(start)
    return copies.select(*[(whole_or_start if c == text_col else F.col("row")[c]).alias(c) for c in documents.columns])
