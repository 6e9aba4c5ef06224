"""Classification metrics as grouped aggregations.

Everything starts from confusion counts ``(*by, label, prediction, n_rows)``,
which are small (at most classes^2 rows per group), so the row-level data is
aggregated once with partial aggregation and the metrics come from the
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(*by, label, prediction)``."""
    return (df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n_rows")))


def per_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class seen as a label or a prediction: support, predicted, correct, precision, recall.

    Precision is 0 for a class never predicted; recall is null for a class
    that is never a label.
    """
    # Each count row contributes to its label's support and correct count and to
    # its prediction's predicted count: one pass over the counts, no self-union,
    # so the plan that produced them runs once.
    sides = F.array(
        F.struct(F.col("label").alias("cls"), F.col("n_rows").alias("support"),
                 F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n_rows"))
                 .otherwise(F.lit(0)).cast("bigint").alias("correct")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"),
                 F.col("n_rows").alias("predicted"), F.lit(0).cast("bigint").alias("correct")))
    per = (counts.select(*by, F.inline(sides)).groupBy(*by, "cls")
           .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                F.sum("correct").alias("correct")))
    return per.select(
        *by, "cls", "support", "predicted", "correct",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"))


def macro_precision(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean per-class precision over classes seen as label or prediction, with accuracy and row count."""
    per = per_class_metrics(counts, by)
    return (per.groupBy(*by)
            .agg(F.avg("precision").alias("macro_precision"),
                 (F.sum("correct") / F.sum("support")).alias("accuracy"),
                 F.sum("support").alias("n_rows")))


def stratified_folds(df: DataFrame, label: str, order_by: str, k: int = 5,
                     buckets: int = 64) -> DataFrame:
    """Assign rows to ``k`` class-balanced folds in input order, without shuffling.

    Classes are ordered by first appearance (smallest ``order_by``). A class
    with ``n`` rows, after ``s`` rows of earlier classes, gives fold ``f``
    ``floor((s+n+k-1-f)/k) - floor((s+k-1-f)/k)`` rows, filled in order.

    A class can be large, so the rank within a class is not computed by one
    window over the class. Rows are cut into ``buckets`` ranges of
    ``order_by``; counts per (class, range) give each range its offset, and
    the rank is offset plus the rank inside the range, whose window holds
    only that range's rows of the class.
    """
    # Range boundaries: buckets - 1 approximate quantiles, a fixed-size summary.
    cuts = df.select(F.percentile_approx(F.col(order_by), [i / buckets for i in range(1, buckets)],
                                         10000)).first()[0] or []
    bounds = F.array(*[F.lit(v) for v in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    rows = df.withColumn("_bucket", F.size(F.filter(bounds, lambda v: v < F.col(order_by))))
    per_bucket = rows.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_m"),
                                                    F.min(order_by).alias("_first"))
    class_w = Window.partitionBy(label).orderBy("_bucket")
    per_bucket = (per_bucket
                  .withColumn("_offset", F.sum("_m").over(class_w) - F.col("_m"))
                  .withColumn("_n", F.sum("_m").over(Window.partitionBy(label)))
                  .withColumn("_class_first", F.min("_first").over(Window.partitionBy(label))))
    # Offsets of whole classes: a running sum over one row per class.
    classes = (per_bucket.select(label, "_n", "_class_first").distinct()
               .withColumn("_s", F.sum("_n").over(Window.orderBy("_class_first", label)
                                                  .rowsBetween(Window.unboundedPreceding, -1)))
               .fillna({"_s": 0}))
    # Cumulative fold sizes: rank r falls in the first fold f with r < end_f.
    s, n = F.col("_s"), F.col("_n")
    size = lambda f: F.floor((s + n + k - 1 - f) / k) - F.floor((s + k - 1 - f) / k)
    ends = []
    running = F.lit(0)
    for f in range(k):
        running = running + size(f)
        ends.append(running)
    classes = classes.select(label, F.array(*ends).alias("_ends"))
    offsets = per_bucket.select(label, "_bucket", "_offset").join(classes, label)
    in_bucket = Window.partitionBy(label, "_bucket").orderBy(order_by)
    ranked = (rows.join(offsets, [label, "_bucket"])
              .withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket) - 1))
    fold = F.size(F.filter("_ends", lambda e: e <= F.col("_rank")))
    return ranked.withColumn("fold", fold.cast("int")).drop("_bucket", "_offset", "_ends", "_rank")
