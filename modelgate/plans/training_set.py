"""One clean training set from all sources of labelled images."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csv_codec import decode_valid_events
from ..functions.images import IMAGE_WIDTH, pack_array
from ..operators import events as ev
from ..session import run_dir
from ..sources.archives import expand_chunks
from ..sources.csv_files import write_csv
from ..sources.tables import read_table
from .events import SQL_DECODED
from .quality import PIXELS
from .samples import parsed_samples, sql_parse

TEST = "test"


def merge_images(images: DataFrame) -> DataFrame:
    """One row per distinct image that has one label and is no test image.

    ``images`` has ``source, label, pixels``; rows with source ``test`` are the images to keep
    out, whatever their label. Adds up ``n_copies`` and the sorted ``sources`` of each image.
    Labels are compared by their least and greatest value, so an image that makes up much of the input is one
    small partial result per task.
    """
    return (images.groupBy("pixels")
            .agg(F.min("label").alias("label"), F.max("label").alias("_other"), F.count(F.lit(1)).alias("n_copies"),
                 F.array_sort(F.collect_set("source")).alias("sources"))
            .filter((F.col("label") == F.col("_other")) & ~F.array_contains("sources", TEST))
            .select("label", "pixels", "n_copies", "sources"))


def labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Every usable image of all tables as ``source, label, pixels``, test images included."""
    samples = parsed_samples(spark, root).select(
        F.when(F.col("dataset") == "test", TEST).when(F.col("dataset") == "train", "samples").alias("source"),
        "label", F.col("features").alias("pixels"))
    wide = read_table(spark, root, "wide_rows").select(
        F.lit("wide").alias("source"), F.col("c0").alias("label"), F.array(*PIXELS).alias("pixels"))
    archives = expand_chunks(read_table(spark, root, "array_chunks")).select(
        F.when(F.col("split") == "test", TEST).when(F.col("split") == "train", "archive").alias("source"), "label", "pixels")
    # Text payloads are half the size of parsed images, so repeats go before events are decoded.
    events = decode_valid_events(ev.distinct_events(read_table(spark, root, "image_events"), ["event_id", "payload"])).select(
        F.lit("events").alias("source"), F.when(F.col("label") == F.floor("label"), F.col("label")).alias("label"),
        F.col("features").alias("pixels"))
    typed = [t.select("source", F.col("label").cast("bigint").alias("label"), F.col("pixels").cast("array<double>").alias("pixels"))
             for t in (samples, wide, archives, events)]
    usable = (F.size("pixels") == IMAGE_WIDTH) & ~F.exists("pixels", lambda v: v.isNull())
    return (reduce(DataFrame.unionByName, typed)
            .filter(usable & ((F.col("source") == TEST) | (F.col("source").isNotNull() & F.col("label").isNotNull()))))


def build_training_set(spark: SparkSession, root: str, out_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Merge packed samples, wide rows, archives and camera events into one training set.

    Images that are also test images, or that occur with two labels, are left out. The set
    goes to ``out_path`` as Parquet and to ``csv_path`` as packed ``label,img`` CSV files with a header;
    without a path, to a fresh folder in the shared work folder.
    """
    out = out_path or run_dir(spark, "training_set")
    merge_images(labelled_images(spark, root)).write.parquet(out)
    merged = spark.read.parquet(out)
    write_csv(merged.select("label", pack_array("pixels").alias("img")), csv_path or run_dir(spark, "training_set_csv"))
    return merged


BUILD_TRAINING_SET_SQL = f"""
WITH {SQL_DECODED},
i AS (SELECT if(dataset = 'test', 'test', 'samples') AS source, label, {sql_parse('img')} AS pixels FROM digit_samples
      UNION ALL SELECT 'wide', c0, CAST([{', '.join(PIXELS)}] AS DOUBLE[]) FROM wide_rows
      UNION ALL SELECT if(array_key = 'x_test', 'test', 'archive'), labels[n + 1], CAST(images[n * 64 + 1:n * 64 + 64] AS DOUBLE[])
      FROM (SELECT *, unnest(range(n_images)) AS n FROM array_chunks
            WHERE height * width = 64 AND len(labels) = n_images AND len(images) = n_images * 64)
      UNION ALL SELECT 'events', label, x FROM ok WHERE label = floor(label))
SELECT CAST(min(label) AS BIGINT) AS label, pixels, count(*) AS n_copies, list_sort(list(DISTINCT source)) AS sources
FROM i WHERE pixels IS NOT NULL AND len(list_filter(pixels, lambda v: v IS NULL)) = 0 AND (source = 'test' OR label IS NOT NULL)
GROUP BY pixels HAVING min(label) = max(label) AND NOT list_contains(sources, 'test')
"""
