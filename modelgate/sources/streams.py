"""Stream sources: CSV files as a stream, named streams, and reader groups.

A named stream ``scope/stream`` is the folder ``root/scope/stream`` of
Parquet files committed by Spark's file sink. A reader group is a streaming
query with its own name and checkpoint folder: the checkpoint is the
group's position, so two groups each read every event, and a restarted
group continues where it stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from .csv_files import EXACT_READ


def stream_path(root: str, scope: str, stream: str) -> str:
    return posixpath.join(root, scope, stream)


def scan_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless CSV files under ``path`` as a stream with a declared schema.

    A record that does not fit the schema fails the query rather than
    turning into nulls; cell text is kept exactly (no trimming).
    """
    return (spark.readStream.schema(schema).options(**EXACT_READ).option("mode", "FAILFAST")
            .csv(path))


def scan_stream(spark: SparkSession, root: str, scope: str, stream: str, schema) -> DataFrame:
    """Follow the named stream ``scope/stream`` from its first committed event."""
    return spark.readStream.schema(schema).parquet(stream_path(root, scope, stream))


def consume_as_group(df: DataFrame, group: str, checkpoint_root: str,
                     poll: str | None = None) -> DataStreamWriter:
    """A writer for ``df`` under reader group ``group``, with the group's own checkpoint.

    ``poll`` (for example ``"1 second"``) sets how often the group looks for
    new events; without it, each micro-batch starts as soon as the previous
    one ends.
    """
    writer = (df.writeStream.queryName(group)
              .option("checkpointLocation", posixpath.join(checkpoint_root, group)))
    if poll:
        writer = writer.trigger(processingTime=poll)
    return writer
