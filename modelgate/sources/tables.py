"""Parquet tables of the classifier service.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
root folder. Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan for every query built on them.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "streams", "image_events", "publish_log", "text_events", "reader_offsets", "digit_samples",
    "wide_rows", "array_chunks", "stage_log", "model_store", "validation_lines",
)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _is_local_file(path: str) -> bool:
    if path.startswith("file:"):
        path = path[len("file:"):]
    elif "://" in path:
        return False
    return os.path.isfile(path)


def stream_table(spark: SparkSession, root: str, name: str, schema,
                 files_per_trigger: int | None = 64) -> DataFrame:
    """Follow a table as a file stream; each new file in it is new input.

    A table kept as a folder of part files is followed directly. A table
    kept as a single file (a file stream cannot point at one file) is
    followed through its parent folder with a filter on its file name.
    Without ``files_per_trigger`` all files that wait make one micro-batch.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
