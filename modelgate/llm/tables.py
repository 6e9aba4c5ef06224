"""Intermediate tables that cut lineage and outlive lost executors."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from modelgate.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder of ``spark.checkpoint.dir`` and
    return it as a table, so that later steps read it instead of computing it again."""
    path = posixpath.join(run_dir(df.sparkSession, "llm"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
