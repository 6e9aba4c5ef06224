"""Train, validate, promote and serve a digit classifier on Spark.

* ``sources``: Parquet tables, CSV files, ``.npz`` archives, streams.
* ``functions``: column expressions for packed images, CSV events and
  linear-model prediction.
* ``operators``: DataFrame operators for the registry, metrics, training,
  the promotion gate, stored-model scoring and stream events.
* ``streaming``: Structured Streaming jobs (ingest, relay, print, dedupe,
  counts, scoring).
* ``plans``: one function per report or job over the tables, each with
  DuckDB SQL stating the same result where one exists.
"""
