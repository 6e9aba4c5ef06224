"""Streaming jobs run over the event tables, drained to the end of the input.

Each function follows an event table as a file stream, runs the job with an
``availableNow`` trigger (process everything present, then stop) under a
fresh checkpoint in the shared work folder, and returns what the job wrote.
The same job functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.registry_store import ModelRegistry
from ..session import run_dir
from ..sources.tables import read_table, stream_table
from ..streaming import jobs
from .events import DEMO_SCOPE, DEMO_STREAM, SQL_SCORED, deployed_models, stream_models
from .refresh import decide_and_record, open_registry, train_and_register_model
from .samples import DEMO_MODEL, deployed_model

EVENT_SCHEMA = ("event_id BIGINT, stream_id BIGINT, segment BIGINT, position BIGINT, "
                "written_at TIMESTAMP, payload STRING")


def _follow(spark: SparkSession, root: str, name: str) -> DataFrame:
    return stream_table(spark, root, name, EVENT_SCHEMA)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def dedupe_stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once view of the camera events: the first delivery of each event_id."""
    base = run_dir(spark, "dedupe")
    jobs.dedupe_stream(_follow(spark, root, "image_events"), f"{base}/out", f"{base}/checkpoint")
    return jobs.read_stream_table(spark, f"{base}/out").select(
        "event_id", "stream_id", "segment", "position", "written_at", "payload")


DEDUPE_STREAM_EVENTS_SQL = "SELECT DISTINCT * FROM image_events"


def events_per_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct camera events and payload bytes per stream and hour, counted as they arrive."""
    base = run_dir(spark, "hourly")
    jobs.hourly_counts(_follow(spark, root, "image_events"), f"{base}/out", f"{base}/checkpoint")
    return jobs.read_hourly_counts(spark, f"{base}/out").select("stream_id", "hour", "n_events", "n_bytes")


EVENTS_PER_STREAM_HOURLY_SQL = """
SELECT stream_id, date_trunc('hour', written_at) AS hour, count(*) AS n_events,
       sum(octet_length(encode(payload))) AS n_bytes
FROM (SELECT DISTINCT * FROM image_events) GROUP BY ALL
"""


def relay_stream(spark: SparkSession, root: str, group: str = "group1",
                 other_groups=("audit",)) -> DataFrame:
    """Every relay event copied unchanged to the output stream under reader group ``group``.

    Each group in ``other_groups`` reads the same input with its own
    checkpoint into its own output, so every group sees every event.
    Returns what ``group`` relayed.
    """
    base = run_dir(spark, "relay")
    for g in (group, *other_groups):
        jobs.relay_stream(_follow(spark, root, "text_events"), f"{base}/out-{g}", f"{base}/checkpoint-{g}", g)
    return jobs.read_stream_table(spark, f"{base}/out-{group}").select(
        "stream_id", "segment", "position", "payload")


RELAY_STREAM_SQL = "SELECT stream_id, segment, position, payload FROM text_events"


def relay_fanout_check(spark: SparkSession, root: str, groups=("group1", "audit")) -> DataFrame:
    """Deliveries of every relay event to each reader group, each group with its own checkpoint."""
    base = run_dir(spark, "fanout")
    parts = []
    for g in groups:
        out = f"{base}/{g}"
        jobs.relay_stream(_follow(spark, root, "text_events"), out, f"{base}/checkpoint-{g}", g,
                          columns=("event_id", "stream_id", "segment", "position", "payload"))
        parts.append(jobs.read_stream_table(spark, out).select(F.lit(g).alias("group_name"), "event_id"))
    seen = parts[0]
    for p in parts[1:]:
        seen = seen.unionByName(p)
    return seen.groupBy("group_name", "event_id").agg(F.count(F.lit(1)).alias("deliveries"))


RELAY_FANOUT_CHECK_SQL = """
SELECT g.group_name, event_id, count(*) AS deliveries
FROM text_events, (VALUES ('group1'), ('audit')) g(group_name) GROUP BY ALL
"""


def print_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each relay event as one printed line, untruncated, repeated deliveries kept."""
    base = run_dir(spark, "print")
    jobs.print_stream(_follow(spark, root, "text_events"), f"{base}/checkpoint", lines_out=f"{base}/lines")
    return jobs.read_stream_table(spark, f"{base}/lines").select("stream_id", "line")


PRINT_STREAM_SQL = "SELECT stream_id, payload AS line FROM text_events"


def score_stream_fixed_model(spark: SparkSession, root: str, scope: str = DEMO_SCOPE,
                             stream: str = DEMO_STREAM, model_name: str = DEMO_MODEL) -> DataFrame:
    """Each event of one stream scored by the model deployed when the job starts."""
    model = deployed_model(spark, root, model_name)
    ids = [r["stream_id"] for r in read_table(spark, root, "streams")
           .filter((F.col("scope") == scope) & (F.col("stream") == stream)).select("stream_id").collect()]
    events = _follow(spark, root, "image_events").filter(F.col("stream_id").isin(ids))
    base = run_dir(spark, "score-fixed")
    jobs.score_stream_fixed(events, model, f"{base}/out", f"{base}/quarantine", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/out", "event_id bigint, prediction float").select(
        "event_id", "prediction")


def score_stream_with_deployed(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Every distinct camera event scored by the deployed version of its stream's model."""
    registry = ModelRegistry(spark, registry_path or run_dir(spark, "registry"),
                             read_table(spark, root, "stage_log"), read_table(spark, root, "model_store"))
    base = run_dir(spark, "score-deployed")
    jobs.score_stream_with_deployed(
        _follow(spark, root, "image_events"), lambda: read_table(spark, root, "streams"),
        registry.stage_log, registry.model_store, f"{base}/out", f"{base}/quarantine", f"{base}/checkpoint")
    return _read_or_empty(spark, f"{base}/out", "event_id bigint, stream_id bigint, model_name string, "
                                                "model_version bigint, prediction float").select(
        "event_id", "stream_id", "model_name", "model_version", "prediction")


def publish_predictions_to_followers(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Predictions of the deployed models, as another job receives them that follows the output stream.

    ``base`` holds the output stream, both jobs' checkpoints and what the follower received.
    A later run with the same folder publishes and receives only what is new.
    """
    base = base or run_dir(spark, "publish")
    per_stream = stream_models(spark, root)
    jobs.publish_predictions(_follow(spark, root, "image_events"), per_stream, deployed_models(spark, root, per_stream),
                             f"{base}/predictions", f"{base}/checkpoints/scorer")
    published = jobs.open_stream(spark, f"{base}/predictions", "event_id bigint, value string")
    jobs.write_stream(published, f"{base}/received", f"{base}/checkpoints/follower", "follower")
    return jobs.read_stream_table(spark, f"{base}/received")


PUBLISH_PREDICTIONS_TO_FOLLOWERS_SQL = SQL_SCORED + """
SELECT event_id, CAST(CAST(prediction AS FLOAT) AS VARCHAR) AS value FROM scored
"""


def relay_files_to_console(spark: SparkSession, files: str, schema: str) -> DataFrame:
    """Lines that the console shows when CSV files go through two streams, once all rows have arrived.

    The three jobs run side by side; the last one starts first.
    """
    base = run_dir(spark, "console_chain")
    chain = jobs.console_chain(spark, files, schema, base, f"{base}/lines")
    jobs.drain_chain({job: chain[job]() for job in ("print", "relay", "ingest")})
    return jobs.read_stream_table(spark, f"{base}/lines")


DECISIONS_SCHEMA = ("batch_id bigint, model_name string, version bigint, deployed_version bigint, "
                    "deployed_score double, candidate_score double, decision string")


def start_retraining(spark: SparkSession, root: str, registry, model_name: str = DEMO_MODEL,
                     C: float = 0.01, every: str | None = "60 seconds"):
    """Start the refresh cycle as a stream over the labelled samples; returns the query.

    Every micro-batch that brings training rows trains on all samples
    present, registers the version, validates it on the stored weights and
    applies the gate. Decisions are appended to ``registry.path/decisions``
    with their batch id; a replayed batch id is skipped. With ``every=None``
    the query processes what is there and stops.
    """
    decisions_path = f"{registry.path}/decisions"
    schema = "sample_id BIGINT, dataset STRING, file_name STRING, line_no BIGINT, label BIGINT, img STRING"
    # A batch is only looked at for training rows, so all waiting files cost one retraining.
    samples = stream_table(spark, root, "digit_samples", schema, files_per_trigger=None)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        done = _read_or_empty(spark, decisions_path, "batch_id bigint")
        if done.filter(F.col("batch_id") == batch_id).limit(1).count():
            return
        if not batch.filter(F.col("dataset") == "train").limit(1).count():
            return
        # A batch that runs again after a stop goes on with the version it had.
        trained = train_and_register_model(spark, root, registry, model_name, C, f"batch-{batch_id}-{model_name}")
        d = decide_and_record(spark, root, registry, model_name, trained["version"], "holdout")
        spark.createDataFrame([(batch_id, d["model_name"], d["version"], d["deployed_version"],
                                d["deployed_score"], d["candidate_score"], d["decision"])],
                              DECISIONS_SCHEMA).write.mode("append").parquet(decisions_path)

    writer = (samples.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{registry.path}/checkpoint"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def retrain_on_arrival(spark: SparkSession, root: str, model_name: str = DEMO_MODEL,
                       C: float = 0.01) -> DataFrame:
    """Run the periodic refresh over the samples present now, then stop; returns the decisions.

    ``start_retraining`` runs the same cycle continuously (every 60 seconds
    by default) as new labelled samples arrive.
    """
    registry = open_registry(spark, root)
    query = start_retraining(spark, root, registry, model_name, C, every=None)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _read_or_empty(spark, f"{registry.path}/decisions", DECISIONS_SCHEMA)
