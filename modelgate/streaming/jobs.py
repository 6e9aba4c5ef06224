"""Structured Streaming jobs: ingest, relay, print, deduplicate, count and score.

A named stream is a folder of Parquet files written by Spark's file sink;
its ``_spark_metadata`` log lists the committed files, so readers never see
a half-written batch. Each reader group is one streaming query with its own
checkpoint folder, which holds the group's position. (A deployment with a
message broker swaps the file source and sink for ``format("kafka")``; the
transformations stay the same.)

Outputs that other jobs follow are written by the file sink itself. Other outputs
that a replayed micro-batch could write twice go through ``foreachBatch`` into a folder per batch id, written with overwrite, so a
restart after a failure replaces the batch instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.csv_codec import ONE_FIELD, decode_label_img, encode_label_img, with_payload_issue
from ..functions.images import IMAGE_WIDTH
from ..functions.linear import LinearModel, fixed_model_prediction
from ..functions.timeparts import utc_hour
from ..operators.events import look_up
from ..operators.models import predict_by_key
from ..operators import registry as reg
from ..sources.streams import scan_csv_files


def _trigger(writer, once: bool, every: str | None):
    if once:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def _finish(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Everything committed to a stream folder so far, as a batch table."""
    return spark.read.parquet(path)


def create_stream(spark: SparkSession, path: str) -> None:
    """Make an empty stream folder, so that followers can start before the first event; keeps an existing one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def open_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Follow a stream folder from its first committed file."""
    return spark.readStream.schema(schema).parquet(path)


def write_stream(df: DataFrame, path: str, checkpoint: str, group: str | None = None,
                 once: bool = True, every: str | None = None) -> StreamingQuery:
    """Append every row to the stream folder ``path`` under a checkpoint."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if group:
        writer = writer.queryName(group)
    return _finish(_trigger(writer, once, every).start(), once)


def ingest_files(spark: SparkSession, csv_dir: str, schema: str, out: str, checkpoint: str,
                 keep: Sequence[str] = (), once: bool = True, every: str | None = None) -> StreamingQuery:
    """Publish every row of headerless ``label,img`` CSV files as one CSV event.

    The files are read with the declared schema and fail the query on a
    record that does not fit it (such as a label that is not a number).
    Files already published are remembered in the checkpoint, so a rerun or
    a restart publishes each row once.
    """
    rows = scan_csv_files(spark, csv_dir, schema)
    events = rows.select(*keep, encode_label_img("label", "img").alias("value"))
    return write_stream(events, out, checkpoint, once=once, every=every)


def relay_stream(events: DataFrame, out: str, checkpoint: str, group: str,
                 columns: Sequence[str] = ("stream_id", "segment", "position", "payload"),
                 once: bool = True) -> StreamingQuery:
    """Copy every event to ``out`` unchanged under reader group ``group``.

    Each payload is checked as a one-field CSV record; the check is kept in
    ``well_formed`` and never alters the payload. Repeated deliveries are
    forwarded as they come.
    """
    relayed = events.select(*columns, F.col("payload").rlike(ONE_FIELD).alias("well_formed"))
    return write_stream(relayed, out, checkpoint, group, once=once)


def print_stream(events: DataFrame, checkpoint: str, lines_out: str | None = None,
                 group: str = "printer", once: bool = True, every: str | None = None) -> StreamingQuery:
    """Print each arriving payload as one full line.

    Without ``lines_out`` every line goes to standard output, a partition at a time; with
    it, the printed lines are kept as a table instead, which is how the
    output is checked. Lines name their stream if the events do.
    """
    lines = events.select(*[c for c in events.columns if c == "stream_id"], F.col("payload").alias("line"))
    if lines_out is not None:
        return write_stream(lines, lines_out, checkpoint, group, once=once, every=every)

    def print_lines(batch: DataFrame, batch_id: int) -> None:
        for row in batch.select("line").toLocalIterator():
            print(row.line)

    writer = lines.writeStream.foreachBatch(print_lines).option("checkpointLocation", checkpoint).queryName(group)
    return _finish(_trigger(writer, once, every).start(), once)


def console_chain(spark: SparkSession, files: str, schema: str, base: str, lines_out: str | None = None,
                  every: str = "0 seconds") -> dict[str, Callable[[], StreamingQuery]]:
    """Three jobs from CSV files to the console, as functions that start each one.

    ``ingest`` publishes every row of the headerless ``label,img`` files to an input stream,
    ``relay`` copies that to an output stream as reader group ``group1``, and ``print`` shows
    every event there as ``group2``. They share nothing but the two streams below ``base``,
    so they may start in any order, run side by side, and stop and start again on their own:
    each continues from its checkpoint. ``lines_out`` keeps the printed lines as a table.
    """
    value = "value string"
    for stream in ("input", "output"):
        create_stream(spark, f"{base}/{stream}")
    return {
        "ingest": lambda: ingest_files(spark, files, schema, f"{base}/input", f"{base}/checkpoints/ingest",
                                       once=False, every=every),
        "relay": lambda: write_stream(open_stream(spark, f"{base}/input", value), f"{base}/output",
                                      f"{base}/checkpoints/relay", "group1", once=False, every=every),
        "print": lambda: print_stream(open_stream(spark, f"{base}/output", value).withColumnRenamed("value", "payload"),
                                      f"{base}/checkpoints/print", lines_out, "group2", once=False, every=every),
    }


def drain_chain(running: dict[str, StreamingQuery]) -> None:
    """Wait until all rows present in the files have passed every job of a ``console_chain``, then stop the jobs."""
    for job in ("ingest", "relay", "print"):
        running[job].processAllAvailable()
    for query in running.values():
        query.stop()


def dedupe_stream(events: DataFrame, out: str, checkpoint: str, key: str = "event_id",
                  watermark: tuple[str, str] | None = None, once: bool = True) -> StreamingQuery:
    """An exactly-once view of a stream: the first delivery of each key.

    The keys seen so far live in the state store under the checkpoint and
    survive restarts. With ``watermark=(column, delay)`` state older than the
    watermark is dropped, which bounds state when repeats are known to
    arrive within that delay.
    """
    return write_stream(_first_deliveries(events, key, watermark), out, checkpoint, once=once)


def _first_deliveries(events: DataFrame, key: str, watermark: tuple[str, str] | None) -> DataFrame:
    if watermark:
        return events.withWatermark(*watermark).dropDuplicatesWithinWatermark([key])
    return events.dropDuplicates([key])


def per_batch(out: str, build: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing ``build(batch, id)`` to ``out/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        build(batch, batch_id).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return run


def hourly_counts(events: DataFrame, out: str, checkpoint: str, once: bool = True,
                  watermark: tuple[str, str] | None = None) -> StreamingQuery:
    """Distinct events and payload bytes per stream and hour, late events included.

    Each micro-batch writes the counts of its newly seen events; the total
    is the sum over batches (``read_hourly_counts``). Nothing waits for a
    watermark, so a late event lands in its own hour whenever it arrives;
    ``watermark`` only bounds how long event ids are remembered for dedup.
    """
    deduped = _first_deliveries(events, "event_id", watermark)
    build = lambda b, _id: (b.groupBy("stream_id", utc_hour("written_at").alias("hour"))
                            .agg(F.count(F.lit(1)).alias("n_events"),
                                 F.sum(F.octet_length("payload")).alias("n_bytes")))
    writer = deduped.writeStream.foreachBatch(per_batch(out, build)).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, once, None).start(), once)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out).groupBy("stream_id", "hour")
            .agg(F.sum("n_events").alias("n_events"), F.sum("n_bytes").alias("n_bytes")))


def score_stream_fixed(events: DataFrame, model: LinearModel, out: str, quarantine: str,
                       checkpoint: str, keep: Sequence[str] = ("event_id",), once: bool = True,
                       every: str | None = None) -> StreamingQuery:
    """Score each event with one model fixed at start; undecodable events go to quarantine.

    Predictions are written as one-field CSV events (``value``) with
    ``prediction`` as FLOAT; the label field is ignored.
    """
    def build_and_write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_label_img(batch, width=model.n_features).persist()
        try:
            bad = decoded.filter(F.col("issue").isNotNull()).select(
                *keep, "stream_id", F.col("issue").alias("reason"), "payload")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            pred = fixed_model_prediction("features", model).cast("float")
            scored = decoded.filter(F.col("issue").isNull()).select(*keep, pred.alias("prediction"))
            scored.withColumn("value", F.col("prediction").cast("string")) \
                .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    writer = events.writeStream.foreachBatch(build_and_write).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, once, every).start(), once)


def score_stream_with_deployed(events: DataFrame, streams: Callable[[], DataFrame],
                               stage_log: Callable[[], DataFrame], model_store: Callable[[], DataFrame],
                               out: str, quarantine: str, checkpoint: str, once: bool = True,
                               every: str | None = None, width: int = IMAGE_WIDTH,
                               watermark: tuple[str, str] | None = None) -> StreamingQuery:
    """Score each distinct event with the deployed version of its stream's model.

    The registry is read again at every micro-batch, so a promotion takes
    effect from the next batch; the version used is written with each
    prediction. Events of streams without a model, deployed version or
    stored weights give no row; undecodable events go to quarantine.
    Event ids are remembered in the state store (all of them, or those
    within ``watermark`` when given) so a repeated delivery is scored once.
    """
    deduped = _first_deliveries(events, "event_id", watermark)

    def build_and_write(batch: DataFrame, batch_id: int) -> None:
        deployed = reg.deployed_versions(stage_log()).select(
            "model_name", F.col("version").alias("model_version"))
        models = model_store().withColumnRenamed("version", "model_version")
        per_stream = (streams().filter(F.col("model_name").isNotNull()).select("stream_id", "model_name")
                      .join(deployed, "model_name").persist())
        needed = models.join(per_stream.select("model_name", "model_version").distinct(),
                             ["model_name", "model_version"], "left_semi")
        events = look_up(batch.select("event_id", "stream_id", "payload"), per_stream, ["stream_id"], "left")
        # Only results are kept for both outputs, not images: payloads stay with events that don't decode.
        scored = predict_by_key(events, needed, ("model_name", "model_version"), width=width, keep_undecoded=True).select(
            "event_id", "stream_id", "model_name", "model_version", F.col("prediction").cast("float").alias("prediction"),
            "decodes", "payload").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # An event meets several rows if the catalog repeats its stream.
            bad = scored.filter(~F.col("decodes")).select("event_id", "stream_id", "payload").dropDuplicates(["event_id"])
            with_payload_issue(bad, width=width).select("event_id", "stream_id", F.col("issue").alias("reason"), "payload") \
                .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            scored.filter(F.col("prediction").isNotNull()).drop("decodes", "payload") \
                .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            scored.unpersist()
            per_stream.unpersist()

    writer = deduped.writeStream.foreachBatch(build_and_write).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, once, every).start(), once)


def publish_predictions(events: DataFrame, stream_models: DataFrame, models: DataFrame, out: str, checkpoint: str,
                        watermark: tuple[str, str] | None = None, width: int = IMAGE_WIDTH) -> StreamingQuery:
    """Append one prediction per event to the output stream ``out``, which other jobs can follow.

    ``stream_models`` names the model of each stream (``stream_id, model_name, model_version``)
    and ``models`` holds the stored ones. Events that don't decode or have no stored model
    are left out. The published rows are ``event_id`` and ``value``, a CSV event of one field
    (``7.0``).

    The whole job is one streaming plan that ends in Spark's file sink. A batch that stops
    halfway leaves files that no follower sees, and one that is repeated after its commit
    is skipped, so followers get every prediction once. Ids of scored events stay in the state
    store, which catches repeated deliveries in later batches (those within ``watermark``,
    if given). Images never leave the tasks that read them.

    A run takes what has arrived and ends. Call it again, for example every minute, to go
    on from the checkpoint with the versions deployed then.
    """
    if watermark:
        events = events.withWatermark(*watermark)
    kept = ["event_id", *([watermark[0]] if watermark else [])]
    tagged = look_up(events.select(*kept, "stream_id", "payload"), stream_models, ["stream_id"]).select(
        *kept, "model_name", "model_version", "payload")
    scored = predict_by_key(tagged, models, ("model_name", "model_version"), width=width)
    values = scored.select(*kept, F.col("prediction").cast("float").cast("string").alias("value"))
    once = values.dropDuplicatesWithinWatermark(["event_id"]) if watermark else values.dropDuplicates(["event_id"])
    return write_stream(once.select("event_id", "value"), out, checkpoint)


def publish_once(spark: SparkSession, rows: DataFrame, base: str, last_publish_id: int) -> None:
    """Append ``rows`` (``event_id``, ``prediction`` and others) to an output stream, and log each publication.

    ``base/queue`` holds what was ever asked for, ``base/predictions`` the stream (``publish_id, event_id, value``) and
    ``base/publish_log`` a row per publication. A row is queued only if its event is not, and
    both streams go on from their checkpoints, so a run that is repeated, or stopped anywhere, publishes and logs
    nothing twice. Publication ids are higher than ``last_publish_id`` and any given here before.
    """
    schema = f"publish_id bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema.fields)}"
    create_stream(spark, f"{base}/queue")
    queued = spark.read.schema(schema).parquet(f"{base}/queue")
    last = max(last_publish_id, queued.agg(F.max("publish_id")).first()[0] or 0)
    new = rows.join(queued.select("event_id"), "event_id", "left_anti").persist()
    # Event ids are unique here, so their distance from the least one tells publications apart.
    least = new.agg(F.min("event_id")).first()[0]
    if least is not None:
        new.select((F.col("event_id") - least + last + 1).alias("publish_id"), *rows.columns).write.mode("append").parquet(f"{base}/queue")
    new.unpersist()
    values = open_stream(spark, f"{base}/queue", schema).select("publish_id", "event_id", F.col("prediction").cast("string").alias("value"))
    write_stream(values, f"{base}/predictions", f"{base}/checkpoints/predictions")
    published = open_stream(spark, f"{base}/predictions", "publish_id bigint, event_id bigint, value string")
    write_stream(published.select("publish_id", "event_id", F.current_timestamp().alias("published_at")),
                 f"{base}/publish_log", f"{base}/checkpoints/publish_log")
