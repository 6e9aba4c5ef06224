"""Reports over camera and relay stream events and reader-group checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.csv_codec import (FIELD, TWO_FIELDS, decode_single_field, decode_valid_events,
                                   encode_single_field, valid_event_pattern, with_payload_issue)
from ..functions.images import DECIMAL
from ..functions.linear import fixed_model_prediction
from ..functions.timeparts import utc_date, utc_hour
from ..operators import events as ev
from ..operators import registry as reg
from ..operators.metrics import confusion_counts, macro_precision
from ..operators.models import load_stored_model, predict_by_key
from ..session import run_dir
from ..sources.tables import read_table
from .registry import CAMERA_SCHEMA, RELAY_SCHEMA
from .samples import DEMO_MODEL, SQL_CURRENT, VALID_IMAGE_RE, sql_parse, sql_predict
from .scoring import sql_macro

DEMO_SCOPE, DEMO_STREAM = "demo-scope", "input-stream"


POSITION_COLUMNS = ["event_id", "stream_id", "segment", "position", "written_at"]
ALL_COLUMNS = [*POSITION_COLUMNS, "payload"]


def _events(spark, root, name, columns=ALL_COLUMNS) -> DataFrame:
    return ev.distinct_events(read_table(spark, root, name), columns)


def _both_event_tables(spark, root, columns=ALL_COLUMNS) -> DataFrame:
    return (_events(spark, root, "image_events", columns)
            .unionByName(_events(spark, root, "text_events", columns)))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Camera events written earlier than an event at a lower position of their segment."""
    late = ev.lateness(_events(spark, root, "image_events", POSITION_COLUMNS))
    return (late.filter(F.col("lateness_seconds") > 0)
            .select("event_id", "stream_id", "segment", "position", "lateness_seconds"))


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM image_events),
m AS (SELECT *, max(written_at) OVER (PARTITION BY stream_id, segment ORDER BY position
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM e)
SELECT event_id, stream_id, segment, position,
       (epoch_us(prev_max) - epoch_us(written_at)) / 1e6 AS lateness_seconds
FROM m WHERE prev_max > written_at
"""


def approx_lateness_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of event lateness per stream (0 when not late)."""
    late = ev.lateness(_events(spark, root, "image_events", POSITION_COLUMNS))
    q = F.percentile_approx("lateness_seconds", [0.5, 0.99], 10000)
    return (late.groupBy("stream_id").agg(q.alias("_q"))
            .select("stream_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def consumer_lag_by_group(spark: SparkSession, root: str) -> DataFrame:
    """How far each reader group is behind on each stream, in events and bytes."""
    cps = ev.current_checkpoints(read_table(spark, root, "reader_offsets"))
    sizes = [*POSITION_COLUMNS, F.octet_length("payload").alias("n_bytes")]
    pending = ev.pending_events(_both_event_tables(spark, root, sizes), cps)
    lag = (pending.groupBy("group_name", "stream_id")
           .agg(F.count(F.lit(1)).alias("lag_events"),
                F.sum("n_bytes").alias("lag_bytes"),
                F.min("written_at").alias("oldest_pending")))
    groups = cps.select("group_name", "stream_id").distinct()
    return (groups.join(lag, ["group_name", "stream_id"], "left")
            .select("group_name", "stream_id",
                    F.coalesce("lag_events", F.lit(0)).cast("bigint").alias("lag_events"),
                    F.coalesce("lag_bytes", F.lit(0)).cast("bigint").alias("lag_bytes"),
                    "oldest_pending"))


_CHECKPOINTS_SQL = """
cp AS (SELECT group_name, stream_id, segment,
              arg_max(committed_position, (committed_at, committed_position)) AS committed_position
       FROM reader_offsets GROUP BY ALL),
ev AS (SELECT DISTINCT event_id, stream_id, segment, position, written_at, payload FROM image_events
       UNION SELECT DISTINCT event_id, stream_id, segment, position, written_at, payload FROM text_events)
"""

CONSUMER_LAG_BY_GROUP_SQL = f"""
WITH {_CHECKPOINTS_SQL}
SELECT cp.group_name, cp.stream_id,
       count(ev.event_id) AS lag_events, coalesce(sum(octet_length(encode(ev.payload))), 0) AS lag_bytes,
       min(ev.written_at) AS oldest_pending
FROM cp LEFT JOIN ev ON ev.stream_id = cp.stream_id AND ev.segment = cp.segment
                    AND ev.position >= cp.committed_position
GROUP BY cp.group_name, cp.stream_id
"""


def resume_relay_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Events each reader group still has to deliver from its newest checkpoint per segment."""
    cps = ev.current_checkpoints(read_table(spark, root, "reader_offsets"))
    events = _both_event_tables(spark, root, ["event_id", "stream_id", "segment", "position"])
    return (ev.pending_events(events, cps)
            .select("group_name", "event_id", "stream_id", "segment", "position")
            .dropDuplicates(["group_name", "event_id"]))


RESUME_RELAY_AFTER_STOP_SQL = f"""
WITH {_CHECKPOINTS_SQL}
SELECT DISTINCT cp.group_name, ev.event_id, ev.stream_id, ev.segment, ev.position
FROM cp JOIN ev ON ev.stream_id = cp.stream_id AND ev.segment = cp.segment
               AND ev.position >= cp.committed_position
"""


def resume_scoring_after_stop(spark: SparkSession, root: str, group: str = "scorer") -> DataFrame:
    """Camera events the scorer group has not consumed yet; unchecked segments start at 0."""
    cps = ev.current_checkpoints(read_table(spark, root, "reader_offsets"), [group]).drop("group_name")
    events = _events(spark, root, "image_events", ["event_id", "stream_id", "segment", "position"])
    return (ev.pending_events(events, cps, read_unchecked=True)
            .select("event_id", "stream_id", "segment", "position"))


RESUME_SCORING_AFTER_STOP_SQL = """
WITH cp AS (SELECT stream_id, segment,
                   arg_max(committed_position, (committed_at, committed_position)) AS committed_position
            FROM reader_offsets WHERE group_name = 'scorer' GROUP BY ALL),
e AS (SELECT DISTINCT event_id, stream_id, segment, position FROM image_events)
SELECT e.event_id, e.stream_id, e.segment, e.position
FROM e LEFT JOIN cp USING (stream_id, segment)
WHERE cp.committed_position IS NULL OR e.position >= cp.committed_position
"""


def checkpoint_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Reader-group checkpoints that moved backwards."""
    return ev.checkpoint_rewinds(read_table(spark, root, "reader_offsets"))


CHECKPOINT_REWINDS_SQL = """
WITH o AS (SELECT *, lag(committed_position) OVER (PARTITION BY group_name, stream_id, segment
                                                  ORDER BY committed_at, checkpoint_id) AS prev
           FROM reader_offsets)
SELECT checkpoint_id, group_name, stream_id, segment, prev AS from_position,
       committed_position AS to_position
FROM o WHERE committed_position < prev
"""


def segment_balance(spark: SparkSession, root: str) -> DataFrame:
    """Spread of distinct events over the segments of each stream."""
    per_segment = (_both_event_tables(spark, root, ["event_id", "stream_id", "segment"])
                   .groupBy("stream_id", "segment")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_stream = (per_segment.groupBy("stream_id")
                  .agg(F.count(F.lit(1)).alias("n_segments"), F.sum("n").alias("n_events"),
                       F.max("n").alias("max_segment_events")))
    # The share needs the grand total; this window runs over the per-stream
    # summary (one row per stream), never over events.
    total = F.sum("n_events").over(Window.partitionBy())
    return per_stream.select("stream_id", "n_segments", "n_events", "max_segment_events",
                             (F.col("n_events") / total).alias("share_of_all"))


SEGMENT_BALANCE_SQL = """
WITH ev AS (SELECT DISTINCT event_id, stream_id, segment FROM image_events
            UNION ALL SELECT DISTINCT event_id, stream_id, segment FROM text_events),
s AS (SELECT stream_id, segment, count(*) AS n FROM ev GROUP BY ALL)
SELECT stream_id, count(*) AS n_segments, sum(n)::BIGINT AS n_events, max(n) AS max_segment_events,
       sum(n) / (SELECT count(*) FROM ev) AS share_of_all
FROM s GROUP BY stream_id
"""


def top_streams_daily(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten busiest camera streams of each day by distinct events."""
    daily = (_events(spark, root, "image_events", ["event_id", "stream_id", "written_at"])
             .groupBy(utc_date("written_at").alias("day"), "stream_id")
             .agg(F.count(F.lit(1)).alias("n_events")))
    w = Window.partitionBy("day").orderBy(F.desc("n_events"), "stream_id")
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    streams = read_table(spark, root, "streams").select("stream_id", "scope", "stream")
    return (ranked.join(streams, "stream_id", "left")
            .select("day", "rank", "stream_id", "scope", "stream", "n_events"))


TOP_STREAMS_DAILY_SQL = """
WITH d AS (SELECT CAST(written_at AS DATE) AS day, stream_id, count(*) AS n_events
           FROM (SELECT DISTINCT event_id, stream_id, written_at FROM image_events) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_events DESC, stream_id) AS INT) AS rank FROM d)
SELECT day, rank, r.stream_id, s.scope, s.stream, n_events
FROM r LEFT JOIN streams s USING (stream_id) WHERE rank <= 10
"""


def approx_distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct payloads per stream and day, over camera and relay events.

    HyperLogLog++ sketches merge across tasks, so a hot stream costs one small
    sketch per task instead of a shuffle of its payloads.
    """
    rows = (read_table(spark, root, "image_events").select("stream_id", "written_at", "payload")
            .unionByName(read_table(spark, root, "text_events").select("stream_id", "written_at", "payload")))
    return (rows.groupBy("stream_id", utc_date("written_at").alias("day"))
            .agg(F.approx_count_distinct("payload", 0.01).alias("approx_distinct")))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose stream is not in the catalog or whose schema does not fit their table."""
    streams = read_table(spark, root, "streams").select("stream_id", "schema_ddl")

    def check(name, expected):
        e = _events(spark, root, name, ["event_id", "stream_id"]).join(streams, "stream_id", "left")
        reason = (F.when(F.col("schema_ddl").isNull(), "unknown_stream")
                  .when(F.col("schema_ddl") != expected, "wrong_schema"))
        return (e.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select(F.lit(name).alias("source"), "event_id", "stream_id", "reason"))

    return check("image_events", CAMERA_SCHEMA).unionByName(check("text_events", RELAY_SCHEMA))


ORPHAN_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT 'image_events' AS source, event_id, stream_id, 'label FLOAT, img STRING' AS want
           FROM image_events
           UNION ALL SELECT DISTINCT 'text_events', event_id, stream_id, 'data STRING' FROM text_events)
SELECT source, event_id, e.stream_id,
       CASE WHEN s.stream_id IS NULL THEN 'unknown_stream' ELSE 'wrong_schema' END AS reason
FROM e LEFT JOIN streams s USING (stream_id)
WHERE s.stream_id IS NULL OR s.schema_ddl <> e.want
"""


def payload_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Undecodable camera events with the first reason they fail, appended to a quarantine table.

    The table is ``quarantine_path`` (or a fresh folder in the shared work
    folder); valid events are left for the scoring jobs. Returns the rows
    appended by this run.
    """
    path = quarantine_path or run_dir(spark, "quarantine")
    decoded = with_payload_issue(_events(spark, root, "image_events", ["event_id", "stream_id", "payload"]))
    bad = (decoded.filter(F.col("issue").isNotNull())
           .select("event_id", "stream_id", F.col("issue").alias("reason"), "payload"))
    run = path.rstrip("/") + f"/run={uuid.uuid4().hex}"
    bad.write.parquet(run)
    return spark.read.parquet(run)


def payload_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Relay payloads that decoding and re-encoding as a one-field CSV record would change."""
    e = _events(spark, root, "text_events", ["event_id", "payload"])
    out = (e.select("event_id", "payload", decode_single_field("payload").alias("decoded"))
           .withColumn("reencoded", encode_single_field("decoded")))
    return out.filter(F.col("reencoded") != F.col("payload"))


# Scored camera events


def decoded_camera_events(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of camera events that decode, with ``label`` (FLOAT or null) and ``features``.

    Repeated deliveries are still there. They are few, so reports score them
    and drop them from the small results (``_once``) instead of shuffling images.
    """
    return decode_valid_events(_deliveries(spark, root), keep_payload=False)


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_events").select("event_id", "stream_id", "written_at", "payload")


def _once(scored: DataFrame) -> DataFrame:
    """One row per event. Copies may differ by rounding in a near tie of classes: the least one stays."""
    return (scored.groupBy(*[c for c in scored.columns if c != "prediction"])
            .agg(F.min("prediction").alias("prediction")))


def stream_models(spark: SparkSession, root: str) -> DataFrame:
    """Per camera stream: its model and that model's deployed version."""
    deployed = reg.deployed_versions(read_table(spark, root, "stage_log")).select(
        "model_name", F.col("version").alias("model_version"))
    return (read_table(spark, root, "streams").filter(F.col("model_name").isNotNull())
            .select("stream_id", "model_name").join(deployed, "model_name"))


def deployed_models(spark: SparkSession, root: str, versions: DataFrame) -> DataFrame:
    """Stored arrays of the ``(model_name, model_version)`` pairs in ``versions``."""
    models = read_table(spark, root, "model_store").withColumnRenamed("version", "model_version")
    return models.join(versions.select("model_name", "model_version").distinct(),
                       ["model_name", "model_version"], "left_semi")


def scored_camera_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded camera events scored by the deployed version of their stream's model.

    Each event is tagged with its stream's model version from the stream
    catalog, then decoded and scored in one pass with ``predict_by_key``; only results are shuffled.
    """
    per_stream = stream_models(spark, root)
    events = ev.look_up(_deliveries(spark, root), per_stream, ["stream_id"])
    return _once(predict_by_key(events, deployed_models(spark, root, per_stream), ("model_name", "model_version")))


def macro_precision_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live accuracy and macro precision per camera stream from the labels its events carry."""
    scored = (scored_camera_events(spark, root).filter(F.col("label").isNotNull())
              .select("stream_id", F.col("label").cast("double").alias("label"),
                      F.col("prediction").cast("double").alias("prediction")))
    return (macro_precision(confusion_counts(scored, by=["stream_id"]), by=["stream_id"])
            .select("stream_id", F.col("n_rows").alias("n_events"), "accuracy", "macro_precision"))


def prediction_distribution_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per stream, hour and class, to watch the scored streams for drift."""
    return (scored_camera_events(spark, root)
            .groupBy("stream_id", utc_hour("written_at").alias("hour"), "prediction")
            .agg(F.count(F.lit(1)).alias("n_events")))


def score_events_as_of_deployment(spark: SparkSession, root: str) -> DataFrame:
    """Each camera event scored by the version deployed for its stream when it was written.

    Deployment intervals are turned into a per-model timeline of disjoint
    spans, each naming the highest version active in it. Spans are cut into
    days so the event lookup is an equi-join on ``(model_name, day)`` plus a
    range check, and every event meets only the spans of its own day.
    """
    streams = read_table(spark, root, "streams").filter(F.col("model_name").isNotNull()) \
        .select("stream_id", "model_name")
    # Most models may have no stream: their deployments meet no event.
    intervals = reg.deployment_intervals(read_table(spark, root, "stage_log")).join(streams, "model_name", "left_semi")
    events = decoded_camera_events(spark, root)
    # Open deployments end a day after the last event; one column of the raw table suffices.
    last_seen = read_table(spark, root, "image_events").agg(F.max("written_at")).first()[0]
    horizon = (F.lit(last_seen).cast("timestamp") + F.expr("INTERVAL 1 DAY")) if last_seen \
        else F.current_timestamp()
    iv = intervals.select("model_name", "version", "deployed_from",
                          F.coalesce("deployed_to", horizon).alias("deployed_to"))
    # Number the boundaries of each model; span i runs from boundary i to i + 1.
    bounds = (iv.select("model_name", F.col("deployed_from").alias("t"))
              .unionByName(iv.select("model_name", F.col("deployed_to").alias("t"))).distinct()
              .withColumn("idx", F.row_number().over(Window.partitionBy("model_name").orderBy("t"))))
    spans = (bounds.withColumn("t_end", F.lead("t").over(Window.partitionBy("model_name").orderBy("t")))
             .filter(F.col("t_end").isNotNull()))
    start = bounds.select("model_name", F.col("t").alias("deployed_from"), F.col("idx").alias("i0"))
    end = bounds.select("model_name", F.col("t").alias("deployed_to"), F.col("idx").alias("i1"))
    # Each interval lists exactly the spans it covers; the highest version wins a span.
    cover = (iv.join(start, ["model_name", "deployed_from"]).join(end, ["model_name", "deployed_to"])
             .filter(F.col("i1") > F.col("i0"))
             .select("model_name", "version", F.explode(F.sequence("i0", F.col("i1") - 1)).alias("idx")))
    active = (cover.groupBy("model_name", "idx").agg(F.max("version").alias("model_version"))
              .join(spans, ["model_name", "idx"]))
    days = active.withColumn("day", F.explode(F.sequence(utc_date("t"), utc_date("t_end"))))
    ev_days = ev.look_up(events, streams, ["stream_id"]).withColumn("day", utc_date("written_at"))
    matched = (ev.look_up(ev_days, days, ["model_name", "day"])
               .filter((F.col("written_at") >= F.col("t")) & (F.col("written_at") < F.col("t_end")))
               .select("event_id", "model_name", "model_version", "features"))
    scored = predict_by_key(matched, deployed_models(spark, root, active), ("model_name", "model_version"))
    return _once(scored).select("event_id", "model_version", "prediction")


def shadow_scoring_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Hourly agreement of the deployed and candidate demo models on the demo stream.

    Without a deployed model or a waiting candidate there is nothing to compare and no row.
    """
    log = read_table(spark, root, "stage_log")
    store = read_table(spark, root, "model_store")
    try:
        deployed = load_stored_model(log, store, DEMO_MODEL, reg.DEPLOYED)
        candidate = load_stored_model(log, store, DEMO_MODEL, reg.GENERATED)
    except LookupError:
        return spark.createDataFrame([], "hour timestamp, n_events bigint, n_agree bigint")
    demo = (read_table(spark, root, "streams")
            .filter((F.col("scope") == DEMO_SCOPE) & (F.col("stream") == DEMO_STREAM)).select("stream_id"))
    events = decoded_camera_events(spark, root).join(demo, "stream_id", "left_semi")
    both = events.select("event_id", utc_hour("written_at").alias("hour"),
                         fixed_model_prediction("features", deployed).alias("a"),
                         fixed_model_prediction("features", candidate).alias("b")).distinct()
    return both.groupBy("hour").agg(F.count(F.lit(1)).alias("n_events"),
                                    F.count(F.when(F.col("a") == F.col("b"), 1)).alias("n_agree"))


# DuckDB statements of the decoding and scoring reports above.

def _sql_unquote(x: str) -> str:
    return (f"CASE WHEN starts_with({x}, '\"') AND length({x}) >= 2 AND ends_with({x}, '\"') "
            f"THEN replace({x}[2:length({x}) - 1], '\"\"', '\"') ELSE {x} END")


# DuckDB's patterns have no possessive repeat, nor a stack to overflow.
_TWO = TWO_FIELDS.replace("'", "''").replace("*+", "*")
_FIRST = f"^({FIELD})".replace("'", "''").replace("*+", "*")

SQL_DECODED = f"""
raw AS (SELECT DISTINCT * FROM image_events),
f AS (SELECT *, regexp_full_match(payload, '{_TWO}') AS two,
             regexp_extract(payload, '{_FIRST}', 1) AS f1,
             regexp_extract(payload, '{_TWO}', 1) AS lraw,
             regexp_extract(payload, '{_TWO}', 2) AS iraw FROM raw),
g AS (SELECT *, {_sql_unquote('f1')} AS first_field, {_sql_unquote('lraw')} AS label_text,
             {_sql_unquote('iraw')} AS img FROM f),
d AS (SELECT *, CASE WHEN payload = '' THEN 'empty'
                     WHEN first_field = 'label' THEN 'header'
                     WHEN NOT two THEN 'field_count'
                     WHEN label_text <> '' AND NOT regexp_full_match(label_text, '{DECIMAL}') THEN 'bad_label'
                     WHEN NOT coalesce(regexp_full_match(img, '{VALID_IMAGE_RE}'), false) THEN 'bad_img'
                END AS reason FROM g),
ok AS (SELECT event_id, stream_id, written_at,
              CASE WHEN label_text <> '' THEN CAST(label_text AS FLOAT) END AS label,
              {sql_parse('img')} AS x FROM d WHERE reason IS NULL)
"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH {SQL_DECODED}
SELECT event_id, stream_id, reason, payload FROM d WHERE reason IS NOT NULL
"""

PAYLOAD_ROUNDTRIP_CHECK_SQL = """
WITH e AS (SELECT DISTINCT event_id, payload FROM text_events),
d AS (SELECT event_id, payload,
             CASE WHEN starts_with(payload, '"') THEN replace(
                  CASE WHEN length(payload) >= 2 AND ends_with(payload, '"')
                       THEN payload[2:length(payload) - 1] ELSE payload[2:] END, '""', '"')
                  ELSE payload END AS decoded FROM e),
r AS (SELECT *, CASE WHEN regexp_matches(decoded, '[,"\\r\\n]|^ | $')
                     THEN '"' || replace(decoded, '"', '""') || '"' ELSE decoded END AS reencoded FROM d)
SELECT event_id, payload, decoded, reencoded FROM r WHERE reencoded <> payload
"""

SQL_SCORED = f"""
WITH {SQL_CURRENT}, {SQL_DECODED},
sm AS (SELECT s.stream_id, s.model_name, d.version AS model_version
       FROM streams s JOIN deployed d USING (model_name)),
scored AS (SELECT ok.*, sm.model_name, sm.model_version, {sql_predict('ok.x')} AS prediction
           FROM ok JOIN sm USING (stream_id)
           JOIN model_store m ON m.model_name = sm.model_name AND m.version = sm.model_version)
"""

MACRO_PRECISION_BY_STREAM_SQL = SQL_SCORED + f"""
, p AS (SELECT stream_id, CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction
        FROM scored WHERE label IS NOT NULL),
{sql_macro('p', 'stream_id')}
SELECT stream_id, n AS n_events, accuracy, macro_precision FROM r
"""

PREDICTION_DISTRIBUTION_HOURLY_SQL = SQL_SCORED + """
SELECT stream_id, date_trunc('hour', written_at) AS hour, prediction, count(*) AS n_events
FROM scored GROUP BY ALL
"""

SHADOW_SCORING_AGREEMENT_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DECODED},
md AS (SELECT s.* FROM model_store s JOIN deployed d USING (model_name, version)
       WHERE model_name = '{DEMO_MODEL}'),
mg AS (SELECT s.* FROM model_store s JOIN generated g USING (model_name, version)
       WHERE model_name = '{DEMO_MODEL}'),
e AS (SELECT ok.* FROM ok JOIN streams s USING (stream_id)
      WHERE s.scope = '{DEMO_SCOPE}' AND s.stream = '{DEMO_STREAM}'),
p AS (SELECT date_trunc('hour', written_at) AS hour, {sql_predict('e.x', 'md')} AS a,
             {sql_predict('e.x', 'mg')} AS b FROM e, md, mg)
SELECT hour, count(*) AS n_events, count(*) FILTER (WHERE a = b) AS n_agree FROM p GROUP BY hour
"""

SCORE_EVENTS_AS_OF_DEPLOYMENT_SQL = f"""
WITH {SQL_DECODED},
log AS (SELECT DISTINCT * FROM stage_log),
iv AS (SELECT d.model_name, d.version, d.changed_at AS t0,
              (SELECT arg_min(o.changed_at, o.seq) FROM log o
                WHERE o.model_name = d.model_name AND o.version = d.version
                  AND o.seq > d.seq AND o.stage <> 'DEPLOYED') AS t1
       FROM log d WHERE d.stage = 'DEPLOYED'),
pick AS (SELECT ok.event_id, ok.x, s.model_name, max(iv.version) AS model_version
         FROM ok JOIN streams s USING (stream_id)
         JOIN iv ON iv.model_name = s.model_name AND ok.written_at >= iv.t0
                AND (iv.t1 IS NULL OR ok.written_at < iv.t1)
         GROUP BY ok.event_id, ok.x, s.model_name)
SELECT event_id, model_version, {sql_predict('pick.x')} AS prediction
FROM pick JOIN model_store m ON m.model_name = pick.model_name AND m.version = pick.model_version
"""


def scoring_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per camera stream and day: distinct events, how many decode, are quarantined, can be scored.

    ``scorable`` counts decodable events whose stream has a model with a
    deployed, stored version, i.e. the events the deployed-model scorer
    turns into predictions. One pass over the events, then a join to a
    per-stream flag table the size of the catalog.
    """
    decodes = F.col("payload").rlike(valid_event_pattern()).alias("_ok")
    events = _events(spark, root, "image_events", ["event_id", "stream_id", "written_at", decodes])
    deployed = reg.deployed_versions(read_table(spark, root, "stage_log")).select(
        "model_name", F.col("version").alias("model_version"))
    stored = read_table(spark, root, "model_store").select(
        "model_name", F.col("version").alias("model_version"))
    scorable_streams = (read_table(spark, root, "streams").select("stream_id", "model_name")
                        .join(deployed, "model_name").join(stored, ["model_name", "model_version"])
                        .select("stream_id", F.lit(True).alias("_has_model")).distinct())
    flagged = events.join(scorable_streams, "stream_id", "left")
    return (flagged.groupBy("stream_id", utc_date("written_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("_ok"), 1)).alias("n_decoded"),
                 F.count(F.when(~F.col("_ok"), 1)).alias("n_quarantined"),
                 F.count(F.when(F.col("_ok") & F.col("_has_model").isNotNull(), 1)).alias("n_scorable")))


SCORING_COVERAGE_DAILY_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DECODED},
sc AS (SELECT DISTINCT s.stream_id FROM streams s JOIN deployed d USING (model_name)
       JOIN model_store m ON m.model_name = d.model_name AND m.version = d.version)
SELECT d.stream_id, CAST(d.written_at AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE d.reason IS NULL) AS n_decoded,
       count(*) FILTER (WHERE d.reason IS NOT NULL) AS n_quarantined,
       count(*) FILTER (WHERE d.reason IS NULL AND sc.stream_id IS NOT NULL) AS n_scorable
FROM d LEFT JOIN sc USING (stream_id) GROUP BY ALL
"""
