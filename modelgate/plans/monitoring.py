"""Reports that watch the scoring service: lag, lost predictions, drift and the effect of promotions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.csv_codec import with_payload_issue
from ..functions.timeparts import utc_date, utc_hour
from ..operators import events as ev
from ..operators import gate
from ..operators import registry as reg
from ..operators.metrics import confusion_counts, macro_precision
from ..operators.models import confusion_by_model, predict_by_key
from ..operators.quantiles import exact_percentile
from ..sources.tables import read_table
from .events import SQL_DECODED, SQL_SCORED, decoded_camera_events, deployed_models, scored_camera_events, stream_models
from .quality import SQL_COMPARISONS, comparison_model, validation_comparisons
from .samples import labelled_rows, sql_parse, sql_predict
from .scoring import sql_macro


def score_latency_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and hour, the seconds from writing an event to the first publication of its prediction."""
    events = ev.distinct_events(read_table(spark, root, "image_events"), ["event_id", "stream_id", "written_at"])
    first = read_table(spark, root, "publish_log").groupBy("event_id").agg(F.min("published_at").alias("first_at"))
    delays = (events.join(first, "event_id", "left")
              .select("stream_id", utc_hour("written_at").alias("hour"),
                      (F.unix_micros("first_at") - F.unix_micros("written_at")).alias("delay")))
    keys = ["stream_id", "hour"]
    summary = delays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"), F.count("delay").alias("n_published"),
        (F.avg("delay") / 1e6).alias("mean_seconds"), (F.max("delay") / 1e6).alias("max_seconds"))
    return (summary.join(exact_percentile(delays, keys, "delay", 95), keys, "left")
            .select(*keys, "n_events", "n_published", "mean_seconds", (F.col("percentile") / 1e6).alias("p95_seconds"),
                    "max_seconds"))


SCORE_LATENCY_BY_STREAM_SQL = """
WITH e AS (SELECT DISTINCT event_id, stream_id, written_at FROM image_events),
p AS (SELECT event_id, min(published_at) AS first_at FROM publish_log GROUP BY event_id),
d AS (SELECT stream_id, date_trunc('hour', written_at) AS hour, epoch_us(first_at) - epoch_us(written_at) AS us
      FROM e LEFT JOIN p USING (event_id))
SELECT stream_id, hour, count(*) AS n_events, count(us) AS n_published, avg(us) / 1e6 AS mean_seconds,
       list_sort(list(us) FILTER (WHERE us IS NOT NULL))[(95 * count(us) + 99) // 100] / 1e6 AS p95_seconds,
       max(us) / 1e6 AS max_seconds
FROM d GROUP BY ALL
"""


def lost_and_repeated_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Camera events whose prediction was never published although due, or was published more than once.

    A prediction is due for an event that decodes, of a stream with a model.
    """
    # Payloads are judged where they are read; only the verdict is shuffled.
    judged = with_payload_issue(read_table(spark, root, "image_events").select("event_id", "stream_id", "payload"))
    events = ev.distinct_events(judged, ["event_id", "stream_id", F.col("issue").isNull().alias("decodes")])
    streams = read_table(spark, root, "streams").select("stream_id", F.col("model_name").isNotNull().alias("has_model"))
    published = read_table(spark, root, "publish_log").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_published"), F.min("published_at").alias("first_at"), F.max("published_at").alias("last_at"))
    joined = (events.join(published, "event_id", "left").join(streams, "stream_id", "left")
              .withColumn("n_published", F.coalesce("n_published", F.lit(0)).cast("bigint")))
    problem = (F.when(F.col("n_published") >= 2, "repeated")
               .when((F.col("n_published") == 0) & F.col("decodes") & F.col("has_model"), "lost"))
    return (joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("event_id", "stream_id", "problem", "n_published", "first_at", "last_at"))


LOST_AND_REPEATED_PREDICTIONS_SQL = f"""
WITH {SQL_DECODED},
p AS (SELECT event_id, count(*) AS n, min(published_at) AS first_at, max(published_at) AS last_at
      FROM publish_log GROUP BY event_id),
j AS (SELECT d.event_id, d.stream_id, coalesce(n, 0) AS n_published, first_at, last_at,
             CASE WHEN n >= 2 THEN 'repeated'
                  WHEN n IS NULL AND d.reason IS NULL AND s.model_name IS NOT NULL THEN 'lost' END AS problem
      FROM d LEFT JOIN p USING (event_id) LEFT JOIN streams s USING (stream_id))
SELECT event_id, stream_id, problem, n_published, first_at, last_at FROM j WHERE problem IS NOT NULL
"""


def promotions(stage_log: DataFrame) -> DataFrame:
    """Deployments that replaced another one: ``model_name, seq, version, replaced_version, deployed_from, deployed_to``."""
    # A model has a handful of deployments; the window runs over those alone.
    by_seq = Window.partitionBy("model_name").orderBy("seq")
    return (reg.deployment_intervals(stage_log).withColumn("replaced_version", F.lag("version").over(by_seq))
            .filter(F.col("replaced_version").isNotNull())
            .select("model_name", "seq", "version", "replaced_version", "deployed_from", "deployed_to"))


def promotion_effect_live(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision of the new and the replaced version on the labelled events since each promotion.

    An event counts for every promotion whose time it falls into. Times are cut into days, so
    that events meet promotions by model and day, and both versions score an event in the task
    that decodes it.
    """
    changes = promotions(read_table(spark, root, "stage_log")).persist()
    last_seen = F.lit(read_table(spark, root, "image_events").agg(F.max("written_at")).first()[0]).cast("timestamp")
    until = F.least(F.coalesce("deployed_to", last_seen), last_seen)
    streams = read_table(spark, root, "streams").filter(F.col("model_name").isNotNull()).select("stream_id", "model_name")
    # Most models may have no stream: their promotions meet no event.
    live = changes.join(streams, "model_name", "left_semi")
    days = (live.filter(F.col("deployed_from") <= until)
            .withColumn("day", F.explode(F.sequence(utc_date("deployed_from"), utc_date(until)))))
    events = decoded_camera_events(spark, root).filter(F.col("label").isNotNull())
    events = ev.look_up(events, streams, ["stream_id"]).withColumn("day", utc_date("written_at"))
    inside = (F.col("written_at") >= F.col("deployed_from")) & (
        F.col("deployed_to").isNull() | (F.col("written_at") < F.col("deployed_to")))
    met = ev.look_up(events, days, ["model_name", "day"]).filter(inside)
    # The new version's predictions stand beside the replaced one's, also where one has no stored model.
    sides = F.array(F.struct(F.lit("new").alias("side"), F.col("version").alias("model_version")),
                    F.struct(F.lit("old").alias("side"), F.col("replaced_version").alias("model_version")))
    found = met.select("event_id", "model_name", "seq", F.col("label").cast("double").alias("label"), "features", F.inline(sides))
    versions = live.select("model_name", F.explode(F.array("version", "replaced_version")).alias("model_version"))
    scored = predict_by_key(found, deployed_models(spark, root, versions), ("model_name", "model_version"), keep_unscored=True)
    keys = ["model_name", "seq", "side"]
    once = scored.groupBy(*keys, "event_id", "label").agg(F.min("prediction").cast("double").alias("prediction"))
    # Read for the number of events and for each side; kept so that events are read and scored once.
    confusions = confusion_counts(once, by=keys).persist()
    counts = confusions.filter(F.col("side") == "new").groupBy("model_name", "seq").agg(F.sum("n_rows").alias("n"))
    precision = macro_precision(confusions.filter(F.col("prediction").isNotNull()), by=keys)
    side = lambda name: precision.filter(F.col("side") == name).select(
        "model_name", "seq", F.col("macro_precision").alias(f"{name}_precision"))
    return (reduce(lambda a, b: a.join(b, ["model_name", "seq"], "left"), [changes, counts, side("new"), side("old")])
            .select("model_name", "seq", "version", "replaced_version", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_events"),
                    "new_precision", "old_precision"))


PROMOTION_EFFECT_LIVE_SQL = f"""
WITH {SQL_DECODED},
log AS (SELECT DISTINCT * FROM stage_log),
dep AS (SELECT model_name, seq, version, changed_at AS t0,
               (SELECT arg_min(o.changed_at, o.seq) FROM log o WHERE o.model_name = l.model_name AND o.version = l.version
                  AND o.seq > l.seq AND o.stage <> 'DEPLOYED') AS t1,
               lag(version) OVER (PARTITION BY model_name ORDER BY seq) AS old
        FROM log l WHERE stage = 'DEPLOYED'),
pr AS (SELECT * FROM dep WHERE old IS NOT NULL),
e AS (SELECT pr.model_name, pr.seq, pr.version, pr.old, CAST(ok.label AS DOUBLE) AS label, ok.x
      FROM ok JOIN streams s USING (stream_id) JOIN pr ON pr.model_name = s.model_name
       AND ok.written_at >= pr.t0 AND (pr.t1 IS NULL OR ok.written_at < pr.t1) WHERE ok.label IS NOT NULL),
p AS (SELECT e.model_name || '#' || seq || '#new' AS key, label, CAST({sql_predict('e.x')} AS DOUBLE) AS prediction
      FROM e JOIN model_store m ON m.model_name = e.model_name AND m.version = e.version
      UNION ALL SELECT e.model_name || '#' || seq || '#old', label, CAST({sql_predict('e.x')} AS DOUBLE)
      FROM e JOIN model_store m ON m.model_name = e.model_name AND m.version = e.old),
{sql_macro('p', 'key')}
SELECT model_name, seq, version, old AS replaced_version,
       (SELECT count(*) FROM e WHERE e.model_name = pr.model_name AND e.seq = pr.seq) AS n_events,
       (SELECT macro_precision FROM r WHERE key = model_name || '#' || seq || '#new') AS new_precision,
       (SELECT macro_precision FROM r WHERE key = model_name || '#' || seq || '#old') AS old_precision
FROM pr
"""


SHARE_FLOOR = 0.0001    # stands in for a share of zero, whose logarithm has no value


def stability_index(shares: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
    """Population stability index per group: the sum of ``(p - q) ln(p / q)`` over its classes.

    ``now`` and ``before`` count the same class in both samples. It is 0 for equal shares and
    null if a sample has no rows.
    """
    group = Window.partitionBy(*keys)
    share = lambda c: F.coalesce(F.nullif(F.col(c) / F.nullif(F.sum(c).over(group), F.lit(0)), F.lit(0.0)),
                                 F.when(F.sum(c).over(group) > 0, SHARE_FLOOR))
    return (shares.select(*keys, share(now).alias("_p"), share(before).alias("_q"))
            .groupBy(*keys).agg(F.sum((F.col("_p") - F.col("_q")) * F.ln(F.col("_p") / F.col("_q"))).alias("psi")))


def model_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Per camera stream and day, how far predictions moved from those on the training samples."""
    keys = ["stream_id", "day", "model_name", "model_version"]
    daily = (scored_camera_events(spark, root).groupBy("stream_id", utc_date("written_at").alias("day"), "model_name",
                                                       "model_version", "prediction").agg(F.count(F.lit(1)).alias("n"))).persist()
    models = deployed_models(spark, root, stream_models(spark, root))
    # One pass over the training rows gives the baselines of all deployed versions.
    trained = confusion_by_model(spark, labelled_rows(spark, root, "train"), models.withColumnRenamed("model_version", "version"))
    baseline = (trained.groupBy("model_name", F.col("version").alias("model_version"), "prediction")
                .agg(F.sum("n_rows").alias("n_baseline")))
    totals = daily.groupBy(*keys).agg(F.sum("n").alias("n_events"))
    classes = models.select("model_name", "model_version", F.explode("classes").alias("prediction"))
    counted = (totals.join(classes, ["model_name", "model_version"]).join(daily, [*keys, "prediction"], "left")
               .join(baseline, ["model_name", "model_version", "prediction"], "left").fillna(0, ["n", "n_baseline"]))
    return (stability_index(counted, [*keys, "n_events"], "n", "n_baseline")
            .select("stream_id", "day", "model_name", "model_version", "n_events", "psi"))


MODEL_DRIFT_PSI_SQL = SQL_SCORED + f"""
, tr AS (SELECT {sql_parse('img')} AS x FROM digit_samples WHERE dataset = 'train' AND label IS NOT NULL),
used AS (SELECT DISTINCT m.* FROM sm JOIN model_store m ON m.model_name = sm.model_name AND m.version = sm.model_version),
b AS (SELECT m.model_name, {sql_predict('tr.x')} AS c FROM tr, used m WHERE tr.x IS NOT NULL),
tot AS (SELECT stream_id, CAST(written_at AS DATE) AS day, model_name, model_version, count(*) AS n_events FROM scored GROUP BY ALL),
k AS (SELECT tot.*, unnest(m.classes) AS c FROM tot JOIN used m USING (model_name)),
sh AS (SELECT k.*, (SELECT count(*) FROM scored s WHERE s.stream_id = k.stream_id AND CAST(s.written_at AS DATE) = k.day
                      AND s.prediction = k.c) / n_events AS p,
              (SELECT count(*) FROM b WHERE b.model_name = k.model_name AND b.c = k.c)
              / nullif((SELECT count(*) FROM b WHERE b.model_name = k.model_name), 0) AS q FROM k),
fl AS (SELECT *, CASE WHEN p = 0 THEN 0.0001 ELSE p END AS p1, CASE WHEN q = 0 THEN 0.0001 ELSE q END AS q1 FROM sh)
SELECT stream_id, day, model_name, model_version, n_events, sum((p1 - q1) * ln(p1 / q1)) AS psi FROM fl GROUP BY ALL
"""


def refit_vs_holdout_agreement(spark: SparkSession, root: str, margin: float = 0.5) -> DataFrame:
    """Per model, how often past refit validations and the stored weights lead to the same decision."""
    comparisons, _ = validation_comparisons(read_table(spark, root, "validation_lines"))
    logged = comparisons.withColumn("model_name", comparison_model()).persist()
    versions = logged.select("model_name", F.explode(F.array("deployed_version", "generated_version")).alias("version")).distinct()
    store = read_table(spark, root, "model_store").join(versions, ["model_name", "version"], "left_semi")
    scores = macro_precision(confusion_by_model(spark, labelled_rows(spark, root, "test"), store), by=["model_name", "version"]).persist()
    side = lambda name: scores.select("model_name", F.col("version").alias(f"{name}_version"),
                                      F.col("macro_precision").alias(f"{name}_holdout"))
    both = (logged.join(side("deployed"), ["model_name", "deployed_version"], "left")
            .join(side("generated"), ["model_name", "generated_version"], "left"))
    promotes = lambda kind: gate.gate_decision(F.lit(0), f"deployed_{kind}", f"generated_{kind}", margin) == "promote"
    decided = both.select("model_name", promotes("score").alias("refit"), promotes("holdout").alias("holdout"))
    return (decided.groupBy("model_name")
            .agg(F.count(F.lit(1)).alias("n_comparisons"), F.count_if(F.col("refit") == F.col("holdout")).alias("n_agree"),
                 F.count_if(F.col("refit") & ~F.col("holdout")).alias("n_refit_only"),
                 F.count_if(~F.col("refit") & F.col("holdout")).alias("n_holdout_only"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_comparisons")))


REFIT_VS_HOLDOUT_AGREEMENT_SQL = f"""
WITH {SQL_COMPARISONS},
x AS (SELECT c.*, regexp_extract(artifact, '^/srv/projects/([^/]+)/validate_result$', 1) || '.logistic-regression' AS model_name
      FROM c),
s AS (SELECT label, {sql_parse('img')} AS x FROM digit_samples WHERE dataset = 'test' AND label IS NOT NULL),
sc AS (SELECT m.model_name || '#' || m.version AS key, label, {sql_predict('s.x')} AS prediction FROM s, model_store m
      WHERE s.x IS NOT NULL AND EXISTS (SELECT 1 FROM x WHERE x.model_name = m.model_name
                                        AND m.version IN (x.deployed_version, x.generated_version))),
{sql_macro('sc', 'key')},
d AS (SELECT x.model_name,
             generated_score >= deployed_score - CAST(0.5 AS DOUBLE) AND NOT isnan(generated_score) AND NOT isnan(deployed_score) AS refit,
             coalesce(g.macro_precision >= o.macro_precision - CAST(0.5 AS DOUBLE), false) AS holdout
      FROM x LEFT JOIN r g ON g.key = x.model_name || '#' || generated_version
             LEFT JOIN r o ON o.key = x.model_name || '#' || deployed_version)
SELECT model_name, count(*) AS n_comparisons, count(*) FILTER (WHERE refit = holdout) AS n_agree,
       count(*) FILTER (WHERE refit AND NOT holdout) AS n_refit_only,
       count(*) FILTER (WHERE holdout AND NOT refit) AS n_holdout_only, n_agree / n_comparisons AS agreement
FROM d GROUP BY model_name
"""
