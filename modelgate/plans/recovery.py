"""Finishing work that an outage or a stopped run left undone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gate
from ..operators import registry as reg
from ..operators.registry_store import ModelRegistry
from ..session import run_dir
from ..sources.tables import read_table
from ..streaming import jobs
from .events import SQL_SCORED, scored_camera_events
from .quality import SQL_COMPARISONS, comparison_model, validation_comparisons
from .scoring import SQL_HOLDOUT_DECISIONS, holdout_decisions, open_registry


def publish_lost_predictions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish the predictions that are due but not in the publication log; a row for each.

    The versions deployed now score the events, whenever these were written. ``base`` holds the output
    stream and the log of these publications. Call it again with the same folder after a stop, or
    after new events were lost: each event is published once.

    Events are scored where they are read, so only predictions meet the log.
    """
    base = base or run_dir(spark, "lost_predictions")
    log = read_table(spark, root, "publish_log")
    due = scored_camera_events(spark, root).select(
        "event_id", "stream_id", "model_version", F.col("prediction").cast("float").alias("prediction"))
    missing = due.join(log.select("event_id"), "event_id", "left_anti")
    jobs.publish_once(spark, missing, base, log.agg(F.max("publish_id")).first()[0] or 0)
    return spark.read.schema(missing.schema).parquet(f"{base}/queue")


PUBLISH_LOST_PREDICTIONS_SQL = SQL_SCORED + """
SELECT event_id, stream_id, model_version, CAST(prediction AS FLOAT) AS prediction
FROM scored WHERE event_id NOT IN (SELECT event_id FROM publish_log)
"""


def _logged_verdicts(registry: ModelRegistry, margin: float) -> DataFrame:
    """Whether the last comparison of a version promotes it: ``model_name, version, promotes``."""
    lines, _ = validation_comparisons(registry.validation_lines())
    score = lambda role: F.max(F.when(F.col("role") == role, F.col("score")))
    report = (registry.report().groupBy("model_name", F.col("candidate_version").alias("version"), "decided_at")
              .agg(score("deployed").alias("deployed_score"), score("generated").alias("generated_score")))
    promotes = gate.gate_decision(F.lit(0), "deployed_score", "generated_score", margin) == "promote"
    # Comparisons of the report are newer than the lines of a log that came before this registry.
    logged = (lines.select(comparison_model().alias("model_name"), F.col("generated_version").alias("version"),
                           F.struct(F.lit(None).cast("timestamp").alias("at"), "line_no").alias("place"), promotes.alias("promotes"))
              .unionByName(report.select("model_name", "version", F.struct(F.col("decided_at").alias("at"), F.lit(0).cast("bigint").alias("line_no"))
                                         .alias("place"), promotes.alias("promotes"))))
    return logged.groupBy("model_name", "version").agg(F.max_by("promotes", "place").alias("promotes"))


def unfinished_versions(registry: ModelRegistry, margin: float = 0.5) -> DataFrame:
    """Versions whose refresh stopped halfway: ``model_name, version, stopped_after``.

    Only a model's highest version can be one. It stopped after ``validated`` if that is its stage;
    if it is GENERATED, after ``compared`` when its last comparison promotes it, or after ``registered``
    when it has none. A rejected version is finished.
    """
    newest = (reg.current_stages(registry.stage_log()).groupBy("model_name")
              .agg(F.max_by(F.struct("version", "stage"), "version").alias("_v")).select("model_name", "_v.version", "_v.stage"))
    waiting = newest.filter(F.col("stage").isin(reg.GENERATED, reg.VALIDATED))
    stopped_after = (F.when(F.col("stage") == reg.VALIDATED, "validated").when(F.col("promotes"), "compared")
                     .when(F.col("promotes").isNull(), "registered"))
    return (waiting.join(_logged_verdicts(registry, margin), ["model_name", "version"], "left")
            .select("model_name", "version", stopped_after.alias("stopped_after")).filter(F.col("stopped_after").isNotNull()))


def validation_artifact_of(model_name: str) -> Column:
    """The validation log of a model's project, which its name starts with."""
    return F.concat(F.lit("/srv/projects/"), F.substring_index(model_name, ".", 1), F.lit("/validate_result"))


def resume_refresh_after_stop(spark: SparkSession, root: str, margin: float = 0.5, registry_path: str | None = None) -> DataFrame:
    """Finish the refreshes that stopped halfway: judge versions without a comparison, deploy those that passed.

    Returns ``model_name, version, stopped_after, outcome, deployed_version`` for each model whose
    newest version was unfinished. What has to be done is stored first, so a run that stops between any two steps
    goes on when it is called again with the same ``registry_path``, and returns the same rows.
    """
    registry = open_registry(spark, root, registry_path)
    planned = registry.resumed()
    stopped = unfinished_versions(registry, margin).join(planned, ["model_name", "version"], "left_anti").persist()
    judged = holdout_decisions(spark, root, margin, registry, stopped.filter(F.col("stopped_after") == "registered"))
    before = reg.deployed_versions(registry.stage_log()).select("model_name", F.col("version").alias("before"))
    outcome = F.when(F.col("decision") == "reject", "rejected").otherwise("deployed")
    registry.append_resumed(stopped.join(judged, ["model_name", "version"], "left").join(before, "model_name", "left")
                            .withColumn("outcome", outcome)
                            .withColumn("deployed_after", F.when(F.col("outcome") == "deployed", F.col("version")).otherwise(F.col("before"))))
    stopped.unpersist()
    planned = registry.resumed()
    report = gate.validation_report(planned.filter(F.col("decision").isNotNull()))
    registry.append_report(report, "holdout")
    registry.append_comparison_lines(report.withColumn("artifact", validation_artifact_of("model_name")))
    registry.append_stage_rows(_missing_stages(registry.stage_log(), planned.filter(F.col("outcome") == "deployed")))
    newest = registry.stage_log().groupBy("model_name").agg(F.max("version").alias("version"))
    return (planned.join(newest, ["model_name", "version"], "left_semi")
            .select("model_name", "version", "stopped_after", "outcome", F.col("deployed_after").alias("deployed_version")))


def _missing_stages(log: DataFrame, to_deploy: DataFrame) -> DataFrame:
    """Stage rows that deploy ``to_deploy``: others DEPRECATED, then it VALIDATED unless it is, then DEPLOYED."""
    current = reg.current_stages(log).select("model_name", "version", "stage", "model_path")
    pending = (current.filter(F.col("stage").isin(reg.GENERATED, reg.VALIDATED))
               .join(to_deploy.select("model_name", "version"), ["model_name", "version"], "left_semi"))
    replaced = (current.filter(F.col("stage") == reg.DEPLOYED).join(pending.select("model_name"), "model_name", "left_semi")
                .withColumn("new_stage", F.lit(reg.DEPRECATED)))
    steps = F.when(F.col("stage") == reg.VALIDATED, F.array(F.lit(reg.DEPLOYED))).otherwise(
        F.array(F.lit(reg.VALIDATED), F.lit(reg.DEPLOYED)))
    rows = replaced.unionByName(pending.withColumn("new_stage", F.explode(steps)))
    last_seq = log.groupBy("model_name").agg(F.max("seq").alias("last_seq"))
    entry = F.struct(F.array_position(F.array(*map(F.lit, (reg.DEPRECATED, reg.VALIDATED, reg.DEPLOYED))), F.col("new_stage")).alias("step"),
                     "version", F.col("new_stage").alias("stage"), "model_path")
    # A model has a handful of rows here: its deployed versions and the new one.
    ordered = rows.groupBy("model_name").agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
    return (ordered.select("model_name", F.posexplode("_rows").alias("_i", "_row")).join(last_seq, "model_name")
            .select("model_name", "_row.version", (F.col("last_seq") + F.col("_i") + 1).alias("seq"), "_row.stage", "_row.model_path"))


RESUME_REFRESH_AFTER_STOP_SQL = SQL_HOLDOUT_DECISIONS + f"""
, logged AS (
  SELECT model_name, version, arg_max(promotes, line_no) AS promotes FROM (
    WITH {SQL_COMPARISONS}
    SELECT regexp_extract(artifact, '^/srv/projects/([^/]+)/validate_result$', 1) || '.logistic-regression' AS model_name,
           generated_version AS version, line_no, generated_score >= deployed_score - CAST(0.5 AS DOUBLE)
             AND NOT isnan(generated_score) AND NOT isnan(deployed_score) AS promotes FROM c) GROUP BY ALL),
stopped AS (
  SELECT model_name, version, CASE WHEN stage = 'VALIDATED' THEN 'validated' WHEN promotes THEN 'compared'
                                   WHEN promotes IS NULL THEN 'registered' END AS stopped_after
  FROM current LEFT JOIN logged USING (model_name, version)
  WHERE stage IN ('GENERATED', 'VALIDATED')
    AND (model_name, version) IN (SELECT (model_name, max(version)) FROM current GROUP BY model_name))
SELECT model_name, s.version, stopped_after, if(rejected, 'rejected', 'deployed') AS outcome,
       if(rejected, d.version, s.version) AS deployed_version
FROM (SELECT *, stopped_after = 'registered' AND (SELECT decision FROM decisions x WHERE x.model_name = stopped.model_name) = 'reject' AS rejected
      FROM stopped WHERE stopped_after IS NOT NULL) s LEFT JOIN deployed d USING (model_name)
"""
