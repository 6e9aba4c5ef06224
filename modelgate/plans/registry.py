"""Registry reports over the stage log, model store and validation log.

Each function takes a session and the folder holding the tables and returns
a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import registry as reg
from ..session import run_dir
from ..sources.tables import read_table

CAMERA_SCHEMA = "label FLOAT, img STRING"
RELAY_SCHEMA = "data STRING"


def current_stage_per_version(spark: SparkSession, root: str) -> DataFrame:
    """Every model version with its current stage, path and time."""
    return (reg.current_stages(read_table(spark, root, "stage_log"))
            .select("model_name", "version", "stage", "model_path", "changed_at",
                    "first_seen", "n_changes"))


CURRENT_STAGE_PER_VERSION_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_log)
SELECT model_name, version,
       arg_max_null(stage, seq) AS stage, arg_max_null(model_path, seq) AS model_path,
       arg_max_null(changed_at, seq) AS changed_at, min(changed_at) AS first_seen,
       count(DISTINCT seq) AS n_changes
FROM log GROUP BY model_name, version
"""

# The current stage of each version, shared by the SQL statements below.
_CURRENT_SQL = """
current AS (
  SELECT model_name, version, arg_max_null(stage, seq) AS stage,
         arg_max_null(model_path, seq) AS model_path, arg_max_null(changed_at, seq) AS changed_at
  FROM (SELECT DISTINCT * FROM stage_log) GROUP BY model_name, version)
"""


def latest_generated(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the newest version whose current stage is GENERATED."""
    return reg.latest_generated(read_table(spark, root, "stage_log"))


LATEST_GENERATED_SQL = f"""
WITH {_CURRENT_SQL}
SELECT model_name, max(version) AS version, arg_max_null(model_path, version) AS model_path
FROM current WHERE stage = 'GENERATED' GROUP BY model_name
"""


def deployed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the version now deployed with its path; n_deployed > 1 flags an inconsistency."""
    return reg.deployed_versions(read_table(spark, root, "stage_log"))


DEPLOYED_VERSIONS_SQL = f"""
WITH {_CURRENT_SQL}
SELECT model_name, max(version) AS version, arg_max_null(model_path, version) AS model_path,
       arg_max_null(changed_at, version) AS deployed_at, count(*) AS n_deployed
FROM current WHERE stage = 'DEPLOYED' GROUP BY model_name
"""


def deployment_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of every deployment of a model version."""
    return reg.deployment_intervals(read_table(spark, root, "stage_log"))


DEPLOYMENT_INTERVALS_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_log)
SELECT d.model_name, d.version, d.seq, d.changed_at AS deployed_from,
       (SELECT arg_min_null(o.changed_at, o.seq) FROM log o
         WHERE o.model_name = d.model_name AND o.version = d.version
           AND o.seq > d.seq AND o.stage <> 'DEPLOYED') AS deployed_to
FROM log d WHERE d.stage = 'DEPLOYED'
"""


def promotion_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from generation to deployment of each deployed version."""
    return reg.promotion_lead_time(read_table(spark, root, "stage_log"))


PROMOTION_LEAD_TIME_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_log),
g AS (SELECT model_name, version, arg_min_null(changed_at, seq) AS generated_at
      FROM log WHERE stage = 'GENERATED' GROUP BY ALL),
d AS (SELECT model_name, version, arg_min_null(changed_at, seq) AS deployed_at
      FROM log WHERE stage = 'DEPLOYED' GROUP BY ALL)
SELECT model_name, version, generated_at, deployed_at,
       (epoch_us(deployed_at) - epoch_us(generated_at)) / 1e6 AS lead_seconds
FROM g JOIN d USING (model_name, version)
"""


def model_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model: versions, deployments, deprecations and waiting candidates."""
    return reg.model_history_summary(read_table(spark, root, "stage_log"))


MODEL_HISTORY_SUMMARY_SQL = f"""
WITH {_CURRENT_SQL}, log AS (SELECT DISTINCT * FROM stage_log)
SELECT model_name, count(DISTINCT version) AS n_versions,
       count(*) FILTER (WHERE stage = 'DEPLOYED') AS n_deployments,
       count(*) FILTER (WHERE stage = 'DEPRECATED') AS n_deprecations,
       coalesce((SELECT count(*) FROM current c WHERE c.model_name = log.model_name
                   AND c.stage = 'GENERATED'), 0) AS n_waiting,
       min(changed_at) AS first_at, max(changed_at) AS last_at
FROM log GROUP BY model_name
"""


def registry_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Model versions whose stage history breaks the promotion protocol."""
    return reg.registry_anomalies(read_table(spark, root, "stage_log"))


REGISTRY_ANOMALIES_SQL = f"""
WITH {_CURRENT_SQL}, log AS (SELECT DISTINCT * FROM stage_log)
SELECT model_name, version, 'validated_not_deployed' AS kind FROM current WHERE stage = 'VALIDATED'
UNION ALL
SELECT model_name, version, 'many_deployed' FROM current c WHERE stage = 'DEPLOYED'
  AND (SELECT count(*) FROM current c2 WHERE c2.model_name = c.model_name AND c2.stage = 'DEPLOYED') > 1
UNION ALL
SELECT DISTINCT model_name, version, 'no_path' FROM log WHERE model_path IS NULL
UNION ALL
SELECT DISTINCT model_name, version, 'time_backwards' FROM log a
WHERE EXISTS (SELECT 1 FROM log b WHERE b.model_name = a.model_name AND b.seq < a.seq
              AND b.changed_at > a.changed_at)
"""


def upsert_registry_state(spark: SparkSession, root: str, increments: int = 4) -> DataFrame:
    """Merge the stage log into a keyed current-state table, one seq range at a time.

    Each increment is merged into the state left by the previous one; the
    final table is the same for any split because a key only takes a row
    with a higher seq.
    """
    log = read_table(spark, root, "stage_log")
    cuts = log.select(F.percentile_approx("seq", [i / increments for i in range(1, increments)])).first()[0]
    edges = [None, *sorted(set(cuts or [])), None]
    table = reg.RegistryStateTable(run_dir(spark, "registry_state"))
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        table.merge(spark, reg.distinct_log(log.filter(cond)))
    return table.read(spark)


UPSERT_REGISTRY_STATE_SQL = """
SELECT model_name, version, arg_max_null(stage, seq) AS stage, max(seq) AS seq,
       arg_max_null(model_path, seq) AS model_path, arg_max_null(changed_at, seq) AS changed_at
FROM (SELECT DISTINCT * FROM stage_log) GROUP BY model_name, version
"""


def streams_without_deployed_model(spark: SparkSession, root: str) -> DataFrame:
    """Camera streams that cannot be scored, with the first reason that applies."""
    streams = read_table(spark, root, "streams").filter(F.col("schema_ddl") == CAMERA_SCHEMA)
    deployed = reg.deployed_versions(read_table(spark, root, "stage_log")).select(
        "model_name", F.col("version").alias("_deployed"))
    stored = read_table(spark, root, "model_store").select(
        "model_name", F.col("version").alias("_deployed"), F.lit(True).alias("_stored"))
    joined = (streams.join(deployed, "model_name", "left")
              .join(stored, ["model_name", "_deployed"], "left"))
    reason = (F.when(F.col("model_name").isNull(), "no_model")
              .when(F.col("_deployed").isNull(), "not_deployed")
              .when(F.col("_stored").isNull(), "not_stored"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("stream_id", "scope", "stream", "model_name", "reason"))


STREAMS_WITHOUT_DEPLOYED_MODEL_SQL = f"""
WITH {_CURRENT_SQL},
dep AS (SELECT model_name, max(version) AS version FROM current WHERE stage = 'DEPLOYED' GROUP BY 1),
s AS (SELECT st.*, dep.version AS dv,
             EXISTS (SELECT 1 FROM model_store m WHERE m.model_name = st.model_name
                     AND m.version = dep.version) AS stored
      FROM streams st LEFT JOIN dep USING (model_name)
      WHERE st.schema_ddl = 'label FLOAT, img STRING')
SELECT stream_id, scope, stream, model_name,
       CASE WHEN model_name IS NULL THEN 'no_model' WHEN dv IS NULL THEN 'not_deployed'
            ELSE 'not_stored' END AS reason
FROM s WHERE model_name IS NULL OR dv IS NULL OR NOT stored
"""


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long each model version stayed in each stage it entered.

    One row per distinct stage-log row: the stage, when the version entered
    it, when it left (the version's next row by seq; null while current) and
    the seconds in between. A window per version holds a handful of rows.
    """
    log = reg.distinct_log(read_table(spark, root, "stage_log"))
    nxt = F.lead("changed_at").over(Window.partitionBy("model_name", "version").orderBy("seq"))
    out = log.select("model_name", "version", "seq", "stage", F.col("changed_at").alias("entered_at"),
                     nxt.alias("left_at"))
    return out.withColumn(
        "duration_seconds", (F.unix_micros("left_at") - F.unix_micros("entered_at")) / F.lit(1e6))


STAGE_DURATIONS_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_log),
d AS (SELECT model_name, version, seq, stage, changed_at AS entered_at,
             lead(changed_at) OVER (PARTITION BY model_name, version ORDER BY seq) AS left_at FROM log)
SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS duration_seconds FROM d
"""
