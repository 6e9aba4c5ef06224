"""Model registry questions answered from the append-only stage log.

The stage log has one row per stage change: ``model_name, version, seq,
stage, model_path, changed_at`` (``seq`` rises within a model). A version's
current stage is its row with the highest ``seq``. Rows repeated by an
at-least-once writer carry the same ``log_id`` and count once.

Every function is a grouped aggregation with partial (map-side) aggregation,
so a model with a long history costs no more than its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GENERATED, VALIDATED, DEPLOYED, DEPRECATED = "GENERATED", "VALIDATED", "DEPLOYED", "DEPRECATED"
STAGE_LOG_COLUMNS = ("model_name", "version", "seq", "stage", "model_path", "changed_at")


def distinct_log(stage_log: DataFrame) -> DataFrame:
    """Drop repeated deliveries of the same log row."""
    if "log_id" in stage_log.columns:
        return stage_log.dropDuplicates(["log_id"])
    return stage_log.dropDuplicates()


def current_stages(stage_log: DataFrame) -> DataFrame:
    """One row per model version with its current stage, path and time.

    Also ``first_seen`` (earliest change) and ``n_changes`` (distinct seq values).
    """
    last = F.max_by(F.struct("stage", "model_path", "changed_at", "seq"), "seq")
    return (distinct_log(stage_log)
            .groupBy("model_name", "version")
            .agg(last.alias("_last"),
                 F.min("changed_at").alias("first_seen"),
                 F.countDistinct("seq").alias("n_changes"))
            .select("model_name", "version",
                    F.col("_last.stage").alias("stage"),
                    F.col("_last.model_path").alias("model_path"),
                    F.col("_last.changed_at").alias("changed_at"),
                    F.col("_last.seq").alias("seq"),
                    "first_seen", "n_changes"))


def versions_in_stage(current: DataFrame, stage: str) -> DataFrame:
    """Per model, the highest version whose current stage is ``stage``, and how many are."""
    picked = F.max_by(F.struct("version", "model_path", "changed_at"), "version")
    return (current.filter(F.col("stage") == stage)
            .groupBy("model_name")
            .agg(picked.alias("_v"), F.count(F.lit(1)).alias("n_versions"))
            .select("model_name",
                    F.col("_v.version").alias("version"),
                    F.col("_v.model_path").alias("model_path"),
                    F.col("_v.changed_at").alias("changed_at"),
                    "n_versions"))


def deployed_versions(stage_log: DataFrame) -> DataFrame:
    """Per model, the version now deployed (highest if several) with its path."""
    return (versions_in_stage(current_stages(stage_log), DEPLOYED)
            .select("model_name", "version", "model_path",
                    F.col("changed_at").alias("deployed_at"),
                    F.col("n_versions").alias("n_deployed")))


def latest_generated(stage_log: DataFrame) -> DataFrame:
    """Per model, the newest version still waiting in GENERATED."""
    return (versions_in_stage(current_stages(stage_log), GENERATED)
            .select("model_name", "version", "model_path"))


def deployment_intervals(stage_log: DataFrame) -> DataFrame:
    """Start and end of every deployment of a version.

    A deployment starts at a DEPLOYED row and ends at the next row (by seq)
    of the same model version with another stage; open deployments end null.
    """
    log = distinct_log(stage_log).select("model_name", "version", "seq", "stage", "changed_at")
    # The next row with another stage, found with a forward-looking window per
    # version (a version has a handful of rows).
    w = (Window.partitionBy("model_name", "version").orderBy("seq")
         .rowsBetween(1, Window.unboundedFollowing))
    ends = log.withColumn(
        "_next_other",
        F.first(F.when(F.col("stage") != DEPLOYED, F.struct("seq", "changed_at")), ignorenulls=True).over(w))
    return (ends.filter(F.col("stage") == DEPLOYED)
            .select("model_name", "version", "seq",
                    F.col("changed_at").alias("deployed_from"),
                    F.col("_next_other.changed_at").alias("deployed_to")))


def promotion_lead_time(stage_log: DataFrame) -> DataFrame:
    """Time from the first GENERATED row to the first DEPLOYED row of each version."""
    log = distinct_log(stage_log)
    first_of = lambda stage: F.min_by(F.col("changed_at"), F.when(F.col("stage") == stage, F.col("seq")))
    agg = (log.groupBy("model_name", "version")
           .agg(first_of(GENERATED).alias("generated_at"),
                first_of(DEPLOYED).alias("deployed_at"),
                F.max(F.when(F.col("stage") == GENERATED, 1)).alias("_g"),
                F.max(F.when(F.col("stage") == DEPLOYED, 1)).alias("_d")))
    return (agg.filter(F.col("_g").isNotNull() & F.col("_d").isNotNull())
            .select("model_name", "version", "generated_at", "deployed_at",
                    (F.unix_micros("deployed_at") - F.unix_micros("generated_at")).cast("double")
                    .__truediv__(1e6).alias("lead_seconds")))


def model_history_summary(stage_log: DataFrame) -> DataFrame:
    """Per model: versions, deployments, deprecations, waiting candidates, first and last change."""
    log = distinct_log(stage_log)
    waiting = (current_stages(log).filter(F.col("stage") == GENERATED)
               .groupBy("model_name").agg(F.count(F.lit(1)).alias("n_waiting")))
    summary = (log.groupBy("model_name")
               .agg(F.countDistinct("version").alias("n_versions"),
                    F.count(F.when(F.col("stage") == DEPLOYED, 1)).alias("n_deployments"),
                    F.count(F.when(F.col("stage") == DEPRECATED, 1)).alias("n_deprecations"),
                    F.min("changed_at").alias("first_at"),
                    F.max("changed_at").alias("last_at")))
    return (summary.join(waiting, "model_name", "left")
            .select("model_name", "n_versions", "n_deployments", "n_deprecations",
                    F.coalesce("n_waiting", F.lit(0)).cast("bigint").alias("n_waiting"),
                    "first_at", "last_at"))


def registry_anomalies(stage_log: DataFrame) -> DataFrame:
    """Model versions whose history breaks the promotion protocol.

    Kinds: ``validated_not_deployed``, ``many_deployed``, ``no_path`` and
    ``time_backwards`` (a change stamped earlier than a lower-seq change of
    the same model).
    """
    log = distinct_log(stage_log)
    current = current_stages(log)
    validated = (current.filter(F.col("stage") == VALIDATED)
                 .select("model_name", "version", F.lit("validated_not_deployed").alias("kind")))
    deployed = current.filter(F.col("stage") == DEPLOYED)
    many = (deployed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("model_name")))
            .filter(F.col("_n") > 1)
            .select("model_name", "version", F.lit("many_deployed").alias("kind")))
    no_path = (log.filter(F.col("model_path").isNull())
               .select("model_name", "version", F.lit("no_path").alias("kind")).distinct())
    # A model's log has a few rows per version, so one window per model is small.
    running = Window.partitionBy("model_name").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    backwards = (log.withColumn("_prev_max", F.max("changed_at").over(running))
                 .filter(F.col("changed_at") < F.col("_prev_max"))
                 .select("model_name", "version", F.lit("time_backwards").alias("kind")).distinct())
    return validated.unionByName(many).unionByName(no_path).unionByName(backwards)


def merge_stage_rows(state: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Merge stage log rows into a table keyed by model_name, version.

    A key takes the new row only when its seq is higher, so replaying an
    increment, or merging increments in any order, gives the same table.
    """
    cols = ["model_name", "version", "stage", "seq", "model_path", "changed_at"]
    rows = increment.select(*cols)
    if state is not None:
        rows = state.select(*cols).unionByName(rows)
    last = F.max_by(F.struct(*cols[2:]), "seq")
    return (rows.groupBy("model_name", "version").agg(last.alias("_r"))
            .select("model_name", "version", *[F.col(f"_r.{c}").alias(c) for c in cols[2:]]))


class RegistryStateTable:
    """A current-state registry table kept as numbered Parquet snapshots under ``path``.

    Each merge reads the newest complete snapshot, merges the increment with
    ``merge_stage_rows`` and writes the next one, so a failed merge leaves the
    previous state readable and lineage stays one merge deep. Any process can
    open the table again; only one at a time may merge.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _newest(self, spark, marker: str = "") -> int:
        """The highest snapshot number whose folder holds ``marker``; 0 if there is none."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/state-*{marker}")
        files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
        found = [f.getPath().toString() for f in files.globStatus(pattern) or []]
        return max((int(p.removesuffix(marker).rsplit("-", 1)[1]) for p in found), default=0)

    def _snapshot(self, number: int) -> str:
        return f"{self.path}/state-{number:06d}"

    def read(self, spark) -> DataFrame:
        newest = self._newest(spark, "/_SUCCESS")
        if not newest:
            return spark.createDataFrame([], "model_name string, version bigint, stage string, "
                                             "seq bigint, model_path string, changed_at timestamp")
        return spark.read.parquet(self._snapshot(newest))

    def merge(self, spark, increment: DataFrame) -> None:
        merged = merge_stage_rows(self.read(spark), increment)
        # A merge that broke off leaves a folder without a marker; its number is not used again.
        merged.write.mode("errorifexists").parquet(self._snapshot(self._newest(spark) + 1))
