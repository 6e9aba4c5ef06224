"""A writable model registry over append-only Parquet tables.

The registry is four append-only tables: the stage log, the model store
(weights of every saved version), the validation report (scores with the
evaluation that produced them) and the validation log (text lines per
artifact). An existing registry can be the base: reads return the base rows
plus everything appended under ``path``; the base is never modified.

Each append is one Spark write job, which commits all its files or none, so
the rows of one decision (for example DEPRECATED, VALIDATED, DEPLOYED) land
together: no reader sees a promotion half done. One writer per model name
is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.linear import LinearModel

STAGE_LOG_SCHEMA = ("log_id bigint, model_name string, version bigint, seq bigint, stage string, "
                    "model_path string, changed_at timestamp")
MODEL_STORE_SCHEMA = ("model_path string, model_name string, version bigint, classes array<bigint>, "
                      "n_features int, weights array<float>, intercepts array<float>, c_param double, "
                      "saved_at timestamp")
REPORT_SCHEMA = ("model_name string, deployed_version bigint, candidate_version bigint, role string, version bigint, score double, line string, "
                 "evaluation string, decided_at timestamp")
RUNS_SCHEMA = "run_id string, model_name string, version bigint"
RETRAINED_SCHEMA = "run_id string, model_name string, version bigint, n_rows bigint, classes array<bigint>, model_path string"
RESUMED_SCHEMA = ("model_name string, version bigint, stopped_after string, deployed_version bigint, deployed_score double, "
                  "candidate_score double, decision string, outcome string, deployed_after bigint")
VALIDATION_LINES_SCHEMA = "artifact string, line_no bigint, written_at timestamp, line string"


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str, base_stage_log: DataFrame | None = None,
                 base_model_store: DataFrame | None = None, base_validation_lines: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_stage_log = base_stage_log
        self.base_model_store = base_model_store
        self.base_validation_lines = base_validation_lines

    # Reading

    def _appended(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except Exception as err:  # the table has no rows yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def stage_log(self) -> DataFrame:
        cols = [c.split(" ")[0] for c in STAGE_LOG_SCHEMA.split(", ")]
        appended = self._appended("stage_log", STAGE_LOG_SCHEMA)
        if self.base_stage_log is None:
            return appended
        return self.base_stage_log.select(*cols).unionByName(appended)

    def log_at_registration(self) -> DataFrame:
        """The stage log as it was when each model's newest version was registered here.

        Later rows are the outcome of judging that version, so judging it again
        from this log gives the same decision.
        """
        if self.base_stage_log is None:
            return self.stage_log()
        log = self.stage_log()
        newest = (log.filter(F.col("stage") == "GENERATED").groupBy("model_name")
                  .agg(F.max("seq").alias("registered_seq")))
        appended = self._appended("stage_log", STAGE_LOG_SCHEMA).join(newest, "model_name")
        return self.base_stage_log.select(log.columns).unionByName(
            appended.filter(F.col("seq") <= F.col("registered_seq")).select(log.columns))

    def model_store(self) -> DataFrame:
        cols = [c.split(" ")[0] for c in MODEL_STORE_SCHEMA.split(", ")]
        appended = self._appended("model_store", MODEL_STORE_SCHEMA)
        if self.base_model_store is None:
            return appended
        return self.base_model_store.select(*cols).unionByName(appended)

    def appended_models(self) -> DataFrame:
        """The models that were stored in this registry, without those of its base."""
        return self._appended("model_store", MODEL_STORE_SCHEMA)

    def retrained(self, run_id: str) -> DataFrame:
        """What a run fitted: ``model_name, version, n_rows, classes, model_path``; no rows until all is stored."""
        return self._appended("retrained", RETRAINED_SCHEMA).filter(F.col("run_id") == run_id).drop("run_id")

    def resumed(self) -> DataFrame:
        """Refreshes that stopped and were taken up again, with what was decided about each."""
        return self._appended("resumed", RESUMED_SCHEMA)

    def report(self) -> DataFrame:
        return self._appended("validation_report", REPORT_SCHEMA)

    def validation_lines(self) -> DataFrame:
        """The validation log: text lines per artifact, numbered like lines of a file."""
        appended = self._appended("validation_lines", VALIDATION_LINES_SCHEMA)
        if self.base_validation_lines is None:
            return appended
        return self.base_validation_lines.select("artifact", "line_no", "written_at", "line").unionByName(appended)

    # Writing

    def append_stage_rows(self, rows: DataFrame, changed_at: dt.datetime | None = None) -> None:
        """Append ``model_name, version, seq, stage, model_path`` rows in one write."""
        changed_at = changed_at or dt.datetime.now(dt.timezone.utc)
        # The id follows from what names a stage change, so writers of different models never
        # take the same one and a repeated write is recognised.
        out = rows.select(F.xxhash64("model_name", "seq").alias("log_id"), "model_name", "version", "seq", "stage", "model_path",
                              F.lit(changed_at).cast("timestamp").alias("changed_at"))
        out.coalesce(1).write.mode("append").parquet(f"{self.path}/stage_log")

    def append_model(self, model: LinearModel, model_name: str, version: int, model_path: str,
                     c_param: float, saved_at: dt.datetime) -> None:
        self.append_models([(model, model_name, version, model_path)], c_param, saved_at)

    def append_models(self, models: list[tuple[LinearModel, str, int, str]], c_param: float,
                      saved_at: dt.datetime) -> None:
        """Store ``(model, model_name, version, model_path)`` entries in one write."""
        rows = [(path, name, int(version), [int(c) for c in model.classes], model.n_features,
                 [float(w) for w in model.weights.reshape(-1)], [float(b) for b in model.intercepts], float(c_param), saved_at)
                for model, name, version, path in models]
        self.spark.createDataFrame(rows, MODEL_STORE_SCHEMA).write.mode("append").parquet(f"{self.path}/model_store")

    def claim_versions(self, run_id: str, model_names: list[str]) -> dict[str, int]:
        """The version that run ``run_id`` registers of each model: the next free one.

        The claim is kept, so a run that is repeated after a stop gets the versions it had.
        """
        claimed = self._appended("runs", RUNS_SCHEMA)
        held = {r["model_name"]: r["version"] for r in claimed.filter(F.col("run_id") == run_id).collect()}
        new = sorted(set(model_names) - set(held))
        if new:
            names = self.spark.createDataFrame([(n,) for n in new], "model_name string")
            taken = self.stage_log().select("model_name", "version").unionByName(claimed.select("model_name", "version"))
            last = {r["model_name"]: r["version"] for r in taken.join(F.broadcast(names), "model_name")
                    .groupBy("model_name").agg(F.max("version").alias("version")).collect()}
            held |= {n: int(last.get(n) or 0) + 1 for n in new}
            self.spark.createDataFrame([(run_id, n, held[n]) for n in new], RUNS_SCHEMA).coalesce(1) \
                .write.mode("append").parquet(f"{self.path}/runs")
        return {n: held[n] for n in model_names}

    def append_retrained(self, run_id: str, rows: list[tuple]) -> None:
        self.spark.createDataFrame([(run_id, *r) for r in rows], RETRAINED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/retrained")

    def register_generated(self, versions: DataFrame, changed_at: dt.datetime) -> None:
        """Log ``model_name, version, model_path`` rows as GENERATED in one write; those logged before are skipped."""
        log = self.stage_log()
        last = log.groupBy("model_name").agg(F.max("seq").alias("last_seq"))
        new = versions.join(log.select("model_name", "version").distinct(), ["model_name", "version"], "left_anti")
        self.append_stage_rows(new.join(last, "model_name", "left").select(
            "model_name", "version", (F.coalesce("last_seq", F.lit(0)) + 1).alias("seq"), F.lit("GENERATED").alias("stage"),
            "model_path"), changed_at)

    def append_validation_lines(self, artifact: str, lines: list[str]) -> None:
        """Append ``lines`` to ``artifact`` in the validation log, numbering on from its last line.

        Lines that this registry appended there before are not appended again.
        """
        before = self._appended("validation_lines", VALIDATION_LINES_SCHEMA).filter(
            (F.col("artifact") == artifact) & F.col("line").isin(lines))
        if before.select("line").distinct().count() == len(set(lines)):
            return
        last = (self.validation_lines().filter(F.col("artifact") == artifact)
                .agg(F.max("line_no")).first()[0] or 0)
        stamp = dt.datetime.now(dt.timezone.utc)
        rows = [(artifact, int(last) + i + 1, stamp, line) for i, line in enumerate(lines)]
        self.spark.createDataFrame(rows, VALIDATION_LINES_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{self.path}/validation_lines")

    def append_comparison_lines(self, rows: DataFrame) -> None:
        """Append report rows to the log of their ``artifact``, numbering on from its last line, in one write.

        Both lines of a comparison stand together. One whose candidate line was appended here before is skipped.
        """
        keys = ["artifact", "candidate_version"]
        pairs = rows.groupBy(*keys).agg(F.max_by("line", F.col("role") == "deployed").alias("first"),
                                        F.max_by("line", F.col("role") == "generated").alias("second"))
        before = self._appended("validation_lines", VALIDATION_LINES_SCHEMA).select("artifact", F.col("line").alias("second"))
        last = self.validation_lines().groupBy("artifact").agg(F.max("line_no").alias("last"))
        # An artifact gets a comparison or two at a time.
        nth = F.row_number().over(Window.partitionBy("artifact").orderBy("candidate_version"))
        new = (pairs.join(before, ["artifact", "second"], "left_anti").withColumn("_nth", nth).join(last, "artifact", "left")
               .select("artifact", (F.coalesce("last", F.lit(0)) + 2 * F.col("_nth") - 1).alias("_at"),
                       F.posexplode(F.array("first", "second")).alias("_i", "line")))
        new.select("artifact", (F.col("_at") + F.col("_i")).cast("bigint").alias("line_no"),
                   F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("written_at"), "line") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/validation_lines")

    def append_resumed(self, rows: DataFrame) -> None:
        rows.select(self.resumed().columns).coalesce(1).write.mode("append").parquet(f"{self.path}/resumed")

    def append_report(self, rows: DataFrame, evaluation: str) -> None:
        """Append validation report rows, both lines of a comparison in one write.

        A comparison is one candidate against one deployed version under one evaluation.
        One that is in the report already is not appended again.
        """
        stamp = dt.datetime.now(dt.timezone.utc)
        comparison = ["model_name", "deployed_version", "candidate_version", "evaluation"]
        out = rows.select(*comparison[:3], "role", "version", "score", "line", F.lit(evaluation).alias("evaluation"),
                          F.lit(stamp).cast("timestamp").alias("decided_at"))
        out.join(self.report().select(*comparison), comparison, "left_anti") \
            .select(*self.report().columns).coalesce(1).write.mode("append").parquet(f"{self.path}/validation_report")
