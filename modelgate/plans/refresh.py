"""Training, validation and promotion runs over a writable registry.

``refresh_model`` is the whole cycle for one model: fit on the valid
training samples, save and register the new version as GENERATED, score it
against the deployed version, append the validation report, and append the
stage changes of the decision in one write. Two validations exist:

* ``holdout`` scores the stored weights of both versions on the test rows;
  a model trained on bad data is caught.
* ``refit`` refits each version's settings on the test rows outside fold 0
  and scores fold 0. It measures the training settings rather than the
  stored weights; versions that share their settings get the same score,
  so one fit per distinct ``C`` is enough.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csv_codec import decode_valid_events
from ..functions.images import image_issue
from ..functions.linear import LinearModel
from ..operators import events as ev
from ..operators import gate
from ..operators import registry as reg
from ..operators.metrics import macro_precision, stratified_folds
from ..operators.models import confusion_by_model, model_versions
from ..operators.registry_store import ModelRegistry
from ..operators.training import accuracy, compare_strengths, cross_validate as fit_folds, train_by_key, train_classifier
from ..sources.tables import read_table
from .samples import DEMO_MODEL, labelled_rows, parsed_samples
from .scoring import holdout_decisions, open_registry

DECISION_SCHEMA = ("model_name string, version bigint, deployed_version bigint, deployed_score double, "
                   "candidate_score double, decision string")


def validation_artifact(registry: ModelRegistry, model_name: str) -> str:
    """The validation log artifact of ``model_name``'s project (the name before the first dot).

    An existing artifact ending in ``/<project>/validate_result`` is reused;
    otherwise the artifact is ``<project>/validate_result``.
    """
    project = model_name.split(".", 1)[0]
    suffix = f"/{project}/validate_result"
    found = (registry.validation_lines().select("artifact").distinct()
             .filter(F.col("artifact").endswith(suffix)).limit(1).collect())
    return found[0]["artifact"] if found else f"{project}/validate_result"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def train_and_register_model(spark: SparkSession, root: str, registry: ModelRegistry,
                             model_name: str = DEMO_MODEL, C: float = 0.01, run_id: str | None = None) -> dict:
    """Fit on the valid training samples, save, and register the next version as GENERATED.

    Training rows with a null label or an invalid image go to the
    registry's quarantine folder with their reason. A repeated ``run_id`` keeps its version and
    skips the steps that were done before it stopped.
    """
    run_id = run_id or uuid.uuid4().hex
    version = registry.claim_versions(run_id, [model_name])[model_name]
    train = labelled_rows(spark, root, "train")
    own = (F.col("model_name") == model_name) & (F.col("version") == version)
    if registry.model_store().filter(own).isEmpty():
        samples = parsed_samples(spark, root).filter(F.col("dataset") == "train")
        bad = (samples.withColumn("reason", image_issue("label", "img")).filter(F.col("reason") != "ok")
               .select("sample_id", "file_name", "line_no", "label", "img", "reason"))
        bad.write.mode("append").parquet(f"{registry.path}/quarantine/training_rows")
        fit = train_classifier(train, C=C)
        saved_at = _now()
        model_path = f"{registry.path}/models/{model_name}/{version:06d}-{saved_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        fit.mllib_model.write().save(model_path)
        registry.append_model(fit.model, model_name, version, model_path, C, saved_at)
        model, n_rows = fit.model, fit.n_rows
    else:
        model, n_rows = LinearModel.from_row(registry.model_store().filter(own).first()), train.count()
    registry.register_generated(registry.model_store().filter(own).select("model_name", "version", "model_path"), _now())
    model_path = registry.model_store().filter(own).first()["model_path"]
    test_accuracy = accuracy(labelled_rows(spark, root, "test"), model)
    return {"model_name": model_name, "version": version, "model_path": model_path,
            "n_rows": n_rows, "classes": list(model.classes), "test_accuracy": test_accuracy, "model": model}


def train_and_register(spark: SparkSession, root: str, model_name: str = DEMO_MODEL,
                       C: float = 0.01, registry_path: str | None = None) -> DataFrame:
    """Train, save and register the next version of ``model_name``; one summary row."""
    registry = open_registry(spark, root, registry_path)
    r = train_and_register_model(spark, root, registry, model_name, C)
    return spark.createDataFrame(
        [(r["model_name"], r["version"], r["model_path"], r["n_rows"], r["classes"], r["test_accuracy"])],
        "model_name string, version bigint, model_path string, n_rows bigint, classes array<bigint>, "
        "test_accuracy double")


def tune_and_register(spark: SparkSession, root: str, model_name: str = DEMO_MODEL, c_params=(0.001, 0.01, 0.1), k: int = 5,
                      registry_path: str | None = None) -> DataFrame:
    """Choose C by cross-validation on the training samples, then register a model fitted with it.

    Returns ``c_param, mean_precision, chosen``: the mean over folds of the macro precision, and
    whether it is the highest (ties: the smaller C). Test samples have no part in the choice.
    """
    rows = stratified_folds(labelled_rows(spark, root, "train"), "label", "sample_id", k)
    means = compare_strengths(rows, sorted(map(float, c_params)))
    chosen = max(means, key=means.get)
    train_and_register_model(spark, root, open_registry(spark, root, registry_path), model_name, chosen)
    return spark.createDataFrame([(c, mean, c == chosen) for c, mean in means.items()],
                                 "c_param double, mean_precision double, chosen boolean")


def _score_refit(spark, root, c_params: dict, fold: int = 0) -> dict:
    """Macro precision on test fold ``fold`` after refitting each distinct C on the other folds."""
    rows = stratified_folds(labelled_rows(spark, root, "test"), "label", "sample_id", 5)
    scores = {}
    for c in sorted(set(c_params.values())):
        res = fit_folds(rows, C=c, folds=[fold])[0]
        scores[c] = res["macro_precision"]
    return {version: scores[c] for version, c in c_params.items()}


def decide_and_record(spark: SparkSession, root: str, registry: ModelRegistry, model_name: str,
                      candidate: int, evaluation: str = "holdout", margin: float = 0.5) -> dict:
    """Validate ``candidate`` against the deployed version, append the report and stage rows.

    The deployed version is the one at the candidate's registration, so a decision that was
    recorded before a stop comes out the same and is not recorded twice.
    """
    log = registry.log_at_registration()
    store = registry.model_store()
    deployed = (model_versions(log.filter(F.col("model_name") == model_name), reg.DEPLOYED)
                .first())
    deployed_version = int(deployed["version"]) if deployed else None
    deployed_score = candidate_score = None
    if deployed_version is not None:
        wanted = store.filter((F.col("model_name") == model_name)
                              & F.col("version").isin(candidate, deployed_version))
        if evaluation == "holdout":
            counts = confusion_by_model(spark, labelled_rows(spark, root, "test"), wanted)
            scores = {int(r["version"]): r["macro_precision"]
                      for r in macro_precision(counts, by=["version"]).collect()}
        elif evaluation == "refit":
            c_params = {int(r["version"]): float(r["c_param"])
                        for r in wanted.select("version", "c_param").collect()}
            scores = _score_refit(spark, root, c_params)
        else:
            raise ValueError(f"unknown evaluation {evaluation!r}")
        deployed_score = scores.get(deployed_version)
        candidate_score = scores.get(candidate)
    decisions = spark.createDataFrame(
        [(model_name, candidate, deployed_version, deployed_score, candidate_score)],
        "model_name string, version bigint, deployed_version bigint, deployed_score double, "
        "candidate_score double")
    decisions = decisions.withColumn(
        "decision", gate.gate_decision("deployed_version", "deployed_score", "candidate_score", margin))
    decision = decisions.first()["decision"]
    record_decisions(registry, decisions, evaluation)
    if decision != "bootstrap":
        lines = [r["line"] for r in gate.validation_report(decisions).orderBy(F.col("role")).collect()]
        registry.append_validation_lines(validation_artifact(registry, model_name), lines)
    return {"model_name": model_name, "version": candidate, "deployed_version": deployed_version,
            "deployed_score": deployed_score, "candidate_score": candidate_score, "decision": decision}


def record_decisions(registry: ModelRegistry, decisions: DataFrame, evaluation: str) -> None:
    """Append report rows (non-bootstrap) and the stage changes of every decision, each in one write."""
    registry.append_report(gate.validation_report(decisions), evaluation)
    log = registry.stage_log()
    current = reg.current_stages(log)
    last_seq = reg.distinct_log(log).groupBy("model_name").agg(F.max("seq").alias("last_seq"))
    # Skip decisions whose candidate already left GENERATED, so a rerun appends nothing twice.
    pending = decisions.join(current.filter(F.col("stage") == reg.GENERATED)
                             .select("model_name", "version"), ["model_name", "version"], "left_semi")
    rows = gate.stage_transitions(pending, current, last_seq)
    registry.append_stage_rows(rows)


def refresh_model(spark: SparkSession, root: str, model_name: str = DEMO_MODEL, C: float = 0.01,
                  margin: float = 0.5, evaluation: str = "holdout",
                  registry_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Train, register, validate and promote one model; one decision row.

    After a stop, call it again with the same ``registry_path`` and ``run_id``: the run goes on
    with the version it had.
    """
    registry = open_registry(spark, root, registry_path)
    trained = train_and_register_model(spark, root, registry, model_name, C, run_id)
    d = decide_and_record(spark, root, registry, model_name, trained["version"], evaluation, margin)
    return spark.createDataFrame([tuple(d[c] for c in gate.DECISION_COLUMNS)], DECISION_SCHEMA)


def labelled_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct camera events with a whole-number label, of streams with a model: ``model_name, label, features``."""
    streams = read_table(spark, root, "streams").filter(F.col("model_name").isNotNull()).select("stream_id", "model_name")
    events = ev.distinct_events(read_table(spark, root, "image_events"), ["event_id", "stream_id", "payload"])
    labelled = decode_valid_events(events, keep_payload=False).filter(F.col("label") == F.floor("label"))
    return (ev.look_up(labelled, streams, ["stream_id"])
            .select("model_name", F.col("label").cast("bigint").alias("label"), "features"))


def retrain_models_from_streams(spark: SparkSession, root: str, C: float = 0.01, margin: float = 0.5,
                                registry_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Retrain every model on the labelled events of its own streams, then judge each new version.

    All models are fitted in one job, registered in one write and compared with
    their deployed versions in one pass over the test rows. Returns a row per fitted model:
    ``model_name, version, n_rows, classes, deployed_version, deployed_score, candidate_score,
    decision``. A repeated ``run_id`` keeps its versions and does only what is left.
    """
    registry = open_registry(spark, root, registry_path)
    run_id = run_id or uuid.uuid4().hex
    if registry.retrained(run_id).isEmpty():
        fitted = list(train_by_key(labelled_events(spark, root), C=C))
        versions = registry.claim_versions(run_id, [m.model_name for m, _ in fitted])
        # Models fitted together are rows of one table; the path names table and row.
        models = [(m, m.model_name, versions[m.model_name], f"{registry.path}/model_store#{m.model_name}/{versions[m.model_name]}")
                  for m, _ in fitted]
        held = {(r["model_name"], r["version"]) for r in
                registry.appended_models().select("model_name", "version").toLocalIterator()}
        registry.append_models([m for m in models if m[1:3] not in held], C, _now())
        registry.append_retrained(run_id, [(name, version, n, [int(c) for c in m.classes], path)
                                           for (m, name, version, path), (_, n) in zip(models, fitted)])
    fitted = registry.retrained(run_id)
    registry.register_generated(fitted.select("model_name", "version", "model_path"), _now())
    decisions = holdout_decisions(spark, root, margin, registry, fitted.select("model_name", "version")).persist()
    record_decisions(registry, decisions, "holdout")
    return (fitted.drop("model_path").join(decisions, ["model_name", "version"])
            .select("model_name", "version", "n_rows", "classes", *gate.DECISION_COLUMNS[2:]))


def validate_and_promote_holdout(spark: SparkSession, root: str, margin: float = 0.5,
                                 registry_path: str | None = None) -> DataFrame:
    """Gate every model's newest candidate on the stored weights, and record the outcomes."""
    registry = open_registry(spark, root, registry_path)
    decisions = holdout_decisions(spark, root, margin, registry).persist()
    record_decisions(registry, decisions, "holdout")
    return decisions


def validate_and_promote_refit(spark: SparkSession, root: str, model_name: str = DEMO_MODEL,
                               margin: float = 0.5, registry_path: str | None = None) -> DataFrame:
    """The original validation for one model: refit both versions' settings on test fold 0.

    The report is appended to a copy of the validation log kept in the
    registry folder (the given log is read-only).
    """
    registry = open_registry(spark, root, registry_path)
    candidate = model_versions(registry.stage_log().filter(F.col("model_name") == model_name),
                               reg.GENERATED).first()
    if candidate is None:
        return spark.createDataFrame([], DECISION_SCHEMA)
    d = decide_and_record(spark, root, registry, model_name, int(candidate["version"]), "refit", margin)
    return spark.createDataFrame([tuple(d[c] for c in gate.DECISION_COLUMNS)], DECISION_SCHEMA)


def cross_validate(spark: SparkSession, root: str, k: int = 5, C: float = 0.01) -> DataFrame:
    """Per fold of the valid test samples: refit on the other folds, score the held-out one."""
    rows = stratified_folds(labelled_rows(spark, root, "test"), "label", "sample_id", k)
    results = fit_folds(rows, C=C)
    return spark.createDataFrame(
        [(r["fold"], r["n_train"], r["n_test"], r["macro_precision"], r["accuracy"]) for r in results],
        "fold int, n_train bigint, n_test bigint, macro_precision double, accuracy double")
