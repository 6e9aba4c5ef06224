"""The refresh cycle over a registry written to a scratch folder."""

import tempfile

from pyspark.sql import functions as F

from modelgate.operators import registry as reg
from modelgate.plans import refresh


def _deployed(registry, model):
    rows = reg.deployed_versions(registry.stage_log().filter(F.col("model_name") == model)).collect()
    return rows[0].version if rows else None


def test_refresh_promotes_then_rejects_a_bad_candidate(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = "demo.logistic-regression"
    registry = refresh.open_registry(spark, sf001, path)
    before = _deployed(registry, model)
    good = refresh.refresh_model(spark, sf001, model, registry_path=path).first()
    assert good.deployed_version == before
    assert good.decision == ("bootstrap" if before is None else "promote")
    assert good.candidate_score >= good.deployed_score - 0.5
    assert _deployed(registry, model) == good.version
    # A tiny C zeroes every weight, so the candidate predicts one class.
    bad = refresh.refresh_model(spark, sf001, model, C=1e-5, registry_path=path).first()
    assert bad.version == good.version + 1 and bad.deployed_version == good.version
    assert bad.decision == "reject" and bad.candidate_score < bad.deployed_score - 0.5
    assert _deployed(registry, model) == good.version
    report = registry.report().filter(F.col("model_name") == model).collect()
    assert len(report) == 4 and {r.evaluation for r in report} == {"holdout"}
    assert any(r.line == f"generated model version: {bad.version} scores: {bad.candidate_score}" for r in report)
    current = {r.version: r.stage for r in reg.current_stages(registry.stage_log())
               .filter(F.col("model_name") == model).collect()}
    assert current[bad.version] == "GENERATED" and current[good.version] == "DEPLOYED"


def test_holdout_gate_rerun_appends_nothing_twice(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    registry = refresh.open_registry(spark, sf001, path)
    first = refresh.validate_and_promote_holdout(spark, sf001, registry_path=path)
    n_decisions = first.count()
    log_rows, report_rows = registry.stage_log().count(), registry.report().count()
    expected_new = first.select(F.sum(F.when(F.col("decision") == "bootstrap", 2)
                                      .when(F.col("decision") == "promote", 3).otherwise(0))).first()[0] or 0
    assert log_rows == spark.read.parquet(f"{sf001}/stage_log.parquet").count() + expected_new
    assert report_rows == 2 * first.filter(F.col("decision") != "bootstrap").count()
    refresh.validate_and_promote_holdout(spark, sf001, registry_path=path)
    assert registry.stage_log().count() == log_rows and registry.report().count() == report_rows
    assert n_decisions > 0


def test_refit_validation_logs_both_scores(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = "demo.logistic-regression"
    registry = refresh.open_registry(spark, sf001, path)
    before = registry.validation_lines().filter(F.col("artifact").endswith("/demo/validate_result"))
    last = before.agg(F.max("line_no")).first()[0] or 0
    d = refresh.validate_and_promote_refit(spark, sf001, model, registry_path=path).first()
    if d is None or d.decision == "bootstrap":
        return
    new = (registry.validation_lines().filter(F.col("artifact").endswith("/demo/validate_result"))
           .filter(F.col("line_no") > last).orderBy("line_no").collect())
    assert [r.line_no for r in new] == [last + 1, last + 2]
    assert new[0].line.startswith(f"deployed model version: {d.deployed_version} scores: ")
    assert new[1].line.startswith(f"generated model version: {d.version} scores: ")


def test_retraining_stream_skips_replayed_batches(spark, sf001):
    from modelgate.plans import streams
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    registry = refresh.open_registry(spark, sf001, path)
    q = streams.start_retraining(spark, sf001, registry, every=None)
    q.awaitTermination()
    first = spark.read.parquet(f"{path}/decisions").collect()
    assert len(first) == 1 and first[0].decision in ("bootstrap", "promote")
    # Restarting on the same checkpoint finds no new samples and trains nothing.
    q = streams.start_retraining(spark, sf001, registry, every=None)
    q.awaitTermination()
    assert spark.read.parquet(f"{path}/decisions").count() == 1


def test_every_comparison_leaves_both_report_rows(spark, tmp_path):
    from modelgate.operators import gate
    from modelgate.operators.registry_store import ModelRegistry
    from modelgate.plans.quality import validation_comparisons
    registry = ModelRegistry(spark, str(tmp_path))
    schema = "model_name string, version long, deployed_version long, deployed_score double, candidate_score double, decision string"
    # Two candidates in a row lose against version 1; the second one has no stored model.
    for candidate, score in ((2, 0.1), (3, None)):
        decisions = spark.createDataFrame([("m", candidate, 1, 0.9, score, "reject")], schema)
        for _ in range(2):
            registry.append_report(gate.validation_report(decisions), "holdout")
    report = sorted((r.candidate_version, r.role, r.version, r.score) for r in registry.report().collect())
    assert report == [(2, "deployed", 1, 0.9), (2, "generated", 2, 0.1), (3, "deployed", 1, 0.9), (3, "generated", 3, None)]
    lines = (registry.report().withColumn("artifact", F.lit("a"))
             .withColumn("line_no", F.col("candidate_version") * 2 + (F.col("role") == "generated").cast("int")))
    read, skipped = validation_comparisons(lines)
    found = {r.generated_version: (r.deployed_score, str(r.generated_score)) for r in read.collect()}
    assert found == {2: (0.9, "0.1"), 3: (0.9, "nan")} and skipped.count() == 0


def test_tuning_registers_the_best_c(spark, sf001, tmp_path):
    model = "demo.logistic-regression"
    registry = refresh.open_registry(spark, sf001, f"{tmp_path}")
    last = registry.stage_log().filter(F.col("model_name") == model).agg(F.max("version")).first()[0]
    # The least C zeroes every weight.
    rows = refresh.tune_and_register(spark, sf001, model, c_params=(0.01, 1e-6), registry_path=f"{tmp_path}").collect()
    scores = {r.c_param: r.mean_precision for r in rows}
    assert set(scores) == {0.01, 1e-6} and scores[0.01] > 0.8 > scores[1e-6]
    assert [r.c_param for r in rows if r.chosen] == [0.01]
    stored = registry.appended_models().collect()
    assert [(r.version, r.c_param) for r in stored] == [(last + 1, 0.01)]
    newest = reg.current_stages(registry.stage_log()).filter((F.col("model_name") == model) & (F.col("version") == last + 1)).first()
    assert newest.stage == "GENERATED" and newest.model_path == stored[0].model_path
