"""Fitting many models together, and refreshes that stop between any two steps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelgate.operators import registry as reg, training
from modelgate.operators.registry_store import ModelRegistry
from modelgate.operators.training import train_by_key, train_classifier
from modelgate.plans import refresh


def objective(x, y, model, C):
    z = x @ model.weights.T + model.intercepts
    z -= z.max(axis=1, keepdims=True)
    loss = np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(y)), np.searchsorted(model.classes, y)]
    return C * loss.sum() + np.abs(model.weights).sum()


def keyed_rows(keys, seed=0):
    """Made-up points around a centre per class; keys differ in size, classes and spread."""
    pick = np.random.default_rng(seed)
    rows = []
    for i, key in enumerate(keys):
        classes = [0, 3, 7][:2 + i % 2]
        for c in classes:
            centre = pick.normal(size=4) * 3
            rows += [(key, c, (centre + pick.normal(size=4) * (1 + i % 3)).tolist()) for _ in range(20 + 15 * (i % 4))]
    return rows


def test_models_fitted_together_reach_the_same_optimum_as_alone(spark):
    rows = keyed_rows(["a", "b", "c", "d"]) + [("one class", 5, [1.0, 2.0, 3.0, 4.0])] * 9
    df = spark.createDataFrame(rows, "model_name string, label long, features array<double>")
    together = {m.model_name: (m, n) for m, n in train_by_key(df, C=0.1)}
    assert sorted(together) == ["a", "b", "c", "d"]
    for key, (model, n) in together.items():
        own = [(c, f) for k, c, f in rows if k == key]
        x, y = np.array([f for _, f in own]), np.array([c for c, _ in own])
        assert n == len(own) and model.classes == tuple(sorted(set(y)))
        alone = train_classifier(df.filter(F.col("model_name") == key), C=0.1).model
        best = objective(x, y, alone, 0.1)
        assert objective(x, y, model, 0.1) == pytest.approx(best, rel=1e-3)
        assert (model.predict_numpy(x) == alone.predict_numpy(x)).mean() > 0.98


def test_a_key_with_many_rows_is_spread_and_reaches_the_same_optimum(spark, monkeypatch):
    rows = keyed_rows(["a", "b"])
    df = spark.createDataFrame(rows, "model_name string, label long, features array<double>")
    in_tasks = {m.model_name: m for m, _ in train_by_key(df, C=0.1)}
    monkeypatch.setattr(training, "ROWS_PER_TASK", 50)
    for model, n in train_by_key(df, C=0.1):
        own = [(c, f) for k, c, f in rows if k == model.model_name]
        x, y = np.array([f for _, f in own]), np.array([c for c, _ in own])
        assert n == len(own)
        assert objective(x, y, in_tasks[model.model_name], 0.1) == pytest.approx(objective(x, y, model, 0.1), rel=1e-4)


def test_jobs_do_not_grow_with_the_number_of_models(spark):
    def jobs(keys, group):
        df = spark.createDataFrame(keyed_rows(keys), "model_name string, label long, features array<double>")
        spark.sparkContext.setJobGroup(group, group)
        assert len(list(train_by_key(df, C=0.02))) == len(keys)
        spark.sparkContext.setJobGroup("other", "other")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs([f"m{i}" for i in range(24)], "many") < 2 * jobs(["m0", "m1", "m2"], "few")


def test_retraining_from_streams_judges_every_model_once(spark, sf001, tmp_path):
    path = str(tmp_path)
    first = refresh.retrain_models_from_streams(spark, sf001, registry_path=path, run_id="r").collect()
    registry = refresh.open_registry(spark, sf001, path)
    before = spark.read.parquet(f"{sf001}/stage_log.parquet")
    last = {r[0]: r[1] for r in before.groupBy("model_name").agg(F.max("version")).collect()}
    deployed = {r.model_name: r.version for r in reg.deployed_versions(before).collect()}
    events = refresh.labelled_events(spark, sf001).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("label")).alias("classes"))
    known = {r.model_name: (r.n, r.classes) for r in events.collect()}
    assert {r.model_name for r in first} == set(known)
    for r in first:
        assert (r.n_rows, r.classes) == known[r.model_name] and r.version == last.get(r.model_name, 0) + 1
        assert r.deployed_version == deployed.get(r.model_name) and (r.decision == "bootstrap") == (r.deployed_version is None)
        if r.deployed_version:
            assert r.decision == ("promote" if r.candidate_score >= r.deployed_score - 0.5 else "reject")
            assert r.n_rows < 200 or r.candidate_score >= 0.85
    counts = lambda: (registry.stage_log().count(), registry.report().count(), registry.model_store().count())
    done = counts()
    assert done[1] == 2 * sum(r.decision != "bootstrap" for r in first)
    again = refresh.retrain_models_from_streams(spark, sf001, registry_path=path, run_id="r").collect()
    assert sorted(again) == sorted(first) and counts() == done


STEPS = ["claim_versions", "append_model", "register_generated", "append_report", "append_stage_rows", "append_validation_lines"]


def test_a_refresh_stopped_after_any_step_goes_on(spark, sf001, tmp_path, monkeypatch):
    """Stop one run after each of its steps in turn; it must end as if it had never stopped."""
    def stop_after(step):
        real = getattr(ModelRegistry, step)

        def run(self, *args, **kwargs):
            real(self, *args, **kwargs)
            monkeypatch.setattr(ModelRegistry, step, real)
            raise KeyboardInterrupt(step)

        monkeypatch.setattr(ModelRegistry, step, run)

    path = str(tmp_path)
    registry = refresh.open_registry(spark, sf001, path)
    before = registry.stage_log().count()
    for step in STEPS:
        stop_after(step)
        with pytest.raises(KeyboardInterrupt, match=step):
            refresh.refresh_model(spark, sf001, registry_path=path, run_id="r")
    done = refresh.refresh_model(spark, sf001, registry_path=path, run_id="r").first()
    assert done.decision == "promote"
    new = registry.stage_log().orderBy(F.desc("seq")).filter(F.col("model_name") == done.model_name)
    assert registry.stage_log().count() == before + 4
    assert [(r.version, r.stage) for r in new.limit(4).collect()][::-1] == [
        (done.version, "GENERATED"), (done.deployed_version, "DEPRECATED"), (done.version, "VALIDATED"), (done.version, "DEPLOYED")]
    assert registry.report().count() == 2 and registry.appended_models().count() == 1
    lines = spark.read.parquet(f"{path}/validation_lines").orderBy("line_no").collect()
    assert [r.line.split(" ")[0] for r in lines] == ["deployed", "generated"]
