"""Taking up work after a stop, against SQL and repeated runs."""

import pytest
from pyspark.sql import functions as F

from modelgate.operators import registry as reg
from modelgate.plans import recovery
from modelgate.plans.scoring import open_registry
from modelgate.streaming import jobs

from .oracle import assert_same

CASES = [
    (recovery.publish_lost_predictions, recovery.PUBLISH_LOST_PREDICTIONS_SQL),
    (recovery.resume_refresh_after_stop, recovery.RESUME_REFRESH_AFTER_STOP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    assert_same(query(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_each_prediction_is_published_and_logged_once(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    rows = lambda ids: spark.createDataFrame([(i, 7.0) for i in ids], "event_id long, prediction float")
    write = jobs.write_stream

    def stop_before_log(df, path, *args, **kwargs):
        if path.endswith("publish_log"):
            raise RuntimeError("stopped")
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_stream", stop_before_log)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.publish_once(spark, rows([5, 9]), base, 100)
    monkeypatch.setattr(jobs, "write_stream", write)
    for ids in ([5, 9], [5, 9, 2], []):
        jobs.publish_once(spark, rows(ids), base, 100)
    published = spark.read.parquet(f"{base}/predictions").collect()
    assert sorted((r.event_id, r.value) for r in published) == [(2, "7.0"), (5, "7.0"), (9, "7.0")]
    log = spark.read.parquet(f"{base}/publish_log").collect()
    assert sorted(r.event_id for r in log) == [2, 5, 9] and all(r.published_at for r in log)
    assert len({r.publish_id for r in log}) == 3 and min(r.publish_id for r in log) > 100


def _state(registry):
    return [sorted(map(repr, t.collect())) for t in (registry.stage_log(), registry.validation_lines(), registry.report())]


@pytest.mark.parametrize("step", ["append_report", "append_comparison_lines", "append_stage_rows"])
def test_refreshes_resume_after_a_stop_at_any_step(spark, sf001, tmp_path, monkeypatch, step):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(f"modelgate.operators.registry_store.ModelRegistry.{step}", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            recovery.resume_refresh_after_stop(spark, sf001, registry_path=f"{tmp_path}")
    registry = open_registry(spark, sf001, f"{tmp_path}")
    first = sorted(recovery.resume_refresh_after_stop(spark, sf001, registry_path=f"{tmp_path}").collect())
    state = _state(registry)
    assert first == sorted(recovery.resume_refresh_after_stop(spark, sf001, registry_path=f"{tmp_path}").collect())
    assert state == _state(registry)
    assert recovery.unfinished_versions(registry).isEmpty()
    deployed = {r.model_name: (r.version, r.n_deployed) for r in reg.deployed_versions(registry.stage_log()).collect()}
    assert first and all(deployed[r.model_name][0] == r.deployed_version for r in first)
    assert all(deployed[r.model_name][1] == 1 for r in first if r.outcome == "deployed")
