import pytest

from modelgate.plans import registry as plans

from .oracle import assert_same

CASES = [
    (plans.current_stage_per_version, plans.CURRENT_STAGE_PER_VERSION_SQL),
    (plans.latest_generated, plans.LATEST_GENERATED_SQL),
    (plans.deployed_versions, plans.DEPLOYED_VERSIONS_SQL),
    (plans.deployment_intervals, plans.DEPLOYMENT_INTERVALS_SQL),
    (plans.promotion_lead_time, plans.PROMOTION_LEAD_TIME_SQL),
    (plans.model_history_summary, plans.MODEL_HISTORY_SUMMARY_SQL),
    (plans.registry_anomalies, plans.REGISTRY_ANOMALIES_SQL),
    (plans.upsert_registry_state, plans.UPSERT_REGISTRY_STATE_SQL),
    (plans.streams_without_deployed_model, plans.STREAMS_WITHOUT_DEPLOYED_MODEL_SQL),
    (plans.stage_durations, plans.STAGE_DURATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)


def test_registry_merge_ignores_replays_and_order(spark, data_dir):
    import tempfile
    from pyspark.sql import functions as F
    from modelgate.operators.registry import RegistryStateTable, distinct_log
    from modelgate.sources.tables import read_table
    log = distinct_log(read_table(spark, f"{data_dir}/odd", "stage_log"))
    early, late = log.filter(F.col("seq") <= 5), log.filter(F.col("seq") > 5)
    a = RegistryStateTable(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for inc in (early, late, late, early):   # replays and out-of-order increments
        a.merge(spark, inc)
    b = RegistryStateTable(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    b.merge(spark, log)
    assert sorted(a.read(spark).collect()) == sorted(b.read(spark).collect())


def test_state_table_reopens_after_a_broken_merge(spark, tmp_path):
    from modelgate.operators.registry import RegistryStateTable
    row = "'m' AS model_name, {} AS version, 'GENERATED' AS stage, {} AS seq, 'p' AS model_path, TIMESTAMP'2024-01-01' AS changed_at"
    step = lambda version, seq: spark.sql("SELECT " + row.format(f"{version}L", f"{seq}L"))
    path = str(tmp_path / "state")
    assert RegistryStateTable(path).read(spark).count() == 0
    RegistryStateTable(path).merge(spark, step(1, 1))
    (tmp_path / "state" / "state-000002").mkdir()
    RegistryStateTable(path).merge(spark, step(2, 2))
    assert sorted(r.version for r in RegistryStateTable(path).read(spark).collect()) == [1, 2]


def test_all_waiting_files_make_one_batch(spark, tmp_path):
    from modelgate.sources.tables import stream_table
    spark.range(70).repartition(70).write.parquet(str(tmp_path / "rows.parquet"))
    batches = []
    rows = stream_table(spark, str(tmp_path), "rows", "id long", files_per_trigger=None)
    query = (rows.writeStream.foreachBatch(lambda batch, _: batches.append(batch.count()))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert batches == [70]
