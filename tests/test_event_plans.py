import pytest

from modelgate.plans import events as plans

from .oracle import assert_same

CASES = [
    (plans.late_event_report, plans.LATE_EVENT_REPORT_SQL),
    (plans.consumer_lag_by_group, plans.CONSUMER_LAG_BY_GROUP_SQL),
    (plans.resume_relay_after_stop, plans.RESUME_RELAY_AFTER_STOP_SQL),
    (plans.resume_scoring_after_stop, plans.RESUME_SCORING_AFTER_STOP_SQL),
    (plans.checkpoint_rewinds, plans.CHECKPOINT_REWINDS_SQL),
    (plans.segment_balance, plans.SEGMENT_BALANCE_SQL),
    (plans.top_streams_daily, plans.TOP_STREAMS_DAILY_SQL),
    (plans.orphan_events, plans.ORPHAN_EVENTS_SQL),
    (plans.payload_quarantine, plans.PAYLOAD_QUARANTINE_SQL),
    (plans.payload_roundtrip_check, plans.PAYLOAD_ROUNDTRIP_CHECK_SQL),
    (plans.macro_precision_by_stream, plans.MACRO_PRECISION_BY_STREAM_SQL),
    (plans.prediction_distribution_hourly, plans.PREDICTION_DISTRIBUTION_HOURLY_SQL),
    (plans.shadow_scoring_agreement, plans.SHADOW_SCORING_AGREEMENT_SQL),
    (plans.score_events_as_of_deployment, plans.SCORE_EVENTS_AS_OF_DEPLOYMENT_SQL),
    (plans.scoring_coverage_daily, plans.SCORING_COVERAGE_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)


def test_lateness_blocks_match_single_window(spark, sf001):
    from modelgate.operators.events import lateness
    from modelgate.sources.tables import read_table
    events = read_table(spark, sf001, "image_events").dropDuplicates(["event_id"])
    a = lateness(events, block_bytes=1 << 30).select("event_id", "lateness_seconds").collect()
    b = lateness(events, block_bytes=64).select("event_id", "lateness_seconds").collect()
    assert sorted(a) == sorted(b)
    assert any(r.lateness_seconds > 0 for r in a)


@pytest.mark.parametrize("query", [
    plans.approx_lateness_percentiles, plans.approx_distinct_payloads, plans.payload_quarantine,
    plans.payload_roundtrip_check, plans.macro_precision_by_stream, plans.prediction_distribution_hourly,
    plans.score_events_as_of_deployment, plans.shadow_scoring_agreement], ids=lambda q: q.__name__)
def test_runs(spark, sf001, query):
    rows = query(spark, sf001).collect()
    assert rows


@pytest.mark.parametrize("query", [
    plans.macro_precision_by_stream, plans.prediction_distribution_hourly, plans.score_events_as_of_deployment,
    plans.shadow_scoring_agreement, plans.scoring_coverage_daily, plans.consumer_lag_by_group],
    ids=lambda q: q.__name__)
def test_no_payload_or_image_is_shuffled(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert shuffles
    assert not [part for part in shuffles if "payload#" in part or "features#" in part]


def test_look_up_splits_the_events_of_a_key_beyond_the_broadcast_bound(spark, monkeypatch):
    from modelgate.operators import events as ev
    events = spark.range(500).selectExpr("id AS event_id", "id % 3 AS stream_id")
    table = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "stream_id long, model string")
    small = ev.look_up(events, table, ["stream_id"])
    monkeypatch.setattr(ev, "BROADCAST_ROWS", 2)
    large = ev.look_up(events, table, ["stream_id"])
    assert sorted(small.collect()) == sorted(large.collect())
    assert small.count() == 167 + 2 * 167


def test_a_large_look_up_table_is_not_collected_for_a_broadcast(spark, monkeypatch):
    from modelgate.operators import events as ev
    events = spark.range(9).selectExpr("id AS event_id", "id % 3 AS stream_id")
    table = spark.range(3).selectExpr("id AS stream_id", "id * 10 AS value")
    monkeypatch.setattr(ev, "BROADCAST_ROWS", 2)
    found = ev.look_up(events, table, ["stream_id"])
    assert sorted((r.event_id, r.value) for r in found.collect()) == [(i, i % 3 * 10) for i in range(9)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().toString()
