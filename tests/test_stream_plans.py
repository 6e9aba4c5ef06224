import pytest

from modelgate.plans import streams as plans

from .oracle import assert_same

CASES = [
    (plans.dedupe_stream_events, plans.DEDUPE_STREAM_EVENTS_SQL),
    (plans.events_per_stream_hourly, plans.EVENTS_PER_STREAM_HOURLY_SQL),
    (plans.relay_stream, plans.RELAY_STREAM_SQL),
    (plans.print_stream, plans.PRINT_STREAM_SQL),
    (plans.relay_fanout_check, plans.RELAY_FANOUT_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_scoring_matches_batch_scoring(spark, data_dir, folder):
    from modelgate.plans.events import scored_camera_events
    root = f"{data_dir}/{folder}"
    streamed = {(r.event_id, r.model_version, float(r.prediction))
                for r in plans.score_stream_with_deployed(spark, root).collect()}
    batch = {(r.event_id, r.model_version, float(r.prediction))
             for r in scored_camera_events(spark, root).collect()}
    assert streamed == batch and streamed


def test_fixed_model_stream_keeps_repeats(spark, data_dir):
    from modelgate.functions.csv_codec import decode_valid_events
    from modelgate.sources.tables import read_table
    root = f"{data_dir}/odd"
    got = plans.score_stream_fixed_model(spark, root)
    demo = read_table(spark, root, "streams").filter("scope = 'demo-scope' AND stream = 'input-stream'")
    valid = decode_valid_events(read_table(spark, root, "image_events").join(demo.select("stream_id"), "stream_id"))
    assert got.count() == valid.count()
    assert got.schema["prediction"].dataType.simpleString() == "float"


def test_buckets_are_utc_whatever_the_session_zone(spark, data_dir):
    from modelgate.plans import events as event_plans
    root = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hourly = plans.events_per_stream_hourly(spark, root)
        daily = event_plans.top_streams_daily(spark, root)
        hourly_rows, daily_rows = hourly.collect(), daily.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(spark.createDataFrame(hourly_rows, hourly.schema), root, plans.EVENTS_PER_STREAM_HOURLY_SQL)
    assert_same(spark.createDataFrame(daily_rows, daily.schema), root, event_plans.TOP_STREAMS_DAILY_SQL)
