"""Reports that watch the scoring service, against SQL and small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from modelgate.operators.quantiles import exact_percentile
from modelgate.plans import monitoring as plans

from .oracle import assert_same

CASES = [
    (plans.score_latency_by_stream, plans.SCORE_LATENCY_BY_STREAM_SQL),
    (plans.lost_and_repeated_predictions, plans.LOST_AND_REPEATED_PREDICTIONS_SQL),
    (plans.promotion_effect_live, plans.PROMOTION_EFFECT_LIVE_SQL),
    (plans.model_drift_psi, plans.MODEL_DRIFT_PSI_SQL),
    (plans.refit_vs_holdout_agreement, plans.REFIT_VS_HOLDOUT_AGREEMENT_SQL),
]
T0 = dt.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    assert_same(query(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_percentiles_equal_a_full_sort(spark, percent):
    pick = random.Random(percent)
    groups = {1: [int(pick.lognormvariate(12, 4)) for _ in range(5000)], 2: [7] * 300 + [8], 3: [-5, -900, 0, 3], 4: [1 << 50],
              None: list(range(-50, 50))}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(5, None)]
    found = exact_percentile(spark.createDataFrame(rows, "k long, v long").repartition(7), ["k"], "v", percent).collect()
    assert {r.k: r.percentile for r in found} == {
        k: sorted(v)[(len(v) * percent + 99) // 100 - 1] for k, v in groups.items()}


def test_stability_index_is_zero_for_equal_shares_and_never_negative(spark):
    rows = [("same", 1, 10, 30), ("same", 2, 20, 60), ("moved", 1, 10, 0), ("moved", 2, 0, 5), ("no baseline", 1, 4, 0)]
    shares = spark.createDataFrame(rows, "k string, c int, now long, before long")
    psi = {r.k: r.psi for r in plans.stability_index(shares, ["k"], "now", "before").collect()}
    assert psi["same"] == pytest.approx(0) and psi["moved"] > 15 and psi["no baseline"] is None


def write_tables(spark, root, **tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_an_event_counts_for_every_promotion_it_falls_into(spark, tmp_path):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    image = lambda pixel: " ".join([str(pixel)] + ["0"] * 63)
    log = [(1, 1, "DEPLOYED", 0), (2, 2, "DEPLOYED", 10), (3, 3, "DEPLOYED", 20), (4, 2, "DEPRECATED", 30), (5, 1, "DEPRECATED", 31)]
    # Version 1 always answers 0 and version 2 tells the classes apart; version 3 is not stored.
    weights = {1: [0.0] * 128, 2: [0.0] * 64 + [1.0] + [0.0] * 63}
    events = [(1, 9, "1," + image(5)), (2, 15, "1," + image(5)), (3, 15, "0," + image(0)), (4, 25, "1.0," + image(5)),
              (4, 25, "1.0," + image(5)), (5, 25, "," + image(5)), (6, 40, "0," + image(0)), (7, 25, "label,img")]
    write_tables(
        spark, tmp_path,
        stage_log=("log_id long, model_name string, version long, seq long, stage string, model_path string, changed_at timestamp",
                   [(s, "m", v, s, stage, "p", at(h)) for s, v, stage, h in log]),
        model_store=("model_path string, model_name string, version long, classes array<long>, n_features int, "
                     "weights array<float>, intercepts array<float>",
                     [("p", "m", v, [0, 1], 64, w, [0.5, 0.0]) for v, w in weights.items()]),
        streams=("stream_id long, model_name string", [(1, "m"), (2, None)]),
        image_events=("event_id long, stream_id long, written_at timestamp, payload string",
                      [(i, 1, at(h), p) for i, h, p in events] + [(8, 2, at(15), "1," + image(5))]))
    found = {r.seq: tuple(r)[2:] for r in plans.promotion_effect_live(spark, str(tmp_path)).collect()}
    # The event at hour 25 lies in the time of version 2 (hours 10 to 30) and of version 3 (from 20).
    assert found == {2: (2, 1, 3, 1.0, pytest.approx(1 / 6)), 3: (3, 2, 2, None, 1.0)}


def test_lost_repeated_and_not_due_predictions(spark, tmp_path):
    good, bad = "7," + " ".join(["1"] * 64), "label,img"
    events = [(1, 1, good), (2, 1, good), (2, 1, good), (3, 1, bad), (4, 2, good), (5, 2, good), (6, 1, good), (7, 1, bad), (8, 3, good)]
    published = [(1, 2, 5), (2, 6, 9), (3, 6, 7), (4, 5, 1), (5, 5, 2), (6, 7, 3), (7, 7, 3), (8, 99, 1), (9, 99, 1)]
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    write_tables(spark, tmp_path,
                 image_events=("event_id long, stream_id long, payload string", events),
                 streams=("stream_id long, model_name string", [(1, "m"), (2, None)]),
                 publish_log=("publish_id long, event_id long, published_at timestamp", [(p, e, at(m)) for p, e, m in published]))
    found = sorted(tuple(r) for r in plans.lost_and_repeated_predictions(spark, str(tmp_path)).collect())
    assert found == [(1, 1, "lost", 0, None, None), (5, 2, "repeated", 2, at(1), at(2)), (6, 1, "repeated", 2, at(7), at(9)),
                     (7, 1, "repeated", 2, at(3), at(3))]
