"""Approximate reports checked against exact answers within their stated tolerances."""

import bisect

import pytest
from pyspark.sql import functions as F

from modelgate.operators.events import lateness
from modelgate.plans import events, quality
from modelgate.plans.samples import labelled_rows
from modelgate.sources.tables import read_table


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi - 1)
    return abs(nearest - target) <= tolerance * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_payloads_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = (read_table(spark, root, "image_events").select("stream_id", "written_at", "payload")
            .unionByName(read_table(spark, root, "text_events").select("stream_id", "written_at", "payload")))
    exact = {(r.stream_id, r.day): r.n for r in rows.groupBy("stream_id", F.to_date("written_at").alias("day"))
             .agg(F.countDistinct("payload").alias("n")).collect()}
    approx = {(r.stream_id, r.day): r.approx_distinct for r in events.approx_distinct_payloads(spark, root).collect()}
    assert set(exact) == set(approx)
    good = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lateness_percentiles_rank_within_one_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ev = read_table(spark, root, "image_events").select(
        "event_id", "stream_id", "segment", "position", "written_at").distinct()
    values = {}
    for r in lateness(ev).select("stream_id", "lateness_seconds").collect():
        values.setdefault(r.stream_id, []).append(r.lateness_seconds)
    got = events.approx_lateness_percentiles(spark, root).collect()
    assert {r.stream_id for r in got} == set(values)
    for r in got:
        v = sorted(values[r.stream_id])
        assert _rank_ok(v, r.p50, 0.5) and _rank_ok(v, r.p99, 0.99)


def test_pixel_quantiles_rank_within_one_percent(spark, sf001):
    rows = labelled_rows(spark, sf001, "train")
    values = {}
    for r in rows.select("label", F.explode(F.filter("features", lambda v: v != 0)).alias("v")).collect():
        values.setdefault(r.label, []).append(r.v)
    got = quality.pixel_quantiles_per_class(spark, sf001).collect()
    assert {r.label for r in got} == set(values)
    for r in got:
        v = sorted(values[r.label])
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert _rank_ok(v, r[name], q)
