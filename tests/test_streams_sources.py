"""Streaming jobs and file sources on small inputs written by the tests."""

import datetime as dt
import io
import os
import tempfile

import numpy as np

from modelgate.functions.linear import LinearModel
from modelgate.operators.registry_store import ModelRegistry
from modelgate.sources.archives import chunk_status, expand_chunks, read_npz_archives
from modelgate.sources.csv_files import scan_labelled_csv, scan_wide_csv, wide_cells, write_csv
from modelgate.streaming import jobs

EVENT_SCHEMA = ("event_id BIGINT, stream_id BIGINT, segment BIGINT, position BIGINT, "
                "written_at TIMESTAMP, payload STRING")
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_events(spark, folder, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# Made-up relay payloads with quotes, commas, spaces and non-ASCII text.
PAYLOADS = ["hello", ' padded ', 'a,"b"', "", "ünï 中文 🙂", "tab\tx", '"already quoted"']


def test_relay_keeps_payloads_and_restart_adds_nothing(spark):
    base = _scratch()
    src = f"{base}/src"
    _write_events(spark, src, [(i, 1, 0, i * 10, T0, p) for i, p in enumerate(PAYLOADS)])
    events = lambda: jobs.open_stream(spark, src, EVENT_SCHEMA)
    jobs.relay_stream(events(), f"{base}/out", f"{base}/cp", "group1")
    jobs.relay_stream(events(), f"{base}/out", f"{base}/cp", "group1")
    out = jobs.read_stream_table(spark, f"{base}/out")
    assert sorted(r.payload for r in out.collect()) == sorted(PAYLOADS)
    # New input after a restart is delivered once, earlier input is not repeated.
    _write_events(spark, src, [(100, 1, 0, 1000, T0, "later"), (100, 1, 0, 1000, T0, "later")])
    jobs.relay_stream(events(), f"{base}/out", f"{base}/cp", "group1")
    got = [r.payload for r in jobs.read_stream_table(spark, f"{base}/out").collect()]
    assert sorted(got) == sorted(PAYLOADS + ["later", "later"])


def test_two_groups_each_see_every_event(spark):
    base = _scratch()
    src = f"{base}/src"
    _write_events(spark, src, [(i, 1, 0, i, T0, f"e{i}") for i in range(5)])
    for g in ("group1", "audit"):
        jobs.relay_stream(jobs.open_stream(spark, src, EVENT_SCHEMA), f"{base}/{g}", f"{base}/cp-{g}", g)
    a = sorted(r.payload for r in jobs.read_stream_table(spark, f"{base}/group1").collect())
    b = sorted(r.payload for r in jobs.read_stream_table(spark, f"{base}/audit").collect())
    assert a == b == [f"e{i}" for i in range(5)]


def test_dedupe_state_survives_restart(spark):
    base = _scratch()
    src = f"{base}/src"
    _write_events(spark, src, [(1, 1, 0, 0, T0, "a"), (1, 1, 0, 0, T0, "a"), (2, 1, 0, 5, T0, "b")])
    jobs.dedupe_stream(jobs.open_stream(spark, src, EVENT_SCHEMA), f"{base}/out", f"{base}/cp")
    _write_events(spark, src, [(2, 1, 0, 5, T0, "b"), (3, 1, 0, 9, T0, "c")])
    jobs.dedupe_stream(jobs.open_stream(spark, src, EVENT_SCHEMA), f"{base}/out", f"{base}/cp")
    ids = sorted(r.event_id for r in jobs.read_stream_table(spark, f"{base}/out").collect())
    assert ids == [1, 2, 3]


def test_hourly_counts_include_late_events(spark):
    base = _scratch()
    src = f"{base}/src"
    _write_events(spark, src, [(1, 1, 0, 0, T0, "ab"), (2, 1, 0, 2, T0 + dt.timedelta(hours=2), "c")])
    jobs.hourly_counts(jobs.open_stream(spark, src, EVENT_SCHEMA), f"{base}/out", f"{base}/cp")
    _write_events(spark, src, [(3, 1, 0, 3, T0, "é"), (1, 1, 0, 0, T0, "ab")])
    jobs.hourly_counts(jobs.open_stream(spark, src, EVENT_SCHEMA), f"{base}/out", f"{base}/cp")
    got = {(r.hour, r.n_events, r.n_bytes) for r in jobs.read_hourly_counts(spark, f"{base}/out").collect()}
    assert got == {(T0, 2, 4), (T0 + dt.timedelta(hours=2), 1, 1)}


def test_ingest_publishes_each_row_once(spark):
    base = _scratch()
    rows = spark.createDataFrame([(1, 7.0, "0 1 2"), (2, None, None), (3, 2.0, " a,b "), (4, 1.5, "")],
                                 "sample_id bigint, label float, img string")
    write_csv(rows, f"{base}/files", header=False)
    schema = "sample_id BIGINT, label FLOAT, img STRING"
    for _ in range(2):
        jobs.ingest_files(spark, f"{base}/files", schema, f"{base}/out", f"{base}/cp", keep=["sample_id"])
    got = {r.sample_id: r.value for r in jobs.read_stream_table(spark, f"{base}/out").collect()}
    assert got == {1: "7.0,0 1 2", 2: ",", 3: '2.0," a,b "', 4: "1.5,"}


def test_scoring_switches_to_new_deployment_between_batches(spark):
    base = _scratch()
    src = f"{base}/src"
    streams = spark.createDataFrame([(1, "m")], "stream_id bigint, model_name string")
    registry = ModelRegistry(spark, f"{base}/registry")
    v1 = LinearModel((0, 1), np.array([[1.0, 0.0], [0.0, 0.0]]), np.zeros(2))
    v2 = LinearModel((0, 1), np.array([[0.0, 0.0], [1.0, 0.0]]), np.zeros(2))
    registry.append_model(v1, "m", 1, "p1", 0.01, T0)
    registry.append_model(v2, "m", 2, "p2", 0.01, T0)
    registry.append_stage_rows(spark.createDataFrame(
        [("m", 1, 1, "GENERATED", "p1"), ("m", 1, 2, "VALIDATED", "p1"), ("m", 1, 3, "DEPLOYED", "p1")],
        "model_name string, version bigint, seq bigint, stage string, model_path string"))
    # Two-pixel images keep the example small; the jobs take the image width.
    run = lambda: jobs.score_stream_with_deployed(
        jobs.open_stream(spark, src, EVENT_SCHEMA), lambda: streams, registry.stage_log, registry.model_store,
        f"{base}/out", f"{base}/quarantine", f"{base}/cp", width=2)
    _write_events(spark, src, [(2, 1, 0, 1, T0, "label,img"), (3, 1, 0, 2, T0, "1,3 0"),
                               (3, 1, 0, 2, T0, "1,3 0")])
    run()
    registry.append_stage_rows(spark.createDataFrame(
        [("m", 1, 4, "DEPRECATED", "p1"), ("m", 2, 5, "VALIDATED", "p2"), ("m", 2, 6, "DEPLOYED", "p2")],
        "model_name string, version bigint, seq bigint, stage string, model_path string"))
    _write_events(spark, src, [(4, 1, 0, 3, T0, "0,3 0"), (3, 1, 0, 2, T0, "1,3 0")])
    run()
    out = {r.event_id: (r.model_version, r.prediction) for r in spark.read.parquet(f"{base}/out").collect()}
    assert out == {3: (1, 0.0), 4: (2, 1.0)}
    reasons = {r.event_id: r.reason for r in spark.read.parquet(f"{base}/quarantine").collect()}
    assert reasons[2] == "header"


def test_labelled_csv_binds_by_name(spark):
    base = _scratch()
    df = spark.createDataFrame([(1, 7, "0 1"), (2, None, None), (3, 5, ""), (4, 3, " 9 ")],
                               "sample_id bigint, label bigint, img string")
    write_csv(df.select("sample_id", "label", "img"), f"{base}/a", header=True)
    write_csv(df.select("img", "label", "sample_id"), f"{base}/b", header=True)
    got = scan_labelled_csv(spark, [f"{base}/a", f"{base}/b"], keep=["sample_id"]).collect()
    want = sorted([(str(i), lab, img) for i, lab, img in df.collect()] * 2, key=repr)
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_wide_csv_round_trip(spark):
    base = _scratch()
    df = spark.createDataFrame([(7, 0, None, 255), (None, 1, 2, 3)], "c0 int, c1 int, c2 int, c3 int")
    write_csv(df, f"{base}/w", header=False)
    raw = scan_wide_csv(spark, f"{base}/w", width=3)
    got = sorted((tuple(r) for r in wide_cells(raw, "_c0", ["_c1", "_c2", "_c3"]).collect()), key=repr)
    assert got == sorted([("7", ["0", None, "255"]), (None, ["1", "2", "3"])], key=repr)


def test_npz_archives_expand(spark):
    base = _scratch()
    rng = np.random.default_rng(5)
    x = rng.integers(0, 256, size=(4, 8, 8)).astype(np.uint8)
    y = np.array([3, 1, 4, 1])
    buf = io.BytesIO()
    np.savez(buf, x_train=x, y_train=y, x_test=x[:2], y_test=y[:1])
    os.makedirs(f"{base}/npz")
    with open(f"{base}/npz/a.npz", "wb") as fh:
        fh.write(buf.getvalue())
    chunks = read_npz_archives(spark, f"{base}/npz")
    status = {r.array_key: r.status for r in chunk_status(chunks).collect()}
    assert status == {"x_train": "ok", "x_test": "short_labels"}
    rows = sorted(expand_chunks(chunks).collect(), key=lambda r: r.pos)
    assert [r.label for r in rows] == [3, 1, 4, 1]
    assert [r.split for r in rows] == ["train"] * 4
    assert rows[2].pixels == [int(v) for v in x[2].reshape(-1)]


def test_named_stream_and_reader_group(spark):
    from modelgate.sources.streams import consume_as_group, scan_stream, stream_path
    base = _scratch()
    _write_events(spark, stream_path(base, "demo-scope", "input-stream"),
                  [(1, 1, 0, 0, T0, "a"), (2, 1, 0, 1, T0, "b")])
    events = scan_stream(spark, base, "demo-scope", "input-stream", EVENT_SCHEMA)
    query = (consume_as_group(events.select("payload"), "group1", f"{base}/groups")
             .format("parquet").option("path", f"{base}/out").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.payload for r in spark.read.parquet(f"{base}/out").collect()) == ["a", "b"]
    assert os.path.isdir(f"{base}/groups/group1")


def test_dedupe_within_watermark(spark):
    base = _scratch()
    src = f"{base}/src"
    _write_events(spark, src, [(1, 1, 0, 0, T0, "a"), (1, 1, 0, 0, T0, "a"), (2, 1, 0, 5, T0, "b")])
    jobs.dedupe_stream(jobs.open_stream(spark, src, EVENT_SCHEMA), f"{base}/out", f"{base}/cp",
                       watermark=("written_at", "1 day"))
    ids = sorted(r.event_id for r in jobs.read_stream_table(spark, f"{base}/out").collect())
    assert ids == [1, 2]


def test_stream_table_follows_folder_tables(spark):
    from modelgate.sources.tables import stream_table
    base = _scratch()
    _write_events(spark, f"{base}/image_events.parquet", [(1, 1, 0, 0, T0, "a")])
    _write_events(spark, f"{base}/image_events.parquet", [(2, 1, 0, 1, T0, "b")])
    q = (stream_table(spark, base, "image_events", EVENT_SCHEMA).writeStream.format("parquet")
         .option("path", f"{base}/out").option("checkpointLocation", f"{base}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.payload for r in spark.read.parquet(f"{base}/out").collect()) == ["a", "b"]


def test_ingest_fails_on_a_label_that_is_not_a_number(spark):
    import pytest
    base = _scratch()
    os.makedirs(f"{base}/files")
    # Made-up CSV lines: one good row and a stray header whose label is not a number.
    with open(f"{base}/files/part-0.csv", "w") as fh:
        fh.write("1,7.0,0 1\n2,label,img\n")
    with pytest.raises(Exception):
        jobs.ingest_files(spark, f"{base}/files", "sample_id BIGINT, label FLOAT, img STRING",
                          f"{base}/out", f"{base}/cp", keep=["sample_id"])


def test_wide_csv_width_from_first_line(spark):
    base = _scratch()
    df = spark.createDataFrame([(3, 1, 2, 4, 5)], "c0 int, c1 int, c2 int, c3 int, c4 int")
    write_csv(df, f"{base}/w", header=False)
    raw = scan_wide_csv(spark, f"{base}/w")
    assert raw.columns == ["_c0", "_c1", "_c2", "_c3", "_c4"]
    assert tuple(raw.first()) == ("3", "1", "2", "4", "5")
