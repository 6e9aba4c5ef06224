"""Worked examples and brute-force checks of the operators on small rows built here."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelgate.functions.csv_codec import (decode_label_img, decode_single_field, encode_label_img,
                                           encode_single_field)
from modelgate.functions.images import image_issue, pack_cells, parse_image
from modelgate.functions.linear import LinearModel, fixed_model_prediction, row_model_prediction
from modelgate.operators import gate, metrics, models as model_ops


def test_stratified_folds_worked_example(spark):
    labels = ["b", "a", "b", "a", "b", "a", "b", "a"]
    df = spark.createDataFrame(list(enumerate(labels)), "id long, label string")
    got = [r.fold for r in metrics.stratified_folds(df, "label", "id", k=3).orderBy("id").collect()]
    assert got == [0, 0, 0, 1, 1, 1, 2, 2]


def _folds_brute_force(labels, k):
    order = []
    for lab in labels:
        if lab not in order:
            order.append(lab)
    s, out = 0, [None] * len(labels)
    for lab in order:
        idx = [i for i, x in enumerate(labels) if x == lab]
        n = len(idx)
        sizes = [(s + n + k - 1 - f) // k - (s + k - 1 - f) // k for f in range(k)]
        pos = 0
        for f, size in enumerate(sizes):
            for i in idx[pos:pos + size]:
                out[i] = f
            pos += size
        s += n
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_stratified_folds_match_brute_force(spark, labels):
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "id long, label long")
    got = [r.fold for r in metrics.stratified_folds(df, "label", "id", k=5, buckets=4).orderBy("id").collect()]
    assert got == _folds_brute_force(labels, 5)


def test_macro_precision_worked_example(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (2, 3)]
    df = spark.createDataFrame(pairs, "label long, prediction long")
    row = metrics.macro_precision(metrics.confusion_counts(df)).first()
    assert math.isclose(row.macro_precision, 1 / 3)
    assert math.isclose(row.accuracy, 3 / 6)
    per = {r.cls: r for r in metrics.per_class_metrics(metrics.confusion_counts(df)).collect()}
    assert per[2].precision == 0.0 and per[3].recall is None


@pytest.mark.parametrize("deployed_version,deployed,candidate,decision", [
    (None, None, None, "bootstrap"),
    (1, 0.75, 0.875, "promote"),
    (1, 0.75, 0.25, "promote"),
    (1, 0.75, 0.125, "reject"),
    (1, 0.8, 0.3, "reject"),
    (1, 0.75, float("nan"), "reject"),
    (1, None, 0.9, "reject"),
])
def test_gate_table(spark, deployed_version, deployed, candidate, decision):
    df = spark.createDataFrame([(deployed_version, deployed, candidate)],
                               "dv long, ds double, cs double")
    assert df.select(gate.gate_decision("dv", "ds", "cs").alias("d")).first().d == decision


def test_stage_transitions_and_report(spark):
    decisions = spark.createDataFrame(
        [("m1", 2, None, None, None, "bootstrap"), ("m2", 5, 4, 0.75, 0.875, "promote"),
         ("m3", 7, 6, 0.75, 0.125, "reject")],
        "model_name string, version long, deployed_version long, deployed_score double, "
        "candidate_score double, decision string")
    current = spark.createDataFrame([("m1", 2, "p1"), ("m2", 4, "p4"), ("m2", 5, "p5")],
                                    "model_name string, version long, model_path string")
    last = spark.createDataFrame([("m1", 10), ("m2", 20)], "model_name string, last_seq long")
    rows = sorted(tuple(r) for r in gate.stage_transitions(decisions, current, last).collect())
    assert rows == [("m1", 2, 11, "VALIDATED", "p1"), ("m1", 2, 12, "DEPLOYED", "p1"),
                    ("m2", 4, 21, "DEPRECATED", "p4"), ("m2", 5, 22, "VALIDATED", "p5"),
                    ("m2", 5, 23, "DEPLOYED", "p5")]
    report = {(r.model_name, r.role): r.line for r in gate.validation_report(decisions).collect()}
    assert report[("m2", "deployed")] == "deployed model version: 4 scores: 0.75"
    assert report[("m3", "generated")] == "generated model version: 7 scores: 0.125"
    assert ("m1", "deployed") not in report


def test_pack_worked_examples(spark):
    df = spark.createDataFrame([(7, 0, None, 255), (1, None, None, None)], "c0 int, c1 int, c2 int, c3 int")
    got = [r.img for r in df.select(pack_cells(["c1", "c2", "c3"]).alias("img")).collect()]
    assert got == ["0 255", ""]


def test_parse_rules(spark):
    good = " ".join(["1", "2.5", "-3e2"] + ["0"] * 61)
    rows = [(good,), ("1  2",), ("1 x",), ("",), (None,), (" ".join(["nan"] * 64),), (" ".join(["1"] * 63),)]
    df = spark.createDataFrame(rows, "img string")
    got = [r.f for r in df.select(parse_image("img").alias("f")).collect()]
    assert got[0][:3] == [1.0, 2.5, -300.0] and len(got[0]) == 64
    assert got[1:] == [None] * 6


def test_image_issue_order(spark):
    ok = " ".join(["0"] * 64)
    rows = [(None, ok), (1, None), (1, ""), (1, " " + ok), (1, ok.replace("0", "x", 1)),
            (1, ok.replace("0", "NaN", 1)), (1, ok + " 0"), (1, ok.replace("0", "0.0", 1))]
    df = spark.createDataFrame(rows, "label long, img string")
    got = [r.r for r in df.select(image_issue("label", "img").alias("r")).collect()]
    assert got == ["null_label", "null_img", "empty_img", "bad_spacing", "bad_token", "non_finite",
                   "wrong_width", "ok"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 255)), min_size=1, max_size=8))
def test_pack_then_parse_round_trip(spark, cells):
    cols = [f"c{i}" for i in range(len(cells))]
    df = spark.createDataFrame([tuple(cells)], ", ".join(f"{c} int" for c in cols))
    img = df.select(pack_cells(cols).alias("img")).first().img
    kept = [c for c in cells if c is not None]
    assert img == " ".join(str(c) for c in kept)
    if kept:
        parsed = spark.createDataFrame([(img,)], "img string").select(
            parse_image("img", width=len(kept)).alias("f")).first().f
        assert parsed == [float(c) for c in kept]


def test_payload_reasons(spark):
    img = " ".join(["5"] * 64)
    rows = [("",), ("label,img",), ("7,1,2",), ("x," + img,), ("7,1 2",), (f'7.0,"{img}"',), (f",{img}",)]
    df = spark.createDataFrame(rows, "payload string")
    dec = decode_label_img(df).collect()
    assert [r.issue for r in dec] == ["empty", "header", "field_count", "bad_label", "bad_img", None, None]
    assert dec[5].label == 7.0 and dec[5].features == [5.0] * 64
    assert dec[6].label is None and dec[6].features == [5.0] * 64


# Made-up relay payloads covering quoting edge cases.
RELAY_TEXTS = ["hello", 'say "hi"', "a,b", "  padded  ", "tab\there", "", "ünï 中文 🙂", '"quoted, text"']


def test_single_field_round_trip(spark):
    df = spark.createDataFrame([(t,) for t in RELAY_TEXTS], "v string")
    enc = df.select("v", encode_single_field("v").alias("e"))
    back = enc.select("v", decode_single_field("e").alias("d")).collect()
    assert all(r.v == r.d for r in back)


def test_encode_label_img(spark):
    df = spark.createDataFrame([(7.0, "0 1"), (None, None), (3.5, 'a,"b"')], "label float, img string")
    got = [r.v for r in df.select(encode_label_img("label", "img").alias("v")).collect()]
    assert got == ["7.0,0 1", ",", '3.5,"a,""b"""']


def _random_model(rng, k=4, n=6):
    w = rng.normal(size=(k, n)) * (rng.random((k, n)) > 0.5)
    return LinearModel(tuple(range(10, 10 + k)), w.astype(np.float32).astype(np.float64),
                       rng.normal(size=k).astype(np.float32).astype(np.float64), "m", 1, "p")


def test_prediction_forms_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    model = _random_model(rng)
    x = rng.integers(0, 5, size=(50, 6)).astype(float)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "id long, features array<double>")
    fixed = [r.p for r in df.orderBy("id").select(fixed_model_prediction("features", model).alias("p")).collect()]
    arrays = df.select("id", "features",
                       F.array(*[F.lit(c).cast("bigint") for c in model.classes]).alias("classes"),
                       F.array(*[F.lit(float(v)) for v in model.weights.reshape(-1)]).alias("weights"),
                       F.array(*[F.lit(float(v)) for v in model.intercepts]).alias("intercepts"),
                       F.lit(6).alias("n_features"))
    per_row = [r.p for r in arrays.orderBy("id").select(
        row_model_prediction("features", "classes", "weights", "intercepts", "n_features").alias("p")).collect()]
    assert fixed == per_row == list(model.predict_numpy(x))


def test_ties_go_to_earlier_class(spark):
    model = LinearModel((3, 7, 9), np.zeros((3, 2)), np.array([1.0, 1.0, 0.5]))
    df = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    assert df.select(fixed_model_prediction("features", model).alias("p")).first().p == 3


@pytest.mark.parametrize("limit", [0, 100])
def test_predict_by_key_paths_agree(spark, monkeypatch, limit):
    rng = np.random.default_rng(3)
    ms = [_random_model(rng) for _ in range(3)]
    store = spark.createDataFrame(
        [(f"m{i}", 1, list(m.classes), 6, [float(v) for v in m.weights.reshape(-1)],
          [float(v) for v in m.intercepts]) for i, m in enumerate(ms)],
        "model_name string, version long, classes array<bigint>, n_features int, weights array<double>, "
        "intercepts array<double>")
    x = rng.integers(0, 5, size=(30, 6)).astype(float)
    rows = spark.createDataFrame([(i, f"m{i % 4}", 1, [float(v) for v in r]) for i, r in enumerate(x)],
                                 "id long, model_name string, version long, features array<double>")
    monkeypatch.setattr(model_ops, "MAX_BROADCAST_MODELS", limit)
    got = {r.id: r.prediction for r in model_ops.predict_by_key(rows, store).collect()}
    want = {i: int(ms[i % 4].predict_numpy(x[i:i + 1])[0]) for i in range(30) if i % 4 < 3}
    assert got == want


def test_a_large_set_of_models_is_not_collected_for_a_broadcast(spark, monkeypatch):
    store = spark.createDataFrame([("m", i, [0, 1], 1, [float(-i), 1.0], [0.5, 0.0]) for i in range(4)],
                                  "model_name string, version long, classes array<bigint>, n_features int, "
                                  "weights array<float>, intercepts array<float>")
    rows = spark.createDataFrame([(i, "m", i, [0.25]) for i in range(5)],
                                 "id long, model_name string, version long, features array<double>")
    monkeypatch.setattr(model_ops, "MAX_BROADCAST_MODELS", 3)
    scored = model_ops.predict_by_key(rows, store)
    assert {r.id: r.prediction for r in scored.collect()} == {0: 0, 1: 0, 2: 1, 3: 1}
    assert "BroadcastHashJoin" not in scored._jdf.queryExecution().toString()


def test_confusion_by_model_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    ms = [_random_model(rng) for _ in range(3)]
    store = spark.createDataFrame(
        [("m", i, "p", list(m.classes), 6, [float(v) for v in m.weights.reshape(-1)],
          [float(v) for v in m.intercepts]) for i, m in enumerate(ms)],
        "model_name string, version long, model_path string, classes array<bigint>, n_features int, "
        "weights array<double>, intercepts array<double>")
    x = rng.integers(0, 5, size=(40, 6)).astype(float)
    y = rng.integers(10, 14, size=40)
    rows = spark.createDataFrame([(int(y[i]), [float(v) for v in x[i]]) for i in range(40)],
                                 "label long, features array<double>")
    got = {(r.version, r.label, r.prediction): r.n_rows
           for r in model_ops.confusion_by_model(spark, rows, store).collect()}
    want = {}
    for v, m in enumerate(ms):
        for lab, p in zip(y, m.predict_numpy(x)):
            want[(v, int(lab), int(p))] = want.get((v, int(lab), int(p)), 0) + 1
    assert got == want


def test_rows_are_read_once_for_any_number_of_models(spark, monkeypatch):
    n = 501
    store = spark.range(n).selectExpr("'m' AS model_name", "id AS version", "'p' AS model_path", "array(0L, 1L) AS classes",
                                      "1 AS n_features", "array(0F, 1F) AS weights", "array(float(id), 0F) AS intercepts")
    rows = spark.range(60).selectExpr("id", "id % 2 AS label", "array(double(id)) AS features")
    monkeypatch.setattr(model_ops, "ROWS_PER_BLOCK", 25, raising=False)
    monkeypatch.setattr(model_ops, "MODELS_PER_BLOCK", 200, raising=False)
    counts = model_ops.confusion_by_model(spark, rows, store)
    assert "Union" not in counts._jdf.queryExecution().toString()
    got = {(r.version, r.label, r.prediction): r.n_rows for r in counts.collect()}
    want = {}
    for v in range(n):
        for i in range(60):
            key = (v, i % 2, int(i > v))
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_single_pattern_keeps_exactly_the_decodable_events(spark, odd):
    from modelgate.functions.csv_codec import decode_valid_events, with_payload_issue
    from modelgate.sources.tables import read_table
    img = " ".join(["1"] * 64)
    extra = [(f'"7",{img}',), (f'"",{img}',), (f'"lab""el",{img}',), (f'7,"{img}',), (f'7,"{img}""',),
             (f'"label",{img}',), (f"7,{img},",), (f"7.5e1,{img}",), (f"-1,{img}",)]
    events = (read_table(spark, odd, "image_events").select("payload")
              .unionByName(spark.createDataFrame(extra, "payload string")))
    by_reason = {r.payload for r in with_payload_issue(events).filter("issue IS NULL").collect()}
    kept = decode_valid_events(events).collect()
    assert {r.payload for r in kept} == by_reason
    assert all(r.features is not None and len(r.features) == 64 for r in kept)


def test_pack_array_drops_nulls(spark):
    from modelgate.functions.images import pack_array, select_label_features
    df = spark.createDataFrame([([0, None, 255], 3, "x")], "a array<int>, y int, z string")
    assert df.select(pack_array("a").alias("p")).first().p == "0 255"
    assert select_label_features(df, "y", "z").columns == ["label", "img"]


def test_strict_parse_fails_the_query_on_a_bad_image(spark):
    from modelgate.functions.images import parse_image_strict
    ok = " ".join(["1"] * 64)
    good = spark.createDataFrame([(ok,)], "img string").select(parse_image_strict("img").alias("f")).first().f
    assert good == [1.0] * 64
    with pytest.raises(Exception, match="invalid image"):
        spark.createDataFrame([(ok,), ("1  2",)], "img string").select(
            parse_image_strict("img").alias("f")).collect()


def test_close_scores_are_settled_in_double_precision():
    pick = np.random.default_rng(3)
    w = pick.normal(size=(6, 4, 9))
    x = np.vstack([pick.integers(0, 17, size=(8, 500)), np.ones(500)]).astype(float)
    w[0, 3] = w[0, 1]                   # equal scores: the earlier class
    w[1, 2] = w[1, 0] + 1e-12           # less apart than single precision can tell
    w[2] *= 1e-25
    w[3] *= 1e25
    w[4] = 0
    assert (model_ops._best_classes(w, x) == (w @ x).argmax(axis=1)).all()
    assert (model_ops._best_classes(w * 1e200, x) == (w * 1e200 @ x).argmax(axis=1)).all()


def test_close_scores_of_many_models_are_settled_together():
    class Counted(np.ndarray):
        products = 0

        def __matmul__(self, other):
            Counted.products += 1
            return np.asarray(self) @ np.asarray(other)

    pick = np.random.default_rng(5)
    w, x = pick.normal(size=(40, 3, 5)), pick.normal(size=(5, 20))
    w[:, 2] = w[:, 1] = w[:, 0] + 1e-12
    found = model_ops._best_classes(w.view(Counted), x)
    assert (found == (w @ x).argmax(axis=1)).all()
    assert Counted.products <= 3


@pytest.mark.parametrize("limit", [50, 1])
def test_events_are_decoded_and_scored_in_one_pass(spark, monkeypatch, limit):
    monkeypatch.setattr(model_ops, "MAX_BROADCAST_MODELS", limit)
    # Model i predicts 10 * i for a positive number, its last class otherwise; models 3 and 4 have three classes.
    classes = {i: [10 * i, 1] if i < 3 else [10 * i, 1, 2] for i in range(5)}
    models = spark.createDataFrame([(str(i), 1, c, 1, [1.0, -1.0, -2.0][:len(c)], [0.0] * len(c)) for i, c in classes.items()],
                                   "model_name string, version long, classes array<long>, n_features int, weights array<float>, intercepts array<float>")
    # Made-up events; model 0 has many, the others one of each kind.
    payloads = {"3.0,5": True, '"4",".5"': True, ",+1e2": True, "1,-7": False, "2,word": None, "2,1e999": None, "x,1": None, "1,1,1": None, None: None}
    rows = [(str(i), 1, p) for i in range(6) for p in payloads for _ in range(9 if i == 0 else 1)]
    events = spark.createDataFrame(rows, "model_name string, version long, payload string").coalesce(1)
    found = sorted((r.model_name, r.label or 0.0, r.prediction) for r in model_ops.predict_by_key(events, models, width=1).collect())
    labels = {"3.0,5": 3.0, '"4",".5"': 4.0, ",+1e2": 0.0, "1,-7": 1.0}
    assert found == sorted((name, labels[p], classes[int(name)][0 if payloads[p] else -1])
                           for name, _, p in rows if payloads[p] is not None and int(name) < 5)


@pytest.mark.parametrize("limit", [5, 1])
def test_rows_without_a_model_can_be_kept(spark, monkeypatch, limit):
    monkeypatch.setattr(model_ops, "MAX_BROADCAST_MODELS", limit)
    models = spark.createDataFrame([("a", 1, [3, 5], 1, [1.0, -1.0], [0.0, 0.0]), ("b", 1, [7, 8, 9], 1, [0.0, 0.0, 1.0], [0.0, 0.0, 0.0])],
                                   "model_name string, version long, classes array<long>, n_features int, weights array<float>, intercepts array<float>")
    rows = spark.createDataFrame([(1, "a", 1, [2.0]), (2, "a", 1, [-2.0]), (3, "b", 1, [1.0]), (4, "b", 2, [1.0]), (5, None, 1, [1.0])],
                                 "id long, model_name string, version long, features array<double>")
    found = lambda **kw: {r.id: r.prediction for r in model_ops.predict_by_key(rows, models, **kw).collect()}
    assert found() == {1: 3, 2: 5, 3: 9}
    assert found(keep_unscored=True) == {1: 3, 2: 5, 3: 9, 4: None, 5: None}


@pytest.mark.parametrize("limit", [5, 1])
def test_events_that_do_not_decode_can_be_kept_beside_scores(spark, monkeypatch, limit):
    monkeypatch.setattr(model_ops, "MAX_BROADCAST_MODELS", limit)
    models = spark.createDataFrame([("a", 1, [3, 5], 1, [1.0, -1.0], [0.0, 0.0]), ("b", 1, [7, 8], 1, [0.0, 1.0], [0.0, 0.0])],
                                   "model_name string, version long, classes array<long>, n_features int, weights array<float>, intercepts array<float>")
    # Made-up events, some of them without a model or broken.
    events = spark.createDataFrame([(1, "a", 1, "1,2"), (2, "a", 1, "1,word"), (3, None, None, "1,2"), (4, None, None, "label,img"), (5, "b", 1, None)],
                                   "id long, model_name string, version long, payload string")
    found = model_ops.predict_by_key(events, models, width=1, keep_undecoded=True).collect()
    assert {r.id: (r.prediction, r.decodes, r.payload) for r in found} == {
        1: (3, True, None), 2: (None, False, "1,word"), 3: (None, True, None), 4: (None, False, "label,img"), 5: (None, False, None)}
