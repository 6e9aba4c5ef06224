"""Inputs that must neither be lost nor stop a job."""

import tracemalloc
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelgate.functions.csv_codec import ONE_FIELD, decode_label_img, decode_valid_events
from modelgate.functions.images import image_issue, is_valid_image
from modelgate.operators.training import train_classifier
from modelgate.plans import quality, refresh, scoring
from modelgate.sources import archives
from modelgate.sources.csv_files import scan_labelled_csv, scan_wide_csv
from modelgate.streaming.jobs import print_stream

IMAGE = " ".join(["1"] * 64)


def test_long_quoted_fields_are_matched(spark):
    # Made up for the test: megabyte payloads, one well formed and one not an image.
    text = '"' + "x" * 1_000_000 + '"'
    df = spark.createDataFrame([(text,), ("7," + text,)], "payload string")
    assert [r[0] for r in df.select(F.col("payload").rlike(ONE_FIELD)).collect()] == [True, False]
    assert [r.issue for r in decode_label_img(df).collect()] == ["field_count", "bad_img"]


def test_infinite_and_line_ended_images_are_rejected(spark):
    images = [IMAGE, IMAGE + "\n", IMAGE[:-1] + "1e400", IMAGE[:-1] + "1e3", IMAGE[:-1] + "9" * 400]
    df = spark.createDataFrame([(7, i) for i in images], "label long, img string")
    rows = df.select(is_valid_image("img"), image_issue("label", "img")).collect()
    assert [r[0] for r in rows] == [True, False, False, True, False]
    assert [r[1] for r in rows] == ["ok", "bad_token", "non_finite", "ok", "non_finite"]
    events = df.select(F.concat(F.lit("7,"), "img").alias("payload"))
    assert decode_valid_events(events).count() == 2


def test_labelled_files_keep_rows_beside_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"label,img\n1,{IMAGE}\n2,{IMAGE}\n")
    (tmp_path / "b.csv").write_text(f"id,img,note,label\n9,{IMAGE},x,3\n8,{IMAGE},,4\n")
    assert sorted(r.label for r in scan_labelled_csv(spark, str(tmp_path)).collect()) == [1, 2, 3, 4]


def test_wide_files_keep_the_longest_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2,3\n4,5,6,7\n")
    rows = [tuple(r) for r in scan_wide_csv(spark, str(tmp_path)).collect()]
    assert sorted(rows) == [("1", "2", "3", None), ("4", "5", "6", "7")]


def test_a_labelled_file_without_the_header_fails_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"label,img\n1,{IMAGE}\n")
    (tmp_path / "other.csv").write_text(f"digit,img\n3,{IMAGE}\n")
    for count in (lambda df: df.collect(), lambda df: df.count()):
        with pytest.raises(Exception, match="no header line with label, img in .*other.csv"):
            count(scan_labelled_csv(spark, str(tmp_path)))


def test_wide_files_become_packed_files_line_by_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('7,1,2\n3,1,,255,4,5\n,9\n,,\n\n2,"8",\n255.0,0.0,17.0\n7,1,2\n')
    packed = quality.convert_wide_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = sorted(((r.label, r.img) for r in packed.collect()), key=repr)
    assert rows == sorted([(7, "1 2"), (3, "1 255 4 5"), (None, "9"), (None, ""), (None, ""), (2, "8"), (255, "0 17"), (7, "1 2")],
                          key=repr)
    files = list((tmp_path / "out").glob("*.csv"))
    assert files and all(f.read_text().split("\n")[0] == "label,img" for f in files)
    again = scan_labelled_csv(spark, str(tmp_path / "out")).select("label", F.coalesce("img", F.lit(""))).collect()
    assert sorted(map(tuple, again), key=repr) == rows


def test_float_archives_keep_their_values(spark, tmp_path):
    np.savez(tmp_path / "a.npz", x_train=np.full((1, 2, 2), 0.25), y_train=np.array([3]))
    rows = archives.expand_chunks(archives.read_npz_archives(spark, str(tmp_path))).collect()
    assert [(r.label, r.pixels) for r in rows] == [(3, [0.25] * 4)]


def test_large_archives_are_read_in_pieces(tmp_path):
    # Made up for the test: 60,000 images that pack to a small file.
    n = 60_000
    with open(tmp_path / "a.npz", "wb") as f:
        np.savez_compressed(f, x_train=np.tile(np.arange(784, dtype=np.uint8).reshape(1, 28, 28), (n, 1, 1)), y_train=np.arange(n) % 10)
    tracemalloc.start()
    rows = images = 0
    with zipfile.ZipFile(tmp_path / "a.npz") as archive:
        for row in archives._array_rows(archive, "x_train", 1000):
            assert row["first"] == images and row["labels"][3] == 3 and len(row["images"]) == 784_000
            rows, images = rows + 1, images + row["n_images"]
    assert (rows, images) == (60, n) and tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()


def test_archive_files_become_packed_files(spark, tmp_path):
    x = np.arange(5 * 4).reshape(5, 2, 2).astype(np.uint8)
    np.savez(tmp_path / "good.npz", x_train=x, y_train=np.arange(5), x_test=x[:2], y_test=np.array([7, 8, 9]))
    np.savez(tmp_path / "flat.npz", x_test=x.ravel(), y_test=np.arange(5))
    packed = scoring.convert_archive_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, packed)) == [("x_train", i, " ".join(map(str, range(4 * i, 4 * i + 4)))) for i in range(5)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert sorted((r.file_name.rpartition("/")[2], r.array_key, r.problem) for r in rejected) == [
        ("flat.npz", "x_test", "flat_images"), ("good.npz", "x_test", "long_labels")]
    (tmp_path / "float").mkdir()
    np.savez(tmp_path / "float" / "a.npz", x_train=np.array([[[0.25, 3.0]]]), y_train=np.array([1]))
    assert [r.img for r in scoring.convert_archive_files(spark, str(tmp_path / "float"), str(tmp_path / "out2")).collect()] == ["0.25 3"]
    again = archives.read_npz_archives(spark, str(tmp_path), "good.npz", images_per_row=2).filter("problem is null")
    assert sorted((r["first"], r.n_images) for r in again.collect()) == [(0, 2), (2, 2), (4, 1)]


def test_unfinished_training_fails(spark):
    df = spark.createDataFrame([(i % 2, [float(i), float(i % 3)]) for i in range(40)],
                               "label long, features array<double>")
    with pytest.raises(RuntimeError, match="did not converge"):
        train_classifier(df, C=1.0, max_iter=1)


def test_console_prints_every_line(spark, tmp_path, capfd):
    spark.range(1500).selectExpr("id as stream_id", "concat('line ', id) as payload").coalesce(1).write.parquet(
        str(tmp_path / "in"))
    events = spark.readStream.schema("stream_id long, payload string").parquet(str(tmp_path / "in"))
    print_stream(events, str(tmp_path / "checkpoint"))
    assert len(set(capfd.readouterr().out.split("\n")) & {f"line {i}" for i in range(1500)}) == 1500


def test_new_versions_are_judged_and_decisions_recorded_once(spark, odd, tmp_path):
    path = str(tmp_path / "registry")
    first = scoring.stage_transitions_from_decisions(spark, odd, path).collect()
    registry = refresh.open_registry(spark, odd, path)
    base = spark.read.parquet(f"{odd}/stage_log.parquet").count()
    assert registry.stage_log().select("log_id").distinct().count() == len(first) + spark.read.parquet(
        f"{odd}/stage_log.parquet").select("log_id").distinct().count()
    again = scoring.stage_transitions_from_decisions(spark, odd, path).collect()
    assert sorted(again) == sorted(first) and registry.stage_log().count() == base + len(first)
    # A version registered afterwards is the one judged next.
    model = first[0].model_name
    newest = registry.stage_log().filter(F.col("model_name") == model).agg(F.max("seq"), F.max("version")).first()
    registry.append_stage_rows(spark.createDataFrame(
        [(model, newest[1] + 1, newest[0] + 1, "GENERATED", "none")],
        "model_name string, version long, seq long, stage string, model_path string"))
    judged = scoring.holdout_decisions(spark, odd, registry=registry).filter(F.col("model_name") == model).first()
    assert judged.version == newest[1] + 1
