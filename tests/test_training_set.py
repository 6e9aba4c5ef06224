"""Merging labelled images and archiving consumed events, against SQL and small tables made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelgate.plans import retention, training_set

from .oracle import assert_same

CASES = [
    (training_set.build_training_set, training_set.BUILD_TRAINING_SET_SQL),
    (retention.archive_consumed_events, retention.ARCHIVE_CONSUMED_EVENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    assert_same(query(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_merged_images_have_one_label_and_are_not_test_images(spark):
    rows = [("wide", 1, [0.0, 1.0]), ("events", 1, [-0.0, 1.0]), ("wide", 1, [0.0, 1.0]),      # one image, three copies
            ("wide", 1, [2.0, 2.0]), ("samples", 2, [2.0, 2.0]),                               # two labels
            ("archive", 3, [3.0, 3.0]), ("test", None, [3.0, 3.0]), ("test", 4, [4.0, 4.0])]   # test images
    images = spark.createDataFrame(rows, "source string, label long, pixels array<double>")
    assert [tuple(r) for r in training_set.merge_images(images).collect()] == [(1, [0.0, 1.0], 3, ["events", "wide"])]


def test_training_set_is_written_as_packed_csv(spark, sf001, tmp_path):
    merged = training_set.build_training_set(spark, sf001, f"{tmp_path}/set", f"{tmp_path}/csv")
    lines = spark.read.option("header", "true").csv(f"{tmp_path}/csv")
    assert lines.columns == ["label", "img"] and lines.count() == merged.count() > 0
    packed = {tuple(map(float, r.img.split(" "))) for r in lines.collect()}
    assert packed == {tuple(r.pixels) for r in merged.collect()}


def test_cut_is_where_the_slowest_group_of_the_stream_stands(spark):
    offsets = spark.createDataFrame(
        [("a", 1, 0, 50, 1), ("a", 1, 0, 90, 2), ("b", 1, 0, 70, 1), ("a", 1, 1, 40, 1), ("a", 2, 0, 30, 1), ("a", 2, 0, 0, 2)],
        "group_name string, stream_id long, segment long, committed_position long, committed_at long")
    segments = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 0)], "stream_id long, segment long")
    got = {(r.stream_id, r.segment): r.cut_position for r in retention.cut_positions(segments, offsets).collect()}
    assert got == {(1, 0): 70, (1, 1): 0, (2, 0): 0, (3, 0): 0}


def test_archive_and_trimmed_streams_share_all_events_also_after_a_stop(spark, sf001, tmp_path):
    archive = f"{tmp_path}/archive"
    events = spark.read.parquet(f"{sf001}/image_events.parquet").distinct()
    # A run that stopped halfway left some of the archived events.
    first = retention.archive_consumed_events(spark, sf001, f"{tmp_path}/whole", f"{tmp_path}/trimmed-1").collect()
    done = spark.read.parquet(f"{tmp_path}/whole/image_events")
    done.filter(F.col("event_id") % 3 == 0).write.parquet(f"{archive}/image_events")
    for run in ("2", "3"):
        again = retention.archive_consumed_events(spark, sf001, archive, f"{tmp_path}/trimmed-{run}").collect()
        assert Counter(again) == Counter(first)
        both = spark.read.parquet(f"{archive}/image_events", f"{tmp_path}/trimmed-{run}/image_events")
        assert both.count() == events.count() and both.exceptAll(events.select(both.columns)).isEmpty()
    assert 0 < done.count() < events.count()
