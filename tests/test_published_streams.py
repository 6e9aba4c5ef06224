"""Output streams that other jobs follow, over stops at awkward moments.

All events here are made up for the tests.
"""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelgate.streaming import jobs

EVENTS = "event_id bigint, stream_id bigint, written_at timestamp, payload string"
VALUES = "event_id bigint, value string"
T0 = dt.datetime(2026, 3, 2, 12)


@pytest.fixture
def models(spark):
    """Model m answers 1 when the first of two pixels is positive, else 0."""
    stored = spark.createDataFrame([("m", 4, [0, 1], 2, [0.0, 0.0, 1.0, 0.0], [0.5, 0.0])],
                                   "model_name string, model_version long, classes array<long>, n_features int, "
                                   "weights array<float>, intercepts array<float>")
    return spark.createDataFrame([(1, "m", 4)], "stream_id long, model_name string, model_version long"), stored


def add_events(spark, folder, events):
    rows = [(i, stream, T0, payload) for i, stream, payload in events]
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_followers_get_each_prediction_once(spark, tmp_path, models):
    source, out, ready = f"{tmp_path}/in", f"{tmp_path}/out", tmp_path / "ready"

    @F.udf("boolean")
    def breaks_off(event_id):
        """Fail in the middle of a batch until the file ``ready`` exists."""
        if event_id == 24 and not ready.exists():
            raise RuntimeError("stopped halfway")
        return True

    def publish():
        # Two tasks a batch, so that one may have written its part when the other one stops.
        events = jobs.open_stream(spark, source, EVENTS).repartition(2, "event_id").filter(breaks_off("event_id"))
        jobs.publish_predictions(events, *models, out, f"{tmp_path}/scorer", width=2)

    def follow():
        jobs.write_stream(jobs.open_stream(spark, out, VALUES), f"{tmp_path}/received", f"{tmp_path}/follower")
        return Counter(tuple(r) for r in spark.read.parquet(f"{tmp_path}/received").collect())

    add_events(spark, source, [(1, 1, "0,3 0"), (2, 1, "0,0 0"), (2, 1, "0,0 0"), (3, 1, "label,img"), (4, 2, "0,3 0")])
    publish()
    first = {(1, "1.0"): 1, (2, "0.0"): 1}
    assert follow() == first
    # Event 1 is delivered again in a later batch, and that batch stops halfway.
    add_events(spark, source, [(1, 1, "0,3 0"), *((i, 1, "0,3 0") for i in range(20, 30))])
    with pytest.raises(Exception, match="stopped halfway"):
        publish()
    assert follow() == first
    ready.touch()
    publish()
    both = first | {(i, "1.0"): 1 for i in range(20, 30)}
    assert follow() == both
    # A stop after the output was committed but before the job noted it: the batch runs again.
    noted = max((tmp_path / "scorer" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    noted.unlink()
    noted.with_name(f".{noted.name}.crc").unlink()
    publish()
    assert follow() == both


def test_a_watermark_bounds_the_ids_that_are_remembered(spark, tmp_path, models):
    add_events(spark, f"{tmp_path}/in", [(1, 1, "0,3 0"), (1, 1, "0,3 0"), (2, 1, "0,0 0")])
    jobs.publish_predictions(jobs.open_stream(spark, f"{tmp_path}/in", EVENTS), *models, f"{tmp_path}/out",
                             f"{tmp_path}/scorer", watermark=("written_at", "1 hour"), width=2)
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())) == [(1, "1.0"), (2, "0.0")]


def test_console_chain_survives_stops_of_every_job(spark, tmp_path):
    files = Path(tmp_path) / "files"
    files.mkdir()
    wanted = Counter()

    def arrive(name, rows):
        (files / name).write_text("".join(f"{label},{img}\n" for label, img in rows))
        wanted.update(f"{float(label)},{img}" for label, img in rows)

    chain = jobs.console_chain(spark, str(files), "label FLOAT, img STRING", f"{tmp_path}/base", f"{tmp_path}/lines")
    arrive("a.csv", [(i % 10, "0 1 2") for i in range(1500)])
    running = {job: chain[job]() for job in ("print", "relay", "ingest")}
    for i, job in enumerate(running):
        # Stop a job wherever it is, let a file arrive meanwhile, and start it again.
        running[job].stop()
        arrive(f"b{i}.csv", [(i, '"1,2"'), (i, "x y"), (i, "x y")])
        running[job] = chain[job]()
    jobs.drain_chain(running)
    assert Counter(r.line for r in spark.read.parquet(f"{tmp_path}/lines").collect()) == wanted
    running = {job: chain[job]() for job in ("ingest", "print", "relay")}
    arrive("c.csv", [(9, "last")])
    jobs.drain_chain(running)
    assert Counter(r.line for r in spark.read.parquet(f"{tmp_path}/lines").collect()) == wanted
