"""Moving events that every reader group has consumed out of the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..session import run_dir
from ..sources.tables import read_table

EVENT_TABLES = ("image_events", "text_events")
_ID_SCHEMA = "event_id bigint"


def cut_positions(segments: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per row of ``segments`` (``stream_id, segment``), the position before which every group has read.

    The groups of a stream are those with a checkpoint in any of its segments. It is 0 where one
    of them has none, and for streams without groups.
    """
    current = ev.current_checkpoints(offsets)
    groups = current.groupBy("stream_id").agg(F.countDistinct("group_name").alias("_groups"))
    lowest = current.groupBy("stream_id", "segment").agg(
        F.min("committed_position").alias("_lowest"), F.count(F.lit(1)).alias("_here"))
    cut = F.when(F.col("_here") == F.col("_groups"), F.col("_lowest")).otherwise(0)
    return (segments.join(lowest, ["stream_id", "segment"], "left").join(groups, "stream_id", "left")
            .select("stream_id", "segment", cut.cast("bigint").alias("cut_position")))


def archive_consumed_events(spark: SparkSession, root: str, archive_path: str | None = None,
                            trimmed_path: str | None = None) -> DataFrame:
    """Split both event tables into an archive and trimmed streams; a row per stream and segment.

    Events before the cut position of their segment are appended to ``archive_path``, those from
    it on are written to ``trimmed_path``, each in a folder per table. Repeated deliveries go. The
    tables themselves stay as they are. An archive that holds some of the events already, from an earlier run or one that stopped halfway,
    gets only the others. ``trimmed_path`` must be new for each run.

    Deliveries are split where they are read, so every payload is shuffled once.
    """
    archive, trimmed = archive_path or run_dir(spark, "archive"), trimmed_path or run_dir(spark, "trimmed")
    tables = {name: read_table(spark, root, name) for name in EVENT_TABLES}
    image, text = (t.select("stream_id", "segment") for t in tables.values())
    offsets = read_table(spark, root, "reader_offsets")
    cuts = cut_positions(image.unionByName(text).distinct(), offsets).persist()
    sizes = []
    for name, table in tables.items():
        placed = ev.look_up(table, cuts, ["stream_id", "segment"])
        consumed = F.col("position") < F.col("cut_position")
        held = _archived_ids(spark, f"{archive}/{name}")
        (ev.distinct_events(placed.filter(consumed), table.columns).join(held, "event_id", "left_anti")
         .select(table.columns).write.mode("append").parquet(f"{archive}/{name}"))
        ev.distinct_events(placed.filter(~consumed), table.columns).write.parquet(f"{trimmed}/{name}")
        sizes.append(ev.distinct_events(placed, ["event_id", "stream_id", "segment", "cut_position", consumed.alias("consumed"),
                                                 F.octet_length("payload").alias("n_bytes")]))
    return (sizes[0].unionByName(sizes[1]).groupBy("stream_id", "segment", "cut_position")
            .agg(F.count_if("consumed").alias("n_archived"),
                 F.sum(F.when(F.col("consumed"), F.col("n_bytes")).otherwise(0)).cast("bigint").alias("archived_bytes"),
                 F.count_if(~F.col("consumed")).alias("n_kept")))


def _archived_ids(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_ID_SCHEMA).parquet(path)
    except Exception as err:    # nothing was archived yet
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], _ID_SCHEMA)
        raise


ARCHIVE_CONSUMED_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT 'image' AS kind, * FROM image_events UNION ALL SELECT DISTINCT 'text', * FROM text_events),
cp AS (SELECT group_name, stream_id, segment, arg_max(committed_position, (committed_at, committed_position)) AS pos
       FROM reader_offsets GROUP BY ALL),
need AS (SELECT s.stream_id, s.segment, g.group_name FROM (SELECT DISTINCT stream_id, segment FROM e) s
         LEFT JOIN (SELECT DISTINCT stream_id, group_name FROM cp) g USING (stream_id)),
cut AS (SELECT stream_id, segment, min(coalesce(pos, 0)) AS cut_position
        FROM need LEFT JOIN cp USING (stream_id, segment, group_name) GROUP BY ALL)
SELECT stream_id, segment, cut_position, count(*) FILTER (WHERE position < cut_position) AS n_archived,
       CAST(coalesce(sum(octet_length(encode(payload))) FILTER (WHERE position < cut_position), 0) AS BIGINT) AS archived_bytes,
       count(*) FILTER (WHERE position >= cut_position) AS n_kept
FROM e JOIN cut USING (stream_id, segment) GROUP BY ALL
"""
