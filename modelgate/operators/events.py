"""Operators over stream events and reader-group checkpoints.

Events are rows ``event_id, stream_id, segment, position, written_at,
payload``; ``(stream_id, segment, position)`` names one event and a repeated
delivery repeats the whole row. Reader groups commit the position of the
next event they will read, per segment.

One stream can hold a large share of all events, and one segment of it a
large share of that stream, so nothing here puts a whole segment in one
task: running maxima are computed per block of positions and carried across
blocks through a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_in_shares

# Width of a position block in bytes. Events are at least a few bytes long,
# so a block holds a bounded number of events however hot its segment is.
BLOCK_BYTES = 1 << 20

# Rows of a look-up table that are sent to every task (ids, names and times: under 20 MB).
BROADCAST_ROWS = 100_000


def distinct_events(events: DataFrame, columns=None) -> DataFrame:
    """One row per event (repeated deliveries are identical rows).

    Only ``columns`` (names or expressions, ``event_id`` among them) are kept
    and shuffled. Copies are identical, so a plain ``distinct`` on them is exact.

    The shuffle hashes ``event_id`` into the configured number of shuffle
    partitions. That already clusters the distinct (no second exchange), and
    unlike an automatic one it is not merged into a few partitions when the
    rows are small in bytes, so per-event work after it (payload decoding,
    scoring) keeps the cluster's full parallelism.
    """
    if columns is not None:
        events = events.select(*columns)
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(parts, "event_id").distinct()


def look_up(events: DataFrame, table: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join each event to the rows of ``table`` that have the same ``keys``.

    A table of up to ``BROADCAST_ROWS`` rows goes to every task and the events
    stay where they are. For a larger one the events are shuffled, those of
    each key in several shares, so that a hot stream is never one task.
    """
    keys = list(keys)
    if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return events.join(F.broadcast(table), keys, how)
    return join_in_shares(events, table, keys, how)


def current_checkpoints(offsets: DataFrame, groups=None) -> DataFrame:
    """Per group, stream and segment: the newest checkpoint (ties: the higher position)."""
    if groups is not None:
        offsets = offsets.filter(F.col("group_name").isin(list(groups)))
    newest = F.max_by("committed_position", F.struct("committed_at", "committed_position"))
    return (offsets.groupBy("group_name", "stream_id", "segment")
            .agg(newest.alias("committed_position")))


def lateness(events: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``lateness_seconds``: how much earlier an event was written than the
    latest event at a lower position of its segment (0 when not late).

    Positions are cut into blocks of ``block_bytes``. The maximum time of all
    earlier blocks comes from a per-block summary (small), and the running
    maximum inside a block comes from a window over that block only.
    """
    ev = events.withColumn("_block", F.floor(F.col("position") / F.lit(block_bytes)))
    keys = ["stream_id", "segment"]
    blocks = (ev.groupBy(*keys, "_block").agg(F.max("written_at").alias("_block_max"))
              .withColumn("_before_block", F.max("_block_max").over(
                  Window.partitionBy(*keys).orderBy("_block")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .drop("_block_max"))
    inside = Window.partitionBy(*keys, "_block").orderBy("position").rangeBetween(
        Window.unboundedPreceding, -1)
    ranked = ev.withColumn("_inside", F.max("written_at").over(inside))
    joined = ranked.join(blocks, [*keys, "_block"], "left")
    latest = F.greatest("_inside", "_before_block")
    late_by = (F.unix_micros(latest) - F.unix_micros("written_at")) / F.lit(1e6)
    return (joined.withColumn("lateness_seconds",
                              F.when(latest > F.col("written_at"), late_by).otherwise(F.lit(0.0)))
            .drop("_block", "_inside", "_before_block"))


def pending_events(events: DataFrame, checkpoints: DataFrame, read_unchecked: bool = False) -> DataFrame:
    """Events at or after each group's committed position in its segment.

    ``checkpoints`` has ``group_name, stream_id, segment, committed_position``.
    With ``read_unchecked``, a segment the group never checkpointed counts as
    read from the start (only meaningful for a single group).
    """
    how = "left" if read_unchecked else "inner"
    joined = events.join(checkpoints, ["stream_id", "segment"], how)
    cond = F.col("position") >= F.col("committed_position")
    if read_unchecked:
        cond = F.col("committed_position").isNull() | cond
    return joined.filter(cond)


def checkpoint_rewinds(offsets: DataFrame) -> DataFrame:
    """Checkpoints whose committed position is lower than the previous one of the same segment."""
    w = Window.partitionBy("group_name", "stream_id", "segment").orderBy("committed_at", "checkpoint_id")
    return (offsets.withColumn("from_position", F.lag("committed_position").over(w))
            .filter(F.col("committed_position") < F.col("from_position"))
            .select("checkpoint_id", "group_name", "stream_id", "segment", "from_position",
                    F.col("committed_position").alias("to_position")))
