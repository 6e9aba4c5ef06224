"""Least-cost repair of conversations, by weighted parsing of their turns.

A well-formed conversation has no turns, or an optional system turn followed by
pairs of a user and an assistant turn. Four edits lead there: ``K`` keeps a turn, ``R``
gives it the role user or assistant, ``D`` deletes it and ``I`` inserts an empty one.

The grammar is in Chomsky normal form. A symbol ``(a, b)`` derives the turns that
lead from place ``a`` of the role pattern to place ``b``; its rules are ``(a, c) ->
(a, b) (b, c)``, the edits of one turn, and insertions, which are closed in advance
so that a cell never needs a rule of length zero. A cell of the parse holds, for
every symbol, the least (cost, audit) over a span of turns, where the audit is the
string of edits. Cells are combined bottom-up by span length. As a symbol names both
of its ends, every cut of a span gives the same minimum, so one cut per span is
enough and the number of cells grows with the number of turns, not its square.

Spans need no whole conversation: turns are sorted over the cluster, each task
parses the stretch it holds, and only one cell per stretch is brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelgate.llm.tables import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3      # costs; the last is for keeping a text that breaks off
SOLID = r"[^\x20\x09-\x0D]"
FAULTS = ("blank", "duplicate", "truncated")

# Places in the role pattern: its start, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_LEGAL = {"su", "ua", "au"}

Cell = tuple    # of ((from, to), (cost, audit)), sorted


def _least(found) -> Cell:
    best = {}
    for symbol, value in found:
        if symbol not in best or value < best[symbol]:
            best[symbol] = value
    return tuple(sorted(best.items()))


@lru_cache(1 << 14)
def _join_short(left: Cell, right: Cell) -> Cell:
    return _least(((a, d), (x + y, s + t)) for (a, b), (x, s) in left for (c, d), (y, t) in right if b == c)


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans."""
    short = len(left[0][1][1]) + len(right[0][1][1]) <= 32
    return _join_short(left, right) if short else _join_short.__wrapped__(left, right)


def _insertions() -> Cell:
    one = [((a, b), (INSERT, "I")) for role in "ua" for a, b in _STEPS[role].items()]
    none = [((a, a), (0, "")) for a in range(4)]
    closed = _least(none + one)
    while (longer := join(closed, closed)) != closed:
        closed = longer
    return closed


_INSERTIONS = _insertions()


@lru_cache(1 << 10)
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, with insertions before and after it."""
    found = [((a, a), (DELETE, "D")) for a in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        found += [((a, b), (extra, "K")) for a, b in _STEPS.get(initial, {}).items()]
        found += [((a, b), (REROLE + extra, "R")) for role in "ua" for a, b in _STEPS[role].items()]
    return join(join(_INSERTIONS, _least(found)), _INSERTIONS)


def span_cell(cells: list[Cell]) -> Cell:
    """The cell of a span from those of its parts, combined bottom-up by span length."""
    while len(cells) > 1:
        pairs = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


def best_repair(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest repair that ends well; ties go to the least audit."""
    return min(value for (a, b), value in cell if a == _START and b in (_START, _ASSISTANT))


def _order(turn: str, role: str, text: str) -> list[Column]:
    """Columns that sort turns by turn, role and text without carrying long texts."""
    return [F.col(turn).alias("turn"), F.col(role).alias("role"), F.substring(text, 1, 32).alias("head"),
            F.unhex(F.md5(text)).alias("digest")]


_ORDER = ["conv_id", "turn", "role", "head", "digest"]
_SPANS = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                    ("illegal", pa.int64()), ("places", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())),
                    ("audits", pa.list_(pa.string()))])
_SPANS_SQL = ("conv_id long, stretch long, first string, last string, illegal long, places array<int>, costs array<long>, "
              "audits array<string>")


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))


def _pack(cell: Cell) -> tuple[list, list, list]:
    return [4 * a + b for (a, b), _ in cell], [cost for _, (cost, _) in cell], [audit for _, (_, audit) in cell]


def _unpack(places, costs, audits) -> Cell:
    return tuple((divmod(p, 4), (c, a)) for p, c, a in zip(places, costs, audits))


def _parse_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each conversation's turns in this task: one row per conversation."""
    def rows():
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "stretch", "initial", "fault", "copies")))

    out = []
    for (conv_id, stretch), turns in groupby(rows(), lambda r: r[:2]):
        initials, cells = [], []
        for *_, initial, fault, copies in turns:
            initials += [initial] * copies
            again = turn_cell(initial, "blank" if fault == "blank" else "duplicate")
            cells += [turn_cell(initial, fault)] + [again] * (copies - 1)
        out.append((conv_id, stretch, initials[0], initials[-1], _illegal(initials), *_pack(span_cell(cells))))
        if len(out) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SPANS)], schema=_SPANS)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SPANS)], schema=_SPANS)


_PLANS = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            parts = row["parts"]
            ends = [e for p in parts for e in (p["first"], p["last"])]
            illegal = sum(p["illegal"] for p in parts) + sum(a + b not in _LEGAL for a, b in zip(ends[1::2], ends[2::2]))
            cell = span_cell([_unpack(p["places"], p["costs"], p["audits"]) for p in parts])
            out.append((row["conv_id"], illegal, *best_repair(cell)))
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PLANS)], schema=_PLANS)


def repair_plans(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing
    turn numbers, turns by their first fault (no visible character; role and text seen
    earlier; last visible character not one of ``. ! ?``), neighbours whose roles may not
    follow each other, and the edits with their cost.

    Turns are taken by number (nulls first), then role and text. Roles count by their
    first letter; a null role or text counts as one space. Copies of a row are duplicates.
    A null id is a conversation of its own. An empty table gives no rows; other columns
    are ignored.
    """
    full = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias(turn),
                        F.coalesce(role, F.lit(" ")).alias(role), F.coalesce(text, F.lit(" ")).alias(text))
    last = F.regexp_extract(text, rf"({SOLID})[\x20\x09-\x0D]*\z", 1)
    kinds = (full.groupBy("conv_id", *_order(turn, role, text), (last == "").alias("blank"),
                          (~last.isin(".", "!", "?")).alias("open"))
             .agg(F.count(F.lit(1)).alias("copies")))
    # The turn where each role and text comes first; nulls sort before all numbers.
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    kinds = written(kinds.withColumn("at", at), "turns")
    first = kinds.groupBy(F.col("conv_id").alias("first_id"), F.col("role").alias("first_role"),
                          F.col("digest").alias("first_digest")).agg(F.min("at").alias("first_at"))
    on = [F.col("conv_id").eqNullSafe(F.col("first_id")), F.col("role") == F.col("first_role"),
          F.col("digest") == F.col("first_digest")]
    fault = F.when(F.col("blank"), "blank").when(F.col("at") != F.col("first_at"), "duplicate").when(F.col("open"), "truncated")
    judged = kinds.join(first, on).select(*_ORDER, "copies", fault.alias("fault"))

    again = F.when(F.col("fault") == "blank", 0).otherwise(F.col("copies") - 1)
    count = lambda name, n: F.coalesce(F.sum(F.when(F.col("fault") == name, n)), F.lit(0)).cast("long")
    repeats = F.when(F.col("fault") == "duplicate", F.col("copies")).otherwise(again)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    judged = written(judged, "judged")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), count("blank", F.col("copies")).alias("blank"),
        F.sum(repeats).cast("long").alias("duplicate"), count("truncated", F.lit(1)).alias("truncated"))

    stretches = (judged.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
                 .select("conv_id", F.spark_partition_id().cast("long").alias("stretch"),
                         F.substring("role", 1, 1).alias("initial"), "fault", "copies")
                 .mapInArrow(_parse_stretches, _SPANS_SQL))
    parts = F.array_sort(F.collect_list(F.struct("stretch", "first", "last", "illegal", "places", "costs", "audits")))
    plans = (stretches.groupBy("conv_id").agg(parts.alias("parts"))
             .mapInArrow(_join_stretches, "conv_id long, illegal long, cost long, audit string"))
    plans = plans.withColumnRenamed("conv_id", "plan_id")
    return (counts.join(plans, F.col("conv_id").eqNullSafe(F.col("plan_id")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                       ("text", pa.string())])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit through its turns, one batch at a time."""
    audit, at, place, before, conv_id = "", 0, 0, "", None
    for batch in batches:
        out = []

        def inserted():
            nonlocal at, place, before
            while at < len(audit) and audit[at] == "I":
                before = "assistant" if before[:1] == "u" else "user"
                out.append((conv_id, place, "I", before, ""))
                at, place = at + 1, place + 1

        for row_id, plan, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                conv_id, audit, at, place, before = row_id, plan, 0, 0, ""
                inserted()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                before = role if edit == "K" else "assistant" if before[:1] == "u" else "user"
                out.append((conv_id, place, edit, before, text))
                place += 1
            inserted()
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _REPAIRED)], schema=_REPAIRED)


def repaired_turns(turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of every conversation after the edits of ``repair_plans``: ``conv_id, place, edit, role, text``.

    Each task holds whole conversations, sorted by ``conv_id`` and ``place``, and reads
    them a batch at a time, so a conversation may be larger than memory.
    """
    nothing = F.lit(None)
    full = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias(turn),
                        F.coalesce(role, F.lit(" ")).alias(role), F.coalesce(text, F.lit(" ")).alias(text))
    rows = full.select("conv_id", F.lit(1).alias("kind"), *_order(turn, role, text)[:2], nothing.cast("string").alias("audit"),
                       F.col(text).alias("text"))
    heads = plans.select("conv_id", F.lit(0).alias("kind"), nothing.cast("long").alias("turn"),
                         nothing.cast("string").alias("role"), "audit", nothing.cast("string").alias("text"))
    order = ["conv_id", "kind", "turn", "role", F.substring("text", 1, 32), F.unhex(F.md5("text"))]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (heads.unionByName(rows).repartition(parts, "conv_id").sortWithinPartitions(*order)
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_apply, "conv_id long, place long, edit string, role string, text string"))
