"""Jaccard self-join of documents on word n-grams by PartEnum signatures.

Two sets of sizes a and b with Jaccard similarity s or more differ in at most
``(1 - s) / (1 + s) * (a + b)`` elements. Sizes are cut into bands so wide that
similar sets lie in the same or in neighbouring bands. For each band the domain
of n-grams is split into more partitions than elements may differ, so two
similar sets agree on a whole partition; the hash of a set's part there is a
signature that both share. Each set emits the signatures of its own band and of
the next one.

Sets that share a signature meet in one group under the group's least set, and
are checked exactly on the whole texts. Equal sets are joined first and take
part once. Groups with many sets or n-grams are split into blocks. Each block is
first compared in itself and with a few sets of the group that every block gets,
which connects most copies. Then only sets outside the group's largest component
are compared with all others, each pair of blocks as a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelgate.llm.components import components
from modelgate.llm.grouped import sorted_groups
from modelgate.llm.repeat_sketch import sketch_repeats
from modelgate.llm.tables import written
from modelgate.llm.text_arrays import Words, gram_hashes, gram_positions, mix, word_pieces

BLOCK_GRAMS = 4_000_000
BLOCK_SETS = 8_000
BROADCAST_MEMBERS = 2_000_000   # about 60 MB
_GRAM_BITS = 48      # of an n-gram's hash; the bits above number the texts of a piece


def gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram values of each text and where each text's values start.

    Words are read with A-Z as a-z. A text of fewer than ``n`` words, but at
    least one, has a single value for the whole sequence.
    """
    hashes = words.hashes(fold_case=True)
    position, text = gram_positions(words.first, n)
    values = gram_hashes(hashes, n)[position]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = [gram_hashes(hashes[words.first[i]:words.first[i + 1]], int(words.counts[i]))[0]
                 for i in short]
        values = np.concatenate([values, np.array(whole, np.uint64)])
        text = np.concatenate([text, short])
    sets, firsts = [], [np.zeros(1, np.int64)]
    per_run = 1 << (64 - _GRAM_BITS)
    for start in range(0, len(words.first) - 1, per_run):
        own = (text >= start) & (text < start + per_run)
        keys = np.sort(((text[own] - start).astype(np.uint64) << np.uint64(_GRAM_BITS))
                       | (values[own] >> np.uint64(64 - _GRAM_BITS)))
        keys = keys[np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])]
        ends = np.arange(1, min(per_run, len(words.first) - 1 - start) + 1)
        end_at = np.searchsorted((keys >> np.uint64(_GRAM_BITS)).astype(np.int64), ends)
        firsts.append(end_at + firsts[-1][-1])
        sets.append(keys & np.uint64((1 << _GRAM_BITS) - 1))
    return mix(np.concatenate(sets)) if sets else np.zeros(0, np.uint64), np.concatenate(firsts)


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(n, np.uint64)
    np.add.at(total, owner, values)
    return total


def set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set; equal sets have equal ones."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return mix(_sums(mix(grams, 5), owner, len(sizes)) + sizes.astype(np.uint64), 6).view(np.int64)


@cache
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest size, most differing elements and number of partitions of each band."""
    caps = [0, 1]
    while caps[-1] < 1 << 31:
        caps.append(max(caps[-1] + 1, caps[-1] * 100 // percent))
    differ = [(100 - percent) * 2 * c // (100 + percent) for c in caps]
    parts = []
    for band, most in enumerate(differ):
        least_size = caps[max(band - 2, 0)] + 1
        n = most + 1
        # Most sets should fill more partitions than may differ; see signatures().
        while most and n < 20 * most:
            load = least_size / n
            empty = (1 - 1 / n) ** least_size
            spread = math.sqrt(n * empty * max(0.0, 1 - (1 + load) * math.exp(-load)))
            if n * (1 - empty) - 1.5 * spread > most:
                break
            n += max(1, n // 50)
        parts.append(n)
    return np.array(caps), np.array(differ), np.array(parts)


def signatures(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """PartEnum signatures of each set, the number of the set that each belongs to, and whether
    it is for the next band.

    Empty parts have no signature. Of two similar sets at most ``differ`` parts
    disagree, so a set that fills more parts than that shares one of its filled
    parts. The few sets that fill fewer also emit each of their n-grams, by
    which two of them find each other.
    """
    caps, differ, parts = size_bands(percent)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_band = np.searchsorted(caps, sizes)
    found, of, ahead = [], [], []
    for band in (own_band, own_band + 1):
        n = np.where((sizes > 0) & (differ[band] > 0), parts[band], 0)
        base = np.concatenate([[0], np.cumsum(n)])
        used = n[owner] > 0
        own, values = owner[used], grams[used]
        cell = base[own] + ((values >> np.uint64(20)) % n[own].astype(np.uint64)).astype(np.int64)
        part = _sums(mix(values, 7), cell, base[-1])
        cells = np.flatnonzero(part)
        of_cell = np.repeat(np.arange(len(n)), n)
        place = (band[of_cell] * (1 << 32) + np.arange(base[-1]) - base[of_cell]).astype(np.uint64)
        found.append(mix(part[cells] + mix(place[cells], 8)))
        of.append(of_cell[cells])
        filled = np.bincount(of_cell[cells], minlength=len(n))
        few = (n > 0) & (filled <= differ[band])
        alone = few[own]
        found.append(mix(values[alone] + mix(band[own[alone]].astype(np.uint64), 9), 10))
        of.append(own[alone])
        ahead.append(np.full(len(found[-2]) + len(found[-1]), band is not own_band))
    return np.concatenate(found), np.concatenate(of), np.concatenate(ahead)


def _batch_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for rows, words in word_pieces(batch["text"]):
        yield rows, *gram_sets(words, n)


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _roots(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The first member of each member's connected component; similar sets are connected.

    ``values`` are the n-grams of all sets, one set after the other. With n-grams
    in order of how many sets have them, two similar sets share one of their
    rarest, as many as may differ and one more. So each set is counted only
    against those it meets there that have no component yet, and memory grows
    with the number of n-grams, not of pairs.
    """
    order = np.argsort(values)
    values = values[order]
    times = np.diff(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])))
    del values
    # N-grams of a single set come first in it and are only counted.
    order, times = order[np.repeat(times > 1, times)], times[times > 1]
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    del order
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    pairs = np.sort((owner.astype(np.int64) << 32) | np.repeat(rank, times))
    owner, feature = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
    del pairs
    common = np.bincount(owner, minlength=len(sizes))
    first = np.concatenate([[0], np.cumsum(common)])
    rare = np.maximum(common - (percent * sizes + 99) // 100 + 1, 0)
    listed = np.arange(len(feature)) - first[owner] < rare[owner]
    order = np.argsort(feature[listed], kind="stable")
    sets_of = owner[listed][order]
    sets_from = np.searchsorted(feature[listed][order], np.arange(len(times) + 1))

    root = np.full(len(sizes), -1)
    has = np.zeros(len(times), bool)
    left = len(sizes)
    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start] = start
        left -= 1
        waiting = [start]
        while waiting and left:
            at = waiting.pop()
            own = feature[first[at]:first[at + 1]]
            shared = own[:rare[at]]
            near = sets_of[_spans(sets_from[shared], sets_from[shared + 1] - sets_from[shared])]
            near = np.unique(near[root[near] < 0])
            if len(near):
                has[own] = True
                found = has[feature[_spans(first[near], common[near])]]
                has[own] = False
                both = np.add.reduceat(found, np.cumsum(common[near]) - common[near], dtype=np.int64)
                near = near[100 * both >= percent * (sizes[at] + sizes[near] - both)]
                root[near] = start
                left -= len(near)
                waiting.extend(near.tolist())
    return root


def similar_sets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80,
                 block_grams: int = BLOCK_GRAMS, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns, for each row of ``documents``, its id, ``n_shingles`` (the size of
    its set) and ``component_id``, the least id that its links reach. Texts that
    are null or have no words have an empty set, link with nothing and are their
    own component. Rows that repeat an id keep a row each, judged by its own
    text. Other columns are ignored.

    Sets are known by 64-bit fingerprints: about one false match is to be
    expected among six billion different sets.
    """
    sets, distinct, reached = connected_sets(documents, id_col, text_col, n, percent, block_grams, block_sets)
    classes = (distinct.join(reached.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "id", F.coalesce("component", "key").alias("component")))
    least = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(least, "component").select("key", "component_id")
    return (sets.withColumn("key", F.when(F.col("size") > 0, F.col("key")))
            .join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def connected_sets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80,
                   block_grams: int = BLOCK_GRAMS, block_sets: int = BLOCK_SETS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The links of ``similar_sets`` by fingerprint.

    Returns the set of each row ``(id, size, key)``, the distinct sets ``(key, id,
    size)`` and the component of each set that is similar to another ``(node, component)``.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            for rows, grams, first in _batch_sets(batch, n):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][rows.start:rows.stop], pa.array(np.diff(first), pa.int64()),
                     pa.array(set_keys(grams, first))], ["id", "size", "key"])

    sets = written(docs.mapInArrow(describe, f"id {id_type}, size long, key long"), "sets")
    distinct = sets.filter("size > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"))

    def new_signatures(batch, seen):
        """Signatures of the sets that this task has not met yet."""
        for _, grams, first in _batch_sets(batch, n):
            keys, sizes = set_keys(grams, first), np.diff(first)
            fresh = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                if key not in seen:
                    seen.add(key)
                    fresh[i] = True
            grams = grams[np.repeat(fresh, sizes)]
            sizes = np.where(fresh, sizes, 0)
            found, of, ahead = signatures(grams, np.concatenate([[0], np.cumsum(sizes)]), percent)
            yield found, keys[of], ahead

    sketch = sketch_repeats(docs.select("text"), lambda b: (s for s, _, _ in new_signatures(b, set())))

    def shared_signatures(batches):
        seen: set[int] = set()
        for batch in batches:
            for found, keys, ahead in new_signatures(batch, seen):
                kept = sketch.maybe_repeated(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[kept].view(np.int64)), pa.array(keys[kept]), pa.array(ahead[kept])],
                    ["signature", "key", "ahead"])

    # The least set that shares a signature leads the others to one place. Only ids of sets
    # travel here, so a signature that very many sets share is a long sort, not a large group.
    # Sets that only share a signature for the next band also share one for their own.
    same = Window.partitionBy("signature")
    members = (docs.select("text").mapInArrow(shared_signatures, "signature long, key long, ahead boolean")
               .select("key", F.min("key").over(same).alias("lead"), F.max("key").over(same).alias("last"),
                       F.min("ahead").over(same).alias("all_ahead"))
               .filter("lead < last and not all_ahead").select("lead", "key").distinct())
    members = written(members.join(distinct, "key"), "members")
    place = ["lead", "low", "high"]

    def compare(batches):
        for group in sorted_groups(batches, place):
            keys = group["key"].to_numpy()
            grams, own = [], []
            for _, words in word_pieces(group["text"]):
                values, first = gram_sets(words, n)
                grams.extend(np.split(values, first[1:-1]))
                own.append(set_keys(values, first))
            # Another text under a repeated id is not the one that was sent for.
            right = np.flatnonzero(np.concatenate(own) == keys)
            if not len(right):
                continue
            keys, sizes = keys[right], np.array([len(grams[i]) for i in right])
            values = np.concatenate([grams[i] for i in right])
            del group, grams
            root = _roots(values, sizes, percent)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[root[moved]]), pa.array(keys[moved])], ["a", "b"])

    def links(placed, name):
        """Compare the texts of all sets ``(id, key, lead, low, high)`` that have the same place."""
        places = written(placed.groupBy("id", "key").agg(F.collect_list(F.struct(*place)).alias("places")),
                         f"places_{name}")
        # A few million places fit every task; beyond that the texts are shuffled to meet them.
        if (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_MEMBERS:
            places = F.broadcast(places)
        texts = (docs.join(places, "id")
                 .select("key", "text", F.explode("places").alias("p")).select("key", "text", "p.*"))
        return written(texts.repartition(*place).sortWithinPartitions(*place)
                       .mapInArrow(compare, "a long, b long"), f"links_{name}")

    def blocks(grams, sets):
        return F.ceil(F.greatest(grams / block_grams, sets / block_sets)).cast("int")

    # Each set first goes to its least lead only, where most copies of a text meet, and there to
    # one block. Four sets of the group go to all its blocks and connect what is alike in them.
    spread = F.xxhash64("key")
    least_lead = members.groupBy("key").agg(F.min("lead").alias("lead"))
    first = written(members.join(least_lead, ["key", "lead"]), "first_members")
    groups = (first.groupBy("lead")
              .agg(F.count("*").alias("sets"), blocks(F.sum("size"), F.count("*")).alias("blocks"),
                   F.array(F.min("key"), F.max("key"), F.min_by("key", spread), F.max_by("key", spread)).alias("everywhere"))
              .filter("sets > 1"))
    block = F.when(F.expr("array_contains(everywhere, key)"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(spread, F.col("blocks")).cast("int")))
    placed = first.join(groups, "lead").select("id", "key", "lead", F.explode(block).alias("low"))
    edges = links(placed.withColumn("high", F.col("low")), "first")

    # Groups whose sets are connected by then can add nothing. In all others, the sets outside the
    # largest component are compared with every set; blocks from ``inner`` on hold those.
    joined = components(edges).withColumnRenamed("node", "key")
    rest = written(members.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key")),
                   "other_members")
    groups = (rest.groupBy("lead", "component").agg(F.count("*").alias("sets"), F.sum("size").alias("grams"))
              .groupBy("lead").agg(F.max(F.struct("sets", "grams", "component")).alias("main"),
                                   F.sum("sets").alias("sets"), F.sum("grams").alias("grams"))
              .filter("sets > main.sets")
              .select("lead", F.col("main.component").alias("main"), blocks(F.col("main.grams"), F.col("main.sets")).alias("inner"),
                      blocks(F.col("grams") - F.col("main.grams"), F.col("sets") - F.col("main.sets")).alias("outer")))
    last = F.col("inner") + F.col("outer") - 1
    placed = (rest.join(groups, "lead").withColumn("is_main", F.col("component") == F.col("main"))
              .withColumn("block", F.when(F.col("is_main"), F.pmod(spread, F.col("inner")))
                          .otherwise(F.col("inner") + F.pmod(spread, F.col("outer"))).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.when(F.col("is_main"), F.col("inner")).otherwise(0), last)))
              .filter("block <> other")
              .select("id", "key", "lead", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    reached = components(edges.union(links(placed, "other")))
    return sets, distinct, reached
