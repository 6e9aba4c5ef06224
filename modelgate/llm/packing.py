"""Packing of documents into training sequences of fixed length.

Documents are placed by best fit, largest first: each goes to the sequence with
the least room that still holds it and has no conflict. A sequence carries two
bitmaps, of the sources and of the duplicate clusters it already contains; a
document that shares a bit with either goes to the next larger room instead. So
no sequence has two documents of one source or two copies of one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelgate.llm.grouped import sorted_groups
from modelgate.llm.ngram_join import connected_sets, gram_sets, set_keys
from modelgate.llm.text_arrays import word_pieces

SHARD_DOCUMENTS = 20_000
_LOOK = 64


class _Bins:
    """Open sequences in order of room, with their bitmaps."""

    def __init__(self, most: int):
        self.room, self.number = np.zeros(most, np.int64), np.zeros(most, np.int64)
        self.sources, self.clusters = np.zeros(most, np.uint64), np.zeros(most, np.uint64)
        self.open = 0

    def _columns(self):
        return self.room, self.number, self.sources, self.clusters

    def tightest(self, size: int, source: np.uint64, cluster: np.uint64) -> int:
        """Place of the compatible sequence with the least room for ``size``, or -1."""
        at, look = int(np.searchsorted(self.room[:self.open], size)), _LOOK
        while at < self.open:
            end = min(at + look, self.open)
            free = ((self.sources[at:end] & source) | (self.clusters[at:end] & cluster)) == 0
            first = int(free.argmax())
            if free[first]:
                return at + first
            at, look = end, look * 4
        return -1

    def put(self, at: int, values: tuple) -> None:
        """Move the sequence at ``at`` to where its new, smaller room belongs."""
        to = int(np.searchsorted(self.room[:at], values[0]))
        for column, value in zip(self._columns(), values):
            column[to + 1:at + 1] = column[to:at].copy()
            column[to] = value

    def add(self, values: tuple) -> None:
        self.open += 1
        self.put(self.open - 1, values)


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray,
             capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, for sizes from 1 to ``capacity``, largest first."""
    bins = _Bins(len(sizes) + 1)
    number, offset, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    source_bits = np.left_shift(np.uint64(1), sources.view(np.uint64) % np.uint64(64))
    cluster_bits = np.left_shift(np.uint64(1), clusters.view(np.uint64) % np.uint64(64))
    for i in np.argsort(-sizes, kind="stable"):
        size, source, cluster = int(sizes[i]), source_bits[i], cluster_bits[i]
        at = bins.tightest(size, source, cluster)
        if at < 0:
            number[i] = used
            bins.add((capacity - size, used, source, cluster))
            used += 1
        else:
            room = int(bins.room[at])
            number[i], offset[i] = bins.number[at], capacity - room
            bins.put(at, (room - size, bins.number[at], bins.sources[at] | source, bins.clusters[at] | cluster))
    return number, offset, used


def pack_documents(documents: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", n: int = 5, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Place every word of every document in a sequence of at most ``capacity`` words.

    Returns one row per piece: the id, ``first_word`` and ``n_words`` of the piece,
    ``sequence`` and ``offset`` (the words before it there). A longer document fills
    sequences of its own, and its last piece is packed with others. Null and empty
    texts have no row. Repeated rows are packed separately, a null source counts as
    a source, and other columns are ignored.

    Copies are texts that links of similar sets of ``n``-word sequences connect, as in
    ``ngram_join.similar_sets``. The bitmaps have 64 bits, so unrelated documents are
    kept apart now and then, but conflicting ones never meet. Documents are packed in
    shards of about ``shard_documents`` chosen by id.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(source_col).alias("source"),
                            F.col(text_col).alias("text"))
    shards = max(1, round(documents.count() / shard_documents))
    id_type = docs.schema["id"].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            for rows, words in word_pieces(batch["text"]):
                counts, cluster = words.counts, set_keys(*gram_sets(words, n))
                own = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [own["id"], own["source"], pa.array(counts.astype(np.int64)), pa.array(cluster)],
                    ["id", "source", "size", "cluster"])

    def pack(batches):
        for group in sorted_groups(batches, ["shard"]):
            sizes = group["size"].to_numpy()
            full, rest = sizes // capacity, sizes % capacity
            part = np.flatnonzero(rest)
            number, offset, used = best_fit(rest[part], group["source"].to_numpy()[part],
                                            group["cluster"].to_numpy()[part], capacity)
            whole = np.repeat(np.arange(len(sizes)), full)
            piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
            row = np.concatenate([part, whole])
            sequence = np.concatenate([number, used + np.arange(len(whole))]) + (int(group["shard"][0].as_py()) << 40)
            columns = [
                group["id"].take(pa.array(row)).combine_chunks(),
                pa.array(np.concatenate([full[part], piece]) * capacity),
                pa.array(np.concatenate([rest[part], np.full(len(whole), capacity)])),
                pa.array(sequence), pa.array(np.concatenate([offset, np.zeros(len(whole), np.int64)]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "first_word", "n_words", "sequence", "offset"])

    _, _, copies = connected_sets(documents, id_col, text_col, n)
    sized = (docs.mapInArrow(measure, f"id {id_type}, source long, size long, cluster long").filter("size > 0")
             .join(copies.withColumnRenamed("node", "cluster"), "cluster", "left")
             .select("id", "source", "size", F.coalesce("component", "cluster").alias("cluster"))
             .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))))
    return (sized.repartition("shard").sortWithinPartitions("shard", "id", "size", "cluster")
            .mapInArrow(pack, f"id {id_type}, first_word long, n_words long, sequence long, offset long")
            .withColumnRenamed("id", id_col))
