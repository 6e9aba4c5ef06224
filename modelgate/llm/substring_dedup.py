"""Removal of long word sequences that occurred earlier in a corpus.

A window is a fixed number of consecutive words. A count-min sketch over the
corpus first overestimates how often each window occurs; only windows that may
be repeated are then grouped exactly, so none is lost.

To keep the sketch small, a window is counted by the smallest hash among the
half-length word sequences inside it. Equal windows have the same one, and
neighbouring windows mostly share theirs, so about one position in six is
counted and the estimate for a window is still never too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelgate.llm.repeat_sketch import sketch_repeats
from modelgate.llm.tables import written
from modelgate.llm.text_arrays import Words, gram_hashes, gram_positions, mix, word_pieces

_MARK_BITS = 32            # window starts kept in one mark
_COMPARED = 1 << 20        # windows compared within a task at a time


def _anchors(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the text of each, its smallest inner hash, and the hashes to count."""
    position, text = gram_positions(first, n)
    half = max(1, n // 2)
    inner = gram_hashes(hashes, half)
    span = n - half + 1
    if not len(position):
        return position, text, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    least = inner[position]
    for i in range(1, span):
        np.minimum(least, inner[position + i], out=least)
    chosen = np.zeros(len(inner), bool)
    for i in range(span):
        at = position + i
        chosen[at[inner[at] == least]] = True
    return position, text, least, inner[chosen]


def _marks(ids: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window starts as marks: the number of a run of 32 positions above a bit for each start."""
    order = np.lexsort((position, ids))
    ids, position = ids[order], position[order]
    block = position // _MARK_BITS
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (block[1:] != block[:-1])]))
    bits = np.bitwise_or.reduceat(np.left_shift(1, position % _MARK_BITS), new)
    return ids[new], (block[new] << _MARK_BITS) | bits


def _candidates(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Rows for the exact grouping: of equal windows in one task only the earliest is compared
    further. The later ones are certain repeats and travel together, as ``known`` marks."""
    key, check, ids, position = (np.concatenate(c) for c in zip(*held))
    order = np.lexsort((position, ids, check, key))
    key, check, ids, position = key[order], check[order], ids[order], position[order]
    same = np.zeros(len(key), bool)
    same[1:] = (key[1:] == key[:-1]) & (check[1:] == check[:-1])
    start = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
    later = same & ((ids != ids[start]) | (position != position[start]))
    alone = ~later
    at = (position[alone] // _MARK_BITS << _MARK_BITS) | np.left_shift(1, position[alone] % _MARK_BITS)
    rows = [(key[alone].view(np.int64), check[alone], ids[alone], at, np.zeros(len(at), bool))]
    if later.any():
        known_ids, marks = _marks(ids[later], position[later])
        spread = mix(known_ids.astype(np.uint64) + mix(marks.astype(np.uint64))).view(np.int64)
        rows.append((spread, np.zeros(len(marks), np.int32), known_ids, marks, np.ones(len(marks), bool)))
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["key", "check", "id", "at", "known"])


def _cut(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the blanks that follow each of them."""
    until = np.minimum(np.append(words.starts[1:], len(words.data)),
                       words.offsets[1:][np.repeat(np.arange(len(words.counts)), words.counts)])
    change = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(change, words.starts[removed], 1)
    np.add.at(change, until[removed], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    return pa.LargeStringArray.from_buffers(
        len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept])).cast(pa.string())


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   n: int = 20) -> DataFrame:
    """Cut every word that is covered by a window of ``n`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. All windows are judged on the texts as given. Returns, for each
    row, the id, ``n_words``, ``n_removed`` and ``text``: what is left, with its
    own line breaks. A text without repeats comes back unchanged, a null text as
    an empty one with no words.

    ``id_col`` holds integers. Rows without an id are returned as they are and
    compared with nothing; rows with the same id are taken for the same document.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def counted(batch):
        for _, words in word_pieces(batch["text"].filter(pc.is_valid(batch["id"]))):
            yield _anchors(words.hashes(), words.first, n)[3]

    sketch = sketch_repeats(docs, counted)

    def repeated(batches):
        held, count = [], 0
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["id"]))
            ids = batch["id"].to_numpy()
            for rows, words in word_pieces(batch["text"]):
                hashes = words.hashes()
                position, text, least, _ = _anchors(hashes, words.first, n)
                found = np.flatnonzero(sketch.maybe_repeated(least))
                position, text = position[found], text[found]
                held.append((gram_hashes(hashes, n)[position],
                             (gram_hashes(hashes, n, 1)[position] >> np.uint64(33)).astype(np.int32),
                             ids[rows][text], position - words.first[text]))
                count += len(found)
                if count >= _COMPARED:
                    yield from _candidates(held)
                    held, count = [], 0
        if count:
            yield from _candidates(held)

    windows = docs.mapInArrow(repeated, "key long, check int, id long, at long, known boolean")
    earliest = Window.partitionBy("key", "check").orderBy("id", "at")
    later = (windows.withColumn("place", F.rank().over(earliest)).filter("known or place > 1")
             .groupBy("id", F.shiftright("at", _MARK_BITS).alias("block"))
             .agg(F.bit_or(F.col("at").bitwiseAND((1 << _MARK_BITS) - 1)).alias("bits")))
    marks = written(later, "marks").groupBy("id").agg(F.collect_list(F.struct("block", "bits")).alias("marks"))

    def cut(batches):
        for batch in batches:
            marks = batch["marks"]
            row_of = pc.list_parent_indices(marks).to_numpy()
            flat = marks.flatten()
            block, bits = flat.field("block").to_numpy(), flat.field("bits").to_numpy()
            which, bit = np.nonzero((bits[:, None] >> np.arange(_MARK_BITS)) & 1)
            row_of, start = row_of[which], block[which] * _MARK_BITS + bit
            order = np.argsort(row_of, kind="stable")
            row_of, start = row_of[order], start[order]
            for rows, words in word_pieces(batch["text"]):
                lo, hi = np.searchsorted(row_of, [rows.start, rows.stop])
                begin = words.first[row_of[lo:hi] - rows.start] + start[lo:hi]
                cover = np.zeros(len(words.starts) + n + 1, np.int32)
                np.add.at(cover, begin, 1)
                np.add.at(cover, begin + n, -1)
                removed = np.cumsum(cover)[:len(words.starts)] > 0
                total = np.concatenate([[0], np.cumsum(removed)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][rows.start:rows.stop], pa.array(words.counts.astype(np.int64)),
                     pa.array(np.diff(total).astype(np.int64)), _cut(words, removed)],
                    ["id", "n_words", "n_removed", "text"])

    return (docs.join(marks, "id", "left").select("id", "text", "marks")
            .mapInArrow(cut, "id long, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))
