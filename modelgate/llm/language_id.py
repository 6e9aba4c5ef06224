"""Language identification with one Bloom filter for all languages.

Each cell of the filter holds one bit per language, so looking an n-gram up
returns every language that contains it. A text is given the language that
contains most of its n-grams, after taking off the share that the filter would
report for unknown ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelgate.llm.tables import written
from modelgate.llm.text_arrays import byte_pieces, mix

CELL_BITS = 22
SAMPLE = 2000        # training texts of each language
LENGTHS = (3, 5)     # bytes of an n-gram
TYPICAL = 0.3        # of the highest frequency in any language, to count as contained
UNKNOWN = "und"
# Letters in lower case; bytes of other alphabets as they are; everything else a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _grams(texts: pa.Array):
    """N-gram values of a text column a piece at a time: (rows, values, row of each value)."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", "")
    for rows, data, offsets in byte_pieces(padded):
        raw = data.tobytes().translate(_LETTERS)
        eights = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
        letters = np.frombuffer(raw, np.uint8) != 32
        row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        left = offsets[1:][row_of] - np.arange(len(raw))
        for n in LENGTHS:
            # An n-gram has a letter in its first two bytes, so runs of blanks count once.
            at = np.flatnonzero((left >= n) & (letters | np.append(letters[1:], False)))
            yield rows, mix(eights[at] << np.uint64(64 - 8 * n), n), row_of[at]


def _cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << CELL_BITS) - 1)
    return (values & mask).astype(np.int64), ((values >> np.uint64(32)) & mask).astype(np.int64)


def learn_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages by number of training texts, and the filter: a row of language bits for each cell.

    Learns from at most ``sample`` texts of each language, chosen by a hash of
    their ids. An n-gram is contained in a language when it is about as frequent
    there as in the language that uses it most.
    """
    known = documents.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    known = known.filter("lang is not null and text is not null")
    # Ids are counted by range of their hash, so that only the ranges that fill the sample are sorted.
    ids = known.select("id", "lang", F.xxhash64("id").alias("hash")).withColumn("range", F.shiftright("hash", 52))
    upwards = Window.partitionBy("lang").orderBy("range")
    ranges = (ids.groupBy("lang", "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(upwards) - F.col("n")).filter(F.col("before") < sample)
              .groupBy("lang").agg(F.max("range").alias("last")))
    order = Window.partitionBy("lang").orderBy("hash", "id")
    chosen = written(ids.join(F.broadcast(ranges), "lang").filter("range <= last").withColumn("place", F.row_number().over(order))
                     .filter(F.col("place") <= sample).select("id", "lang"), "training_ids")
    languages = [r.lang for r in chosen.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    place_of = {lang: i for i, lang in enumerate(languages)}

    def count(batches):
        for batch in batches:
            langs = np.array([place_of[x] for x in batch["lang"].to_pylist()], np.int64)
            for rows, values, row_of in _grams(batch["text"]):
                own = langs[rows][row_of]
                for lang in np.unique(own):
                    grams, times = np.unique(values[own == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)), pa.array(np.full(len(grams), lang, np.int32)),
                         pa.array(times.astype(np.int64))], ["gram", "lang", "n"])

    counts = written(known.select("id", "text").join(chosen.dropDuplicates(["id"]), "id").select("lang", "text")
                     .mapInArrow(count, "gram long, lang int, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")),
                     "grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = counts.join(totals, "lang").select("gram", "lang", "n", (F.col("n") / F.col("total")).alias("share"))
    top = F.max("share").over(Window.partitionBy("gram"))
    contained = share.withColumn("top", top).filter((F.col("share") >= TYPICAL * F.col("top")) & (F.col("n") > 1))
    bits = np.zeros((1 << CELL_BITS, (len(languages) + 7) // 8 or 1), np.uint8)
    table = contained.select("gram", "lang").toArrow()
    lang = table["lang"].to_numpy()
    for cells in _cells(table["gram"].to_numpy().view(np.uint64)):
        np.bitwise_or.at(bits, (cells, lang >> 3), np.left_shift(1, lang & 7).astype(np.uint8))
    return languages, bits


def identify(documents: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known`` (both 0 to 1) to every document.

    Only rows that meet ``learn_from`` and have a language are learned from. The
    score is the language's part of all languages' shares of the text's n-grams. A
    text that is null or has no letter is ``und`` with score 0; so is every text when
    there is nothing to learn from. Texts with no known n-gram get the commonest
    language with score 0. All columns and repeated rows are kept.
    """
    languages, bits = learn_languages(documents.filter(learn_from), text_col, lang_col, id_col)
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(bits)
    every = np.unpackbits(bits, axis=1, bitorder="little")[:, :len(languages)].mean(axis=0) ** 2

    def predict(batches):
        for batch in batches:
            hits = np.zeros((batch.num_rows, len(languages)))
            total = np.zeros(batch.num_rows)
            for rows, values, row_of in _grams(batch["text"]):
                first, second = _cells(values)
                found = np.unpackbits(shared.value[first] & shared.value[second], axis=1, bitorder="little")
                n = rows.stop - rows.start
                total[rows] += np.bincount(row_of, minlength=n)
                for lang in range(len(languages)):
                    hits[rows, lang] += np.bincount(row_of, found[:, lang], n)
            share = np.maximum(hits / np.maximum(total, 1)[:, None] - every, 0) / (1 - every)
            best = share.argmax(axis=1)
            score = share[np.arange(len(best)), best] / np.maximum(share.sum(axis=1), 1e-12)
            known = share[np.arange(len(best)), best]
            names = pa.array(languages, pa.string()).take(pa.array(best))
            made = [pc.if_else(batch["has_letter"], names, UNKNOWN), *(pc.if_else(batch["has_letter"], pa.array(x), 0.0) for x in (score, known))]
            yield pa.RecordBatch.from_arrays([batch["row"], *made], ["row", "lang_pred", "score", "known"])

    has_letter = F.coalesce(F.rlike(F.col(text_col), F.lit(r"\p{L}")), F.lit(False))
    if not languages:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "known": F.lit(0.0)})
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score", "known")]).alias("row"),
                            F.col(text_col).alias("text"), has_letter.alias("has_letter"))
    schema = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("known", "double")
    return rows.mapInArrow(predict, schema).select("row.*", "lang_pred", "score", "known")
