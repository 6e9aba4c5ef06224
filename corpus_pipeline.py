"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the columns of ``documents``; the last one returns the places of all
documents in training sequences. Between stages the documents are written as
Parquet and read again, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelgate.llm import language_id, ngram_join, packing, source_mixing, substring_dedup
from modelgate.llm.tables import written
from modelgate.sources.tables import read_table


# Of a text's n-grams that its language has to contain. Texts of a language that was learned
# have over half, those of others about 0.4 at most and random letters under 0.2.
LEAST_KNOWN = 0.45


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus names.

    Random letters and texts without a letter go, and so do the few texts that mix several
    languages so evenly that none of them accounts for ``LEAST_KNOWN`` of the text.
    """
    used = ["doc_id", "text", "lang"]
    # Other columns travel as one, so that none clashes with the names that identification adds.
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("others")
    known = language_id.identify(docs.select(*used, others), F.lit(True))
    kept = known.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("known") >= LEAST_KNOWN))
    return kept.select(*[c if c in used else F.col("others")[c].alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    classes = ngram_join.similar_sets(docs)
    return docs.join(classes.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has; documents left empty go."""
    kept = substring_dedup.remove_repeats(docs).filter("n_words > n_removed")
    return (docs.drop("text", "n_chars").join(kept.select("doc_id", "text"), "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source as often as its weight asks for."""
    mixed = source_mixing.mixed_texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 words."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", drop_unknown_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
