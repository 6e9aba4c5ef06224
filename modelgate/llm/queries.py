"""The operators applied to whole tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelgate.llm import (
    binary_search, language_id, line_quality, ngram_join, packing, page_text, source_mixing, substring_dedup, url_filter,
    vector_search, whitening)
from modelgate.sources.tables import read_table


URL_RULES = [
    url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from every document."""
    return source_mixing.mix_sources(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in training sequences of 2048 words."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def nearest_sign_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding by Hamming distance."""
    codes = binary_search.sign_codes(read_table(spark, root, "embeddings"))
    return binary_search.nearest_codes(codes, F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.extract_pages(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models must not learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    apart = held_out("doc_id", 4, 2)
    found = language_id.identify(documents, ~apart)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 3, 1)
    scores = line_quality.document_quality(documents, read_table(spark, root, "labels"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: 5-word shingles, similarity 0.8 or more."""
    return ngram_join.similar_sets(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a passage of 20 words seen earlier, and a digest
    of the words that stay."""
    kept = substring_dedup.remove_repeats(read_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x09-\x0D\x20]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 main components of every embedding, each with unit variance."""
    white = whitening.whiten(read_table(spark, root, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
