import random

from pyspark.sql import functions as F

import corpus_pipeline
from modelgate.sources.tables import read_table


def test_every_stage_keeps_the_columns_of_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = corpus_pipeline.written(stage(spark, docs, odd), "stage")
        assert docs.count() > 800, name


def test_language_stage_drops_random_letters_and_languages_without_a_name(spark, sf001):
    pick = random.Random(3)
    # Made up for the test: strings of random letters, and one language whose texts carry no name.
    noise = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(60)) for _ in range(40)]
    docs = read_table(spark, sf001, "documents").withColumn("lang_pred", F.lit("mine"))
    unnamed = F.col("lang") == "de"
    made = spark.createDataFrame([(10 ** 6 + i, t) for i, t in enumerate(noise)], "doc_id long, text string")
    table = docs.withColumn("lang", F.when(~unnamed, F.col("lang"))).unionByName(made, allowMissingColumns=True)
    kept = corpus_pipeline.drop_unknown_languages(spark, table, sf001)
    assert kept.columns == docs.columns and {r[0] for r in kept.select("lang_pred").distinct().collect()} == {"mine"}
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    clean = {r.doc_id for r in docs.filter(~unnamed & F.rlike("text", F.lit(r"\p{L}"))).collect()}
    foreign = {r.doc_id for r in docs.filter(unnamed).collect()}
    assert clean <= ids and not ids & {10 ** 6 + i for i in range(40)} and len(ids & foreign) < len(foreign) / 10


def test_language_stage_with_an_empty_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    assert corpus_pipeline.drop_unknown_languages(spark, docs, sf001).count() == 0
