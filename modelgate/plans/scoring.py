"""Batch scoring and evaluation with stored models.

The deployed demo model scores the labelled samples, complete wide rows and
archive images; every stored version is evaluated on the test samples; and
the holdout gate decides which candidates replace their deployed versions.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.images import IMAGE_WIDTH, image_body_pattern, pack_array, parse_image
from ..functions.linear import LinearModel, fixed_model_prediction
from ..operators import gate, registry as reg
from ..operators.metrics import confusion_counts, macro_precision, per_class_metrics
from ..operators.models import confusion_by_model, model_versions
from ..operators.registry_store import ModelRegistry
from ..session import run_dir
from ..sources.archives import chunk_status, expand_chunks, read_npz_archives
from ..sources.csv_files import EXACT_READ, EXACT_TEXT
from ..sources.tables import read_table
from .samples import (SQL_CURRENT, SQL_DEMO_MODEL, deployed_model, labelled_rows,
                      parsed_samples, sql_parse, sql_predict)


def batch_score_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every sample with a valid image, scored by the deployed demo model."""
    model = deployed_model(spark, root)
    pred = fixed_model_prediction("features", model)
    return (parsed_samples(spark, root).filter(F.col("features").isNotNull())
            .select("sample_id", "dataset", "label", pred.alias("prediction"))
            .withColumn("correct", F.col("label") == F.col("prediction")))


BATCH_SCORE_SAMPLES_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DEMO_MODEL},
s AS (SELECT *, {sql_parse('img')} AS x FROM digit_samples)
SELECT sample_id, dataset, label, {sql_predict('s.x')} AS prediction,
       label = {sql_predict('s.x')} AS correct
FROM s, m WHERE s.x IS NOT NULL
"""


def _deployed_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    model = deployed_model(spark, root)
    return (labelled_rows(spark, root, "test")
            .select("label", fixed_model_prediction("features", model).alias("prediction")))


def confusion_matrix_deployed(spark: SparkSession, root: str) -> DataFrame:
    """Test samples counted by true and predicted label for the deployed demo model."""
    return confusion_counts(_deployed_test_predictions(spark, root))


_TEST_PREDICTIONS_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DEMO_MODEL},
s AS (SELECT *, {sql_parse('img')} AS x FROM digit_samples
      WHERE dataset = 'test' AND label IS NOT NULL),
p AS (SELECT label, {sql_predict('s.x')} AS prediction FROM s, m WHERE s.x IS NOT NULL)
"""

CONFUSION_MATRIX_DEPLOYED_SQL = _TEST_PREDICTIONS_SQL + """
SELECT label, prediction, count(*) AS n_rows FROM p GROUP BY ALL
"""


def per_class_metrics_deployed(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and support per class of the deployed demo model on the test samples."""
    counts = confusion_counts(_deployed_test_predictions(spark, root))
    return per_class_metrics(counts).select("cls", "support", "predicted", "precision", "recall")


PER_CLASS_METRICS_DEPLOYED_SQL = _TEST_PREDICTIONS_SQL + """
, c AS (SELECT label AS cls FROM p UNION SELECT prediction FROM p)
SELECT cls,
       (SELECT count(*) FROM p WHERE label = cls) AS support,
       (SELECT count(*) FROM p WHERE prediction = cls) AS predicted,
       coalesce((SELECT count(*) FILTER (WHERE label = cls) / nullif(count(*), 0)
                 FROM p WHERE prediction = cls), 0.0) AS precision,
       (SELECT count(*) FILTER (WHERE prediction = cls) / nullif(count(*), 0)
        FROM p WHERE label = cls) AS recall
FROM c
"""


def register_predict_function(spark: SparkSession, name: str, model: LinearModel) -> None:
    """Make ``model`` callable from SQL as ``name(label FLOAT, img STRING) -> FLOAT``.

    ``label`` is accepted and ignored. ``img`` is parsed strictly; an invalid
    image raises an error. Each Arrow batch is parsed and scored with one
    matrix product.
    """
    weights, intercepts = model.weights, model.intercepts
    classes = np.asarray(model.classes, dtype=np.float32)
    pattern = re.compile(image_body_pattern(model.n_features))

    @F.pandas_udf("float")
    def predict(label: pd.Series, img: pd.Series) -> pd.Series:
        bad = [v for v in img if v is None or not pattern.fullmatch(v)]
        if bad:
            raise ValueError(f"invalid image: {bad[0]!r}")
        if img.empty:
            return pd.Series([], dtype=np.float32)
        x = np.array([np.array(v.split(" "), dtype=np.float64) for v in img])
        return pd.Series(classes[np.argmax(x @ weights.T + intercepts, axis=1)])

    spark.udf.register(name, predict)


def sql_predict_function(spark: SparkSession, root: str, name: str = "mypred") -> DataFrame:
    """Register the deployed demo model as a SQL function and apply it to every valid sample."""
    register_predict_function(spark, name, deployed_model(spark, root))
    samples = read_table(spark, root, "digit_samples")
    valid = samples.filter(parse_image("img").isNotNull())
    return valid.select("sample_id",
                        F.call_function(name, F.lit(None).cast("float"), F.col("img")).alias("prediction"))


SQL_PREDICT_FUNCTION_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DEMO_MODEL},
s AS (SELECT *, {sql_parse('img')} AS x FROM digit_samples)
SELECT sample_id, CAST({sql_predict('s.x')} AS FLOAT) AS prediction FROM s, m WHERE s.x IS NOT NULL
"""


def score_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete wide rows scored by the deployed demo model."""
    model = deployed_model(spark, root)
    cells = [F.col(f"c{i}") for i in range(1, IMAGE_WIDTH + 1)]
    complete = F.lit(True)
    for c in cells:
        complete = complete & c.isNotNull()
    rows = (read_table(spark, root, "wide_rows").filter(complete)
            .select("row_id", F.col("c0").alias("label"),
                    F.array(*[c.cast("double") for c in cells]).alias("features")))
    return (rows.select("row_id", "label", fixed_model_prediction("features", model).alias("prediction"))
            .withColumn("correct", F.col("label") == F.col("prediction")))


SCORE_WIDE_ROWS_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DEMO_MODEL},
w AS (SELECT row_id, c0 AS label, [{', '.join(f'CAST(c{i} AS DOUBLE)' for i in range(1, 65))}] AS x
      FROM wide_rows WHERE {' AND '.join(f'c{i} IS NOT NULL' for i in range(1, 65))})
SELECT row_id, label, {sql_predict('w.x')} AS prediction, label = {sql_predict('w.x')} AS correct
FROM w, m
"""


def _archive_images(spark: SparkSession, root: str) -> DataFrame:
    return (expand_chunks(read_table(spark, root, "array_chunks"))
            .withColumn("features", F.col("pixels").cast("array<double>")))


def score_archive_images(spark: SparkSession, root: str) -> DataFrame:
    """Every image of the consistent archive chunks scored by the deployed demo model."""
    model = deployed_model(spark, root)
    return _archive_images(spark, root).select(
        "chunk_id", "pos", "label", fixed_model_prediction("features", model).alias("prediction"))


_ARCHIVE_SQL = """
a AS (SELECT c.chunk_id, c.file_name, c.array_key, p.pos - 1 AS pos, c.labels[p.pos] AS label,
             list_transform(c.images[(p.pos - 1) * c.height * c.width + 1 :
                                     p.pos * c.height * c.width], lambda v: CAST(v AS DOUBLE)) AS x
      FROM array_chunks c, LATERAL (SELECT unnest(range(1, c.n_images + 1)) AS pos) p
      WHERE len(c.labels) = c.n_images AND len(c.images) = c.n_images * c.height * c.width)
"""

SCORE_ARCHIVE_IMAGES_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DEMO_MODEL}, {_ARCHIVE_SQL}
SELECT chunk_id, CAST(pos AS INT) AS pos, CAST(label AS INT) AS label, {sql_predict('a.x')} AS prediction
FROM a, m
"""


def evaluate_deployed_on_archives(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro precision of the deployed demo model on each archive's test arrays."""
    model = deployed_model(spark, root)
    scored = (_archive_images(spark, root).filter(F.col("array_key") == "x_test")
              .select("file_name", F.col("label").cast("bigint").alias("label"),
                      fixed_model_prediction("features", model).alias("prediction")))
    metrics = macro_precision(confusion_counts(scored, by=["file_name"]), by=["file_name"])
    return metrics.select("file_name", F.col("n_rows").alias("n_images"), "accuracy", "macro_precision")


def sql_macro(pred_cte: str, by: str) -> str:
    """DuckDB CTEs ending in ``r(by, n, accuracy, macro_precision)`` over (by, label, prediction)."""
    return f"""
cls AS (SELECT {by}, label AS c FROM {pred_cte} UNION SELECT {by}, prediction FROM {pred_cte}),
prec AS (SELECT cls.{by}, cls.c,
                coalesce((SELECT count(*) FILTER (WHERE p.label = cls.c) / nullif(count(*), 0)
                          FROM {pred_cte} p WHERE p.{by} = cls.{by} AND p.prediction = cls.c), 0.0) AS pr
         FROM cls),
r AS (SELECT {by}, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
             (SELECT avg(pr) FROM prec WHERE prec.{by} = t.{by}) AS macro_precision
      FROM {pred_cte} t GROUP BY {by})
"""


EVALUATE_DEPLOYED_ON_ARCHIVES_SQL = f"""
WITH {SQL_CURRENT}, {SQL_DEMO_MODEL}, {_ARCHIVE_SQL},
p AS (SELECT file_name, label, {sql_predict('a.x')} AS prediction FROM a, m WHERE array_key = 'x_test'),
{sql_macro('p', 'file_name')}
SELECT file_name, n AS n_images, accuracy, macro_precision FROM r
"""


def holdout_precision_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision and accuracy of every stored model version on the test samples."""
    counts = confusion_by_model(spark, labelled_rows(spark, root, "test"),
                                read_table(spark, root, "model_store"))
    return (macro_precision(counts, by=["model_name", "version"])
            .select("model_name", "version", "macro_precision", "accuracy", "n_rows"))


HOLDOUT_PRECISION_BY_VERSION_SQL = f"""
WITH s AS (SELECT label, {sql_parse('img')} AS x FROM digit_samples
           WHERE dataset = 'test' AND label IS NOT NULL),
p AS (SELECT m.model_name || '#' || m.version AS key, label, {sql_predict('s.x')} AS prediction
      FROM s, model_store m WHERE s.x IS NOT NULL),
{sql_macro('p', 'key')}
SELECT m.model_name, m.version, r.macro_precision, r.accuracy, r.n AS n_rows
FROM model_store m JOIN r ON r.key = m.model_name || '#' || m.version
"""


def open_registry(spark: SparkSession, root: str, path: str | None = None) -> ModelRegistry:
    """A registry whose base is the tables under ``root`` and whose appends go to ``path``."""
    return ModelRegistry(spark, path or run_dir(spark, "registry"),
                         read_table(spark, root, "stage_log"), read_table(spark, root, "model_store"),
                         read_table(spark, root, "validation_lines"))


def holdout_decisions(spark: SparkSession, root: str, margin: float = 0.5,
                      registry: ModelRegistry | None = None, only: DataFrame | None = None) -> DataFrame:
    """Gate decisions of every model with a candidate, scored on the test samples.

    Only the candidate and deployed versions are evaluated, once each; their
    scores are kept, since both sides of a comparison read them. With ``registry``, versions registered there count too. ``only``
    (``model_name, version``) leaves out other candidates.
    """
    registry = registry or open_registry(spark, root)
    log, store = registry.log_at_registration(), registry.model_store()
    candidates = model_versions(log, reg.GENERATED)
    if only is not None:
        candidates = candidates.join(only, ["model_name", "version"], "left_semi")
    deployed = model_versions(log, reg.DEPLOYED).withColumnRenamed("version", "deployed_version")
    pairs = candidates.join(deployed, "model_name", "left")
    needed = (pairs.select("model_name", "version")
              .unionByName(pairs.filter(F.col("deployed_version").isNotNull())
                           .select("model_name", F.col("deployed_version").alias("version")))
              .distinct())
    # Versions are only scored when a deployed version exists to compare with.
    needed = needed.join(pairs.filter(F.col("deployed_version").isNotNull()).select("model_name"),
                         "model_name", "left_semi")
    scores = macro_precision(
        confusion_by_model(spark, labelled_rows(spark, root, "test"),
                           store.join(needed, ["model_name", "version"], "left_semi")),
        by=["model_name", "version"]).select("model_name", "version", "macro_precision").persist()
    cand = scores.withColumnRenamed("macro_precision", "candidate_score")
    dep = scores.select("model_name", F.col("version").alias("deployed_version"),
                        F.col("macro_precision").alias("deployed_score"))
    out = (pairs.join(cand, ["model_name", "version"], "left")
           .join(dep, ["model_name", "deployed_version"], "left"))
    return out.select("model_name", "version", "deployed_version",
                      F.when(F.col("deployed_version").isNotNull(), F.col("deployed_score")).alias("deployed_score"),
                      F.when(F.col("deployed_version").isNotNull(), F.col("candidate_score")).alias("candidate_score"),
                      gate.gate_decision("deployed_version", "deployed_score", "candidate_score", margin)
                      .alias("decision"))


SQL_HOLDOUT_DECISIONS = f"""
WITH {SQL_CURRENT},
s AS (SELECT label, {sql_parse('img')} AS x FROM digit_samples WHERE dataset = 'test' AND label IS NOT NULL),
p AS (SELECT m.model_name || '#' || m.version AS key, label, {sql_predict('s.x')} AS prediction
      FROM s, model_store m WHERE s.x IS NOT NULL
        AND m.model_name || '#' || m.version IN (
              SELECT g.model_name || '#' || g.version FROM generated g JOIN deployed USING (model_name)
              UNION SELECT model_name || '#' || version FROM deployed)),
{sql_macro('p', 'key')},
dec AS (
  SELECT g.model_name, g.version, d.version AS deployed_version,
         CASE WHEN d.version IS NOT NULL THEN (SELECT macro_precision FROM r
              WHERE r.key = d.model_name || '#' || d.version) END AS deployed_score,
         CASE WHEN d.version IS NOT NULL THEN (SELECT macro_precision FROM r
              WHERE r.key = g.model_name || '#' || g.version) END AS candidate_score
  FROM generated g LEFT JOIN deployed d USING (model_name)),
decisions AS (
  SELECT *, CASE WHEN deployed_version IS NULL THEN 'bootstrap'
                 WHEN candidate_score >= deployed_score - CAST(0.5 AS DOUBLE)
                      AND NOT isnan(candidate_score) AND NOT isnan(deployed_score) THEN 'promote'
                 ELSE 'reject' END AS decision
  FROM dec)
"""

VALIDATE_AND_PROMOTE_HOLDOUT_SQL = SQL_HOLDOUT_DECISIONS + """
SELECT model_name, version, deployed_version, deployed_score, candidate_score, decision FROM decisions
"""


def validation_report_rows(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """The two report lines of every non-bootstrap holdout decision, appended to a report table.

    The report table lives in the registry at ``registry_path`` (or a fresh
    one); comparisons already there are not appended again.
    """
    registry = ModelRegistry(spark, registry_path or run_dir(spark, "registry"))
    rows = gate.validation_report(holdout_decisions(spark, root)).persist()
    registry.append_report(rows, "holdout")
    return rows.select("model_name", "role", "version", "score", "line")


VALIDATION_REPORT_ROWS_SQL = SQL_HOLDOUT_DECISIONS + """
SELECT model_name, 'deployed' AS role, deployed_version AS version, deployed_score AS score,
       'deployed model version: ' || deployed_version || ' scores: ' || coalesce(deployed_score, 'nan') AS line
FROM decisions WHERE decision <> 'bootstrap'
UNION ALL
SELECT model_name, 'generated', version, candidate_score,
       'generated model version: ' || version || ' scores: ' || coalesce(candidate_score, 'nan')
FROM decisions WHERE decision <> 'bootstrap'
"""


def stage_transitions_from_decisions(spark: SparkSession, root: str,
                                     registry_path: str | None = None) -> DataFrame:
    """Stage log rows recording each holdout decision, seq continuing per model.

    All rows are appended to the stage log of the registry at
    ``registry_path`` (or a fresh one) in a single write, so every decision
    lands whole or not at all. Decisions recorded there before are returned
    again but not appended again.
    """
    registry = open_registry(spark, root, registry_path)
    log = registry.log_at_registration()
    current = reg.current_stages(log)
    last_seq = reg.distinct_log(log).groupBy("model_name").agg(F.max("seq").alias("last_seq"))
    rows = gate.stage_transitions(holdout_decisions(spark, root, registry=registry), current, last_seq).persist()
    registry.append_stage_rows(rows.join(registry.stage_log(), ["model_name", "seq"], "left_anti"))
    return rows


STAGE_TRANSITIONS_FROM_DECISIONS_SQL = SQL_HOLDOUT_DECISIONS + """
, steps AS (
  SELECT model_name, version, 1 AS i, 'VALIDATED' AS stage FROM decisions WHERE decision = 'bootstrap'
  UNION ALL SELECT model_name, version, 2, 'DEPLOYED' FROM decisions WHERE decision = 'bootstrap'
  UNION ALL SELECT model_name, deployed_version, 1, 'DEPRECATED' FROM decisions WHERE decision = 'promote'
  UNION ALL SELECT model_name, version, 2, 'VALIDATED' FROM decisions WHERE decision = 'promote'
  UNION ALL SELECT model_name, version, 3, 'DEPLOYED' FROM decisions WHERE decision = 'promote')
SELECT s.model_name, s.version,
       (SELECT max(seq) FROM stage_log l WHERE l.model_name = s.model_name) + s.i AS seq,
       s.stage, c.model_path
FROM steps s LEFT JOIN current c USING (model_name, version)
"""


def model_weight_sparsity(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero weights, L1 norm and intercept of each class row of every stored model."""
    store = read_table(spark, root, "model_store")
    n = F.col("n_features")
    per_class = F.transform(
        "classes",
        lambda c, k: F.struct(
            c.alias("cls"),
            F.slice("weights", k * n + 1, n).alias("_w"),
            F.col("intercepts")[k].cast("double").alias("intercept")))
    rows = store.select("model_name", "version", "n_features", F.inline(per_class))
    return rows.select(
        "model_name", "version", "cls",
        F.size(F.filter("_w", lambda w: w != 0)).cast("int").alias("nonzero"),
        F.aggregate("_w", F.lit(0.0), lambda acc, w: acc + F.abs(w.cast("double"))).alias("l1_norm"),
        "intercept")


MODEL_WEIGHT_SPARSITY_SQL = """
SELECT model_name, version, classes[k] AS cls,
       CAST(len(list_filter(weights[(k - 1) * n_features + 1 : k * n_features], lambda w: w <> 0)) AS INT) AS nonzero,
       list_sum(list_transform(weights[(k - 1) * n_features + 1 : k * n_features], lambda w: abs(CAST(w AS DOUBLE)))) AS l1_norm,
       CAST(intercepts[k] AS DOUBLE) AS intercept
FROM model_store, LATERAL (SELECT unnest(range(1, len(classes) + 1)) AS k)
"""


def model_weight_diff(spark: SparkSession, root: str) -> DataFrame:
    """Weight-by-weight comparison of each model's candidate with its deployed version.

    Class rows are matched by class label; only classes in both models count.
    """
    log = read_table(spark, root, "stage_log")
    store = read_table(spark, root, "model_store")
    cand = model_versions(log, reg.GENERATED).withColumnRenamed("version", "candidate_version")
    dep = model_versions(log, reg.DEPLOYED).withColumnRenamed("version", "deployed_version")
    pick = lambda prefix: store.select(
        "model_name", F.col("version").alias(f"{prefix}_version"),
        F.col("classes").alias(f"{prefix}_classes"), F.col("weights").alias(f"{prefix}_weights"),
        F.col("n_features").alias(f"{prefix}_n"))
    pairs = (cand.join(dep, "model_name")
             .join(pick("candidate"), ["model_name", "candidate_version"])
             .join(pick("deployed"), ["model_name", "deployed_version"]))
    n = F.col("candidate_n")

    def class_pairs(c, k):
        j = F.array_position("deployed_classes", c) - 1
        return F.when(j >= 0, F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.abs(F.col("candidate_weights")[k * n + i].cast("double")
                            - F.col("deployed_weights")[j * n + i].cast("double"))))

    diffs = F.flatten(F.filter(F.transform("candidate_classes", class_pairs), lambda a: a.isNotNull()))
    return (pairs.withColumn("_d", diffs)
            .select("model_name", "candidate_version", "deployed_version",
                    F.size(F.filter("_d", lambda d: d != 0)).cast("int").alias("changed"),
                    F.aggregate("_d", F.lit(0.0), lambda a, d: a + d).alias("l1_distance"),
                    (F.col("candidate_classes") == F.col("deployed_classes")).alias("same_classes")))


MODEL_WEIGHT_DIFF_SQL = f"""
WITH {SQL_CURRENT},
pairs AS (SELECT g.model_name, g.version AS cv, d.version AS dv, c.classes AS cc, c.weights AS cw,
                 e.classes AS dc, e.weights AS dw, c.n_features AS n
          FROM generated g JOIN deployed d USING (model_name)
          JOIN model_store c ON c.model_name = g.model_name AND c.version = g.version
          JOIN model_store e ON e.model_name = d.model_name AND e.version = d.version),
diffs AS (SELECT model_name, cv, dv, cc, dc,
                 abs(CAST(cw[(k - 1) * n + i] AS DOUBLE)
                     - CAST(dw[(list_position(dc, cc[k]) - 1) * n + i] AS DOUBLE)) AS d
          FROM pairs, LATERAL (SELECT unnest(range(1, len(cc) + 1)) AS k),
               LATERAL (SELECT unnest(range(1, n + 1)) AS i)
          WHERE list_position(dc, cc[k]) IS NOT NULL)
SELECT p.model_name, p.cv AS candidate_version, p.dv AS deployed_version,
       CAST(coalesce((SELECT count(*) FILTER (WHERE d <> 0) FROM diffs WHERE diffs.model_name = p.model_name), 0) AS INT) AS changed,
       coalesce((SELECT sum(d) FROM diffs WHERE diffs.model_name = p.model_name), 0.0) AS l1_distance,
       p.cc = p.dc AS same_classes
FROM pairs p
"""


def archive_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Label and size checks of every archive chunk before expansion."""
    return chunk_status(read_table(spark, root, "array_chunks"))


ARCHIVE_INTEGRITY_REPORT_SQL = """
SELECT chunk_id, file_name, array_key, CAST(len(labels) AS INT) AS n_labels,
       CAST(len(images) AS INT) AS n_pixels, CAST(n_images * height * width AS INT) AS expected_pixels,
       CASE WHEN len(labels) = n_images AND len(images) = n_images * height * width THEN 'ok'
            WHEN len(labels) < n_images THEN 'short_labels' ELSE 'bad_size' END AS status
FROM array_chunks
"""


def convert_archives_to_samples(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One labelled flat image per row from the consistent archive chunks.

    The images are written as a Parquet table under ``out_path`` (or a fresh
    folder in the shared work folder) next to a report of every rejected
    chunk with its reason; the written table is returned.
    """
    out = out_path or run_dir(spark, "archive_samples")
    chunks = read_table(spark, root, "array_chunks")
    chunk_status(chunks).filter(F.col("status") != "ok").write.parquet(f"{out}/rejected_chunks")
    expand_chunks(chunks).select("chunk_id", "pos", "split", "label", "pixels") \
        .write.parquet(f"{out}/samples")
    return spark.read.parquet(f"{out}/samples")


CONVERT_ARCHIVES_TO_SAMPLES_SQL = f"""
WITH {_ARCHIVE_SQL}
SELECT a.chunk_id, CAST(a.pos AS INT) AS pos, replace(a.array_key, 'x_', '') AS split,
       CAST(a.label AS INT) AS label, list_transform(a.x, lambda v: CAST(v AS INT)) AS pixels
FROM a
"""


def convert_archive_files(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Turn ``.npz`` archives into packed ``label,img`` CSV files; returns what these hold, by ``array_key``.

    The files of each array key lie in a folder of their own below ``out_path`` (or a fresh
    folder in the shared work folder), beside a table ``rejected`` that names every array
    left out and why.
    """
    out = out_path or run_dir(spark, "packed_archives")
    rows = read_npz_archives(spark, path)
    rows.filter("problem is not null").select("file_name", "array_key", "problem").write.parquet(f"{out}/rejected")
    images = expand_chunks(rows.filter("problem is null")).select("array_key", "label", pack_array("pixels").alias("img"))
    images.write.options(**EXACT_TEXT).option("header", "true").partitionBy("array_key").csv(f"{out}/packed")
    packed = spark.read.options(**EXACT_READ).option("header", "true").schema("label bigint, img string, array_key string")
    return packed.csv(f"{out}/packed").select("array_key", "label", "img")
