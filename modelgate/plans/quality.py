"""Checks and conversions of the labelled training inputs.

Packed samples, wide rows and archive chunks are audited before training
(bad rows, gaps, duplicates, train/test leaks), summarised (class balance,
mean images, pixel quantiles), converted between layouts, and the
validation log is parsed back into comparisons for auditing the gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.images import DECIMAL, IMAGE_WIDTH, image_issue, pack_cells, pack_text_cells
from ..operators import gate
from ..operators.metrics import stratified_folds as assign_folds
from ..session import run_dir
from ..sources.archives import chunk_labels, split_of
from ..sources.csv_files import EXACT_READ, scan_wide_lines, wide_cells, write_csv
from ..sources.tables import read_table
from .samples import labelled_rows, parsed_samples, sql_parse

PIXELS = [f"c{i}" for i in range(1, IMAGE_WIDTH + 1)]


def feature_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Samples per file and parse outcome, so bad rows are found before training."""
    s = read_table(spark, root, "digit_samples")
    return (s.withColumn("reason", image_issue("label", "img"))
            .groupBy("file_name", "reason")
            .agg(F.min("dataset").alias("dataset"), F.count(F.lit(1)).alias("n_rows")))


FEATURE_PARSE_AUDIT_SQL = f"""
WITH s AS (SELECT *, string_split(img, ' ') AS toks FROM digit_samples),
r AS (SELECT file_name, dataset, CASE
        WHEN label IS NULL THEN 'null_label'
        WHEN img IS NULL THEN 'null_img'
        WHEN img = '' THEN 'empty_img'
        WHEN regexp_matches(img, '^ | $|  ') THEN 'bad_spacing'
        WHEN len(list_filter(toks, lambda t: NOT regexp_full_match(t, '{DECIMAL}')
                 AND NOT regexp_full_match(lower(t), '[+-]?(nan|inf|infinity)'))) > 0 THEN 'bad_token'
        WHEN len(list_filter(toks, lambda t: regexp_full_match(lower(t), '[+-]?(nan|inf|infinity)'))) > 0
             THEN 'non_finite'
        WHEN len(toks) <> {IMAGE_WIDTH} THEN 'wrong_width'
        ELSE 'ok' END AS reason FROM s)
SELECT file_name, reason, min(dataset) AS dataset, count(*) AS n_rows FROM r GROUP BY ALL
"""


def wide_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with a missing label or pixel cell, whose packed pixels would shift left."""
    w = read_table(spark, root, "wide_rows")
    nulls = F.array(*[F.col(c).isNull() for c in PIXELS])
    missing = F.size(F.filter(nulls, lambda b: b)).cast("int")
    first = F.array_position(nulls, True).cast("int")
    return (w.select("row_id", "file_name", "line_no", missing.alias("missing"),
                     F.col("c0").isNull().alias("label_missing"),
                     F.when(first > 0, first).alias("first_gap"))
            .filter(F.col("label_missing") | (F.col("missing") > 0)))


WIDE_GAP_REPORT_SQL = f"""
WITH w AS (SELECT row_id, file_name, line_no, c0,
                  [{', '.join(f'c{i} IS NULL' for i in range(1, 65))}] AS nulls FROM wide_rows)
SELECT row_id, file_name, line_no, CAST(len(list_filter(nulls, lambda b: b)) AS INT) AS missing,
       c0 IS NULL AS label_missing, CAST(nullif(list_position(nulls, true), 0) AS INT) AS first_gap
FROM w WHERE c0 IS NULL OR list_contains(nulls, true)
"""


def convert_wide_to_packed(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Wide rows as ``label,img`` rows with packed pixels, also written as CSV.

    The CSV has the header ``label,img`` and no index column; it goes to
    ``out_path``, or to a fresh folder in the shared work folder.
    """
    w = read_table(spark, root, "wide_rows")
    packed = w.select("row_id", F.col("c0").cast("bigint").alias("label"),
                      pack_cells(PIXELS).alias("img"))
    write_csv(packed.select("label", "img"), out_path or run_dir(spark, "packed_csv"), header=True)
    return packed


CONVERT_WIDE_TO_PACKED_SQL = f"""
SELECT row_id, CAST(c0 AS BIGINT) AS label,
       concat_ws(' ', {', '.join(f'CAST(c{i} AS VARCHAR)' for i in range(1, 65))}) AS img
FROM wide_rows
"""


def convert_wide_files(spark: SparkSession, path: str | list[str], out_path: str | None = None) -> DataFrame:
    """Turn headerless wide CSV files into packed ``label,img`` CSV files; returns what these hold.

    A line's label is its first field and ``img`` joins its non-empty pixels, so missing
    pixels are dropped and later ones shift left. The packed files have a header and go to
    ``out_path``, or to a fresh folder in the shared work folder; any labelled-file reader
    takes them. Their rows come back as ``label`` (BIGINT) and ``img``, an empty text for a
    line without pixels.
    """
    out = out_path or run_dir(spark, "packed_files")
    lines = scan_wide_lines(spark, path)
    label = F.nullif(pack_text_cells(F.array("label")), F.lit(""))
    write_csv(lines.select(label.alias("label"), pack_text_cells("cells").alias("img")), out)
    packed = spark.read.options(**EXACT_READ).option("header", "true").schema("label string, img string").csv(out)
    return packed.select(F.col("label").cast("bigint").alias("label"), F.coalesce("img", F.lit("")).alias("img"))


def load_wide_files(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows as a text label and 64 text cells, missing cells null."""
    return wide_cells(read_table(spark, root, "wide_rows"), "c0", PIXELS, keep=["row_id"])


LOAD_WIDE_FILES_SQL = f"""
SELECT row_id, CAST(c0 AS VARCHAR) AS label,
       [{', '.join(f'CAST(c{i} AS VARCHAR)' for i in range(1, 65))}] AS cells
FROM wide_rows
"""


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images per class by source and split, with each class's share."""
    samples = read_table(spark, root, "digit_samples").select(
        F.lit("samples").alias("source"), F.col("dataset").alias("split"), F.col("label").cast("bigint").alias("label"))
    wide = read_table(spark, root, "wide_rows").select(
        F.lit("wide").alias("source"), F.lit("all").alias("split"), F.col("c0").cast("bigint").alias("label"))
    archive = chunk_labels(read_table(spark, root, "array_chunks")).select(
        F.lit("archive").alias("source"), split_of("array_key").alias("split"),
        F.col("label").cast("bigint").alias("label"))
    counts = (samples.unionByName(wide).unionByName(archive)
              .groupBy("source", "split", "label").agg(F.count(F.lit(1)).alias("n_rows")))
    totals = counts.groupBy("source", "split").agg(F.sum("n_rows").alias("_total"))
    return (counts.join(totals, ["source", "split"])
            .select("source", "split", "label", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


LABEL_DISTRIBUTION_SQL = """
WITH a AS (SELECT 'samples' AS source, dataset AS split, label FROM digit_samples
           UNION ALL SELECT 'wide', 'all', c0 FROM wide_rows
           UNION ALL SELECT 'archive', replace(array_key, 'x_', ''), unnest(labels)
           FROM array_chunks WHERE len(labels) = n_images AND len(images) = n_images * height * width),
c AS (SELECT source, split, CAST(label AS BIGINT) AS label, count(*) AS n_rows FROM a GROUP BY ALL)
SELECT source, split, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY source, split) AS share FROM c
"""


def class_mean_image(spark: SparkSession, root: str) -> DataFrame:
    """Mean image of each class over valid training samples (copies count).

    Sixty-four averages per class are partial aggregates, so no row is
    exploded and a large class costs one accumulator per task.
    """
    rows = labelled_rows(spark, root, "train")
    means = [F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(IMAGE_WIDTH)]
    agg = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"), *means)
    return agg.select("label", "n_rows", F.array(*[f"m{i}" for i in range(IMAGE_WIDTH)]).alias("mean_pixels"))


CLASS_MEAN_IMAGE_SQL = f"""
WITH s AS (SELECT label, {sql_parse('img')} AS x FROM digit_samples WHERE dataset = 'train' AND label IS NOT NULL)
SELECT label, count(*) AS n_rows, [{', '.join(f'avg(x[{i}])' for i in range(1, 65))}] AS mean_pixels
FROM s WHERE x IS NOT NULL GROUP BY label
"""


def pixel_quantiles_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of non-zero pixels per class of the training samples."""
    rows = labelled_rows(spark, root, "train")
    pixels = rows.select("label", F.explode(F.filter("features", lambda v: v != 0)).alias("v"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], 10000)
    return (pixels.groupBy("label").agg(q.alias("_q"))
            .select("label", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Images found in two or more samples, flagging groups whose labels disagree.

    Images are grouped by their 64 parsed numbers with partial aggregation;
    the label and dataset sets are bounded by the number of classes and
    datasets, so a very common image stays one small accumulator per task.
    """
    rows = parsed_samples(spark, root).filter(F.col("features").isNotNull())
    groups = (rows.groupBy("features")
              .agg(F.min("sample_id").alias("first_sample_id"), F.count(F.lit(1)).alias("n_rows"),
                   F.size(F.collect_set("label")).cast("bigint").alias("n_labels"),
                   F.array_sort(F.collect_set("dataset")).alias("datasets")))
    return groups.filter(F.col("n_rows") >= 2).select("first_sample_id", "n_rows", "n_labels", "datasets")


DUPLICATE_SAMPLES_SQL = f"""
WITH s AS (SELECT *, {sql_parse('img')} AS x FROM digit_samples)
SELECT min(sample_id) AS first_sample_id, count(*) AS n_rows, count(DISTINCT label) AS n_labels,
       list_sort(list(DISTINCT dataset)) AS datasets
FROM s WHERE x IS NOT NULL GROUP BY x HAVING count(*) >= 2
"""


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Test samples whose image also appears in the training set.

    The training side is first reduced to one row per image (copies, label
    set, whether a label is missing), so a common image joins as one row.
    """
    rows = parsed_samples(spark, root).filter(F.col("features").isNotNull())
    train = (rows.filter(F.col("dataset") == "train").groupBy("features")
             .agg(F.count(F.lit(1)).alias("n_train_copies"),
                  F.collect_set("label").alias("_labels"),
                  F.max(F.col("label").isNull()).alias("_null_label")))
    test = rows.filter(F.col("dataset") == "test").select("sample_id", "label", "features")
    joined = test.join(train, "features")
    conflict = (F.col("_null_label") | F.col("label").isNull()
                | F.exists("_labels", lambda v: v != F.col("label")))
    return joined.select("sample_id", "label", "n_train_copies", conflict.alias("label_conflict"))


TRAIN_TEST_OVERLAP_SQL = f"""
WITH s AS (SELECT *, {sql_parse('img')} AS x FROM digit_samples),
tr AS (SELECT * FROM s WHERE dataset = 'train' AND x IS NOT NULL),
te AS (SELECT * FROM s WHERE dataset = 'test' AND x IS NOT NULL)
SELECT te.sample_id, te.label, count(*) AS n_train_copies,
       bool_or(tr.label IS NULL OR tr.label IS DISTINCT FROM te.label) AS label_conflict
FROM te JOIN tr ON tr.x = te.x GROUP BY te.sample_id, te.label
"""


def stratified_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Test samples with a label, assigned to ``k`` class-balanced folds in sample_id order."""
    rows = (read_table(spark, root, "digit_samples")
            .filter((F.col("dataset") == "test") & F.col("label").isNotNull())
            .select("sample_id", "label"))
    return assign_folds(rows, "label", "sample_id", k).select("sample_id", "label", "fold")


STRATIFIED_FOLDS_SQL = """
WITH t AS (SELECT sample_id, label FROM digit_samples WHERE dataset = 'test' AND label IS NOT NULL),
c AS (SELECT label, count(*) AS n, min(sample_id) AS first FROM t GROUP BY label),
cs AS (SELECT label, n, coalesce(sum(n) OVER (ORDER BY first, label
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM c),
e AS (SELECT label, list_transform(range(5), lambda f: list_sum(list_transform(range(f + 1),
            lambda g: floor((s + n + 4 - g) / 5) - floor((s + 4 - g) / 5)))) AS ends FROM cs),
r AS (SELECT t.*, row_number() OVER (PARTITION BY label ORDER BY sample_id) - 1 AS rk FROM t)
SELECT r.sample_id, r.label, CAST(len(list_filter(e.ends, lambda x: x <= r.rk)) AS INT) AS fold
FROM r JOIN e USING (label)
"""


# Validation log

LINE_RE = r"^(deployed|generated) model version: ([0-9]+) scores: (nan|" + DECIMAL + r")$"


def parsed_validation_lines(lines: DataFrame) -> DataFrame:
    """Each log line with ``role``, ``version``, ``score`` and ``skip_reason`` (null when it parses)."""
    ok = F.col("line").rlike(LINE_RE)
    return lines.select(
        "artifact", "line_no", "line",
        F.when(ok, F.regexp_extract("line", LINE_RE, 1)).alias("role"),
        F.when(ok, F.regexp_extract("line", LINE_RE, 2).cast("bigint")).alias("version"),
        F.when(ok, F.regexp_extract("line", LINE_RE, 3).cast("double")).alias("score"),
        F.when(~ok, "malformed").alias("skip_reason"))


def validation_comparisons(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair each deployed line with the generated line right after it.

    Returns ``(comparisons, skipped)``; ``skipped`` lists every line that is
    not part of a pair with the reason. Line numbers count lines of a file,
    so the next line is ``line_no + 1`` and pairing is an equi-join, with no
    per-file window.
    """
    parsed = parsed_validation_lines(lines)
    dep = parsed.filter(F.col("role") == "deployed").select(
        "artifact", "line_no", F.col("version").alias("deployed_version"),
        F.col("score").alias("deployed_score"))
    gen = parsed.filter(F.col("role") == "generated").select(
        "artifact", (F.col("line_no") - 1).alias("line_no"),
        F.col("version").alias("generated_version"), F.col("score").alias("generated_score"))
    comparisons = dep.join(gen, ["artifact", "line_no"])
    paired = (comparisons.select("artifact", "line_no")
              .unionByName(comparisons.select("artifact", (F.col("line_no") + 1).alias("line_no"))))
    skipped = (parsed.join(paired, ["artifact", "line_no"], "left_anti")
               .select("artifact", "line_no", "line",
                       F.coalesce("skip_reason", F.lit("unpaired")).alias("reason")))
    return comparisons, skipped


def parse_validation_log(spark: SparkSession, root: str, skipped_path: str | None = None) -> DataFrame:
    """Comparisons of deployed and generated scores parsed from the validation log.

    Lines that form no comparison are written with their reason (``malformed``
    or ``unpaired``) to ``skipped_path``, or to a fresh folder in the shared
    work folder.
    """
    comparisons, skipped = validation_comparisons(read_table(spark, root, "validation_lines"))
    skipped.write.mode("append").parquet(skipped_path or run_dir(spark, "skipped_validation_lines"))
    return comparisons.select("artifact", "line_no", "deployed_version", "deployed_score",
                              "generated_version", "generated_score")


SQL_COMPARISONS = f"""
p AS (SELECT artifact, line_no, regexp_extract(line, '{LINE_RE}', 1) AS role,
             CAST(regexp_extract(line, '{LINE_RE}', 2) AS BIGINT) AS version,
             CAST(regexp_extract(line, '{LINE_RE}', 3) AS DOUBLE) AS score
      FROM validation_lines WHERE regexp_full_match(line, '{LINE_RE}')),
c AS (SELECT d.artifact, d.line_no, d.version AS deployed_version, d.score AS deployed_score,
             g.version AS generated_version, g.score AS generated_score
      FROM p d JOIN p g ON g.artifact = d.artifact AND g.line_no = d.line_no + 1
      WHERE d.role = 'deployed' AND g.role = 'generated')
"""

PARSE_VALIDATION_LOG_SQL = f"""
WITH {SQL_COMPARISONS}
SELECT * FROM c
"""


def comparison_model() -> Column:
    """Name of the model that a comparison's ``artifact`` belongs to."""
    return F.concat(F.regexp_extract("artifact", r"^/srv/projects/([^/]+)/validate_result$", 1), F.lit(".logistic-regression"))


def gate_replay_audit(spark: SparkSession, root: str, margin: float = 0.5) -> DataFrame:
    """Recompute each logged comparison's decision and check the stage log recorded the same."""
    comparisons, _ = validation_comparisons(read_table(spark, root, "validation_lines"))
    deployed_rows = (read_table(spark, root, "stage_log").filter(F.col("stage") == "DEPLOYED")
                     .select("model_name", F.col("version").alias("generated_version"),
                             F.lit(True).alias("_deployed")).distinct())
    expected = gate.gate_decision(F.lit(0), "deployed_score", "generated_score", margin)
    out = (comparisons.withColumn("model_name", comparison_model())
           .join(deployed_rows, ["model_name", "generated_version"], "left")
           .withColumn("expected", expected)
           .withColumn("recorded", F.when(F.col("_deployed").isNotNull(), "promote").otherwise("reject")))
    return out.select("artifact", "line_no", "model_name", "generated_version", "expected", "recorded",
                      (F.col("expected") == F.col("recorded")).alias("agrees"))


GATE_REPLAY_AUDIT_SQL = f"""
WITH {SQL_COMPARISONS},
x AS (SELECT c.*, regexp_extract(artifact, '^/srv/projects/([^/]+)/validate_result$', 1)
                  || '.logistic-regression' AS model_name,
             CASE WHEN generated_score >= deployed_score - CAST(0.5 AS DOUBLE)
                       AND NOT isnan(generated_score) AND NOT isnan(deployed_score)
                  THEN 'promote' ELSE 'reject' END AS expected FROM c),
y AS (SELECT x.*, CASE WHEN EXISTS (SELECT 1 FROM stage_log l WHERE l.model_name = x.model_name
                         AND l.version = x.generated_version AND l.stage = 'DEPLOYED')
                       THEN 'promote' ELSE 'reject' END AS recorded FROM x)
SELECT artifact, line_no, model_name, generated_version, expected, recorded, expected = recorded AS agrees
FROM y
"""
