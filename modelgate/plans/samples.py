"""Shared row sets over the labelled samples and the deployed model.

``DEMO_MODEL`` is the model the scoring jobs use by default, and
``TEST_ROWS``/``valid image`` rules are the ones every evaluation shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.images import IMAGE_WIDTH, parse_image, valid_image_pattern
from ..operators.models import load_stored_model
from ..sources.tables import read_table

DEMO_MODEL = "demo.logistic-regression"


def parsed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples with ``features`` (null for an invalid image)."""
    return (read_table(spark, root, "digit_samples")
            .withColumn("features", parse_image("img")))


def labelled_rows(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Samples of ``dataset`` with a non-null label and a valid image; copies kept."""
    return (parsed_samples(spark, root)
            .filter((F.col("dataset") == dataset) & F.col("label").isNotNull()
                    & F.col("features").isNotNull()))


def deployed_model(spark: SparkSession, root: str, model_name: str = DEMO_MODEL):
    return load_stored_model(read_table(spark, root, "stage_log"),
                             read_table(spark, root, "model_store"), model_name)


# DuckDB pieces for the oracle SQL of scoring queries.
VALID_IMAGE_RE = valid_image_pattern(IMAGE_WIDTH)


def sql_parse(img: str) -> str:
    return (f"CASE WHEN regexp_full_match({img}, '{VALID_IMAGE_RE}') "
            f"THEN list_transform(string_split({img}, ' '), lambda t: CAST(t AS DOUBLE)) END")


def sql_predict(x: str, m: str = "m") -> str:
    """Predicted class of model row ``m`` for the feature list ``x`` (1-based lists)."""
    scores = (f"list_transform(range(0, len({m}.classes)), lambda k: "
              f"list_sum(list_transform(range(0, {m}.n_features), "
              f"lambda i: CAST({m}.weights[k * {m}.n_features + i + 1] AS DOUBLE) * {x}[i + 1])) "
              f"+ CAST({m}.intercepts[k + 1] AS DOUBLE))")
    return f"{m}.classes[list_position({scores}, list_max({scores}))]"


SQL_CURRENT = """
current AS (
  SELECT model_name, version, arg_max_null(stage, seq) AS stage,
         arg_max_null(model_path, seq) AS model_path
  FROM (SELECT DISTINCT * FROM stage_log) GROUP BY model_name, version),
deployed AS (SELECT model_name, max(version) AS version FROM current WHERE stage = 'DEPLOYED' GROUP BY 1),
generated AS (SELECT model_name, max(version) AS version FROM current WHERE stage = 'GENERATED' GROUP BY 1)
"""

SQL_DEMO_MODEL = f"""
m AS (SELECT s.* FROM model_store s JOIN deployed d USING (model_name, version)
      WHERE model_name = '{DEMO_MODEL}')
"""
