import pytest

from modelgate.plans import scoring as plans

from .oracle import assert_same

CASES = [
    (plans.batch_score_samples, plans.BATCH_SCORE_SAMPLES_SQL),
    (plans.confusion_matrix_deployed, plans.CONFUSION_MATRIX_DEPLOYED_SQL),
    (plans.per_class_metrics_deployed, plans.PER_CLASS_METRICS_DEPLOYED_SQL),
    (plans.sql_predict_function, plans.SQL_PREDICT_FUNCTION_SQL),
    (plans.score_wide_rows, plans.SCORE_WIDE_ROWS_SQL),
    (plans.score_archive_images, plans.SCORE_ARCHIVE_IMAGES_SQL),
    (plans.evaluate_deployed_on_archives, plans.EVALUATE_DEPLOYED_ON_ARCHIVES_SQL),
    (plans.holdout_precision_by_version, plans.HOLDOUT_PRECISION_BY_VERSION_SQL),
    (plans.holdout_decisions, plans.VALIDATE_AND_PROMOTE_HOLDOUT_SQL),
    (plans.validation_report_rows, plans.VALIDATION_REPORT_ROWS_SQL),
    (plans.stage_transitions_from_decisions, plans.STAGE_TRANSITIONS_FROM_DECISIONS_SQL),
    (plans.model_weight_sparsity, plans.MODEL_WEIGHT_SPARSITY_SQL),
    (plans.model_weight_diff, plans.MODEL_WEIGHT_DIFF_SQL),
    (plans.archive_integrity_report, plans.ARCHIVE_INTEGRITY_REPORT_SQL),
    (plans.convert_archives_to_samples, plans.CONVERT_ARCHIVES_TO_SAMPLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)
