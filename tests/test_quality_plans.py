import pytest

from modelgate.plans import quality as plans

from .oracle import assert_same

CASES = [
    (plans.feature_parse_audit, plans.FEATURE_PARSE_AUDIT_SQL),
    (plans.wide_gap_report, plans.WIDE_GAP_REPORT_SQL),
    (plans.convert_wide_to_packed, plans.CONVERT_WIDE_TO_PACKED_SQL),
    (plans.load_wide_files, plans.LOAD_WIDE_FILES_SQL),
    (plans.label_distribution, plans.LABEL_DISTRIBUTION_SQL),
    (plans.class_mean_image, plans.CLASS_MEAN_IMAGE_SQL),
    (plans.duplicate_samples, plans.DUPLICATE_SAMPLES_SQL),
    (plans.train_test_overlap, plans.TRAIN_TEST_OVERLAP_SQL),
    (plans.stratified_folds, plans.STRATIFIED_FOLDS_SQL),
    (plans.parse_validation_log, plans.PARSE_VALIDATION_LOG_SQL),
    (plans.gate_replay_audit, plans.GATE_REPLAY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), root, sql)
