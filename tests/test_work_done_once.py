"""Reports that read one scored result in several places must not score again for each."""

import pytest

from modelgate.plans import monitoring, scoring


def count_rows(monkeypatch, spark, module, name):
    """Count the rows that ``module.name`` hands on, and how many its result has."""
    real, seen, results = getattr(module, name), spark.sparkContext.accumulator(0), []

    def counted(*args, **kwargs):
        out = real(*args, **kwargs)
        results.append(out)

        def run(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        return out.mapInPandas(run, out.schema)

    monkeypatch.setattr(module, name, counted)
    return lambda: (seen.value, sum(r.count() for r in results))


@pytest.mark.parametrize("query, module, step", [
    (monitoring.refit_vs_holdout_agreement, monitoring, "confusion_by_model"),
    (monitoring.model_drift_psi, monitoring, "scored_camera_events"),
    (monitoring.promotion_effect_live, monitoring, "decoded_camera_events"),
    (scoring.validation_report_rows, scoring, "confusion_by_model"),
    (scoring.stage_transitions_from_decisions, scoring, "confusion_by_model"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_scored_once(spark, sf001, monkeypatch, query, module, step):
    counted = count_rows(monkeypatch, spark, module, step)
    assert query(spark, sf001).collect()
    handed_on, rows = counted()
    assert handed_on == rows > 0
