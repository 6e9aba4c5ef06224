"""Promotion gate: decide, report and record stage changes.

A candidate (the newest GENERATED version) is compared with the deployed
version. Without a deployed version the candidate is deployed directly
(``bootstrap``). Otherwise it is promoted when ``candidate >= deployed -
margin`` in doubles, and rejected otherwise; a null or NaN score rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .registry import DEPLOYED, DEPRECATED, VALIDATED

DECISION_COLUMNS = ("model_name", "version", "deployed_version", "deployed_score",
                    "candidate_score", "decision")


def gate_decision(deployed_version, deployed_score, candidate_score, margin: float = 0.5):
    """``bootstrap``, ``promote`` or ``reject`` as a column expression."""
    dv, ds, cs = (F.col(c) if isinstance(c, str) else c
                  for c in (deployed_version, deployed_score, candidate_score))
    ds, cs = ds.cast("double"), cs.cast("double")
    passes = (cs.isNotNull() & ds.isNotNull() & ~F.isnan(cs) & ~F.isnan(ds)
              & (cs >= ds - F.lit(float(margin)).cast("double")))
    return (F.when(dv.isNull(), "bootstrap")
            .when(passes, "promote")
            .otherwise("reject"))


def stage_transitions(decisions: DataFrame, current: DataFrame, last_seq: DataFrame) -> DataFrame:
    """Stage log rows that record each decision, with seq continuing per model.

    ``current`` gives each version's latest path (``model_name, version,
    model_path``); ``last_seq`` gives each model's highest seq.
    Bootstrap: new VALIDATED, new DEPLOYED. Promote: old DEPRECATED, new
    VALIDATED, new DEPLOYED. Reject: nothing.
    """
    step = lambda version, stage: F.struct(version.cast("bigint").alias("version"), F.lit(stage).alias("stage"))
    new, old = F.col("version"), F.col("deployed_version")
    steps = (F.when(F.col("decision") == "bootstrap", F.array(step(new, VALIDATED), step(new, DEPLOYED)))
             .when(F.col("decision") == "promote",
                   F.array(step(old, DEPRECATED), step(new, VALIDATED), step(new, DEPLOYED))))
    rows = (decisions.filter(F.col("decision").isin("bootstrap", "promote"))
            .select("model_name", F.posexplode(steps).alias("_i", "_step"))
            .join(last_seq, "model_name", "left")
            .select("model_name", F.col("_step.version").alias("version"),
                    (F.coalesce(F.col("last_seq"), F.lit(0)) + F.col("_i") + 1).alias("seq"),
                    F.col("_step.stage").alias("stage")))
    return (rows.join(current.select("model_name", "version", "model_path"),
                      ["model_name", "version"], "left")
            .select("model_name", "version", "seq", "stage", "model_path"))


def format_score(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull() | F.isnan(s), "nan").otherwise(s.cast("string"))


def validation_report(decisions: DataFrame) -> DataFrame:
    """Two report rows per non-bootstrap decision: the deployed score, then the candidate's.

    ``deployed_version`` and ``candidate_version`` name the comparison in both rows. A
    missing score stays null and reads ``nan`` in the line.
    """
    rows = F.array(
        F.struct(F.lit("deployed").alias("role"), F.col("deployed_version").alias("version"),
                 F.col("deployed_score").alias("score")),
        F.struct(F.lit("generated").alias("role"), F.col("version").alias("version"),
                 F.col("candidate_score").alias("score")))
    out = (decisions.filter(F.col("decision") != "bootstrap")
           .select("model_name", "deployed_version", F.col("version").alias("candidate_version"), F.inline(rows)))
    return out.select("model_name", "deployed_version", "candidate_version", "role", "version", "score",
                      F.concat(F.col("role"), F.lit(" model version: "), F.col("version").cast("string"),
                               F.lit(" scores: "), format_score("score")).alias("line"))
