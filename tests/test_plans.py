"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from helixmart import jobs
from helixmart.operators.ranking import filter_threshold

from conftest import data_dir

SF = "sf0.01"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_reads_five_evidence_columns_and_no_python(spark):
    plan = plan_text(jobs.mart_of(spark, data_dir(SF)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    evidence_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "evidence" in line]
    assert len(evidence_scans) == 1
    read = evidence_scans[0].split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
    assert len(read) == 5


def test_evidence_summary_is_one_shuffle_with_partial_aggregation(spark):
    plan = plan_text(jobs.evidence_summary(spark, data_dir(SF)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "partial_collect_list" in plan


def test_top_associations_is_a_bounded_top_k_with_pushed_filter(spark):
    df = jobs.top_associations(spark, data_dir(SF))
    plan = plan_text(df)
    assert "TakeOrderedAndProject" in plan
    # Evidence meets the chosen pairs before it is summed up (a plan lists what comes last first).
    assert plan.index("partial_count") < plan.index("LeftSemi")
    strong = filter_threshold(jobs.enrich_associations(spark, data_dir(SF)), "association_score", 0.7)
    formatted = strong._jdf.queryExecution().explainString(
        strong.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThan(overallScore,0.7)" in formatted


def test_top_n_per_group_limits_before_the_shuffle(spark):
    plan = plan_text(jobs.top_targets_per_disease(spark, data_dir(SF)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_raw_row_is_pruned_when_unused(spark):
    staged = jobs.stage_evidence(spark, data_dir(SF)).select("target_id", "score")
    plan = plan_text(staged)
    assert "to_variant_object" not in plan
    assert "textMiningSentences" not in plan


def test_no_query_uses_python_udfs(spark):
    for name in ("datasource_profile", "source_agreement", "literature_target_cooccurrence",
                 "similar_diseases_by_targets", "target_lookup", "genetic_best_signal", "datatype_score_pivot"):
        plan = plan_text(getattr(jobs, name)(spark, data_dir(SF)))
        assert "Python" not in plan, name
