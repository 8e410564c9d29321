"""Plan shapes that keep the jobs scalable: pushdown, pruning, partial limits, no
row-at-a-time Python and no pairwise joins."""

import pytest

from tessera.jobs import finance, rides, screening
from tessera.plans import screening as plan
from tessera.plans.reference import available
from tessera.sources.tables import Tables
from tessera.streaming import screening as stream

from .test_reference_sql import job


@pytest.fixture(autouse=True)
def full_metadata(spark):
    # Print scan metadata (pushed filters, read schema) without truncation.
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_months_are_pushed_to_the_scan(spark, data_root):
    plan = plan_of(finance.trailing_month_claims(spark, f"{data_root}/sf0.001"))
    assert "In(file_month, [202410,202411,202412])" in plan


def test_monthly_cost_reads_only_its_columns(spark, data_root):
    plan = plan_of(finance.claim_cost_by_contract_month(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<codigocontrato:string,scompetencia:date,total:decimal(18,6)>" in plan


def test_top_k_limits_before_the_shuffle(spark, data_root):
    for df in (finance.top_providers_by_cost(spark, f"{data_root}/sf0.001"),
               rides.top_riders_by_spend(spark, f"{data_root}/sf0.001")):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_cohort_filters_reach_the_member_scan(spark, data_root):
    plan = plan_of(screening.screening_cohort(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(sexo,FEMININO)" in plan
    assert "EqualTo(classe_beneficiario,-1895935845)" in plan


LAZY = [n for n in available() if n not in {
    # These publish a table and return it as stored; their plans are scans.
    "cohort_snapshot", "cohort_care_team", "exam_extract", "screening_status", "screening_detail",
    "screening_backfill", "screening_status_incremental", "claim_cost_stream_monthly",
    "route_counts_stream", "claim_month_partition_write", "claim_line_validation", "trip_staging",
    "repeated_request_times",
}]


@pytest.mark.parametrize("name", LAZY)
def test_no_python_rows_and_no_pairwise_joins(spark, data_root, name):
    plan = plan_of(job(name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_clinic_coverage_copies_no_members_to_the_driver(spark, data_root):
    assert "Broadcast" not in plan_of(screening.screening_coverage_by_clinic(spark, f"{data_root}/sf0.001"))


def test_recall_list_copies_no_members_to_the_driver(spark, data_root):
    assert "Broadcast" not in plan_of(screening.screening_recall_list(spark, f"{data_root}/sf0.001"))


def test_kept_screening_status_copies_no_members_to_the_driver(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    cohort = stream.cohort_with_lower_bound(plan.cohort_snapshot(tables["enrolment"], tables["member"]), 202412)
    assert "Broadcast" not in plan_of(stream.candidate_gaps(cohort, stream.exam_months(tables["exam_claim"])))


def test_few_members_need_a_small_sketch(spark, data_root):
    plan = plan_of(finance.members_served_by_provider_approx(spark, f"{data_root}/sf0.001"))
    assert "hll_sketch_agg(dependente" in plan  # starts as a short list, not with all registers
