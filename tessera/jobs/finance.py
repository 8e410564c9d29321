"""Finance jobs: ``(spark, tables_dir) -> DataFrame``.

Views are returned as lazy DataFrames; jobs that publish a table write it under
the session's output root and return it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.profile import profile_stored_tables
from ..plans import claim_fact, claims, contracts, members, revenue
from ..sources.sinks import (
    PublishedColumn,
    conform_schema,
    monthly_partition_sink,
    overwrite_and_read,
)
from ..sources.tables import OPERATIONAL_TABLES, Tables, trailing_month_scan, month_range
from ..sources.versions import read_table
from .progress import StepLog

AS_OF_MONTH = 202412


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- claim line columns --------------------------------------------------------------------


def claim_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_age_band(t["claim_line"], t["member"])


def claim_amounts_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_amounts_rounded(_t(spark, tables_dir)["claim_line"])


def claim_admin_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_admin_fee(_t(spark, tables_dir)["claim_line"])


def claim_provider_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_provider_network(t["claim_line"], t["entity"])


def claim_self_referral_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_self_referral_flags(t["claim_line"], t["provider_link"])


def claim_emergency_sibling_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_emergency_sibling_flag(_t(spark, tables_dir)["claim_line"])


def claim_bundle_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_bundle_flag(t["claim_line"], t["bundle_item"])


def claim_provider_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_provider_roles(t["claim_line"], t["entity"], t["member"])


def claim_provider_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_provider_class(t["claim_line"], t["entity"], t["code_table"])


def authorization_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.authorization_surrogate_key(_t(spark, tables_dir)["claim_line"])


def claim_bundle_items(spark: SparkSession, tables_dir: str, file_month: int = AS_OF_MONTH) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.bundle_items_of_month(t["claim_line"], t["bundle_item"], file_month)


# --- entity, contract and code dimensions --------------------------------------------------


def entity_name_tidy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.entity_name_tidy(_t(spark, tables_dir)["entity"])


def entity_party_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.entity_party_type(_t(spark, tables_dir)["entity"])


def procedure_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.procedure_latest_version(_t(spark, tables_dir)["code_table"])


def procedure_short_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.procedure_short_name(_t(spark, tables_dir)["code_table"])


def contract_code_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.contract_code_numeric(_t(spark, tables_dir)["contract"])


def contract_segment_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return contracts.contract_segment_detail(t["contract"], t["code_table"], "contracts")


def contract_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return contracts.contract_segment(t["contract"], t["code_table"], "contracts")


def contract_latest_suspension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return contracts.contract_latest_suspension(t["contract"], t["contract_event"], t["code_table"])


def contract_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    dim = contracts.contract_dimension(t["contract"], t["contract_event"], t["code_table"])
    return overwrite_and_read(dim, storage.table_path(spark, tables_dir, "contract_dimension"))


def new_sale_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return contracts.new_sale_sellers(t["contract"], t["entity"])


# --- monthly views ------------------------------------------------------------------------


def trailing_month_claims(spark: SparkSession, tables_dir: str, as_of: int = AS_OF_MONTH, n: int = 3) -> DataFrame:
    return trailing_month_scan(spark, _t(spark, tables_dir).path("claim_line"), as_of, n, "file_month")


def claim_cost_by_contract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_cost_by_contract_month(_t(spark, tables_dir)["claim_line"])


def claim_runoff_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_runoff_triangle(_t(spark, tables_dir)["claim_line"])


def claim_reserve_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_reserve_estimate(_t(spark, tables_dir)["claim_line"])


def contract_cost_per_member(spark: SparkSession, tables_dir: str, first_month: int = 202301, last_month: int = AS_OF_MONTH) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.contract_cost_per_member(t["claim_line"], t["enrolment"], first_month, last_month)


def contract_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.contract_loss_ratio(t["claim_line"], t["revenue_line"])


def top_providers_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.top_providers_by_cost(_t(spark, tables_dir)["claim_line"])


def claim_cost_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_cost_by_age_band(t["claim_line"], t["member"])


def claim_cost_by_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_cost_by_segment_month(t["claim_line"], t["code_table"])


def members_served_by_provider_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.members_served_by_provider_approx(_t(spark, tables_dir)["claim_line"])


def revenue_billing_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_billing_discount(_t(spark, tables_dir)["revenue_line"])


def amount_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.amount_report_text(_t(spark, tables_dir)["revenue_line"])


def revenue_by_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.revenue_by_segment_month(t["revenue_line"], t["code_table"], AS_OF_MONTH)


def member_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return members.member_identity_components(t["member"], t["enrolment"])


def person_coverage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return members.person_coverage_periods(t["member"], t["enrolment"])


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profile_stored_tables(spark, {name: t.path(name) for name in OPERATIONAL_TABLES})


# --- published tables ------------------------------------------------------------------------

QUARANTINE_COLUMNS = (
    PublishedColumn("chave", "bigint"),
    PublishedColumn("file_month", "int"),
    PublishedColumn("motivo", "string", 40),
)


def claim_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted lines to the claim stage and rejected ones to quarantine; return the rejected."""
    t = _t(spark, tables_dir)
    accepted, rejected = claims.claim_line_validation(t["claim_line"])
    stage = conform_schema(accepted, [PublishedColumn(f.name, f.dataType.simpleString())
                                      for f in t["claim_line"].schema.fields], "claim_stage")
    overwrite_and_read(stage, storage.table_path(spark, tables_dir, "claim_stage"))
    q = conform_schema(rejected, QUARANTINE_COLUMNS, "claim_quarantine")
    return overwrite_and_read(q, storage.table_path(spark, tables_dir, "claim_quarantine"))


def claim_month_partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two overlapping batches written month by month into a fresh table; returns the table."""
    raw = _t(spark, tables_dir)["claim_line"]
    path = storage.fresh_run_dir(spark, tables_dir, "claim_fact_by_month")
    first = raw.where(F.col("file_month").between(202301, 202406))
    second = raw.where(F.col("file_month").between(202406, 202412))
    monthly_partition_sink(first, path, "file_month")
    monthly_partition_sink(second, path, "file_month")
    return read_table(spark, path, raw.schema).select(*raw.columns)


def claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_fact.claim_lines(_t(spark, tables_dir))


def claim_cost_fact(spark: SparkSession, tables_dir: str, months: list[int] | None = None) -> DataFrame:
    """Store the cost fact, one partition per file month; returns the stored months.

    Without ``months`` every file month is rebuilt in one plan; with them, only
    those partitions are replaced.
    """
    t = _t(spark, tables_dir)
    rows = claim_fact.claim_cost_fact(t, months, partition_col="file_month")
    path = storage.table_path(spark, tables_dir, "claim_cost_fact")
    monthly_partition_sink(rows, path, "file_month", clustered=True)
    stored = read_table(spark, path, rows.schema)
    return stored if months is None else stored.where(F.col("file_month").isin(months))


def claim_file_months(spark: SparkSession, tables_dir: str) -> list[int]:
    """The file months present in the claim lines (a calendar-bounded list)."""
    rows = _t(spark, tables_dir)["claim_line"].select("file_month").distinct().collect()
    return sorted(int(r[0]) for r in rows if r[0] is not None)


def revenue_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the trailing 24 months of the revenue fact, one partition per month."""
    t = _t(spark, tables_dir)
    rows = revenue.revenue_fact(t["revenue_line"], t["entity"], t["contract"], t["code_table"], t["member"],
                                t["care_cost"], AS_OF_MONTH)
    path = storage.table_path(spark, tables_dir, "revenue_fact")
    monthly_partition_sink(rows, path, "competencia")
    stored = read_table(spark, path, rows.schema)
    window = month_range(rows_first_month(AS_OF_MONTH), AS_OF_MONTH)
    return stored.where(F.col("competencia").isin(window))


def rows_first_month(as_of: int, n: int = revenue.REVENUE_WINDOW_MONTHS) -> int:
    from ..sources.tables import trailing_months

    return trailing_months(as_of, n)[0]


def finance_reload(
    spark: SparkSession, tables_dir: str, stop_after: str | None = None, months_per_step: int = 6
) -> DataFrame | None:
    """The whole finance reload, restartable by blocks of file months.

    Steps: the contract dimension, then the cost fact ``months_per_step`` file
    months at a time (each step replaces its months' partitions in one plan),
    then the trailing revenue fact. Every step replaces only its own output, so
    re-running a step is harmless, and the step log lets a stopped run resume at
    the first unfinished block; ``months_per_step=1`` restarts month by month.
    ``stop_after`` ends the run after the named step (``claim_cost_fact:<first
    month>-<last month>`` for a block), as an interrupted run would. Returns the
    cost fact.
    """
    log = StepLog(spark, tables_dir, "finance_reload", f"{AS_OF_MONTH}:{months_per_step}")
    steps = [("contract_dimension", lambda: contract_dimension(spark, tables_dir))]
    months = claim_file_months(spark, tables_dir)
    for i in range(0, len(months), months_per_step):
        block = months[i:i + months_per_step]
        steps.append((f"claim_cost_fact:{block[0]}-{block[-1]}",
                      lambda b=block: claim_cost_fact(spark, tables_dir, b)))
    steps.append(("revenue_fact", lambda: revenue_fact(spark, tables_dir)))
    for name, run in steps:
        if not log.done(name):
            run()
            log.mark(name)
        if stop_after == name:
            return None
    log.finish()
    return read_table(spark, storage.table_path(spark, tables_dir, "claim_cost_fact"))


def claim_cost_by_provider_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_cost_by_provider_network(t["claim_line"], t["entity"])


def claim_cost_by_procedure_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return claims.claim_cost_by_procedure_group(t["claim_line"], t["code_table"])


def segment_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.segment_loss_ratio(t["claim_line"], t["revenue_line"], t["code_table"])
