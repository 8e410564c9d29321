"""Screening jobs: ``(spark, tables_dir) -> DataFrame``.

Each job reads the operational tables of ``tables_dir``, runs its plan, writes the
table it publishes under the session's output root and returns that table as
stored. Defaults: months 202301..202412, as-of month 202412.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import storage
from ..plans import screening as plan
from ..sources.sinks import conform_schema, overwrite_and_read, replace_period
from ..sources.tables import Tables, month_range
from ..sources.versions import locations, read_table
from .progress import StepLog

FIRST = plan.DEFAULT_FIRST_MONTH
LAST = plan.DEFAULT_LAST_MONTH


def _history_schema() -> T.StructType:
    from pyspark.sql.types import _parse_datatype_string

    return T.StructType(
        [T.StructField(c.name, _parse_datatype_string(c.type)) for c in plan.SNAPSHOT_COLUMNS]
    )


def write_cohort_history(
    spark: SparkSession, tables_dir: str, first_month: int = FIRST, last_month: int = LAST
) -> DataFrame:
    """Replace every month of the range in the cohort history; returns those months."""
    t = Tables(spark, tables_dir)
    rows = plan.cohort_snapshot(t["enrolment"], t["member"], first_month, last_month)
    published = conform_schema(rows, plan.SNAPSHOT_COLUMNS, "cohort_history")
    path = storage.table_path(spark, tables_dir, "cohort_history")
    months = month_range(first_month, last_month)
    replace_period(published, path, "compreferencia", months)
    hist = read_table(spark, path, _history_schema())
    return hist.where(hist.compreferencia.isin(months)).select(*[c.name for c in plan.SNAPSHOT_COLUMNS])


def enrolment_month_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.enrolment_month_expand(t["enrolment"], FIRST, LAST)


def screening_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.screening_cohort(t["enrolment"], t["member"], LAST)


def product_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.product_network_of_members(t["member"])


def cohort_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_cohort_history(spark, tables_dir, FIRST, LAST)


def _cohort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort columns the reports need, for the default months."""
    t = Tables(spark, tables_dir)
    return plan.cohort_members(t["enrolment"], t["member"], FIRST, LAST)


def cohort_care_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = plan.cohort_care_team(_cohort_rows(spark, tables_dir), t["care_registry"])
    return overwrite_and_read(rows, storage.table_path(spark, tables_dir, "cohort_care_team"))


def exam_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = plan.exam_extract(t["exam_claim"])
    return overwrite_and_read(rows, storage.table_path(spark, tables_dir, "exam_stage"))


def screening_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = plan.screening_status(_cohort_rows(spark, tables_dir), t["exam_claim"], LAST, FIRST, LAST)
    return overwrite_and_read(rows, storage.table_path(spark, tables_dir, "screening_status"))


def screening_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    care = plan.cohort_care_team(_cohort_rows(spark, tables_dir), t["care_registry"])
    rows = plan.screening_detail(care, t["exam_claim"].distinct())
    return overwrite_and_read(rows, storage.table_path(spark, tables_dir, "screening_detail"))


def screening_coverage_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cohort = _cohort_rows(spark, tables_dir)
    status = plan.screening_status(cohort, t["exam_claim"], LAST, FIRST, LAST)
    care = plan.cohort_care_team(cohort, t["care_registry"])
    return plan.coverage_by_clinic(status, care)


def screening_recall_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.screening_recall_list(
        _cohort_rows(spark, tables_dir), t["member"], t["care_registry"], t["exam_claim"], LAST, FIRST)


def run_screening_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_month: int = FIRST,
    last_month: int = LAST,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Rebuild the screening history of a month range and the outputs of all stored months.

    Months outside the range keep their history and stay in the care team, status
    and detail tables.

    Steps run in order and each replaces its output as a whole (or month by month
    for the history), so re-running a step never duplicates rows. A step log under
    the output root records finished steps of this exact run (same input folder
    and months); a restart skips them and resumes with the first unfinished one.
    ``stop_after`` ends the run after the named step, as an interrupted run would,
    and returns None; a completed run returns the status table.
    """
    t = Tables(spark, tables_dir)
    log = StepLog(spark, tables_dir, "screening_backfill", f"{first_month}-{last_month}")
    p_care = storage.table_path(spark, tables_dir, "cohort_care_team")
    p_exam = storage.table_path(spark, tables_dir, "exam_stage")
    p_status = storage.table_path(spark, tables_dir, "screening_status")
    p_detail = storage.table_path(spark, tables_dir, "screening_detail")
    p_hist = storage.table_path(spark, tables_dir, "cohort_history")

    def history() -> DataFrame:
        return read_table(spark, p_hist, _history_schema())

    def status() -> DataFrame:
        stored = [int(name.partition("=")[2]) for name in locations(spark, p_hist)]
        return plan.screening_status(
            history(), read_table(spark, p_exam), max(stored), min(stored), max(stored))

    steps = [
        ("history", lambda: write_cohort_history(spark, tables_dir, first_month, last_month)),
        ("care_team", lambda: overwrite_and_read(
            plan.cohort_care_team(history(), t["care_registry"]), p_care)),
        ("exam_stage", lambda: overwrite_and_read(plan.exam_extract(t["exam_claim"]), p_exam)),
        ("status", lambda: overwrite_and_read(status(), p_status)),
        ("detail", lambda: overwrite_and_read(
            plan.screening_detail(read_table(spark, p_care), read_table(spark, p_exam)),
            p_detail)),
    ]
    for name, run in steps:
        if not log.done(name):
            run()
            log.mark(name)
        if stop_after == name:
            return None
    log.finish()
    return read_table(spark, p_status)


def screening_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_screening_backfill(spark, tables_dir, FIRST, LAST)
