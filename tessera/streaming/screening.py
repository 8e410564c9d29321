"""Screening status kept current while exam claims stream in and the cohort grows.

The status of a cohort member-month depends only on the smallest qualifying gap to any
exam of the same tax id, and another exam can only lower it. So both sides are joined
with what the other one has stored: exams of a micro-batch with the stored cohort, and
new cohort rows (a later month, a new enrolment) with the stored exams. The gaps found
are added to a table of their own; readers take the smallest one of each cohort row.
Exams can arrive in any order or months late, and a repeated batch changes nothing.

A gap belongs to a cohort row as it was when the gap was found, with its tax id and its
lower bound. A row that changes is a new row, and one that leaves the cohort is no
longer read, so nothing has to be taken back.

Exams are de-duplicated in streaming state on (tax id, exam month), the only
part of an exam the status uses. The cohort is partitioned by a hash bucket of the tax
id, and a micro-batch reads only the buckets its exams fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions import rules
from ..functions.dates import month_index, month_index_of_date
from ..functions.text import strip_chars
from ..plans.screening import growing
from ..sources.versions import VERSION, is_published, read_changes, read_table, write_version
from .upsert import start_stateful, upsert

STATUS_KEYS = ("chavebeneficiarioplanosaude", "carteirinha", "compreferencia")
COHORT_ROW = (*STATUS_KEYS, "cpf", "lo")
TAX_BUCKETS = 256
BUCKET = "_bucket"

EXAMS = "cpf string, exam_idx int"
GAPS = "chavebeneficiarioplanosaude long, carteirinha string, compreferencia int, cpf string, lo int, gap int"


def tax_bucket(tax_id: str = "cpf"):
    """Partition bucket of a tax id (NULL for a NULL tax id)."""
    return F.when(F.col(tax_id).isNotNull(), F.pmod(F.xxhash64(tax_id), F.lit(TAX_BUCKETS)).cast("int"))


def cohort_with_lower_bound(history: DataFrame, as_of_month: int) -> DataFrame:
    """Cohort rows with a card, with ``lo`` (0 if the card occurs in a month other than
    ``as_of_month``, else 1) and the month index."""
    cohort = history.where(F.col("carteirinha").isNotNull()).select(
        "chavebeneficiarioplanosaude", "carteirinha", "cpf", "compreferencia"
    ).distinct()
    other = cohort.groupBy("carteirinha").agg(
        F.max((F.col("compreferencia") != as_of_month).cast("int")).alias("_other")
    )
    return cohort.join(growing(other), "carteirinha").select(
        "chavebeneficiarioplanosaude", "carteirinha", "cpf", "compreferencia",
        F.when(F.col("_other") == 1, F.lit(0)).otherwise(F.lit(1)).alias("lo"),
        month_index("compreferencia").alias("month_idx"),
        tax_bucket().alias(BUCKET),
    )


def exam_months(exams: DataFrame) -> DataFrame:
    """(tax id, exam month index) of performed exams, de-duplicated."""
    return (
        exams.where(F.col("data_realizacao").isNotNull())
        .select(
            strip_chars("cpf_beneficiario", ".-").alias("cpf"),
            month_index_of_date("data_realizacao").alias("exam_idx"),
        )
        .where(F.col("cpf").isNotNull())
        .dropDuplicates(["cpf", "exam_idx"])
    )


def candidate_gaps(cohort: DataFrame, exams: DataFrame) -> DataFrame:
    """Smallest qualifying gap per cohort row from the given exams."""
    gap = F.col("month_idx") - F.col("exam_idx")
    return (
        cohort.join(growing(exams.select("cpf", "exam_idx")), "cpf").withColumn("gap", gap.cast("int"))
        .where(F.col("gap").between(F.col("lo"), F.lit(rules.OVERDUE_MAX_GAP)))
        .groupBy(*COHORT_ROW).agg(F.min("gap").alias("gap"))
    )


def stored_exams(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_changes(spark, f"{work_dir}/exams", EXAMS).drop(VERSION).distinct()


def stored_gaps(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_changes(spark, f"{work_dir}/gaps", GAPS).groupBy(*COHORT_ROW).agg(F.min("gap").alias("gap"))


def refresh_cohort(cohort: DataFrame, work_dir: str) -> None:
    """Make ``cohort`` (of ``cohort_with_lower_bound``) the stored one; only new rows meet the stored exams.

    The cohort is published last: after a stop in between, the same rows are new again.
    """
    spark = cohort.sparkSession
    path = f"{work_dir}/cohort"
    storage.checkpoint_dir(spark)
    cohort = cohort.checkpoint()
    new = cohort
    if is_published(spark, path):
        stored = read_table(spark, path, cohort.schema).select(*cohort.columns)
        new = cohort.subtract(stored)
        if new.isEmpty() and stored.subtract(cohort).isEmpty():
            return
    if is_published(spark, f"{work_dir}/exams"):
        upsert(candidate_gaps(new, stored_exams(spark, work_dir)), f"{work_dir}/gaps", lambda: stored_gaps(spark, work_dir))
    write_version(cohort, path, BUCKET)


def start(exam_stream: DataFrame, work_dir: str, trigger_available_now: bool = True):
    """Start adding the gaps of arriving exams to the tables in ``work_dir``, which holds the cohort."""
    spark: SparkSession = exam_stream.sparkSession
    exams = exam_months(exam_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Stored first and read back: the streaming batch is computed once.
        folder = upsert(batch, f"{work_dir}/exams", lambda: stored_exams(spark, work_dir))
        arrived = spark.read.schema(EXAMS).parquet(folder)
        # The buckets a batch touches: at most TAX_BUCKETS small integers.
        touched = [r[0] for r in arrived.select(tax_bucket()).distinct().collect()]
        if touched:
            cohort = read_table(spark, f"{work_dir}/cohort").where(F.col(BUCKET).isin(touched))
            upsert(candidate_gaps(cohort, arrived), f"{work_dir}/gaps", lambda: stored_gaps(spark, work_dir))

    writer = exams.writeStream.outputMode("append").option(
        "checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(sink)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(writer, spark)


def read_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """The published status columns of the stored cohort."""
    cohort = read_table(spark, f"{work_dir}/cohort")
    nearest = cohort.join(growing(stored_gaps(spark, work_dir)), list(COHORT_ROW), "left").groupBy(
        *STATUS_KEYS).agg(F.min("gap").alias("gap"))
    flags = rules.exclusive_flags("gap")
    return nearest.select(
        F.col("chavebeneficiarioplanosaude").cast("bigint").alias("chavebeneficiarioplanosaude"),
        "carteirinha",
        flags["em_dia"].alias("em_dia"),
        flags["em_atraso"].alias("em_atraso"),
        flags["sem_exames"].alias("sem_exames"),
        F.col("compreferencia").cast("int").alias("compreferencia"),
    )
