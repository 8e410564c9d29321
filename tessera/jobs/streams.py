"""Incremental jobs on Structured Streaming: ``(spark, tables_dir) -> DataFrame``.

Each job streams one input table (a folder of Parquet files or a single file),
keeps its result table current and returns it after everything available has
been read. The result table and the stream checkpoint sit together under the
output root, so a stopped run restarted with the same folder resumes from the
last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..plans import screening as screening_plan
from ..sources.tables import Tables
from ..streaming import claims as claim_stream
from ..streaming import rides as ride_stream
from ..streaming import screening as screening_stream
from ..streaming.upsert import run_to_completion

#: A micro-batch takes new files up to about this size. Its fixed cost (state commits, a folder
#: of changes) is then paid once for much data, not once for each small file.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over a Parquet path with the schema of what is there now."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        # A single-file table: watch its folder for that file name only.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return storage.table_path(spark, tables_dir, f"_streams/{name}")


def maintain_claim_cost(spark: SparkSession, source_path: str, work_dir: str) -> DataFrame:
    result = f"{work_dir}/result"
    run_to_completion(lambda: claim_stream.start(read_stream(spark, source_path), result, f"{work_dir}/checkpoint"))
    return claim_stream.read_result(spark, result)


def claim_cost_stream_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintain_claim_cost(spark, t.path("claim_line"), stream_dir(spark, tables_dir, "claim_cost_monthly"))


def maintain_route_counts(spark: SparkSession, source_path: str, work_dir: str) -> DataFrame:
    result = f"{work_dir}/result"
    run_to_completion(lambda: ride_stream.start(read_stream(spark, source_path), result, f"{work_dir}/checkpoint"))
    return ride_stream.read_result(spark, result)


def route_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintain_route_counts(spark, t.path("trip"), stream_dir(spark, tables_dir, "route_counts"))


def maintain_screening_status(
    spark: SparkSession, tables_dir: str, exam_path: str, work_dir: str,
    first_month: int = screening_plan.DEFAULT_FIRST_MONTH,
    last_month: int = screening_plan.DEFAULT_LAST_MONTH,
    as_of_month: int = screening_plan.DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Status after all exams at ``exam_path``, for the cohort of the months as it is now."""
    t = Tables(spark, tables_dir)
    history = screening_plan.cohort_snapshot(t["enrolment"], t["member"], first_month, last_month)
    screening_stream.refresh_cohort(screening_stream.cohort_with_lower_bound(history, as_of_month), work_dir)
    run_to_completion(lambda: screening_stream.start(read_stream(spark, exam_path), work_dir))
    return screening_stream.read_status(spark, work_dir)


def screening_status_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintain_screening_status(
        spark, tables_dir, t.path("exam_claim"), stream_dir(spark, tables_dir, "screening_status")
    )
