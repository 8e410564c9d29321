"""Claim cost per file month and contract, maintained while claim lines stream in.

Lines are de-duplicated on their key in streaming state, so a re-sent line counts
once whenever it arrives; the key state is kept without a watermark because a
copy may arrive at any time. Counts and sums are a streaming aggregation in
update mode whose changed groups are added to the result table.
On a large cluster the state should live in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on local disk
with incremental checkpoints instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.claims import money_sum
from .upsert import latest, start_stateful, upsert

RESULT_KEYS = ("file_month", "contratante")
RESULT = "file_month int, contratante long, linhas long, custo decimal(28,6)"


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return latest(spark, path, RESULT_KEYS, RESULT)


def monthly_contract_cost(lines: DataFrame) -> DataFrame:
    """The streaming (or batch) aggregate: distinct lines and their cost per month and contract."""
    unique = lines.select("chave", "file_month", "contratante", "total").dropDuplicates(["chave"])
    return unique.groupBy(*RESULT_KEYS).agg(
        F.count(F.lit(1)).alias("linhas"), money_sum("total").alias("custo")
    )


def start(lines_stream: DataFrame, result_path: str, checkpoint: str, trigger_available_now: bool = True):
    """Start the maintained aggregate; returns the streaming query."""
    agg = monthly_contract_cost(lines_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.select("file_month", "contratante", "linhas", "custo"), result_path,
               lambda: read_result(batch.sparkSession, result_path))

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(writer, lines_stream.sparkSession)
