"""Route trip counts maintained while ride rows stream in.

Every row counts (repeats included), so there is no de-duplication: the state
is one count per (group, departure, destination), and rows arriving days late
still update their route. Changed routes are added to the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import concat_text, upper_text
from .upsert import latest, start_stateful, upsert

ROUTE_KEYS = ("agrupamento", "bairropartida", "bairrodestino")
RESULT = "agrupamento string, bairropartida string, bairrodestino string, rota string, viagens long"


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return latest(spark, path, ROUTE_KEYS, RESULT)


def route_count_state(trips: DataFrame) -> DataFrame:
    return (
        trips.select(upper_text("grup").alias("agrupamento"), "bairropartida", "bairrodestino")
        .groupBy(*ROUTE_KEYS)
        .agg(F.count(F.lit(1)).alias("viagens"))
    )


def start(trip_stream: DataFrame, result_path: str, checkpoint: str, trigger_available_now: bool = True):
    counts = route_count_state(trip_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *ROUTE_KEYS,
            concat_text("bairropartida", F.lit(" - "), "bairrodestino").alias("rota"),
            "viagens",
        )
        upsert(rows, result_path, lambda: read_result(batch.sparkSession, result_path))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(writer, trip_stream.sparkSession)
