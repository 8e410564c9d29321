"""Append-only step log that lets a multi-step job resume after a stop.

Each finished step appends one row ``(run_key, generation, step)`` to a small
Parquet table under the output root. A run's generation is the number of times it
has finished before; a restart of an unfinished run sees the steps already done in
the current generation and skips them. Finishing appends a closing row, so the
next run of the same parameters starts a new generation and recomputes every step.
Nothing is ever deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import storage

_FINISHED = "__finished__"
_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("at", T.DoubleType()),
    ]
)


class StepLog:
    def __init__(self, spark: SparkSession, tables_dir: str, job: str, params: str):
        self.spark = spark
        self.path = storage.table_path(spark, tables_dir, f"_steps/{job}")
        self.run_key = f"{job}:{params}"
        self._rows = self._load()
        finished = [g for g, s in self._rows if s == _FINISHED]
        self.generation = (max(finished) + 1) if finished else 0

    def _load(self) -> list[tuple[int, str]]:
        if not storage.path_exists(self.spark, self.path):
            return []
        df = self.spark.read.schema(_SCHEMA).parquet(self.path)
        rows = df.where(F.col("run_key") == self.run_key).select("generation", "step").collect()
        return [(int(r[0]), r[1]) for r in rows]

    def done(self, step: str) -> bool:
        return (self.generation, step) in self._rows

    def _append(self, step: str) -> None:
        row = [(self.run_key, self.generation, step, time.time())]
        self.spark.createDataFrame(row, _SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self._rows.append((self.generation, step))

    def mark(self, step: str) -> None:
        self._append(step)

    def finish(self) -> None:
        self._append(_FINISHED)
