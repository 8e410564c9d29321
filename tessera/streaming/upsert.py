"""Result tables of streams: each micro-batch appends the rows it changed.

A streaming aggregation in update mode emits, per micro-batch, the new full value of
every group it changed. ``add_changes`` stores just these rows, so a batch costs what it
changed; ``latest`` takes the newest row of each key on reading. A batch replayed after a
failure adds the same rows again, which changes nothing. After ``MAX_CHANGES`` batches
the table is written once as it reads, so that readers open few folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..sources.versions import VERSION, add_changes, change_count, read_changes, write_version

MAX_CHANGES = 100

#: The state of a stream lies in at most this many partitions. In every batch the task of each one
#: reports on all of them to the driver, so these reports grow with the square of their number.
STATE_PARTITIONS = 64


def latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType | str) -> DataFrame:
    """The newest row of each key."""
    rows = read_changes(spark, path, schema)
    values = [name for name in rows.columns if name not in (*keys, VERSION)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), VERSION).alias("_row"))
    return newest.select(*keys, *(F.col(f"_row.{name}").alias(name) for name in values))


def upsert(changed: DataFrame, path: str, read: Callable[[], DataFrame]) -> str:
    """Add the changed rows and return their folder; ``read`` gives the table as it reads, for the occasional rewrite."""
    folder = add_changes(changed, path)
    if change_count(changed.sparkSession, path) > MAX_CHANGES:
        write_version(read(), path)
    return folder


def start_stateful(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream with at most ``STATE_PARTITIONS`` partitions of state.

    A stream takes this number from the session when it first starts and keeps it in its
    checkpoint; the session's own setting is as before afterwards.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def run_to_completion(writer_factory: Callable[[], object]) -> None:
    """Start a stream with an available-now trigger and wait until it has read everything."""
    query = writer_factory()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")
