"""Small helpers shared by the corpus operators: work tables, shared files, text columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..sources.tables import table_location

#: Texts are turned into Python values in slices of at most this size; a longer text comes alone.
SLICE_BYTES = 1_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(tables_dir, name))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder name on the shared storage of the session; nothing is created yet."""
    return f"{storage.output_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet on shared storage and return a reader of it.

    Cuts the lineage: work after it restarts from the files when an executor is lost,
    and a plan that uses the table twice does not compute it twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_shared(path: str):
    """(file system, path on it) for a folder that the driver and all executors share."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def runs(sizes, max_size: int, max_rows: int = 256) -> Iterator[tuple[int, int]]:
    """(first row, row after the last) of consecutive runs of at most ``max_size`` in all; a larger row comes alone."""
    import numpy as np

    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = min(start + max_rows, max(start + 1, int(np.searchsorted(ends, before + max_size, "right"))))
        yield start, stop
        start = stop


def slices(column, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list]]:
    """(first row, Python values) of an Arrow column of texts, a few at a time to bound memory."""
    import pyarrow.compute as pc

    for start, stop in runs(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), max_bytes):
        yield start, column.slice(start, stop - start).to_pylist()
