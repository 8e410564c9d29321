"""Reading the operational tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


SCREENING_TABLES = ("enrolment", "member", "exam_claim", "care_registry")
FINANCE_TABLES = (
    "code_table",
    "entity",
    "contract",
    "contract_event",
    "claim_line",
    "bundle_item",
    "revenue_line",
    "member",
)
RIDES_TABLES = ("trip",)
RACING_TABLES = ("lineitem", "supplier", "nation")

OPERATIONAL_TABLES = (
    "code_table",
    "entity",
    "contract",
    "contract_event",
    "member",
    "enrolment",
    "exam_claim",
    "care_registry",
    "claim_line",
    "bundle_item",
    "revenue_line",
    "trip",
)


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """All columns and rows of a Parquet dataset (file or folder)."""
    return spark.read.parquet(path)


def filtered_scan(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """A column and row subset of a stored extract.

    The filter and the projection are plain DataFrame operations, so Catalyst pushes
    the predicate into the Parquet reader (row-group skipping) and reads only the
    selected columns.
    """
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def trailing_months(as_of_month: int, n: int) -> list[int]:
    """The ``n`` calendar month keys ending with ``as_of_month`` (yyyyMM), oldest first."""
    if n < 1:
        raise ValueError("n must be at least 1")
    idx = (as_of_month // 100) * 12 + (as_of_month % 100) - 1
    out = []
    for i in range(idx - n + 1, idx + 1):
        out.append((i // 12) * 100 + i % 12 + 1)
    return out


def month_range(first_month: int, last_month: int) -> list[int]:
    """Every calendar month key from ``first_month`` to ``last_month`` inclusive."""
    lo = (first_month // 100) * 12 + (first_month % 100) - 1
    hi = (last_month // 100) * 12 + (last_month % 100) - 1
    return [(i // 12) * 100 + i % 12 + 1 for i in range(lo, hi + 1)]


def trailing_month_scan(
    spark: SparkSession, path: str, as_of_month: int, n: int, month_col: str = "file_month"
) -> DataFrame:
    """Rows of the last ``n`` months up to ``as_of_month``, as one scan.

    The month list is a literal ``IN`` filter on the month column, so a dataset
    partitioned by that column is pruned to the listed folders and a flat file
    skips row groups by their statistics. Months without rows are simply absent.
    """
    months = trailing_months(as_of_month, n)
    return spark.read.parquet(path).where(F.col(month_col).isin(months))


class Tables:
    """Lazy access to the tables of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_location(self.dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


__all__ = [
    "Tables",
    "filtered_scan",
    "month_range",
    "parquet_scan",
    "table_location",
    "trailing_month_scan",
    "trailing_months",
]
