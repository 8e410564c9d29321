"""Table profiling: row count and, per column, type and non-NULL count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: tabela, coluna, tipo, nao_nulos, linhas.

    All counts come from a single aggregation (one scan, partial aggregates);
    the one-row result is unpivoted into one row per column.
    """
    # Stated as SQL text: a wide table has hundreds of expressions, and building each one
    # from Python would take longer than counting.
    columns = [(f.name, f.dataType.simpleString().lower()) for f in df.schema.fields]
    counts = df.selectExpr("count(1) AS linhas", *(f"count({_name(c)}) AS _{i}" for i, (c, _) in enumerate(columns)))
    rows = ", ".join(f"struct({_text(c)} AS coluna, {_text(kind)} AS tipo, _{i} AS nao_nulos)" for i, (c, kind) in enumerate(columns))
    return counts.selectExpr(f"{_text(table)} AS tabela", "linhas", f"inline(array({rows}))").select(
        "tabela", "coluna", "tipo", "nao_nulos", "linhas")


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, stacked."""
    out = None
    for name, df in tables.items():
        p = table_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def profile_stored_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Profiles of several Parquet tables, from the counts in their file footers.

    Parquet files state the number of values and of NULLs of every column. Spark's newer
    file reader answers counts from them, without reading any rows. It is chosen in a
    session of its own, so other queries keep their settings.
    """
    footers = spark.newSession()
    older = footers.conf.get("spark.sql.sources.useV1SourceList").split(",")
    footers.conf.set("spark.sql.sources.useV1SourceList", ",".join(s for s in older if s.strip() != "parquet"))
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return profile_tables({name: footers.read.parquet(path) for name, path in paths.items()})
