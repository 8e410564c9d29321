"""Ranking within groups: top-k per group and positions over very large groups.

``top_k_per_group`` filters a window rank, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each task keeps at most ``k`` rows per
group, so a group holding a third of all rows sends only ``k`` rows per task.

``positions`` numbers every row of every group 1, 2, ... in a total order
without putting a group into one task: a global range-partitioned sort splits a
large group across many tasks, each task numbers its rows locally, and a small
table of per-(task, group) counts gives each task its offset. The numbered rows
are checkpointed to the session's checkpoint directory, so the counts and the
rows they are joined back to come from one evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import storage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, position_col: str = "posicao"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)


def last_n(df: DataFrame, order: Sequence[tuple[str, bool]], n: int, position_col: str = "linha") -> DataFrame:
    """The last ``n`` rows by ``order`` (columns with True for ascending), numbered 1..n in that order.

    Each task keeps its own last ``n`` rows, so only these are brought together.
    """
    backwards = [F.col(c).desc_nulls_last() if ascending else F.col(c).asc_nulls_first() for c, ascending in order]
    forwards = [F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last() for c, ascending in order]
    return df.orderBy(*backwards).limit(n).withColumn(position_col, F.row_number().over(Window.orderBy(*forwards)))


def positions(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], position_col: str = "position"
) -> DataFrame:
    """Number the rows of each group 1..n by ``order``, which must be a total order.

    Scales to groups larger than a task: see the module notes. The input is sorted
    once; the per-(task, group) count table has at most one row per task and group
    boundary, so its size does not grow with group sizes.
    """
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    storage.checkpoint_dir(df.sparkSession)
    # The row ids depend on how the sorted rows fall into tasks, which adaptive
    # execution may change from one evaluation to the next; the numbered rows are
    # therefore checkpointed once and both uses below read the same rows.
    s = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    s = s.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    chunks = s.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = list(groups) + ["_part"]
    j = s.join(chunks.select(*[F.col(k).alias(f"_c{k}") for k in keys], "_offset", "_first"),
               [s[k].eqNullSafe(F.col(f"_c{k}")) for k in keys], "inner")
    out = j.withColumn(position_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int"))
    return out.drop("_mid", "_part", "_local", "_offset", "_first", *[f"_c{k}" for k in keys])


def rank_with_ties(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool = True,
    tie_break: Sequence[Column] = (), rank_col: str = "rank",
) -> DataFrame:
    """Rank with gaps (equal values share the lowest position) over groups of any size.

    Positions are numbered by ``value`` then ``tie_break`` (which must make the
    order total); the rank of a row is the smallest position of its (group, value).
    """
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    numbered = positions(df, groups, [v, *tie_break], "_pos")
    first = numbered.groupBy(*groups, value).agg(F.min("_pos").alias(rank_col))
    keys = list(groups) + [value]
    j = numbered.join(
        first.select(*[F.col(k).alias(f"_r{k}") for k in keys], rank_col),
        [numbered[k].eqNullSafe(F.col(f"_r{k}")) for k in keys],
        "inner",
    )
    return j.drop("_pos", *[f"_r{k}" for k in keys])
