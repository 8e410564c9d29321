"""Lookups: decoding keys through code lists and dimensions.

A lookup is a left join of a fact to one row per key of a map, so it never
multiplies fact rows. The dimension tables promise unique keys and are joined
as they are; a map without that promise is first reduced with ``one_per_key``
(the first row by a given order wins). Small maps of fixed size (the code list) are
broadcast explicitly; dimensions that grow with the data are left to the planner,
which broadcasts them only under ``spark.sql.autoBroadcastJoinThreshold`` (by
plan statistics) or at run time under adaptive execution, and otherwise uses a
shuffle join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._util import ColumnOrName, col_of


def one_per_key(
    df: DataFrame, key: str, values: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the smallest ``order`` wins.

    ``order`` defaults to the values themselves, so the result is deterministic
    whatever the input order. The choice is a partial aggregation (``min_by`` on a
    struct), so a key with many rows costs one row per task before the shuffle.
    """
    vals = F.struct(*[F.col(v) for v in values])
    ordering = F.struct(*order) if order else vals
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(vals, ordering).alias("_v"))
    )
    return picked.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def lookup(
    fact: DataFrame,
    fact_key: ColumnOrName,
    mapping: DataFrame,
    map_key: str,
    values: dict[str, str],
    broadcast: bool = False,
) -> DataFrame:
    """Left-join ``mapping`` (one row per ``map_key``) and add ``values`` {map column: new name}.

    Also adds a private hit marker ``_hit_<first new name>``, true when a map row
    matched; callers drop it or use it for defaults.
    """
    first = next(iter(values.values()))
    hit = f"_hit_{first}"
    m = mapping.select(
        F.col(map_key).alias("_lk"),
        F.lit(True).alias(hit),
        *[F.col(src).alias(dst) for src, dst in values.items()],
    )
    if broadcast:
        m = F.broadcast(m)
    joined = fact.join(m, col_of(fact_key) == F.col("_lk"), "left")
    return joined.drop("_lk")


def key_text(key: ColumnOrName) -> Column:
    """A key written as decimal digits (a leading '-' for negatives); NULL stays NULL."""
    return col_of(key).cast("bigint").cast("string")


def or_key(value: ColumnOrName, hit: ColumnOrName, key: ColumnOrName) -> Column:
    """The looked-up value on a hit, else the key itself as text (NULL for a NULL key)."""
    return F.when(col_of(hit), col_of(value)).otherwise(key_text(key))


def decode(
    fact: DataFrame,
    key: str,
    codes: DataFrame,
    out: str,
    code_key: str = "chave",
    code_value: str = "nome",
) -> DataFrame:
    """Add ``out`` = the code name of ``key``, or the key's digits when no code has it.

    The code list is of fixed size, so it is broadcast.
    """
    tmp = f"_dec_{out}"
    j = lookup(fact, key, codes, code_key, {code_value: tmp}, broadcast=True)
    return j.withColumn(out, or_key(tmp, f"_hit_{tmp}", key)).drop(tmp, f"_hit_{tmp}")


def with_codes(rows: DataFrame, key: str, codes: DataFrame, values: dict[str, str], or_null: tuple[str, ...] = ()) -> DataFrame:
    """Add columns of a code list of fixed size by one broadcast join.

    A key that the list lacks gives its digits, or NULL in the columns named in ``or_null``.
    """
    j = lookup(rows, key, codes, "chave", {c: f"_new_{new}" for c, new in values.items()}, broadcast=True)
    hit = f"_hit__new_{next(iter(values.values()))}"
    j = j.withColumns({
        new: F.when(F.col(hit), F.col(f"_new_{new}")).otherwise(F.lit(None) if new in or_null else key_text(key))
        for new in values.values()})
    return j.drop(hit, *(f"_new_{new}" for new in values.values()))


def code_names(code_table: DataFrame) -> DataFrame:
    """The code list as (chave, nome); its keys are unique, as the code list promises."""
    return code_table.select("chave", "nome")


def lookup_roles(
    rows: DataFrame, row_key: Sequence[str], roles: Mapping[str, tuple[str, ColumnOrName, ColumnOrName | None]],
    known: DataFrame,
) -> DataFrame:
    """What ``known`` holds for the keys of each role: one row per ``row_key`` with a struct per role.

    ``roles`` maps a role's name to (kind, key, second key); ``known`` has kind, key, key2
    (empty text where there is no second key), unique together, and any further columns.
    A role without a match is NULL, and rows without any match are left out.

    The keys of all roles are stacked into narrow rows, joined once, and gathered by
    ``row_key``. So a wide fact is not shuffled for each of its roles: it is joined with
    the result by its own key alone. Missing keys are dropped before the join and never
    pile up in one task.
    """
    keys = F.array(*[
        F.struct(F.lit(role).alias("role"), F.lit(kind).alias("kind"), col_of(key).cast("bigint").alias("key"),
                 (F.lit("") if more is None else col_of(more)).alias("key2"))
        for role, (kind, key, more) in roles.items()])
    stacked = rows.select(*row_key, F.inline(keys)).where("key IS NOT NULL AND key2 IS NOT NULL")
    found = F.struct(*[c for c in known.columns if c not in ("kind", "key", "key2")])
    # The number stands first: the sorts of the join then seldom compare texts.
    matched = stacked.join(known.select("kind", "key", "key2", found.alias("found")), ["key", "key2", "kind"])
    # Dealt by row before the aggregation: nothing shrinks before that, so each row is sorted once.
    return matched.select(*row_key, "role", "found").repartition(*row_key).groupBy(*row_key).agg(
        *[F.first(F.when(F.col("role") == role, F.col("found")), ignorenulls=True).alias(role) for role in roles])
