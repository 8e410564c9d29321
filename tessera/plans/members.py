"""Member identity: linking member records that belong to one person, and their periods of cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index, month_key_from_index
from ..functions.text import digits_only, remove_spaces
from ..operators.components import connected_components, non_empty, star_edges


def member_identity_components(member: DataFrame, enrolment: DataFrame) -> DataFrame:
    """One row per member: ``pessoa_id`` (smallest member key of its person) and ``membros``.

    Members are linked by equal digit-only tax ids and, through enrolment, by equal
    space-free card numbers; links are transitive. Enrolment keys without a member
    row take part in linking but are not counted.
    """
    members = member.select(F.col("chave").alias("vertex")).distinct()
    by_tax = member.select("chave", non_empty(digits_only("cnp")).alias("_id"))
    by_card = enrolment.select(
        F.col("chavebeneficiarioplanosaude").alias("chave"),
        non_empty(remove_spaces("numerocartao")).alias("_id"),
    )
    edges = star_edges(by_tax, "chave", "_id").unionByName(star_edges(by_card, "chave", "_id"))
    comp = connected_components(members, edges)
    # Keep member vertices; the person id and size count members only.
    mem = comp.join(members, "vertex", "left_semi")
    per = mem.groupBy("component").agg(
        F.min("vertex").alias("pessoa_id"), F.count(F.lit(1)).alias("membros")
    )
    return mem.join(per, "component").select(
        F.col("vertex").alias("chave"), "pessoa_id", F.col("membros").cast("bigint").alias("membros")
    )


def person_coverage_periods(member: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Unbroken periods of cover of each person, over all contracts, cards and member records.

    Spans are merged as intervals of month numbers: sorted by start, a span opens a new
    period if it begins after the month that follows the latest end so far. So the work
    follows the spans, not their length.
    """
    persons = member_identity_components(member, enrolment).select(F.col("chave").alias("chavebeneficiarioplanosaude"), "pessoa_id")
    spans = enrolment.where(F.col("inicio_comp") <= F.col("fim_comp")).select(
        "chavebeneficiarioplanosaude", "contratantechave", month_index("inicio_comp").alias("_from"), month_index("fim_comp").alias("_to"))
    spans = spans.join(persons, "chavebeneficiarioplanosaude").drop("chavebeneficiarioplanosaude").distinct()
    in_order = Window.partitionBy("pessoa_id").orderBy("_from", "_to", "contratantechave")
    so_far = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_from") <= so_far + 1, 0).otherwise(1)
    periods = (
        spans.withColumn("_opens", opens).withColumn("_period", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("pessoa_id", "_period")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.count_distinct("contratantechave").alias("contratos"))
    )
    before = F.lag("_to").over(Window.partitionBy("pessoa_id").orderBy("_from"))
    return periods.select(
        "pessoa_id", month_key_from_index("_from").alias("inicio"), month_key_from_index("_to").alias("fim"),
        (F.col("_to") - F.col("_from") + 1).cast("int").alias("meses"), "contratos",
        (F.col("_from") - before - 1).cast("int").alias("meses_sem_cobertura"))
