"""Revenue reporting: billing orders decoded into a monthly revenue fact and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import month_key
from ..functions.numbers import CENT, TENTH, amount_text, round_to_step
from ..operators.lookups import code_names, lookup, with_codes
from ..sources.tables import trailing_months
from .claims import TAX_COLUMNS, distinct_claims, money_sum, with_line_segments, with_role

REVENUE_WINDOW_MONTHS = 24
DEFAULT_AS_OF_MONTH = 202412
UNKNOWN_CLASS = "*"
REVENUE_AMOUNTS = ("bruto", "liquido", "valordesconto")


def in_trailing_months(date_col: str, as_of_month: int, n: int):
    """Rows whose date falls in the ``n`` months ending with ``as_of_month`` (a date range).

    Written as a date range so Parquet statistics on the date column skip row groups.
    """
    months = trailing_months(as_of_month, n)
    lo = F.make_date(F.lit(months[0] // 100), F.lit(months[0] % 100), F.lit(1))
    hi = F.last_day(F.make_date(F.lit(as_of_month // 100), F.lit(as_of_month % 100), F.lit(1)))
    return F.col(date_col).between(lo, hi)


def revenue_billing_discount(revenue_line: DataFrame) -> DataFrame:
    return revenue_line.select(
        "chavepedido",
        rules.billing_discount("classepedido", "liquido", "vlrdescontocobranca").alias("desconto_cobranca"),
    )


def amount_report_text(revenue_line: DataFrame) -> DataFrame:
    return revenue_line.select(
        "chavepedido",
        amount_text("bruto").alias("bruto_texto"),
        amount_text("liquido").alias("liquido_texto"),
    )


def with_revenue_segments(orders: DataFrame, code_table: DataFrame) -> DataFrame:
    """Segments (revenue variant) from the order's own contract code and class; an
    unknown class is '*', which no class rule matches."""
    j = lookup(orders, "classecontrato", code_names(code_table), "chave", {"nome": "_classe"}, broadcast=True)
    klass = F.when(F.col("_hit__classe"), F.col("_classe")).otherwise(F.lit(UNKNOWN_CLASS))
    # The number is read once a row, in a step of its own: the rules compare it many times.
    return j.withColumns({"classe_contrato": klass, "_code": rules.contract_code_number("codcontrato")}).withColumns({
        "tipo_empresa_detalhado": rules.contract_segment_detail("_code", "classe_contrato", "revenue"),
        "tipo_empresa": rules.contract_segment("_code", "classe_contrato", "revenue"),
    }).drop("_code", "_classe", "_hit__classe")


def revenue_by_segment_month(
    revenue_line: DataFrame, code_table: DataFrame, as_of_month: int = DEFAULT_AS_OF_MONTH,
    months: int = REVENUE_WINDOW_MONTHS,
) -> DataFrame:
    orders = revenue_line.where(in_trailing_months("scompetencia", as_of_month, months)).select(
        "scompetencia", "codcontrato", "classecontrato", "bruto", "liquido"
    )
    seg = with_revenue_segments(orders, code_table)
    return seg.groupBy(month_key("scompetencia").alias("competencia"), "tipo_empresa").agg(
        F.count(F.lit(1)).alias("pedidos"),
        money_sum("bruto").alias("bruto"),
        money_sum("liquido").alias("liquido"),
    )


def revenue_fact(
    revenue_line: DataFrame,
    entity: DataFrame,
    contract: DataFrame,
    code_table: DataFrame,
    member: DataFrame,
    care_cost: DataFrame,
    as_of_month: int = DEFAULT_AS_OF_MONTH,
    months: int = REVENUE_WINDOW_MONTHS,
) -> DataFrame:
    """The trailing-window revenue fact: decoded orders with rounded amounts and segments.

    One row per order of the window, with its accounting month key (the partition
    column of the stored fact), order class, billed party and member decoded, contractor
    and group code from the contract dimension, plan and service accounts, amounts
    rounded to cents and taxes to tenths, the billing discount and both segment labels.
    """
    codes = code_names(code_table)
    o = revenue_line.where(in_trailing_months("scompetencia", as_of_month, months))
    o = with_codes(o, "classepedido", codes, {"nome": "classe_pedido"})
    o = with_codes(o, "chaverecurso", care_cost, {"codigo": "recurso_codigo", "nome": "recurso_nome"})
    o = with_codes(o, "chaveplano", care_cost, {"codigo": "plano_codigo", "nome": "plano_nome"})
    people = entity.select("chave", "codigo", "nome", "cnp")
    o = lookup(o, "pessoapedido", people, "chave", {"codigo": "pessoa_codigo", "nome": "pessoa_nome", "cnp": "pessoa_cnp"})
    o = o.withColumn("tipo_pessoa", rules.party_type("pessoa_cnp"))
    o = with_role(o, "dependente", member, {
        "codigo": "dependente_codigo", "nome": "dependente_nome", "cnp": "dependente_cnp",
        "dtnascimento": "dependente_nascimento", "sexo": "dependente_sexo"}, row_key="chavepedido")
    groups = with_codes(contract.select("chavecontrato", "nome", "sgrupocontrato"), "sgrupocontrato", code_table, {"codigo": "_group"})
    o = lookup(o, "chavecontrato", groups, "chavecontrato", {"nome": "contratante_nome", "_group": "contrato_grupo_codigo"})
    o = with_revenue_segments(o, code_table)
    rounded = {c: round_to_step(c, CENT, 2, 18) for c in REVENUE_AMOUNTS}
    rounded.update({c: round_to_step(c, TENTH, 2, 18) for c in TAX_COLUMNS})
    o = o.withColumn(
        "desconto_cobranca", rules.billing_discount("classepedido", "liquido", "vlrdescontocobranca")
    ).withColumn("vlrdescontocobranca", round_to_step("vlrdescontocobranca", CENT, 2, 18)).withColumns(rounded)
    o = o.withColumn("competencia", month_key("scompetencia")).withColumn(
        "data_emissao", F.to_date("emissaopedido")
    )
    return o.drop("_hit_pessoa_codigo", "_hit_dependente", "_hit_contratante_nome")


__all__ = [
    "amount_report_text",
    "revenue_billing_discount",
    "revenue_by_segment_month",
    "revenue_fact",
]


def segment_loss_ratio(claim_line: DataFrame, revenue_line: DataFrame, code_table: DataFrame) -> DataFrame:
    """Claim cost over net revenue per coarse segment and accounting month.

    Cost: distinct claim lines with an accounting month, segmented by the claims
    variant from the line's own contract code and class. Revenue: orders with an
    accounting month, segmented by the revenue variant. Both sides are aggregated
    before the full outer join, which then joins one row per (month, segment).
    """
    lines = distinct_claims(claim_line).where(F.col("scompetencia").isNotNull()).select(
        "chave", "scompetencia", "codigocontrato", "classecontrato", "total"
    )
    cost = (
        with_line_segments(lines, code_table, "claims")
        .groupBy(month_key("scompetencia").alias("competencia"), "tipo_empresa")
        .agg(money_sum("total").alias("custo"))
    )
    orders = revenue_line.where(F.col("scompetencia").isNotNull()).select(
        "scompetencia", "codcontrato", "classecontrato", "liquido"
    )
    rev = (
        with_revenue_segments(orders, code_table)
        .groupBy(month_key("scompetencia").alias("competencia"), "tipo_empresa")
        .agg(money_sum("liquido").alias("receita"))
    )
    j = cost.join(rev, ["competencia", "tipo_empresa"], "full")
    zero = F.lit(0).cast("decimal(28,6)")
    custo = F.coalesce("custo", zero)
    receita = F.coalesce("receita", zero)
    return j.select(
        "competencia", "tipo_empresa", custo.alias("custo"), receita.alias("receita"),
        F.when(receita != 0, custo.cast("double") / receita.cast("double")).alias("sinistralidade"),
    )
