"""Claim-cost reporting: decoded claim lines, bundle items, flags and monthly views.

Claim lines are filed by the month of their source file (``file_month``) and may
be re-sent as identical rows; ``distinct_claims`` keeps one row per line key.
Every view is one Spark plan over all months: a month is a partition filter or
a grouping key, never a separate load.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import age_years, month_index, month_index_of_date, month_key
from ..functions.numbers import CENT, TENTH, round_to_step
from ..functions.text import text_before_markers
from ..operators.lookups import code_names, key_text, lookup
from ..operators.ranking import top_k_per_group
from .screening import enrolment_months

AMOUNT_COLUMNS = ("quantidadecobrada", "total", "cobrado", "glosado", "coparticip")
TAX_COLUMNS = (
    "iss", "cofins", "csll", "pis", "inss", "ir",
    "issretfon", "inssretfo", "cofinsrefo", "csllrefo", "pisrefo", "irretfont",
)
EMERGENCY_PROCEDURE = 25023641
DEFAULT_AS_OF = dt.date(2024, 12, 31)
MONEY_SUM = "decimal(28,6)"
PROCEDURE_CODE_CLASS = -1895970001


def distinct_claims(claim_line: DataFrame) -> DataFrame:
    """One row per claim line key (rows sharing a key are identical copies)."""
    return claim_line.dropDuplicates(["chave"])


def money_sum(c: str) -> Column:
    return F.sum(F.col(c)).cast(MONEY_SUM)


# --- per-line columns ---------------------------------------------------------------------


def member_age_band(claims: DataFrame, member: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Adds ``faixa_etaria`` of the line's member (``dependente``) on ``as_of``."""
    births = member.select("chave", "dtnascimento")  # member keys are unique
    j = lookup(claims, "dependente", births, "chave", {"dtnascimento": "_nasc"})
    age = age_years("_nasc", F.lit(as_of))
    return j.withColumn("faixa_etaria", rules.age_band(age)).drop("_nasc", "_hit__nasc")


def claim_age_band(claim_line: DataFrame, member: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "dependente")
    return member_age_band(lines, member, as_of).select("chave", "faixa_etaria")


def rounded_amounts(df: DataFrame) -> list[Column]:
    """Amounts rounded to cents and taxes to tenths, halves upward, as decimal(18,2)."""
    out = [round_to_step(c, CENT, 2, 18).alias(c) for c in AMOUNT_COLUMNS if c in df.columns]
    out += [round_to_step(c, TENTH, 2, 18).alias(c) for c in TAX_COLUMNS if c in df.columns]
    return out


def claim_amounts_rounded(claim_line: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line)
    return lines.select("chave", "file_month", *rounded_amounts(lines))


def claim_admin_fee(claim_line: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line)
    fee, charge = rules.admin_fee("cobbc", "taxaadminperccob")
    return lines.select("chave", fee.alias("taxa_admin"), charge.alias("valor_cobranca"))


def linked_providers(provider_link: DataFrame) -> DataFrame:
    """Billing provider, requester and month of every tie, once each."""
    return provider_link.select("credenciado", "solicitante", "competencia").distinct()


def claim_self_referral_flags(claim_line: DataFrame, provider_link: DataFrame) -> DataFrame:
    """Whether the requester is the billing provider, the performer, or tied to the billing provider in the line's month."""
    lines = distinct_claims(claim_line.select("chave", "credenciado", "solicitante", "executante", "scompetencia"))
    ties = linked_providers(provider_link).withColumn("_tie", F.lit(True))
    lines = lines.withColumn("competencia", month_key("scompetencia")).join(ties, ["credenciado", "solicitante", "competencia"], "left")
    return lines.select(
        "chave",
        rules.flag(F.col("solicitante") == F.col("credenciado")).alias("solicitante_credenciado"),
        rules.flag(F.col("solicitante") == F.col("executante")).alias("solicitante_executante"),
        rules.flag(F.col("_tie")).alias("solicitante_vinculado"),
    )


def with_emergency_flag(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Adds ``pronto_socorro``: the authorization has an emergency visit in the same file month.

    The qualifying (month, authorization) set is a distinct aggregate; the join
    back is many-to-one, so no line is multiplied.
    """
    er = (
        all_lines.where(
            (F.col("procedimento") == EMERGENCY_PROCEDURE) & F.col("numero").isNotNull()
        )
        .select(F.col("file_month").alias("_ps_month"), F.col("numero").alias("_ps_numero"))
        .distinct()
        .withColumn("_ps", F.lit(1))
    )
    j = lines.join(
        er,
        (F.col("file_month") == F.col("_ps_month")) & (F.col("numero") == F.col("_ps_numero")),
        "left",
    )
    return j.withColumn("pronto_socorro", F.coalesce(F.col("_ps"), F.lit(0))).drop(
        "_ps_month", "_ps_numero", "_ps"
    )


def claim_emergency_sibling_flag(claim_line: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "file_month", "numero")
    return with_emergency_flag(lines, claim_line).select("chave", "pronto_socorro")


def with_bundle_flags(lines: DataFrame, bundle_item: DataFrame) -> DataFrame:
    """Adds ``pacote`` (the line is a bundle) and ``tem_itens`` (some item points at it)."""
    parents = bundle_item.select(F.col("unificador").alias("_parent")).distinct().withColumn("_it", F.lit(1))
    j = lines.join(parents, F.col("chave") == F.col("_parent"), "left")
    return j.withColumn("pacote", F.col("unificador").isNotNull().cast("int")).withColumn(
        "tem_itens", F.coalesce(F.col("_it"), F.lit(0))
    ).drop("_parent", "_it")


def claim_bundle_flag(claim_line: DataFrame, bundle_item: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "unificador")
    return with_bundle_flags(lines, bundle_item).select("chave", "pacote", "tem_itens")


def entity_codes(entity: DataFrame) -> DataFrame:
    """Entity keys with code, name, class and tax id (keys are unique, as the entity table promises)."""
    return entity.select("chave", "codigo", "nome", "classe", "cnp")


def provider_dimension(entity: DataFrame, code_table: DataFrame) -> DataFrame:
    """Entities with their class name resolved on the dimension side.

    ``classe_nome`` is the code name of the entity's class, or the class digits
    when the code list lacks it, NULL for a NULL class. Joining this once per
    role gives every provider attribute the claim fact needs.
    """
    j = lookup(entity_codes(entity), "classe", code_names(code_table), "chave", {"nome": "_cn"}, broadcast=True)
    return j.select(
        "chave", "codigo", "nome", "cnp",
        F.when(F.col("_hit__cn"), F.col("_cn")).otherwise(key_text("classe")).alias("classe_nome"),
    )


NULL_KEY_SPREAD = 256


def with_role(j: DataFrame, role: str, dim: DataFrame, attrs: dict[str, str], row_key: str = "chave") -> DataFrame:
    """Join ``dim`` on the role key, adding ``attrs`` {dim column: new name} and ``_hit_<role>``.

    The join key is (role key, spread): the spread is 0 on both sides for a
    present key and, for a NULL key (a line without that role, which never
    matches), one of ``NULL_KEY_SPREAD`` values taken from ``row_key``. So in a
    shuffle join the lines without a role are spread over many tasks instead of
    all landing in the one task of the NULL key; present hot keys are split by
    adaptive skew-join handling.
    """
    spread = F.when(F.col(role).isNull(), 1 + F.pmod(F.xxhash64(row_key), F.lit(NULL_KEY_SPREAD))) \
        .otherwise(F.lit(0)).cast("int")
    fact = j.withColumn(f"_jk_{role}", F.struct(F.col(role).alias("k"), spread.alias("s")))
    m = dim.select(
        F.struct(F.col("chave").alias("k"), F.lit(0).alias("s")).alias(f"_mk_{role}"),
        F.lit(True).alias(f"_hit_{role}"),
        *[F.col(src).alias(dst) for src, dst in attrs.items()],
    )
    joined = fact.join(m, F.col(f"_jk_{role}") == F.col(f"_mk_{role}"), "left")
    return joined.drop(f"_jk_{role}", f"_mk_{role}")


def with_provider_network(lines: DataFrame, entity: DataFrame) -> DataFrame:
    ent = entity_codes(entity)
    j = with_role(lines, "credenciado", ent, {"codigo": "_cod_cred"})
    j = with_role(j, "executante", ent, {"codigo": "_cod_exec"})
    return j.withColumn("tipo_rede", rules.provider_network("_cod_cred", "_cod_exec")).drop(
        "_cod_cred", "_cod_exec", "_hit_credenciado", "_hit_executante"
    )


def claim_provider_network(claim_line: DataFrame, entity: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "credenciado", "executante")
    return with_provider_network(lines, entity).select("chave", "tipo_rede")


PROVIDER_ROLES = ("credenciado", "solicitante", "executante")


def _or_key(value: str, role: str) -> Column:
    return F.when(F.col(f"_hit_{role}"), F.col(value)).otherwise(key_text(role))


def with_member_name(lines: DataFrame, member: DataFrame) -> DataFrame:
    j = with_role(lines, "dependente", member.select("chave", "nome"), {"nome": "_dep_n"})
    return j.withColumn("dependente_nome", _or_key("_dep_n", "dependente")).drop("_dep_n", "_hit_dependente")


def with_provider_roles(lines: DataFrame, entity: DataFrame, member: DataFrame) -> DataFrame:
    """Code and name of each provider role and the member's name; a miss gives the key's digits.

    One join per role against the entity dimension (unique keys).
    """
    ent = entity_codes(entity)
    j = lines
    for role in PROVIDER_ROLES:
        j = with_role(j, role, ent, {"codigo": f"_{role}_c", "nome": f"_{role}_n"})
        j = j.withColumn(f"{role}_codigo", _or_key(f"_{role}_c", role)).withColumn(
            f"{role}_nome", _or_key(f"_{role}_n", role)
        ).drop(f"_{role}_c", f"_{role}_n", f"_hit_{role}")
    return with_member_name(j, member)


def claim_provider_roles(claim_line: DataFrame, entity: DataFrame, member: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", *PROVIDER_ROLES, "dependente")
    return with_provider_roles(lines, entity, member).select(
        "chave",
        "credenciado_codigo", "credenciado_nome",
        "solicitante_codigo", "solicitante_nome",
        "executante_codigo", "executante_nome",
        "dependente_nome",
    )


def _class_of_missing_provider(j: DataFrame, code_table: DataFrame, hit: str, class_name: str) -> DataFrame:
    """For lines whose provider is not an entity, the provider key itself is looked up
    in the code list (a broadcast join); ``class_name`` is then final."""
    j = lookup(j, "credenciado", code_names(code_table), "chave", {"nome": "_pk_cn"}, broadcast=True)
    missing = F.when(F.col("_hit__pk_cn"), F.col("_pk_cn")).otherwise(key_text("credenciado"))
    return j.withColumn(
        "credenciado_classe_nome", F.when(F.col(hit), F.col(class_name)).otherwise(missing)
    ).drop("_pk_cn", "_hit__pk_cn")


def with_provider_class(lines: DataFrame, entity: DataFrame, code_table: DataFrame) -> DataFrame:
    """Adds ``credenciado_classe_nome``: provider -> entity class -> class name.

    A missed entity carries the provider key on to the second hop; a missed class
    gives the digits of what reached it.
    """
    dim = provider_dimension(entity, code_table)
    j = with_role(lines, "credenciado", dim, {"classe_nome": "_cls_nome"})
    j = _class_of_missing_provider(j, code_table, "_hit_credenciado", "_cls_nome")
    return j.drop("_cls_nome", "_hit_credenciado")


def claim_provider_class(claim_line: DataFrame, entity: DataFrame, code_table: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "credenciado")
    return with_provider_class(lines, entity, code_table).select("chave", "credenciado_classe_nome")


def claim_surrogate_id(*cols: str) -> Column:
    """Stable text id of a tuple: SHA-256 of its JSON form with NULL fields written out.

    The id depends on the values and their positions only, never on the run or
    the partitioning, and a NULL differs from an empty text.
    """
    js = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.sha2(js, 256)


def authorization_surrogate_key(claim_line: DataFrame) -> DataFrame:
    keys = claim_line.select("file_month", "numero", "credenciado").distinct()
    return keys.withColumn("id_autorizacao", claim_surrogate_id("file_month", "numero", "credenciado"))


# --- segments -----------------------------------------------------------------------------


def with_line_segments(lines: DataFrame, code_table: DataFrame, variant: str = "claims",
                       code_col: str = "codigocontrato", class_col: str = "classecontrato",
                       missing_class: str | None = None) -> DataFrame:
    """Segments computed from the line's own contract code and class."""
    j = lookup(lines, class_col, code_names(code_table), "chave", {"nome": "_classe"}, broadcast=True)
    klass = F.col("_classe")
    if missing_class is not None:
        klass = F.when(F.col("_hit__classe"), klass).otherwise(F.lit(missing_class))
    # The number is read once a row, in a step of its own: the rules compare it many times.
    return j.withColumn("_code", rules.contract_code_number(code_col)).withColumns({
        "tipo_empresa_detalhado": rules.contract_segment_detail("_code", klass, variant),
        "tipo_empresa": rules.contract_segment("_code", klass, variant),
    }).drop("_code", "_classe", "_hit__classe")


# --- bundle items ---------------------------------------------------------------------------


def bundle_items_of_month(claim_line: DataFrame, bundle_item: DataFrame, file_month: int) -> DataFrame:
    """Items whose parent claim is filed in ``file_month``, once each, with the parent's month.

    Parents are reduced to one (key, accounting month) row per key first, so a
    re-sent parent never repeats its items. Item amounts go to their own columns.
    """
    parents = (
        claim_line.where(F.col("file_month") == file_month)
        .select(F.col("chave").alias("_pk"), F.col("scompetencia").alias("_p_comp"))
        .dropDuplicates(["_pk"])
    )
    items = bundle_item.distinct()
    j = items.join(parents, F.col("unificador") == F.col("_pk"), "inner")
    return j.select(
        "chave",
        "unificador",
        "procedimento",
        F.lit(file_month).cast("int").alias("file_month"),
        F.col("_p_comp").alias("scompetencia"),
        round_to_step("quantidadecobrada", CENT, 2, 18).alias("qtd_item_pacote"),
        round_to_step("total", CENT, 2, 18).alias("pago_item_pacote"),
        round_to_step("cobrado", CENT, 2, 18).alias("cobrado_item_pacote"),
        round_to_step("glosado", CENT, 2, 18).alias("glosado_item_pacote"),
        round_to_step("coparticip", CENT, 2, 18).alias("coparticip"),
    )


# --- monthly views --------------------------------------------------------------------------


def claim_cost_by_contract_month(claim_line: DataFrame) -> DataFrame:
    """Cost and line count per accounting month and contract code, raw rows counted."""
    return (
        claim_line.where(F.col("scompetencia").isNotNull())
        .groupBy(month_key("scompetencia").alias("competencia"), "codigocontrato")
        .agg(money_sum("total").alias("custo"), F.count(F.lit(1)).alias("linhas"))
    )


def claim_runoff_triangle(claim_line: DataFrame) -> DataFrame:
    """Cost per month of care and months until filing, cumulated up to the latest file month.

    Lines are reduced to one row per cell first; the grid and the running sums work
    on those, at most one row for each pair of calendar months.
    """
    care = month_index_of_date("atendimentoini")
    cells = (
        distinct_claims(claim_line.select("chave", "atendimentoini", "file_month", "total"))
        .groupBy(
            month_key("atendimentoini").alias("mes_atendimento"), care.alias("_care"),
            F.greatest(month_index("file_month") - care, F.lit(0)).cast("int").alias("defasagem"))
        .agg(F.count(F.lit(1)).alias("linhas"), money_sum("total").alias("custo"))
    )
    latest = claim_line.agg(month_index(F.max("file_month"))).scalar()
    grid = cells.select("mes_atendimento", "_care").distinct().select(
        "mes_atendimento",
        F.explode(F.sequence(F.lit(0), F.greatest(latest - F.col("_care"), F.lit(0)).cast("int"))).alias("defasagem"))
    so_far = Window.partitionBy("mes_atendimento").orderBy("defasagem").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(Decimal("0")).cast(MONEY_SUM)
    return (
        grid.join(cells.drop("_care"), ["mes_atendimento", "defasagem"], "left")
        .select("mes_atendimento", "defasagem", F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
                F.coalesce("custo", zero).alias("custo"))
        .withColumn("custo_acumulado", F.sum("custo").over(so_far).cast(MONEY_SUM))
    )


def claim_reserve_estimate(claim_line: DataFrame) -> DataFrame:
    """Final cost of each month of care by the chain-ladder method, and the reserve for claims not yet filed.

    The development factor of a lag is the growth of cost from it to the next one, over
    all months of care that have reached that. A month's cost is carried on by the
    factors of the lags still ahead of it. Months of care before the first file month are
    left out: their first claims were filed elsewhere. All steps after the triangle work
    on at most one row for each pair of calendar months.
    """
    first = claim_line.agg(F.min("file_month")).scalar()
    triangle = claim_runoff_triangle(claim_line).where(F.col("mes_atendimento") >= first)
    ahead = F.lead("custo_acumulado").over(Window.partitionBy("mes_atendimento").orderBy("defasagem"))
    grown = triangle.withColumn("_next", ahead).where(F.col("_next").isNotNull()).groupBy("defasagem").agg(
        F.sum("_next").cast("double").alias("_next"), F.sum("custo_acumulado").cast("double").alias("_now"))
    factor = F.when(F.col("_now") != 0, F.col("_next") / F.col("_now")).otherwise(1.0)
    factors = grown.agg(F.sort_array(F.collect_list(F.struct("defasagem", factor.alias("fator"))))).scalar()
    latest = triangle.groupBy("mes_atendimento").agg(
        F.max("defasagem").alias("defasagem"), F.max_by("custo_acumulado", "defasagem").alias("custo_atual"))
    still_ahead = F.filter(F.col("_factors"), lambda step: step["defasagem"] >= F.col("defasagem"))
    cost = F.col("custo_atual").cast("double")
    return (
        latest.withColumn("_factors", factors)
        .withColumn("fator", F.aggregate(still_ahead, F.lit(1.0), lambda product, step: product * step["fator"]))
        .select("mes_atendimento", "defasagem", "custo_atual", "fator", (cost * F.col("fator")).alias("custo_final"),
                (cost * F.col("fator") - cost).alias("reserva"))
    )


def contract_cost_per_member(claim_line: DataFrame, enrolment: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Claim cost of each contract and month against the members it covered.

    Cover and use are both reduced to one row per contract, month and member and meet in
    one join on all three, so a large employer is spread over the tasks by its members.
    """
    keys = ["chavecontrato", "competencia", "membro"]
    covered = enrolment_months(enrolment, first_month, last_month).select(
        F.col("contratantechave").alias("chavecontrato"), F.col("compreferencia").cast("int").alias("competencia"),
        F.col("chavebeneficiarioplanosaude").alias("membro")).distinct().withColumn("_covered", F.lit(1))
    used = (
        distinct_claims(claim_line.select("chave", "contratante", "scompetencia", "dependente", "total"))
        .withColumn("competencia", month_key("scompetencia")).where(F.col("competencia").between(first_month, last_month))
        .groupBy(F.col("contratante").alias("chavecontrato"), "competencia", F.col("dependente").alias("membro"))
        .agg(money_sum("total").alias("_cost"))
    )
    per = covered.join(used, keys, "full").groupBy("chavecontrato", "competencia").agg(
        F.count("_covered").alias("vidas"), F.count(F.when(F.col("_covered") == 1, F.col("_cost"))).alias("usuarios"),
        F.coalesce(F.sum("_cost"), F.lit(Decimal("0"))).cast(MONEY_SUM).alias("custo"))
    lives = F.when(F.col("vidas") > 0, F.col("vidas").cast("double"))
    return per.withColumn("custo_por_vida", F.col("custo").cast("double") / lives).withColumn("taxa_uso", F.col("usuarios") / lives)


def contract_loss_ratio(claim_line: DataFrame, revenue_line: DataFrame) -> DataFrame:
    """Claim cost over net revenue per contract and accounting month (full outer on both sides)."""
    cost = (
        distinct_claims(claim_line)
        .where(F.col("scompetencia").isNotNull())
        .groupBy(F.col("contratante").alias("chavecontrato"), month_key("scompetencia").alias("competencia"))
        .agg(money_sum("total").alias("custo"))
    )
    rev = (
        revenue_line.where(F.col("scompetencia").isNotNull())
        .groupBy("chavecontrato", month_key("scompetencia").alias("competencia"))
        .agg(money_sum("liquido").alias("receita"))
    )
    j = cost.join(rev, ["chavecontrato", "competencia"], "full")
    zero = F.lit(Decimal("0")).cast(MONEY_SUM)
    custo = F.coalesce("custo", zero)
    receita = F.coalesce("receita", zero)
    return j.select(
        "chavecontrato",
        "competencia",
        custo.alias("custo"),
        receita.alias("receita"),
        F.when(receita != 0, custo.cast("double") / receita.cast("double")).alias("sinistralidade"),
    )


def top_providers_by_cost(claim_line: DataFrame, k: int = 10) -> DataFrame:
    per = (
        distinct_claims(claim_line)
        .groupBy("file_month", "credenciado")
        .agg(money_sum("total").alias("custo"))
    )
    ranked = top_k_per_group(
        per, ["file_month"], [F.desc("custo"), F.asc_nulls_last("credenciado")], k, "posicao"
    )
    return ranked.select("file_month", "posicao", "credenciado", "custo")


def claim_cost_by_age_band(claim_line: DataFrame, member: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "file_month", "dependente", "total")
    banded = member_age_band(lines, member, as_of)
    return banded.groupBy("file_month", "faixa_etaria").agg(
        money_sum("total").alias("custo"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("dependente").alias("membros"),
    )


def claim_cost_by_segment_month(claim_line: DataFrame, code_table: DataFrame) -> DataFrame:
    lines = distinct_claims(claim_line).select("chave", "file_month", "codigocontrato", "classecontrato",
                                               "total", "glosado")
    seg = with_line_segments(lines, code_table, "claims")
    return seg.groupBy("file_month", "tipo_empresa_detalhado").agg(
        F.count(F.lit(1)).alias("linhas"),
        money_sum("total").alias("custo"),
        money_sum("glosado").alias("glosado"),
    )


def members_served_by_provider_approx(claim_line: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct members per provider and file month, estimated with HyperLogLog sketches.

    A sketch grows with the members it has seen up to a fixed size. So the many providers
    with few members cost little memory, and one that serves a third of all members costs
    the same shuffle as any other.
    """
    size = math.ceil(2 * math.log2(1.04 / relative_sd))  # log2 of the registers; their error is 1.04 / sqrt(registers)
    return claim_line.groupBy("file_month", "credenciado").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dependente", size)).alias("membros")
    )


REJECTED_NO_MONTH = "competencia_invalida"


def claim_line_validation(claim_line: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): lines without an accounting month go to quarantine."""
    accepted = claim_line.where(F.col("scompetencia").isNotNull())
    rejected = claim_line.where(F.col("scompetencia").isNull()).select(
        "chave", "file_month", F.lit(REJECTED_NO_MONTH).alias("motivo")
    )
    return accepted, rejected


def claim_cost_by_provider_network(claim_line: DataFrame, entity: DataFrame) -> DataFrame:
    """Paid cost, denied amount and lines per file month and care network (own clinics,
    rehabilitation, network), the cost fact's network view."""
    lines = distinct_claims(claim_line).select("chave", "file_month", "credenciado", "executante",
                                               "total", "glosado")
    net = with_provider_network(lines, entity)
    return net.groupBy("file_month", "tipo_rede").agg(
        F.count(F.lit(1)).alias("linhas"),
        money_sum("total").alias("custo"),
        money_sum("glosado").alias("glosado"),
    )


def claim_cost_by_procedure_group(claim_line: DataFrame, code_table: DataFrame) -> DataFrame:
    """Paid cost and lines per file month and procedure cost group.

    The cost group is the procedure name before its act markers (see
    ``procedure_short_name``); a procedure the code list lacks has an empty group
    name and keeps its key in ``procedimento`` so it stays visible.
    """
    lines = distinct_claims(claim_line).select("chave", "file_month", "procedimento", "total")
    names = code_table.where(F.col("classe") == PROCEDURE_CODE_CLASS).select("chave", "nome")
    j = lookup(lines, "procedimento", names, "chave", {"nome": "_pn"}, broadcast=True)
    grupo = F.when(F.col("_hit__pn"), text_before_markers("_pn", ("-Ato", "- Ato")))
    return (
        j.withColumn("grupo", F.coalesce(grupo, F.lit("")))
        .withColumn("procedimento", F.when(F.col("_hit__pn"), F.lit(None).cast("bigint")).otherwise(F.col("procedimento")))
        .groupBy("file_month", "grupo", "procedimento")
        .agg(F.count(F.lit(1)).alias("linhas"), money_sum("total").alias("custo"))
    )
