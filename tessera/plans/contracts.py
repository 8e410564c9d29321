"""Contract, entity and code-list dimensions.

The code list (``code_table``) has a fixed size and is broadcast; contracts,
entities and events grow with the business and are joined by the planner.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import date_part
from ..functions.numbers import is_whole_number, to_long
from ..functions.text import field, text_before_markers, tidy_name, upper_text
from ..operators.lookups import code_names, decode, lookup

SUSPENSION_EVENT_CLASS = -1895914655
PROCEDURE_CLASS = -1895970001
PERSON_CONTRACT_CLASS = -1895936043
PROCEDURE_ACT_MARKERS = ("-Ato", "- Ato")
# Fee rate of contracts without an employer row.
DEFAULT_FEE_RATE = Decimal("0.2")


# --- entities ---------------------------------------------------------------------------


def entity_name_tidy(entity: DataFrame) -> DataFrame:
    return entity.select("chave", tidy_name("nome").alias("nome_tidy"))


def entity_party_type(entity: DataFrame) -> DataFrame:
    return entity.select("chave", rules.party_type("cnp").alias("tipo_pessoa"))


# --- procedures -------------------------------------------------------------------------


def procedure_latest_version(code_table: DataFrame) -> DataFrame:
    """Newest version per procedure code: latest ``vigencia`` (NULL oldest), then greater key."""
    procs = code_table.where(F.col("classe") == PROCEDURE_CLASS)
    order = F.struct(F.col("vigencia").isNotNull(), F.col("vigencia"), F.col("chave"))
    best = procs.groupBy("codigo").agg(
        F.max_by(F.struct("chave", "vigencia", "nome"), order).alias("_v")
    )
    return best.select("codigo", "_v.chave", "_v.vigencia", "_v.nome")


def procedure_short_name(code_table: DataFrame) -> DataFrame:
    """Cost-group name of a procedure: the text before each act marker, joined."""
    return code_table.where(F.col("classe") == PROCEDURE_CLASS).select(
        "chave", text_before_markers("nome", PROCEDURE_ACT_MARKERS).alias("grupo")
    )


# --- contracts --------------------------------------------------------------------------


def contract_code_numeric(contract: DataFrame) -> DataFrame:
    return contract.select(
        "chavecontrato",
        to_long("codcontrato").alias("codigo_num"),
        is_whole_number("codcontrato").alias("codigo_valido"),
    )


def _with_class_name(df: DataFrame, class_key: str, code_table: DataFrame, out: str = "_classe") -> DataFrame:
    """Class name of a key by exact code lookup; a miss is NULL (no class rule matches)."""
    j = lookup(df, class_key, code_names(code_table), "chave", {"nome": out}, broadcast=True)
    return j.drop(f"_hit_{out}")


def contract_segments(
    contract: DataFrame, code_table: DataFrame, variant: str = "contracts"
) -> DataFrame:
    """Detailed and coarse segment of every contract row."""
    j = _with_class_name(contract, "classecontratochave", code_table)
    j = j.withColumn("_code", rules.contract_code_number("codcontrato"))  # once a row: the rules compare it many times
    return j.select(
        "chavecontrato",
        rules.contract_segment_detail("_code", "_classe", variant).alias("tipo_empresa_detalhado"),
        rules.contract_segment("_code", "_classe", variant).alias("tipo_empresa"),
    )


def contract_segment_detail(
    contract: DataFrame,
    code_table: DataFrame,
    variant: str = "contracts",
    exchange_prepaid_label: str = rules.EXCHANGE_PREPAID_DETAIL_LABEL,
) -> DataFrame:
    j = _with_class_name(contract, "classecontratochave", code_table)
    j = j.withColumn("_code", rules.contract_code_number("codcontrato"))  # once a row: the rules compare it many times
    return j.select(
        "chavecontrato",
        rules.contract_segment_detail("_code", "_classe", variant, exchange_prepaid_label).alias(
            "tipo_empresa_detalhado"
        ),
    )


def contract_segment(contract: DataFrame, code_table: DataFrame, variant: str = "contracts") -> DataFrame:
    j = _with_class_name(contract, "classecontratochave", code_table)
    j = j.withColumn("_code", rules.contract_code_number("codcontrato"))  # once a row: the rules compare it many times
    return j.select("chavecontrato", rules.contract_segment("_code", "_classe", variant).alias("tipo_empresa"))


def latest_suspension_per_contract(events: DataFrame, code_table: DataFrame) -> DataFrame:
    """Per contract: start and decoded reason of its latest ended suspension.

    Latest start wins, ties to the lower event key. ``max_by`` is a partial
    aggregate, so a contract with very many events is reduced on the map side.
    """
    ended = events.where(
        (F.col("classe") == SUSPENSION_EVENT_CLASS) & F.col("fim").isNotNull()
    )
    latest = ended.groupBy("contrato").agg(
        F.max_by(F.struct("inicio", "motivo"), F.struct(F.col("inicio"), -F.col("chave"))).alias("_e")
    ).select(
        F.col("contrato"),
        F.col("_e.inicio").alias("data_suspensao"),
        F.col("_e.motivo").alias("_motivo"),
    )
    return decode(latest, "_motivo", code_names(code_table), "motivo_suspensao").drop("_motivo")


def contract_latest_suspension(
    contract: DataFrame, events: DataFrame, code_table: DataFrame
) -> DataFrame:
    latest = latest_suspension_per_contract(events, code_table)
    return contract.select("chavecontrato").join(
        latest, F.col("chavecontrato") == F.col("contrato"), "left"
    ).select("chavecontrato", "data_suspensao", "motivo_suspensao")


def contract_dimension(contract: DataFrame, events: DataFrame, code_table: DataFrame) -> DataFrame:
    """The contract dimension: decoded codes, latest suspension, tidy names, segments."""
    codes = code_names(code_table)
    c = contract.distinct()
    c = decode(c, "classecontratochave", codes, "contrato_classe")
    c = lookup(c, "sgrupocontrato", codes, "chave", {"nome": "_grupo"}, broadcast=True)
    c = c.withColumn(
        "grupo_contrato",
        F.when(F.col("_hit__grupo"), F.col("_grupo")).otherwise(F.col("sgrupocontrato").cast("string")),
    ).withColumn(
        "grupo_contrato_ajustado",
        F.when(F.col("_hit__grupo"), F.col("_grupo")).otherwise(field("nomecontrato", "/", 1)),
    )
    c = decode(c, "motcancelamento", codes, "motivo_cancelamento")
    c = _with_class_name(c, "classecontratochave", codes)
    latest = latest_suspension_per_contract(events, code_table)
    c = c.join(latest, F.col("chavecontrato") == F.col("contrato"), "left")
    c = c.withColumn("_code", rules.contract_code_number("codcontrato"))  # once a row: the rules compare it many times
    return c.select(
        "chavecontrato",
        "codcontrato",
        "nomecontrato",
        "contrato_classe",
        tidy_name("nome").alias("contratante_nome"),
        "grupo_contrato",
        "grupo_contrato_ajustado",
        "data_suspensao",
        "motivo_suspensao",
        "motivo_cancelamento",
        date_part("iniciocontrato").alias("inicio_vigencia"),
        date_part("fimcontrato").alias("fim_vigencia"),
        rules.contract_segment_detail("_code", "_classe", "contracts").alias("tipo_empresa_detalhado"),
        rules.contract_segment("_code", "_classe", "contracts").alias("tipo_empresa"),
        rules.employer_group_second("codcontrato").alias("grupoempresa2"),
    )


def new_sale_sellers(contract: DataFrame, entity: DataFrame) -> DataFrame:
    """Contracts with the seller's upper-cased name, party type and a new-sale flag."""
    sellers = entity.select("chave", upper_text("nome").alias("_vendedor"))
    j = lookup(contract, "svendedor", sellers, "chave", {"_vendedor": "vendedor"})
    return j.select(
        "chavecontrato",
        "vendedor",
        F.when(F.col("classecontratochave") == PERSON_CONTRACT_CLASS, F.lit("PF"))
        .otherwise(F.lit("PJ"))
        .alias("tipo_pessoa"),
        F.col("vendedor").isNotNull().cast("int").alias("nova_venda"),
    )


def contract_employer_group(contract: DataFrame, employers: DataFrame, tax_groups: DataFrame) -> DataFrame:
    """Employer group, root group, fee rate and number of each contract, by its code and by its tax id.

    ``employers`` has one row per contract code (codcontrato, grupo, raiz, taxa, numero);
    ``tax_groups`` lists groups by tax id and code (cpfpessoa, codcontrato, grupo), of
    which the first in text order holds. Contracts that a sheet lacks get its default.
    """
    default = F.lit(rules.DEFAULT_EMPLOYER_GROUP)
    rows = contract.select("chavecontrato", "codcontrato", "cpfpessoa")
    sheet = employers.select("codcontrato", F.struct("grupo", "raiz", "taxa", "numero").alias("_employer"))
    rows = rows.join(sheet, "codcontrato", "left")
    for key, name in (("cpfpessoa", "grupo_cnp"), ("codcontrato", "grupo_cnp_codigo")):
        groups = tax_groups.where(F.col(key).isNotNull()).groupBy(key).agg(F.struct(F.min("grupo").alias("grupo")).alias(f"_{name}"))
        rows = rows.join(groups, key, "left")

    def of(sheet_row: str, column: str, otherwise: Column) -> Column:
        return F.when(F.col(sheet_row).isNotNull(), F.col(f"{sheet_row}.{column}")).otherwise(otherwise)

    group = of("_employer", "grupo", default)
    return rows.select(
        "chavecontrato", group.alias("grupo_empresa"), of("_employer", "raiz", default).alias("raiz_grupo"),
        of("_employer", "taxa", F.lit(DEFAULT_FEE_RATE)).cast("decimal(18,6)").alias("taxa_empresa"),
        of("_employer", "numero", F.col("codcontrato")).alias("numero_empresa"),
        of("_grupo_cnp", "grupo", default).alias("grupo_cnp"), of("_grupo_cnp_codigo", "grupo", default).alias("grupo_cnp_codigo"),
        F.when(rules.is_retiree_contract("codcontrato"), F.lit(rules.RETIREE_GROUP)).otherwise(group).alias("grupo_empresa_ajustado"))
