"""Business rules of the reporting tables, as column expressions.

Codes, thresholds and labels are parameters; the defaults are the values the
published reports use. Every rule is a ``CASE WHEN`` chain in which the first
matching branch wins and a NULL condition falls through to the next branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, col_of
from .numbers import CENT, round_to_step, to_long
from .text import digits_only, remove_spaces

# --- screening -----------------------------------------------------------------

UP_TO_DATE_MAX_GAP = 24  # months since the exam for "up to date"
OVERDUE_MAX_GAP = 30  # months since the exam for "overdue"

SCREENING_MEMBER_CLASS = -1895935845  # classe_beneficiario of plan members
SCREENING_SEX = "FEMININO"
SCREENING_MIN_AGE = 50
SCREENING_MAX_AGE = 69
# Company types that leave the cohort unless the contract is the exempt one.
SCREENING_EXCLUDED_COMPANY_TYPES = ("INTERCAMBIO", "SOU")
SCREENING_EXEMPT_CONTRACT = "7830"


def recency_status(gap: ColumnOrName) -> Column:
    """Label for the months since the nearest qualifying exam (already >= the lower bound)."""
    g = col_of(gap)
    return (
        F.when(g <= UP_TO_DATE_MAX_GAP, F.lit("EM DIA"))
        .when(g <= OVERDUE_MAX_GAP, F.lit("EM ATRASO"))
        .otherwise(F.lit("SEM EXAMES"))
    )


def exclusive_flags(gap: ColumnOrName) -> dict[str, Column]:
    """``em_dia``, ``em_atraso`` and ``sem_exames``: exactly one of them is 1."""
    g = col_of(gap)
    up = F.coalesce(g <= UP_TO_DATE_MAX_GAP, F.lit(False))
    late = (~up) & F.coalesce(g <= OVERDUE_MAX_GAP, F.lit(False))
    return {
        "em_dia": up.cast("int"),
        "em_atraso": late.cast("int"),
        "sem_exames": ((~up) & (~late)).cast("int"),
    }


# --- member and product network ---------------------------------------------------

# Plan network by contract code and product code, checked in this order.
APS_CONTRACT = "1180"
ADJUSTED_CONTRACTS = ("2289", "80028", "21797", "21823", "2288")
REFERENCED_PRODUCTS = (
    "482947196", "482958191", "482959190", "482960193",
    "487263201", "487264209", "487265207", "487266205",
)
APS_PRODUCTS = (
    "470617140", "470618148", "473014143", "475135153", "482950196", "482951194",
    "482952192", "482953191", "482956195", "482957193", "482961191", "482962190",
    "482963198", "482964196", "488143215", "488169219", "488173217", "492805229",
    "496521233", "496059239", "499322245", "498701242", "498704247", "497683235",
    "497684233", "497676232", "497677231", "497675234", "497674236",
)
STATE_REFERENCED_PRODUCTS = (
    "482948194", "482949192", "482954199", "482955197", "482965194", "482966192",
)


def product_network(contract_code: ColumnOrName, product_code: ColumnOrName) -> Column:
    """Plan network label by exact text match; anything else (NULL too) is 'ABERTA'."""
    c = col_of(contract_code)
    p = col_of(product_code)
    return (
        F.when(c == APS_CONTRACT, F.lit("PRODUTO APS"))
        .when(c.isin(*ADJUSTED_CONTRACTS), F.lit("AJUSTADA"))
        .when(p.isin(*REFERENCED_PRODUCTS), F.lit("REFERENCIADA"))
        .when(p.isin(*APS_PRODUCTS), F.lit("PRODUTO APS"))
        .when(p.isin(*STATE_REFERENCED_PRODUCTS), F.lit("REFERENCIADA-ESTADUAL"))
        .otherwise(F.lit("ABERTA"))
    )


OWN_CARD_PREFIX = "0014"


def member_network(network: ColumnOrName, card: ColumnOrName) -> Column:
    """'INTERCAMBIO' for a card of another operator outside the APS product, else 'APS'."""
    n = col_of(network)
    card_clean = remove_spaces(card)
    return F.when(
        (n != "PRODUTO APS") & (~card_clean.startswith(OWN_CARD_PREFIX)), F.lit("INTERCAMBIO")
    ).otherwise(F.lit("APS"))


# --- providers and parties -----------------------------------------------------------

OWN_CLINIC_PROVIDERS = ("718555", "40043", "36319")
REHABILITATION_PROVIDERS = ("88888", "55555")


def provider_network(billing_code: ColumnOrName, performing_code: ColumnOrName) -> Column:
    """'CIAS' (own clinics), 'Reabilitação' or 'Rede' from two provider codes."""
    b = col_of(billing_code)
    e = col_of(performing_code)
    own = b.isin(*OWN_CLINIC_PROVIDERS) | e.isin(*OWN_CLINIC_PROVIDERS)
    rehab = b.isin(*REHABILITATION_PROVIDERS) | e.isin(*REHABILITATION_PROVIDERS)
    return F.when(own, F.lit("CIAS")).when(rehab, F.lit("Reabilitação")).otherwise(F.lit("Rede"))


def party_type(tax_id: ColumnOrName) -> Column:
    """'Fisica' for exactly 11 digits (a person), otherwise 'Juridica'."""
    return F.when(F.length(digits_only(tax_id)) == 11, F.lit("Fisica")).otherwise(F.lit("Juridica"))


# --- ages ------------------------------------------------------------------------------

AGE_BAND_UPPER_BOUNDS = (18, 23, 28, 33, 38, 43, 48, 53, 58)


def age_band(age: ColumnOrName, unknown_label: str | None = None) -> Column:
    """'00 a 18', five-year bands '19 a 23' .. '54 a 58', then '59 e acima'.

    A NULL age falls through to the last band, as the published fact always did,
    unless ``unknown_label`` names a band of its own for it.
    """
    a = col_of(age)
    expr = None if unknown_label is None else F.when(a.isNull(), F.lit(unknown_label))
    lower = 0
    for upper in AGE_BAND_UPPER_BOUNDS:
        label = F.lit(f"{lower:02d} a {upper}")
        expr = F.when(a <= upper, label) if expr is None else expr.when(a <= upper, label)
        lower = upper + 1
    return expr.otherwise(F.lit(f"{lower} e acima"))


# --- contract segments -------------------------------------------------------------------

CLASS_OPERATING_COST = "Contratos de Custo Operacional"
CLASS_SPONSORED = "Contratos Patrocinados"
CLASS_COLLECTIVE = "Contratos Coletivos"
CLASS_INDIVIDUAL = "Contratos Individuais"
CLASS_EXCHANGE_PREPAID = "Contratos de Intercâmbio Pré-Pagamento"
CLASS_EXCHANGE_COST = "Contratos de Intercâmbio em Custo"

# Contract codes of the operator's own staff plans: ranges and single codes.
STAFF_CODE_RANGES = ((25100, 25106), (25108, 25111), (25113, 25113), (25114, 25114),
                     (21180, 21182), (21570, 21570))
CLAIMS_EXTRA_STAFF_CODE = 4210
SPONSORED_OPERATING_CODES_PJ = (3212, 3213, 4210)
SPONSORED_OPERATING_CODE_PF = 6103

EXCHANGE_PREPAID_DETAIL_LABEL = "Pré Pagamento Unimed Fora"

VARIANTS = ("contracts", "claims", "revenue")


def _staff(code: Column) -> Column:
    cond = None
    for lo, hi in STAFF_CODE_RANGES:
        c = code.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return cond


def contract_code_number(code_text: ColumnOrName) -> Column:
    """Contract code read as an integer (trimmed, leading zeros dropped), else NULL."""
    return to_long(code_text)


def contract_segment_detail(
    code: ColumnOrName,
    class_name: ColumnOrName,
    variant: str = "contracts",
    exchange_prepaid_label: str = EXCHANGE_PREPAID_DETAIL_LABEL,
) -> Column:
    """Detailed business segment of a contract.

    ``code`` is the contract code as a number (see ``contract_code_number``);
    ``class_name`` the decoded contract class. Class tests are exact.
    """
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}")
    n = col_of(code)
    k = col_of(class_name)
    co = k == CLASS_OPERATING_COST
    pa = k == CLASS_SPONSORED
    e = F.when(_staff(n), F.lit("Colaborador"))
    e = e.when(co & n.between(6200, 7699), F.lit("SOU Pré"))
    e = e.when(co & n.between(7700, 7999), F.lit("SOU CO"))
    if variant == "contracts":
        e = e.when(co & n.between(60000, 69999), F.lit("SOU Pré"))
        e = e.when(co & n.between(70000, 79999), F.lit("SOU CO"))
    e = e.when(co, F.lit("Custo Operacional PJ"))
    e = e.when(pa & n.isin(*SPONSORED_OPERATING_CODES_PJ), F.lit("Custo Operacional PJ"))
    e = e.when(pa & (n == SPONSORED_OPERATING_CODE_PF), F.lit("Custo Operacional PF"))
    e = e.when(pa | (k == CLASS_COLLECTIVE), F.lit("Pré Pagamento PJ"))
    e = e.when(k == CLASS_INDIVIDUAL, F.lit("Pré Pagamento PF"))
    e = e.when(k == CLASS_EXCHANGE_PREPAID, F.lit(exchange_prepaid_label))
    e = e.when(k == CLASS_EXCHANGE_COST, F.lit("Intercâmbio"))
    return e.otherwise(F.lit("Contrato Não Identificado"))


def contract_segment(code: ColumnOrName, class_name: ColumnOrName, variant: str = "contracts") -> Column:
    """Coarse business segment of a contract (same inputs as the detailed one)."""
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}")
    n = col_of(code)
    k = col_of(class_name)
    co = k == CLASS_OPERATING_COST
    pa = k == CLASS_SPONSORED
    staff = _staff(n)
    if variant == "claims":
        staff = staff | (n == CLAIMS_EXTRA_STAFF_CODE)
    e = F.when(staff, F.lit("Colaborador"))
    e = e.when(co & n.between(6200, 7999), F.lit("SOU"))
    if variant == "contracts":
        e = e.when(co & n.between(60000, 79999), F.lit("SOU"))
    e = e.when(co, F.lit("Custo Operacional"))
    e = e.when(
        pa & n.isin(*SPONSORED_OPERATING_CODES_PJ, SPONSORED_OPERATING_CODE_PF),
        F.lit("Custo Operacional"),
    )
    e = e.when(
        pa | k.isin(CLASS_COLLECTIVE, CLASS_INDIVIDUAL, CLASS_EXCHANGE_PREPAID),
        F.lit("Pré Pagamento"),
    )
    e = e.when(k == CLASS_EXCHANGE_COST, F.lit("Intercâmbio"))
    return e.otherwise(F.lit("Contrato Não Identificado"))


RETIREE_GROUP = "APOSENTADOS/DEMITIDOS"
DEFAULT_EMPLOYER_GROUP = "DIVERSOS"


def is_retiree_contract(code_text: ColumnOrName) -> Column:
    """Contract codes of exactly five characters that start with '80'."""
    c = col_of(code_text)
    return (F.length(c) == 5) & c.startswith("80")


def employer_group_second(code_text: ColumnOrName, mapped: ColumnOrName | None = None) -> Column:
    """Second employer-group column: five-character codes starting '80' are retirees,
    otherwise the mapped group or 'DIVERSOS'."""
    c = col_of(code_text)
    fallback = F.lit(DEFAULT_EMPLOYER_GROUP) if mapped is None else F.coalesce(col_of(mapped), F.lit(DEFAULT_EMPLOYER_GROUP))
    return F.when(is_retiree_contract(c), F.lit(RETIREE_GROUP)).otherwise(fallback)


# --- money -------------------------------------------------------------------------------

INVOICE_ORDER_CLASS = -1895922225


def admin_fee(base: ColumnOrName, pct: ColumnOrName) -> tuple[Column, Column]:
    """(fee, charge): fee = base * pct / 100, charge = base + fee (a NULL fee counts 0)."""
    b = col_of(base)
    p = col_of(pct)
    fee = (b * p * F.lit(Decimal("0.01"))).cast("decimal(38,6)")
    charge = (b + F.coalesce(fee, F.lit(Decimal("0")))).cast("decimal(38,6)")
    return fee, charge


def billing_discount(order_class: ColumnOrName, net: ColumnOrName, pct: ColumnOrName) -> Column:
    """Discount on invoice orders, rounded to cents; NULL for other classes."""
    value = col_of(pct) * col_of(net) * F.lit(Decimal("0.01"))
    return F.when(col_of(order_class) == INVOICE_ORDER_CLASS, round_to_step(value, CENT, 2, 18))


def flag(cond: Column) -> Column:
    """0/1 integer of a condition, NULL counting as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def first_match(rules: Sequence[tuple[Column, Column | str]], default: Column | str) -> Column:
    """Generic first-match rule list: ``[(condition, label), ...]`` then a default."""
    expr = None
    for cond, label in rules:
        lab = F.lit(label) if isinstance(label, str) else label
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    dflt = F.lit(default) if isinstance(default, str) else default
    return dflt if expr is None else expr.otherwise(dflt)
