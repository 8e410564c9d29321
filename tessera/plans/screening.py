"""Breast-screening reports: monthly cohort, history, care team, exams, status, detail.

Dataflow (each step a DataFrame function; the jobs in ``tessera.jobs.screening``
wire them to tables and sinks):

    enrolment + member --screening_cohort--> cohort (member x month)
    cohort + member ----cohort_snapshot----> month-partitioned history
    history + registry --cohort_care_team--> cohort with doctor, clinic, network
    exam_claim ---------exam_extract-------> distinct exam stage
    history + exams ----screening_status---> em_dia / em_atraso / sem_exames
    care team + exams --screening_detail---> cohort rows with that month's claims

A multi-month run is one plan: enrolment spans are exploded into the months they
cover, instead of one query per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import (
    age_years,
    first_day_of_month,
    last_day_of_month,
    month_index,
    month_index_of_date,
    month_keys_between,
)
from ..functions.numbers import to_long
from ..functions.text import clean_tax_id, concat_text, strip_chars
from ..sources.sinks import PublishedColumn

DEFAULT_FIRST_MONTH = 202301
DEFAULT_LAST_MONTH = 202412

NOT_IDENTIFIED = "NAO IDENTIFICADO"
NOT_LINKED = "NAO VINCULADO"
UNKNOWN_CODE = "-1"
UNKNOWN_DATE = dt.date(1900, 1, 1)


def growing(table: DataFrame) -> DataFrame:
    """A join side that grows with the members: sorted and merged, never copied whole to the driver and every executor.

    The planner judges size by compressed files, which hold many times their bytes in rows.
    """
    return table.hint("merge")


# --- enrolment months ------------------------------------------------------------------


def enrolment_months(enrolment: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """One row per enrolment row and covered calendar month within [first, last].

    The span [inicio_comp, fim_comp] is clipped to the range and exploded with a
    month sequence, a narrow per-row operation (no join with a calendar). NULL
    bounds and spans that end before they start give no rows.
    """
    lo = F.greatest(F.col("inicio_comp"), F.lit(first_month))
    hi = F.least(F.col("fim_comp"), F.lit(last_month))
    valid = F.col("inicio_comp").isNotNull() & F.col("fim_comp").isNotNull()
    return (
        enrolment.where(
            (F.col("inicio_comp") <= last_month) & (F.col("fim_comp") >= first_month)
        )
        .withColumn("compreferencia", F.explode(F.when(valid, month_keys_between(lo, hi))))
    )


def enrolment_month_expand(enrolment: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Distinct (member, card, contract, company type, month) rows of covered months."""
    return (
        enrolment_months(
            enrolment.select(
                "chavebeneficiarioplanosaude", "numerocartao", "contratantechave",
                "tipo_empresa", "inicio_comp", "fim_comp",
            ),
            first_month,
            last_month,
        )
        .select(
            "chavebeneficiarioplanosaude", "numerocartao", "contratantechave",
            "tipo_empresa", F.col("compreferencia").cast("int").alias("compreferencia"),
        )
        .distinct()
    )


# --- cohort -------------------------------------------------------------------------------

COHORT_KEY_COLUMNS = (
    "chavebeneficiarioplanosaude", "compreferencia", "fim_comp", "carteirinha",
    "beneficiario_ref", "contratantechave",
)

SNAPSHOT_MEMBER_COLUMNS = (
    "codigo", "nome", "sexo", "dtnascimento", "idade", "cidade", "bairro", "celular",
    "telefone", "email", "status_ans", "status_plano", "aps", "nome_aps",
    "contrato_codigo", "contrato_nome", "codigo_produto", "nome_produto",
)


def _eligible_member_months(
    enrolment: DataFrame,
    member: DataFrame,
    first_month: int,
    last_month: int,
    member_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Enrolment rows of plan members x covered months that pass the cohort rules.

    Member attributes needed later are carried through the one member join, so the
    snapshot needs no second join. The member side is filtered on sex and birth
    date before the join (pushed to the Parquet scan).
    """
    needed = {"chave", "sexo", "dtnascimento", "contrato_codigo", *member_columns}
    m = (
        member.where(
            (F.col("sexo") == rules.SCREENING_SEX) & F.col("dtnascimento").isNotNull()
        )
        .select(*sorted(needed))
        .withColumnRenamed("chave", "chavebeneficiarioplanosaude")
    )
    e = enrolment.where(F.col("classe_beneficiario") == rules.SCREENING_MEMBER_CLASS).select(
        "chavebeneficiarioplanosaude",
        F.col("numerocartao").alias("carteirinha"),
        "beneficiario_ref",
        "contratantechave",
        "tipo_empresa",
        "inicio_comp",
        "fim_comp",
    )
    joined = e.join(growing(m), "chavebeneficiarioplanosaude", "inner")
    months = enrolment_months(joined, first_month, last_month)
    age = age_years("dtnascimento", last_day_of_month("compreferencia"))
    company_ok = ~F.col("tipo_empresa").isin(*rules.SCREENING_EXCLUDED_COMPANY_TYPES)
    exempt = F.col("contrato_codigo") == rules.SCREENING_EXEMPT_CONTRACT
    return months.where(
        age.between(rules.SCREENING_MIN_AGE, rules.SCREENING_MAX_AGE)
        & (F.coalesce(company_ok, F.lit(False)) | F.coalesce(exempt, F.lit(False)))
    ).withColumn("compreferencia", F.col("compreferencia").cast("int"))


def screening_cohort(
    enrolment: DataFrame,
    member: DataFrame,
    first_month: int = DEFAULT_LAST_MONTH,
    last_month: int | None = None,
) -> DataFrame:
    """Cohort of female plan members aged 50-69 at month end, one row per distinct key.

    With only ``first_month`` given, the cohort of that single month.
    """
    last = first_month if last_month is None else last_month
    rows = _eligible_member_months(enrolment, member, first_month, last)
    return rows.select(*COHORT_KEY_COLUMNS).distinct()


def cohort_snapshot(
    enrolment: DataFrame,
    member: DataFrame,
    first_month: int = DEFAULT_FIRST_MONTH,
    last_month: int = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """History rows of the cohort: member, contract and product attributes per month.

    Every attribute depends on the member key alone (member keys are unique), so
    distinct (member, card, month) keys are formed first, a narrow shuffle, and
    the member attributes are joined to them afterwards; no wide row is shuffled
    for de-duplication.
    """
    keys = _eligible_member_months(enrolment, member, first_month, last_month).select(
        "chavebeneficiarioplanosaude", "carteirinha", "compreferencia"
    ).distinct()
    attrs = member.select(
        F.col("chave").alias("chavebeneficiarioplanosaude"),
        *SNAPSHOT_MEMBER_COLUMNS, "cnp", "grupo_contrato_codigo",
    )
    rows = keys.join(growing(attrs), "chavebeneficiarioplanosaude")
    return rows.select(
        "chavebeneficiarioplanosaude",
        "codigo",
        "carteirinha",
        clean_tax_id("cnp").alias("cpf"),
        "nome",
        "sexo",
        "dtnascimento",
        "idade",
        "cidade",
        "bairro",
        "celular",
        "telefone",
        "email",
        "status_ans",
        "status_plano",
        "aps",
        "nome_aps",
        "contrato_codigo",
        "contrato_nome",
        "codigo_produto",
        "nome_produto",
        F.coalesce("grupo_contrato_codigo", "contrato_nome").alias("grupoempresa"),
        rules.product_network("contrato_codigo", "codigo_produto").alias("grupoempresa_mv"),
        "compreferencia",
        concat_text("codigo", F.col("compreferencia").cast("string")).alias("chave_mes"),
        last_day_of_month("compreferencia").alias("data_referencia"),
    )


def cohort_members(
    enrolment: DataFrame,
    member: DataFrame,
    first_month: int = DEFAULT_FIRST_MONTH,
    last_month: int = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """The cohort columns the status, care-team and detail reports use, distinct.

    Equal to the same columns of ``cohort_snapshot`` (every other snapshot column
    depends on the member key), but de-duplicated on five columns instead of
    twenty-six, which keeps the shuffle narrow.
    """
    rows = _eligible_member_months(
        enrolment, member, first_month, last_month, member_columns=("cnp", "codigo_produto"),
    )
    return rows.select(
        "chavebeneficiarioplanosaude",
        "carteirinha",
        clean_tax_id("cnp").alias("cpf"),
        "compreferencia",
        rules.product_network("contrato_codigo", "codigo_produto").alias("grupoempresa_mv"),
    ).distinct()


SNAPSHOT_COLUMNS = (
    PublishedColumn("chavebeneficiarioplanosaude", "bigint"),
    PublishedColumn("codigo", "string", 50),
    PublishedColumn("carteirinha", "string", 50),
    PublishedColumn("cpf", "string", 20),
    PublishedColumn("nome", "string", 500),
    PublishedColumn("sexo", "string", 20),
    PublishedColumn("dtnascimento", "date"),
    PublishedColumn("idade", "int"),
    PublishedColumn("cidade", "string", 200),
    PublishedColumn("bairro", "string", 200),
    PublishedColumn("celular", "string", 50),
    PublishedColumn("telefone", "string", 50),
    PublishedColumn("email", "string", 300),
    PublishedColumn("status_ans", "string", 100),
    PublishedColumn("status_plano", "string", 100),
    PublishedColumn("aps", "string", 100),
    PublishedColumn("nome_aps", "string", 300),
    PublishedColumn("contrato_codigo", "string", 50),
    PublishedColumn("contrato_nome", "string", 500),
    PublishedColumn("codigo_produto", "string", 50),
    PublishedColumn("nome_produto", "string", 500),
    PublishedColumn("grupoempresa", "string", 500),
    PublishedColumn("grupoempresa_mv", "string", 50),
    PublishedColumn("compreferencia", "int"),
    PublishedColumn("chave_mes", "string", 70),
    PublishedColumn("data_referencia", "date"),
)


def product_network_of_members(member: DataFrame) -> DataFrame:
    return member.select(
        "chave", rules.product_network("contrato_codigo", "codigo_produto").alias("grupoempresa_mv")
    )


# --- care team ------------------------------------------------------------------------------


def _registry_status_rows(registry: DataFrame) -> DataFrame:
    """Registry rows at the greatest card of their patient (ties kept), by clean tax id.

    Correlated ``= (select max ...)`` rewritten as an aggregate and a join: the
    per-patient maximum is a partial aggregation, so a patient with many rows costs
    no more than a shuffle of one row per task.
    """
    top = registry.groupBy("codigo_paciente").agg(F.max("benf_carteirinha").alias("_max_card"))
    return (
        registry.join(growing(top), "codigo_paciente")
        .where(F.col("benf_carteirinha") == F.col("_max_card"))
        .select(clean_tax_id("benf_cpf").alias("cpf"), F.col("benf_status").alias("benf_status"))
        .where(F.col("cpf").isNotNull())
    )


def _person_id() -> Column:
    """The clean tax id; without one, a value that belongs to the member alone.

    Clean tax ids hold no dot, so such a value matches nothing, and members without
    a tax id spread over all tasks of a join instead of meeting at NULL.
    """
    return F.coalesce("cpf", F.concat(F.lit("."), F.col("chavebeneficiarioplanosaude").cast("string")))


def cohort_care_team(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Every stored cohort row with family doctor, clinic, registry status and network.

    Registry rows match on the clean tax id; each (match, status row) pair gives a
    row, and a cohort row without a match gives one row with defaults. The pairs are
    formed within the registry, so the cohort is joined once.
    """
    cohort = history.select(
        "chavebeneficiarioplanosaude", "carteirinha", "cpf", "compreferencia", "grupoempresa_mv",
        _person_id().alias("_person"),
    )
    reg = registry.select(
        clean_tax_id("benf_cpf").alias("cpf"),
        F.col("cd_prestador_referencia").cast("string").alias("cd_prestador_referencia"),
        "medico_familia",
        "ds_especialidade",
        F.col("cd_multi_empresa").cast("string").alias("cd_multi_empresa"),
        "ds_multi_empresa",
    ).where(F.col("cpf").isNotNull()).distinct()
    # Both sides are reduced to distinct values first: the pairs they form per tax id
    # are then exactly the distinct output rows, never repeated copies.
    status = _registry_status_rows(registry).distinct()
    team = reg.join(growing(status), "cpf", "left").withColumnRenamed("cpf", "_person")
    matched = cohort.join(growing(team), "_person", "left")
    return matched.select(
        "chavebeneficiarioplanosaude",
        "carteirinha",
        "cpf",
        "compreferencia",
        "grupoempresa_mv",
        rules.member_network("grupoempresa_mv", "carteirinha").alias("rede"),
        F.coalesce("cd_prestador_referencia", F.lit(UNKNOWN_CODE)).alias("cd_prestador_referencia"),
        F.coalesce("medico_familia", F.lit(NOT_IDENTIFIED)).alias("medico_familia"),
        F.coalesce("ds_especialidade", F.lit(NOT_IDENTIFIED)).alias("ds_especialidade"),
        F.coalesce("cd_multi_empresa", F.lit(UNKNOWN_CODE)).alias("cd_multi_empresa"),
        F.coalesce("ds_multi_empresa", F.lit(NOT_IDENTIFIED)).alias("ds_multi_empresa"),
        F.coalesce("benf_status", F.lit(NOT_IDENTIFIED)).alias("benf_status"),
        first_day_of_month("compreferencia").alias("data_referencia"),
    ).distinct()


# --- exams ---------------------------------------------------------------------------------


def exam_extract(exam_claim: DataFrame) -> DataFrame:
    """Distinct exam claims (rows compared before conversion), member code as bigint."""
    cols = exam_claim.columns
    return exam_claim.distinct().select(
        *[to_long("codigo").alias("codigo") if c == "codigo" else F.col(c) for c in cols]
    )


# --- status ---------------------------------------------------------------------------------


def _exam_months(exam_claim: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Per tax id (``_person``): the months with an exam that some cohort month of the range looks back to.

    One row per tax id with at most one entry a month of the range and the 30 months before
    it, so the cohort join is many-to-one and as small as the persons with exams.
    """
    lo_idx = (first_month // 100) * 12 + first_month % 100 - 1
    hi_idx = (last_month // 100) * 12 + last_month % 100 - 1
    return (
        exam_claim.where(F.col("data_realizacao").isNotNull())
        .select(
            strip_chars("cpf_beneficiario", ".-").alias("_person"),
            month_index_of_date("data_realizacao").alias("exam_idx"),
        )
        .where(F.col("_person").isNotNull())
        .where(F.col("exam_idx").between(lo_idx - rules.OVERDUE_MAX_GAP, hi_idx))
        .groupBy("_person")
        .agg(F.collect_set("exam_idx").alias("exam_months"))
    )


def screening_status(
    history: DataFrame,
    exam_claim: DataFrame,
    as_of_month: int = DEFAULT_LAST_MONTH,
    first_month: int = DEFAULT_FIRST_MONTH,
    last_month: int = DEFAULT_LAST_MONTH,
    same_month_rule: str = "card",
) -> DataFrame:
    """Status flags per (member, card, month) from the months since the nearest exam.

    ``same_month_rule`` decides when an exam of the cohort month itself (gap 0)
    counts. ``"card"`` (the published rule): for a card that also appears in a
    month other than ``as_of_month``, in every month of that card. ``"month"``:
    in every month except ``as_of_month``, card by card month by month.
    Gaps up to 24 are up to date, 25..30 overdue, no qualifying exam none.
    """
    if same_month_rule not in ("card", "month"):
        raise ValueError("same_month_rule must be 'card' or 'month'")
    cohort = history.where(
        F.col("carteirinha").isNotNull()
        & F.col("compreferencia").between(first_month, last_month)
    ).select("chavebeneficiarioplanosaude", "carteirinha", "cpf", "compreferencia")
    if same_month_rule == "month":
        with_lo = cohort.withColumn(
            "lo", F.when(F.col("compreferencia") != as_of_month, F.lit(0)).otherwise(F.lit(1))
        )
    else:
        other_month = (
            cohort.groupBy("carteirinha")
            .agg(F.max((F.col("compreferencia") != as_of_month).cast("int")).alias("_other"))
        )
        with_lo = cohort.join(growing(other_month), "carteirinha").withColumn(
            "lo", F.when(F.col("_other") == 1, F.lit(0)).otherwise(F.lit(1))
        )
    exams = _exam_months(exam_claim, first_month, last_month)
    joined = with_lo.withColumns({"month_idx": month_index("compreferencia"), "_person": _person_id()}).join(
        growing(exams), "_person", "left"
    )
    month = F.col("month_idx")
    gap = month - F.array_max(F.filter(
        "exam_months", lambda exam: exam.between(month - rules.OVERDUE_MAX_GAP, month - F.col("lo"))))
    nearest = joined.groupBy("chavebeneficiarioplanosaude", "carteirinha", "compreferencia").agg(
        F.min(gap).alias("gap")
    )
    flags = rules.exclusive_flags("gap")
    return nearest.select(
        F.col("chavebeneficiarioplanosaude").cast("bigint").alias("chavebeneficiarioplanosaude"),
        "carteirinha",
        flags["em_dia"].alias("em_dia"),
        flags["em_atraso"].alias("em_atraso"),
        flags["sem_exames"].alias("sem_exames"),
        F.col("compreferencia").cast("int").alias("compreferencia"),
    )


# --- detail ------------------------------------------------------------------------------------


def screening_detail(care_team: DataFrame, exams: DataFrame, keep_all_months: bool = False) -> DataFrame:
    """Cohort rows with the claims of their own month (or of an unknown month).

    A claim belongs to a row when its month equals the cohort month or is NULL; a
    person without any claim gets placeholders. A member-month whose matches all
    fall in other months gives no row, unless ``keep_all_months`` asks for a
    placeholder row there too.

    One left join on person and month answers all three: each cohort row looks for
    claims of its month, for claims without a month and for any claim at all, the
    last as one marker row per person. Claims of other months are never paired.
    """
    cohort = care_team.select(
        "carteirinha", "cpf", "compreferencia", "medico_familia", "ds_multi_empresa"
    )
    no_month, any_claim = F.lit(0), F.lit(-1)
    wanted = care_team.select(
        *cohort.columns, _person_id().alias("_person"),
        F.explode(F.array("compreferencia", no_month, any_claim)).alias("_month"),
    )
    claims = exams.select(
        strip_chars("cpf_beneficiario", ".-").alias("_person"),
        F.when(F.col("scompetencia").isNull(), no_month)
        .when(F.col("scompetencia") > 0, F.col("scompetencia")).alias("_month"),
        "solicitante_nm",
        "credenciado_nome",
        "codigo_procedimento",
        "nome_procedimento",
        "senha_atendimento",
        "data_solicitacao",
        "data_realizacao",
        F.lit(True).alias("_hit"),
    ).where(F.col("_person").isNotNull())
    markers = claims.select("_person", "_hit").distinct().withColumn("_month", any_claim)
    j = wanted.join(claims.unionByName(markers, allowMissingColumns=True), ["_person", "_month"], "left")
    kept = j.where(F.when(F.col("_month") == any_claim, F.col("_hit").isNull()).otherwise(F.col("_hit").isNotNull()))
    kept = kept.drop("_person", "_month")
    if keep_all_months:
        keys = list(cohort.columns)
        seen = kept.select(*[F.col(k).alias(f"_s{k}") for k in keys]).distinct()
        missing = cohort.join(seen, [cohort[k].eqNullSafe(seen[f"_s{k}"]) for k in keys], "left_anti")
        kept = kept.unionByName(missing, allowMissingColumns=True)
    return kept.select(
        "carteirinha",
        "cpf",
        "compreferencia",
        F.coalesce("medico_familia", F.lit(NOT_LINKED)).alias("medico_familia"),
        "ds_multi_empresa",
        F.coalesce("solicitante_nm", F.lit(NOT_IDENTIFIED)).alias("solicitante"),
        F.coalesce("credenciado_nome", F.lit(NOT_IDENTIFIED)).alias("executante"),
        F.coalesce("codigo_procedimento", F.lit(UNKNOWN_CODE)).alias("codigo_procedimento"),
        F.coalesce("nome_procedimento", F.lit(NOT_IDENTIFIED)).alias("nome_procedimento"),
        F.coalesce("senha_atendimento", F.lit(UNKNOWN_CODE)).alias("senha_atendimento"),
        F.coalesce("data_solicitacao", F.lit(UNKNOWN_DATE)).alias("dt_solicitacao"),
        F.coalesce("data_realizacao", F.lit(UNKNOWN_DATE)).alias("dt_realizacao"),
    ).distinct()


def coverage_by_clinic(status: DataFrame, care_team: DataFrame) -> DataFrame:
    """Status counts and share up to date per clinic and month."""
    clinics = care_team.select(
        "chavebeneficiarioplanosaude", "carteirinha", "compreferencia", "ds_multi_empresa"
    ).distinct()
    j = status.join(growing(clinics), ["chavebeneficiarioplanosaude", "carteirinha", "compreferencia"])
    agg = j.groupBy("ds_multi_empresa", "compreferencia").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("em_dia").cast("bigint").alias("em_dia"),
        F.sum("em_atraso").cast("bigint").alias("em_atraso"),
        F.sum("sem_exames").cast("bigint").alias("sem_exames"),
    )
    return agg.withColumn("pct_em_dia", (F.col("em_dia") / F.col("members")).cast("double"))


# --- recall ------------------------------------------------------------------------------------


def screening_recall_list(
    cohort: DataFrame,
    member: DataFrame,
    registry: DataFrame,
    exam_claim: DataFrame,
    month: int = DEFAULT_LAST_MONTH,
    first_month: int = DEFAULT_FIRST_MONTH,
) -> DataFrame:
    """Women of the month's cohort without an up-to-date mammogram, per clinic and family doctor.

    A woman who is up to date on any of her cards is not called. One whom two
    clinics know is on both lists. ``cohort`` holds all months from ``first_month``,
    which the status rule for exams of the month itself looks at.
    """
    key = "chavebeneficiarioplanosaude"
    status = screening_status(cohort, exam_claim, month, first_month, month)
    due = (
        status.where(F.col("compreferencia") == month)
        .groupBy(key).agg(F.max("em_dia").alias("em_dia"), F.max("em_atraso").alias("em_atraso"))
        .where(F.col("em_dia") == 0)
        .select(key, F.when(F.col("em_atraso") == 1, "em_atraso").otherwise("sem_exames").alias("situacao"))
    )
    teams = cohort_care_team(cohort.where(F.col("compreferencia") == month), registry).select(
        key, "ds_multi_empresa", "medico_familia"
    ).distinct()
    contacts = member.where(F.col("sexo") == rules.SCREENING_SEX).select(
        F.col("chave").alias(key), "nome", "celular", "telefone", "email", clean_tax_id("cnp").alias("cpf")
    )
    last_exams = (
        exam_claim.where(F.col("data_realizacao") <= last_day_of_month(F.lit(month)))
        .groupBy(strip_chars("cpf_beneficiario", ".-").alias("_person"))
        .agg(F.max("data_realizacao").alias("ultimo_exame"))
    )
    women = due.join(growing(contacts), key).withColumn("_person", _person_id()).join(growing(last_exams), "_person", "left")
    return women.join(growing(teams), key).select(
        key, "ds_multi_empresa", "medico_familia", "nome", "celular", "telefone", "email", "situacao", "ultimo_exame"
    )
