"""Jobs without reference SQL: laws, brute force and reconciliation with the input."""

import collections
import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from tessera import storage
from tessera.jobs import finance, streams
from tessera.operators.profile import profile_tables
from tessera.plans import claims, screening
from tessera.sources.tables import OPERATIONAL_TABLES
from tessera.plans.claims import claim_surrogate_id
from tessera.functions import rules
from tessera.functions.text import tidy_name


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_member_identity_matches_union_find(spark, scratch, tables):
    member = spark.read.parquet(f"{tables}/member.parquet").collect()
    enrol = spark.read.parquet(f"{tables}/enrolment.parquet").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = collections.defaultdict(list)
    for m in member:
        find(("m", m.chave))
        digits = "".join(ch for ch in (m.cnp or "") if ch.isdigit())
        if digits:
            owners[("tax", digits)].append(("m", m.chave))
    for e in enrol:
        card = (e.numerocartao or "").replace(" ", "")
        if card:
            owners[("card", card)].append(("m", e.chavebeneficiarioplanosaude))
    for nodes in owners.values():
        for n in nodes[1:]:
            link(nodes[0], n)
    members = {m.chave for m in member}
    groups = collections.defaultdict(list)
    for k in members:
        groups[find(("m", k))].append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    got = {r.chave: (r.pessoa_id, r.membros) for r in finance.member_identity_components(spark, tables).collect()}
    assert got == want


def test_members_served_estimate_within_bound(spark, tables):
    est = {(r.file_month, r.credenciado): r.membros
           for r in finance.members_served_by_provider_approx(spark, tables).collect()}
    exact = {
        (r.file_month, r.credenciado): r.n
        for r in spark.read.parquet(f"{tables}/claim_line.parquet")
        .groupBy("file_month", "credenciado").agg(F.count_distinct("dependente").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 1)


def test_authorization_ids_are_distinct_and_stable(spark, small):
    a = finance.authorization_surrogate_key(spark, small)
    rows = a.collect()
    assert len({r.id_autorizacao for r in rows}) == len(rows)
    again = {(r.file_month, r.numero, r.credenciado): r.id_autorizacao
             for r in finance.authorization_surrogate_key(spark, small).repartition(3).collect()}
    assert all(again[(r.file_month, r.numero, r.credenciado)] == r.id_autorizacao for r in rows)
    probe = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "x", 5), (1, "x", None)],
                                  "file_month int, numero string, credenciado bigint")
    ids = [r.id_autorizacao for r in
           probe.withColumn("id_autorizacao", claim_surrogate_id("file_month", "numero", "credenciado")).collect()]
    assert len(set(ids)) == 4 and all(ids)


def test_entity_name_tidy_matches_python(spark, tables):
    def tidy(s):
        if s is None:
            return None
        out, prev_letter = [], False
        for ch in s.lower():
            out.append(ch.upper() if not prev_letter else ch)
            prev_letter = ch.isalpha()
        t = "".join(out)
        for word, repl in (("Dos", "dos"), ("Das", "da"), ("Da", "da"), ("De", "de")):
            t = t.replace(f" {word} ", f" {repl} ").replace(f" {word} ", f" {repl} ")
        return t

    rows = finance.entity_name_tidy(spark, tables).collect()
    names = {r.chave: r.nome for r in spark.read.parquet(f"{tables}/entity.parquet").collect()}
    for r in rows:
        assert r.nome_tidy == tidy(names[r.chave]), names[r.chave]


def test_contract_dimension_agrees_with_its_parts(spark, scratch, tables):
    dim = finance.contract_dimension(spark, tables)
    contract = spark.read.parquet(f"{tables}/contract.parquet")
    assert dim.count() == contract.distinct().count()
    susp = finance.contract_latest_suspension(spark, tables)
    seg = finance.contract_segment(spark, tables)
    det = finance.contract_segment_detail(spark, tables)
    j = (dim.select("chavecontrato", "data_suspensao", "motivo_suspensao", "tipo_empresa", "tipo_empresa_detalhado")
         .distinct())
    ref = susp.join(seg, "chavecontrato").join(det, "chavecontrato").distinct()
    assert j.exceptAll(ref.select(*j.columns)).count() == 0


def test_claim_fact_reconciles_with_input(spark, scratch, tables):
    facts = finance.claim_cost_fact(spark, tables)
    raw = spark.read.parquet(f"{tables}/claim_line.parquet")
    lines = facts.where(F.col("origem") == "GUIA")
    assert lines.count() == raw.select("chave").distinct().count()
    assert lines.select("chave").distinct().count() == lines.count()
    paid_raw = raw.dropDuplicates(["chave"]).agg(F.sum("total")).first()[0] or 0
    paid_fact = lines.agg(F.sum("total")).first()[0] or 0
    assert abs(float(paid_raw) - float(paid_fact)) <= 0.005 * lines.count() + 1e-9
    items = facts.where(F.col("origem") == "ITEM_PACOTE")
    assert items.where(F.col("total").isNotNull()).count() == 0


def test_revenue_fact_covers_the_window(spark, scratch, tables):
    fact = finance.revenue_fact(spark, tables)
    raw = spark.read.parquet(f"{tables}/revenue_line.parquet").where(
        F.col("scompetencia").between("2023-01-01", "2024-12-31"))
    assert fact.count() == raw.count()
    assert fact.select(F.min("competencia"), F.max("competencia")).first()[0] >= 202301


def test_table_profile_counts_rows(spark, small):
    prof = finance.table_profile(spark, small)
    trip = spark.read.parquet(f"{small}/trip.parquet")
    rows = {r.coluna: r for r in prof.where(F.col("tabela") == "trip").collect()}
    assert set(rows) == set(trip.columns)
    assert all(r.linhas == trip.count() for r in rows.values())
    assert rows["grup"].nao_nulos == trip.where(F.col("grup").isNotNull()).count()


def test_table_profile_comes_from_the_file_footers(spark, tables):
    prof = finance.table_profile(spark, tables)
    plan = prof._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedAggregation: [COUNT(*)") == len(OPERATIONAL_TABLES)
    scanned = profile_tables({name: spark.read.parquet(f"{tables}/{name}.parquet") for name in OPERATIONAL_TABLES})
    assert sorted(map(tuple, prof.collect())) == sorted(map(tuple, scanned.collect()))


def test_segment_variant_is_checked(spark):
    with pytest.raises(ValueError):
        rules.contract_segment("n", "k", "other")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_claim_fact_columns_agree_with_their_queries(spark, scratch, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    fact = finance.claim_lines(spark, tables)
    parts = {
        "tipo_rede": finance.claim_provider_network(spark, tables),
        "credenciado_classe_nome": finance.claim_provider_class(spark, tables),
        "faixa_etaria": finance.claim_age_band(spark, tables),
        "pronto_socorro": finance.claim_emergency_sibling_flag(spark, tables),
        "tem_itens": finance.claim_bundle_flag(spark, tables).select("chave", "tem_itens"),
        "solicitante_nome": finance.claim_provider_roles(spark, tables).select("chave", "solicitante_nome"),
        "solicitante_vinculado": finance.claim_self_referral_flags(spark, tables).select("chave", "solicitante_vinculado"),
        "taxa_admin": finance.claim_admin_fee(spark, tables).select("chave", "taxa_admin"),
        "total": finance.claim_amounts_rounded(spark, tables).select("chave", "total"),
    }
    for column, part in parts.items():
        mine = fact.select("chave", column)
        assert mine.exceptAll(part).count() == 0, column
        assert part.exceptAll(mine).count() == 0, column


def test_revenue_fact_columns_agree_with_their_queries(spark, scratch, data_root):
    tables = f"{data_root}/odd"
    fact = finance.revenue_fact(spark, tables).select("chavepedido", "desconto_cobranca")
    disc = finance.revenue_billing_discount(spark, tables)
    assert fact.exceptAll(disc).count() == 0


def test_facts_carry_the_members_and_providers_of_their_keys(spark, scratch, data_root):
    tables = f"{data_root}/odd"

    def by_key(table, *columns):
        rows = spark.read.parquet(f"{tables}/{table}.parquet").select("chave", *columns).collect()
        return collections.defaultdict(lambda: (None,) * len(columns), {r[0]: tuple(r[1:]) for r in rows})

    members = by_key("member", "codigo", "cnp", "sexo")
    providers = by_key("entity", "cnp")
    person = ["dependente", "dependente_codigo", "dependente_cnp", "dependente_sexo"]
    lines = finance.claim_lines(spark, tables).select(*person, "solicitante", "solicitante_cnp", "executante", "executante_cnp")
    orders = finance.revenue_fact(spark, tables).select(*person)
    for r in lines.collect() + orders.collect():
        assert tuple(r[1:4]) == members[r.dependente]
        if len(r) > 4:
            assert (r.solicitante_cnp,) == providers[r.solicitante] and (r.executante_cnp,) == providers[r.executante]


def test_claim_lines_name_their_cost_account_and_diagnosis(spark, scratch, data_root):
    tables = f"{data_root}/odd"
    costs, diagnoses = (
        {r.chave: r for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()} for name in ("care_cost", "diagnosis"))
    rows = finance.claim_lines(spark, tables).select(
        "custoassistencial", "custo_assistencial", "cid", "cid_codigo", "cid_nome").distinct().collect()
    assert any(r.custoassistencial in costs for r in rows) and any(r.cid in diagnoses for r in rows)
    for key, value, table, column in (("custoassistencial", "custo_assistencial", costs, "nome"),
                                      ("cid", "cid_codigo", diagnoses, "codigo"), ("cid", "cid_nome", diagnoses, "nome")):
        for r in rows:
            unknown = None if r[key] is None else str(r[key])
            assert r[value] == (table[r[key]][column] if r[key] in table else unknown)


def test_cost_fact_has_service_classes_and_pricing_of_every_procedure(spark, scratch, data_root):
    tables = f"{data_root}/odd"
    codes = {r.chave: r.codigo for r in spark.read.parquet(f"{tables}/code_table.parquet").collect()}
    services = {r.codigo: r for r in spark.read.parquet(f"{tables}/procedure_service.parquet").collect()}
    rows = finance.claim_cost_fact(spark, tables).select(
        "procedimento", "procedimento_codigo", "procedimento_classe", "procedimento_subclasse", "procedimento_especialidade",
        "procedimento_pacote", "procedimento_precificacao").distinct().collect()
    seen = set()
    for r in rows:
        key = str(r.procedimento)
        code = codes.get(r.procedimento, key)
        s = services.get(code) if r.procedimento in codes else None
        seen.add((r.procedimento in codes, s is not None))
        if s is None:
            want = (code, code, code, code, None, key)
        else:
            want = (code, s.classe, s.subclasse, s.especialidade, s.pacote, "Pacotes Insumos" if s.precificacao == "30" else s.precificacao)
        assert tuple(r)[1:] == want
    assert {(True, True), (True, False)} <= seen
    assert any(r.procedimento_precificacao == "Pacotes Insumos" for r in rows)


def test_bundle_items_have_the_providers_and_members_of_their_keys(spark, scratch, tables):
    items = finance.claim_cost_fact(spark, tables).where("origem = 'ITEM_PACOTE'").collect()
    raw = {r.chave: r for r in spark.read.parquet(f"{tables}/bundle_item.parquet").collect()}
    names = {t: {r.chave: r.nome for r in spark.read.parquet(f"{tables}/{t}.parquet").collect()} for t in ("entity", "member", "code_table")}
    assert items
    for r in items:
        for column, table in (("credenciado", "entity"), ("solicitante", "entity"), ("executante", "entity"), ("dependente", "member"),
                              ("procedimento", "code_table")):
            key = raw[r.chave][column]
            assert r[f"{column}_nome"] == (None if key is None else names[table].get(key, str(key)))


def test_screening_options(spark, scratch, data_root):
    from tessera.plans import screening as plan
    from tessera.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    cohort = plan.cohort_members(t["enrolment"], t["member"], 202301, 202412)
    card = plan.screening_status(cohort, t["exam_claim"])
    month = plan.screening_status(cohort, t["exam_claim"], same_month_rule="month")
    assert card.count() == month.count()
    # The per-month rule can only change rows whose nearest exam is in their own month.
    assert month.where("em_dia + em_atraso + sem_exames <> 1").count() == 0
    care = plan.cohort_care_team(cohort, t["care_registry"])
    exams = t["exam_claim"].distinct()
    base = plan.screening_detail(care, exams)
    full = plan.screening_detail(care, exams, keep_all_months=True)
    assert base.exceptAll(full).count() == 0
    months = ["carteirinha", "cpf", "compreferencia"]
    assert full.select(*months).distinct().count() == care.select(*months).distinct().count()
    with pytest.raises(ValueError):
        plan.screening_status(cohort, t["exam_claim"], same_month_rule="other")


def test_cost_fact_segments_agree_with_the_segment_view(spark, tables, scratch):
    fact = finance.claim_cost_fact(spark, tables).where("origem = 'GUIA'")
    got = fact.groupBy("file_month", "tipo_empresa_detalhado").count().collect()
    want = finance.claim_cost_by_segment_month(spark, tables).select("file_month", "tipo_empresa_detalhado", "linhas").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, want)))


def test_coverage_periods_are_the_runs_of_covered_months(spark, scratch, tables):
    person = {r.chave: r.pessoa_id for r in finance.member_identity_components(spark, tables).collect()}
    months = collections.defaultdict(lambda: collections.defaultdict(set))
    for e in spark.read.parquet(f"{tables}/enrolment.parquet").collect():
        if e.chavebeneficiarioplanosaude in person and e.inicio_comp is not None and e.fim_comp is not None:
            first, last = ((m // 100) * 12 + m % 100 - 1 for m in (e.inicio_comp, e.fim_comp))
            for m in range(first, last + 1):
                months[person[e.chavebeneficiarioplanosaude]][m].add(e.contratantechave)
    want = set()
    for who, covered in months.items():
        before = None
        for first in sorted(m for m in covered if m - 1 not in covered):
            last = first
            while last + 1 in covered:
                last += 1
            contracts = set().union(*(covered[m] for m in range(first, last + 1)))
            key = [(m // 12) * 100 + m % 12 + 1 for m in (first, last)]
            want.add((who, *key, last - first + 1, len(contracts), None if before is None else first - before - 1))
            before = last
    got = [tuple(r) for r in finance.person_coverage_periods(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_reserve_of_a_small_triangle(spark):
    def line(key, care, filed, total):
        return key, datetime.datetime(care // 100, care % 100, 3), filed, decimal.Decimal(total)

    lines = [line(1, 202401, 202401, 100), line(2, 202401, 202402, 50), line(2, 202401, 202402, 50), line(3, 202401, 202403, 30),
             line(4, 202402, 202402, 200), line(5, 202402, 202403, 100), line(6, 202403, 202403, 10), line(7, 202312, 202401, 999)]
    df = spark.createDataFrame(lines, "chave long, atendimentoini timestamp, file_month int, total decimal(18,6)")
    got = {r.mes_atendimento: r for r in claims.claim_reserve_estimate(df).collect()}
    assert {m: (r.defasagem, round(r.fator, 9), round(r.reserva, 6)) for m, r in got.items()} == {
        202401: (2, 1.0, 0.0), 202402: (1, 1.2, 60.0), 202403: (0, 1.8, 8.0)}


def by_key(spark, tables, name, key="chave"):
    return {r[key]: r for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()}


def test_every_column_of_the_contract_dimension(spark, scratch, tables):
    names = {k: r.nome for k, r in by_key(spark, tables, "code_table").items()}
    tidy = {r.nome: r.nome_tidy for r in spark.read.parquet(f"{tables}/contract.parquet").select("nome", tidy_name("nome").alias("nome_tidy")).collect()}
    suspended = {r.chavecontrato: r for r in finance.contract_latest_suspension(spark, tables).collect()}
    segments = {r.chavecontrato: r[1] for r in finance.contract_segment(spark, tables).collect()}
    details = {r.chavecontrato: r[1] for r in finance.contract_segment_detail(spark, tables).collect()}

    def decode(key):
        return None if key is None else names.get(key, str(key))

    want = set()
    for c in spark.read.parquet(f"{tables}/contract.parquet").distinct().collect():
        code = c.codcontrato
        want.add((
            c.chavecontrato, code, c.nomecontrato, decode(c.classecontratochave), tidy[c.nome], decode(c.sgrupocontrato),
            names.get(c.sgrupocontrato) or c.nomecontrato.split("/")[0],
            suspended[c.chavecontrato].data_suspensao, suspended[c.chavecontrato].motivo_suspensao, decode(c.motcancelamento),
            c.iniciocontrato.date(), c.fimcontrato and c.fimcontrato.date(), details[c.chavecontrato], segments[c.chavecontrato],
            "APOSENTADOS/DEMITIDOS" if code and len(code) == 5 and code.startswith("80") else "DIVERSOS"))
    got = [tuple(r) for r in finance.contract_dimension(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_decoded_columns_of_the_revenue_fact(spark, scratch, tables):
    codes, accounts = by_key(spark, tables, "code_table"), by_key(spark, tables, "care_cost")
    entities, contracts = by_key(spark, tables, "entity"), by_key(spark, tables, "contract", "chavecontrato")

    def of(table, key, column):
        return None if key is None else table[key][column] if key in table else str(key)

    rows = finance.revenue_fact(spark, tables).collect()
    assert any(r.chaveplano in accounts for r in rows) and any(r.chaverecurso not in accounts for r in rows)
    for r in rows:
        party, contract = entities.get(r.pessoapedido), contracts.get(r.chavecontrato)
        digits = "".join(filter(str.isdigit, (party and party.cnp) or ""))
        assert (r.classe_pedido, r.classe_contrato) == (
            of(codes, r.classepedido, "nome"), codes[r.classecontrato].nome if r.classecontrato in codes else "*")
        assert (r.recurso_codigo, r.recurso_nome) == (of(accounts, r.chaverecurso, "codigo"), of(accounts, r.chaverecurso, "nome"))
        assert (r.plano_codigo, r.plano_nome) == (of(accounts, r.chaveplano, "codigo"), of(accounts, r.chaveplano, "nome"))
        assert (r.pessoa_codigo, r.pessoa_nome, r.pessoa_cnp) == ((party.codigo, party.nome, party.cnp) if party else (None,) * 3)
        assert r.tipo_pessoa == ("Fisica" if len(digits) == 11 else "Juridica")
        assert (r.contratante_nome, r.contrato_grupo_codigo) == (
            (contract.nome, of(codes, contract.sgrupocontrato, "codigo")) if contract else (None, None))
        assert r.data_emissao == r.emissaopedido.date()


def test_small_claim_files_share_a_batch(spark, scratch, small):
    src = f"{scratch}/claims"
    spark.read.parquet(f"{small}/claim_line.parquet").repartition(9).write.parquet(src)
    assert streams.maintain_claim_cost(spark, src, f"{scratch}/costs").count() > 0
    assert storage.child_names(spark, f"{scratch}/costs/checkpoint/commits") == ["0"]


def test_small_ride_files_share_a_batch(spark, scratch, small):
    src = f"{scratch}/rides"
    spark.read.parquet(f"{small}/trip.parquet").repartition(9).write.parquet(src)
    assert streams.maintain_route_counts(spark, src, f"{scratch}/routes").count() > 0
    assert storage.child_names(spark, f"{scratch}/routes/checkpoint/commits") == ["0"]


def test_exams_of_a_person_are_one_row(spark):
    # Made-up exams: one in every month of 2023, some of them twice.
    exams = spark.createDataFrame(
        [("111.222.333-44", datetime.date(2023, m, d)) for m in range(1, 13) for d in (1, m)], "cpf_beneficiario string, data_realizacao date")
    (row,) = screening._exam_months(exams, 202301, 202412).collect()
    assert row._person == "11122233344" and len(row.exam_months) == 12
