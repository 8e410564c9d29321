"""Column functions and rules on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import rules
from tessera.functions.dates import age_years, month_gap, month_keys_between
from tessera.functions.numbers import CENT, TENTH, amount_text, round_to_step, to_long
from tessera.functions.text import text_before_markers, tidy_name


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_to_step_halves_upward(spark):
    rows = [(Decimal("1.005"),), (Decimal("-2.505"),), (Decimal("1.25"),), (None,)]
    cents = one(spark, round_to_step("x", CENT, 2, 18), rows, "x decimal(18,6)")
    tenths = one(spark, round_to_step("x", TENTH, 2, 18), rows, "x decimal(18,6)")
    assert cents == [Decimal("1.01"), Decimal("-2.50"), Decimal("1.25"), None]
    assert tenths[2] == Decimal("1.30")


def test_to_long_reads_whole_numbers_only(spark):
    rows = [("0000042",), ("12.0",), ("4520 ",), ("-5",), ("A1",), ("1.5",), ("",), (None,)]
    assert one(spark, to_long("s"), rows, "s string") == [42, 12, 4520, -5, None, None, None, None]


def test_amount_text(spark):
    rows = [(Decimal("1234.505"),), (Decimal("0.5"),), (Decimal("-0.005"),), (None,)]
    assert one(spark, amount_text("x"), rows, "x decimal(18,6)") == ["1234,51", "0,50", "0,00", None]


def test_tidy_name(spark):
    # Names made up for the test.
    rows = [("CONCEIÇÃO",), ("D'AVILA",), ("ANA-MARIA",), ("RITA DAS NEVES",), ("JOSE DA DE SILVA",),
            ("DOS SANTOS",), (None,)]
    assert one(spark, tidy_name("s"), rows, "s string") == [
        "Conceição", "D'Avila", "Ana-Maria", "Rita da Neves", "Jose da de Silva", "Dos Santos", None,
    ]


def test_age_and_month_gap_on_leap_days(spark):
    rows = [(dt.date(1960, 2, 29), dt.date(2023, 2, 28)), (dt.date(1960, 2, 29), dt.date(2023, 3, 1)),
            (dt.date(1974, 12, 31), dt.date(2024, 12, 31))]
    assert one(spark, age_years("b", "d"), rows, "b date, d date") == [62, 63, 50]
    gaps = one(spark, month_gap("d", "b"), [(dt.date(2024, 2, 29), dt.date(2024, 3, 1))], "b date, d date")
    assert gaps == [1]


def test_month_keys_cross_years(spark):
    out = one(spark, month_keys_between("a", "b"), [(202311, 202402), (202405, 202401), (None, 202401)],
              "a int, b int")
    assert out == [[202311, 202312, 202401, 202402], None, None]


def test_age_band_edges(spark):
    rows = [(18,), (19,), (58,), (59,), (None,)]
    assert one(spark, rules.age_band("a"), rows, "a int") == [
        "00 a 18", "19 a 23", "54 a 58", "59 e acima", "59 e acima"]
    assert one(spark, rules.age_band("a", "sem data"), rows, "a int")[-1] == "sem data"


def test_text_before_markers(spark):
    rows = [("X-Ato Médico",), ("A - Ato B",), ("P-Ato Q - Ato R",), ("Sem marcador",), (None,)]
    out = one(spark, text_before_markers("s", ("-Ato", "- Ato")), rows, "s string")
    assert out == ["X", "A ", "PP-Ato Q ", "", None]


def test_segments_follow_first_match(spark):
    rows = [(25100, "Contratos Coletivos"), (6500, "Contratos de Custo Operacional"),
            (65000, "Contratos de Custo Operacional"), (4210, "Contratos Patrocinados"),
            (None, "Contratos Individuais"), (1, "contratos coletivos")]
    schema = "n long, k string"
    assert one(spark, rules.contract_segment_detail("n", "k", "contracts"), rows, schema) == [
        "Colaborador", "SOU Pré", "SOU Pré", "Custo Operacional PJ", "Pré Pagamento PF",
        "Contrato Não Identificado"]
    assert one(spark, rules.contract_segment_detail("n", "k", "claims"), rows, schema)[2] == "Custo Operacional PJ"
    assert one(spark, rules.contract_segment("n", "k", "claims"), rows, schema)[3] == "Colaborador"


def test_member_network(spark):
    rows = [("ABERTA", "0014 0000"), ("ABERTA", "9999"), ("PRODUTO APS", "9999"), ("ABERTA", None)]
    out = one(spark, rules.member_network("n", "c"), rows, "n string, c string")
    assert out == ["APS", "INTERCAMBIO", "APS", "APS"]


def test_flag_treats_null_as_zero(spark):
    out = one(spark, rules.flag(F.col("a") == F.col("b")), [(1, 1), (1, 2), (None, 1)], "a int, b int")
    assert out == [1, 0, 0]


def test_small_calendar_and_text_helpers(spark):
    from tessera.functions.dates import add_months_to_key, month_bounds, month_key_text_to_date
    from tessera.functions.text import field, prefix

    row = spark.createDataFrame(
        [("202402", 202412, dt.date(2024, 2, 10), "0014 2222", "A/B/C")],
        "t string, k int, d date, c string, s string",
    ).select(
        month_key_text_to_date("t").alias("first"),
        add_months_to_key("k", 1).alias("next"),
        add_months_to_key("k", -12).alias("year_before"),
        *month_bounds("d"),
        prefix("c", 4).alias("p"),
        field("s", "/", 2).alias("f2"),
        field("s", "/", 5).alias("f5"),
    ).first()
    assert row[0] == dt.date(2024, 2, 1)
    assert (row[1], row[2]) == (202501, 202312)
    assert (row[3], row[4]) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert (row[5], row[6], row[7]) == ("0014", "B", "")
    bad = spark.createDataFrame([("2024-13",)], "t string").select(month_key_text_to_date("t")).first()[0]
    assert bad is None


def test_first_match_rules(spark):
    rule = rules.first_match([(F.col("x") > 10, "big"), (F.col("x") > 5, "mid")], "small")
    assert one(spark, rule, [(11,), (7,), (1,), (None,)], "x int") == ["big", "mid", "small", "small"]


def test_contract_segments_together(spark):
    from tessera.plans.contracts import contract_segments

    contract = spark.createDataFrame([(1, "7800", 10), (2, " 00042", 11), (3, None, 99)],
                                     "chavecontrato long, codcontrato string, classecontratochave long")
    codes = spark.createDataFrame([(10, "Contratos de Custo Operacional"), (11, "Contratos Individuais")],
                                  "chave long, nome string")
    got = sorted(tuple(r) for r in contract_segments(contract, codes).collect())
    assert got == [(1, "SOU CO", "SOU"), (2, "Pré Pagamento PF", "Pré Pagamento"),
                   (3, "Contrato Não Identificado", "Contrato Não Identificado")]


def test_discount_is_rounded_once(spark):
    row = spark.sql("SELECT CAST(-1895922225 AS BIGINT) k, CAST(0.09999 AS DECIMAL(18,6)) net, CAST(5 AS DECIMAL(18,6)) pct")
    assert row.select(rules.billing_discount("k", "net", "pct")).first()[0] == 0
