import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "code_table", "entity", "contract", "contract_event", "member", "enrolment", "exam_claim",
    "care_registry", "claim_line", "bundle_item", "revenue_line", "trip", "care_cost", "diagnosis",
    "procedure_service", "provider_link",
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, columns, rows):
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got, exp = bag(df.collect()), bag(rows)
    assert got == exp, (
        f"only in Spark: {list((got - exp).items())[:3]}; only in reference: {list((exp - got).items())[:3]}"
    )
