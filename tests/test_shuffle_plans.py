"""The plans a large cluster runs: no size-based broadcast, skewed partitions split.

At scale the growing dimensions do not fit under the broadcast threshold, so their
joins are shuffles, and adaptive execution splits the partitions of hot keys (the
large employer contract, the busiest provider, NULL roles). These tests force that
path on the small tables and compare with the reference SQL.
"""

import pytest

from tessera.jobs import finance
from tessera.plans.reference import available, reference_sql

from .helpers import assert_same, duck
from .test_reference_sql import job

SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}

@pytest.fixture()
def shuffle_only(spark):
    old = {k: spark.conf.get(k, None) for k in SHUFFLE_CONF}
    for k, v in SHUFFLE_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", available())
def test_shuffle_joins_match_reference(shuffle_only, scratch, data_root, name):
    tables = f"{data_root}/odd"
    df = job(name)(shuffle_only, tables)
    columns, rows = duck(tables, reference_sql(name))
    assert_same(df, columns, rows)


def shuffled_widths(df, step="Exchange"):
    """Number of columns of every shuffle, or of every other such step, in the plan."""
    widths, nodes = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == step:
            widths.append(node.output().size())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return widths


def test_claim_fact_on_shuffle_joins(shuffle_only, scratch, data_root):
    tables = f"{data_root}/odd"
    fact = finance.claim_lines(shuffle_only, tables)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    roles = finance.claim_provider_roles(shuffle_only, tables).select("chave", "executante_nome")
    assert fact.select("chave", "executante_nome").exceptAll(roles).count() == 0
    assert fact.count() == shuffle_only.read.parquet(f"{tables}/claim_line.parquet").select("chave").distinct().count()


@pytest.mark.parametrize("name", ["claim_cost_by_segment_month", "revenue_by_segment_month", "contract_segment", "claim_lines"])
def test_segments_read_the_contract_code_once_a_row(spark, data_root, name):
    old = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = job(name)(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set("spark.sql.debug.maxToStringFields", old)
    assert plan.count("RLIKE") == 1
