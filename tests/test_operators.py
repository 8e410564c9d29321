"""Operators checked against brute force on rows built here."""

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import components
from tessera.operators.components import connected_components
from tessera.operators.lookups import decode, one_per_key
from tessera.operators.profile import table_profile
from tessera.operators.ranking import positions, rank_with_ties, top_k_per_group


def test_positions_match_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    # One group holds most rows; NULL groups and repeated values included.
    rows = [(0 if i % 3 else rng.choice([1, 2, None]), rng.randint(0, 20), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int, k int").repartition(7)
    got = positions(df, ["g"], [F.desc("v"), F.asc("k")], "p")
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), F.asc("k"))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_with_ties_matches_rank(spark):
    rows = [(i % 4, (i * 7) % 11, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int, k int")
    got = rank_with_ties(df, ["g"], "v", True, [F.asc("k")], "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_top_k_keeps_short_groups(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 9), (2, 1)], "g int, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("v")], 2, "p").collect())
    assert got == [(1, 5, 2), (1, 9, 1), (2, 1, 1)]


def _union_find(n_vertices, edges):
    parent = {v: v for v in n_vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = list(range(200))
    # A long chain plus random links: several rounds are needed.
    edges = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(40)]
    edges += [(500, 501)]  # vertices known only from edges
    comp = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "vertex long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    got = {r.vertex: r.component for r in comp.collect()}
    want = _union_find(vertices, edges)
    assert got == want


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chains_are_one_component(spark, order, monkeypatch):
    chain = list(range(1999, -1, -1))
    if order == "random":
        random.Random(5).shuffle(chain)
    rounds = []
    step = components._hand_over_larger
    monkeypatch.setattr(components, "_hand_over_larger", lambda edges: rounds.append(1) or step(edges))
    comp = connected_components(
        spark.createDataFrame([(v,) for v in chain], "vertex long"),
        spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long"),
    )
    assert [tuple(r) for r in comp.groupBy("component").count().collect()] == [(0, 2000)]
    assert len(rounds) < 30


def test_lookup_picks_one_row_per_key_and_falls_back_to_digits(spark):
    codes = spark.createDataFrame([(1, "um"), (1, "a"), (2, None)], "chave long, nome string")
    fact = spark.createDataFrame([(1,), (2,), (-3,), (None,)], "k long")
    picked = one_per_key(codes, "chave", ["nome"])
    out = {r.k: r.nome for r in decode(fact, "k", picked, "nome").collect()}
    # A mapped NULL stays NULL; a miss gives the key's digits; a NULL key gives NULL.
    assert out == {1: "a", 2: None, -3: "-3", None: None}


def test_table_profile_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "a bigint, b string")
    got = sorted(tuple(r) for r in table_profile(df, "t").collect())
    assert got == [("t", "a", "bigint", 3, 3), ("t", "b", "string", 2, 3)]


def test_positions_keep_every_row_across_many_tasks(spark):
    # Many sorted tasks that adaptive execution coalesces: every row must keep one position.
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                         "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        # An aggregated input numbered twice in a row, as race classification does.
        df = spark.range(0, 400_000).groupBy((F.col("id") % 200_000).alias("k")).agg(
            F.sum("id").alias("v"), F.min("id").alias("w")
        ).withColumn("g", F.col("k") % 97)
        got = positions(df, ["g"], [F.desc("v"), F.asc("k")], "p")
        got = positions(got, ["g"], [F.asc("w"), F.asc("k")], "q")
        assert got.count() == 200_000
        want = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), F.asc("k"))))
        want = want.withColumn("q", F.row_number().over(Window.partitionBy("g").orderBy(F.asc("w"), F.asc("k"))))
        assert got.select(*want.columns).exceptAll(want).count() == 0
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
