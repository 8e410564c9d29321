"""Streams and restartable jobs: split input, stops and restarts end like one batch run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tessera import storage
from tessera.jobs import rides, screening, streams
from tessera.streaming.claims import monthly_contract_cost

from .helpers import bag
from tessera.sources import versions
from tessera.streaming import upsert


@pytest.fixture(autouse=True)
def a_batch_for_each_file(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


def _split(spark, tables, table, folder, parts=4):
    """Write the table as two batches of several files each (rows at random, seed fixed)."""
    df = spark.read.parquet(f"{tables}/{table}.parquet")
    first = df.where(F.rand(11) < 0.5)
    second = df.exceptAll(first)
    return first.repartition(parts), second.repartition(parts)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_claim_cost_stream_restart(spark, scratch, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/claims"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = _split(spark, tables, "claim_line", src)
    a.write.parquet(src)
    streams.maintain_claim_cost(spark, src, work)
    b.write.mode("append").parquet(src)
    got = streams.maintain_claim_cost(spark, src, work)
    again = streams.maintain_claim_cost(spark, src, work)
    want = monthly_contract_cost(spark.read.parquet(f"{tables}/claim_line.parquet"))
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())
    assert bag(again.collect()) == bag(got.collect())


def test_route_count_stream_restart(spark, scratch, data_root):
    tables = f"{data_root}/odd"
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trips"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = _split(spark, tables, "trip", src)
    a.write.parquet(src)
    streams.maintain_route_counts(spark, src, work)
    b.write.mode("append").parquet(src)
    got = streams.maintain_route_counts(spark, src, work)
    want = rides.route_counts(spark, tables)
    assert bag(got.collect()) == bag(want.collect())


def test_screening_status_stream_restart(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/exams"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = _split(spark, tables, "exam_claim", src)
    # The second half arrives first: exams in any order.
    b.write.parquet(src)
    streams.maintain_screening_status(spark, tables, src, work)
    a.write.mode("append").parquet(src)
    got = streams.maintain_screening_status(spark, tables, src, work)
    want = screening.screening_status(spark, tables)
    assert bag(got.collect()) == bag(want.collect())


def test_screening_backfill_resumes_after_a_stop(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    assert screening.run_screening_backfill(spark, tables, stop_after="care_team") is None
    # Published tables are read lazily: take the rows before the next run replaces them.
    done = bag(screening.run_screening_backfill(spark, tables).collect())
    second = bag(screening.run_screening_backfill(spark, tables).collect())
    want = bag(screening.screening_status(spark, tables).collect())
    assert done == want
    assert second == done


def test_status_follows_new_cohort_months(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/exams"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = _split(spark, tables, "exam_claim", src)
    a.write.parquet(src)
    early = streams.maintain_screening_status(spark, tables, src, work, 202301, 202406, 202406)
    assert early.agg(F.max("compreferencia")).first()[0] == 202406
    b.write.mode("append").parquet(src)
    got = streams.maintain_screening_status(spark, tables, src, work)
    want = bag(screening.screening_status(spark, tables).collect())
    assert bag(got.collect()) == want
    # Later months without any new exam meet the stored ones.
    fewer = streams.maintain_screening_status(spark, tables, src, work, 202301, 202411, 202412)
    assert fewer.agg(F.max("compreferencia")).first()[0] == 202411
    assert bag(streams.maintain_screening_status(spark, tables, src, work).collect()) == want


def test_changes_are_rewritten_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_CHANGES", 2)
    path, schema = f"{scratch}/changes", "k long, v long"
    for value in range(5):
        upsert.upsert(spark.createDataFrame([(1, value), (value, 9)], schema), path, lambda: upsert.latest(spark, path, ["k"], schema))
    assert versions.change_count(spark, path) <= 3
    rows = {r.k: r.v for r in upsert.latest(spark, path, ["k"], schema).collect()}
    assert rows == {0: 9, 1: 4, 2: 9, 3: 9, 4: 9}


def test_backfill_of_one_month_keeps_the_other_months(spark, scratch, data_root):
    tables = f"{data_root}/odd"

    def stored(name):
        return bag(versions.read_table(spark, storage.table_path(spark, tables, name)).collect())

    names = ("cohort_care_team", "screening_status", "screening_detail")
    screening.run_screening_backfill(spark, tables, 202409, 202412)
    before = {name: stored(name) for name in names}
    screening.run_screening_backfill(spark, tables, 202410, 202410)
    assert all(before.values())
    assert {name: stored(name) for name in names} == before


def test_stream_state_has_few_partitions_whatever_the_session_shuffles_to(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tessera.streaming.upsert.STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.createDataFrame([("A", "x", "y"), ("a", "x", "y")], "grup string, bairropartida string, bairrodestino string").write.parquet(f"{tmp_path}/trips")
    rows = streams.maintain_route_counts(spark, f"{tmp_path}/trips", f"{tmp_path}/work").collect()
    assert [r.viagens for r in rows] == [2]
    assert {d.name for d in (tmp_path / "work/checkpoint/state/0").iterdir() if d.name.isdigit()} == {"0", "1", "2"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
