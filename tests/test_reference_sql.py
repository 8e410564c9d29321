"""Every query that has reference SQL returns exactly what the SQL returns."""

import pytest

from tessera.jobs import finance, rides, screening, streams
from tessera.plans.reference import available, reference_sql

from .helpers import assert_same, duck

JOB_MODULES = (screening, finance, rides, streams)


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference(spark, scratch, data_root, name, dataset):
    tables = f"{data_root}/{dataset}"
    df = job(name)(spark, tables)
    columns, rows = duck(tables, reference_sql(name))
    assert_same(df, columns, rows)
