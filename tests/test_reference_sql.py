"""Jobs that plain SQL can state, compared with their reference SQL run by DuckDB."""

import os

import pytest

from blockwatch import jobs
from blockwatch.operators.reference import reference_sql

from helpers import assert_same_rows, duck_result

TABLES = ("incidents", "arrests", "streets", "communities", "beats")
CASES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    actual = getattr(jobs, name)(spark, base)
    columns = [c for c in actual.columns if c != "comm_geom"]
    got = actual.select(*columns).toPandas()
    want = duck_result(reference_sql()[name], {t: os.path.join(base, f"{t}.parquet") for t in TABLES})
    assert list(want.columns)[: len(actual.columns)] == actual.columns or set(actual.columns) == set(want.columns)
    assert_same_rows(got, want, columns)
