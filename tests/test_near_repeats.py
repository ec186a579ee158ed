"""Near repeats against a comparison of all pairs, with a crowded place among the rows."""

import math
import random
from datetime import datetime, timedelta

import pytest

from blockwatch import jobs
from blockwatch.operators import near_repeats

SCHEMA = "incident_id long, date timestamp_ntz, x double, y double, n int"


def expected(rows, radius=200.0, window=timedelta(days=14)):
    out = {}
    for i, date, x, y, _ in rows:
        later = [d - date for _, d, a, b, _ in rows if date < d <= date + window and math.hypot(a - x, b - y) <= radius]
        out[i] = (len(later), min(later) / timedelta(hours=1) if later else None)
    return out


def found(df):
    return {r.incident_id: (r.followers, r.hours_to_next) for r in df.collect()}


@pytest.mark.parametrize("size", [5000, 20])
def test_same_as_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(near_repeats, "GROUP_MOMENTS", size)
    rng, start = random.Random(8), datetime(2019, 12, 1)
    place = lambda: (0.0, 0.0) if rng.random() < 0.4 else (rng.uniform(-900, 900), rng.uniform(-900, 900))
    rows = [(i, start + timedelta(minutes=30 * rng.randint(0, 6000)), *place(), 0) for i in range(700)]
    # Both ends of the window, the same moment, and the edge of a cell.
    rows += [(1000, start, 5000.0, 0.0, 0), (1001, start + timedelta(days=14), 5000.0, 0.0, 0), (1002, start, 5000.0, 0.0, 0), (1003, start + timedelta(days=14, seconds=1), 4999.9, 0.0, 0)]
    df = spark.createDataFrame([*rows, (2000, None, 0.0, 0.0, 0), (2001, start, None, 0.0, 0)], SCHEMA)
    got, want = found(near_repeats.near_repeats(df)), expected(rows)
    assert got == {i: (n, pytest.approx(h)) for i, (n, h) in want.items()}
    assert got[1000] == got[1002] == (1, 336.0)


def test_empty_table(spark):
    assert near_repeats.near_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_has_a_row_for_each_violent_incident_with_a_place(spark, small):
    flags = jobs.offense_flags(spark, small).where("is_violent = 1").select("incident_id")
    assert jobs.violent_near_repeats(spark, small).count() == flags.join(jobs.valid_geocodes(spark, small), "incident_id").count() > 0
