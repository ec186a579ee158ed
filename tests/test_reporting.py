"""First reports of months, persistent hot spots and monthly beat totals."""

from datetime import datetime

import pandas as pd

from blockwatch import jobs
from blockwatch.operators import reporting, summaries, trends
from blockwatch.plans.enrich import build_enriched, street_index
from blockwatch.sources.scans import read_table

from helpers import assert_same_rows


def test_first_report_takes_the_version_in_force_at_the_months_end(spark):
    # Incidents made up for the test: (id, date, updated_on).
    rows = [
        (1, datetime(2024, 1, 5), datetime(2024, 1, 6)),
        (1, datetime(2024, 1, 5), datetime(2024, 1, 31, 23, 59)),
        (1, datetime(2024, 1, 5), datetime(2024, 1, 31, 23, 59)),
        (1, datetime(2024, 1, 5), datetime(2024, 2, 1)),
        (2, datetime(2024, 1, 20), datetime(2024, 3, 1)),  # reported too late
        (3, datetime(2024, 1, 31), datetime(2024, 1, 31, 12)),  # moves to the next month, so both first reports have it
        (3, datetime(2024, 2, 1), datetime(2024, 2, 3)),
        (4, datetime(2024, 1, 9), datetime(2024, 1, 10)),  # leaves January before its first report
        (4, datetime(2023, 12, 9), datetime(2024, 1, 11)),
    ]
    incidents = spark.createDataFrame(rows, "incident_id long, date timestamp_ntz, updated_on timestamp_ntz")
    got = reporting.first_reported_versions(incidents).select("incident_id.incident_id", "updated_on").collect()
    assert sorted(map(tuple, got)) == [(1, datetime(2024, 1, 31, 23, 59)), (3, datetime(2024, 1, 31, 12)), (3, datetime(2024, 2, 3))]


def test_a_version_in_both_reports_is_one_row(spark):
    # Incidents made up for the test: (id, date, updated_on).
    rows = [(1, datetime(2024, 1, 5), datetime(2024, 1, 6))] * 2 + [(2, datetime(2024, 1, 5), datetime(2024, 1, day)) for day in (7, 8)]
    rows += [(3, datetime(2024, 1, 5), datetime(2024, month, 9)) for month in (1, 2, 3)]
    incidents = spark.createDataFrame(rows, "incident_id long, date timestamp_ntz, updated_on timestamp_ntz")
    got = reporting.reported_versions(incidents).select("incident_id.*", "in_first", "in_current").collect()
    assert sorted(map(tuple, got)) == [
        (1, datetime(2024, 1, 6), True, True),
        (2, datetime(2024, 1, 8), True, True),
        (3, datetime(2024, 1, 9), True, False),
        (3, datetime(2024, 3, 9), False, True),
    ]


def test_revision_effect_adds_up_to_the_current_totals(spark, small):
    got = jobs.revision_effect_on_totals(spark, small).toPandas()
    current = jobs.monthly_total(spark, small).toPandas().set_index("year_month")
    assert got["year_month"].is_unique and set(current.index) <= set(got["year_month"])
    for c in ("total_violent_count", "total_gun_poss_count", "total_violent_arrests", "total_gun_poss_arrests"):
        assert (got[f"first_{c}"] + got[f"change_{c}"] == got[f"current_{c}"]).all()
        assert (got[f"current_{c}"] == got["year_month"].map(current[c]).fillna(0)).all()
    # The first report of one month, recomputed from the rows known when that month had just ended.
    month = got.sort_values("first_total_violent_count")["year_month"].iloc[-1]
    end = (pd.Period(month) + 1).start_time
    known = spark.read.parquet(f"{small}/incidents.parquet").where(f"updated_on < timestamp_ntz'{end}'")
    table = build_enriched(known, read_table(spark, small, "streets"), read_table(spark, small, "communities"), index=street_index(spark, small))
    want = trends.period_totals(table).where(f"year_month = '{month}'").collect()[0]
    row = got.set_index("year_month").loc[month]
    assert all(row[f"first_{c}"] == want[c] for c in ("total_violent_count", "total_gun_poss_count", "total_violent_arrests", "total_gun_poss_arrests"))


def test_hotspot_runs_end_with_a_missing_year(spark):
    listed = [(2019, "a", 4, 2), (2020, "a", 3, 1), (2021, "a", 5, 7), (2023, "a", 1, 9), (2020, "b", 2, 3)]
    top = spark.createDataFrame(
        [(y, t, None if t == "b" else "ELM", n, r) for y, t, n, r in listed], "year int, trans_id string, street_nam string, yearly_violent_count long, rank int"
    )
    got = summaries.hotspot_persistence(top, min_years=3).collect()
    assert sorted(map(tuple, got)) == [
        ("a", 2019, 2021, 3, "ELM", 12, 1, True),
        ("a", 2023, 2023, 1, "ELM", 1, 9, False),
        ("b", 2020, 2020, 1, None, 2, 3, False),
    ]


def test_beat_months_add_up_to_beat_years(spark, small):
    counts = ["total_violent_count", "total_gun_poss_count", "total_violent_arrests", "total_gun_poss_arrests"]
    months = jobs.beat_monthly_total(spark, small).toPandas().groupby(["beat", "year"])[counts].sum().reset_index()
    assert_same_rows(months, jobs.beat_yearly_total(spark, small).toPandas(), ["beat", "year", *counts])
