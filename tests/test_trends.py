"""Ratios, rolling means, pivots and yearly changes of a small table of monthly totals with known answers."""

import pytest

from blockwatch import jobs
from blockwatch.operators import trends

from helpers import assert_same_rows


@pytest.fixture(scope="module")
def monthly(spark):
    # Made-up totals: violent and gun-possession counts, then their arrests.
    rows = [
        ("2019-01", 2019, 10, 4, 2, 3),
        ("2019-03", 2019, 0, 2, 0, 2),
        ("2020-01", 2020, 20, 5, 4, 10),
        ("2021-01", 2021, 10, 0, 8, 4),
        ("2022-03", 2022, 7, 1, 0, 1),
        ("2023-01", 2023, 9, 9, 9, 9),
    ]
    totals = spark.createDataFrame(rows, f"year_month string, year int, {', '.join(f'{c} long' for c in trends.TOTAL_COLUMNS)}")
    return trends._with_rates(totals)


def test_ratios_and_rolling_means_leave_out_the_last_year(monthly):
    ratios = trends.yearly_arrest_ratio(monthly)
    got = {r.year: (r.total_vi_arrs, r.total_gp_arrs, r.gp_to_vi_ratio) for r in ratios.collect()}
    assert got == {2019: (2, 5, 2.5), 2020: (4, 10, 2.5), 2021: (8, 4, 0.5), 2022: (0, 1, float("inf"))}
    means = {r.year: (r.violent_arrests_3yr_avg, r.gun_arrests_3yr_avg, r.ratio_3yr_avg) for r in trends.three_year_averages(ratios).collect()}
    assert means == {2021: (4.67, 6.33, 1.83), 2022: (4.0, 5.0, float("inf"))}


def test_pivot_leaves_missing_months_null(monthly):
    got = {r.year: (r.Jan, r.Feb, r.Mar) for r in trends.month_pivot(monthly, "total_violent_count").collect()}
    assert got == {2019: (10, None, 0), 2020: (20, None, None), 2021: (10, None, None), 2022: (None, None, 7), 2023: (9, None, None)}


def test_yearly_changes_need_the_year_before(monthly):
    got = {(r.month_name, r.year): (r.violent_count_yoy_change, r.violent_count_yoy_pct, r.gun_poss_count_yoy_pct, r.vi_ar_yoy_change) for r in trends.year_over_year(monthly).collect()}
    assert got[("Jan", 2020)] == (10.0, 100.0, 25.0, 0.0)
    assert got[("Jan", 2021)] == (-10.0, -50.0, -100.0, 60.0)
    for first in (("Jan", 2019), ("Jan", 2023), ("Mar", 2022)):
        assert got[first] == (None, None, None, None)


def test_yearly_totals_are_sums_of_months(spark, small):
    months, years = jobs.monthly_total(spark, small).toPandas(), jobs.yearly_total(spark, small).toPandas()
    assert_same_rows(months.groupby("year")[list(trends.TOTAL_COLUMNS)].sum().reset_index(), years, ["year", *trends.TOTAL_COLUMNS])
    assert jobs.captions(spark, small).count() > 0
