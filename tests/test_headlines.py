"""Headline figures and street-month tables; all expected values are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from blockwatch.operators import headlines, summaries, trends

TOTALS = "year_month string, year int, total_violent_count long, total_gun_poss_count long, total_violent_arrests long, total_gun_poss_arrests long"
# Violent arrest rates: 20 % in 2014-01, 10 % in 2014-02, 12.5 % in 2016-03, 15.25 % in 2016-11 and 50 % in 2017.
MONTHS = [
    ("2014-01", 2014, 100, 10, 20, 30),
    ("2014-02", 2014, 300, 10, 30, 20),
    ("2016-03", 2016, 200, 20, 25, 1000),
    ("2016-11", 2016, 400, 20, 61, 1235),
    ("2017-01", 2017, 2, 1, 1, 1),
]


@pytest.fixture(scope="module")
def monthly(spark):
    rates = {"vi_ar": F.expr("100D * total_violent_arrests / total_violent_count"), "gp_ar": F.expr("100D * total_gun_poss_arrests / total_gun_poss_count")}
    return spark.createDataFrame(MONTHS, TOTALS).withColumns(rates)


@pytest.fixture(scope="module")
def yearly(monthly):
    return trends.years_from_months(monthly)


def only(df):
    (row,) = df.collect()
    return tuple(row)


def test_latest_complete_year_is_the_second_largest(yearly):
    assert only(headlines.latest_complete_year(yearly)) == (2016, 2016)
    without_2016 = yearly.where("year != 2016")
    assert only(headlines.latest_complete_year(without_2016)) == (2014, 2016)
    assert headlines.latest_complete_year(yearly.where("year = 2017")).count() == 0


def test_arrest_gap_and_its_monthly_form(monthly, yearly):
    # 2016: 2235 gun-possession and 86 violent arrests, 25.988 times as many.
    assert only(headlines.arrest_gap(yearly)) == (2016, 2235, 86, 2149, 26.0)
    assert only(headlines.monthly_arrest_ratio(monthly, yearly)) == (2016, 2235, 86, 26.0)
    assert only(headlines.arrest_gap(yearly.withColumn("total_violent_arrests", F.lit(0))))[-1] is None


def test_rate_drops(monthly, yearly):
    # The last month of 2016 has 61 of 400; the years have 50 of 400 and 86 of 600.
    assert only(headlines.monthly_rate_drop(monthly, yearly)) == ("2014-01", "2016-11", 20.0, 15.25, 4.8)
    assert only(headlines.yearly_rate_drop(yearly)) == (2014, 2016, 12.5, 14.33, -1.8)
    assert only(headlines.monthly_rate_drop(monthly, yearly, "2013-01"))[2:] == (None, 15.25, None)


def test_captions(monthly, yearly):
    found = headlines.captions(headlines.arrest_gap(yearly), headlines.monthly_rate_drop(monthly, yearly), headlines.yearly_rate_drop(yearly, 2013))
    assert dict(map(tuple, found.collect())) == {
        "yearly_arrests": "In 2016, there were 2,149 more gun possession arrests than violent arrests, or 26.0 gun possession arrests for every violent arrest.",
        "monthly_violent_rate": "Since 2014-01, the arrest rate for violent crime went from 20% to 15%, a change of 4.8 points.",
        "yearly_violent_rate": None,
    }


ENRICHED = """incident_id long, trans_id string, case_number string, year int, year_month string, is_violent int, gun_possession int, is_arrest int,
 violent_arrests int, gun_arrests int, gun_poss_arrests int, x double, y double, ward int, beat int, district int, community_area int"""
INCIDENTS = [
    # Street 1 in May: no case number on the first incident, a gun arrest without possession on the third.
    (1, "1", None, 2020, "2020-05", 1, 0, 0, 0, 0, 0, 1.0, 2.0, None, 11, 1, 7),
    (2, "1", "B2", 2020, "2020-05", 1, 1, 1, 1, 1, 1, 1.0, 2.0, 5, 11, 1, 7),
    (3, "1", "B3", 2020, "2020-05", 0, 0, 1, 0, 1, 0, 1.0, 2.0, 5, 11, 1, 7),
    (4, "1", "B4", 2020, "2020-06", 0, 0, 0, 0, 0, 0, 1.0, 2.0, 5, 11, 1, 7),
    (5, "2", None, 2021, "2021-01", 0, 0, 1, 0, 1, 0, 3.0, 4.0, None, None, None, 9),
]


def test_street_months_and_counts(spark):
    enriched = spark.createDataFrame(INCIDENTS, ENRICHED)
    streets = spark.createDataFrame([("1", "1", "N", "OAK", "ST"), ("2", "9", None, "ELM", None)], "trans_id string, logiclf string, pre_dir string, street_nam string, street_typ string")
    areas = spark.createDataFrame([(7, "NORTH", "g")], "community_area int, community string, comm_geom string")
    found = {(r.trans_id, r.year_month): r for r in summaries.segment_monthly(enriched, streets, areas).collect()}
    may, winter = found["1", "2020-05"], found["2", "2021-01"]
    assert (may.violent_count, may.gun_poss_count, may.total_crimes, may.gun_poss_arrests, may.violent_arrests, may.total_arrests) == (2, 1, 2, 2, 1, 2)
    assert (may.total_ar, may.vi_ar, may.gp_ar) == (1.0, 0.5, 2.0)
    assert (may.ward, may.community, may.street_nam, may.case_number) == (5, "NORTH", "OAK", "B2")
    assert (winter.case_number, winter.community, winter.street_nam) == (None, None, "ELM")
    assert (winter.total_crimes, winter.total_ar, winter.vi_ar, winter.gp_ar) == (0, float("inf"), 0.0, float("inf"))
    assert len(found) == 3

    counts = summaries.segment_monthly_counts(enriched)
    months = {(r.trans_id, r.year_month): tuple(r)[3:] for r in summaries.monthly_street_counts(counts).collect()}
    assert months["1", "2020-05"] == (2, 1, 2, 1, 2, 2)
    years = {(r.trans_id, r.year): tuple(r)[2:] for r in summaries.yearly_street_counts(counts).collect()}
    assert years == {("1", 2020): (2, 1, 3, 1, 2, 2), ("2", 2021): (0, 0, 0, 0, 1, 1)}

    summary = {r.trans_id: r.case_number for r in summaries.segment_summary(enriched.withColumns({c: F.lit(0) for c in (
        "is_gun", "is_robbery", "is_homicide", "is_agg_assault", "is_theft", "violent_gun", "robbery_arrests", "homicide_arrests", "agg_assault_arrests", "theft_arrests")}), streets, areas).collect()}
    assert summary == {"1": "B2", "2": None}
