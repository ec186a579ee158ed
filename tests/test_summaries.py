"""Street, community and citywide summaries recomputed with pandas from the enriched table."""

import numpy as np
import pandas as pd
import pytest

from blockwatch import jobs

from helpers import assert_same_rows


def r2(v):
    return np.round(np.asarray(v, dtype=float) * 100.0) / 100.0


def rate(num, den, zero=0.0):
    num = np.asarray(num, dtype=float)
    den = np.asarray(den, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = num / den
    out[(den == 0) & (num == 0)] = zero
    return out


@pytest.fixture(scope="module")
def enriched(spark, small):
    return jobs.enriched_incidents(spark, small).toPandas()


def test_segment_summary_counts_and_rates(spark, small, enriched):
    e = enriched.copy()
    e["has_case"] = e["case_number"].notna().astype(int)
    g = e.groupby("trans_id")
    want = pd.DataFrame(
        {
            "gun_count": g["is_gun"].sum(),
            "gun_poss_count": g["gun_possession"].sum(),
            "violent_count": g["is_violent"].sum(),
            "viol_gun_count": g["violent_gun"].sum(),
            "total_crimes": g["has_case"].sum(),
            "gun_arrests": g["gun_arrests"].sum(),
            "gun_poss_arrests": g["gun_arrests"].sum(),
            "violent_arrests": g["violent_arrests"].sum(),
            "total_arrests": g["is_arrest"].sum(),
        }
    ).reset_index()
    want["gp_ar"] = r2(rate(want["gun_poss_arrests"], want["gun_poss_count"]))
    want["vi_ar"] = r2(rate(want["violent_arrests"], want["violent_count"]))
    want["total_ar"] = r2(rate(want["total_arrests"], want["total_crimes"]))
    got = jobs.segment_summary(spark, small).toPandas()
    assert_same_rows(got, want, list(want.columns))
    # Carried attributes come from the group: the community is one of the street's communities.
    pairs = set(zip(e["trans_id"], e["community"]))
    assert all((t, c) in pairs for t, c in zip(got["trans_id"], got["community"]))


def test_community_street_and_neighbourhood_summaries(spark, small, enriched):
    e = enriched.copy()
    e["has_case"] = e["case_number"].notna().astype(int)
    g = e.groupby(["community", "trans_id"])
    want = pd.DataFrame(
        {
            "total_incidents": g["has_case"].sum(),
            "violent_incidents": g["is_violent"].sum(),
            "gun_poss_count": g["gun_possession"].sum(),
            "total_arrests": g["is_arrest"].sum(),
            "violent_arrests": g["violent_arrests"].sum(),
            "gun_poss_arrests": g["gun_poss_arrests"].sum(),
        }
    ).reset_index()
    for name, num, den in (("total_ar", "total_arrests", "total_incidents"), ("vi_ar", "violent_arrests", "violent_incidents"), ("gp_ar", "gun_poss_arrests", "gun_poss_count")):
        v = rate(want[num], want[den])
        v[np.asarray(want[den]) == 0] = 0.0
        want[name] = v
    got = jobs.community_street_summary(spark, small).toPandas()
    assert_same_rows(got, want, list(want.columns))

    n = want.groupby("community")
    hood = pd.DataFrame({"total_streets": n["trans_id"].nunique()})
    for c in ("total_incidents", "violent_incidents", "gun_poss_count", "total_arrests", "violent_arrests", "gun_poss_arrests"):
        hood[c] = n[c].sum()
    for name, c in (
        ("pct_streets_with_gun_possession", "gun_poss_count"),
        ("pct_streets_with_gun_possession_arrest", "gun_poss_arrests"),
        ("pct_streets_with_violent_incident", "violent_incidents"),
        ("pct_streets_with_violent_arrest", "violent_arrests"),
    ):
        hood[name] = r2(100.0 * n[c].apply(lambda s: (s > 0).sum()) / hood["total_streets"])
    hood = hood.reset_index()
    got_hood = jobs.neighborhood_summary(spark, small).toPandas()
    assert_same_rows(got_hood, hood, list(hood.columns))


def test_monthly_total_from_enriched(spark, small, enriched):
    g = enriched.groupby(["year_month", "year"])
    want = pd.DataFrame(
        {
            "total_violent_count": g["is_violent"].sum(),
            "total_gun_poss_count": g["gun_possession"].sum(),
            "total_violent_arrests": g["violent_arrests"].sum(),
            "total_gun_poss_arrests": g["gun_arrests"].sum(),
        }
    ).reset_index()
    want["vi_ar"] = r2(rate(want["total_violent_arrests"], want["total_violent_count"], np.nan) * 100)
    want["gp_ar"] = r2(rate(want["total_gun_poss_arrests"], want["total_gun_poss_count"], np.nan) * 100)
    got = jobs.monthly_total(spark, small).toPandas()
    assert_same_rows(got, want, list(want.columns))
