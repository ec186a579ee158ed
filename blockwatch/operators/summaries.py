"""Street- and community-level summaries of the enriched incident table.

Every grain is one partial hash aggregate, one shuffle on the grain's keys and a final aggregate.
Numeric measures are aggregated together; string attributes that are fixed per key (street names,
community names, boundaries) are joined back from their dimension tables after aggregating, so the
aggregate stays hash-based and the wide boundary text never travels with incident rows.  The one
free string attribute, ``case_number``, is looked up afterwards for one incident of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import fraction_rate, r2, ratio_guarded
from ..session import join_dimension, materialize

GUN_ARREST_BASES = ("any_gun", "possession")
STREET_ATTRIBUTE_COLUMNS = ("logiclf", "pre_dir", "street_nam", "street_typ")


def gun_arrest_column(basis: str) -> str:
    """Indicator summed as ``gun_poss_arrests``: any gun incident (published) or possession only."""
    if basis not in GUN_ARREST_BASES:
        raise ValueError(f"gun_arrest_basis must be one of {GUN_ARREST_BASES}")
    return "gun_arrests" if basis == "any_gun" else "gun_poss_arrests"


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast("long").alias(alias or c)


def _any(c: str):
    return F.first(c, ignorenulls=True).alias(c)


def _first_case():
    """The least incident of a group that has a case number; a number, so the aggregate stays hash-based."""
    return F.min(F.when(F.col("case_number").isNotNull(), F.col("incident_id"))).alias("__first_case")


def _with_case_numbers(agg: DataFrame, enriched: DataFrame) -> DataFrame:
    """Attach the ``case_number`` of each group's ``__first_case``, which is fetched from that row alone.

    The groups are written once, so Spark knows their size and sends them to the fact table's scan if they are few.
    """
    groups = materialize(agg, "street-groups")
    wanted = groups.where("__first_case IS NOT NULL").select("__first_case", "trans_id").distinct()
    rows = enriched.select(F.col("incident_id").alias("__first_case"), "trans_id", "case_number")
    return groups.join(rows.join(wanted, ["__first_case", "trans_id"]), ["__first_case", "trans_id"], "left").drop("__first_case")


def _street_attributes(streets: DataFrame) -> DataFrame:
    return streets.select("trans_id", *STREET_ATTRIBUTE_COLUMNS)


def _community_names(communities_dim: DataFrame) -> DataFrame:
    return communities_dim.select(F.col("community_area").alias("__ca"), "community")


def _attributes(enriched: DataFrame, agg: DataFrame, streets: DataFrame, communities_dim: DataFrame) -> DataFrame:
    out = _with_case_numbers(agg, enriched)
    out = join_dimension(out, _community_names(communities_dim), "__ca", "left").drop("__ca")
    return join_dimension(out, _street_attributes(streets), "trans_id", "left")


def segment_summary(
    enriched: DataFrame, streets: DataFrame, communities_dim: DataFrame, gun_arrest_basis: str = "any_gun"
) -> DataFrame:
    """Per street segment over all years: offence counts, arrests by kind, attributes and rates."""
    gp = gun_arrest_column(gun_arrest_basis)
    agg = enriched.groupBy("trans_id").agg(
        _sum("is_gun", "gun_count"),
        _sum("gun_possession", "gun_poss_count"),
        _sum("is_robbery", "robbery_count"),
        _sum("is_violent", "violent_count"),
        _sum("is_homicide", "homicide_count"),
        _sum("is_agg_assault", "agg_assault_count"),
        _sum("is_theft", "theft_count"),
        _sum("violent_gun", "viol_gun_count"),
        F.count("case_number").alias("total_crimes"),
        _sum("gun_arrests"),
        _sum(gp, "gun_poss_arrests"),
        _sum("robbery_arrests"),
        _sum("violent_arrests"),
        _sum("homicide_arrests"),
        _sum("agg_assault_arrests"),
        _sum("theft_arrests"),
        _sum("is_arrest", "total_arrests"),
        _any("x"),
        _any("y"),
        _any("ward"),
        _any("beat"),
        _any("district"),
        F.first("community_area", ignorenulls=True).alias("__ca"),
        _first_case(),
    )
    out = _attributes(enriched, agg, streets, communities_dim)
    return out.select(
        "trans_id",
        "gun_count",
        "gun_poss_count",
        "robbery_count",
        "violent_count",
        "homicide_count",
        "agg_assault_count",
        "theft_count",
        "viol_gun_count",
        "total_crimes",
        "gun_arrests",
        "gun_poss_arrests",
        "robbery_arrests",
        "violent_arrests",
        "homicide_arrests",
        "agg_assault_arrests",
        "theft_arrests",
        "total_arrests",
        "x",
        "y",
        "ward",
        "beat",
        "district",
        "community",
        "logiclf",
        "pre_dir",
        "street_nam",
        "street_typ",
        "case_number",
        fraction_rate("gun_poss_arrests", "gun_poss_count").alias("gp_ar"),
        fraction_rate("violent_arrests", "violent_count").alias("vi_ar"),
        fraction_rate("total_arrests", "total_crimes").alias("total_ar"),
    )


def segment_monthly_counts(enriched: DataFrame, gun_arrest_basis: str = "any_gun") -> DataFrame:
    """The six counts per (``trans_id``, ``year_month``, ``year``), without attributes."""
    gp = gun_arrest_column(gun_arrest_basis)
    return enriched.groupBy("trans_id", "year_month", "year").agg(
        _sum("is_violent", "violent_count"),
        _sum("gun_possession", "gun_poss_count"),
        F.count("case_number").alias("total_crimes"),
        _sum(gp, "gun_poss_arrests"),
        _sum("violent_arrests"),
        _sum("is_arrest", "total_arrests"),
    )


def segment_monthly(
    enriched: DataFrame, streets: DataFrame, communities_dim: DataFrame, gun_arrest_basis: str = "any_gun"
) -> DataFrame:
    """Per street segment and month: six counts, carried attributes and three rates."""
    gp = gun_arrest_column(gun_arrest_basis)
    keys = ["trans_id", "year_month", "year"]
    agg = enriched.groupBy(*keys).agg(
        _sum("is_violent", "violent_count"),
        _sum("gun_possession", "gun_poss_count"),
        F.count("case_number").alias("total_crimes"),
        _sum(gp, "gun_poss_arrests"),
        _sum("violent_arrests"),
        _sum("is_arrest", "total_arrests"),
        _any("x"),
        _any("y"),
        _any("ward"),
        _any("beat"),
        _any("district"),
        F.first("community_area", ignorenulls=True).alias("__ca"),
        _first_case(),
    )
    out = _attributes(enriched, agg, streets, communities_dim)
    return out.select(
        *keys,
        "violent_count",
        "gun_poss_count",
        "total_crimes",
        "gun_poss_arrests",
        "violent_arrests",
        "total_arrests",
        "x",
        "y",
        "ward",
        "beat",
        "district",
        "community",
        "logiclf",
        "pre_dir",
        "street_nam",
        "street_typ",
        "case_number",
        fraction_rate("total_arrests", "total_crimes").alias("total_ar"),
        fraction_rate("violent_arrests", "violent_count").alias("vi_ar"),
        fraction_rate("gun_poss_arrests", "gun_poss_count").alias("gp_ar"),
    )


_STREET_COUNTS = ("violent_count", "gun_poss_count", "total_crimes", "violent_arrests", "gun_poss_arrests", "total_arrests")


def monthly_street_counts(segment_month_counts: DataFrame) -> DataFrame:
    """Export view of the per-street monthly counts (``monthly_`` prefixed)."""
    return segment_month_counts.select(
        "trans_id", "year_month", "year", *[F.col(c).alias(f"monthly_{c}") for c in _STREET_COUNTS]
    )


def yearly_street_counts(segment_month_counts: DataFrame) -> DataFrame:
    """Per street and year: the monthly counts summed (``yearly_`` prefixed)."""
    return segment_month_counts.groupBy("trans_id", "year").agg(
        *[_sum(c, f"yearly_{c}") for c in _STREET_COUNTS]
    )


def top_violent_streets(yearly_counts: DataFrame, streets: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the streets ranked within the top ``k`` by violent incidents (ties share a rank).

    Streets with no violent incident can never outrank one that has, so they are dropped before
    ranking.  ``rank() <= k`` lets Spark keep only each task's local top ``k`` before the shuffle,
    so a year never gathers all of its streets in one task.
    """
    w = Window.partitionBy("year").orderBy(F.col("yearly_violent_count").desc())
    ranked = (
        yearly_counts.where(F.col("yearly_violent_count") > 0)
        .select("year", "trans_id", "yearly_violent_count")
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
    )
    named = join_dimension(ranked, streets.select("trans_id", "street_nam"), "trans_id", "left")
    return named.select("year", "trans_id", "street_nam", "yearly_violent_count", F.col("rank").cast("int"))


def hotspot_persistence(top_streets: DataFrame, min_years: int = 3) -> DataFrame:
    """Runs of consecutive years in which a street is among ``top_streets``; ``chronic`` from ``min_years`` on."""
    nth = F.row_number().over(Window.partitionBy("trans_id").orderBy("year"))
    runs = top_streets.withColumn("__run", F.col("year") - nth).groupBy("trans_id", "__run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.first("street_nam", ignorenulls=True).alias("street_nam"),
        _sum("yearly_violent_count", "violent_count"),
        F.min("rank").alias("best_rank"),
    )
    years = F.col("last_year") - F.col("first_year") + 1
    return runs.select(
        "trans_id", "first_year", "last_year", years.alias("years"), "street_nam", "violent_count", "best_rank", (years >= min_years).alias("chronic")
    )


def _community_street_counts(enriched: DataFrame) -> DataFrame:
    """Six counts per (``community_area``, ``trans_id``)."""
    return enriched.groupBy("community_area", "trans_id").agg(
        F.count("case_number").alias("total_incidents"),
        _sum("is_violent", "violent_incidents"),
        _sum("gun_possession", "gun_poss_count"),
        _sum("is_arrest", "total_arrests"),
        _sum("violent_arrests"),
        _sum("gun_poss_arrests"),
    )


def community_street_summary(enriched: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """Per (community, street): counts and arrests with unrounded, zero-guarded rates.

    ``gun_poss_arrests`` here always counts possession arrests.  Grouped on the integer community
    code; the name and boundary text are joined to the aggregate, not to incident rows.
    """
    agg = _community_street_counts(enriched)
    dim = communities_dim.select("community_area", "community", "comm_geom")
    out = join_dimension(agg, dim, "community_area", "inner")
    return out.select(
        "community",
        "trans_id",
        "total_incidents",
        "violent_incidents",
        "gun_poss_count",
        "total_arrests",
        "violent_arrests",
        "gun_poss_arrests",
        "comm_geom",
        ratio_guarded("total_arrests", "total_incidents").alias("total_ar"),
        ratio_guarded("violent_arrests", "violent_incidents").alias("vi_ar"),
        ratio_guarded("gun_poss_arrests", "gun_poss_count").alias("gp_ar"),
    )


def neighborhood_summary(enriched: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """Per community: streets with incidents, summed counts and the percent of streets meeting four conditions.

    Names and boundaries are joined once the counts are down to one row per community.
    """
    counts = ("total_incidents", "violent_incidents", "gun_poss_count", "total_arrests", "violent_arrests", "gun_poss_arrests")
    conds = {
        "pct_streets_with_gun_possession": "gun_poss_count",
        "pct_streets_with_gun_possession_arrest": "gun_poss_arrests",
        "pct_streets_with_violent_incident": "violent_incidents",
        "pct_streets_with_violent_arrest": "violent_arrests",
    }
    agg = _community_street_counts(enriched).groupBy("community_area").agg(
        F.count("trans_id").alias("total_streets"),
        *[_sum(c) for c in counts],
        *[F.count_if(F.col(c) > 0).alias(f"__n_{name}") for name, c in conds.items()],
    )
    dim = communities_dim.select("community_area", "community", "comm_geom")
    return join_dimension(agg, dim, "community_area", "inner").select(
        "community",
        "total_streets",
        *counts,
        "comm_geom",
        *[
            r2(F.lit(100.0) * F.col(f"__n_{name}").cast("double") / F.col("total_streets").cast("double")).alias(name)
            for name in conds
        ],
    )
