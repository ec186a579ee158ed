"""Arrest records joined to the incidents of their cases, and what those links tell.

An arrest and an incident belong together when both carry the same case number.  Arrests without a case
number skip the join, so they do not gather in the partition of the null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import r2

LINK_COLUMNS = (
    "cb_no",
    "incident_id",
    "case_number",
    "arrest_date",
    "charge_1_type",
    "charge_1_class",
    "incident_date",
    "primary_type",
    "is_violent",
    "is_gun",
    "gun_possession",
    "community",
    "lag_days",
)
QUANTILES = {"p25_days": 25, "median_days": 50, "p75_days": 75, "p90_days": 90}


def left_join_case(records: DataFrame, cases: DataFrame) -> DataFrame:
    """``records`` left-joined to ``cases`` on ``case_number``; rows without one are added unjoined."""
    known = records.where(F.col("case_number").isNotNull()).join(cases, "case_number", "left")
    return known.unionByName(records.where(F.col("case_number").isNull()), allowMissingColumns=True)


def arrest_links(arrests: DataFrame, flagged: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """One row per arrest and incident of its case; an arrest without a match keeps one row.

    ``flagged`` are current incidents with offence flags.  Besides ``LINK_COLUMNS`` the rows carry
    ``charges_type``, the types of all charges of the arrest.
    """
    records = arrests.dropDuplicates(["cb_no"]).select(
        "cb_no", "case_number", "arrest_date", "charge_1_type", "charge_1_class", "charges_type"
    )
    # The community dimension is a fixed list of areas (77 rows).
    dim = F.broadcast(communities_dim.select("community_area", "community"))
    incidents = (
        flagged.where(F.col("case_number").isNotNull())
        .join(dim, "community_area", "left")
        .select(
            "case_number",
            "incident_id",
            F.col("date").alias("incident_date"),
            "primary_type",
            "is_violent",
            "is_gun",
            "gun_possession",
            "community",
        )
    )
    linked = left_join_case(records, incidents)
    return linked.withColumn("lag_days", F.datediff("arrest_date", "incident_date")).select(*LINK_COLUMNS, "charges_type")


def lag_by_offence(links: DataFrame) -> DataFrame:
    """Per offence type: linked pairs and the distribution of days from incident to arrest.

    Pairs are first counted per type and day, so the running totals that give the quantiles cover at
    most one row per day of the history.
    """
    days = links.where(F.col("incident_id").isNotNull()).groupBy("primary_type", "lag_days").agg(F.count(F.lit(1)).alias("n"))
    later = F.when(F.col("lag_days") >= 0, F.col("n")).otherwise(F.lit(0))
    by_type = Window.partitionBy("primary_type")
    counted = days.withColumns(
        {"__upto": F.sum(later).over(by_type.orderBy("lag_days")), "__all": F.sum(later).over(by_type)}
    )
    not_before = F.col("lag_days") >= 0

    def quantile(percent: int) -> F.Column:
        return F.min(F.when(not_before & (F.col("__upto") * 100 >= F.col("__all") * percent), F.col("lag_days")))

    return counted.groupBy("primary_type").agg(
        F.sum("n").alias("pairs"),
        F.sum(F.when(~not_before, F.col("n")).otherwise(F.lit(0))).alias("before_incident"),
        F.sum(F.when(F.col("lag_days") == 0, F.col("n")).otherwise(F.lit(0))).alias("same_day"),
        *[quantile(percent).alias(name) for name, percent in QUANTILES.items()],
        F.max(F.when(not_before, F.col("lag_days"))).alias("max_days"),
    )


def charge_severity(links: DataFrame) -> DataFrame:
    """Per year of arrest and offence group: arrests by their gravest charge type.

    An arrest belongs to a group when any incident of its case has the group's flag, and counts once in
    each of its groups.
    """
    records = links.where((F.col("is_violent") == 1) | (F.col("gun_possession") == 1)).groupBy("cb_no", "arrest_date", "charges_type").agg(
        F.max("is_violent").alias("violent"), F.max("gun_possession").alias("gun_possession")
    )
    groups = F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in ("violent", "gun_possession")])
    types = F.split("charges_type", r" \| ")
    felony = F.coalesce(F.array_contains(types, "F"), F.lit(False))
    misdemeanour = ~felony & F.coalesce(F.array_contains(types, "M"), F.lit(False))
    grouped = records.select(
        F.year("arrest_date").alias("year"), felony.alias("f"), misdemeanour.alias("m"), F.explode(F.array_compact(groups)).alias("offence_group")
    )
    counts = grouped.groupBy("year", "offence_group").agg(
        F.count(F.lit(1)).alias("arrests"),
        F.count_if("f").alias("felony"),
        F.count_if("m").alias("misdemeanour"),
        F.count_if(~F.col("f") & ~F.col("m")).alias("untyped"),
    )
    return counts.withColumn("felony_pct", r2(F.col("felony") / F.col("arrests") * F.lit(100.0)))
