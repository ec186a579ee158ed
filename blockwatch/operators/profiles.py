"""Offence profiles over current incidents: monthly flag counts, per-type arrest rates and
per-community domestic-violence and enforcement shares.

All are single hash aggregations over narrow integer columns, so the partial aggregate collapses
each task's rows to one row per group before the shuffle; a hot location or offence type costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import r2
from ..functions.rules import FLAG_COLUMNS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _sum_flag(c: str) -> F.Column:
    return F.sum(c).cast("long").alias(c)


def offense_category_monthly(flagged: DataFrame) -> DataFrame:
    """Per ``year_month`` of ``date``: incidents, arrests and the count of each of the fifteen flags."""
    return flagged.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("incidents"),
        _count_if(F.col("arrest")).alias("arrests"),
        *[_sum_flag(c) for c in FLAG_COLUMNS],
    )


def primary_type_yearly(flagged: DataFrame) -> DataFrame:
    """Per relabelled ``primary_type`` and year of ``date``: incidents, arrests and arrest rate."""
    agg = flagged.groupBy("primary_type", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), _count_if(F.col("arrest")).alias("arrests")
    )
    return agg.withColumn("arrest_rate", r2(F.col("arrests") / F.col("incidents") * F.lit(100.0)))


def domestic_violence_by_community(flagged_with_community: DataFrame) -> DataFrame:
    """Per community and year: domestic-violence, domestic-battery and domestic-flagged counts."""
    agg = flagged_with_community.groupBy("community", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        _sum_flag("domestic_violence"),
        _sum_flag("domestic_battery"),
        _sum_flag("is_domestic"),
        _count_if((F.col("domestic_violence") == 1) & F.col("arrest")).alias("dv_arrests"),
    )
    rate = F.when(F.col("domestic_violence") > 0, r2(F.col("dv_arrests") / F.col("domestic_violence") * F.lit(100.0)))
    return agg.withColumn("dv_arrest_rate", rate)


def enforcement_share_by_community(flagged_with_community: DataFrame) -> DataFrame:
    """Per community and year: enforcement-driven share of incidents and simple cannabis counts."""
    agg = flagged_with_community.groupBy("community", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), _sum_flag("enforcement_driven"), _sum_flag("simple_cannabis")
    )
    return agg.withColumn("enforcement_share", r2(F.col("enforcement_driven") / F.col("incidents") * F.lit(100.0)))
