"""Approximate summaries with stated error bounds, computed with Spark's mergeable sketches.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a Greenwald-Khanna summary;
both are partial aggregates that merge across tasks, so a hot group never gathers its rows in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct counts: the stated 5 % bound is five standard errors.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY, far inside the stated 1 % of n.
QUANTILE_ACCURACY = 10_000


def distinct_cases_per_month(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per ``year_month`` of ``date``: exact incident count and estimated distinct case numbers."""
    return current.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.approx_count_distinct("case_number", rsd).cast("long").alias("distinct_cases"),
    )


def streets_per_community(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per community and year: exact row count and estimated distinct streets (at least 1)."""
    return enriched.groupBy("community", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.lit(1), F.approx_count_distinct("trans_id", rsd)).cast("long").alias("streets"),
    )


def snap_distance_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per community: row count and approximate median and 90th percentile of the snap distance."""
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return (
        enriched.groupBy("community")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("community", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )
