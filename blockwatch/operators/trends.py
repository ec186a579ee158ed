"""Citywide and per-key trends: period totals, complete-year ratios, rolling means, pivots, changes.

Every operator takes an optional ``by`` list of keys (community, district, ...).  With no keys it
gives the citywide answer.  The inputs of the window operators are already aggregated to one row
per key and period (at most one per month), so the per-key window partitions stay small; with no
keys the whole input is one series of at most a few hundred months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import change_pct, percent_rate, r2, ratio_unguarded
from .summaries import gun_arrest_column

MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
TOTAL_COLUMNS = ("total_violent_count", "total_gun_poss_count", "total_violent_arrests", "total_gun_poss_arrests")


def _series_window(by: list[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def _with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "vi_ar": percent_rate("total_violent_arrests", "total_violent_count"),
            "gp_ar": percent_rate("total_gun_poss_arrests", "total_gun_poss_count"),
        }
    )


def period_totals(
    enriched: DataFrame, by: list[str] | None = None, period: str = "month", gun_arrest_basis: str = "any_gun"
) -> DataFrame:
    """Counts, arrests and percent rates per key and month (``period='month'``) or year.

    Rows whose keys are null are left out.  Months without rows are absent.
    """
    by = list(by or [])
    gp = gun_arrest_column(gun_arrest_basis)
    grain = ["year_month", "year"] if period == "month" else ["year"]
    src = enriched
    for k in by:
        src = src.where(F.col(k).isNotNull())
    agg = src.groupBy(*by, *grain).agg(
        F.sum("is_violent").cast("long").alias("total_violent_count"),
        F.sum("gun_possession").cast("long").alias("total_gun_poss_count"),
        F.sum("violent_arrests").cast("long").alias("total_violent_arrests"),
        F.sum(gp).cast("long").alias("total_gun_poss_arrests"),
    )
    return _with_rates(agg).select(*by, *grain, *TOTAL_COLUMNS, "vi_ar", "gp_ar")


def years_from_months(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Yearly totals and rates summed from monthly totals (every month of a year included)."""
    by = list(by or [])
    agg = monthly.groupBy(*by, "year").agg(*[F.sum(c).cast("long").alias(c) for c in TOTAL_COLUMNS])
    return _with_rates(agg).select(*by, "year", *TOTAL_COLUMNS, "vi_ar", "gp_ar")


def complete_years(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows of ``monthly`` with ``year <= (largest year of the series) - 1``."""
    by = list(by or [])
    bound = F.max("year").over(_series_window(by)) - 1
    return monthly.withColumn("__bound", bound).where(F.col("year") <= F.col("__bound")).drop("__bound")


def yearly_arrest_ratio(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per complete year: violent and gun arrests and ``r2(gun / violent)``."""
    by = list(by or [])
    agg = complete_years(monthly, by).groupBy(*by, "year").agg(
        F.sum("total_violent_arrests").cast("long").alias("total_vi_arrs"),
        F.sum("total_gun_poss_arrests").cast("long").alias("total_gp_arrs"),
    )
    return agg.withColumn("gp_to_vi_ratio", r2(ratio_unguarded("total_gp_arrs", "total_vi_arrs"))).select(
        *by, "year", "total_vi_arrs", "total_gp_arrs", "gp_to_vi_ratio"
    )


def three_year_averages(ratios: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trailing three-row means (rows, not calendar years) of arrests and the rounded ratio.

    A window containing a null gives null; the first two rows of each series are dropped.
    """
    by = list(by or [])
    order = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("year")
    w = order.rowsBetween(-2, 0)

    def mean3(c: str):
        return F.when(F.count(c).over(w) == 3, F.avg(F.col(c).cast("double")).over(w))

    out = ratios.withColumns(
        {
            "violent_arrests_3yr_avg": r2(mean3("total_vi_arrs")),
            "gun_arrests_3yr_avg": r2(mean3("total_gp_arrs")),
            "ratio_3yr_avg": r2(mean3("gp_to_vi_ratio")),
            "__rn": F.row_number().over(order),
        }
    )
    return out.where(F.col("__rn") > 2).select(
        *by,
        "year",
        "total_vi_arrs",
        "total_gp_arrs",
        "gp_to_vi_ratio",
        "violent_arrests_3yr_avg",
        "gun_arrests_3yr_avg",
        "ratio_3yr_avg",
    )


def month_pivot(monthly: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Year rows by ``Jan`` ... ``Dec`` columns of ``value``; a month with no row is null."""
    by = list(by or [])
    month = F.month(F.to_date(F.col("year_month"), "yyyy-MM"))
    src = monthly.withColumn("__m", month)
    cells = [F.sum(F.when(F.col("__m") == i + 1, F.col(value))).cast("long").alias(name) for i, name in enumerate(MONTH_NAMES)]
    return src.groupBy(*by, "year").agg(*cells)


def year_over_year(monthly: DataFrame, by: list[str] | None = None, with_names: bool = True) -> DataFrame:
    """Same-month changes against the previous calendar year of the same series.

    ``prev`` is the row of the same month in ``year - 1``; when that row is absent every change is
    null.  Count changes and percent changes are unrounded doubles; rate changes use the rounded
    rates.
    """
    by = list(by or [])
    src = monthly.withColumn("month", F.month(F.to_date(F.col("year_month"), "yyyy-MM")))
    w = Window.partitionBy(*by, "month").orderBy("year")
    prev_year = F.lag("year").over(w)
    cols = {
        "__py": prev_year,
        "__pv": F.lag("total_violent_count").over(w),
        "__pg": F.lag("total_gun_poss_count").over(w),
        "__pvi": F.lag("vi_ar").over(w),
        "__pgp": F.lag("gp_ar").over(w),
    }
    staged = src.withColumns(cols)
    has_prev = F.col("__py") == F.col("year") - 1

    def when_prev(c):
        return F.when(has_prev, c)

    out = staged.withColumns(
        {
            "violent_count_yoy_change": when_prev((F.col("total_violent_count") - F.col("__pv")).cast("double")),
            "violent_count_yoy_pct": when_prev(change_pct("total_violent_count", "__pv")),
            "gun_poss_count_yoy_change": when_prev((F.col("total_gun_poss_count") - F.col("__pg")).cast("double")),
            "gun_poss_count_yoy_pct": when_prev(change_pct("total_gun_poss_count", "__pg")),
            "vi_ar_yoy_change": when_prev(F.col("vi_ar") - F.col("__pvi")),
            "gp_ar_yoy_change": when_prev(F.col("gp_ar") - F.col("__pgp")),
        }
    )
    changes = [
        "violent_count_yoy_change",
        "violent_count_yoy_pct",
        "gun_poss_count_yoy_change",
        "gun_poss_count_yoy_pct",
        "vi_ar_yoy_change",
        "gp_ar_yoy_change",
    ]
    if with_names:
        names = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month"))
        return out.withColumn("month_name", names).select(
            "month", "month_name", "year", *TOTAL_COLUMNS, "vi_ar", "gp_ar", *changes
        )
    return out.select(*by, "year", "month", "total_violent_count", "total_gun_poss_count", *changes)


def rank_by_violent_rate(yearly: DataFrame, by: str = "community") -> DataFrame:
    """Per year, rank of each key by violent arrest rate, lowest first; ties share a rank."""
    w = Window.partitionBy("year").orderBy(F.col("vi_ar").asc())
    return (
        yearly.where(F.col("vi_ar").isNotNull())
        .withColumn("rank", F.rank().over(w).cast("int"))
        .select("year", by, "vi_ar", "total_violent_count", "rank")
    )
