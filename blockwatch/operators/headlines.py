"""Headline figures behind the chart captions, as one-row (or one-row-per-key) DataFrames.

"Latest complete year" has two definitions, both kept: the second-largest distinct year present
(used by the headline figures) and the largest year minus one (used by the rolling means).  They
differ when a year is missing.  With fewer than two distinct years there is no headline row.

Each operator aggregates an already small table (one row per year or month per key), so the sorted
year lists built here are bounded by the number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round1


def _latest_years(df: DataFrame, by: list[str]) -> DataFrame:
    years = F.array_sort(F.collect_set("year"))
    agg = df.groupBy(*by).agg(years.alias("__years"))
    return agg.where(F.size("__years") >= 2).select(
        *by,
        F.element_at("__years", -2).alias("latest_year"),
        (F.element_at("__years", -1) - 1).alias("full_year_bound"),
    )


def latest_complete_year(yearly: DataFrame) -> DataFrame:
    """``latest_year`` (second-largest year) and ``full_year_bound`` (largest year - 1)."""
    return _latest_years(yearly, []).select(F.col("latest_year").cast("int"), F.col("full_year_bound").cast("int"))


def _ratio1(num: str, den: str):
    return F.when(F.col(den) != 0, round1(F.col(num).cast("double") / F.col(den).cast("double")))


def arrest_gap(yearly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """In the latest complete year: gun-possession minus violent arrests, and their ratio."""
    by = list(by or [])
    latest = _latest_years(yearly, by).select(*by, "latest_year")
    picked = yearly.join(latest, [*by], "inner") if by else yearly.crossJoin(latest)
    picked = picked.where(F.col("year") == F.col("latest_year"))
    out = picked.select(
        *by,
        F.col("latest_year").cast("int").alias("latest_year"),
        F.col("total_gun_poss_arrests").alias("gp_arrests"),
        F.col("total_violent_arrests").alias("vi_arrests"),
    )
    return out.withColumns(
        {"gp_vi_diff": F.col("gp_arrests") - F.col("vi_arrests"), "ratio": _ratio1("gp_arrests", "vi_arrests")}
    )


def monthly_arrest_ratio(monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """The latest complete year's gun-to-violent arrest ratio, summed from its months."""
    latest = _latest_years(yearly, []).select("latest_year")
    months = monthly.crossJoin(latest).where(F.col("year") == F.col("latest_year"))
    agg = months.groupBy("latest_year").agg(
        F.sum("total_gun_poss_arrests").cast("long").alias("gp_month_total"),
        F.sum("total_violent_arrests").cast("long").alias("vi_month_total"),
    )
    # A latest year always has at least one month, so the row exists whenever the year does.
    return agg.select(
        F.col("latest_year").cast("int"),
        "gp_month_total",
        "vi_month_total",
        _ratio1("gp_month_total", "vi_month_total").alias("ratio_month_total"),
    )


def _drop(start: str, end: str):
    return round1(F.col(start) - F.col(end))


def monthly_rate_drop(monthly: DataFrame, yearly: DataFrame, baseline_month: str = "2014-01") -> DataFrame:
    """Change of the monthly violent arrest rate from ``baseline_month`` to the latest year's last month."""
    latest = _latest_years(yearly, []).select("latest_year")
    agg = monthly.crossJoin(latest).groupBy("latest_year").agg(
        F.max(F.when(F.col("year_month") == F.lit(baseline_month), F.col("vi_ar"))).alias("start_rate"),
        F.max(F.when(F.col("year") == F.col("latest_year"), F.col("year_month"))).alias("end_month"),
        F.max_by(F.col("vi_ar"), F.when(F.col("year") == F.col("latest_year"), F.col("year_month"))).alias("end_rate"),
    )
    return agg.select(
        F.lit(baseline_month).alias("baseline_month"),
        "end_month",
        "start_rate",
        "end_rate",
        _drop("start_rate", "end_rate").alias("rate_drop"),
    )


def yearly_rate_drop(yearly: DataFrame, baseline_year: int = 2014, by: list[str] | None = None) -> DataFrame:
    """Change of the yearly violent arrest rate from ``baseline_year`` to the latest complete year."""
    by = list(by or [])
    latest = _latest_years(yearly, by).select(*by, "latest_year")
    joined = yearly.join(latest, [*by], "inner") if by else yearly.crossJoin(latest)
    agg = joined.groupBy(*by, "latest_year").agg(
        F.max(F.when(F.col("year") == F.lit(baseline_year), F.col("vi_ar"))).alias("start_rate"),
        F.max(F.when(F.col("year") == F.col("latest_year"), F.col("vi_ar"))).alias("end_rate"),
    )
    return agg.select(
        *by,
        F.lit(baseline_year).cast("int").alias("baseline_year"),
        F.col("latest_year").cast("int"),
        "start_rate",
        "end_rate",
        _drop("start_rate", "end_rate").alias("rate_drop"),
    )


# Caption templates; fields in braces are filled from the headline rows.
YEARLY_ARRESTS_TEMPLATE = (
    "In {latest_year}, there were {gp_vi_diff} more gun possession arrests than violent arrests, "
    "or {ratio} gun possession arrests for every violent arrest."
)
RATE_TEMPLATE = (
    "Since {baseline}, the arrest rate for violent crime went from {start}% to {end}%, a change of {rate_drop} points."
)


def _fill(template: str, fields: dict) -> F.Column:
    """Fill ``template`` with string columns; null if any field is null."""
    parts = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts.append(F.lit(head))
        parts.append(fields[name])
    parts.append(F.lit(rest))
    return F.concat(*parts)


def _decimal1(c: F.Column) -> F.Column:
    # Values are already rounded to one decimal, so one fixed decimal is their shortest form.
    return F.when(c.isNotNull() & ~F.isnan(c), F.format_string("%.1f", c))


def _whole(c: F.Column) -> F.Column:
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.rint(c).cast("long").cast("string"))


def captions(gap: DataFrame, month_drop: DataFrame, year_drop: DataFrame) -> DataFrame:
    """Three chart captions: yearly arrests gap, monthly and yearly violent arrest rate change."""
    g = gap.select(
        F.lit("yearly_arrests").alias("chart"),
        _fill(
            YEARLY_ARRESTS_TEMPLATE,
            {
                "latest_year": F.col("latest_year").cast("string"),
                "gp_vi_diff": F.format_number(F.col("gp_vi_diff"), 0),
                "ratio": _decimal1(F.col("ratio")),
            },
        ).alias("caption"),
    )

    def rate_caption(df: DataFrame, chart: str, baseline: F.Column) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            _fill(
                RATE_TEMPLATE,
                {
                    "baseline": baseline,
                    "start": _whole(F.col("start_rate")),
                    "end": _whole(F.col("end_rate")),
                    "rate_drop": _decimal1(F.col("rate_drop")),
                },
            ).alias("caption"),
        )

    m = rate_caption(month_drop, "monthly_violent_rate", F.col("baseline_month"))
    y = rate_caption(year_drop, "yearly_violent_rate", F.col("baseline_year").cast("string"))
    charts = gap.sparkSession.createDataFrame(
        [("yearly_arrests",), ("monthly_violent_rate",), ("yearly_violent_rate",)], "chart string"
    )
    return charts.join(g.unionByName(m).unionByName(y), "chart", "left")
