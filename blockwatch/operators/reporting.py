"""How published months fill up and change after their first report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .classify import add_offence_flags
from .trends import TOTAL_COLUMNS
from .versions import current_incidents

RATES = ("vi_ar", "gp_ar")


def reported_versions(incidents: DataFrame) -> DataFrame:
    """The incident rows behind each month's first report (``in_first``) and the current one (``in_current``).

    The first report is made just after the month's end.  It has each incident's latest version from before the
    following month began, if its date then lay in the month.  Most incidents aren't revised later, so one row
    serves both reports.  An incident that later moved to another month can be in the first report of both, so
    ``incident_id`` becomes a pair of the id and the version to stay unique.
    """
    parts = int(incidents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    versions = incidents.where(F.col("incident_id").isNotNull()).repartition(parts, "incident_id")
    # A struct, as it is null only after the last version.
    following = F.lead(F.struct("updated_on")).over(Window.partitionBy("incident_id").orderBy("updated_on"))
    month_end = F.add_months(F.trunc("date", "MM"), 1).cast("timestamp_ntz")
    last, newer = F.col("__next").isNull(), F.col("__next.updated_on")
    in_first = (F.col("updated_on") < month_end) & (last | (newer >= month_end))
    # Of copies, which are equal in id and version, the last one stays.
    rows = versions.withColumn("__next", following).where(last | ~newer.eqNullSafe(F.col("updated_on")))
    rows = rows.withColumns({"in_first": F.coalesce(in_first, F.lit(False)), "in_current": last}).where("in_first OR in_current").drop("__next")
    return rows.withColumn("incident_id", F.struct("incident_id", "updated_on"))


def first_reported_versions(incidents: DataFrame) -> DataFrame:
    """The incident rows behind each month's first report (see :func:`reported_versions`)."""
    return reported_versions(incidents).where("in_first").drop("in_first", "in_current")


def compare_totals(first: DataFrame, current: DataFrame) -> DataFrame:
    """Per month of either table of monthly totals: both counts, their difference and both rates."""
    sides = [t.select("year_month", *[F.col(c).alias(f"{side}_{c}") for c in TOTAL_COLUMNS + RATES]) for side, t in (("first", first), ("current", current))]
    both = sides[0].join(sides[1], "year_month", "full")
    out = [F.col("year_month")]
    for c in TOTAL_COLUMNS:
        before, now = (F.coalesce(f"{side}_{c}", F.lit(0)) for side in ("first", "current"))
        out += [before.alias(f"first_{c}"), now.alias(f"current_{c}"), (now - before).alias(f"change_{c}")]
    return both.select(*out, *[f"{side}_{c}" for c in RATES for side in ("first", "current")])


def _month_number(date: F.Column | str) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def late_report_projection(incidents: DataFrame) -> DataFrame:
    """Per month: violent incidents reported so far and the number that it will finally show.

    Months gain late reports.  How much a month grew from its ``k``-th to the next month after it, over
    all earlier months together, is applied to the months that have not reached that age yet.  Incidents
    are reduced to counts per month and delay first; everything after works on a few thousand rows.
    """
    seen = incidents.withColumn("__first", F.min("updated_on").over(Window.partitionBy("incident_id")))
    violent = add_offence_flags(current_incidents(seen)).where(F.col("is_violent") == 1)
    month = _month_number("date")
    delays = violent.groupBy(month.alias("m"), F.greatest(_month_number("__first") - month, F.lit(0)).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    last = incidents.agg((_month_number(F.max("updated_on")) - 1).alias("last"))
    ages = delays.select("m").distinct().join(F.broadcast(last), F.col("m") <= F.col("last"))
    ages = ages.select("m", "last", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("m"))).alias("k"))
    by_age = Window.partitionBy("m").orderBy("k")
    counts = ages.join(delays, ["m", "k"], "left").withColumn("c", F.sum(F.coalesce("n", F.lit(0))).over(by_age))
    grown = counts.withColumn("next", F.lead("c").over(by_age))
    base = F.sum(F.when(F.col("next").isNotNull(), F.col("c")))
    growth = grown.groupBy("k").agg(F.when(base > 0, F.sum("next") / base).otherwise(F.lit(1.0)).alias("f"))
    # One row per month of age: the whole series is as long as the history has months.
    ahead = growth.select("k", F.product("f").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("k"))).alias("__growth"))
    latest = counts.where((F.col("k") == F.col("last") - F.col("m")) & (F.col("c") > 0)).join(ahead, "k")
    projected = F.col("c") * F.col("__growth")
    return latest.select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("year_month"),
        F.col("c").alias("reported"),
        projected.alias("projected"),
        (F.col("c") / projected * 100).alias("complete_pct"),
    )
