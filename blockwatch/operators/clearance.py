"""Shares of incidents followed by an arrest within fixed times, and what changed the headline arrest rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .headlines import latest_complete_year

FOLLOW_UP_DAYS = (0, 7, 30, 90, 365)
GROUPS = {"violent": "is_violent", "gun_possession": "gun_possession"}


def days_to_arrest(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """``incidents`` with ``day`` and ``lag``, the days until the first arrest of their case from that day on.

    Incidents and days of arrest are lined up per case and read once from the latest day to the earliest, so a
    case with many of both makes no pairs.  Incidents without a case number are left out.
    """
    cols = incidents.columns
    rows = incidents.where(F.col("case_number").isNotNull()).withColumn("day", F.unix_date(F.to_date("date")))
    days = arrests.where(F.col("case_number").isNotNull()).select("case_number", F.unix_date(F.to_date("arrest_date")).alias("day"))
    marked = rows.withColumn("__arrest", F.lit(None).cast("int")).unionByName(
        days.distinct().withColumn("__arrest", F.col("day")), allowMissingColumns=True
    )
    # A range frame takes in arrests of the same day too.
    from_then = Window.partitionBy("case_number").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = marked.withColumn("lag", F.min("__arrest").over(from_then) - F.col("day"))
    return nearest.where(F.col("__arrest").isNull()).select(*cols, "day", "lag")


def clearance_by_follow_up(flagged: DataFrame, arrests: DataFrame, follow_up_days: tuple[int, ...] = FOLLOW_UP_DAYS) -> DataFrame:
    """Per year, offence group and follow-up time: incidents, and those with an arrest within that time.

    ``flagged`` are current incidents with offence flags.  An incident counts for a follow-up time only once the
    arrest records reach beyond it, so recent years are compared on equal terms.
    """
    chosen = flagged.where((F.col("is_violent") == 1) | (F.col("gun_possession") == 1))
    lags = days_to_arrest(chosen.select("case_number", "date", *GROUPS.values()), arrests)
    last = arrests.agg(F.unix_date(F.to_date(F.max("arrest_date"))).alias("last"))
    groups = F.array_compact(F.array(*[F.when(F.col(flag) == 1, F.lit(name)) for name, flag in GROUPS.items()]))
    rows = lags.crossJoin(F.broadcast(last)).select(F.year("date").alias("year"), F.explode(groups).alias("offence_group"), "day", "lag", "last")
    observed = {d: F.col("day") + d < F.col("last") for d in follow_up_days}
    counts = rows.groupBy("year", "offence_group").agg(
        *[F.count_if(seen).alias(f"incidents_{d}") for d, seen in observed.items()],
        *[F.count_if(seen & (F.col("lag") <= d)).alias(f"cleared_{d}") for d, seen in observed.items()],
    )
    times = [F.struct(F.lit(d).alias("follow_up_days"), F.col(f"incidents_{d}").alias("incidents"), F.col(f"cleared_{d}").alias("cleared")) for d in follow_up_days]
    listed = counts.select("year", "offence_group", F.inline(F.array(*times))).where(F.col("incidents") > 0)
    return listed.withColumn("cleared_pct", F.lit(100.0) * F.col("cleared") / F.col("incidents"))


def violent_rate_drop_parts(enriched: DataFrame, yearly: DataFrame, baseline_year: int = 2014) -> DataFrame:
    """Per offence type: its part in the drop of the violent arrest rate since ``baseline_year``.

    ``rate_part`` comes from a changed arrest rate of the type, ``mix_part`` from its changed share of all violent
    incidents.  Over all types they add up to the whole drop, in percentage points.
    """
    violent = enriched.where(F.col("is_violent") == 1).groupBy("primary_type", "year")
    counts = violent.agg(F.count(F.lit(1)).alias("n"), F.sum("violent_arrests").cast("long").alias("arrests"))
    years = counts.crossJoin(F.broadcast(latest_complete_year(yearly).select("latest_year")))
    ends = {"start": F.col("year") == baseline_year, "end": F.col("year") == F.col("latest_year")}

    def total(value: str, end: str) -> F.Column:
        return F.coalesce(F.sum(F.when(ends[end], F.col(value))), F.lit(0))

    types = years.where(ends["start"] | ends["end"]).groupBy("primary_type").agg(
        *[total("n", end).alias(f"{end}_count") for end in ends], *[total("arrests", end).alias(f"{end}_arrests") for end in ends]
    )
    # One row per offence type is left, so a window over all of them is small.
    everything = Window.partitionBy(F.lit(0))
    for end in ends:
        n, arrests = F.sum(f"{end}_count").over(everything), F.sum(f"{end}_arrests").over(everything)
        types = types.withColumns({f"__{end}_all": n, f"__{end}_overall": F.try_divide(arrests * 100.0, n)})
    types = types.where((F.col("__start_all") > 0) & (F.col("__end_all") > 0))
    share = {end: F.col(f"{end}_count") / F.col(f"__{end}_all") for end in ends}
    own = {end: F.try_divide(F.col(f"{end}_arrests") * 100.0, F.col(f"{end}_count")) for end in ends}
    start, end = F.coalesce(own["start"], own["end"]), F.coalesce(own["end"], own["start"])
    overall = (F.col("__start_overall") + F.col("__end_overall")) / 2
    return types.select(
        "primary_type",
        "start_count",
        "end_count",
        "start_arrests",
        "end_arrests",
        ((start - end) * (share["start"] + share["end"]) / 2).alias("rate_part"),
        ((share["start"] - share["end"]) * ((start + end) / 2 - overall)).alias("mix_part"),
    )
