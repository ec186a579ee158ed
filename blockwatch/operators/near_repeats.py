"""Near repeats: how many events follow each event close by and soon after.

1. Events of one place and moment are counted first, so a place that holds a large share of all events goes
   on as its distinct moments.
2. Moments are dealt out by square cell and stretch of time.  Each goes to its own cell and stretch as one that
   asks, and to all from which it can be reached as one that may follow.  Stretches are as long as keeps the
   groups at a useful size, and at least one window.
3. A crowded group is dealt to several tasks by place.  For each place that asks, the moments within the radius
   stay in order of time, and two binary searches per asking moment give the number of followers.
   So no pairs of events are made, however many there are at one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension, materialize

CELL_RADII = 5  # side of a cell, in radii
GROUP_MOMENTS = 5000
MICROS = 1_000_000

_FOUND = "x double, y double, at long, followers long, next_at long"
_GROUP = ["cx", "cy", "stretch", "block"]


def _followers(group: pa.Table, radius: float, window: int) -> pa.Table:
    """For each asking moment of a group, the events that follow it and the time of the first."""
    x, y, at, n, asks = (group[c].to_numpy() for c in ("x", "y", "at", "n", "asks"))
    others = np.flatnonzero(~asks)
    others = others[np.argsort(at[others], kind="stable")]
    asking = np.flatnonzero(asks)
    asking = asking[np.lexsort((y[asking], x[asking]))]
    new = np.flatnonzero((np.diff(x[asking], prepend=np.nan) != 0) | (np.diff(y[asking], prepend=np.nan) != 0))
    followers, next_at = np.zeros(len(asking), np.int64), np.zeros(len(asking), np.int64)
    for a, b in zip(new, [*new[1:], len(asking)]):
        px, py, times = x[asking[a]], y[asking[a]], at[asking[a:b]]
        near = others[np.hypot(x[others] - px, y[others] - py) <= radius]
        total = np.concatenate([[0], np.cumsum(n[near])])
        first, end = np.searchsorted(at[near], times, "right"), np.searchsorted(at[near], times + window, "right")
        followers[a:b] = total[end] - total[first]
        next_at[a:b] = np.append(at[near], 0)[np.minimum(first, len(near))]
    found = {"x": x[asking], "y": y[asking], "at": at[asking], "followers": followers, "next_at": next_at}
    return pa.table({k: pa.array(v, mask=followers == 0 if k == "next_at" else None) for k, v in found.items()})


def near_repeats(events: DataFrame, radius: float = 200.0, days: int = 14) -> DataFrame:
    """Per event of ``events`` (``incident_id``, ``date``, planar ``x``, ``y``): its ``followers`` and ``hours_to_next``.

    A follower is another event within ``radius`` metres, strictly later and at most ``days`` times 24 hours after.
    Events without followers have 0 and null.  Events without a date or place give no row.
    """
    window, side = days * 86400 * MICROS, CELL_RADII * radius
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("date").cast("timestamp_ntz"))
    events = events.where("date IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL").select("incident_id", "date", "x", "y", micros.alias("at"))
    moments = materialize(events.groupBy("x", "y", "at").agg(F.count(F.lit(1)).alias("n")), "event-moments")

    cell = lambda c, shift=0.0: F.floor((F.col(c) + shift) / side)
    size = moments.agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.approx_count_distinct(F.struct(cell("x"), cell("y"))).alias("cells")).first()
    windows = ((size["last"] or 0) - (size["first"] or 0)) // window + 1
    length = window * max(1, min(windows, GROUP_MOMENTS * size["cells"] * windows // max(1, size["n"])))

    stretch = lambda shift=0: F.floor((F.col("at") - shift) / length)
    span = lambda low, high: F.explode(F.sequence(low, high))
    asking = moments.select("*", cell("x").alias("cx"), cell("y").alias("cy"), stretch().alias("stretch"), F.lit(True).alias("asks"))
    blocks = asking.groupBy("cx", "cy", "stretch").agg(F.ceil(F.count(F.lit(1)) / (4 * GROUP_MOMENTS)).cast("int").alias("blocks"))
    following = moments.withColumn("cx", span(cell("x", -radius), cell("x", radius))).withColumn("cy", span(cell("y", -radius), cell("y", radius)))
    following = following.withColumn("stretch", span(stretch(window), stretch())).withColumn("asks", F.lit(False))
    own = F.array(F.pmod(F.xxhash64("x", "y"), F.col("blocks")).cast("int"))
    placed = join_dimension(asking.unionByName(following), blocks, ["cx", "cy", "stretch"])
    placed = placed.withColumn("block", F.explode(F.when(F.col("asks"), own).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = placed.select("x", "y", "at", "n", "asks", *_GROUP).groupBy(*_GROUP).applyInArrow(lambda group: _followers(group, radius, window), _FOUND)
    hours = (F.col("next_at") - F.col("at")) / (3600.0 * MICROS)
    return events.join(found, ["x", "y", "at"]).select("incident_id", "date", "followers", hours.alias("hours_to_next"))
