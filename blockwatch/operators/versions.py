"""Incident versions: reduce pulled rows to the current state of each incident.

Rows with the same ``incident_id`` and ``updated_on`` are identical copies, so "the row with the
latest ``updated_on``" is well defined.  The reduction is ``row_number() = 1`` over
``incident_id`` after one shuffle of all pulled rows.  ``incident_id`` is near-unique, so the
shuffle has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str = "incident_id", version: str = "updated_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (all columns unchanged)."""
    cols = rows.columns
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        rows.withColumn("__bw_rn", F.row_number().over(w))
        .where(F.col("__bw_rn") == 1)
        .select(*cols)
    )


def current_incidents(incidents: DataFrame) -> DataFrame:
    """Current incidents: per ``incident_id`` the row with the latest ``updated_on``.

    The shuffle is an explicit hash repartition on ``incident_id`` into the session's shuffle
    partition count, which the per-incident window then reuses.  Adaptive execution would otherwise
    merge the post-shuffle partitions by byte size, and a narrow incident table would end up in a
    few tasks although the later per-row work (street search, polygon tests) is CPU-heavy.
    ``incident_id`` is near-unique, so the partitions are even.
    """
    rows = incidents.where(F.col("incident_id").isNotNull())
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest_versions(rows.repartition(parts, "incident_id"))
