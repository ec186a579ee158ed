"""A maintained table of current incidents, merged batch by batch (latest ``updated_on`` wins).

Of each batch only the rows that are newer than the stored ones are kept and written (see
:mod:`blockwatch.plans.incident_rows`); to find them, the ids and times of the stored rows are read.  So:

* re-applying a batch id is a no-op, and re-applying the same rows under another id changes
  nothing either, because only newer rows count;
* a run stopped before its commit leaves the previous version in force, and the restarted run
  redoes the batch from that version, so nothing is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import current_incidents
from ..sources import schemas
from .incident_rows import IncidentRows


@dataclass
class BatchResult:
    """What one batch changed: ``changed`` has the new current rows, each with ``old_month``, the calendar
    month of the row that it replaced (null for new incidents).  It is on record for applied batches too."""

    batch_id: str
    applied: bool
    changed: DataFrame


class CurrentIncidentTable:
    """``columns`` are those to be kept, among them ``incident_id``, ``updated_on`` and ``date``."""

    def __init__(self, spark: SparkSession, root: str, columns: tuple[str, ...] = tuple(schemas.INCIDENT_COLUMNS)):
        self.spark = spark
        self.columns = columns
        self.rows = IncidentRows(spark, root)

    def applied_batches(self) -> list[str]:
        return self.rows.applied_batches()

    def table(self) -> DataFrame:
        """The current incidents: one row per ``incident_id``, its columns unchanged."""
        rows = self.rows.table()
        return (self.spark.createDataFrame([], schemas.INCIDENTS) if rows is None else rows).select(*self.columns)

    def changed(self, batch_id: str) -> DataFrame:
        """The rows that an applied batch made current, with ``old_month``."""
        return self.rows.batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: str) -> BatchResult:
        """Merge ``batch`` (incident rows with the kept columns) unless ``batch_id`` is applied."""
        applied = batch_id not in self.applied_batches()
        if applied:
            incoming = current_incidents(batch.select(*self.columns))
            stored = self.table().select("incident_id", F.col("updated_on").alias("__stored_on"), F.date_format("date", "yyyy-MM").alias("old_month"))
            newer = F.col("__stored_on").isNull() | (F.col("updated_on") > F.col("__stored_on"))
            self.rows.replace(incoming.join(stored, "incident_id", "left").where(newer).drop("__stored_on"), batch_id)
        return BatchResult(batch_id, applied, self.changed(batch_id))


def updated_on_batches(incidents: DataFrame, bounds: list[str]) -> list[tuple[str, DataFrame]]:
    """Split ``incidents`` by ``updated_on`` at the given timestamps, in increasing order."""
    edges = [None] + list(bounds) + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("updated_on") >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("updated_on") < F.lit(hi).cast("timestamp_ntz"))
        out.append((f"updated_on[{lo or '-inf'},{hi or '+inf'})", incidents.where(cond)))
    return out
