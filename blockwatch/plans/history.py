"""Every state that an incident has been in, with the time for which it held.

A state is a run of versions that differ in nothing but ``updated_on``.  It holds from its first version until
the next state begins, so the table can be read as of any moment, to reproduce what was known then.

Versions may arrive late and fall between earlier ones.  Each stored state therefore remembers the times of all
its versions: a batch turns the states of its own incidents back into versions, adds the new ones and derives
these incidents' states again.  Other incidents are not touched (see :mod:`blockwatch.plans.incident_rows`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import schemas
from .incident_rows import IncidentRows

DETAILS = [c for c in schemas.INCIDENT_COLUMNS if c not in ("incident_id", "updated_on")]
PERIOD = ["incident_id", "valid_from", "valid_to"]


def incident_states(versions: DataFrame) -> DataFrame:
    """States of all incidents in ``versions``, with ``seen_on``, the times of each state's versions.

    Rows equal in ``incident_id`` and ``updated_on`` are copies and count once; rows without an id are left out.
    Nulls equal each other, and so do NaNs.
    """
    rows = versions.where(F.col("incident_id").isNotNull()).select(*schemas.INCIDENT_COLUMNS)
    rows = rows.repartition("incident_id").dropDuplicates(["incident_id", "updated_on"])
    by_time = Window.partitionBy("incident_id").orderBy("updated_on")
    details = F.struct(*DETAILS)
    opens = ~F.lag(details).over(by_time).eqNullSafe(details)
    numbered = rows.withColumn("__opens", opens).withColumn("__state", F.sum(F.col("__opens").cast("int")).over(by_time))
    seen = F.collect_list("updated_on").over(Window.partitionBy("incident_id", "__state"))
    states = numbered.withColumn("seen_on", seen).where("__opens").withColumn("valid_to", F.lead("updated_on").over(by_time))
    return states.withColumnRenamed("updated_on", "valid_from").select(*PERIOD, *DETAILS, "seen_on")


class IncidentHistory:
    """The maintained table of states under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = IncidentRows(spark, root)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Add the incident versions of ``batch``, in whatever order batches come, unless ``batch_id`` is applied."""
        if batch_id in self.rows.applied_batches():
            return
        versions = batch.select(*schemas.INCIDENT_COLUMNS)
        if (stored := self.rows.table()) is not None:
            touched = stored.join(versions.select("incident_id").distinct(), "incident_id", "left_semi")
            earlier = touched.withColumn("updated_on", F.explode("seen_on")).select(*schemas.INCIDENT_COLUMNS)
            versions = earlier.unionByName(versions)
        self.rows.replace(incident_states(versions), batch_id)

    def table(self) -> DataFrame:
        """One row per incident and state: ``valid_from``, ``valid_to`` (null while it holds) and the incident's columns."""
        rows = self.rows.table()
        if rows is None:
            rows = incident_states(self.spark.createDataFrame([], schemas.INCIDENTS))
        return rows.drop("seen_on")

    def as_of(self, moment: datetime | str) -> DataFrame:
        """The incidents as they were known at ``moment``, one row each."""
        at = F.lit(moment).cast("timestamp_ntz")
        held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.table().where(held).drop("valid_from", "valid_to")
