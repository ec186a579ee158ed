"""Maintained rows of incidents, in which each batch replaces all rows of some incidents.

A batch writes only its own rows and the ids that it replaces, to a folder of its own, and then commits.  A
reader drops the rows that a newer folder replaces; mostly few ids are replaced, so they go to all tasks and
the rows aren't shuffled.  Once the added folders hold more rows than the first one, or are many, all are merged
into one, so a row is rewritten a few times in all and a small batch never rewrites the table.

Batches are known by id: one that is on record is not applied again, and one that stopped before its commit
left nothing that readers see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import join_dimension
from ..sources import store

MERGE_SHARE = 1.0
MERGE_FOLDERS = 16


class IncidentRows:
    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    def _record(self) -> dict:
        return store.latest_commit(self.spark, self.root) or {"folders": [], "batches": {}}

    def applied_batches(self) -> list[str]:
        """Ids of all applied batches, in the order in which they came."""
        return sorted(batches := self._record()["batches"], key=lambda b: batches[b]["place"])

    def _rows(self, record: dict, folder: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(record["schema"])).parquet(f"{folder}/rows")

    def batch(self, batch_id: str) -> DataFrame:
        """The rows that an applied batch has written."""
        record = self._record()
        return self._rows(record, record["batches"][batch_id]["folder"])

    def table(self) -> DataFrame | None:
        """The current rows of all incidents, or None before the first batch."""
        record = self._record()
        folders = [f["folder"] for f in record["folders"]]
        if len(folders) < 2:
            return self._rows(record, folders[0]) if folders else None
        union = lambda parts: reduce(DataFrame.unionByName, parts)
        id_only = StructType([StructType.fromJson(record["schema"])["incident_id"]])
        named = union([self.spark.read.schema(id_only).parquet(f"{f}/ids").withColumn("__newest", F.lit(age)) for age, f in enumerate(folders) if age])
        rows = union([self._rows(record, f).withColumn("__age", F.lit(age)) for age, f in enumerate(folders)])
        newest = named.groupBy("incident_id").agg(F.max("__newest").alias("__newest"))
        kept = join_dimension(rows, newest, "incident_id", "left").where(F.coalesce("__newest", F.lit(0)) <= F.col("__age"))
        return kept.drop("__newest", "__age")

    def _write(self, rows: DataFrame) -> dict:
        folder = store.new_data_folder(self.root)
        if self.partition_by:
            # Large values are dealt to several tasks, and small ones share a task.
            rows.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by).parquet(f"{folder}/rows")
        else:
            rows.write.parquet(f"{folder}/rows")
        return {"folder": folder, "rows": self.spark.read.schema(rows.schema).parquet(f"{folder}/rows").count()}

    def replace(self, rows: DataFrame, batch_id: str, ids: DataFrame | None = None) -> None:
        """Replace all rows of the incidents ``ids`` (those of ``rows``, unless given) by ``rows``."""
        record = self._record()
        if batch_id in record["batches"]:
            return
        stored, added = self.table(), self._write(rows)
        if stored is not None:
            named = self.spark.read.schema(rows.schema).parquet(f"{added['folder']}/rows") if ids is None else ids
            stored.select("incident_id").join(named.select("incident_id"), "incident_id", "left_semi").distinct().write.parquet(f"{added['folder']}/ids")
        record["batches"][batch_id] = {"folder": added["folder"], "place": len(record["batches"])}
        record = {"folders": [*record["folders"], added], "batches": record["batches"], "schema": rows.schema.jsonValue()}
        store.commit(self.spark, self.root, record)
        first, *later = [f["rows"] for f in record["folders"]]
        if len(later) >= MERGE_FOLDERS or sum(later) > MERGE_SHARE * first:
            store.commit(self.spark, self.root, record | {"folders": [self._write(self.table())]})
