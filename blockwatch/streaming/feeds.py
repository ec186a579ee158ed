"""Structured Streaming jobs over the incident feed.

The feed is read with ``readStream`` and the declared incident schema.  Stateful merges run in
``foreachBatch`` against versioned tables keyed by ``incident_id`` (see
:mod:`blockwatch.plans.current_table`): each micro-batch is applied under its streaming batch id,
so a batch replayed after a restart (same id, from the checkpoint) is skipped, and a batch stopped
before its commit is redone from the previous version.  Late rows for old months are merged like
any other row; nothing is dropped except in :func:`daily_counts`, which is the watermarked job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.nearest import StreetIndex
from ..plans.current_table import CurrentIncidentTable
from ..plans.enrich import SOURCE_COLUMNS, classified, enrich_current
from ..plans.incident_rows import IncidentRows
from ..plans.refresh import IncrementalMonthlyTotals
from ..sources import schemas
from ..sources.scans import community_dimension

ENRICHED_STREAM_COLUMNS = (
    "incident_id", "trans_id", "year_month", "primary_type", "is_violent", "gun_possession", "is_gun", "is_arrest", "community", "distance",
)


def incident_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The incidents at ``path`` as a stream: one file, or a folder in which files land."""
    reader = spark.readStream.schema(schemas.INCIDENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, _, name = path.rstrip("/").rpartition("/")
    # A pattern that matches just this name: a plain stream path must be a folder.
    return reader.parquet(f"{parent}/{{{name}}}")


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_stream(stream: DataFrame, root: str) -> CurrentIncidentTable:
    """Merge the feed into the current-incident table at ``root`` until the input is consumed."""
    table = CurrentIncidentTable(stream.sparkSession, f"{root}/table")
    _run(stream, f"{root}/checkpoint", lambda df, batch_id: table.apply(df, f"stream-{batch_id}"))
    return table


def monthly_total_stream(stream: DataFrame, root: str, streets: DataFrame, communities: DataFrame, index: StreetIndex) -> DataFrame:
    """Keep monthly totals current from the feed; later versions retract earlier ones."""
    job = IncrementalMonthlyTotals(stream.sparkSession, f"{root}/state", streets, communities, index)
    # Columns are chosen before the batches are made, because each batch is read in full.
    _run(stream.select(*SOURCE_COLUMNS), f"{root}/checkpoint", lambda df, batch_id: job.apply(df, f"stream-{batch_id}"))
    return job.monthly()


def enrichment_stream(stream: DataFrame, root: str, streets: DataFrame, communities: DataFrame, index: StreetIndex) -> DataFrame:
    """Classify, geocode and snap arriving incidents, replacing each changed incident's rows."""
    spark = stream.sparkSession
    current = CurrentIncidentTable(spark, f"{root}/current", SOURCE_COLUMNS)
    enriched = IncidentRows(spark, f"{root}/enriched")

    def handle(df: DataFrame, batch_id: int) -> None:
        changed = current.apply(df, f"stream-{batch_id}").changed
        fresh = enrich_current(classified(changed.drop("old_month")), streets, communities, index, columns=ENRICHED_STREAM_COLUMNS)
        enriched.replace(fresh, f"stream-{batch_id}", ids=changed)

    _run(stream.select(*SOURCE_COLUMNS), f"{root}/checkpoint", handle)
    return enriched.table()


def daily_counts(stream: DataFrame, communities: DataFrame, sink: str, checkpoint: str, lateness: str = "30 days") -> DataFrame:
    """Daily incidents per community by event time (``date``), with a watermark of ``lateness``.

    Each incident counts once (versions inside the watermark are deduplicated); rows whose day is
    older than the watermark when they arrive are dropped, and a day is written once the watermark
    passes it.  Returns the sink's rows.
    """
    dim = community_dimension(communities).select("community_area", "community")
    # Watermarks need a zoned timestamp, and windows are cut at midnight UTC.  So the zone-less ``date``
    # is taken as UTC here, and the start of its day is turned back below, whatever the session's zone.
    zone = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    counted = (
        stream.withColumn("__event", F.from_utc_timestamp(F.col("date").cast("timestamp"), zone))
        .withWatermark("__event", lateness)
        .dropDuplicatesWithinWatermark(["incident_id"])
        .join(F.broadcast(dim), "community_area", "inner")
        .groupBy(F.window("__event", "1 day").alias("__day"), "community")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .select(F.to_date(F.to_utc_timestamp(F.col("__day.start"), zone)).alias("day"), "community", "incidents")
    )
    query = (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(sink)
