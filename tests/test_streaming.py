"""Streaming jobs over landed incident files equal their batch counterparts."""

import os
import tempfile

from blockwatch import jobs
from blockwatch.operators.nearest import NearestConfig, StreetIndex
from blockwatch.operators.versions import current_incidents
from blockwatch.plans.enrich import SOURCE_COLUMNS
from blockwatch.plans.incident_rows import IncidentRows
from blockwatch.sources.scans import project_streets, read_table
from blockwatch.streaming import feeds
from pyspark.sql import functions as F

from helpers import assert_same_rows


def _landed(spark, base):
    """Write the incident rows as three files in updated_on order, as a feed would land them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incidents = read_table(spark, base, "incidents")
    for i, (lo, hi) in enumerate([("2000-01-01", "2018-01-01"), ("2018-01-01", "2022-01-01"), ("2022-01-01", "2100-01-01")]):
        part = incidents.where((F.col("updated_on") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("updated_on") < F.lit(hi).cast("timestamp_ntz")))
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i}"))
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for i in range(3):
        src = os.path.join(folder, f"batch-{i}")
        name = [n for n in os.listdir(src) if n.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(landing, f"incidents-{i}.parquet"))
    return landing


def test_stream_upsert_and_monthly_totals(spark, small):
    landing = _landed(spark, small)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = feeds.incident_stream(spark, landing, max_files_per_trigger=1)
    table = feeds.upsert_stream(stream, os.path.join(root, "upsert"))
    got = table.table().select("incident_id", "updated_on").toPandas()
    want = current_incidents(read_table(spark, small, "incidents")).select("incident_id", "updated_on").toPandas()
    assert_same_rows(got, want, ["incident_id", "updated_on"])
    # A second run over the same checkpoint finds nothing new and changes nothing.
    again = feeds.upsert_stream(feeds.incident_stream(spark, landing, 1), os.path.join(root, "upsert"))
    assert again.table().count() == len(want)

    index = StreetIndex.build(project_streets(read_table(spark, small, "streets")))
    monthly = feeds.monthly_total_stream(
        feeds.incident_stream(spark, landing, 1),
        os.path.join(root, "monthly"),
        read_table(spark, small, "streets"),
        read_table(spark, small, "communities"),
        index,
    ).toPandas()
    expected = jobs.monthly_total(spark, small).toPandas()
    assert_same_rows(monthly, expected, list(expected.columns))
    # Every batch shuffles, writes and merges this table, so it holds no more than the totals are derived from.
    state = IncidentRows(spark, os.path.join(root, "monthly", "state", "current_incidents"))
    assert set(state.table().columns) == {*SOURCE_COLUMNS, "old_month"}


def test_enrichment_stream_equals_the_enriched_table(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streets, communities = (read_table(spark, small, name) for name in ("streets", "communities"))
    # The search for street tables that don't fit in every task.
    index = StreetIndex.build(project_streets(streets), NearestConfig(shared_bytes=0, outline_edges=60, block_edges=40))
    got = feeds.enrichment_stream(feeds.incident_stream(spark, _landed(spark, small), 1), root, streets, communities, index)
    want = jobs.enriched_incidents(spark, small).select(*got.columns)
    assert_same_rows(got.toPandas(), want.toPandas(), got.columns, tol=1e-6)
    assert set(IncidentRows(spark, os.path.join(root, "current")).table().columns) == {*SOURCE_COLUMNS, "old_month"}


def test_a_folder_of_part_files_streams_like_one_file(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("incidents", "communities"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    for job in (jobs.streaming_incident_upsert, jobs.streaming_daily_counts):
        assert job(spark, base).count() == job(spark, small).count() > 0


def test_daily_counts_keep_their_day_in_any_time_zone(spark, small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    days = {}
    try:
        for name in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            days[name] = {r[0] for r in jobs.streaming_daily_counts(spark, small).select(F.col("day").cast("string")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days["UTC"] == days["America/Chicago"]
