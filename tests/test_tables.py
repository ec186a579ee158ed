"""Upsert, incremental refresh and CSV publishing: batch order, replays and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blockwatch import jobs
from blockwatch.operators.versions import current_incidents
from blockwatch.plans.current_table import CurrentIncidentTable, updated_on_batches
from blockwatch.plans.incident_rows import IncidentRows
from blockwatch.plans.refresh import PUBLISHED, full_refresh, incremental_refresh
from blockwatch.sources import publish, store
from blockwatch.sources.scans import read_table

from helpers import assert_same_rows


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upsert_any_order_and_replay(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    incidents = read_table(spark, base, "incidents")
    table = CurrentIncidentTable(spark, os.path.join(_scratch(), "current"))
    batches = updated_on_batches(incidents, ["2017-01-01", "2020-01-01", "2023-01-01"])
    for batch_id, batch in reversed(batches):
        table.apply(batch, batch_id)
    # Replaying a batch id is a no-op; the same rows under a new id change nothing either.
    assert not table.apply(batches[0][1], batches[0][0]).applied
    table.apply(batches[1][1], "replayed-rows")
    got = table.table().select("incident_id", "updated_on").toPandas()
    want = current_incidents(incidents).select("incident_id", "updated_on").toPandas()
    assert got["incident_id"].is_unique
    assert_same_rows(got, want, ["incident_id", "updated_on"])


def test_small_batches_rewrite_nothing_until_they_add_up(spark):
    rows = IncidentRows(spark, os.path.join(_scratch(), "rows"), partition_by="month")
    frame = lambda values: spark.createDataFrame(values, "incident_id long, street int, month string")
    rows.replace(frame([(i, s, f"2020-0{1 + i % 3}") for i in range(100) for s in (1, 2)]), "first")
    written = set(store.list_names(spark, rows.root))
    rows.replace(frame([(1, 9, "2021-01")]), "second", ids=frame([(1, 0, ""), (2, 0, "")]))  # incident 2 has no row any more
    rows.replace(frame([(1, 9, "2021-01")]), "second")
    rows.replace(frame([(200, 5, "2021-01")]), "third")
    assert len(set(store.list_names(spark, rows.root)) - written) == 2
    # Only ids that have stored rows are named, so that reading the table needs no shuffle of its rows.
    folders = [f["folder"] for f in store.latest_commit(spark, rows.root)["folders"]]
    assert [spark.read.schema("incident_id long").parquet(f"{f}/ids").count() for f in folders[1:]] == [2, 0]
    want = [(1, 9), (200, 5), *((i, s) for i in range(100) for s in (1, 2) if i not in (1, 2))]
    found = lambda: sorted((r.incident_id, r.street) for r in rows.table().collect())
    assert found() == sorted(want) and rows.applied_batches() == ["first", "second", "third"]
    rows.replace(frame([(i, 7, "2021-02") for i in range(300, 500)]), "large")
    assert len(store.latest_commit(spark, rows.root)["folders"]) == 1  # merged
    assert found() == sorted(want + [(i, 7) for i in range(300, 500)])
    assert [r.incident_id for r in rows.batch("third").collect()] == [200]


def test_incremental_refresh_equals_full_recompute(spark, small):
    root = os.path.join(_scratch(), "incremental")
    got = incremental_refresh(spark, small, ["2016-01-01", "2019-06-01", "2023-01-01"], root=root).toPandas()
    want = jobs.monthly_total(spark, small).toPandas()
    assert_same_rows(got, want, list(want.columns))
    # A restarted run over the same state skips the folded batches and changes nothing.
    again = incremental_refresh(spark, small, ["2016-01-01", "2019-06-01", "2023-01-01"], root=root).toPandas()
    assert_same_rows(again, want, list(want.columns))
    # Each batch writes and merges this table, so it holds no more than the totals read.
    assert set(IncidentRows(spark, f"{root}/enriched").table().columns) == {"incident_id", "year", "year_month", "is_violent", "gun_possession", "violent_arrests", "gun_arrests"}


def test_stopped_refresh_finishes_months_that_incidents_have_left(spark, small, monkeypatch):
    # Every violent incident of 2019 moves to another month in a second batch, whose totals are not written at first.
    base, root = _scratch(), os.path.join(_scratch(), "incremental")
    for name in ("streets", "communities"):
        read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    incidents = current_incidents(read_table(spark, small, "incidents")).where(F.year("date") == 2019)
    moved = incidents.withColumns({"date": F.expr("date + INTERVAL 40 DAYS"), "updated_on": F.lit("2030-01-01").cast("timestamp_ntz")})
    incidents.unionByName(moved.where("primary_type = 'ROBBERY'")).write.parquet(f"{base}/incidents.parquet")

    write = store.write_version

    def stop_at_second(df, folder, **kwargs):
        if len(kwargs.get("extra", {}).get("batches", [])) == 2:
            raise InterruptedError
        return write(df, folder, **kwargs)

    monkeypatch.setattr(store, "write_version", stop_at_second)
    with pytest.raises(InterruptedError):
        incremental_refresh(spark, base, ["2029-01-01"], root=root)
    monkeypatch.undo()
    got = incremental_refresh(spark, base, ["2029-01-01"], root=root).toPandas()
    want = jobs.monthly_total(spark, base).toPandas()
    assert_same_rows(got, want, list(want.columns))


def test_published_csv_reads_back(spark, small):
    out = os.path.join(_scratch(), "published")
    monthly = jobs.monthly_total(spark, small)
    publish.write_csv(monthly, out, "monthly_total", ["year_month"], {"year_month": "year-month"})
    publish.write_csv(monthly, out, "monthly_total", ["year_month"], {"year_month": "year-month"})
    folder = publish.published_folder(spark, out, "monthly_total")
    text = spark.read.text(folder).collect()
    assert text[0]["value"].startswith("year-month,year,total_violent_count")
    back = publish.read_published(spark, out, "monthly_total", monthly.withColumnRenamed("year_month", "year-month").schema)
    assert back.count() == monthly.count()
    months = [r[0] for r in back.collect()]
    assert months == sorted(months)


def test_full_refresh_sees_rows_landed_since_the_last_one(spark, small):
    base, out = _scratch(), os.path.join(_scratch(), "published")
    for name in ("streets", "communities"):
        read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    incidents = read_table(spark, small, "incidents")
    totals = []
    for early in (True, False):
        incidents.where((F.year("date") < 2020) == F.lit(early)).write.mode("append").parquet(f"{base}/incidents.parquet")
        totals.append(full_refresh(spark, base, out).agg(F.sum("total_violent_count")).first()[0])
        # Readers of the fixed table names see the new set, as typed columns and without knowing its folder.
        assert spark.table("yearly_total").agg(F.sum("total_violent_count")).first()[0] == totals[-1]
        assert spark.table("monthly_total").agg(F.sum("total_violent_count")).first()[0] == totals[-1]
    assert totals[0] < totals[1] == jobs.yearly_total(spark, small).agg(F.sum("total_violent_count")).first()[0]
    record = store.latest_commit(spark, out)
    assert record["seq"] == 2 and set(record["outputs"]) == set(PUBLISHED)
    assert all(spark.catalog.tableExists(name) for name in PUBLISHED)


def test_full_refresh_renews_the_arrest_links(spark, small):
    base = _scratch()
    for name in ("incidents", "streets", "communities"):
        read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    arrests = read_table(spark, small, "arrests")
    for early in (True, False):
        arrests.where((F.year("arrest_date") < 2020) == F.lit(early)).write.mode("append").parquet(f"{base}/arrests.parquet")
        jobs.full_refresh(spark, base)
        linked = jobs.arrest_link(spark, base).count()
        assert (linked < jobs.arrest_link(spark, small).count()) == early
