"""States of incidents over time, and validation ahead of the enrichment."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blockwatch import jobs
from blockwatch.operators.versions import current_incidents
from blockwatch.plans.current_table import updated_on_batches
from blockwatch.plans.enrich import enriched_incidents
from blockwatch.plans.history import IncidentHistory
from blockwatch.sources import schemas, store
from blockwatch.sources.scans import read_table
from blockwatch.session import work_dir

from helpers import assert_same_rows


def incident(spark, rows):
    """Incidents made up for the test, from (id, updated_on, primary_type, latitude); other columns are null."""
    df = spark.createDataFrame(rows, "incident_id long, updated_on string, primary_type string, latitude double")
    df = df.withColumn("updated_on", F.col("updated_on").cast("timestamp_ntz"))
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.INCIDENTS.fields])


def test_a_late_version_splits_a_state(spark):
    history = IncidentHistory(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    nan = float("nan")
    history.apply(incident(spark, [(1, "2020-01-01", "A", nan), (1, "2020-03-01", "A", nan), (1, "2020-03-01", "A", nan), (2, "2020-01-05", "C", None)]), "first")
    states = lambda: sorted((r.incident_id, f"{r.valid_from:%m-%d}", r.valid_to and f"{r.valid_to:%m-%d}", r.primary_type) for r in history.table().collect())
    assert states() == [(1, "01-01", None, "A"), (2, "01-05", None, "C")]
    late = incident(spark, [(1, "2020-02-01", "B", nan)])
    history.apply(late, "late")
    history.apply(late, "late")
    assert states() == [(1, "01-01", "02-01", "A"), (1, "02-01", "03-01", "B"), (1, "03-01", None, "A"), (2, "01-05", None, "C")]
    assert sorted(r.primary_type for r in history.as_of("2020-02-01").collect()) == ["B", "C"]
    assert [r.primary_type for r in history.as_of("2020-01-04").collect()] == ["A"]
    assert IncidentHistory(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).table().count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_the_incidents_known_at_any_time(spark, data_dir, folder):
    incidents = read_table(spark, os.path.join(data_dir, folder), "incidents")
    history = IncidentHistory(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for batch_id, batch in reversed(updated_on_batches(incidents, ["2018-01-01", "2022-01-01"])):
        history.apply(batch, batch_id)
    for moment in ("2013-01-01", "2017-12-31 12:00:00", "2021-06-01", "2040-01-01"):
        want = current_incidents(incidents.where(F.col("updated_on") <= F.lit(moment).cast("timestamp_ntz"))).drop("updated_on")
        assert_same_rows(history.as_of(moment).select(*want.columns).toPandas(), want.toPandas(), want.columns)


def test_validation_writes_both_sides(spark, small):
    want = enriched_incidents(spark, small).select("incident_id", "trans_id", "distance").toPandas()
    reported = jobs.incident_validation(spark, small).toPandas()
    written = spark.read.parquet(store.current_folder(spark, f"{work_dir(spark)}/blockwatch/quarantined-incidents"))
    assert_same_rows(written.toPandas(), reported, ["incident_id", "updated_on", "reason"])
    assert not reported.duplicated(["incident_id", "updated_on"]).any() and len(reported) > 0
    # The enriched table now comes from the accepted rows, and is the same.
    assert_same_rows(enriched_incidents(spark, small).toPandas(), want, ["incident_id", "trans_id", "distance"])


def test_an_incident_does_not_fall_back_to_an_older_version(spark):
    from blockwatch.operators.quality import incident_validation

    places = spark.createDataFrame([(7, "ELM PARK")], "community_area int, community string")
    rows = incident(spark, [(1, "2020-01-01", "A", 41.8), (1, "2020-02-01", "A", None), (2, "2020-01-01", "A", 41.8), (3, "2020-01-01", "A", 41.8)])
    rows = rows.withColumns({"longitude": F.lit(-87.6), "community_area": F.when(F.col("incident_id") < 3, F.lit(7))})
    accepted, quarantined = incident_validation(rows, places)
    assert [r.incident_id for r in accepted.collect()] == [2]
    assert sorted((r.incident_id, r.reason) for r in quarantined.collect()) == [(1, "missing_point"), (3, "no_community")]
    # Only the failing rows are compared with each other: copies are dropped after the checks.
    plan = quarantined._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("Aggregate") < plan.find("Generate")
