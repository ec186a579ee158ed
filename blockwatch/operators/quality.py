"""Data-quality jobs: quarantine of unusable rows, geocoding quality, revisions and case matching.

Each job is one or two hash aggregations.  Incident-level reductions group by ``incident_id``
(near-unique, so the shuffle has no hot key); the final grains (year, month) are tiny, and their
partial aggregates collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import project_columns
from .arrest_links import left_join_case
from .geocode import has_point, is_bad_geocode
from .versions import current_incidents

REASONS = ("missing_point", "bad_geocode", "no_community")


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _with_known_community(rows: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """``rows`` with ``__known``: the recorded community code when it names a community, else null.

    Community codes are unique, so the left join never multiplies rows.
    """
    codes = communities_dim.select(F.col("community_area").alias("__known"))
    return rows.join(F.broadcast(codes), F.col("community_area") == F.col("__known"), "left")


def with_quarantine_reason(rows: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """``rows`` with ``x``, ``y`` and ``reason``: the first check that fails, null when usable.

    Checks in order: a missing point, the known bad geocode, a recorded community code that is
    null or matches no community.  The community dimension is a fixed list of areas (77 rows) and is
    broadcast.
    """
    located = project_columns(_with_known_community(rows, communities_dim))
    reason = (
        F.when(~has_point(), F.lit(REASONS[0]))
        .when(is_bad_geocode(), F.lit(REASONS[1]))
        .when(F.col("__known").isNull(), F.lit(REASONS[2]))
    )
    return located.withColumn("reason", reason).drop("__known")


def incident_validation(incidents: DataFrame, communities_dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Received rows as ``(accepted, quarantined)``.

    ``quarantined`` has ``incident_id``, ``updated_on`` and ``reason`` of every distinct row that fails a check.
    Rows equal in ``incident_id`` and ``updated_on`` are copies and fail alike, so only the failing rows are
    shuffled to drop copies.  ``accepted`` has the current incidents that pass, with every input column and the
    projected ``x`` and ``y``: an incident whose latest version fails is left out, and does not fall back to an
    older version.
    """
    quarantined = with_quarantine_reason(incidents, communities_dim).where(F.col("reason").isNotNull())
    accepted = with_quarantine_reason(current_incidents(incidents), communities_dim)
    return (
        accepted.where(F.col("reason").isNull()).select(*incidents.columns, "x", "y"),
        quarantined.select("incident_id", "updated_on", "reason").dropDuplicates(["incident_id", "updated_on"]),
    )


def geocode_quality(current: DataFrame, pairs: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """Yearly geocoding quality counts.

    ``current`` are current incidents; ``pairs`` the nearest-street rows (``incident_id``,
    ``trans_id``, ``distance``) of their valid points.  Pairs are reduced to one row per incident
    before joining, so tied incidents count once.
    """
    per_incident = pairs.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("__streets"), F.min("distance").alias("__nearest")
    )
    cols = current.select("incident_id", "date", "longitude", "latitude", "community_area")
    checked = project_columns(_with_known_community(cols, communities_dim)).join(per_incident, "incident_id", "left")
    matched = F.col("__streets").isNotNull()
    return (
        checked.groupBy(F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            _count_if(~has_point()).alias("missing_point"),
            _count_if(has_point() & is_bad_geocode()).alias("bad_geocode"),
            _count_if(matched).alias("matched"),
            _count_if(matched & (F.col("__nearest") > 100.0)).alias("over_100m"),
            _count_if(matched & (F.col("__nearest") > 400.0)).alias("over_400m"),
            _count_if(matched & (F.col("__streets") >= 2)).alias("tied"),
            _count_if(F.col("__known").isNull()).alias("no_community"),
        )
    )


def incident_revisions(incidents: DataFrame) -> DataFrame:
    """Per month of each incident's latest date: revised incidents, arrests added and reclassifications."""
    distinct_rows = incidents.dropDuplicates(["incident_id", "updated_on"])
    first = F.struct("arrest", "primary_type", "description")
    per_incident = distinct_rows.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("__versions"),
        F.min_by(first, F.col("updated_on")).alias("__first"),
        F.max_by(F.struct("date", "arrest", "primary_type", "description"), F.col("updated_on")).alias("__latest"),
        F.max(F.timestamp_diff("DAY", F.col("date"), F.col("updated_on"))).alias("__delay"),
    )
    arrest_added = ~F.coalesce(F.col("__first.arrest"), F.lit(False)) & F.coalesce(F.col("__latest.arrest"), F.lit(False))
    reclassified = ~F.col("__first.primary_type").eqNullSafe(F.col("__latest.primary_type")) | ~F.col(
        "__first.description"
    ).eqNullSafe(F.col("__latest.description"))
    return per_incident.groupBy(F.date_format("__latest.date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("incidents"),
        _count_if(F.col("__versions") >= 2).alias("revised"),
        _count_if(arrest_added).alias("arrest_added"),
        _count_if(reclassified).alias("reclassified"),
        F.max("__delay").cast("long").alias("max_delay_days"),
    )


def arrest_case_match(arrests: DataFrame, current: DataFrame) -> DataFrame:
    """Per year of arrest: arrest records, those without a case, matched and unmatched to incidents.

    Rows equal in ``cb_no`` are copies, so records are deduplicated on ``cb_no``.  Incident case
    numbers are reduced to distinct values first, so a case shared by several incidents cannot
    multiply an arrest.
    """
    records = arrests.dropDuplicates(["cb_no"]).select("cb_no", "case_number", "arrest_date")
    cases = current.where(F.col("case_number").isNotNull()).select("case_number").distinct().withColumn("__hit", F.lit(True))
    joined = left_join_case(records, cases)
    has_case = F.col("case_number").isNotNull()
    return joined.groupBy(F.year("arrest_date").alias("year")).agg(
        F.count(F.lit(1)).alias("arrest_records"),
        _count_if(~has_case).alias("without_case"),
        _count_if(has_case & F.col("__hit").isNotNull()).alias("matched"),
        _count_if(has_case & F.col("__hit").isNull()).alias("unmatched"),
    )
