"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The folder holds ``incidents``, ``arrests``, ``streets``, ``communities`` and ``beats`` as
``{name}.parquet``.  Jobs built on the enriched fact table share one written copy of it per session
(see :mod:`blockwatch.plans.enrich`); everything else is a lazy plan over the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (
    arrest_links,
    arrest_model,
    blocks,
    boundaries,
    classify,
    clearance,
    clusters,
    coverage,
    geocode,
    headlines,
    near_repeats,
    profiles,
    quality,
    reporting,
    sketches,
    summaries,
    trends,
)
from .operators.nearest import nearest_street_pairs
from .operators.versions import current_incidents
from .plans.enrich import classified, enrich_accepted, enrich_current, street_index
from .plans.enrich import enriched_incidents as _enriched
from .plans import refresh
from .plans.current_table import CurrentIncidentTable, updated_on_batches
from .plans.history import IncidentHistory
from .session import join_dimension, materialize, work_dir
from .sources import store
from .streaming import feeds
from .sources import scans

# ----------------------------------------------------------------------------------------- helpers


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_incidents(scans.read_table(spark, base_dir, "incidents"))


def _streets(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.read_table(spark, base_dir, "streets")


def _communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.community_dimension(scans.read_table(spark, base_dir, "communities"))


def _monthly(spark: SparkSession, base_dir: str, basis: str = "any_gun", by=None) -> DataFrame:
    return trends.period_totals(_enriched(spark, base_dir), by=by, period="month", gun_arrest_basis=basis)


def _yearly(spark: SparkSession, base_dir: str, basis: str = "any_gun", by=None) -> DataFrame:
    return trends.years_from_months(_monthly(spark, base_dir, basis, by), by=by)


# ---------------------------------------------------------------------------------------- scans


def incident_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.incident_scan(spark, base_dir)


def arrest_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.arrest_scan(spark, base_dir)


def street_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.street_scan(spark, base_dir)


def boundary_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.boundary_scan(spark, base_dir, "community_area")


def yearly_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.yearly_sample(scans.read_table(spark, base_dir, "incidents"), 200)


# ------------------------------------------------------------------------------ classification


def offense_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.offense_flags(_current(spark, base_dir))


def cannabis_relabel(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.cannabis_relabel(_current(spark, base_dir))


def arrest_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.arrest_indicators(_current(spark, base_dir))


# -------------------------------------------------------------------------------------- geometry


def project_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode.project_points(_current(spark, base_dir))


def project_streets(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.project_streets(_streets(spark, base_dir))


def valid_geocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode.valid_geocodes(_current(spark, base_dir))


def nearest_street(spark: SparkSession, base_dir: str) -> DataFrame:
    points = geocode.valid_geocodes(_current(spark, base_dir))
    return nearest_street_pairs(points, street_index(spark, base_dir), ties="all")


def nearest_street_single(spark: SparkSession, base_dir: str) -> DataFrame:
    points = geocode.valid_geocodes(_current(spark, base_dir))
    return nearest_street_pairs(points, street_index(spark, base_dir), ties="first")


def block_geocoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks.block_geocoding(_current(spark, base_dir), _streets(spark, base_dir))


def community_join(spark: SparkSession, base_dir: str) -> DataFrame:
    current = _current(spark, base_dir).select("incident_id", "community_area")
    return join_dimension(current, _communities(spark, base_dir), "community_area", "inner").select(
        "incident_id", "community_area", "community", "comm_geom"
    )


def enriched_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enriched(spark, base_dir)


# ----------------------------------------------------------------------------- street summaries


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.segment_summary(_enriched(spark, base_dir), _streets(spark, base_dir), _communities(spark, base_dir))


def segment_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.segment_monthly(_enriched(spark, base_dir), _streets(spark, base_dir), _communities(spark, base_dir))


def monthly_street_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.monthly_street_counts(summaries.segment_monthly_counts(_enriched(spark, base_dir)))


def yearly_street_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.yearly_street_counts(summaries.segment_monthly_counts(_enriched(spark, base_dir)))


def top_violent_streets(spark: SparkSession, base_dir: str) -> DataFrame:
    yearly = summaries.yearly_street_counts(summaries.segment_monthly_counts(_enriched(spark, base_dir)))
    return summaries.top_violent_streets(yearly, _streets(spark, base_dir), k=10)


def street_hotspot_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.hotspot_persistence(top_violent_streets(spark, base_dir))


def community_street_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.community_street_summary(_enriched(spark, base_dir), _communities(spark, base_dir))


def community_street_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.community_street_coverage(community_street_summary(spark, base_dir), _streets(spark, base_dir), _communities(spark, base_dir))


def neighborhood_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.neighborhood_summary(_enriched(spark, base_dir), _communities(spark, base_dir))


# ------------------------------------------------------------------------------ citywide trends


def monthly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monthly(spark, base_dir)


def yearly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _yearly(spark, base_dir)


def monthly_total_possession_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monthly(spark, base_dir, "possession")


def yearly_total_possession_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _yearly(spark, base_dir, "possession")


def yearly_arrest_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.yearly_arrest_ratio(_monthly(spark, base_dir))


def three_year_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.three_year_averages(trends.yearly_arrest_ratio(_monthly(spark, base_dir)))


def violent_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.month_pivot(_monthly(spark, base_dir), "total_violent_count")


def gun_possession_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.month_pivot(_monthly(spark, base_dir), "total_gun_poss_count")


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.year_over_year(_monthly(spark, base_dir))


# ------------------------------------------------------------------------------------ headlines


def latest_complete_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return headlines.latest_complete_year(_yearly(spark, base_dir))


def arrest_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return headlines.arrest_gap(_yearly(spark, base_dir))


def monthly_arrest_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = _monthly(spark, base_dir)
    return headlines.monthly_arrest_ratio(monthly, trends.years_from_months(monthly))


def monthly_rate_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = _monthly(spark, base_dir)
    return headlines.monthly_rate_drop(monthly, trends.years_from_months(monthly), "2014-01")


def yearly_rate_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    return headlines.yearly_rate_drop(_yearly(spark, base_dir), 2014)


def violent_rate_drop_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return clearance.violent_rate_drop_parts(_enriched(spark, base_dir), _yearly(spark, base_dir), 2014)


def captions(spark: SparkSession, base_dir: str) -> DataFrame:
    # Six figures read the monthly totals, so these are written once.
    monthly = materialize(_monthly(spark, base_dir), "caption-months")
    yearly = trends.years_from_months(monthly)
    return headlines.captions(
        headlines.arrest_gap(yearly),
        headlines.monthly_rate_drop(monthly, yearly, "2014-01"),
        headlines.yearly_rate_drop(yearly, 2014),
    )


# ---------------------------------------------------------------------------- per-key trends

_C = ["community"]


def community_monthly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monthly(spark, base_dir, by=_C)


def community_yearly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _yearly(spark, base_dir, by=_C)


def district_yearly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_totals(_enriched(spark, base_dir), by=["district"], period="year")


def beat_yearly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_totals(_enriched(spark, base_dir), by=["beat"], period="year")


def beat_monthly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monthly(spark, base_dir, by=["beat"])


def ward_yearly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.period_totals(_enriched(spark, base_dir), by=["ward"], period="year")


def community_three_year_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.three_year_averages(trends.yearly_arrest_ratio(_monthly(spark, base_dir, by=_C), by=_C), by=_C)


def community_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.year_over_year(_monthly(spark, base_dir, by=_C), by=_C, with_names=False)


def community_violent_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.month_pivot(_monthly(spark, base_dir, by=_C), "total_violent_count", by=_C)


def community_gun_possession_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.month_pivot(_monthly(spark, base_dir, by=_C), "total_gun_poss_count", by=_C)


def community_arrest_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return headlines.arrest_gap(_yearly(spark, base_dir, by=_C), by=_C)


def community_rate_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    return headlines.yearly_rate_drop(_yearly(spark, base_dir, by=_C), 2014, by=_C)


def community_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.rank_by_violent_rate(_yearly(spark, base_dir, by=_C), "community")


# ------------------------------------------------------------------------------ data quality


def incident_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the unusable incident rows with their reasons to a table of their own, and enrich the accepted ones."""
    accepted, quarantined = quality.incident_validation(scans.read_table(spark, base_dir, "incidents"), _communities(spark, base_dir))
    written = store.write_version(quarantined, f"{work_dir(spark)}/blockwatch/quarantined-incidents")
    enrich_accepted(spark, base_dir, accepted)
    return spark.read.schema(quarantined.schema).parquet(written["folder"])


def geocode_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    current = _current(spark, base_dir)
    pairs = nearest_street_pairs(geocode.valid_geocodes(current), street_index(spark, base_dir), ties="all")
    return quality.geocode_quality(current, pairs, _communities(spark, base_dir))


def incident_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.incident_revisions(scans.read_table(spark, base_dir, "incidents"))


def arrest_case_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.arrest_case_match(scans.read_table(spark, base_dir, "arrests"), _current(spark, base_dir))


def revision_effect_on_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals as first reported just after each month, against the current ones.

    Both reports come from one street search over the incident versions that either of them has.
    """
    columns = refresh.TOTALLED_COLUMNS + ("in_first", "in_current")
    versions = classified(reporting.reported_versions(scans.read_table(spark, base_dir, "incidents")))
    # Written before the search, and then as both totals read the result.
    versions = materialize(versions.select(*columns, "community_area", "longitude", "latitude"), "reported-versions")
    communities = scans.read_table(spark, base_dir, "communities")
    rows = enrich_current(versions, _streets(spark, base_dir), communities, street_index(spark, base_dir), columns=columns)
    rows = materialize(rows.drop("incident_id"), "reported-rows")
    return reporting.compare_totals(*[trends.period_totals(rows.where(side)) for side in ("in_first", "in_current")])


def late_report_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting.late_report_projection(scans.read_table(spark, base_dir, "incidents"))


# ----------------------------------------------------------------------------- arrests and cases

_LINKS: dict[tuple[str, str], DataFrame] = {}


def _links_key(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, base_dir.rstrip("/")


def _arrest_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of arrests with their incidents, written once for all arrest summaries until the next full refresh."""
    key = _links_key(spark, base_dir)
    if key not in _LINKS:
        arrests = scans.read_table(spark, base_dir, "arrests")
        _LINKS[key] = materialize(arrest_links.arrest_links(arrests, _flagged(spark, base_dir), _communities(spark, base_dir)), "arrest-links")
    return _LINKS[key]


def arrest_link(spark: SparkSession, base_dir: str) -> DataFrame:
    return _arrest_links(spark, base_dir).select(*arrest_links.LINK_COLUMNS)


def arrest_lag_by_offence(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_links.lag_by_offence(_arrest_links(spark, base_dir))


def charge_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_links.charge_severity(_arrest_links(spark, base_dir))


def clearance_by_follow_up(spark: SparkSession, base_dir: str) -> DataFrame:
    return clearance.clearance_by_follow_up(_flagged(spark, base_dir), scans.read_table(spark, base_dir, "arrests"))


# ---------------------------------------------------------------------------- offence profiles


def _flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.add_offence_flags(_current(spark, base_dir))


def _flagged_with_community(spark: SparkSession, base_dir: str) -> DataFrame:
    dim = _communities(spark, base_dir).select("community_area", "community")
    # The community dimension is a fixed list of areas (77 rows).
    return _flagged(spark, base_dir).join(F.broadcast(dim), "community_area", "inner")


def offense_category_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.offense_category_monthly(_flagged(spark, base_dir))


def primary_type_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.primary_type_yearly(_flagged(spark, base_dir))


def domestic_violence_by_community(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.domestic_violence_by_community(_flagged_with_community(spark, base_dir))


def enforcement_share_by_community(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.enforcement_share_by_community(_flagged_with_community(spark, base_dir))


# ------------------------------------------------------------------------------- boundaries


def point_in_community(spark: SparkSession, base_dir: str) -> DataFrame:
    areas = scans.read_table(spark, base_dir, "communities")
    return boundaries.point_in_areas(_current(spark, base_dir), areas, "area_num_1", "community_area", ("recorded_area", "located_area"))


def point_in_beat(spark: SparkSession, base_dir: str) -> DataFrame:
    areas = scans.read_table(spark, base_dir, "beats")
    return boundaries.point_in_areas(_current(spark, base_dir), areas, "beat_num", "beat", ("recorded_beat", "located_beat"))


# ------------------------------------------------------------------------------- sketches


def approx_distinct_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.distinct_cases_per_month(_current(spark, base_dir))


def approx_streets_per_community(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.streets_per_community(_enriched(spark, base_dir))


def approx_snap_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.snap_distance_quantiles(_enriched(spark, base_dir))


# ------------------------------------------------------------------------- refresh and upsert


def incident_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the incident rows in three ``updated_on`` batches to a fresh current-incident table."""
    root = store.new_data_folder(f"{work_dir(spark)}/blockwatch", "current-incidents")
    table = CurrentIncidentTable(spark, root)
    for batch_id, batch in updated_on_batches(scans.read_table(spark, base_dir, "incidents"), ["2018-01-01", "2022-01-01"]):
        table.apply(batch, batch_id)
    return table.table()


def incident_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every state of each incident, with its period, as a table for reads as of any moment."""
    history = IncidentHistory(spark, store.new_data_folder(f"{work_dir(spark)}/blockwatch", "incident-history"))
    history.apply(scans.read_table(spark, base_dir, "incidents"), "landed")
    return history.table()


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    _LINKS.pop(_links_key(spark, base_dir), None)
    return refresh.full_refresh(spark, base_dir)


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.csv_export(spark, base_dir)


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.incremental_refresh(spark, base_dir)


# -------------------------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, label: str) -> str:
    return store.new_data_folder(f"{work_dir(spark)}/blockwatch", label)


def streaming_incident_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = feeds.incident_stream(spark, f"{base_dir}/incidents.parquet")
    return feeds.upsert_stream(stream, _stream_root(spark, "stream-upsert")).table()


def streaming_monthly_total(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = feeds.incident_stream(spark, f"{base_dir}/incidents.parquet")
    return feeds.monthly_total_stream(
        stream,
        _stream_root(spark, "stream-monthly"),
        _streets(spark, base_dir),
        scans.read_table(spark, base_dir, "communities"),
        street_index(spark, base_dir),
    )


def streaming_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = feeds.incident_stream(spark, f"{base_dir}/incidents.parquet")
    return feeds.enrichment_stream(
        stream,
        _stream_root(spark, "stream-enrich"),
        _streets(spark, base_dir),
        scans.read_table(spark, base_dir, "communities"),
        street_index(spark, base_dir),
    )


def streaming_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = feeds.incident_stream(spark, f"{base_dir}/incidents.parquet")
    root = _stream_root(spark, "stream-daily")
    return feeds.daily_counts(stream, scans.read_table(spark, base_dir, "communities"), f"{root}/out", f"{root}/checkpoint")


# ------------------------------------------------------------------------------- hot spots


def violent_hotspot_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    current = _current(spark, base_dir)
    flagged = classify.add_offence_flags(current).where(F.col("is_violent") == 1)
    points = geocode.with_valid_points(flagged).select(F.year("date").alias("year"), "incident_id", "x", "y")
    return clusters.chained_clusters(points, eps=50.0, min_size=20)


def violent_near_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each violent incident is followed by others within 200 m and two weeks."""
    flagged = classify.add_offence_flags(_current(spark, base_dir)).where(F.col("is_violent") == 1)
    return near_repeats.near_repeats(geocode.with_valid_points(flagged), radius=200.0, days=14)


def arrest_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_model.arrest_probabilities(_current(spark, base_dir), cutoff="2025-01-01")


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession", "annotations")]
