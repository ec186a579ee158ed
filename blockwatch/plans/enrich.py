"""The enriched incident fact table: classified, geocoded, snapped to streets, community attached.

Lineage (one shuffle on the incident side, for the version reduction):

    incidents -> latest version -> offence flags, arrest indicators, calendar keys
              -> recorded community (broadcast 77-row dimension; unmatched dropped)
              -> valid projected point -> nearest streets (broadcast cell arrays)
              -> street attributes (size-checked broadcast)

The community join and the geocode filter run before the nearest-street search, so dropped rows
are never searched; the result equals joining afterwards.  The table is written once per run to the
shared work folder and every downstream summary reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import ARREST_INDICATORS, DEFAULT_RULES, FLAG_COLUMNS, OffenceRules
from ..operators.classify import add_arrest_indicators, add_offence_flags
from ..operators.geocode import with_valid_points
from ..operators.nearest import DEFAULT_CONFIG, NearestConfig, StreetIndex, nearest_streets
from ..operators.versions import current_incidents
from ..session import materialize
from ..sources.scans import community_dimension, project_streets, read_table

ENRICHED_COLUMNS = (
    ("incident_id", "trans_id", "case_number", "date", "year", "year_month", "month", "primary_type")
    + FLAG_COLUMNS
    + ("is_arrest",)
    + tuple(name for name, _ in ARREST_INDICATORS)
    + ("beat", "district", "ward", "community_area", "community", "x", "y")
    + ("pre_dir", "logiclf", "street_nam", "street_typ", "distance")
)

STREET_ATTRIBUTES = ("pre_dir", "logiclf", "street_nam", "street_typ")

# What the flags, indicators, calendar keys, community and point of an incident are derived from, and its version.
SOURCE_COLUMNS = (
    "incident_id", "updated_on", "date", "primary_type", "description", "arrest", "domestic", "community_area", "longitude", "latitude",
)


def add_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """``year``, ``month`` and ``year_month`` (``yyyy-MM``) of ``date``; replaces any recorded year."""
    return df.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "year_month": F.date_format(date, "yyyy-MM"),
        }
    )


def classified(rows: DataFrame, rules: OffenceRules = DEFAULT_RULES) -> DataFrame:
    """``rows`` with flags, indicators and calendar keys (no filter applied)."""
    return add_calendar(add_arrest_indicators(add_offence_flags(rows, rules)))


def classified_current(incidents: DataFrame, rules: OffenceRules = DEFAULT_RULES) -> DataFrame:
    """Current incidents with flags, indicators and calendar keys (no filter applied)."""
    return classified(current_incidents(incidents), rules)


def enrich_current(
    flagged: DataFrame,
    streets: DataFrame,
    communities: DataFrame,
    index: StreetIndex,
    ties: str = "all",
    located: bool = False,
    columns: tuple[str, ...] = ENRICHED_COLUMNS,
) -> DataFrame:
    """Enriched rows of already classified current incidents (see :func:`classified_current`).

    ``located`` rows have valid projected points, ``x`` and ``y``, already.  The result has the ``columns`` named.
    """
    dim = community_dimension(communities).select("community_area", "community")
    # The community dimension is a fixed list of areas (77 rows), so it is always broadcast.
    with_comm = flagged.join(F.broadcast(dim), "community_area", "inner")
    points = with_comm if located else with_valid_points(with_comm)
    found = ("trans_id", "distance") + STREET_ATTRIBUTES
    keep = dict.fromkeys(("incident_id", "x", "y") + tuple(c for c in columns if c not in found))
    described = [c for c in STREET_ATTRIBUTES if c in columns]
    attributes = streets.select("trans_id", *described) if described else None
    snapped = nearest_streets(points.select(*keep), index, "incident_id", ties, attributes=attributes, carry=not described)
    return snapped.select(*columns)


def build_enriched(
    incidents: DataFrame,
    streets: DataFrame,
    communities: DataFrame,
    rules: OffenceRules = DEFAULT_RULES,
    config: NearestConfig = DEFAULT_CONFIG,
    ties: str = "all",
    index: StreetIndex | None = None,
) -> DataFrame:
    """Lazy plan of the enriched table from raw incidents, raw streets and raw communities."""
    index = index or StreetIndex.build(project_streets(streets), config)
    return enrich_current(classified_current(incidents, rules), streets, communities, index, ties)


_INDEXES: dict[tuple[str, str], StreetIndex] = {}


def street_index(spark: SparkSession, base_dir: str) -> StreetIndex:
    """The street index for the streets under ``base_dir``, built once per session."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    index = _INDEXES.get(key)
    if index is None:
        index = StreetIndex.build(project_streets(read_table(spark, base_dir, "streets")))
        _INDEXES[key] = index
    return index


def build_enriched_from(spark: SparkSession, base_dir: str, **kwargs) -> DataFrame:
    return build_enriched(
        read_table(spark, base_dir, "incidents"),
        read_table(spark, base_dir, "streets"),
        read_table(spark, base_dir, "communities"),
        index=street_index(spark, base_dir),
        **kwargs,
    )


_STORE: dict[tuple[str, str], DataFrame] = {}


def enriched_incidents(spark: SparkSession, base_dir: str, rebuild: bool = False) -> DataFrame:
    """The enriched table for the inputs under ``base_dir``, built and written once per session.

    ``rebuild`` reads all inputs anew, for runs that must see rows landed since; later reads of the
    session then get the new table.
    """
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    if rebuild:
        _STORE.pop(key, None)
        if (index := _INDEXES.pop(key, None)) is not None:
            index.release()
    table = _STORE.get(key)
    if table is None:
        table = materialize(build_enriched_from(spark, base_dir), "enriched")
        _STORE[key] = table
    return table


def enrich_accepted(spark: SparkSession, base_dir: str, accepted: DataFrame) -> DataFrame:
    """Enrich current incidents that have passed validation, and make them the enriched table of ``base_dir``."""
    streets, communities = (read_table(spark, base_dir, name) for name in ("streets", "communities"))
    rows = enrich_current(classified(accepted), streets, communities, street_index(spark, base_dir), located=True)
    table = _STORE[(spark.sparkContext.applicationId, base_dir.rstrip("/"))] = materialize(rows, "enriched")
    return table


def forget_enriched() -> None:
    """Drop the per-session references (the written files stay in the work folder)."""
    _STORE.clear()
    for index in _INDEXES.values():
        index.release()
    _INDEXES.clear()
