"""Scans of the landed inputs.

Every scan reads with a declared schema (no inference).  Tables are addressed as ``{name}.parquet``
(a file or a folder of part files) under a base folder; CSV landings are read with the same schema, and
streets and boundaries also from GeoJSON (see :mod:`blockwatch.sources.geojson`).
Large tables are landed in one folder per calendar year, so that a scan of some years opens only theirs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import project_columns, project_geometry
from ..session import materialize
from . import geojson, schemas

YEAR_SLICE = "year_slice"
STREET_COLUMNS = ("trans_id", "pre_dir", "logiclf", "street_nam", "street_typ")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", slices: bool = False) -> DataFrame:
    """Read one input table with its declared schema; with ``slices``, also the year folder of each row, if any."""
    schema = schemas.SCHEMAS[name]
    if fmt == "parquet":
        rows = spark.read.schema(schema).parquet(table_path(base_dir, name))
        return rows if slices else rows.drop(YEAR_SLICE)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .csv(f"{base_dir.rstrip('/')}/{name}")
        )
    if fmt == "geojson":
        return geojson.read_layer(spark, f"{base_dir.rstrip('/')}/{name}.geojson", name)
    raise ValueError(f"unsupported format: {fmt}")


def _sliced(rows: DataFrame, time_col: str) -> DataFrame:
    """``rows`` of one table in one folder per calendar year of ``time_col``, named by ``YEAR_SLICE``.

    Deliveries that are landed this way already are read in place; others are written once.
    """
    if YEAR_SLICE in rows.columns:
        return rows
    return materialize(rows.withColumn(YEAR_SLICE, F.year(time_col)), "year-slices", partition_by=YEAR_SLICE)


def land_by_year(rows: DataFrame, time_col: str, path: str) -> None:
    """Add delivered rows to the table at ``path`` in one folder per calendar year, the form that scans prune."""
    rows.withColumn(YEAR_SLICE, F.year(time_col)).write.mode("append").partitionBy(YEAR_SLICE).parquet(path)


def _year_slices(df: DataFrame, time_col: str, start_year: int, end_year: int | None) -> DataFrame:
    """Union of one slice per calendar year, keeping duplicates; each slice reads only its own folder.

    When no end year is given it is the latest year present.
    """
    columns, c = [name for name in df.columns if name != YEAR_SLICE], F.col(time_col)
    wanted = c >= _jan_first(start_year)
    if end_year is not None:
        wanted = wanted & (c < _jan_first(end_year + 1))
    landed = _sliced(df.where(wanted), time_col)
    # Only folder names are read for the years; a table has a few dozen at most.
    years = sorted(r[0] for r in landed.select(YEAR_SLICE).distinct().collect() if r[0] is not None)
    slices = [landed.where(F.col(YEAR_SLICE) == y).select(columns) for y in years if y >= start_year and (end_year is None or y <= end_year)]
    return reduce(DataFrame.unionByName, slices) if slices else df.select(columns).limit(0)


def _jan_first(year: int):
    """Zone-less timestamp literal for January 1 of ``year`` (no session time zone involved)."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def incident_scan(
    spark: SparkSession,
    base_dir: str,
    start_year: int = 2014,
    end_year: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Incident rows dated ``start_year``-01-01 through ``end_year``-12-31, plus projected ``x``, ``y``.

    Every kept row is returned as often as it occurs, older versions included.
    """
    raw = read_table(spark, base_dir, "incidents", fmt, slices=True)
    kept = _year_slices(raw, "date", start_year, end_year)
    return project_columns(kept)


def arrest_scan(
    spark: SparkSession,
    base_dir: str,
    start_year: int = 2014,
    end_year: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Arrest rows with ``arrest_date`` in the year range, all columns unchanged, duplicates kept."""
    raw = read_table(spark, base_dir, "arrests", fmt, slices=True)
    return _year_slices(raw, "arrest_date", start_year, end_year)


def project_streets(streets: DataFrame) -> DataFrame:
    """``trans_id`` and the street geometry with every vertex projected to planar metres."""
    return streets.select("trans_id", project_geometry(F.col("geometry")).alias("geometry"))


def street_scan(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Street segments: the five attribute columns the jobs use and the projected geometry."""
    raw = read_table(spark, base_dir, "streets", fmt)
    return raw.select(*STREET_COLUMNS, project_geometry(F.col("geometry")).alias("geometry"))


BOUNDARY_KINDS = ("beat", "community_area")


def community_dimension(communities: DataFrame) -> DataFrame:
    """``community_area`` (integer code), ``community`` and ``comm_geom`` (GeoJSON text, unchanged)."""
    return communities.select(
        F.col("area_num_1").cast("double").cast("int").alias("community_area"),
        F.col("community"),
        F.col("geometry").alias("comm_geom"),
    )


def boundary_scan(spark: SparkSession, base_dir: str, kind: str = "beat", fmt: str = "parquet") -> DataFrame:
    """Police beats unchanged (``kind='beat'``) or the community dimension (``'community_area'``)."""
    if kind not in BOUNDARY_KINDS:
        raise ValueError(f"unknown boundary kind {kind!r}; expected one of {BOUNDARY_KINDS}")
    if kind == "beat":
        return read_table(spark, base_dir, "beats", fmt)
    return community_dimension(read_table(spark, base_dir, "communities", fmt))


def yearly_sample(incidents: DataFrame, n: int = 200) -> DataFrame:
    """Up to ``n`` incident rows per calendar year of ``date``, for quick trial runs.

    Written as ``row_number() <= n`` so Spark plans a partial per-task group limit before the
    shuffle: each task forwards at most ``n`` rows per year, never a whole year.  Rows are taken in
    a hashed order so the sample spreads over the year instead of taking its lowest ids.
    """
    from pyspark.sql import Window

    cols = incidents.columns
    w = Window.partitionBy(F.year("date")).orderBy(
        F.xxhash64(*cols), F.col("incident_id"), F.col("updated_on")
    )
    return (
        incidents.where(F.col("date").isNotNull())
        .withColumn("__bw_rn", F.row_number().over(w))
        .where(F.col("__bw_rn") <= n)
        .select(*cols)
    )
