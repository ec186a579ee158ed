"""Projection of longitude/latitude to UTM zone 16N (EPSG:26916) as Spark column expressions.

The transverse Mercator projection is evaluated with Krüger's series in the n-expansion form
given by Karney, "Transverse Mercator with an accuracy of a few nanometers" (J. Geodesy 85, 2011),
to fourth order, which is accurate to well under a millimetre inside a UTM zone.  Everything is a
native Spark expression, so the projection stays inside whole-stage code generation and can be used
both on top-level columns and inside ``F.transform`` lambdas over nested street geometry.

WGS84 and NAD83 are treated as the same datum; both use the GRS80-sized ellipsoid here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM zone 16N parameters of EPSG:26916.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
CENTRAL_MERIDIAN = -87.0
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING = 0.0

_f = 1.0 / INVERSE_FLATTENING
_n = _f / (2.0 - _f)
_ECC = math.sqrt(_f * (2.0 - _f))
_RECTIFYING_RADIUS = SEMI_MAJOR_AXIS / (1.0 + _n) * (1.0 + _n**2 / 4.0 + _n**4 / 64.0)
_ALPHA = (
    _n / 2.0 - 2.0 * _n**2 / 3.0 + 5.0 * _n**3 / 16.0 + 41.0 * _n**4 / 180.0,
    13.0 * _n**2 / 48.0 - 3.0 * _n**3 / 5.0 + 557.0 * _n**4 / 1440.0,
    61.0 * _n**3 / 240.0 - 103.0 * _n**4 / 140.0,
    49561.0 * _n**4 / 161280.0,
)


def _conformal(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Gauss-Schreiber coordinates (xi', eta') of a point given in degrees."""
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(CENTRAL_MERIDIAN))
    sin_phi = F.sin(phi)
    tau = F.sinh(F.atanh(sin_phi) - F.lit(_ECC) * F.atanh(F.lit(_ECC) * sin_phi))
    xi_p = F.atan2(tau, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + tau * tau))
    return xi_p, eta_p


def _series(xi_p: Column, eta_p: Column) -> tuple[Column, Column]:
    """Apply the Krüger series to (xi', eta') and scale to metres."""
    xi = xi_p
    eta = eta_p
    for j, alpha in enumerate(_ALPHA, start=1):
        k = 2.0 * j
        xi = xi + F.lit(alpha) * F.sin(F.lit(k) * xi_p) * F.cosh(F.lit(k) * eta_p)
        eta = eta + F.lit(alpha) * F.cos(F.lit(k) * xi_p) * F.sinh(F.lit(k) * eta_p)
    scale = F.lit(SCALE_FACTOR * _RECTIFYING_RADIUS)
    return F.lit(FALSE_EASTING) + scale * eta, F.lit(FALSE_NORTHING) + scale * xi


def _usable(lon: Column, lat: Column) -> Column:
    return lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)


def project_columns(df, lon: str = "longitude", lat: str = "latitude", x: str = "x", y: str = "y"):
    """Add projected ``x``/``y`` (metres) to ``df``; null where either input is null or NaN.

    The conformal coordinates are bound in their own projection first so the expression tree of
    the series stays small and each trigonometric term is evaluated once per row.  The series comes from
    a row generator, because filters on ``x`` and ``y`` are not pushed below one; below a plain projection
    each filter would evaluate the whole series again, once for every term that uses it.
    """
    ok = _usable(F.col(lon), F.col(lat))
    xi_p, eta_p = _conformal(F.col(lon), F.col(lat))
    tmp_xi, tmp_eta = "__bw_xi_p", "__bw_eta_p"
    staged = df.withColumns(
        {tmp_xi: F.when(ok, xi_p), tmp_eta: F.when(ok, eta_p)}
    )
    px, py = _series(F.col(tmp_xi), F.col(tmp_eta))
    kept = [c for c in df.columns if c not in (x, y)]
    return staged.select(*kept, F.stack(F.lit(1), px, py).alias(x, y))


def project_vertex(lon: Column, lat: Column) -> Column:
    """Projected ``struct<x, y>`` of one vertex; for use inside higher-order functions."""
    xi_p, eta_p = _conformal(lon, lat)
    px, py = _series(xi_p, eta_p)
    ok = _usable(lon, lat)
    return F.struct(F.when(ok, px).alias("x"), F.when(ok, py).alias("y"))


def project_geometry(geometry: Column) -> Column:
    """Project every vertex of ``array<array<struct<lon, lat>>>`` keeping parts and vertex order.

    The vertex is first mapped to its conformal coordinates and then through the series in a second
    ``transform``, so the generated code evaluates each term once per vertex.
    """

    def conformal(v: Column) -> Column:
        xi_p, eta_p = _conformal(v["lon"], v["lat"])
        ok = _usable(v["lon"], v["lat"])
        return F.struct(F.when(ok, xi_p).alias("xi"), F.when(ok, eta_p).alias("eta"))

    def finish(c: Column) -> Column:
        px, py = _series(c["xi"], c["eta"])
        return F.struct(px.alias("x"), py.alias("y"))

    return F.transform(geometry, lambda part: F.transform(F.transform(part, conformal), finish))
