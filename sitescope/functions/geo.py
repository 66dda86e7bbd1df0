"""WGS84 <-> Swiss LV95 (EPSG:2056) conversion as native Spark expressions.

Spark has no coordinate-transform function, so the published rigorous
swisstopo method is written out with built-in math functions:

forward: WGS84 geodetic -> geocentric -> datum shift to CH1903 -> Bessel 1841
geodetic -> Gauss sphere -> oblique cylinder (origin 2,600,000 / 1,200,000);
inverse: the same steps backwards.

The steps are added as intermediate columns so that each expression stays
small and whole-stage codegen compiles it; no Python UDF is involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ellipsoids (semi-major axis in metres, first eccentricity squared).
WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014
BESSEL_A = 6377397.155
BESSEL_E2 = 0.006674372230614
# Geocentric datum shift CH1903 -> WGS84 in metres (subtract for WGS84 -> CH1903).
SHIFT_X, SHIFT_Y, SHIFT_Z = 674.374, 15.056, 405.346
# Projection centre (old observatory of Bern) and false easting / northing of LV95.
PHI0_DEG = 46.0 + 57.0 / 60.0 + 8.66 / 3600.0
LAMBDA0_DEG = 7.0 + 26.0 / 60.0 + 22.50 / 3600.0
FALSE_EASTING = 2600000.0
FALSE_NORTHING = 1200000.0

_E = math.sqrt(BESSEL_E2)
_PHI0 = math.radians(PHI0_DEG)
_LAMBDA0 = math.radians(LAMBDA0_DEG)
_R = BESSEL_A * math.sqrt(1.0 - BESSEL_E2) / (1.0 - BESSEL_E2 * math.sin(_PHI0) ** 2)
_ALPHA = math.sqrt(1.0 + BESSEL_E2 / (1.0 - BESSEL_E2) * math.cos(_PHI0) ** 4)
_B0 = math.asin(math.sin(_PHI0) / _ALPHA)
_K = (math.log(math.tan(math.pi / 4.0 + _B0 / 2.0))
      - _ALPHA * math.log(math.tan(math.pi / 4.0 + _PHI0 / 2.0))
      + _ALPHA * _E / 2.0 * math.log((1.0 + _E * math.sin(_PHI0)) / (1.0 - _E * math.sin(_PHI0))))


def _geodetic_to_geocentric(lat: Column, lon: Column, a: float, e2: float):
    n = F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * F.sin(lat) * F.sin(lat))
    return (n * F.cos(lat) * F.cos(lon), n * F.cos(lat) * F.sin(lon),
            n * F.lit(1.0 - e2) * F.sin(lat))


def _geocentric_to_geodetic(x: Column, y: Column, z: Column, a: float, e2: float):
    """Bowring's closed form; sub-millimetre for points near the surface."""
    b = a * math.sqrt(1.0 - e2)
    ep2 = (a * a - b * b) / (b * b)
    p = F.sqrt(x * x + y * y)
    theta = F.atan2(z * F.lit(a), p * F.lit(b))
    lat = F.atan2(z + F.lit(ep2 * b) * F.pow(F.sin(theta), 3),
                  p - F.lit(e2 * a) * F.pow(F.cos(theta), 3))
    lon = F.atan2(y, x)
    return lat, lon


def _stage(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def add_lv95(df: DataFrame, lon_col: str, lat_col: str, x_col: str = "x_lv95",
             y_col: str = "y_lv95") -> DataFrame:
    """Add LV95 easting/northing columns for WGS84 degree columns.

    Both outputs are NULL when either input is NULL, NaN or infinite.
    """
    p = "__lv95_"
    lon, lat = F.col(lon_col), F.col(lat_col)
    ok = (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
          & (F.abs(lon) != F.lit(float("inf"))) & (F.abs(lat) != F.lit(float("inf"))))
    df = _stage(df, {p + "ok": ok,
                     p + "phi": F.radians(lat), p + "lam": F.radians(lon)})
    gx, gy, gz = _geodetic_to_geocentric(F.col(p + "phi"), F.col(p + "lam"), WGS84_A, WGS84_E2)
    df = _stage(df, {p + "X": gx - F.lit(SHIFT_X), p + "Y": gy - F.lit(SHIFT_Y),
                     p + "Z": gz - F.lit(SHIFT_Z)})
    bphi, blam = _geocentric_to_geodetic(F.col(p + "X"), F.col(p + "Y"), F.col(p + "Z"),
                                         BESSEL_A, BESSEL_E2)
    df = _stage(df, {p + "bphi": bphi, p + "blam": blam})
    phi, lam = F.col(p + "bphi"), F.col(p + "blam")
    es = F.lit(_E) * F.sin(phi)
    s = (F.lit(_ALPHA) * F.log(F.tan(F.lit(math.pi / 4.0) + phi / 2.0))
         - F.lit(_ALPHA * _E / 2.0) * F.log((F.lit(1.0) + es) / (F.lit(1.0) - es)) + F.lit(_K))
    df = _stage(df, {p + "b": F.lit(2.0) * (F.atan(F.exp(s)) - F.lit(math.pi / 4.0)),
                     p + "l": F.lit(_ALPHA) * (lam - F.lit(_LAMBDA0))})
    b, l_ = F.col(p + "b"), F.col(p + "l")
    lbar = F.atan2(F.sin(l_), F.lit(math.sin(_B0)) * F.tan(b) + F.lit(math.cos(_B0)) * F.cos(l_))
    bbar = F.asin(F.lit(math.cos(_B0)) * F.sin(b) - F.lit(math.sin(_B0)) * F.cos(b) * F.cos(l_))
    df = _stage(df, {p + "lbar": lbar, p + "bbar": bbar})
    sb = F.sin(F.col(p + "bbar"))
    east = F.lit(_R) * F.col(p + "lbar") + F.lit(FALSE_EASTING)
    north = F.lit(_R / 2.0) * F.log((F.lit(1.0) + sb) / (F.lit(1.0) - sb)) + F.lit(FALSE_NORTHING)
    ok_c = F.col(p + "ok")
    df = _stage(df, {x_col: F.when(ok_c, east), y_col: F.when(ok_c, north)})
    return df.drop(*[c for c in df.columns if c.startswith(p)])


def add_wgs84(df: DataFrame, x_col: str = "x_lv95", y_col: str = "y_lv95",
              lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Add WGS84 latitude/longitude degree columns for LV95 metre columns."""
    p = "__wgs_"
    yy = F.col(x_col) - F.lit(FALSE_EASTING)
    xx = F.col(y_col) - F.lit(FALSE_NORTHING)
    df = _stage(df, {p + "lbar": yy / F.lit(_R),
                     p + "bbar": F.lit(2.0) * (F.atan(F.exp(xx / F.lit(_R))) - F.lit(math.pi / 4.0))})
    lbar, bbar = F.col(p + "lbar"), F.col(p + "bbar")
    b = F.asin(F.lit(math.cos(_B0)) * F.sin(bbar) + F.lit(math.sin(_B0)) * F.cos(bbar) * F.cos(lbar))
    l_ = F.atan2(F.sin(lbar), F.lit(math.cos(_B0)) * F.cos(lbar) - F.lit(math.sin(_B0)) * F.tan(bbar))
    df = _stage(df, {p + "b": b, p + "lam": F.lit(_LAMBDA0) + l_ / F.lit(_ALPHA)})
    bcol = F.col(p + "b")
    # latitude on the Bessel ellipsoid by fixed-point iteration (converges in a few steps)
    df = _stage(df, {p + "phi0": bcol})
    log_b = (F.log(F.tan(F.lit(math.pi / 4.0) + bcol / 2.0)) - F.lit(_K)) / F.lit(_ALPHA)
    prev = p + "phi0"
    for i in range(1, 7):
        ph = F.col(prev)
        s = log_b + F.lit(_E) * F.log(F.tan(F.lit(math.pi / 4.0) + F.asin(F.lit(_E) * F.sin(ph)) / 2.0))
        name = f"{p}phi{i}"
        df = _stage(df, {name: F.lit(2.0) * F.atan(F.exp(s)) - F.lit(math.pi / 2.0)})
        prev = name
    gx, gy, gz = _geodetic_to_geocentric(F.col(prev), F.col(p + "lam"), BESSEL_A, BESSEL_E2)
    df = _stage(df, {p + "X": gx + F.lit(SHIFT_X), p + "Y": gy + F.lit(SHIFT_Y),
                     p + "Z": gz + F.lit(SHIFT_Z)})
    lat, lon = _geocentric_to_geodetic(F.col(p + "X"), F.col(p + "Y"), F.col(p + "Z"),
                                       WGS84_A, WGS84_E2)
    df = _stage(df, {lat_col: F.degrees(lat), lon_col: F.degrees(lon)})
    return df.drop(*[c for c in df.columns if c.startswith(p)])
