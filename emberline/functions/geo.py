"""Map projection and footprint geometry as column arithmetic.

The spatial work runs in Albers equal-area metres on the GRS80 ellipsoid
(standard parallels 29.5 and 45.5 degrees, origin 23N 96W, no false
easting or northing), with the ellipsoidal formulas of Snyder, *Map
Projections: A Working Manual* (USGS Professional Paper 1395, ch. 14).
Everything is a native expression, so projection stays inside codegen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACRE_M2 = 4046.85642  # square metres per acre


@dataclass(frozen=True)
class Albers:
    """Albers equal-area conic on an ellipsoid; constants derive from parameters."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lat1: float = 29.5
    lat2: float = 45.5
    lat0: float = 23.0
    lon0: float = -96.0

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _q(self, phi: float) -> float:
        e, e2, s = self.e, self.e2, math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    @property
    def n(self) -> float:
        p1, p2 = math.radians(self.lat1), math.radians(self.lat2)
        m1, m2 = self._m(p1), self._m(p2)
        return (m1 * m1 - m2 * m2) / (self._q(p2) - self._q(p1))

    @property
    def c(self) -> float:
        p1 = math.radians(self.lat1)
        return self._m(p1) ** 2 + self.n * self._q(p1)

    @property
    def rho0(self) -> float:
        return self.a * math.sqrt(self.c - self.n * self._q(math.radians(self.lat0))) / self.n

    @property
    def qp(self) -> float:
        return self._q(math.pi / 2)


ALBERS_CONUS = Albers()


def _q_col(phi: Column, p: Albers) -> Column:
    e, e2 = p.e, p.e2
    s = F.sin(phi)
    return (1 - e2) * (s / (1 - e2 * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))


def project_columns(lon: str | Column, lat: str | Column, proj: Albers = ALBERS_CONUS) -> tuple[Column, Column]:
    """Longitude/latitude degrees to projected (x, y) metres."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    n, c, a, rho0 = proj.n, proj.c, proj.a, proj.rho0
    rho = a * F.sqrt(c - n * _q_col(F.radians(lat), proj)) / n
    theta = n * (F.radians(lon) - math.radians(proj.lon0))
    return rho * F.sin(theta), rho0 - rho * F.cos(theta)


def project_points(df: DataFrame, lon: str, lat: str, x: str = "x", y: str = "y",
                   proj: Albers = ALBERS_CONUS) -> DataFrame:
    """Add projected ``x``/``y`` columns for the ``lon``/``lat`` columns."""
    px, py = project_columns(lon, lat, proj)
    return df.withColumns({x: px, y: py})


def unproject_points(df: DataFrame, x: str = "x", y: str = "y", lon: str = "lon_back",
                     lat: str = "lat_back", proj: Albers = ALBERS_CONUS) -> DataFrame:
    """Inverse projection: metres back to longitude/latitude degrees.

    Latitude starts from the authalic-latitude series and is refined by two
    Newton steps of Snyder's iteration (eq. 3-16), which reaches full double
    precision.  Each step is its own projection so expressions stay small.
    """
    n, c, a, rho0, e, e2, qp = proj.n, proj.c, proj.a, proj.rho0, proj.e, proj.e2, proj.qp
    tmp = "__unproj_"
    rho = F.sqrt(F.col(x) ** 2 + (F.lit(rho0) - F.col(y)) ** 2)
    theta = F.atan2(F.col(x), F.lit(rho0) - F.col(y))
    q = (c - (rho * n / a) ** 2) / n
    df = df.withColumns({tmp + "q": q, tmp + "lam": F.lit(math.radians(proj.lon0)) + theta / n})
    beta = F.asin(F.greatest(F.least(F.col(tmp + "q") / qp, F.lit(1.0)), F.lit(-1.0)))
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = (beta
           + (e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * beta)
           + (23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * beta)
           + (761 * e6 / 45360) * F.sin(6 * beta))
    df = df.withColumn(tmp + "phi", phi)
    for _ in range(2):
        p = F.col(tmp + "phi")
        s = F.sin(p)
        one = 1 - e2 * s * s
        step = (one * one / (2 * F.cos(p))) * (
            F.col(tmp + "q") / (1 - e2) - s / one
            + F.log((1 - e * s) / (1 + e * s)) / (2 * e))
        df = df.withColumn(tmp + "phi", p + step)
    return (df.withColumns({lon: F.degrees(F.col(tmp + "lam")), lat: F.degrees(F.col(tmp + "phi"))})
              .drop(tmp + "q", tmp + "lam", tmp + "phi"))


def radius_from_acres(area_acres: Column) -> Column:
    """Radius in metres of a disc with the given area in acres."""
    return F.sqrt(area_acres * ACRE_M2 / F.pi())


def capped(value: Column, cap: float) -> Column:
    """Cap a value from above; NULL stays NULL (unlike ``least``)."""
    return F.when(value > cap, F.lit(float(cap))).otherwise(value)


def curve_key(lon: str, lat: str) -> Column:
    """Place on a curve through all squares of the globe: near points mostly have near keys.

    Longitude and latitude become whole numbers of 16 bits, whose bits take turns in the key.
    """
    def spread(value: Column) -> Column:
        bits = F.least(F.greatest(F.floor(value * 65536), F.lit(0)), F.lit(65535)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spread((F.col(lon) + 180) / 360).bitwiseOR(F.shiftleft(spread((F.col(lat) + 90) / 180), 1))
