"""Planar geometry on array-encoded multipolygons, as native Spark expressions.

A multipolygon is ``array<array<array<array<double>>>>``: polygons, rings (the
first ring of a polygon is its outer boundary, later rings are holes), points
``[x, y]``; rings are closed (last point = first point).

Reprojection uses the inverse Lambert conformal conic on an ellipsoid (two
standard parallels), following Snyder, *Map Projections: A Working Manual*
(USGS 1987), chapter 15. Latitude is found by fixed-point iteration inside one
``aggregate`` expression, so no Python runs per point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic plane with two standard parallels (degrees, metres)."""

    a: float
    e2: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit: float = 1.0  # metres per coordinate unit

    @classmethod
    def from_flattening(cls, a: float, inv_f: float, **kw) -> LambertConic:
        f = 1.0 / inv_f
        return cls(a=a, e2=2 * f - f * f, **kw)

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, a * F, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = math.log(m1 / m2) / math.log(t1 / t2) if self.lat1 != self.lat2 else math.sin(p1)
        big_f = m1 / (n * t1**n)
        return n, self.a * big_f, self.a * big_f * t0**n


# The zone plane: GRS80 ellipsoid, parallels 40 deg 40' N and 41 deg 02' N,
# origin 40 deg 10' N 74 deg W, false easting 984250 US survey feet.
ZONE_PLANE = LambertConic.from_flattening(
    6378137.0,
    298.257222101,
    lat1=40 + 40 / 60,
    lat2=41 + 2 / 60,
    lat0=40 + 10 / 60,
    lon0=-74.0,
    false_easting=984250.0 * US_SURVEY_FOOT,
    false_northing=0.0,
    unit=US_SURVEY_FOOT,
)

LATITUDE_ITERATIONS = 12


def inverse_lambert(point: Column, plane: LambertConic = ZONE_PLANE) -> Column:
    """[x, y] in plane units to [lon, lat] in degrees."""
    n, af, rho0 = plane.constants()
    e = plane.e
    x = point[0] * F.lit(plane.unit) - F.lit(plane.false_easting)
    y = point[1] * F.lit(plane.unit) - F.lit(plane.false_northing)
    dy = F.lit(rho0) - y
    sign = 1.0 if n > 0 else -1.0
    rho = F.lit(sign) * F.sqrt(x * x + dy * dy)
    t = F.pow(rho / F.lit(af), F.lit(1.0 / n))
    theta = F.atan2(F.lit(sign) * x, F.lit(sign) * dy)
    lon = F.degrees(theta / F.lit(n)) + F.lit(plane.lon0)

    def step(phi: Column, _: Column) -> Column:
        es = F.lit(e) * F.sin(phi)
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(e / 2)))

    phi0 = F.lit(math.pi / 2) - 2 * F.atan(t)
    phi = F.aggregate(F.array_repeat(F.lit(0), LATITUDE_ITERATIONS), phi0, step)
    return F.array(lon, F.degrees(phi))


def reproject(geometry: Column, plane: LambertConic = ZONE_PLANE) -> Column:
    """Every vertex of a multipolygon converted to [lon, lat], nesting and order kept."""
    return F.transform(
        geometry,
        lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda pt: inverse_lambert(pt, plane))),
    )


def ring_moments(ring: Column) -> Column:
    """struct(area, cx, cy): signed shoelace area and centroid of a closed ring.

    Coordinates are shifted to the ring's first point before the products are
    summed, which avoids cancellation far from the origin.
    """
    x0, y0 = ring[0][0], ring[0][1]
    local = F.transform(ring, lambda p: F.array(p[0] - x0, p[1] - y0))
    m = F.size(ring) - 1
    pairs = F.zip_with(
        F.slice(local, 1, m),
        F.slice(local, 2, m),
        lambda p, q: F.struct(
            (p[0] * q[1] - q[0] * p[1]).alias("c"), (p[0] + q[0]).alias("sx"), (p[1] + q[1]).alias("sy")
        ),
    )
    zero = F.lit(0.0)
    sums = F.aggregate(
        pairs,
        F.struct(zero.alias("a"), zero.alias("cx"), zero.alias("cy")),
        lambda acc, s: F.struct(
            (acc["a"] + s["c"]).alias("a"), (acc["cx"] + s["sx"] * s["c"]).alias("cx"),
            (acc["cy"] + s["sy"] * s["c"]).alias("cy"),
        ),
    )
    area = sums["a"] / 2
    return F.struct(
        area.alias("area"),
        (F.try_divide(sums["cx"], 6 * area) + x0).alias("cx"),
        (F.try_divide(sums["cy"], 6 * area) + y0).alias("cy"),
    )


def edges(ring: Column) -> Column:
    """The edges of a closed ring as structs (ax, ay, bx, by)."""
    m = F.size(ring) - 1
    return F.zip_with(F.slice(ring, 1, m), F.slice(ring, 2, m), lambda a, b: F.struct(
        a[0].alias("ax"), a[1].alias("ay"), b[0].alias("bx"), b[1].alias("by")))


def edge_gap(p: Column, q: Column) -> Column:
    """The shortest distance between two edges, ends included; 0 where they cross."""

    def to_edge(x: Column, y: Column, e: Column) -> Column:
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        along = F.coalesce(F.try_divide((x - e["ax"]) * dx + (y - e["ay"]) * dy, dx * dx + dy * dy), F.lit(0.0))
        along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
        return F.hypot(x - e["ax"] - along * dx, y - e["ay"] - along * dy)

    side = lambda e, x, y: F.signum((e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"]))
    parted = lambda e, f: side(e, f["ax"], f["ay"]) * side(e, f["bx"], f["by"]) < 0
    ends = [to_edge(e[x], e[y], f) for e, f in ((p, q), (q, p)) for x, y in (("ax", "ay"), ("bx", "by"))]
    return F.when(parted(p, q) & parted(q, p), F.lit(0.0)).otherwise(F.least(*ends))
