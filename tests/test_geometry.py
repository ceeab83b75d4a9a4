"""Reprojection and centroids against worked examples and direct formulas."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farebox.functions.geometry import LambertConic, inverse_lambert, reproject, ring_moments
from farebox.plans import maps


def test_inverse_lambert_worked_example(spark):
    plane = LambertConic(a=6378206.4, e2=0.00676866, lat1=33, lat2=45, lat0=23, lon0=-96)
    df = spark.createDataFrame([([1894410.9, 1564649.5],)], "p array<double>")
    lon, lat = df.select(inverse_lambert(F.col("p"), plane).alias("q")).first().q
    assert lon == pytest.approx(-75.0, abs=1e-6) and lat == pytest.approx(35.0, abs=1e-6)


def test_ring_centroid_l_shape(spark):
    ring = [[0.0, 0.0], [4.0, 0.0], [4.0, 1.0], [1.0, 1.0], [1.0, 3.0], [0.0, 3.0], [0.0, 0.0]]
    df = spark.createDataFrame([(ring,)], "r array<array<double>>")
    m = df.select(ring_moments(F.col("r")).alias("m")).first().m
    assert abs(m.area) == pytest.approx(6.0) and m.cx == pytest.approx(1.5) and m.cy == pytest.approx(1.0)


def test_centroid_with_hole(spark):
    outer = [[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [4.0, 0.0], [0.0, 0.0]]
    hole = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    df = spark.createDataFrame([(1, [[outer, hole]])], "LocationID int, geometry array<array<array<array<double>>>>")
    r = maps.centroids(df).first()
    assert r.area_deg2 == pytest.approx(12.0)
    assert r.lon == pytest.approx((16 * 2 - 4 * 1) / 12) and r.lat == pytest.approx((16 * 2 - 4 * 1) / 12)


def test_zone_shapes_reproject_into_new_york(spark, sf_small):
    out = maps.reproject_zone_shapes(spark, sf_small)
    pts = out.select(F.explode(F.flatten(F.flatten("geometry"))).alias("p")).select(
        F.col("p")[0].alias("lon"), F.col("p")[1].alias("lat")
    )
    b = pts.agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")).first()
    assert -75 < b[0] < b[1] < -73 and 40 < b[2] < b[3] < 41.5


def test_dedupe_keeps_lowest_objectid(spark, sf_small):
    shapes = maps.scan_zone_shapes(spark, sf_small)
    first = maps.dedupe_zone_shapes(spark, sf_small)
    want = {r[0]: r[1] for r in shapes.groupBy("LocationID").agg(F.min("OBJECTID")).collect()}
    assert {r.LocationID: r.OBJECTID for r in first.collect()} == want


def test_geojson_features_parse(spark, sf_small):
    out = maps.export_zone_geojson(spark, sf_small).collect()
    assert len(out) == maps.dedupe_zone_shapes(spark, sf_small).count()
    f = json.loads(out[0].feature)
    assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
    assert f["properties"]["LocationID"] == out[0].LocationID


def test_top_zones_and_labels(spark, sf_small):
    top = maps.top_earning_zones(spark, sf_small).orderBy("rank").collect()
    labels = maps.marker_labels(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    name, value = labels[0].label.split(" -> ")
    assert name == top[0].Zone and abs(float(value) - top[0].value) <= 0.005 + 1e-9


def test_geojson_round_trip(spark, sf_small):
    import tempfile

    from farebox.sources.zones import read_zone_shapes_geojson

    first = maps.dedupe_zone_shapes(spark, sf_small)
    projected = first.select("LocationID", reproject(F.col("geometry")).alias("geometry"))
    path = tempfile.mkdtemp(prefix="geojson-") + "/zones"
    maps.write_geojson(maps.geojson_features(projected), path)
    back = read_zone_shapes_geojson(spark, path)
    want = {r.LocationID: r.geometry for r in projected.collect()}
    got = {r.LocationID: r.geometry for r in back.collect()}
    assert got == want
    assert back.where("parts < 1 OR vertices < 4").count() == 0


def test_geojson_polygon_is_wrapped(spark):
    import tempfile

    from farebox.sources.zones import read_zone_shapes_geojson

    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    line = json.dumps({"type": "Feature", "properties": {"LocationID": 7, "OBJECTID": 3},
                       "geometry": {"type": "Polygon", "coordinates": [ring]}})
    path = tempfile.mkdtemp(prefix="geojson-") + "/one.json"
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(path)
    r = read_zone_shapes_geojson(spark, path).first()
    assert (r.OBJECTID, r.LocationID, r.geometry, r.parts, r.vertices) == (3, 7, [[ring]], 1, 4)


def forward_lambert(lon: float, lat: float, plane: LambertConic) -> tuple[float, float]:
    """Forward conic projection (degrees to plane units), written out from the textbook formulas."""
    import math

    n, af, rho0 = plane.constants()
    phi = math.radians(lat)
    es = plane.e * math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (plane.e / 2)
    rho = af * t**n
    theta = n * math.radians(lon - plane.lon0)
    x = rho * math.sin(theta) + plane.false_easting
    y = rho0 - rho * math.cos(theta) + plane.false_northing
    return x / plane.unit, y / plane.unit


def test_reprojection_round_trips_through_forward_formula(spark, sf_small):
    from farebox.functions.geometry import ZONE_PLANE

    raw = {r.OBJECTID: r.geometry for r in maps.scan_zone_shapes(spark, sf_small).collect()}
    projected = {r.OBJECTID: r.geometry for r in maps.reproject_zone_shapes(spark, sf_small).collect()}
    worst = 0.0
    for oid, geom in projected.items():
        for poly, raw_poly in zip(geom, raw[oid]):
            for ring, raw_ring in zip(poly, raw_poly):
                for (lon, lat), (x, y) in zip(ring, raw_ring):
                    fx, fy = forward_lambert(lon, lat, ZONE_PLANE)
                    worst = max(worst, abs(fx - x), abs(fy - y))
    assert worst < 1e-3


def test_zone_centroids_match_exact_shoelace(spark, sf_small):
    from fractions import Fraction

    first = maps.dedupe_zone_shapes(spark, sf_small)
    shapes = first.select("LocationID", reproject(F.col("geometry")).alias("g")).collect()
    got = {r.LocationID: r for r in maps.zone_centroids(spark, sf_small).collect()}
    for s in shapes:
        area = cx = cy = Fraction(0)
        for poly in s.g:
            for i, ring in enumerate(poly):
                pts = [(Fraction(x), Fraction(y)) for x, y in ring]
                a = sx = sy = Fraction(0)
                for (x1, y1), (x2, y2) in zip(pts[:-1], pts[1:]):
                    cross = x1 * y2 - x2 * y1
                    a += cross
                    sx += (x1 + x2) * cross
                    sy += (y1 + y2) * cross
                a /= 2
                w = abs(a) if i == 0 else -abs(a)
                area += w
                cx += w * sx / (6 * a)
                cy += w * sy / (6 * a)
        r = got[s.LocationID]
        assert r.area_deg2 == pytest.approx(float(area), rel=1e-9)
        assert r.lon == pytest.approx(float(cx / area), abs=1e-10)
        assert r.lat == pytest.approx(float(cy / area), abs=1e-10)
