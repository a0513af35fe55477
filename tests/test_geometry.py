"""Boundary parsing, centroids, simplification and GeoJSON."""

from __future__ import annotations

import json
import math

import pytest

from countyflow import jobs
from countyflow.plans import dimensions, geometry

SHAPES = [
    ("sq", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"),
    ("mp", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"),
    ("bad", "POLYGON ((0 0, 1 0, 1"),
    ("line", "LINESTRING (0 0, 1 1)"),
    ("flat", "POLYGON ((0 0, 1 1, 2 2, 0 0))"),
    ("none", None),
]


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(SHAPES, "county_fips string, geometry string")


def test_parse(shapes):
    got = {r.county_fips: r.polygons for r in geometry.boundary_parse(shapes).collect()}
    assert got["sq"][0][1] == [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
    assert len(got["mp"]) == 2 and got["mp"][1][0][0] == [5.0, 5.0]
    assert got["bad"] is None and got["line"] is None and got["none"] is None


def test_centroids(shapes):
    got = {r.county_fips: (r.centroid_lon, r.centroid_lat) for r in geometry.boundary_centroids(geometry.boundary_parse(shapes)).collect()}
    assert got["sq"] == pytest.approx((2.033333, 2.033333), abs=1e-6)
    # Two equal triangles: the centroid is the mean of theirs.
    assert got["mp"] == pytest.approx(((2 / 3 + 5 + 2 / 3) / 2, (1 / 3 + 5 + 1 / 3) / 2), abs=1e-9)
    assert got["flat"] == (None, None) and got["none"] == (None, None) and got["bad"] == (None, None)


def _seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    den = dx * dx + dy * dy
    t = 0.0 if den == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / den))
    return math.hypot(p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy))


def test_simplify_keeps_rings_within_tolerance(spark, sample):
    tol = 0.001
    parsed = {r.county_fips: r.polygons for r in jobs.boundary_parse(spark, sample).collect()}
    simple = jobs.boundary_simplify(spark, sample)
    reparsed = {r.county_fips: r.polygons for r in geometry.boundary_parse(simple).collect()}
    rows = {r.county_fips: r for r in simple.collect()}
    assert set(rows) == set(parsed)
    checked = 0
    for code, polys in parsed.items():
        if polys is None:
            assert rows[code].geometry is None
            continue
        out = reparsed[code]
        assert len(out) == len(polys)
        n_in = n_out = 0
        for poly_in, poly_out in zip(polys, out):
            assert len(poly_in) == len(poly_out)
            for ring_in, ring_out in zip(poly_in, poly_out):
                n_in, n_out = n_in + len(ring_in), n_out + len(ring_out)
                assert ring_out[0] == ring_in[0] and ring_out[-1] == ring_in[-1]
                assert len(ring_out) >= min(4, len(ring_in)) and len(ring_out) <= len(ring_in)
                # Subsequence of the input ring, and dropped vertices within tolerance.
                it = iter(range(len(ring_in)))
                kept = [next(i for i in it if ring_in[i] == p) for p in ring_out]
                dropped = set(range(len(ring_in))) - set(kept)
                for d in dropped:
                    best = min(_seg_dist(ring_in[d], ring_out[k], ring_out[k + 1]) for k in range(len(ring_out) - 1))
                    assert best <= tol + 1e-12
                checked += 1
        assert (rows[code].vertices_in, rows[code].vertices_out) == (n_in, n_out)
    assert checked > 100


def test_neighbours_keep_a_common_border(spark):
    """A wavy border between three areas and an enclave, drawn from different starting points and in both directions."""
    wave = [(4 + 0.3 * math.sin(y * 0.17) + 0.0004 * (-1) ** y, y / 10) for y in range(101)]
    west = [(0.0, 0.0), *wave, (0.0, 10.0), (0.0, 0.0)]
    south = [*reversed(wave[:51]), (9.0, 0.0), (9.0, 5.0), wave[50]]
    north = [(9.0, 5.0), (9.0, 10.0), *reversed(wave[50:]), (9.0, 5.0)]
    lake = [(2 + math.cos(t / 20 * math.pi), 5 + math.sin(t / 20 * math.pi)) for t in range(40)]
    enclave, hole = [*lake, lake[0]], [*reversed(lake[:17]), *reversed(lake[17:]), lake[16]]

    def wkt(*rings):
        return "POLYGON (" + ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in r) + ")" for r in rings) + ")"

    rows = [("w", wkt(west, hole)), ("s", wkt(south)), ("n", wkt(north)), ("e", wkt(enclave)), ("none", None)]
    shapes = spark.createDataFrame(rows, "county_fips string, geometry string")
    simple = geometry.simplified_boundaries(shapes, 0.05)
    assert {r.county_fips: r.vertices_out for r in simple.collect()}["none"] is None
    rings = {r.county_fips: [[tuple(p) for p in ring] for ring in r.polygons[0]] for r in geometry.boundary_parse(simple).collect() if r.polygons}

    def edges(ring):
        return {frozenset(e) for e in zip(ring, ring[1:])}

    common = edges(rings["w"][0]) & (edges(rings["s"][0]) | edges(rings["n"][0]))
    on_wave = {e for e in edges(rings["w"][0]) if e <= set(wave)}
    assert common == on_wave and 5 < len(on_wave) < 60
    assert edges(rings["w"][1]) == edges(rings["e"][0]) and len(rings["e"][0]) < 30
    assert len(edges(rings["s"][0]) & edges(rings["n"][0])) == 1


def test_geojson_features(spark, shapes):
    layer = shapes.withColumn("score", shapes["county_fips"].substr(1, 1))
    out = {r.county_fips: json.loads(r.feature) for r in geometry.geojson_features(layer).collect()}
    assert out["sq"]["type"] == "Feature"
    assert out["sq"]["geometry"]["type"] == "Polygon"
    assert out["sq"]["geometry"]["coordinates"][1][0] == [1.0, 1.0]
    assert out["mp"]["geometry"]["type"] == "MultiPolygon"
    assert out["none"]["geometry"] is None
    assert out["sq"]["properties"] == {"county_fips": "sq", "score": "s"}


def test_nearest_receivers_ties_and_missing_places(spark):
    places = spark.createDataFrame([("00002", "Yes"), ("00002", "Yes"), ("00003", "Yes"), ("00004", "Maybe"), (None, "Yes"), ("00005", "Yes")], "county_fips string, is_receiving_county string")
    dim = spark.createDataFrame([(f"0000{i}", f"County {i}") for i in range(1, 6)], "county_fips string, name string")
    points = [("00001", 0.0, 0.0), ("00002", 1.0, 0.0), ("00003", -1.0, 0.0), ("00004", None, None), ("00005", 0.0, 90.0)]
    centroids = spark.createDataFrame(points, "county_fips string, centroid_lon double, centroid_lat double")
    found = [tuple(r) for r in geometry.nearest_receivers(places, dim, centroids, 5).orderBy("rank").collect()]
    assert [(r[0], r[2], r[3]) for r in found] == [("00001", 1, "00002"), ("00001", 2, "00003"), ("00001", 3, "00005")]
    assert found[0][5] == pytest.approx(6371 * math.pi / 180) and found[2][5] == pytest.approx(6371 * math.pi / 2)


def test_state_layer_draws_the_padded_state(spark):
    square = "POLYGON ((0 0, 2 0, 4 0, 4 4, 0 4, 0 0))"
    shapes = dimensions.state_boundaries(spark.createDataFrame([("6", "POLYGON ((0 0, 1 0, 1 1, 0 0))"), ("06", square), ("8", None)], "STATE string, geometry string"))
    stress = spark.createDataFrame(
        [("06", "s5a", 1, 0, 0, 0, 1), ("08", "s5a", 1, 1, 0, 0, 0), ("09", "s3", 1, 0, 0, 0, 0)],
        "state string, scenario string, counties long, high_unemployment long, crowded_classrooms long, shortage long, excess long",
    )
    projected = spark.createDataFrame([("06", 90, 100), ("06", 60, 100)], "state_fips string, population_2065_s5a long, population_2065_s3 long")
    names = spark.createDataFrame([("06", "California")], "state_fips string, state_name string")
    layer = geometry.state_map_layer(stress, projected, names, shapes, geometry.simplified_boundaries(shapes, key="state"))
    first, second = layer.orderBy("state").collect()
    assert first[1:2] + first[7:13] == ("California", 150, -50, -25.0, 25.0, 2.0, 2.0)
    assert first["geometry"] == "POLYGON ((0.0 0.0, 4.0 0.0, 4.0 4.0, 0.0 4.0, 0.0 0.0))"
    assert second["state_name"] is None and second["variation"] is None and second["extent"] == 25.0 and second["geometry"] is None
