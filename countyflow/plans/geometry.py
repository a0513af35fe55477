"""County boundary jobs: WKT parsing, centroids, simplification, GeoJSON, map layers.

Parsing and centroids stay in the JVM (regular expressions, ``from_json``
and higher-order array functions).  Only Douglas-Peucker simplification runs
in Python, as an Arrow-batched ``mapInPandas`` over partitions of boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.config import SIMPLIFY_TOLERANCE
from countyflow.functions.numeric import ratio, risk_level

POLYGONS_TYPE = "array<array<array<array<double>>>>"

_NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def geometry_kind(wkt: Column | str) -> Column:
    """'Polygon', 'MultiPolygon' or NULL (missing or not valid WKT of those kinds).

    The text is validated by reduction rather than by one big pattern: a
    pattern that repeats a group once per vertex recurses once per vertex in
    the JVM regex engine and overflows the stack on long boundaries.  Points
    become ``P``, white space goes, then runs of points, rings and polygons
    are collapsed with look-aheads, leaving a short skeleton to compare.
    """
    w = F.col(wkt) if isinstance(wkt, str) else wkt
    t = F.regexp_replace(w, rf"{_NUM}\s+{_NUM}", "P")
    t = F.upper(F.regexp_replace(t, r"\s+", ""))
    t = F.regexp_replace(t, r"P,(?=P)", "")
    t = F.regexp_replace(t, r"\(P\),(?=\(P\))", "")
    t = F.regexp_replace(t, r"\(\(P\)\),(?=\(\(P\)\))", "")
    return F.when(t == "POLYGON((P))", "Polygon").when(t == "MULTIPOLYGON(((P)))", "MultiPolygon")


def parse_wkt(wkt: Column | str) -> Column:
    """Nested coordinates ``[polygon][ring][point][x, y]`` of a POLYGON or MULTIPOLYGON.

    The WKT body is rewritten into JSON (points become ``[x,y]``, parentheses
    become brackets) and read with ``from_json``; invalid text gives NULL.
    """
    w = F.col(wkt) if isinstance(wkt, str) else wkt
    kind = geometry_kind(w)
    body = F.regexp_replace(w, r"^\s*[A-Za-z]+\s*", "")
    body = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    body = F.regexp_replace(F.translate(body, "()", "[]"), r"\s+", "")
    json = F.when(kind == "Polygon", F.concat(F.lit("["), body, F.lit("]"))).when(kind == "MultiPolygon", body)
    return F.from_json(json, POLYGONS_TYPE)


def boundary_parse(shapes: DataFrame, key: str = "county_fips") -> DataFrame:
    """One row per area: ``polygons`` parsed from its WKT geometry."""
    return shapes.select(key, parse_wkt("geometry").alias("polygons"))


# Per ring: twice the signed area and the first moments (times 6) of the
# shoelace formula; rings of fewer than two points contribute nothing.
_RING_TERMS = """
  aggregate(
    IF(size(r) < 2, array(), sequence(0, size(r) - 2)),
    named_struct('a', 0D, 'mx', 0D, 'my', 0D),
    (acc, i) -> named_struct(
      'a',  acc.a  + (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1]),
      'mx', acc.mx + (r[i][0] + r[i + 1][0]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1]),
      'my', acc.my + (r[i][1] + r[i + 1][1]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1])))
"""

_CENTROID_SUMS = f"""
  aggregate(
    flatten(transform(polygons, p -> transform(p, (r, j) -> named_struct(
      'role', IF(j = 0, 1D, -1D),
      't', {_RING_TERMS})))),
    named_struct('area', 0D, 'mx', 0D, 'my', 0D),
    (acc, q) -> named_struct(
      'area', acc.area + q.role * abs(q.t.a) / 2,
      'mx',   acc.mx + q.role * signum(q.t.a) * q.t.mx / 6,
      'my',   acc.my + q.role * signum(q.t.a) * q.t.my / 6))
"""


def boundary_centroids(parsed: DataFrame, key: str = "county_fips") -> DataFrame:
    """Area-weighted planar centroid of each boundary; holes subtract.

    Each ring's area and moment come from the shoelace formula; outer rings
    add and holes subtract; every polygon of a multipolygon adds.  NULL
    geometry or zero total area gives NULL.
    """
    sums = parsed.select(key, F.expr(_CENTROID_SUMS).alias("s"))
    area = F.col("s.area")
    ok = area.isNotNull() & (area != 0)
    return sums.select(
        key,
        F.when(ok, F.col("s.mx") / area).alias("centroid_lon"),
        F.when(ok, F.col("s.my") / area).alias("centroid_lat"),
    )


# ---------------------------------------------------------------- simplification


def _segment_distances(pts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each point to the segment a-b."""
    d = b - a
    den = float(d @ d)
    if den == 0.0:
        return np.hypot(pts[:, 0] - a[0], pts[:, 1] - a[1])
    t = np.clip(((pts - a) @ d) / den, 0.0, 1.0)
    proj = a + t[:, None] * d
    return np.hypot(pts[:, 0] - proj[:, 0], pts[:, 1] - proj[:, 1])


def ring_anchors(ring: np.ndarray) -> np.ndarray:
    """Vertices that a simplified ring always keeps, so that it never collapses.

    The first and closing points, the vertex farthest from them, and the one
    farthest from the line between these two.
    """
    last = len(ring) - 1
    if last < 4:
        return np.arange(len(ring))
    far = int(np.argmax(np.hypot(ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1])))
    distances = _segment_distances(ring[:last], ring[0], ring[far])
    distances[[0, far]] = -1.0
    return np.unique([0, far, int(np.argmax(distances)), last])


def simplify_arc(arc: np.ndarray, tolerance: float) -> np.ndarray:
    """Douglas-Peucker (1973) on an open line, returning kept vertex indices.

    Every dropped vertex lies within ``tolerance`` of the segment that
    replaced it.  A line and its reverse keep the same vertices.
    """
    n = len(arc)
    backwards = tuple(arc[::-1][:2].reshape(-1)) < tuple(arc[:2].reshape(-1))
    line = arc[::-1] if backwards else arc
    keep = np.zeros(n, dtype=bool)
    keep[[0, n - 1]] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        d = _segment_distances(line[i + 1 : j], line[i], line[j])
        k = int(np.argmax(d))
        if d[k] > tolerance:
            m = i + 1 + k
            keep[m] = True
            stack += [(i, m), (m, j)]
    return np.flatnonzero(keep[::-1] if backwards else keep)


def simplify_ring(ring: np.ndarray, corners: np.ndarray, tolerance: float) -> np.ndarray:
    """Kept vertices of a closed ring that is cut into arcs at its corners (sorted, first and last vertex included)."""
    kept = [start + simplify_arc(ring[start : end + 1], tolerance) for start, end in zip(corners[:-1].tolist(), corners[1:].tolist())]
    return np.unique(np.concatenate([corners, *kept]))


def _fmt(v: float) -> str:
    return repr(float(v))


def _ring_wkt(ring: np.ndarray) -> str:
    return "(" + ", ".join(f"{_fmt(x)} {_fmt(y)}" for x, y in ring) + ")"


def _ring_points(ring) -> np.ndarray:
    return np.array([np.asarray(p, dtype=float) for p in ring], dtype=float).reshape(-1, 2)


def _simplify_polygons(polygons, kind: str | None, corners, tolerance: float):
    if polygons is None or kind is None:
        return None, None, None
    # Corners come as (number of the ring, position).
    places: dict[int, list[int]] = {}
    for corner in corners if corners is not None else ():
        places.setdefault(corner["ring"], []).append(corner["position"])
    parts, n_in, n_out = [], 0, 0
    number = 0
    for poly in polygons:
        rings = []
        for ring in poly:
            arr = _ring_points(ring)
            kept = arr[simplify_ring(arr, np.unique(places[number]), tolerance)]
            number += 1
            n_in += len(arr)
            n_out += len(kept)
            rings.append(_ring_wkt(kept))
        parts.append("(" + ", ".join(rings) + ")")
    if kind == "Polygon":
        return "POLYGON " + parts[0], n_in, n_out
    return "MULTIPOLYGON (" + ", ".join(parts) + ")", n_in, n_out


def border_corners(parsed: DataFrame, key: str = "county_fips") -> DataFrame:
    """(key, corners): where the rings of each area are cut into arcs, as (ring, position).

    Areas with a common border have the same points along it.  A point is a
    corner if lines to more than two other points meet there, counted over
    all areas, or if any ring always keeps it.  So neighbours cut a common
    border at the same points.
    """

    def vertices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parts = [pd.DataFrame({c: [] for c in (key, "ring", "position", "x", "y", "x0", "y0", "x1", "y1", "kept")})]
            for area, polygons in zip(pdf[key], pdf["polygons"]):
                for number, ring in enumerate(r for polygon in polygons for r in polygon):
                    points = _ring_points(ring) + 0.0
                    # The closing point repeats the first one: its neighbours are those of a point within the ring.
                    before, after = np.roll(points[:-1], 1, axis=0), np.roll(points[:-1], -1, axis=0)
                    before, after = np.vstack([before, before[:1]]), np.vstack([after, after[:1]])
                    kept = np.zeros(len(points), bool)
                    kept[ring_anchors(points)] = True
                    columns = dict(zip(("x", "y", "x0", "y0", "x1", "y1"), np.hstack([points, before, after]).T))
                    parts.append(pd.DataFrame({key: area, "ring": number, "position": np.arange(len(points)), **columns, "kept": kept}))
            yield pd.concat(parts)

    schema = f"{key} string, ring int, position int, x double, y double, x0 double, y0 double, x1 double, y1 double, kept boolean"
    points = parsed.where("polygons IS NOT NULL AND kind IS NOT NULL").select(key, "polygons").mapInPandas(vertices, schema)
    lines = F.array(*[F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y")) for i in (0, 1)])
    neighbours = points.select("x", "y", "kept", F.explode(lines).alias("to"))
    corners = neighbours.groupBy("x", "y").agg(F.size(F.collect_set("to")).alias("lines"), F.max("kept").alias("kept"))
    cut = points.select(key, "ring", "position", "x", "y").join(corners.where("kept OR lines > 2").select("x", "y"), ["x", "y"])
    return cut.groupBy(key).agg(F.collect_list(F.struct("ring", "position")).alias("corners"))


def boundary_simplify(parsed_with_kind: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE, key: str = "county_fips") -> DataFrame:
    """Simplified WKT per area plus vertex counts before and after; neighbours keep their common border.

    Input columns: ``key``, polygons, kind.  Rings are cut into arcs at
    corners found over all areas.  An arc keeps the same vertices whichever
    area it is simplified for, so no gaps or overlaps open between neighbours.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [_simplify_polygons(p, k, c, tolerance) for p, k, c in zip(pdf["polygons"], pdf["kind"], pdf["corners"])]
            yield pd.DataFrame(
                {
                    key: pdf[key],
                    "geometry": [o[0] for o in out],
                    "vertices_in": pd.array([o[1] for o in out], dtype="Int64"),
                    "vertices_out": pd.array([o[2] for o in out], dtype="Int64"),
                }
            )

    schema = f"{key} string, geometry string, vertices_in bigint, vertices_out bigint"
    areas = parsed_with_kind.select(key, "polygons", "kind").join(border_corners(parsed_with_kind, key), key, "left")
    return areas.select(key, "polygons", "kind", "corners").mapInPandas(run, schema)


def simplified_boundaries(shapes: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE, key: str = "county_fips") -> DataFrame:
    """Parse and simplify the boundary of every area."""
    parsed = shapes.select(key, parse_wkt("geometry").alias("polygons"), geometry_kind("geometry").alias("kind"))
    return boundary_simplify(parsed, tolerance, key)


# ---------------------------------------------------------------- GeoJSON


def geojson_features(layer: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """One GeoJSON Feature (JSON text) per row.

    Every column but the geometry (the county code included) becomes a
    property, NULL as JSON null.
    """
    props = [c for c in layer.columns if c not in ("county_fips", geometry_col)]
    kind = geometry_kind(geometry_col)
    polygons = parse_wkt(geometry_col)
    geom = (
        F.when(kind == "Polygon", F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(F.element_at(polygons, 1)), F.lit("}")))
        .when(kind == "MultiPolygon", F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(polygons), F.lit("}")))
        .otherwise(F.lit("null"))
    )
    props_with_id = F.to_json(F.struct(*[F.col(c) for c in ["county_fips", *props]]), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), geom, F.lit(',"properties":'), props_with_id, F.lit("}"))
    return layer.select("county_fips", feature.alias("feature"))


# ---------------------------------------------------------------- distances

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance in km between two points given in degrees, on a sphere (haversine formula)."""
    lon_a, lat_a, lon_b, lat_b = (F.radians(c) for c in (lon_a, lat_a, lon_b, lat_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_receivers(places: DataFrame, county_dim: DataFrame, centroids: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` receiver counties nearest to each county that isn't one, by distance between centroids.

    Equal distances are ordered by county code.  Counties without a centroid
    are left out on both sides.
    """
    receivers = places.where("is_receiving_county = 'Yes' AND county_fips IS NOT NULL").select("county_fips").distinct()
    counties = county_dim.select("county_fips", "name").join(centroids, "county_fips").where("centroid_lon IS NOT NULL AND centroid_lat IS NOT NULL")
    # One row that lists the receivers: there are at most as many as the country has counties, about 3,200.
    targets = counties.join(receivers, "county_fips", "left_semi").agg(
        F.collect_list(F.struct("county_fips", "name", "centroid_lon", "centroid_lat")).alias("targets")
    )
    origins = counties.join(receivers, "county_fips", "left_anti").crossJoin(F.broadcast(targets))
    measured = F.transform(
        "targets",
        lambda t: F.struct(
            great_circle_km(F.col("centroid_lon"), F.col("centroid_lat"), t["centroid_lon"], t["centroid_lat"]).alias("distance_km"),
            t["county_fips"].alias("receiver_fips"),
            t["name"].alias("receiver_name"),
        ),
    )
    return origins.select("county_fips", "name", F.posexplode(F.slice(F.array_sort(measured), 1, k)).alias("position", "nearest")).select(
        "county_fips", "name", (F.col("position") + 1).alias("rank"), "nearest.receiver_fips", "nearest.receiver_name", "nearest.distance_km"
    )


# ---------------------------------------------------------------- map layers


def state_map_layer(
    stress: DataFrame, projection: DataFrame, state_dim: DataFrame, shapes: DataFrame, simplified: DataFrame, scenario: str = "s5a"
) -> DataFrame:
    """Per state: projected 2065 change against s3, counts of stressed counties, centroid and boundary.

    ``shapes`` and ``simplified`` hold one boundary per state as given and
    with fewer vertices.  ``extent`` is the largest change in percent of any
    state, up or down, for a color scale that all rows share.
    """
    sums = projection.groupBy(F.col("state_fips").alias("state")).agg(
        F.sum(f"population_2065_{scenario}").alias("population_2065"), F.sum("population_2065_s3").alias("__baseline")
    )
    variation = F.col("population_2065") - F.col("__baseline")
    rows = (
        stress.where(F.col("scenario") == scenario)
        .join(state_dim.select(F.col("state_fips").alias("state"), "state_name"), "state", "left")
        .join(sums, "state", "left")
        .withColumn("variation", variation)
        .withColumn("variation_pct", ratio(F.col("variation").cast("double"), F.col("__baseline").cast("double")) * 100)
    )
    # One-row global aggregate, broadcast back to every row.
    extent = rows.agg(F.max(F.abs("variation_pct")).alias("extent"))
    return (
        rows.crossJoin(F.broadcast(extent))
        .join(boundary_centroids(boundary_parse(shapes, "state"), "state"), "state", "left")
        .join(simplified.select("state", "geometry"), "state", "left")
        .select(
            "state", "state_name", "counties", "high_unemployment", "crowded_classrooms", "shortage", "excess",
            "population_2065", "variation", "variation_pct", "extent", "centroid_lon", "centroid_lat", "geometry",
        )
    )


def scenario_variation_layer(
    projection: DataFrame, county_dim: DataFrame, centroids: DataFrame, simplified: DataFrame, scenario: str = "s5a"
) -> DataFrame:
    """Projected 2065 change against s3 for one scenario, with centroid and shared extent."""
    p = projection.select("county_fips", F.col(f"population_2065_{scenario}").alias("__p"), F.col("population_2065_s3").alias("__b"))
    joined = (
        p.join(county_dim.select("county_fips", "name"), "county_fips")
        .join(centroids, "county_fips", "left")
        .join(simplified.select("county_fips", "geometry"), "county_fips", "left")
    )
    variation = (F.col("__p") - F.col("__b")).cast("double")
    rows = joined.select(
        "county_fips",
        F.substring("county_fips", 1, 2).alias("state"),
        "name",
        variation.alias("variation"),
        (ratio(variation, F.col("__b").cast("double")) * 100).alias("variation_pct"),
        "centroid_lon",
        "centroid_lat",
        "geometry",
    )
    # One-row global aggregate, broadcast back to every row.
    extent = rows.agg(F.max(F.abs("variation")).alias("extent"))
    return rows.crossJoin(F.broadcast(extent)).select(
        "county_fips", "state", "name", "variation", "variation_pct", "centroid_lon", "centroid_lat", "extent", "geometry"
    )


def hazard_risk_layer(hazard_panel: DataFrame, county_dim: DataFrame, simplified: DataFrame, year: int = 2023) -> DataFrame:
    """Hazard risk score and level per county for one year, with simplified boundary."""
    h = hazard_panel.where(F.col("year") == year).select("county_fips", "fema_nri")
    return (
        h.join(county_dim.select("county_fips", "name"), "county_fips")
        .join(simplified.select("county_fips", "geometry"), "county_fips", "left")
        .select("county_fips", "name", "fema_nri", risk_level("fema_nri").alias("risk_level"), "geometry")
    )


def receiver_places_layer(places: DataFrame, county_dim: DataFrame, simplified: DataFrame) -> DataFrame:
    """Receiver status (Yes / Maybe / No) with county name and simplified boundary."""
    p = places.select("county_fips", F.col("is_receiving_county").alias("status"), "total_points")
    return (
        p.join(county_dim.select("county_fips", "name"), "county_fips", "left")
        .join(simplified.select("county_fips", "geometry"), "county_fips", "left")
        .select("county_fips", "status", "total_points", "name", "geometry")
    )
