"""Geospatial jobs over listing locations and delivery zones.

Zone lookups are spatial joins: every zone is expanded into the one-degree grid
cells its bounding box covers (a number set by the zone's size, not by the
data), each listing falls into exactly one cell, and the exact containment or
distance test runs only on listing/zone pairs that share a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import EARTH_RADIUS_M, geohash, geotile, haversine, in_box, in_envelope, in_ring, shortest_repr
from quarry.sources.tables import read_table

CELL_DEG = 1.0


def located_listings(spark: SparkSession, base: str) -> DataFrame:
    lst = read_table(spark, base, "listings").filter(F.col("location").isNotNull())
    return lst.withColumns({"lat": F.col("location.lat"), "lon": F.col("location.lon")})


def listing_geohash_grid(spark: SparkSession, base: str, precision: int = 4) -> DataFrame:
    """Listings per geohash cell with the mean rating."""
    lst = located_listings(spark, base)
    return lst.groupBy(geohash("lat", "lon", precision).alias("geohash")).agg(
        F.count(F.lit(1)).alias("doc_count"), F.avg("rating").cast("double").alias("avg_rating")
    )


def listing_geotile_grid(spark: SparkSession, base: str, zoom: int = 6) -> DataFrame:
    """Listings per Web-Mercator tile."""
    lst = located_listings(spark, base)
    return lst.groupBy(geotile("lat", "lon", zoom).alias("tile")).agg(F.count(F.lit(1)).alias("doc_count"))


def _cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    half = int(round(180 / CELL_DEG))
    east = F.floor(lon / CELL_DEG).cast("int")
    return F.floor(lat / CELL_DEG).cast("int"), F.when(east >= half, east - 2 * half).otherwise(east)


def _lon_cells(west: Column, east: Column) -> Column:
    """Longitude cell indexes from west to east, wrapping across 180 when west > east."""
    n = int(round(360 / CELL_DEG))
    w = F.floor(west / CELL_DEG).cast("int")
    e = F.floor(east / CELL_DEG).cast("int")
    e_adj = F.when(e < w, e + n).otherwise(e)
    seq = F.sequence(w, F.least(e_adj, w + n - 1))
    half = n // 2
    return F.transform(seq, lambda c: F.pmod(c + half, F.lit(n)) - half)


def _circle_bounds(lat: Column, lon: Column, radius_m: Column) -> dict[str, Column]:
    """A bounding box that surely contains the spherical cap (wrapping allowed)."""
    ang = radius_m / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(ang) + F.lit(0.01)
    north, south = lat + dlat, lat - dlat
    polar = (north >= 90) | (south <= -90)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(ang) / F.cos(F.radians(lat))))) + F.lit(0.01)
    west = F.when(polar | (dlon >= 180), F.lit(-180.0)).otherwise(lon - dlon)
    east = F.when(polar | (dlon >= 180), F.lit(179.999999)).otherwise(lon + dlon)

    def wrap(x: Column) -> Column:
        return F.when(x < -180, x + 360).when(x >= 180, x - 360).otherwise(x)

    return {
        "north": F.least(north, F.lit(90.0)), "south": F.greatest(south, F.lit(-90.0)),
        "west": wrap(west), "east": wrap(east),
    }


def zone_cells(zones: DataFrame) -> DataFrame:
    """(zone..., cell_lat, cell_lon) for every grid cell each zone's bounding box touches."""
    kind = F.col("kind")
    lons = F.transform("coords", lambda p: p[0])
    lats = F.transform("coords", lambda p: p[1])
    circle = _circle_bounds(F.col("coords")[0][1], F.col("coords")[0][0], F.col("radius_m"))
    north = F.when(kind == "polygon", F.array_max(lats)).when(kind == "envelope", F.col("coords")[0][1]).otherwise(circle["north"])
    south = F.when(kind == "polygon", F.array_min(lats)).when(kind == "envelope", F.col("coords")[1][1]).otherwise(circle["south"])
    west = F.when(kind == "polygon", F.array_min(lons)).when(kind == "envelope", F.col("coords")[0][0]).otherwise(circle["west"])
    east = F.when(kind == "polygon", F.array_max(lons)).when(kind == "envelope", F.col("coords")[1][0]).otherwise(circle["east"])
    z = zones.withColumns({"_n": north, "_s": south, "_w": west, "_e": east})
    lat_cells = F.sequence(F.floor(F.col("_s") / CELL_DEG).cast("int"), F.floor(F.col("_n") / CELL_DEG).cast("int"))
    z = z.withColumn("cell_lat", F.explode(lat_cells)).withColumn("cell_lon", F.explode(_lon_cells(F.col("_w"), F.col("_e"))))
    return z


def zone_contains(lat: Column, lon: Column) -> Column:
    """Exact containment of a point in the zone columns (kind, coords, radius_m)."""
    kind = F.col("kind")
    c = F.col("coords")
    poly = in_ring(lat, lon, c)
    env = in_envelope(lat, lon, c[0][1], c[1][1], c[0][0], c[1][0])
    circ = haversine(lat, lon, c[0][1], c[0][0], EARTH_RADIUS_M) <= F.col("radius_m")
    return F.when(kind == "polygon", poly).when(kind == "envelope", env).when(kind == "circle", circ).otherwise(F.lit(False))


def enrich_listing_zones(spark: SparkSession, base: str) -> DataFrame:
    """Zones containing each listing location (polygons, wrapping envelopes, circles)."""
    lst = located_listings(spark, base).select("listing_id", "lat", "lon")
    clat, clon = _cell(F.col("lat"), F.col("lon"))
    lst = lst.withColumns({"cell_lat": clat, "cell_lon": clon})
    zones = zone_cells(read_table(spark, base, "geo_zones")).select(
        "zone_id", "name", "kind", "coords", "radius_m", "cell_lat", "cell_lon"
    )
    hits = lst.join(zones, ["cell_lat", "cell_lon"]).filter(zone_contains(F.col("lat"), F.col("lon")))
    per = hits.groupBy("listing_id").agg(
        F.array_sort(F.collect_set("zone_id")).alias("zone_ids"), F.min(F.struct("zone_id", "name")).alias("_first")
    )
    out = lst.select("listing_id").join(per, "listing_id", "left")
    return out.select(
        "listing_id",
        F.coalesce("zone_ids", F.array().cast("array<bigint>")).alias("zone_ids"),
        F.coalesce(F.size("zone_ids"), F.lit(0)).cast("int").alias("zone_count"),
        F.col("_first.name").alias("first_zone_name"),
    )


# Distance rings around each circular zone: (label, from km inclusive, to km exclusive).
RINGS = [("0-10", 0.0, 10.0), ("10-50", 10.0, 50.0), ("50-200", 50.0, 200.0)]


def zone_distance_rings(spark: SparkSession, base: str) -> DataFrame:
    """Listings per distance ring around every circular zone, with bounds and centroid."""
    outer_m = max(hi for _, _, hi in RINGS) * 1000.0
    circles = read_table(spark, base, "geo_zones").filter(F.col("kind") == "circle").select(
        "zone_id", "kind", "coords", F.lit(outer_m).alias("radius_m")
    )
    cells = zone_cells(circles).select("zone_id", "coords", "cell_lat", "cell_lon")
    lst = located_listings(spark, base).select("listing_id", "lat", "lon")
    clat, clon = _cell(F.col("lat"), F.col("lon"))
    lst = lst.withColumns({"cell_lat": clat, "cell_lon": clon})
    d = lst.join(cells, ["cell_lat", "cell_lon"]).withColumn(
        "_km", haversine("lat", "lon", F.col("coords")[0][1], F.col("coords")[0][0], EARTH_RADIUS_M) / F.lit(1000.0)
    )
    ring = None
    for label, lo, hi in RINGS:
        cond = (F.col("_km") >= lo) & (F.col("_km") < hi)
        ring = F.when(cond, F.lit(label)) if ring is None else ring.when(cond, F.lit(label))
    d = d.withColumn("ring", ring).filter(F.col("ring").isNotNull())
    stats = d.groupBy("zone_id", "ring").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.avg("lat").alias("centroid_lat"), F.avg("lon").alias("centroid_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )
    labels = F.array(*[F.lit(lbl) for lbl, _, _ in RINGS])
    spine = circles.select("zone_id", F.explode(labels).alias("ring"))
    return spine.join(stats, ["zone_id", "ring"], "left").fillna({"doc_count": 0})


def antimeridian_box_filter(spark: SparkSession, base: str, top: float = 60.0, left: float = 170.0,
                            bottom: float = -60.0, right: float = -170.0) -> DataFrame:
    """Listings inside a box crossing the antimeridian, plus one row with their tight bounds."""
    lst = located_listings(spark, base).filter(in_box("lat", "lon", top, bottom, left, right))
    hits = lst.select("listing_id", "lat", "lon")
    b = hits.agg(
        F.max("lat").alias("north"), F.min("lat").alias("south"),
        F.min("lon").alias("_min"), F.max("lon").alias("_max"),
        F.min(F.when(F.col("lon") >= 0, F.col("lon"))).alias("_pos_min"),
        F.max(F.when(F.col("lon") < 0, F.col("lon"))).alias("_neg_max"),
    )
    plain = F.col("_max") - F.col("_min")
    wrapped = F.lit(360.0) - (F.col("_pos_min") - F.col("_neg_max"))
    wrap = F.col("_pos_min").isNotNull() & F.col("_neg_max").isNotNull() & (wrapped < plain)
    summary = b.filter(F.col("north").isNotNull()).select(
        F.lit(None).cast("bigint").alias("listing_id"), F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        "north", "south",
        F.when(wrap, F.col("_pos_min")).otherwise(F.col("_min")).alias("west"),
        F.when(wrap, F.col("_neg_max")).otherwise(F.col("_max")).alias("east"),
    )
    none = F.lit(None).cast("double")
    rows = hits.select("listing_id", "lat", "lon", none.alias("north"), none.alias("south"), none.alias("west"), none.alias("east"))
    return rows.unionByName(summary)


def listing_points_wkt(spark: SparkSession, base: str) -> DataFrame:
    """Listing locations as WKT points, and the coordinates read back from the text."""
    lst = located_listings(spark, base)
    wkt = F.concat(F.lit("POINT ("), shortest_repr("lon"), F.lit(" "), shortest_repr("lat"), F.lit(")"))
    out = lst.select("listing_id", wkt.alias("wkt"))
    pat = r"^POINT \((\S+) (\S+)\)$"
    return out.select(
        "listing_id", "wkt",
        F.regexp_extract("wkt", pat, 1).cast("double").alias("st_x"),
        F.regexp_extract("wkt", pat, 2).cast("double").alias("st_y"),
        F.regexp_extract("wkt", r"^(\w+)", 1).alias("geometry_type"),
    )

