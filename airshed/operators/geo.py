"""County geography: point-in-county lookup and shared-border adjacency.

Counties are given as polygon rings (one row per ring, closed lists of
lon/lat vertices). A point lies in a ring when a ray from it towards
increasing longitude crosses an odd number of the ring's edges, using the
half-open rule (y1 > lat) != (y2 > lat); it lies in a county when it lies
in an odd number of that county's rings, which makes holes (enclaves) and
islands come out right. Points on an edge shared by two counties fall in
exactly one of them.

The lookup is an equi-join, not a nested loop. Most points lie in grid cells that
no border crosses. All points of such a cell share a county, so only its middle is
looked up. The points of other cells are looked up one by one. Each of
these meets the rings whose bounding box holds it, and of them only the edges in
its own latitude band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.codes import NOT_AVAILABLE

# Height of a latitude band in degrees. Smaller bands mean fewer candidate
# edges per point and more copies of tall edges; 0.05 keeps both small for
# county-sized rings.
BAND_DEGREES = 0.05

# How far a vertex may lie from a border that it belongs to, about 0.1 mm:
# coordinates are rounded where a border is cut.
ON_LINE_DEGREES = 1e-9


def ring_edges(shapes: DataFrame) -> DataFrame:
    """One row per ring edge: county, ring number and end points.

    Each vertex is paired with the next, the last with the first, so an
    unclosed ring is closed; the closing edge of an already closed ring has
    zero length and never counts.
    """
    n = F.size("ring")
    pairs = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.element_at("ring", i + 1).alias("a"),
                           F.element_at("ring", F.pmod(i + 1, n) + 1).alias("b")))
    return (shapes.where(F.size("ring") >= 2)
            .select("stcountyfp", "countyname", "ring_no", F.explode(pairs).alias("e"))
            .select("stcountyfp", "countyname", "ring_no",
                    F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
                    F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2")))


def banded_edges(shapes: DataFrame, band: float = BAND_DEGREES) -> DataFrame:
    """Non-horizontal edges copied into every latitude band they span."""
    edges = ring_edges(shapes).where(F.col("y1") != F.col("y2"))
    lo = F.floor(F.least("y1", "y2") / F.lit(band))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(band))
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def _boxes(shapes: DataFrame, cell: float) -> DataFrame:
    """The bounding box of each ring, in every grid cell that it touches."""
    lon, lat = F.transform("ring", lambda v: v["lon"]), F.transform("ring", lambda v: v["lat"])
    boxes = shapes.groupBy("stcountyfp", "ring_no").agg(
        F.min(F.array_min(lat)).alias("south"), F.max(F.array_max(lat)).alias("north"),
        F.min(F.array_min(lon)).alias("west"), F.max(F.array_max(lon)).alias("east"))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))
    return boxes.where("south is not null and west is not null").withColumn("by", cells("south", "north")).withColumn(
        "bx", cells("west", "east"))


def _exact(points: DataFrame, shapes: DataFrame, band: float) -> DataFrame:
    """The county of each distinct point (lat, lon) by its rings' edges."""
    wide = 8 * band
    pts = (points.withColumn("band", F.floor(F.col("lat") / F.lit(band)))
           .withColumn("by", F.floor(F.col("lat") / wide)).withColumn("bx", F.floor(F.col("lon") / wide)))
    near = pts.join(_boxes(shapes, wide), ["by", "bx"]).where(
        F.col("lat").between(F.col("south"), F.col("north")) & F.col("lon").between(F.col("west"), F.col("east")))
    crossing = (((F.col("y1") > F.col("lat")) != (F.col("y2") > F.col("lat")))
                & (F.col("lon") < F.col("x1") + (F.col("lat") - F.col("y1"))
                   * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))))
    hits = near.select("lat", "lon", "band", "stcountyfp", "ring_no").join(
        banded_edges(shapes, band), ["band", "stcountyfp", "ring_no"]).where(crossing)
    rings = (hits.groupBy("lat", "lon", "stcountyfp", "ring_no")
             .agg(F.count(F.lit(1)).alias("crossings"),
                  F.min("countyname").alias("countyname"))
             .where(F.col("crossings") % 2 == 1))
    counties = (rings.groupBy("lat", "lon", "stcountyfp")
                .agg(F.count(F.lit(1)).alias("rings"), F.min("countyname").alias("countyname"))
                .where(F.col("rings") % 2 == 1))
    return counties.groupBy("lat", "lon").agg(F.min(F.struct("stcountyfp", "countyname")).alias("c"))


def locate_points(points: DataFrame, shapes: DataFrame, lat: str = "lat", lon: str = "lon",
                  band: float = BAND_DEGREES) -> DataFrame:
    """County of each distinct (lat, lon) point of ``points``.

    Returns one row per distinct non-NULL point with ``stcountyfp`` and
    ``countyname`` of the containing county (the smallest code if several
    contain it); points outside every county are absent.
    """
    pts = (points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
           .withColumn("cy", F.floor(F.col("lat") / band)).withColumn("cx", F.floor(F.col("lon") / band)))
    borders = _cells_along(ring_edges(shapes), band).select("cy", "cx", F.lit(True).alias("border")).distinct()
    placed = pts.join(borders, ["cy", "cx"], "left").select(
        "lat", "lon", F.when(F.col("border"), F.col("lat")).otherwise((F.col("cy") + 0.5) * band).alias("at_lat"),
        F.when(F.col("border"), F.col("lon")).otherwise((F.col("cx") + 0.5) * band).alias("at_lon"))
    asked = placed.select(F.col("at_lat").alias("lat"), F.col("at_lon").alias("lon")).distinct()
    found = _exact(asked, shapes, band).select(F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon"), "c")
    return placed.join(found, ["at_lat", "at_lon"]).select(
        "lat", "lon", F.col("c.stcountyfp").alias("stcountyfp"), F.col("c.countyname").alias("countyname"))


def reverse_geocode(rows: DataFrame, shapes: DataFrame, lat: str = "latitude",
                    lon: str = "longitude") -> DataFrame:
    """Add ``countyname`` and ``stcountyfp`` of the county holding each row's point.

    Every input row is kept. A NULL coordinate gives countyname 'NA' and a
    NULL code; a point outside every county gives NULL for both. Each
    distinct point is located once, however many rows repeat it.
    """
    located = locate_points(rows, shapes, lat, lon)
    joined = rows.join(located, (rows[lat] == located["lat"]) & (rows[lon] == located["lon"]),
                       "left")
    missing_point = rows[lat].isNull() | rows[lon].isNull()
    return joined.select(
        *[rows[c] for c in rows.columns],
        F.when(missing_point, F.lit(NOT_AVAILABLE)).otherwise(located["countyname"])
        .alias("countyname"),
        F.when(missing_point, F.lit(None).cast("string")).otherwise(located["stcountyfp"])
        .alias("stcountyfp"))


def _cells_along(edges: DataFrame, cell: float) -> DataFrame:
    """Edges copied into every grid cell (cy, cx) they pass through.

    The number of copies grows with an edge's length, not with the area of the
    box around it.
    """
    # A hair's breadth more on all sides, for edges that run along cell limits.
    pad = ON_LINE_DEGREES
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.withColumn("cy", F.explode(F.sequence(
        F.floor((low - pad) / cell), F.floor((high + pad) / cell))))

    def lon_at(lat: Column) -> Column:
        inside = F.least(F.greatest(lat, low), high)
        return F.col("x1") + (inside - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    level = F.col("y1") == F.col("y2")
    a = F.when(level, F.col("x1")).otherwise(lon_at(F.col("cy") * cell - pad))
    b = F.when(level, F.col("x2")).otherwise(lon_at((F.col("cy") + 1) * cell + pad))
    return rows.withColumn("cx", F.explode(F.sequence(
        F.floor((F.least(a, b) - pad) / cell), F.floor((F.greatest(a, b) + pad) / cell))))


def county_adjacency(shapes: DataFrame, cell: float = BAND_DEGREES) -> DataFrame:
    """Ordered pairs (county_a < county_b) that share a stretch of border.

    Two counties are neighbours when an edge of one runs along an edge of the
    other for more than a point, whichever way each is drawn and wherever each
    has its vertices. Touching at a vertex alone never counts. Edges meet in
    the grid cells they pass through.
    """
    edges = (ring_edges(shapes).drop("ring_no", "countyname")
             .where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2"))).distinct())
    placed = _cells_along(edges, cell)
    a, b = placed.alias("a"), placed.alias("b")

    def along(e: str, o: str) -> Column:
        """Whether edge o lies on the line of edge e and overlaps it."""
        dx, dy = F.col(f"{e}.x2") - F.col(f"{e}.x1"), F.col(f"{e}.y2") - F.col(f"{e}.y1")
        length = F.hypot(dx, dy)

        def off(n: int) -> Column:
            return F.abs(dx * (F.col(f"{o}.y{n}") - F.col(f"{e}.y1"))
                         - dy * (F.col(f"{o}.x{n}") - F.col(f"{e}.x1"))) / length

        def at(n: int) -> Column:
            return (dx * (F.col(f"{o}.x{n}") - F.col(f"{e}.x1"))
                    + dy * (F.col(f"{o}.y{n}") - F.col(f"{e}.y1"))) / length
        shared = F.least(length, F.greatest(at(1), at(2))) - F.greatest(F.lit(0.0), F.least(at(1), at(2)))
        return (off(1) <= ON_LINE_DEGREES) & (off(2) <= ON_LINE_DEGREES) & (shared > ON_LINE_DEGREES)

    same_cell = (F.col("a.cy") == F.col("b.cy")) & (F.col("a.cx") == F.col("b.cx"))
    met = a.join(b, same_cell & (F.col("a.stcountyfp") < F.col("b.stcountyfp")) & (along("a", "b") | along("b", "a")))
    return met.select(F.col("a.stcountyfp").alias("county_a"), F.col("b.stcountyfp").alias("county_b")).distinct()
