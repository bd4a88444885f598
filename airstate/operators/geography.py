"""Which aircraft are over a country, and how many in each hour.

Boundaries are polygons: one row per ring, ``(country STRING, ring
ARRAY<STRUCT<longitude: DOUBLE, latitude: DOUBLE>>)``, a country with several parts
having several rows.  Each ring is spread over the grid cells its bounding
box covers; positions join the rings of their own cell by equality, and an
exact even-odd (ray casting) test over the ring's edges decides.  Work per
position is bounded by the rings sharing its cell, never by the number of
boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.operators.aircraft import latest_per_aircraft
from airstate.sources.workspace import cut_lineage

CELL_DEGREES = 1.0
#: Height of the bands that a ring's edges are spread over.
BAND_DEGREES = 0.25


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("bigint")


def _outlines(boundaries: DataFrame) -> DataFrame:
    """Rings that enclose something; one with a missing or infinite corner has no
    outline."""
    corner = lambda p: _finite(p["longitude"]) & _finite(p["latitude"])
    return boundaries.where((F.size("ring") > 2) & F.forall("ring", corner))


def numbered_rings(boundaries: DataFrame) -> DataFrame:
    """(ring_id, country, ring) with a bounding box per ring that encloses
    something."""
    return _outlines(boundaries).select(
        F.monotonically_increasing_id().alias("ring_id"),
        "country",
        "ring",
        F.array_min(F.transform("ring", lambda p: p["longitude"])).alias("x0"),
        F.array_max(F.transform("ring", lambda p: p["longitude"])).alias("x1"),
        F.array_min(F.transform("ring", lambda p: p["latitude"])).alias("y0"),
        F.array_max(F.transform("ring", lambda p: p["latitude"])).alias("y1"),
    )


def ring_cells(rings: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """(cell_x, cell_y, ring_id): every grid cell a ring's bounding box
    touches.  Only the ring's id is repeated per cell, never its vertices;
    the count is bounded by the globe's cells times the rings overlapping a
    cell, not by the telemetry."""
    xs = F.sequence(_cell(F.col("x0"), cell_degrees), _cell(F.col("x1"), cell_degrees))
    ys = F.sequence(_cell(F.col("y0"), cell_degrees), _cell(F.col("y1"), cell_degrees))
    return (
        rings.select("ring_id", F.explode(xs).alias("cell_x"), ys.alias("_ys"))
        .select("cell_x", F.explode("_ys").alias("cell_y"), "ring_id")
    )


def point_in_ring(lon: Column, lat: Column, ring: Column) -> Column:
    """Even-odd rule: a point is inside when a ray from it crosses the ring's
    edges an odd number of times."""
    n = F.size(ring)

    def crossing(acc: Column, i: Column) -> Column:
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + n - 1, n) + 1)
        straddles = (a["latitude"] > lat) != (b["latitude"] > lat)
        x_at = (b["longitude"] - a["longitude"]) * (lat - a["latitude"]) / (b["latitude"] - a["latitude"]) + a["longitude"]
        return acc + F.when(straddles & (lon < x_at), F.lit(1)).otherwise(F.lit(0))

    crossings = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), crossing)
    return (n >= 3) & (F.pmod(crossings, F.lit(2)) == 1)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def aircraft_over_country(
    observations: DataFrame,
    boundaries: DataFrame,
    country: str | None = None,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Aircraft whose latest reported position lies inside a country (all
    countries, or only ``country``): one row per (country, aircraft).

    Positions join the ring ids of their grid cell by equality, then the
    candidate rings by id, then the exact test runs; Spark chooses each
    join by the sides' sizes.  Runs small jobs when called (materialising the
    boundary tables)."""
    if country is not None:
        boundaries = boundaries.where(F.col("country") == F.lit(country))
    rings = cut_lineage(numbered_rings(boundaries))
    cells = cut_lineage(ring_cells(rings, cell_degrees))
    shapes = rings.select("ring_id", "country", "ring")
    latest = latest_per_aircraft(observations.where(_finite(F.col("latitude")) & _finite(F.col("longitude"))))
    points = latest.select(
        "icao24",
        "callsign",
        "origin_country",
        "latitude",
        "longitude",
        "last_contact",
        _cell(F.col("longitude"), cell_degrees).alias("cell_x"),
        _cell(F.col("latitude"), cell_degrees).alias("cell_y"),
    )
    candidates = points.join(cells, ["cell_x", "cell_y"]).join(shapes, "ring_id")
    inside = candidates.where(point_in_ring(F.col("longitude"), F.col("latitude"), F.col("ring")))
    # A point inside several rings of one country (an enclave's outer ring and
    # the country's own) is one aircraft over that country.
    return inside.select(
        "country", "icao24", "callsign", "origin_country", "latitude", "longitude", "last_contact"
    ).dropDuplicates(["country", "icao24"])


def edges_by_cell(boundaries: DataFrame) -> DataFrame:
    """(cell_x, band, country, edges) per ring of ``boundaries(ring_id, country,
    ring)``: the edges that a ray eastward from a point of the cell may cross."""
    longitude, latitude = (lambda p: p["longitude"]), (lambda p: p["latitude"])
    rings = _outlines(boundaries)
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    edge = lambda a, b: F.struct(
        longitude(a).alias("xa"), latitude(a).alias("ya"), longitude(b).alias("xb"), latitude(b).alias("yb")
    )
    edges = rings.select(
        "ring_id",
        "country",
        _cell(F.array_min(F.transform("ring", longitude)), CELL_DEGREES).alias("west"),
        F.explode(F.zip_with("ring", following, edge)).alias("edge"),
    ).where("edge.ya != edge.yb")
    low, high = F.least("edge.ya", "edge.yb"), F.greatest("edge.ya", "edge.yb")
    bands = F.sequence(_cell(low, BAND_DEGREES), _cell(high, BAND_DEGREES))
    cells = F.sequence(F.col("west"), _cell(F.greatest("edge.xa", "edge.xb"), CELL_DEGREES))
    return (
        edges.withColumn("band", F.explode(bands))
        .withColumn("cell_x", F.explode(cells))
        .groupBy("ring_id", "country", "cell_x", "band")
        .agg(F.collect_list("edge").alias("edges"))
        .drop("ring_id")
    )


def country_traffic(observations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Distinct aircraft with a position inside each country in each UTC hour.
    Where countries overlap, each counts the aircraft.  A position is compared
    only with the edges of its own band, not with whole outlines."""
    lon, lat = F.col("longitude"), F.col("latitude")
    points = observations.where(
        F.col("icao24").isNotNull() & F.col("time_position").isNotNull() & _finite(lon) & _finite(lat)
    ).select(
        "icao24",
        (F.floor(F.col("time_position") / 3600) * 3600).alias("hour"),
        "longitude",
        "latitude",
        _cell(lon, CELL_DEGREES).alias("cell_x"),
        _cell(lat, BAND_DEGREES).alias("band"),
    )

    def crosses(e: Column) -> Column:
        at = e["xa"] + (e["xb"] - e["xa"]) * (lat - e["ya"]) / (e["yb"] - e["ya"])
        return ((e["ya"] > lat) != (e["yb"] > lat)) & (lon < at)

    inside = points.join(edges_by_cell(boundaries), ["cell_x", "band"]).where(F.size(F.filter("edges", crosses)) % 2 == 1)
    return inside.select("country", "hour", "icao24").distinct().groupBy("country", "hour").agg(F.count("*").alias("aircraft"))
