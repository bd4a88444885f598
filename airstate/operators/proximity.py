"""What is near what: distances on the globe, aircraft that came too close to
each other, airports, and the way from an aircraft's previous position.

Near places are found over grid cells: one side is in the cell of its place, the
other in all cells that its reach touches.  Bands of equal latitude are divided
into cells of about the same width in metres, so that cells near the poles span
more degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.operators.links import connected
from airstate.sources.workspace import cut_lineage

EARTH_RADIUS = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS * 3.141592653589793 / 180

#: Two aircraft were too close within these seconds, horizontal and vertical metres.
APPROACH_SECONDS, APPROACH_METRES, APPROACH_HEIGHT = 20, 9260.0, 300.0
#: An airport's places are linked over this distance, and so many aircraft used it.
AIRPORT_REACH, AIRPORT_AIRCRAFT = 5000.0, 2
#: Seconds of history that one task searches for an aircraft's previous position.
BLOCK_SECONDS = 3600


def great_circle(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Metres between two places on a sphere (haversine formula)."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    north, east = half(latitude, to_latitude), half(longitude, to_longitude)
    root = north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * east * east
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(root, F.lit(1.0))))


def on_globe(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Whether both are present and within the globe's range."""
    return F.col(longitude).between(-180, 180) & F.col(latitude).between(-90, 90)


def _columns(band: Column, height: float) -> Column:
    """Cells of a band of ``height`` degrees: at least as wide as it is high."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / height))


def _column(longitude: Column, columns: Column) -> Column:
    return F.floor((longitude + 180) / 360 * columns)


def home_cell(latitude: Column, longitude: Column, height: float) -> Column:
    """The cell of a place, as a number."""
    band = F.floor((latitude + 90) / height)
    columns = _columns(band, height)
    return band * (1 << 32) + F.pmod(_column(longitude, columns), columns)


def cells_within(latitude: Column, longitude: Column, metres: float, height: float) -> Column:
    """All cells with places at most ``metres`` from a place."""
    reach = metres / METRES_PER_DEGREE * (1 + 1e-9)
    near_pole = F.abs(latitude) + reach >= 90
    aside = F.degrees(F.asin(F.least(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(latitude)), F.lit(1.0)))) * (1 + 1e-9)

    def in_band(band: Column) -> Column:
        columns = _columns(band, height)
        west = F.when(near_pole, F.lit(0)).otherwise(_column(longitude - aside, columns))
        east = F.when(near_pole, columns - 1).otherwise(F.least(_column(longitude + aside, columns), west + columns - 1))
        return F.transform(F.sequence(west, east), lambda column: band * (1 << 32) + F.pmod(column, columns))

    bands = F.sequence(F.floor((latitude + 90 - reach) / height), F.floor((latitude + 90 + reach) / height))
    return F.array_distinct(F.flatten(F.transform(bands, in_band)))


def close_approaches(
    observations: DataFrame,
    seconds: int = APPROACH_SECONDS,
    metres: float = APPROACH_METRES,
    height: float = APPROACH_HEIGHT,
) -> DataFrame:
    """Pairs of aircraft that were within all three limits of each other in the
    air: how many pairs of their positions were, how near, and when.

    A position is compared in its own cell of space and time, its home, and in
    the later ones that the limits touch.  Each pair of positions meets once: at
    home of the one whose home is later."""
    names = ["icao24", "time_position", "longitude", "latitude", "baro_altitude"]
    airborne = observations.where((F.col("on_ground") == F.lit(False)) & F.col("icao24").isNotNull() & on_globe())
    airborne = airborne.where((F.abs("baro_altitude") < float("inf")) & F.col("time_position").between(-(1 << 53), 1 << 53))
    size, period = 4 * metres / METRES_PER_DEGREE, 3 * seconds
    latitude, longitude, time = F.col("latitude"), F.col("longitude"), F.col("time_position")
    at = lambda when: F.floor(when / period)
    positions = airborne.select(*names).distinct().withColumns({"period": at(time), "cell": home_cell(latitude, longitude, size)})
    # Without this, the join adds the condition on one side only, and the two
    # sides no longer share the scan and shuffle of the distinct positions.
    positions = positions.where(F.col("period").isNotNull() & F.col("cell").isNotNull())
    others = positions.select("period", "cell", *[F.col(name).alias(f"_{name}") for name in names])
    home, reached = F.struct("period", "cell"), F.struct("to_period", "to_cell")
    placed = (
        positions.withColumn("to_cell", F.explode(cells_within(latitude, longitude, metres, size)))
        .withColumn("to_period", F.explode(F.sequence(at(time), at(time + seconds))))
        .where(reached >= home)
        .select(*names, F.col("to_period").alias("period"), F.col("to_cell").alias("cell"))
    )
    distance = great_circle(latitude, longitude, F.col("_latitude"), F.col("_longitude"))
    # Two positions with the same home meet twice there; one of the times counts.
    away = (F.col("period") != at(time)) | (F.col("cell") != home_cell(latitude, longitude, size))
    pairs = placed.join(others, ["cell", "period"]).where(
        (F.col("icao24") != F.col("_icao24"))
        & (F.abs(time - F.col("_time_position")) <= seconds)
        & (F.abs(F.col("baro_altitude") - F.col("_baro_altitude")) <= height)
        & (distance <= metres)
        & ((F.col("icao24") < F.col("_icao24")) | away)
    )
    return (
        pairs.withColumn("metres", distance)
        .groupBy(F.least("icao24", "_icao24").alias("aircraft_a"), F.greatest("icao24", "_icao24").alias("aircraft_b"))
        .agg(
            F.count("*").alias("approaches"),
            F.min("metres").alias("closest_m"),
            F.min(F.least("time_position", "_time_position")).alias("first_time"),
            F.max(F.greatest("time_position", "_time_position")).alias("last_time"),
        )
    )


def _fields(places: DataFrame, reach: float) -> DataFrame:
    """``places(latitude, longitude)`` with ``field``: the same number for places
    that are connected by links of at most ``reach``.

    Cells are so small that all places of one are linked.  Links between the
    first places of cells connect most of what belongs together; places are
    compared one by one only where two cells may be linked and aren't connected
    yet."""
    size = reach / 3 / METRES_PER_DEGREE
    places = places.withColumn("cell", home_cell(F.col("latitude"), F.col("longitude"), size))
    first = places.groupBy("cell").agg(F.min(F.struct("latitude", "longitude")).alias("place")).select("cell", "place.*")

    def pairs(one: DataFrame, metres: float) -> DataFrame:
        wide = 4 * metres / METRES_PER_DEGREE
        latitude, longitude = F.col("latitude"), F.col("longitude")
        other = one.select(*[F.col(c).alias(f"_{c}") for c in one.columns], home_cell(latitude, longitude, wide).alias("wide"))
        near = one.withColumn("wide", F.explode(cells_within(latitude, longitude, metres, wide))).join(other, "wide")
        distance = great_circle(latitude, longitude, F.col("_latitude"), F.col("_longitude"))
        return near.where("cell < _cell").withColumn("metres", distance).where(F.col("metres") <= metres)

    # Two cells hold linked places only if their first places are this near.
    around = cut_lineage(pairs(first, 4 * reach).select("cell", "_cell", "metres"))
    sure = connected(around.where(F.col("metres") <= reach).select(F.col("cell").alias("a"), F.col("_cell").alias("b")))
    cells = first.select("cell").join(sure.withColumnRenamed("node", "cell"), "cell", "left")
    cells = cut_lineage(cells.select("cell", F.coalesce("root", "cell").alias("part")))
    open_ = around.join(cells, "cell").join(cells.toDF("_cell", "_part"), "_cell").where("part <> _part")
    other = places.select(F.col("cell").alias("_cell"), F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"))
    distance = great_circle(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    links = open_.join(places, "cell").join(other, "_cell").where(distance <= reach).select(F.col("part").alias("a"), F.col("_part").alias("b"))
    joined = connected(links.distinct()).toDF("part", "root")
    cells = cells.join(joined, "part", "left").select("cell", F.coalesce("root", "part").alias("field"))
    return places.join(cells, "cell").drop("cell")


def place_columns() -> list[Column]:
    """Longitude and latitude, with 0.0 for -0.0 so that equal places join."""
    return [(F.col(name) + 0.0).alias(name) for name in ("longitude", "latitude")]


def on_ground(observations: DataFrame) -> DataFrame:
    """Observations with a position of an aircraft on the ground."""
    return observations.where(F.col("on_ground") & F.col("icao24").isNotNull() & F.col("time_position").isNotNull() & on_globe())


def airport_places(observations: DataFrame, reach: float = AIRPORT_REACH, least: int = AIRPORT_AIRCRAFT) -> DataFrame:
    """Places of all fields where at least ``least`` aircraft stood: ``airport``,
    the field's busiest place, with the positions at the place and the aircraft of
    the field."""
    used = on_ground(observations).select("icao24", "time_position", *place_columns()).distinct()
    used = cut_lineage(used.groupBy("latitude", "longitude", "icao24").agg(F.count("*").alias("positions")))
    fields = cut_lineage(_fields(used.select("latitude", "longitude").distinct(), reach))
    used = used.join(fields, ["latitude", "longitude"])
    aircraft = used.select("field", "icao24").distinct().groupBy("field").agg(F.count("*").alias("aircraft"))
    places = used.groupBy("field", "latitude", "longitude").agg(F.sum("positions").alias("positions"))
    busiest = places.groupBy("field").agg(F.min(F.struct((-F.col("positions")).alias("rank"), "latitude", "longitude")).alias("busiest"))
    airport = F.struct("busiest.latitude", "busiest.longitude").alias("airport")
    chosen = busiest.join(aircraft.where(F.col("aircraft") >= least), "field").select("field", airport, "aircraft")
    return places.join(chosen, "field").drop("field")


def airports(observations: DataFrame, reach: float = AIRPORT_REACH, least: int = AIRPORT_AIRCRAFT) -> DataFrame:
    """Fields where at least ``least`` aircraft stood: the busiest place, and the
    numbers of places, aircraft and positions."""
    fields = airport_places(observations, reach, least).groupBy("airport", "aircraft")
    fields = fields.agg(F.count("*").alias("places"), F.sum("positions").alias("positions"))
    return fields.select("airport.latitude", "airport.longitude", "places", "aircraft", "positions")


def position_check(messages: DataFrame, observations: DataFrame) -> DataFrame:
    """For each decoded message with a position, the way from its aircraft's
    previous stored one, and the speed that this needs.

    History and messages are put in order of time together, in blocks of an hour;
    only the last time of each block is carried on over all blocks.  So an
    address shared by many transponders is spread over many tasks."""
    placed = lambda rows: rows.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull() & on_globe())
    place = ["icao24", "time_position", "longitude", "latitude"]
    stored = placed(observations).select(*place).distinct()
    asked = placed(messages).select("partition", "offset", *place)
    block = F.floor(F.col("time_position") / BLOCK_SECONDS).alias("block")
    times = stored.select("icao24", "time_position", block, F.col("time_position").alias("stored")).distinct()
    wanted = asked.select("icao24", "time_position", block, F.lit(None).cast("long").alias("stored")).distinct()
    merged = times.unionByName(wanted)
    within = Window.partitionBy("icao24", "block").orderBy("time_position").rangeBetween(Window.unboundedPreceding, -1)
    over_blocks = Window.partitionBy("icao24").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = merged.groupBy("icao24", "block").agg(F.max("stored").alias("last"))
    last = last.select("icao24", "block", F.max("last").over(over_blocks).alias("carried"))
    previous = merged.withColumn("previous", F.max("stored").over(within)).where("stored is null").drop("stored")
    previous = previous.join(last, ["icao24", "block"]).select("icao24", "time_position", F.coalesce("previous", "carried").alias("previous"))
    before = stored.select(
        "icao24", F.col("time_position").alias("previous"), F.col("longitude").alias("_longitude"), F.col("latitude").alias("_latitude")
    )
    distance = great_circle(F.col("_latitude"), F.col("_longitude"), F.col("latitude"), F.col("longitude"))
    seconds = F.col("time_position") - F.col("previous")
    return (
        asked.join(previous, ["icao24", "time_position"])
        .join(before, ["icao24", "previous"])
        .groupBy("partition", "offset", "icao24", seconds.alias("seconds"))
        .agg(F.min(distance).alias("distance_m"))
        .withColumn("speed", F.col("distance_m") / F.col("seconds"))
    )
