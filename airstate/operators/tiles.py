"""Traffic per map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The deepest zoom level, and the latitude where web maps end.
MAX_ZOOM, MAX_LATITUDE = 10, 85.05


def traffic_density(observations: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Positions and distinct aircraft per web-map tile at every zoom level up to
    ``max_zoom``.  A position repeated in the history counts once.

    Positions are counted per aircraft and tile at the deepest level first.  Each
    higher level halves the tile numbers, so one scan serves all levels."""
    positions = observations.where(
        """icao24 is not null and time_position is not null and longitude >= -180 and longitude < 180"""
    ).where(F.abs("latitude") <= MAX_LATITUDE)
    positions = positions.select("icao24", "time_position", "longitude", "latitude").distinct()
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.asinh(F.tan(F.radians("latitude"))) / F.lit(3.141592653589793)) / 2
    deepest = positions.groupBy(
        "icao24", *[F.floor(F.lit(2**max_zoom) * at).alias(name) for name, at in (("x", across), ("y", down))]
    ).agg(F.count("*").alias("positions"))
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    tile = [F.expr(f"cast(shiftright({name}, {max_zoom} - zoom) as int)").alias(name) for name in ("x", "y")]
    per_aircraft = levels.groupBy("zoom", *tile, "icao24").agg(F.sum("positions").alias("positions"))
    return per_aircraft.groupBy("zoom", "x", "y").agg(F.sum("positions").alias("positions"), F.count("*").alias("aircraft"))
