"""Flights of each aircraft, from first to last airborne contact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.text import strip_whitespace
from airstate.operators.proximity import airport_places, on_ground, place_columns
from airstate.sources.workspace import cut_lineage

#: Seconds without a contact after which a flight has ended.
SILENCE = 6 * 3600


def contacts(observations: DataFrame) -> DataFrame:
    """One row per aircraft and contact time: whether any row says grounded, and
    the smallest cleaned call sign.

    Rows are dealt to tasks by aircraft and day, so comparing the contacts of a
    day needs no other shuffle."""
    callsign, time = strip_whitespace(F.col("callsign")), F.col("last_contact")
    return (
        observations.where(F.col("icao24").isNotNull() & F.col("on_ground").isNotNull() & (time != 0))
        .select(
            "icao24",
            F.floor(time / 86400).alias("day"),
            time.alias("time"),
            "on_ground",
            F.when(F.length(callsign) > 0, callsign).alias("callsign"),
        )
        .repartition("icao24", "day")
        .groupBy("icao24", "day", "time")
        .agg(F.max("on_ground").alias("grounded"), F.min("callsign").alias("callsign"))
    )


def _near(gap: Column, silence: int) -> Column:
    """Whether there is a neighbour, and the gap to it is no longer than ``silence``."""
    return F.coalesce(gap <= silence, F.lit(False))


def _legs(by_day: DataFrame, silence: int) -> DataFrame:
    """The part of each flight within a day, from ``start`` to ``end``.  A grounded
    contact that is the first or last of its day has a row too, for comparison
    with the days around it."""
    contact = F.struct("time", "grounded")
    inside = Window.partitionBy("icao24", "day").orderBy("time")
    by_day = by_day.withColumns({"before": F.lag(contact).over(inside), "after": F.lead(contact).over(inside)})
    first, last = F.col("before").isNull(), F.col("after").isNull()
    near_before = _near(F.col("time") - F.col("before.time"), silence)
    near_after = _near(F.col("after.time") - F.col("time"), silence)
    starts = F.col("grounded") | ~near_before | F.col("before.grounded")
    return (
        by_day.withColumn("start", F.max(F.when(starts, F.col("time"))).over(inside))
        .where(~F.col("grounded") | first | last)
        .groupBy("icao24", "day", "start")
        .agg(
            F.max("time").alias("end"),
            F.max("grounded").alias("grounded"),
            F.max(F.when(F.col("callsign").isNotNull(), F.struct("time", "callsign"))).alias("named"),
            F.max(F.when(near_before & F.col("before.grounded"), F.col("before.time"))).alias("takeoff_at"),
            F.max(F.when(near_after & F.col("after.grounded"), F.col("after.time"))).alias("landing_at"),
            F.max(first).alias("first_of_day"),
            F.max(last).alias("last_of_day"),
        )
    )


def flight_log(observations: DataFrame, silence: int = SILENCE) -> DataFrame:
    """One row per flight: a longest run of airborne contacts, each at most
    ``silence`` seconds after the one before."""
    seen = [F.col(f"{name}_at").isNotNull().alias(f"{name}_seen") for name in ("takeoff", "landing")]
    return flights(observations, silence).select("icao24", "first_contact", "last_contact", "callsign", *seen)


def flights(observations: DataFrame, silence: int = SILENCE) -> DataFrame:
    """The flight log with ``takeoff_at`` and ``landing_at``: the times of the
    grounded contacts directly before and after a flight, NULL if there is none
    within ``silence`` seconds.

    Contacts are compared within each day; only the first and last leg of a day
    are compared over all days, so an address shared by many transponders is
    spread over many tasks."""
    inner = ~F.col("first_of_day") & ~F.col("last_of_day")
    legs = _legs(contacts(observations), silence).withColumn("inner_day", F.when(inner, F.col("day")))
    over_days = Window.partitionBy("icao24", "inner_day").orderBy("start")
    legs = legs.withColumns(
        {
            "before": F.when(F.col("first_of_day"), F.lag(F.struct("end", "grounded")).over(over_days)),
            "after": F.when(F.col("last_of_day"), F.lead(F.struct("start", "grounded")).over(over_days)),
        }
    )
    near_before = _near(F.col("start") - F.col("before.end"), silence)
    near_after = _near(F.col("after.start") - F.col("end"), silence)
    starts = F.col("grounded") | ~near_before | F.col("before.grounded")
    takeoff_at = F.when(near_before & F.col("before.grounded"), F.col("before.end"))
    landing_at = F.when(near_after & F.col("after.grounded"), F.col("after.start"))
    return (
        legs.withColumn("first_contact", F.max(F.when(starts, F.col("start"))).over(over_days))
        .where(~F.col("grounded"))
        .groupBy("icao24", "inner_day", "first_contact")
        .agg(
            F.max("end").alias("last_contact"),
            F.max("named")["callsign"].alias("callsign"),
            F.max(F.coalesce("takeoff_at", takeoff_at)).alias("takeoff_at"),
            F.max(F.coalesce("landing_at", landing_at)).alias("landing_at"),
        )
        .drop("inner_day")
    )


def flight_routes(observations: DataFrame) -> DataFrame:
    """Flights and aircraft per pair of airports, NULL where an end is unknown.
    An end is known if a record of the grounded contact there has a position at
    an airport; of several airports, that with the smallest coordinates counts."""
    flown = cut_lineage(flights(observations).select("icao24", "takeoff_at", "landing_at"))
    places = airport_places(observations).select("latitude", "longitude", "airport")
    stood = on_ground(observations).select("icao24", F.col("last_contact").alias("time"), *place_columns()).distinct()
    ends = flown.select("icao24", F.explode(F.array("takeoff_at", "landing_at")).alias("time")).where("time is not null").distinct()
    known = stood.join(ends, ["icao24", "time"]).join(places, ["latitude", "longitude"])
    known = cut_lineage(known.groupBy("icao24", "time").agg(F.min("airport").alias("airport")))
    for at, name in (("takeoff_at", "origin"), ("landing_at", "destination")):
        flown = flown.join(known.select("icao24", F.col("time").alias(at), F.col("airport").alias(name)), ["icao24", at], "left")
    names = {"from_latitude": "origin.latitude", "from_longitude": "origin.longitude", "to_latitude": "destination.latitude", "to_longitude": "destination.longitude"}
    per_aircraft = flown.groupBy(*[F.col(column).alias(name) for name, column in names.items()], "icao24").agg(F.count("*").alias("flights"))
    return per_aircraft.groupBy(*names).agg(F.sum("flights").alias("flights"), F.count("*").alias("aircraft"))
