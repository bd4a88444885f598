"""Aircraft-level views: the latest observation of every address and the
figures counted over aircraft instead of observations.

"Latest" is a total order, so choosing the first row per key is an aggregate
(``min`` over a sort-key struct) rather than a window: each task reduces its
rows to one per address before the shuffle, so a hot address shared by many
transponders costs one row per task, not a third of the data in one task.
The same rule merges a stored state with new observations, which makes
upserts order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.buckets import airborne, grounded
from airstate.functions.text import strip_whitespace
from airstate.operators.dashboard import TOP_K, active_cutoff, is_active, top_of_counts
from airstate.schema import OBSERVATION_NAMES
from airstate.sources.workspace import cut_lineage

# Columns compared after contact time and position time, in schema order.
_TIE_COLUMNS = [n for n in OBSERVATION_NAMES if n not in ("icao24", "time_position", "last_contact")]


def _descending(name: str) -> list[Column]:
    """Sort-key fields for a BIGINT column descending, NULLs last."""
    c = F.col(name)
    return [c.isNull(), F.bitwise_not(c)]


def _ascending(name: str) -> list[Column]:
    """Sort-key fields for a column ascending, NULLs last (NaN above numbers,
    false before true, strings by code point)."""
    c = F.col(name)
    return [c.isNull(), c]


def latest_rank_key() -> Column:
    """Struct whose smallest value is the latest observation: last_contact
    descending, time_position descending, then the other columns ascending,
    NULLs last throughout."""
    fields = _descending("last_contact") + _descending("time_position")
    for name in _TIE_COLUMNS:
        fields += _ascending(name)
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def first_per_key(rows: DataFrame, key: str, rank_key: Column, payload: list[str]) -> DataFrame:
    """The first row per ``key`` by ``rank_key``, smallest first: one aggregate,
    partial per task and final per key."""
    best = rows.groupBy(key).agg(
        F.min(F.struct(rank_key.alias("key"), F.struct(*[F.col(c) for c in payload]).alias("row"))).alias("_best")
    )
    return best.select(key, *[F.col(f"_best.row.{c}").alias(c) for c in payload])


def latest_per_aircraft(observations: DataFrame) -> DataFrame:
    """One row per exact non-NULL icao24: its latest observation."""
    keyed = observations.where(F.col("icao24").isNotNull())
    others = [n for n in OBSERVATION_NAMES if n != "icao24"]
    return first_per_key(keyed, "icao24", latest_rank_key(), others)


def merge_latest(state: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into a latest-observation state.  The result equals
    ranking all candidates at once, and merging the same rows again changes
    nothing."""
    return latest_per_aircraft(state.select(*OBSERVATION_NAMES).unionByName(observations.select(*OBSERVATION_NAMES)))


def distinct_aircraft_stats(observations: DataFrame, as_of: int | None = None) -> DataFrame:
    """Headline figures over aircraft, each counted by its latest observation."""
    latest = latest_per_aircraft(observations)
    cutoff = active_cutoff(as_of)
    return latest.agg(
        F.count(F.lit(1)).alias("total_aircraft"),
        F.count_if(is_active(F.col("last_contact"), cutoff)).alias("active_aircraft"),
        F.count_if(airborne(F.col("on_ground"))).alias("airborne_aircraft"),
        F.count_if(grounded(F.col("on_ground"))).alias("grounded_aircraft"),
    )


def distinct_aircraft_top_countries(observations: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k countries with the most aircraft, each aircraft counted once
    under the country of its latest observation."""
    latest = latest_per_aircraft(observations)
    counts = (
        latest.where(F.col("origin_country").isNotNull())
        .groupBy(F.col("origin_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_of_counts(counts, k)


def aircraft_by_country(observations: DataFrame) -> DataFrame:
    """Aircraft seen under each country: observations and the first and last
    contact time per (country, address) pair."""
    return (
        observations.where(F.col("origin_country").isNotNull() & F.col("icao24").isNotNull())
        .groupBy("origin_country", "icao24")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("last_contact").alias("first_contact"),
            F.max("last_contact").alias("last_contact"),
        )
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def callsign_last_position(observations: DataFrame) -> DataFrame:
    """Where each flight was last seen: per cleaned call sign, the position
    with the latest position time (then latest contact, then address,
    latitude and longitude ascending)."""
    cleaned = strip_whitespace(F.col("callsign"))
    candidates = observations.select(
        cleaned.alias("callsign"), "icao24", "time_position", "last_contact", "latitude", "longitude"
    ).where(
        F.col("callsign").isNotNull()
        & (F.length("callsign") > 0)
        & F.col("time_position").isNotNull()
        & _finite(F.col("latitude"))
        & _finite(F.col("longitude"))
    )
    key = F.struct(
        F.bitwise_not(F.col("time_position")).alias("k0"),
        *[f.alias(f"k{i + 1}") for i, f in enumerate(_descending("last_contact") + _ascending("icao24"))],
        F.col("latitude").alias("k4"),
        F.col("longitude").alias("k5"),
    )
    payload = ["icao24", "time_position", "latitude", "longitude"]
    return first_per_key(candidates, "callsign", key, payload)


# HyperLogLog sketch size: 2^14 buckets, a relative standard error near 0.8%.
SKETCH_LG_K = 14


def country_sketches(observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of the addresses per country value, the NULL
    country included.  Sketches have a fixed size and merge, so the per-task
    partial sketches are all that crosses the shuffle, and sketches can be
    kept and combined later."""
    return observations.groupBy("origin_country").agg(F.hll_sketch_agg("icao24", lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Stacked country sketches folded into one sketch per country value."""
    return sketches.groupBy("origin_country").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimates_from_sketches(sketches: DataFrame) -> DataFrame:
    """Per-country estimates plus the overall row (country NULL) from one
    sketch per country value."""
    per_country = sketches.where(F.col("origin_country").isNotNull()).select(
        "origin_country", F.hll_sketch_estimate("sketch").alias("aircraft")
    )
    overall = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft")).select(
        F.lit(None).cast("string").alias("origin_country"), "aircraft"
    )
    return per_country.unionByName(overall).select("origin_country", F.col("aircraft").cast("bigint").alias("aircraft"))


def approx_distinct_aircraft(observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct addresses per country, plus one overall row with
    country NULL, from one scan.  The overall figure is the union of every
    country's sketch (rows without a country included), so an address seen
    under several countries counts once overall and once in each country.
    Runs one job when called."""
    # One small row per country value: materialised once, read by both parts.
    return estimates_from_sketches(cut_lineage(country_sketches(observations, lg_k)))


#: Seconds without a position after which an aircraft's next track begins.
TRACK_GAP = 300


def aircraft_tracks(observations: DataFrame, gap: int = TRACK_GAP) -> DataFrame:
    """Every reported position of every aircraft in order of time, with the
    seconds since the aircraft's previous one and the time its track began.

    Times are compared per day first, so an address shared by many transponders
    is spread over many tasks; only the first and last time of each day's tracks
    are then compared over all days."""
    points = (
        observations.where(
            F.col("icao24").isNotNull() & F.col("time_position").isNotNull() & _finite(F.col("latitude")) & _finite(F.col("longitude"))
        )
        .select("icao24", "time_position", "longitude", "latitude")
        .distinct()
        .withColumn("day", F.floor(F.col("time_position") / 86400))
    )
    by_day = points.select("icao24", "day", "time_position").distinct()
    inside = Window.partitionBy("icao24", "day").orderBy("time_position")
    by_day = by_day.withColumn("previous", F.lag("time_position").over(inside))
    starts = F.when(F.col("previous").isNull() | (F.col("time_position") - F.col("previous") > gap), F.col("time_position"))
    by_day = by_day.withColumn("began", F.max(starts).over(inside))
    days = by_day.groupBy("icao24", "day").agg(
        F.min("time_position").alias("first"), F.max("time_position").alias("last"), F.max("began").alias("last_began")
    )
    over_days = Window.partitionBy("icao24").orderBy("day")
    days = days.withColumn("before", F.lag("last").over(over_days))
    joined = F.coalesce(F.col("first") - F.col("before") <= gap, F.lit(False))
    # A day that continues a track and holds no other start passes it on.
    own = F.when(~joined | (F.col("last_began") > F.col("first")), F.col("last_began"))
    days = days.withColumn("carried", F.last(own, ignorenulls=True).over(over_days.rowsBetween(Window.unboundedPreceding, -1)))
    days = days.select("icao24", "day", "first", "before", F.when(joined, F.col("carried")).otherwise(F.col("first")).alias("first_began"))
    times = by_day.join(days, ["icao24", "day"]).select(
        "icao24",
        "time_position",
        (F.col("time_position") - F.coalesce("previous", "before")).alias("seconds_since_previous"),
        F.when(F.col("began") == F.col("first"), F.col("first_began")).otherwise(F.col("began")).alias("track_start"),
    )
    return (
        points.drop("day")
        .join(times, ["icao24", "time_position"])
        .select("icao24", "time_position", "longitude", "latitude", "seconds_since_previous", "track_start")
        .orderBy("icao24", "time_position", "longitude", "latitude")
    )
