"""The dashboard's figures over an observation history.

Every function takes the observations as a DataFrame and returns a small
result.  Observations are rows, not aircraft: repeated and all-NULL rows
count.  Aggregates are partial-then-final, so skew between countries or
buckets costs nothing extra, and both rankings are top-k selections that never
sort the whole input.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.buckets import (
    airborne,
    altitude_bucket,
    grounded,
    speed_bucket,
    valid_airborne_measure,
)
from airstate.functions.clock import clock_text
from airstate.functions.text import display_text, grouped_digits, rounded_with_unit
from airstate.schema import RECENT_FIELDS

ACTIVE_WINDOW_SECONDS = 300
TOP_K = 10
GROUND_LABEL = "Yerde"
AIR_LABEL = "Havada"

STATS_NAMES = ["total_flights", "active_flights", "airborne_flights", "grounded_flights"]


def resolve_as_of(as_of: int | None) -> int:
    """The reading time in whole epoch seconds, resolved once per call."""
    return int(time.time()) if as_of is None else int(as_of)


def active_cutoff(as_of: int | None, window: int = ACTIVE_WINDOW_SECONDS) -> int:
    return resolve_as_of(as_of) - window


def is_active(last_contact: Column, cutoff: int) -> Column:
    """Contact at or after the cutoff.  No upper bound: future times count."""
    return last_contact >= F.lit(cutoff)


# --- headline figures ----------------------------------------------------


def headline_stats(observations: DataFrame, as_of: int | None = None) -> DataFrame:
    """The four headline figures in one pass; one row, zeros on empty input."""
    cutoff = active_cutoff(as_of)
    return observations.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(is_active(F.col("last_contact"), cutoff)).alias("active_flights"),
        F.count_if(airborne(F.col("on_ground"))).alias("airborne_flights"),
        F.count_if(grounded(F.col("on_ground"))).alias("grounded_flights"),
    )


def total_count(observations: DataFrame) -> DataFrame:
    return observations.agg(F.count(F.lit(1)).alias("total_flights"))


def active_count(observations: DataFrame, as_of: int | None = None) -> DataFrame:
    cutoff = active_cutoff(as_of)
    return observations.agg(F.count_if(is_active(F.col("last_contact"), cutoff)).alias("active_flights"))


def airborne_count(observations: DataFrame) -> DataFrame:
    return observations.agg(F.count_if(airborne(F.col("on_ground"))).alias("airborne_flights"))


def grounded_count(observations: DataFrame) -> DataFrame:
    return observations.agg(F.count_if(grounded(F.col("on_ground"))).alias("grounded_flights"))


# --- rankings ------------------------------------------------------------


def country_counts(observations: DataFrame) -> DataFrame:
    """Rows per exact country value; NULL left out, '' is a country."""
    return (
        observations.where(F.col("origin_country").isNotNull())
        .groupBy(F.col("origin_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def country_order() -> list[Column]:
    return [F.col("count").desc(), F.col("country").asc()]


def top_of_counts(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest (country, count) rows, ties by country in code-point
    order."""
    return counts.orderBy(*country_order()).limit(k)


def top_countries(observations: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_of_counts(country_counts(observations), k)


def recent_order() -> list[Column]:
    """Latest contact first, then the other six fields ascending, NULLs last."""
    return [
        F.col("last_contact").desc_nulls_last(),
        F.col("icao24").asc_nulls_last(),
        F.col("callsign").asc_nulls_last(),
        F.col("origin_country").asc_nulls_last(),
        F.col("baro_altitude").asc_nulls_last(),
        F.col("velocity").asc_nulls_last(),
        F.col("on_ground").asc_nulls_last(),
    ]


def recent_sort_key() -> Column:
    """A struct whose ascending order is the latest-observation order, for
    sorting collected arrays: contact time descending, then the other six
    fields ascending with NULLs last."""
    parts = [F.bitwise_not(F.col("last_contact")).alias("k0")]
    for i, name in enumerate(["icao24", "callsign", "origin_country", "baro_altitude", "velocity", "on_ground"]):
        parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


def latest_candidates(observations: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k latest observations by contact time, seven fields, unformatted.
    Planned as a per-partition top-k and one small merge."""
    return (
        observations.where(F.col("last_contact").isNotNull())
        .select(*RECENT_FIELDS)
        .orderBy(*recent_order())
        .limit(k)
    )


def with_clock_text(recent: DataFrame, tz: str = "UTC") -> DataFrame:
    return recent.withColumn("last_contact_readable", clock_text(F.col("last_contact"), tz))


def recent_observations(observations: DataFrame, k: int = TOP_K, tz: str = "UTC") -> DataFrame:
    """The k latest observations with their contact time as clock text.  The
    text is formatted after the limit, for the survivors only."""
    return with_clock_text(latest_candidates(observations, k), tz)


# --- histograms ----------------------------------------------------------


def _histogram(observations: DataFrame, measure: str, label: Column) -> DataFrame:
    return (
        observations.where(valid_airborne_measure(F.col(measure), F.col("on_ground")))
        .groupBy(label.alias("range"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("range")
    )


def speed_histogram(observations: DataFrame) -> DataFrame:
    """Airborne ground speeds in five 100 m/s buckets; empty buckets absent;
    rows in label text order."""
    return _histogram(observations, "velocity", speed_bucket(F.col("velocity")))


def altitude_histogram(observations: DataFrame, convert_to_feet: bool = False) -> DataFrame:
    """Airborne barometric altitudes in six buckets under feet labels.  By
    default the stored metres are bucketed unconverted, as the dashboard does;
    ``convert_to_feet`` makes the labels true."""
    return _histogram(observations, "baro_altitude", altitude_bucket(F.col("baro_altitude"), convert_to_feet))


# --- display -------------------------------------------------------------


def recent_display(recent: DataFrame, ground_label: str = GROUND_LABEL, air_label: str = AIR_LABEL) -> DataFrame:
    """The latest-observations table as displayed: '-' fallbacks, measures
    rounded half up with units, a status label (NULL shows as airborne) and
    the clock time."""
    return recent.select(
        F.col("icao24"),
        display_text(F.col("callsign")).alias("callsign"),
        F.col("origin_country"),
        rounded_with_unit(F.col("baro_altitude"), "m").alias("altitude"),
        rounded_with_unit(F.col("velocity"), "m/s").alias("speed"),
        F.when(F.col("on_ground") == F.lit(True), F.lit(ground_label)).otherwise(F.lit(air_label)).alias("status"),
        F.col("last_contact_readable").alias("time"),
    )


def stats_display(stats: DataFrame, separator: str = ",") -> DataFrame:
    """The headline figures as text with digits grouped in threes."""
    return stats.select(*[grouped_digits(F.col(n), separator).alias(n) for n in STATS_NAMES])


def country_series(top: DataFrame) -> DataFrame:
    """The top-country rows as two parallel arrays for the chart; one row,
    empty arrays when there are no countries."""
    items = F.sort_array(
        F.collect_list(F.struct((-F.col("count")).alias("k"), F.col("country").alias("c"), F.col("count").alias("n")))
    )
    return top.agg(items.alias("_items")).select(
        F.transform("_items", lambda x: x["c"]).alias("labels"),
        F.transform("_items", lambda x: x["n"]).alias("counts"),
    )


# --- the whole document --------------------------------------------------


def dashboard_groups(observations: DataFrame, as_of: int | None = None) -> DataFrame:
    """Observation counts per (country, status, speed bucket, altitude bucket
    and, when ``as_of`` is given, active flag).

    Every figure of the document except the latest list derives from this
    small table, so the history is scanned once for all of them.  Its size is
    bounded by the key domains, not by the number of observations."""
    keys = [
        F.col("origin_country").alias("country"),
        F.col("on_ground"),
        F.when(valid_airborne_measure(F.col("velocity"), F.col("on_ground")), speed_bucket(F.col("velocity"))).alias(
            "speed_range"
        ),
        F.when(
            valid_airborne_measure(F.col("baro_altitude"), F.col("on_ground")),
            altitude_bucket(F.col("baro_altitude")),
        ).alias("altitude_range"),
    ]
    if as_of is not None:
        keys.append(F.coalesce(is_active(F.col("last_contact"), active_cutoff(as_of)), F.lit(False)).alias("active"))
    return observations.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def stats_from_groups(groups: DataFrame) -> DataFrame:
    """Headline figures from ``dashboard_groups`` built with ``as_of``."""

    def total(cond: Column | None = None) -> Column:
        n = F.col("n") if cond is None else F.when(cond, F.col("n"))
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")

    return groups.agg(
        total().alias("total_flights"),
        total(F.col("active")).alias("active_flights"),
        total(airborne(F.col("on_ground"))).alias("airborne_flights"),
        total(grounded(F.col("on_ground"))).alias("grounded_flights"),
    )


def _sum_by_key(groups: DataFrame, column: str, alias: str) -> DataFrame:
    """Counts per non-NULL value of one grouping column.

    The NULL group is dropped by a condition on an aggregate (how many keys
    are non-NULL), not by a filter on the key.  A key filter would be pushed
    below the shared pre-aggregation and make each consumer's scan different;
    this way every consumer reuses the same scan and shuffle."""
    return (
        groups.groupBy(F.col(column).alias(alias))
        .agg(F.sum("n").cast("bigint").alias("count"), F.count(F.col(column)).alias("_keyed"))
        .where(F.col("_keyed") > 0)
        .drop("_keyed")
    )


def country_counts_from_groups(groups: DataFrame) -> DataFrame:
    return _sum_by_key(groups, "country", "country")


def histogram_from_groups(groups: DataFrame, column: str) -> DataFrame:
    return _sum_by_key(groups, column, "range")


def _sorted_list(part: str, key: Column, item: Column) -> Column:
    """The items of one part of the union, sorted by key."""
    entries = F.collect_list(F.when(F.col("_part") == F.lit(part), F.struct(key.alias("k"), item.alias("v"))))
    return F.transform(F.sort_array(entries), lambda e: e["v"])


def assemble_document(
    stats: DataFrame, countries: DataFrame, recent: DataFrame, velocity: DataFrame, altitude: DataFrame
) -> DataFrame:
    """Combine the five small results into the one-row document.

    The parts are stacked with a union and folded by a single global
    aggregate; each list is sorted inside its array, since collecting does not
    keep order.  Empty parts give empty arrays and the stats row is always
    present."""
    recent_item = F.struct(*[F.col(c) for c in RECENT_FIELDS], F.col("last_contact_readable"))
    parts = [
        stats.select(
            F.lit("stats").alias("_part"), F.struct(*[F.col(n) for n in STATS_NAMES]).alias("_stats")
        ),
        countries.select(
            F.lit("countries").alias("_part"),
            F.struct((-F.col("count")).alias("k"), F.col("country").alias("c")).alias("_key"),
            F.struct("country", "count").alias("_country"),
        ),
        recent.select(F.lit("recent").alias("_part"), recent_sort_key().alias("_rkey"), recent_item.alias("_recent")),
        velocity.select(F.lit("velocity").alias("_part"), F.col("range").alias("_label"), F.struct("range", "count").alias("_bucket")),
        altitude.select(F.lit("altitude").alias("_part"), F.col("range").alias("_label"), F.struct("range", "count").alias("_bucket")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        F.max(F.col("_stats")).alias("stats"),
        _sorted_list("countries", F.col("_key"), F.col("_country")).alias("countries"),
        _sorted_list("recent", F.col("_rkey"), F.col("_recent")).alias("recentFlights"),
        _sorted_list("velocity", F.col("_label"), F.col("_bucket")).alias("velocity"),
        _sorted_list("altitude", F.col("_label"), F.col("_bucket")).alias("altitude"),
    )


def dashboard_document(
    observations: DataFrame, as_of: int | None = None, tz: str = "UTC", k: int = TOP_K
) -> DataFrame:
    """The dashboard's whole response as one row: stats, countries,
    recentFlights, velocity and altitude.

    All five parts derive from the one DataFrame passed in, whose file listing
    is fixed when it is created, so they describe the same moment."""
    as_of = resolve_as_of(as_of)
    groups = dashboard_groups(observations, as_of)
    return assemble_document(
        stats_from_groups(groups),
        top_of_counts(country_counts_from_groups(groups), k),
        recent_observations(observations, k, tz),
        histogram_from_groups(groups, "speed_range"),
        histogram_from_groups(groups, "altitude_range"),
    )


def document_json(document: DataFrame) -> DataFrame:
    """The document as one JSON object per row, as it is served."""
    return document.select(F.to_json(F.struct(*[F.col(c) for c in document.columns])).alias("json"))
