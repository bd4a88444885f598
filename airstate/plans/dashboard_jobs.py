"""Dashboard figures over the stored history of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import aircraft as A
from airstate.operators import dashboard as D
from airstate.operators import flights, geography, percentiles, proximity, tiles
from airstate.operators.callsigns import callsign_cleaning
from airstate.operators.geography import aircraft_over_country as over_country
from airstate.sources.tables import BOUNDARIES, read_history, table_path


def total_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation, repeats and all-NULL rows included."""
    return D.total_count(read_history(spark, folder))


def active_count(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """Observations whose last contact is at or after as_of - 300 s; future times count."""
    return D.active_count(read_history(spark, folder), as_of)


def airborne_count(spark: SparkSession, folder: str) -> DataFrame:
    """Observations reported with on_ground exactly false."""
    return D.airborne_count(read_history(spark, folder))


def grounded_count(spark: SparkSession, folder: str) -> DataFrame:
    """Observations reported with on_ground exactly true."""
    return D.grounded_count(read_history(spark, folder))


def headline_stats(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """The four headline figures from one pass over the history."""
    return D.headline_stats(read_history(spark, folder), as_of)


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per exact country value; NULL left out, '' kept."""
    return D.country_counts(read_history(spark, folder))


def top_countries(spark: SparkSession, folder: str, k: int = D.TOP_K) -> DataFrame:
    """The k countries with the most observations, ties by name."""
    return D.top_countries(read_history(spark, folder), k)


def recent_observations(spark: SparkSession, folder: str, k: int = D.TOP_K, tz: str = "UTC") -> DataFrame:
    """The k latest observations with their contact time as HH:mm:ss in tz."""
    return D.recent_observations(read_history(spark, folder), k, tz)


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne ground speeds in five 100 m/s buckets, in label order."""
    return D.speed_histogram(read_history(spark, folder))


def altitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne barometric altitudes, stored metres under the feet labels."""
    return D.altitude_histogram(read_history(spark, folder))


def altitude_histogram_feet(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne altitudes converted to feet before bucketing."""
    return D.altitude_histogram(read_history(spark, folder), convert_to_feet=True)


def recent_display(spark: SparkSession, folder: str, k: int = D.TOP_K, tz: str = "UTC") -> DataFrame:
    """The latest observations formatted as the dashboard table shows them."""
    return D.recent_display(D.recent_observations(read_history(spark, folder), k, tz))


def stats_display(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """The headline figures as text with comma-grouped digits."""
    return D.stats_display(D.headline_stats(read_history(spark, folder), as_of))


def country_series(spark: SparkSession, folder: str, k: int = D.TOP_K) -> DataFrame:
    """The top countries as parallel label and count arrays for the chart."""
    return D.country_series(D.top_countries(read_history(spark, folder), k))


def dashboard_document(spark: SparkSession, folder: str, as_of: int | None = None, tz: str = "UTC") -> DataFrame:
    """The whole dashboard response as one row, from one reading of the history."""
    return D.dashboard_document(read_history(spark, folder), as_of, tz)


def callsign_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored call sign with its row count, stripped form and display form."""
    return callsign_cleaning(read_history(spark, folder))


def distinct_aircraft_stats(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """Headline figures over aircraft, each counted by its latest observation."""
    return A.distinct_aircraft_stats(read_history(spark, folder), as_of)


def distinct_aircraft_top_countries(spark: SparkSession, folder: str, k: int = D.TOP_K) -> DataFrame:
    """The k countries with the most aircraft, by each one's latest country."""
    return A.distinct_aircraft_top_countries(read_history(spark, folder), k)


def aircraft_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft per country with observation counts and first and last contact."""
    return A.aircraft_by_country(read_history(spark, folder))


def callsign_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """The last reported position of every cleaned call sign."""
    return A.callsign_last_position(read_history(spark, folder))


def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct aircraft per country and overall (mergeable HyperLogLog sketches)."""
    return A.approx_distinct_aircraft(read_history(spark, folder))


def aircraft_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every aircraft's positions in order of time, with gaps marked."""
    return A.aircraft_tracks(read_history(spark, folder))


def aircraft_over_country(spark: SparkSession, folder: str) -> DataFrame:
    """Which aircraft were last seen over each country."""
    boundaries = spark.read.parquet(table_path(folder, BOUNDARIES))
    return over_country(read_history(spark, folder), boundaries)


def country_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """How many aircraft were over each country in every hour."""
    boundaries = spark.read.parquet(table_path(folder, BOUNDARIES))
    return geography.country_traffic(read_history(spark, folder), boundaries)


def flight_log(spark: SparkSession, folder: str) -> DataFrame:
    """The flights of every aircraft, with call sign, takeoff and landing."""
    return flights.flight_log(read_history(spark, folder))


def airports(spark: SparkSession, folder: str) -> DataFrame:
    """Places where several aircraft stood on the ground."""
    return proximity.airports(read_history(spark, folder))


def close_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of aircraft that came too close to each other in the air."""
    return proximity.close_approaches(read_history(spark, folder))


def traffic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and aircraft per map tile at every zoom level."""
    return tiles.traffic_density(read_history(spark, folder))


def speed_altitude_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of airborne speeds and altitudes per country and overall."""
    return percentiles.speed_altitude_percentiles(read_history(spark, folder))


def flight_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights between airports."""
    return flights.flight_routes(read_history(spark, folder))
