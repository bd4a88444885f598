"""Mergeable dashboard summaries.

Top-ten lists cannot be merged from top-ten lists of counts, and the active
figure falls as time passes, so a stream keeps what can be merged exactly:

    group    counts per (country, status, speed bucket, altitude bucket)
    contact  counts per last_contact second
    latest   the k latest observations (the top k of a union is the top k of
             the members' top k)

Summaries of two inputs merge by adding counts and re-ranking the latest
rows; the dashboard document is then read from a summary at any ``as_of``.
All three parts live in one table with a ``kind`` column so a version is
committed in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from airstate.functions.buckets import airborne, grounded
from airstate.operators import dashboard as D
from airstate.operators.refresh import clamp_seconds, running_totals

SUMMARY_SCHEMA = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("country", StringType(), True),
        StructField("on_ground", BooleanType(), True),
        StructField("speed_range", StringType(), True),
        StructField("altitude_range", StringType(), True),
        StructField("icao24", StringType(), True),
        StructField("callsign", StringType(), True),
        StructField("origin_country", StringType(), True),
        StructField("baro_altitude", DoubleType(), True),
        StructField("velocity", DoubleType(), True),
        StructField("last_contact", LongType(), True),
        StructField("n", LongType(), True),
    ]
)
_GROUP_KEYS = ["country", "on_ground", "speed_range", "altitude_range"]


def _conform(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for f in SUMMARY_SCHEMA.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def marker(spark, kind: str, value: int | None) -> DataFrame:
    """A one-row summary entry of its own ``kind`` carrying a number in
    ``n``; merges and readers of the other kinds ignore it."""
    return _conform(spark.createDataFrame([(value,)], "n bigint"), kind)


def summarize(observations: DataFrame, k: int = D.TOP_K) -> DataFrame:
    """The summary of a set of observations."""
    groups = D.dashboard_groups(observations)
    contacts = (
        observations.where(F.col("last_contact").isNotNull())
        .groupBy("last_contact")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    latest = D.latest_candidates(observations, k)
    return (
        _conform(groups, "group")
        .unionByName(_conform(contacts, "contact"))
        .unionByName(_conform(latest, "latest"))
    )


def merge(summaries: DataFrame, k: int = D.TOP_K) -> DataFrame:
    """Fold stacked summaries into one: counts add, latest rows re-rank."""
    groups = (
        summaries.where(F.col("kind") == "group").groupBy(*_GROUP_KEYS).agg(F.sum("n").cast("bigint").alias("n"))
    )
    contacts = summaries.where(F.col("kind") == "contact").groupBy("last_contact").agg(F.sum("n").cast("bigint").alias("n"))
    latest = D.latest_candidates(summaries.where(F.col("kind") == "latest"), k)
    return (
        _conform(groups, "group")
        .unionByName(_conform(contacts, "contact"))
        .unionByName(_conform(latest, "latest"))
    )


def _groups(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("kind") == "group").select(*_GROUP_KEYS, "n")


def headline(summary: DataFrame, as_of: int | None = None) -> DataFrame:
    """The four headline figures; active is summed from the per-second
    contact counts at or after the cutoff of ``as_of``."""
    cutoff = D.active_cutoff(as_of)
    group, contact = F.col("kind") == "group", F.col("kind") == "contact"

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return summary.agg(
        total(group).alias("total_flights"),
        total(contact & D.is_active(F.col("last_contact"), cutoff)).alias("active_flights"),
        total(group & airborne(F.col("on_ground"))).alias("airborne_flights"),
        total(group & grounded(F.col("on_ground"))).alias("grounded_flights"),
    )


def active_at(summary: DataFrame, as_of_times: list[int]) -> DataFrame:
    """The active figure at each reading time, for any number of times.

    Contact seconds and reading cutoffs are stacked and ordered from the
    latest second down (contacts before a cutoff at the same second); the
    running count of contacts at a cutoff row is the number of records at or
    after that cutoff.  No join pairs times with seconds."""
    spark = summary.sparkSession
    times = spark.createDataFrame([(int(t),) for t in sorted(set(as_of_times))], "as_of bigint")
    contacts = summary.where(F.col("kind") == "contact").select(
        clamp_seconds(F.col("last_contact")).alias("second"), F.col("n"), F.lit(None).cast("bigint").alias("as_of")
    )
    cutoffs = times.select(
        (F.col("as_of") - F.lit(D.ACTIVE_WINDOW_SECONDS)).alias("second"), F.lit(0).cast("bigint").alias("n"), "as_of"
    )
    stacked = contacts.unionByName(cutoffs).withColumn(
        "_ord", -F.col("second") * F.lit(2) + F.when(F.col("as_of").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    )
    totals = running_totals(stacked.select("_ord", "n", "as_of"), "_ord", ["n"], carry=["as_of"], block=2 * 86400)
    return totals.where(F.col("as_of").isNotNull()).select("as_of", F.col("n").alias("active_flights"))


def country_counts(summary: DataFrame) -> DataFrame:
    return D.country_counts_from_groups(_groups(summary))


def top_countries(summary: DataFrame, k: int = D.TOP_K) -> DataFrame:
    return D.top_of_counts(country_counts(summary), k)


def speed_histogram(summary: DataFrame) -> DataFrame:
    return D.histogram_from_groups(_groups(summary), "speed_range").orderBy("range")


def altitude_histogram(summary: DataFrame) -> DataFrame:
    return D.histogram_from_groups(_groups(summary), "altitude_range").orderBy("range")


def recent(summary: DataFrame, k: int = D.TOP_K, tz: str = "UTC") -> DataFrame:
    latest = D.latest_candidates(summary.where(F.col("kind") == "latest"), k)
    return D.with_clock_text(latest, tz)


def document(summary: DataFrame, as_of: int | None = None, tz: str = "UTC", k: int = D.TOP_K) -> DataFrame:
    """The dashboard document read from a summary."""
    return D.assemble_document(
        headline(summary, as_of),
        top_countries(summary, k),
        recent(summary, k, tz),
        speed_histogram(summary),
        altitude_histogram(summary),
    )
