"""The dashboard as it stood at the end of each day.

Each observation is counted once, under the day on which it was stored.  The
figures of a day are running totals over the days, so no day reads earlier
observations again, and the work after the first aggregate depends on the
number of days, countries and buckets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.buckets import airborne, grounded
from airstate.operators import dashboard as D
from airstate.schema import RECENT_FIELDS
from airstate.sources.workspace import cut_lineage

DAY = 86400


def _figures(stored: DataFrame) -> DataFrame:
    """(part, label, day, n): what each day adds to every figure.  An observation
    is active from the day it was stored to the last one that ends at most
    ACTIVE_WINDOW_SECONDS after its contact."""
    # Far-off contact times are cut to one that no day reaches.
    contact = F.when(F.col("last_contact") < 1 << 45, F.col("last_contact")).when(F.col("last_contact").isNotNull(), 1 << 45)
    active_until = F.floor((contact + D.ACTIVE_WINDOW_SECONDS) / DAY) - 1
    stored = stored.withColumn("until", F.when(active_until >= F.col("day"), active_until))
    keys = {
        "country": F.col("origin_country"),
        "on_ground": F.col("on_ground"),
        "speed_range": D.speed_bucket(F.col("velocity")),
        "altitude_range": D.altitude_bucket(F.col("baro_altitude")),
    }
    for key, measure in (("speed_range", "velocity"), ("altitude_range", "baro_altitude")):
        keys[key] = F.when(D.valid_airborne_measure(F.col(measure), F.col("on_ground")), keys[key])
    groups = stored.groupBy("day", "until", *[column.alias(name) for name, column in keys.items()]).agg(F.count("*").alias("n"))

    def entry(part: str, label: Column, when: Column, day: Column = F.col("day"), n: Column = F.col("n")) -> Column:
        return F.when(when, F.struct(F.lit(part).alias("part"), label.alias("label"), day.alias("day"), n.alias("n")))

    none, always = F.lit(""), F.lit(True)
    entries = [
        entry("total", none, always),
        entry("airborne", none, airborne(F.col("on_ground"))),
        entry("grounded", none, grounded(F.col("on_ground"))),
        entry("active", none, F.col("until").isNotNull()),
        entry("active", none, F.col("until").isNotNull(), F.col("until") + 1, -F.col("n")),
        *[entry(part, F.col(part), F.col(part).isNotNull()) for part in ("country", "speed_range", "altitude_range")],
    ]
    return (
        groups.select(F.inline(F.array_compact(F.array(*entries))))
        .groupBy("part", "label", "day")
        .agg(F.sum("n").alias("n"))
    )


def _latest(stored: DataFrame, k: int, tz: str) -> DataFrame:
    """(day, latest): the ``k`` latest observations until each day that has any.
    A day's own ``k`` are merged with those of the day before, in one row that
    holds ``k`` observations per day."""
    within = Window.partitionBy("day").orderBy(*D.recent_order())
    top = stored.where("last_contact is not null").withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= k)
    row = F.struct(*[F.col(name) for name in RECENT_FIELDS], "last_contact_readable").alias("row")
    top = D.with_clock_text(top, tz).select("day", F.struct(D.recent_sort_key().alias("key"), row).alias("item"))
    days = top.groupBy("day").agg(F.collect_list("item").alias("items"))
    kind = days.schema["items"].dataType.simpleString()
    merged = F.expr(
        f"""aggregate(days, cast(array() as array<struct<day: bigint, latest: {kind}>>), (done, d) -> concat(done, array(struct(
            d.day as day,
            slice(array_sort(concat(coalesce(try_element_at(done, -1).latest, cast(array() as {kind})), d.items)), 1, {k}) as latest))))"""
    )
    folded = days.agg(F.array_sort(F.collect_list(F.struct("day", "items"))).alias("days")).select(F.inline(merged))
    return folded.select("day", F.transform("latest", lambda item: item["row"]).alias("latest"))


def _until_next(keys: list[str], last: Column) -> Column:
    """All days from a row's own until the next row's with the same keys."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return F.sequence(F.col("day"), F.coalesce(following - 1, last))


def dashboard_series(stored: DataFrame, tz: str = "UTC", k: int = D.TOP_K) -> DataFrame:
    """One dashboard response per day, from the first day of ``stored`` to the
    last: observations with ``day``, the number of the UTC day since 1970 on
    which they were stored.  Each is read at the midnight that ends the day."""
    stored = stored.select(F.col("day").cast("long").alias("day"), *RECENT_FIELDS)
    figures = cut_lineage(_figures(stored))
    last = figures.where("part = 'total'").agg(F.max("day")).first()[0]
    last = F.lit(last).cast("long")
    figures = figures.where(F.col("day") <= last)
    so_far = F.sum("n").over(Window.partitionBy("part", "label").orderBy("day"))
    figures = figures.withColumns({"count": so_far, "days": _until_next(["part", "label"], last)})
    figures = figures.select("part", "label", "count", F.explode("days").alias("day")).where("count > 0 or part = 'total'")
    place = F.row_number().over(Window.partitionBy("day", "part").orderBy(F.desc("count"), "label"))
    figures = figures.withColumn("place", place).where((F.col("part") != "country") | (F.col("place") <= k))

    def figure(part: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("part") == part, F.col("count"))), F.lit(0))

    def items(part: str, name: str, order: str) -> Column:
        item = F.struct(F.col(order).alias("order"), F.struct(F.col("label").alias(name), F.col("count")).alias("row"))
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("part") == part, item))), lambda x: x["row"])

    parts = ("total", "active", "airborne", "grounded")
    days = figures.groupBy("day").agg(
        F.struct(*[figure(part).alias(name) for part, name in zip(parts, D.STATS_NAMES)]).alias("stats"),
        items("country", "country", "place").alias("countries"),
        items("speed_range", "range", "label").alias("velocity"),
        items("altitude_range", "range", "label").alias("altitude"),
    )
    latest = _latest(stored, k, tz)
    latest = latest.withColumn("days", _until_next([], last)).select(F.explode("days").alias("day"), "latest")
    return days.join(latest, "day", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "stats",
        "countries",
        F.coalesce("latest", F.array().cast(latest.schema["latest"].dataType)).alias("recentFlights"),
        "velocity",
        "altitude",
    )


def stored_day(document_id: Column) -> Column:
    """The UTC day, since 1970, on which a document was stored, from the time
    that its id begins with; NULL if it doesn't begin with one."""
    seconds = F.when(document_id.rlike("^[0-9A-Fa-f]{8}"), F.conv(F.substring(document_id, 1, 8), 16, 10))
    return F.floor(seconds.cast("long") / DAY)
