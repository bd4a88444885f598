"""Replaying the headline figures at every dashboard refresh.

A record counts from the first refresh instant at or after its arrival.  It
is active at instant r while r <= last_contact + 300, so each record adds +1
to a contiguous run of instants.  Runs become +1/-1 events, events are summed
per instant, and running totals over the instant grid give every figure: the
work is linear in the records, never records x instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.buckets import airborne, grounded
from airstate.operators.dashboard import ACTIVE_WINDOW_SECONDS
from airstate.sources.workspace import cut_lineage

REFRESH_SECONDS = 30
# Contact times are clamped to this magnitude before arithmetic; it lies far
# beyond any real epoch second, so clamping changes no comparison.
CONTACT_BOUND = 2**61
_DAY = 86400
_MICROS = 1_000_000


def clamp_seconds(x: Column) -> Column:
    """``x`` limited to +-CONTACT_BOUND; NULL stays NULL (``least`` and
    ``greatest`` alone would skip it)."""
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(CONTACT_BOUND)), F.lit(-CONTACT_BOUND)))


def _ceil_to(x: Column, step: int) -> Column:
    """The smallest multiple of ``step`` at or above ``x`` (exact, BIGINT)."""
    return x + F.pmod(-x, F.lit(step))


def _floor_to(x: Column, step: int) -> Column:
    return x - F.pmod(x, F.lit(step))


def running_totals(
    df: DataFrame, order: str, columns: list[str], block: int = _DAY, carry: list[str] | None = None
) -> DataFrame:
    """Cumulative sums of ``columns`` along ``order`` without moving all rows
    into one task: sums run within blocks of the order key, and each block is
    offset by the totals of the blocks before it.  ``carry`` columns pass
    through unchanged.  Rows with equal ``order`` are summed in an arbitrary
    order, so give ties distinct keys where that matters."""
    carry = carry or []
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial = blocked.select(order, "_block", *carry, *[F.sum(c).over(within).alias(c) for c in columns])
    per_block = blocked.groupBy("_block").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "_block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in columns]
    )
    return partial.join(offsets, "_block").select(
        order, *carry, *[(F.col(c) + F.col(f"_off_{c}")).cast("bigint").alias(c) for c in columns]
    )


def refresh_series(
    decoded: DataFrame, interval: int = REFRESH_SECONDS, window: int = ACTIVE_WINDOW_SECONDS
) -> DataFrame:
    """Headline figures at every refresh instant.

    ``decoded`` holds the decoded observation columns plus ``arrived_at``
    (TIMESTAMP).  Instants are the multiples of ``interval`` seconds from the
    first at or after the earliest arrival to the first at or after the
    latest; instants without new records are included."""
    micros = F.unix_micros(F.col("arrived_at"))
    step_us = interval * _MICROS
    events = decoded.select(
        (_ceil_to(micros, step_us) / F.lit(_MICROS)).cast("bigint").alias("start"),
        F.col("on_ground"),
        _floor_to(clamp_seconds(F.col("last_contact")) + F.lit(window), interval).alias("end"),
    )
    active = F.coalesce(F.col("end") >= F.col("start"), F.lit(False))
    names = ["total_flights", "active_flights", "airborne_flights", "grounded_flights"]

    def event(instant: Column, total: Column, act: Column, air: Column, ground: Column) -> Column:
        return F.struct(
            instant.alias("instant"), total.alias(names[0]), act.alias(names[1]), air.alias(names[2]), ground.alias(names[3])
        )

    one, zero = F.lit(1), F.lit(0)
    arrival = event(
        F.col("start"),
        one,
        F.when(active, one).otherwise(zero),
        F.when(airborne(F.col("on_ground")), one).otherwise(zero),
        F.when(grounded(F.col("on_ground")), one).otherwise(zero),
    )
    # A record stops being active one interval after the last instant it is active at.
    expiry = F.when(active, event(F.col("end") + F.lit(interval), zero, F.lit(-1), zero, zero))
    per_record = events.select(F.explode(F.array_compact(F.array(arrival, expiry))).alias("e")).select("e.*")
    # One scan, one shuffle: every event is summed per instant.  The result
    # has one row per instant, and both the bounds and the gap filling read
    # it, so it is materialised once rather than recomputed from the records.
    deltas = cut_lineage(per_record.groupBy("instant").agg(*[F.sum(n).cast("bigint").alias(n) for n in names]))
    # The grid's two bounds are read from the materialised deltas; the grid
    # itself is generated in parallel, one row per instant.
    lo, hi = deltas.where(F.col("total_flights") > 0).agg(F.min("instant"), F.max("instant")).first()
    spark = decoded.sparkSession
    if lo is None:
        grid = spark.createDataFrame([], "instant bigint")
    else:
        steps = (hi - lo) // interval + 1
        grid = spark.range(0, steps, numPartitions=max(1, min(steps // 50_000 + 1, 1000))).select(
            (F.lit(lo) + F.col("id") * F.lit(interval)).alias("instant")
        )
    filled = grid.join(deltas, "instant", "left").select(
        "instant", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names]
    )
    totals = running_totals(filled, "instant", names)
    return totals.select(F.timestamp_seconds("instant").alias("refreshed_at"), *names)
