"""Fixed histogram buckets and the filter for measures that may be bucketed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ground speed buckets in m/s: (exclusive upper edge, label), then the label
# for everything at or above the last edge.
SPEED_BUCKETS = [
    (100.0, "0-100 m/s"),
    (200.0, "100-200 m/s"),
    (300.0, "200-300 m/s"),
    (400.0, "300-400 m/s"),
]
SPEED_TOP = "400+ m/s"

# Altitude buckets under the dashboard's labels, which say feet.
ALTITUDE_BUCKETS = [
    (3000.0, "0-3k ft"),
    (10000.0, "3k-10k ft"),
    (20000.0, "10k-20k ft"),
    (30000.0, "20k-30k ft"),
    (40000.0, "30k-40k ft"),
]
ALTITUDE_TOP = "40k+ ft"

METRES_PER_FOOT = 0.3048


def bucket_label(x: Column, buckets: list[tuple[float, str]], top: str) -> Column:
    """The label of the first bucket whose upper edge lies above ``x``; lower
    edges are included."""
    expr = None
    for edge, label in buckets:
        cond = x < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def speed_bucket(velocity: Column) -> Column:
    return bucket_label(velocity, SPEED_BUCKETS, SPEED_TOP)


def altitude_bucket(altitude: Column, convert_to_feet: bool = False) -> Column:
    """Bucket a barometric altitude.  By default the stored value (metres) is
    bucketed as it is under the feet labels; ``convert_to_feet`` divides by
    0.3048 first so the labels hold."""
    value = altitude / F.lit(METRES_PER_FOOT) if convert_to_feet else altitude
    return bucket_label(value, ALTITUDE_BUCKETS, ALTITUDE_TOP)


def airborne(on_ground: Column) -> Column:
    """Reported airborne: on_ground exactly false (NULL is neither)."""
    return on_ground == F.lit(False)


def grounded(on_ground: Column) -> Column:
    return on_ground == F.lit(True)


def valid_airborne_measure(measure: Column, on_ground: Column) -> Column:
    """A measure that may enter a histogram: present, finite, not negative,
    from an airborne report.  NaN compares above infinity in Spark, so the
    upper test also removes NaN."""
    return airborne(on_ground) & measure.isNotNull() & (measure >= F.lit(0.0)) & (measure < F.lit(float("inf")))
