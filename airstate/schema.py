"""Field list of a state vector and the schemas derived from it.

A state vector is a positional array of 17 values.  An observation is the same
fields without ``sensors`` (16 columns), which is what the history stores.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 state-vector fields in position order, with their stored types.
VECTOR_FIELDS: list[tuple[str, DataType]] = [
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("time_position", LongType()),
    ("last_contact", LongType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("baro_altitude", DoubleType()),
    ("on_ground", BooleanType()),
    ("velocity", DoubleType()),
    ("heading", DoubleType()),
    ("vertical_rate", DoubleType()),
    ("sensors", ArrayType(LongType())),
    ("geo_altitude", DoubleType()),
    ("squawk", StringType()),
    ("spi", BooleanType()),
    ("position_source", LongType()),
]

VECTOR_WIDTH = len(VECTOR_FIELDS)
VECTOR_NAMES = [name for name, _ in VECTOR_FIELDS]

# An observation drops the sensor list: it is published but never stored.
OBSERVATION_FIELDS = [(n, t) for n, t in VECTOR_FIELDS if n != "sensors"]
OBSERVATION_NAMES = [name for name, _ in OBSERVATION_FIELDS]

OBSERVATION_SCHEMA = StructType([StructField(n, t, True) for n, t in OBSERVATION_FIELDS])
VECTOR_SCHEMA = StructType([StructField(n, t, True) for n, t in VECTOR_FIELDS])

# Records of the message topic, in the message broker's own columns.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestamp_type", IntegerType(), True),
    ]
)

# Saved responses of the state-vector service.
SNAPSHOT_SCHEMA = StructType(
    [
        StructField("snapshot_id", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

# Export of the older document store.
DOCUMENT_SCHEMA = StructType(
    [
        StructField("_id", StringType(), True),
        StructField("document", StringType(), True),
    ]
)

# The seven fields the dashboard's latest-observations list shows.
RECENT_FIELDS = [
    "icao24",
    "callsign",
    "origin_country",
    "baro_altitude",
    "velocity",
    "on_ground",
    "last_contact",
]


def ddl(schema: StructType) -> str:
    """The schema as a DDL string, usable in ``from_json`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
