"""Saved state-vector responses: unnesting, publishing, preview and loss.

A response body is ``{"time": T, "states": [[17 values], ...]}``.  Bodies are
parsed once into an array of VARIANT elements; each element keeps its JSON
type, so positions are typed strictly.  The per-response logic (head limit,
first bad vector) is array arithmetic inside the row, so responses are
processed independently and in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.codec import element_as_vector, parse_states, typed_value, vector_fields, vector_message
from airstate.functions.text import cleaned_callsign
from airstate.schema import OBSERVATION_NAMES, VECTOR_FIELDS, VECTOR_WIDTH

PUBLISH_LIMIT = 10
PREVIEW_LIMIT = 5
PREVIEW_WIDTH = 10  # the preview reads positions up to 9


def with_states(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, states): the parsed array, NULL for bodies without one."""
    return snapshots.select("snapshot_id", parse_states(F.col("body")).alias("states"))


def _is_bad(vector: Column, width: int) -> Column:
    """A vector that cannot be published: null, not an array, or short."""
    return vector.isNull() | (F.size(vector) < F.lit(width))


def _vectors(states: Column, limit: int | None) -> Column:
    """The first ``limit`` elements (all when None), each as an array."""
    head = states if limit is None else F.slice(states, 1, limit)
    return F.transform(head, element_as_vector)


def _first_bad_index(vectors: Column, width: int) -> Column:
    """1-based index of the first bad vector, 0 when there is none."""
    return F.array_position(F.transform(vectors, lambda v: _is_bad(v, width)), True)


def _good_prefix(vectors: Column, width: int) -> Column:
    """The vectors before the first bad one: a bad vector ends its response."""
    first_bad = _first_bad_index(vectors, width)
    keep = F.when(first_bad == 0, F.size(vectors)).otherwise(first_bad - 1)
    return F.slice(vectors, 1, keep)


def unnest_vectors(
    snapshots: DataFrame, limit: int | None = PUBLISH_LIMIT, on_bad: str = "stop", width: int = VECTOR_WIDTH
) -> DataFrame:
    """(snapshot_id, pos, vector): one row per vector kept from each response.

    ``limit`` keeps the head of each response (the poller publishes the first
    ten; None keeps all).  With ``on_bad='stop'`` the first null, non-array or
    short element ends its response and earlier ones stay; with
    ``on_bad='skip'`` bad elements are dropped and ``pos`` keeps its gaps.
    Bodies without a ``states`` array give no row: exploding a NULL array
    yields nothing, so no filter re-parses the body."""
    if on_bad not in ("stop", "skip"):
        raise ValueError("on_bad must be 'stop' or 'skip'")
    parsed = snapshots.select("snapshot_id", _vectors(parse_states(F.col("body")), limit).alias("_vectors"))
    if on_bad == "stop":
        return parsed.select("snapshot_id", F.posexplode(_good_prefix(F.col("_vectors"), width)).alias("pos", "vector"))
    exploded = parsed.select("snapshot_id", F.posexplode("_vectors").alias("pos", "vector"))
    return exploded.where(~_is_bad(F.col("vector"), width))


def snapshot_states(snapshots: DataFrame, limit: int | None = PUBLISH_LIMIT, on_bad: str = "stop") -> DataFrame:
    """Typed, named state vectors: snapshot_id, pos and the 17 fields."""
    rows = unnest_vectors(snapshots, limit, on_bad)
    return rows.select("snapshot_id", "pos", *vector_fields(F.col("vector")))


def snapshot_publish(snapshots: DataFrame, limit: int | None = PUBLISH_LIMIT) -> DataFrame:
    """One unkeyed message per published vector: snapshot_id, pos and the
    JSON object of the 17 named elements as sent, nulls written out."""
    rows = unnest_vectors(snapshots, limit, "stop")
    return rows.select("snapshot_id", "pos", vector_message(F.col("vector")).alias("value"))


def snapshot_preview(snapshots: DataFrame, limit: int = PREVIEW_LIMIT) -> DataFrame:
    """The head of each response as a short table: cleaned call sign,
    country, latitude, longitude, altitude and speed.  The preview needs ten
    values per vector, so a vector shorter than ten ends its response."""
    rows = unnest_vectors(snapshots, limit, "stop", width=PREVIEW_WIDTH)
    typed = {name: (i, dtype) for i, (name, dtype) in enumerate(VECTOR_FIELDS)}
    def field(name: str) -> Column:
        i, dtype = typed[name]
        return typed_value(F.get(F.col("vector"), i), dtype)

    return rows.select(
        "snapshot_id",
        "pos",
        cleaned_callsign(field("callsign")).alias("callsign"),
        field("origin_country").alias("origin_country"),
        field("latitude").alias("latitude"),
        field("longitude").alias("longitude"),
        field("baro_altitude").alias("baro_altitude"),
        field("velocity").alias("velocity"),
    )


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Vectors per response before any limit, for bodies with a states array;
    null, short and long elements all count.  Responses without one are
    dropped by exploding an empty list, which keeps the parse in one place."""
    sized = snapshots.select("snapshot_id", F.size(parse_states(F.col("body"))).cast("bigint").alias("_n"))
    present = F.when(F.col("_n") >= 0, F.array(F.col("_n")))
    return sized.select("snapshot_id", F.explode(present).alias("n_states"))


def snapshot_loss_report(snapshots: DataFrame, limit: int = PUBLISH_LIMIT) -> DataFrame:
    """Per response: how many vectors it holds, where the first bad vector
    stands, and how many the ``limit``-vector publish keeps.  Every response
    gets a row; bodies without a states array report NULL sizes and 0
    published."""
    parsed = with_states(snapshots)
    states = F.col("states")
    first_bad = _first_bad_index(_vectors(states, None), VECTOR_WIDTH)
    n_states = F.when(states.isNotNull(), F.size(states).cast("bigint"))
    first_bad_pos = F.when(states.isNotNull() & (first_bad > 0), (first_bad - 1).cast("bigint"))
    published = F.least(F.lit(limit).cast("bigint"), n_states, F.coalesce(first_bad_pos, n_states))
    return parsed.select(
        "snapshot_id",
        n_states.alias("n_states"),
        first_bad_pos.alias("first_bad_pos"),
        F.when(states.isNull(), F.lit(0).cast("bigint")).otherwise(published).alias("n_published"),
    )


def published_observations(snapshots: DataFrame, limit: int | None = PUBLISH_LIMIT) -> DataFrame:
    """The observations the published vectors carry, without snapshot_id,
    pos and sensors."""
    return snapshot_states(snapshots, limit).select(*OBSERVATION_NAMES)
