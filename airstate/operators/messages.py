"""Encoding observations as topic messages and decoding them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.codec import (
    decode_observation,
    encode_message,
    message_text,
    object_texts,
    observation_columns,
    observation_fields,
    parse_observation,
    sparse_document,
)
from airstate.schema import OBSERVATION_NAMES


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records -> observations, one row per record, bad records included.

    ``value`` is read as UTF-8 text and parsed as one JSON object into the 16
    typed fields; topic metadata is dropped except the columns in ``keep``.
    Stateless, so it runs unchanged on a stream."""
    keep = keep or []
    decoded = messages.select(*keep, decode_observation(message_text(F.col("value"))).alias("_obs"))
    return decoded.select(*keep, *observation_columns("_obs"))


def encode_observations(observations: DataFrame) -> DataFrame:
    """Observations -> message text, one unkeyed message per row, with every
    field name present and nulls written out."""
    return observations.select(encode_message().alias("value"))


def sparse_documents(observations: DataFrame) -> DataFrame:
    """Observations -> stored documents holding only their non-NULL fields."""
    return observations.select(sparse_document().alias("document"))


def message_documents(messages: DataFrame) -> DataFrame:
    """Topic records -> the sparse documents the document store keeps."""
    return sparse_documents(decode_messages(messages))


def import_documents(documents: DataFrame) -> DataFrame:
    """Stored documents -> typed observations keyed by document id.

    A document is read by the same rules as a message; ``{}`` and text that is
    not a JSON object give all-NULL fields.  Equal documents under different
    ids stay separate rows."""
    decoded = documents.select(F.col("_id"), decode_observation(F.col("document")).alias("_obs"))
    return decoded.select("_id", *observation_columns("_obs"))


def damaged_messages(messages: DataFrame) -> DataFrame:
    """Topic records that can't be stored in full, with their position and the
    names of the lost fields, in schema order.

    A field is lost if its key is missing, since senders write them all, or if
    its value isn't null but decodes to NULL.  ``lost_fields`` is NULL for a
    record that isn't a JSON object.  Stateless, so it runs unchanged on a
    stream."""
    text = message_text(F.col("value"))
    # Generated rows are computed once, however often their columns are named.
    both = F.explode(F.array(F.struct(object_texts(text).alias("sent"), parse_observation(text).alias("parsed"))))
    parsed = messages.select("partition", "offset", "value", both.alias("both"))
    sent = lambda name: F.element_at("both.sent", name)
    kept = observation_fields(F.col("both.parsed"))
    lost = [
        F.when(~F.map_contains_key("both.sent", name) | (sent(name).isNotNull() & kept[name].isNull()), F.lit(name))
        for name in OBSERVATION_NAMES
    ]
    lost_fields = F.when(F.col("both.sent").isNotNull(), F.array_compact(F.array(*lost)))
    found = parsed.select("partition", "offset", "value", lost_fields.alias("lost_fields"))
    return found.where(F.col("lost_fields").isNull() | (F.size("lost_fields") > 0))
