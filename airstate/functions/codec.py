"""JSON encoding and decoding of observations and state vectors.

Messages are decoded with Spark's ``from_json`` against the 16-field
observation schema: keys match case-sensitively, a mistyped value nulls only
its own column, and undecodable text gives a row of NULLs.

State vectors are positional arrays of mixed JSON types.  They are parsed into
VARIANT values so that each element keeps its JSON type, and each position is
then typed strictly: a quoted number is not a number and a fraction is not an
integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType, VariantType

from airstate.schema import OBSERVATION_NAMES, OBSERVATION_SCHEMA, VECTOR_FIELDS

# Text fields are parsed as they were sent, then typed: a boolean is no text.
_DECODED = StructType(
    [StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType) for f in OBSERVATION_SCHEMA]
)
_PERMISSIVE = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}
_KEEP_NULLS = {"ignoreNullFields": "false"}
_DROP_NULLS = {"ignoreNullFields": "true"}


def message_text(value: Column) -> Column:
    """Record bytes as text.  A cast, not ``decode``: invalid UTF-8 must not
    fail the batch, it only makes the record undecodable."""
    return value.cast("string")


def decode_observation(text: Column) -> Column:
    """Parse one JSON object into the 16-field observation struct.

    NULL, empty, truncated or non-object text gives a struct of NULLs once
    flattened.  NaN and infinities are accepted as tokens and as the strings
    "NaN", "Infinity" and "-Infinity" in DOUBLE fields.
    """
    return observation_fields(parse_observation(text))


def parse_observation(text: Column) -> Column:
    """The fields of one JSON object, text fields still as they were sent."""
    return _only_value(text, ArrayType(_DECODED))


def observation_fields(parsed: Column) -> Column:
    """The 16-field observation struct of what ``parse_observation`` gave."""
    return F.struct(
        *[
            (typed_value(parsed[f.name], f.dataType) if isinstance(f.dataType, StringType) else parsed[f.name]).alias(f.name)
            for f in OBSERVATION_SCHEMA
        ]
    )


def object_texts(text: Column) -> Column:
    """The values of a JSON object as text, by key; NULL for anything else."""
    return _only_value(text, "array<map<string, string>>")


#: An object that a list's end follows, as in a list of objects.
_END_AFTER_OBJECT = r"\}[ \t\r\n]*\]"


def _only_value(text: Column, kind: DataType | str) -> Column:
    """The one JSON object that ``text`` is.  The parser would pass over text
    after the object; as a list, such text is malformed or has more elements,
    unless it ends the list.  Where it might, the text must also be a value that
    another key can follow."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), kind, _PERMISSIVE)
    followed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int", _PERMISSIVE)["end"]
    whole = ~text.rlike(_END_AFTER_OBJECT) | followed.isNotNull()
    # One element of a list of one, so that the parsed value is named once.
    return F.get(F.transform(F.array(listed), lambda v: F.when((F.size(v) == 1) & whole, F.get(v, F.lit(0)))), F.lit(0))


def observation_columns(struct_col: str) -> list[Column]:
    """The 16 observation fields of a decoded struct column, as top-level columns."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in OBSERVATION_NAMES]


def encode_message(with_sensors: bool = True) -> Column:
    """The message text of an observation row: a JSON object with every field
    name as a key and nulls written out.  ``sensors`` is published as null,
    since observations do not keep it."""
    fields = []
    for name, dtype in VECTOR_FIELDS:
        if name == "sensors":
            if with_sensors:
                fields.append(F.lit(None).cast(dtype).alias(name))
            continue
        fields.append(F.col(name).alias(name))
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def sparse_document() -> Column:
    """The stored document of an observation row: only its non-NULL fields.
    Non-finite doubles are written as the strings "NaN", "Infinity" and
    "-Infinity"; an all-NULL row gives ``{}``."""
    return F.to_json(F.struct(*[F.col(n) for n in OBSERVATION_NAMES]), _DROP_NULLS)


# --- state vectors -------------------------------------------------------

STATES_SCHEMA = "array<struct<states: array<variant>>>"


def parse_states(body: Column) -> Column:
    """The ``states`` array of a response body, one VARIANT per element.
    NULL when the body is not a JSON object or ``states`` is absent, null or
    not an array."""
    return _only_value(body, STATES_SCHEMA).getField("states")


def element_as_vector(element: Column) -> Column:
    """An element of ``states`` as an array of VARIANT values, NULL when the
    element is JSON null or not an array."""
    return F.try_variant_get(element, "$", "array<variant>")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def typed_value(value: Column, dtype: DataType) -> Column:
    """One vector element typed strictly by its JSON type.

    STRING takes strings as sent and numbers as their text; BIGINT takes
    integers only; DOUBLE takes any number, NaN and infinities included;
    BOOLEAN takes true and false; an integer list is kept as ARRAY<BIGINT>.
    Any other JSON type gives NULL.
    """
    kind = F.schema_of_variant(value)
    if isinstance(dtype, StringType):
        return F.when((kind == "STRING") | _is_number(kind), F.variant_get(value, "$", "string"))
    if isinstance(dtype, LongType):
        return F.when(kind == "BIGINT", F.variant_get(value, "$", "bigint"))
    if isinstance(dtype, DoubleType):
        return F.when(_is_number(kind), F.variant_get(value, "$", "double"))
    if isinstance(dtype, BooleanType):
        return F.when(kind == "BOOLEAN", F.variant_get(value, "$", "boolean"))
    if isinstance(dtype, ArrayType):
        return F.when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<bigint>"))
    raise TypeError(f"no vector typing for {dtype}")


def vector_fields(vector: Column, fields=VECTOR_FIELDS) -> list[Column]:
    """Typed, named columns for the given (name, type) positions of a vector.
    Elements past the listed positions are ignored."""
    return [typed_value(F.get(vector, i), dtype).alias(name) for i, (name, dtype) in enumerate(fields)]


def vector_message(vector: Column) -> Column:
    """The message of a published vector: a JSON object with the 17 field
    names as keys, each holding the element at its position as sent, nulls
    written out and elements past the 17th dropped."""
    return F.to_json(
        F.struct(*[F.get(vector, i).alias(name) for i, (name, _) in enumerate(VECTOR_FIELDS)]),
        _KEEP_NULLS,
    )
