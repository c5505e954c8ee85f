"""JSON encoding and decoding of topic message values, as Spark column expressions.

Position messages carry ``{"timestamp": <epoch ms>, "x": <int>, "y": <int>}``.
A field is kept only when it is an unquoted JSON integer that fits its type
(64 bits for the timestamp, 32 bits for the coordinates); anything else
becomes null for that field alone.  Text that is not a JSON object gives
nulls for every field.  Decoding never fails a query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field types of a position message value.
POSITION_SCHEMA = "timestamp BIGINT, x INT, y INT"

# Field types of a gesture message value; the names are read as variants so
# that only genuine JSON strings are accepted as text.
GESTURE_SCHEMA = "type VARIANT, gesture VARIANT, timestamp BIGINT"

# Strict JSON: no single quotes, no NaN or Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(value: Column | str = "value") -> Column:
    """The text of a value that is UTF-8 and exactly one JSON value, else null.

    Spark's parsers ignore what follows the first value.  A flat object
    that ends with its brace has nothing after it; other text must also
    parse inside an array and inside an object, which trailing text breaks.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    inside = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    single = text.rlike(r"^\s*\{[^{}]*\}\s*$") | (inside[0].isNotNull() & inside[1].isNotNull())
    return F.when(F.is_valid_utf8(text) & single, text)


def parse_position(text: Column | str) -> Column:
    """Struct ``<timestamp: bigint, x: int, y: int>`` from what :func:`value_text` gives."""
    return F.from_json(text, POSITION_SCHEMA, JSON_OPTIONS)


def decode_position_value(value: Column | str = "value") -> Column:
    """Struct ``<timestamp: bigint, x: int, y: int>`` decoded from a value column."""
    return parse_position(value_text(value))


def stream_name(key: Column | str = "key", partition: Column | str = "partition") -> Column:
    """Stream identity: the key as UTF-8 text, or ``'p'`` and the partition when keyless."""
    key = F.col(key) if isinstance(key, str) else key
    partition = F.col(partition) if isinstance(partition, str) else partition
    return F.coalesce(key.cast("string"), F.concat(F.lit("p"), partition.cast("string")))


def json_string_field(variant: Column) -> Column:
    """The text of a variant that holds a JSON string, else null."""
    return F.when(
        F.schema_of_variant(variant) == F.lit("STRING"),
        F.variant_get(variant, "$", "string"),
    )


def decode_gesture_value(value: Column | str = "value") -> Column:
    """Struct ``<type: string, gesture: string, timestamp: bigint>`` from a gesture value."""
    parsed = F.from_json(value_text(value), GESTURE_SCHEMA, JSON_OPTIONS)
    return F.struct(
        json_string_field(parsed.getField("type")).alias("type"),
        json_string_field(parsed.getField("gesture")).alias("gesture"),
        parsed.getField("timestamp").alias("timestamp"),
    )


def is_json_object(value: Column | str = "value") -> Column:
    """True when the value is a well-formed UTF-8 JSON object (null value gives false)."""
    parsed = F.from_json(value_text(value), "map<string,string>", JSON_OPTIONS)
    return F.coalesce(parsed.isNotNull(), F.lit(False))


def _json_int(c: Column) -> Column:
    """Decimal text of an integer column, or the JSON literal null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode_position_value(timestamp: Column, x: Column, y: Column) -> Column:
    """UTF-8 bytes of ``{"timestamp": T, "x": X, "y": Y}`` in this field order and spacing."""
    text = F.concat(
        F.lit('{"timestamp": '), _json_int(timestamp),
        F.lit(', "x": '), _json_int(x),
        F.lit(', "y": '), _json_int(y),
        F.lit("}"),
    )
    return text.cast("binary")


def encode_gesture_value(gesture: Column, timestamp: Column) -> Column:
    """UTF-8 bytes of ``{"type": "gesture", "gesture": G, "timestamp": T}``.

    The gesture name is written as a JSON string with proper escaping.
    """
    name = F.to_json(F.array(gesture)).substr(F.lit(2), F.length(F.to_json(F.array(gesture))) - 2)
    text = F.concat(
        F.lit('{"type": "gesture", "gesture": '), name,
        F.lit(', "timestamp": '), _json_int(timestamp),
        F.lit("}"),
    )
    return text.cast("binary")
