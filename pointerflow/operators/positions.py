"""Decoding, validation and shaping of position messages.

The decoded frame has one row per message::

    stream     string     key as UTF-8 text, or 'p' + partition when keyless
    key        binary     original key bytes
    value      binary     original value bytes
    partition  int        topic partition
    offset     bigint     position in the partition
    arrival    timestamp  time the broker appended the record
    timestamp  bigint     JSON epoch milliseconds, or null
    x, y       int        JSON pixel coordinates, or null

Arrival order within a stream is ``(arrival, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointerflow.functions import codec, timeconv

ORDER_KEY = ("arrival", "partition", "offset")


def decode_positions(messages: DataFrame) -> DataFrame:
    """Decode topic records into positions, one row per record; bad fields become null."""
    # Exploding an array of one parses each value once.  A plain column would be
    # parsed anew for every field, and again for every filter on one.
    texts = messages.withColumn("_text", codec.value_text("value"))
    decoded = texts.select("*", F.explode(F.array(codec.parse_position("_text"))).alias("_json"))
    return decoded.select(
        codec.stream_name("key", "partition").alias("stream"),
        "key",
        "value",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.col("_json.timestamp").alias("timestamp"),
        F.col("_json.x").alias("x"),
        F.col("_json.y").alias("y"),
    )


def is_valid() -> F.Column:
    """A decoded position is valid when its timestamp, x and y are all present."""
    return F.col("timestamp").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()


def valid_positions(decoded: DataFrame) -> DataFrame:
    """Decoded positions whose timestamp, x and y are all usable."""
    # A null value decodes to nulls; saying so lets the scan skip it.
    present = F.col("value").isNotNull() if "value" in decoded.columns else F.lit(True)
    return decoded.where(present & is_valid())


def rejected_positions(decoded: DataFrame) -> DataFrame:
    """The complement of :func:`valid_positions`."""
    return decoded.where(~is_valid())


def quarantine(messages: DataFrame) -> DataFrame:
    """Every record with a rejection ``reason`` (null when the message is valid).

    The reason is the first that applies: ``null_value``, ``not_json``,
    ``bad_timestamp``, ``bad_x``, ``bad_y``.  Valid rows are exactly those
    of :func:`valid_positions`, so the two outputs partition the input;
    rows with a reason can be appended to a quarantine table with
    :func:`pointerflow.sources.stored.append_rows` while valid ones go on
    to decoding.
    """
    j = F.col("_json")
    ok = j.timestamp.isNotNull() & j.x.isNotNull() & j.y.isNotNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(ok, F.lit(None).cast("string"))
        .when(~codec.is_json_object("value"), F.lit("not_json"))
        .when(j.timestamp.isNull(), F.lit("bad_timestamp"))
        .when(j.x.isNull(), F.lit("bad_x"))
        .otherwise(F.lit("bad_y"))
    )
    return (
        messages.withColumn("_json", codec.decode_position_value("value"))
        .select("partition", "offset", "key", "value", reason.alias("reason"),
                F.col("timestamp").alias("arrival"))
    )


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time``: the JSON milliseconds as a UTC instant (null when absent)."""
    return decoded.withColumn("event_time", timeconv.instant_from_millis("timestamp"))


def position_records(decoded: DataFrame) -> DataFrame:
    """Shape positions as stored table rows.

    Keeps messages with both coordinates.  ``id`` is a 64-bit surrogate that
    is unique over the output: the partition in the high 20 bits and the
    offset in the low 43 bits, so it needs no shuffle and is stable across
    reruns.  ``timestamp`` is the JSON time as UTC wall time, or the record
    (arrival) time when the JSON time is missing.
    """
    event = timeconv.utc_ntz_from_millis("timestamp")
    arrival = timeconv.utc_ntz_from_instant("arrival")
    ident = F.shiftleft(F.col("partition").cast("bigint"), 43) + F.col("offset")
    return decoded.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        ident.alias("id"),
        F.col("key").cast("string").alias("device_key"),
        F.coalesce(event, arrival).alias("timestamp"),
        "x",
        "y",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def dedupe_positions(valid: DataFrame) -> DataFrame:
    """Drop producer retries: one row per (key bytes, value bytes), the first to arrive.

    Copies are combined before the shuffle, so a message retried many times
    never piles up in one task.  Most values are exactly what
    :func:`encode_positions` makes of their fields.  Their bytes are left out
    of the grouping and made again afterwards; only others are carried along.
    """
    encoded = codec.encode_position_value(F.col("timestamp"), F.col("x"), F.col("y"))
    other = F.when(F.col("value") != encoded, F.col("value")).alias("_other")
    return valid.groupBy("timestamp", "key", "x", "y", other).agg(F.min(F.struct(*ORDER_KEY)).alias("_first")).select(
        "key", F.coalesce("_other", encoded).alias("value"), codec.stream_name("key", "_first.partition").alias("stream"),
        "_first.*", "timestamp", "x", "y")


def encode_positions(rows: DataFrame, timestamp_ms: str = "timestamp") -> DataFrame:
    """Add ``value``: the producer's JSON bytes for ``timestamp_ms``, ``x`` and ``y``."""
    return rows.withColumn(
        "value", codec.encode_position_value(F.col(timestamp_ms), F.col("x"), F.col("y"))
    )


def late_rows(decoded: DataFrame, delay_ms: int = 5_000, carried_max: F.Column | None = None,
              chunk_seconds: int | None = None) -> DataFrame:
    """Rows a global event-time watermark of ``delay_ms`` would drop, in arrival order.

    A row is late when its JSON timestamp is more than ``delay_ms`` below the
    largest timestamp of any earlier row (of any stream).  ``carried_max``
    is the largest timestamp seen before this data (from earlier
    micro-batches).  ``lag_ms`` is that largest earlier timestamp minus the
    row's timestamp.
    """
    from pointerflow.operators import ordering

    timed = decoded.where(F.col("timestamp").isNotNull())
    prev = ordering.with_running_max_before(timed, "timestamp", chunk_seconds=chunk_seconds)
    if carried_max is not None:
        prev = prev.withColumn("prev_max", F.greatest("prev_max", carried_max))
    return (
        prev.withColumn("lag_ms", F.col("prev_max") - F.col("timestamp"))
        .where(F.col("lag_ms") > delay_ms)
    )
