"""Maintenance of the stored positions table.

The table holds ``id, device_key, timestamp (UTC wall time), x, y,
src_partition, src_offset, stored_at``.  An earlier writer delivered at
least once, so a source message may be stored under several ids, and its
first rows (with null ``src_partition`` / ``src_offset``) hold local wall
time at UTC+01:00.  These operators repair and reconcile the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointerflow import settings
from pointerflow.functions import geometry, timeconv

SOURCE_KEY = ("src_partition", "src_offset")

# Offset of the legacy writer's wall clock from UTC, in hours.
LEGACY_UTC_OFFSET_HOURS = 1

# Offsets per bucket when numbering rows in (partition, offset) order.
ID_BUCKET_OFFSETS = 1 << 16


def is_legacy() -> Column:
    """Rows of the legacy writer: no source offset."""
    return F.col("src_offset").isNull()


def has_source() -> Column:
    """Rows that name their source message."""
    return F.col("src_partition").isNotNull() & F.col("src_offset").isNotNull()


def fix_legacy_times(stored: DataFrame) -> DataFrame:
    """Shift legacy rows' local wall time back to UTC; ``legacy`` says which rows changed."""
    shift = F.make_dt_interval(F.lit(0), F.lit(LEGACY_UTC_OFFSET_HOURS))
    return stored.withColumn("legacy", is_legacy()).withColumn(
        "timestamp", F.when(F.col("legacy"), F.col("timestamp") - shift).otherwise(F.col("timestamp"))
    )


def dedupe_stored(stored: DataFrame) -> DataFrame:
    """One row per source message (the smallest id); rows without a source are all kept.

    A hash aggregate per source message, combined map-side; the columns of
    the kept row are unchanged.
    """
    cols = stored.columns
    keyed = stored.where(has_source())
    others = [c for c in cols if c not in SOURCE_KEY]
    kept = keyed.groupBy(*SOURCE_KEY).agg(
        F.min_by(F.struct(*others), F.col("id")).alias("_row")
    ).select(*SOURCE_KEY, "_row.*")
    return kept.select(*cols).unionByName(stored.where(~has_source()))


def cleaned_positions(stored: DataFrame) -> DataFrame:
    """Stored rows on one time basis (UTC) with at-least-once copies removed."""
    return dedupe_stored(fix_legacy_times(stored))


def stored_window_stats(stored: DataFrame, width_ms: int = settings.WINDOW_WIDTH_MS) -> DataFrame:
    """Per device and tumbling window of the corrected time: mean, min, max and row count."""
    clean = cleaned_positions(stored).withColumn("_ms", timeconv.millis_from_utc_ntz("timestamp"))
    start = timeconv.floor_millis("_ms", width_ms)
    return (
        clean.groupBy("device_key", start.alias("_ws"))
        .agg(
            F.avg("x").alias("avg_x"), F.avg("y").alias("avg_y"),
            F.min("x").alias("min_x"), F.min("y").alias("min_y"),
            F.max("x").alias("max_x"), F.max("y").alias("max_y"),
            F.count(F.lit(1)).alias("n_points"),
        )
        .select("device_key", timeconv.utc_ntz_from_millis("_ws").alias("window_start"),
                "avg_x", "avg_y", "min_x", "min_y", "max_x", "max_y", "n_points")
    )


def stored_daily_heatmap(stored: DataFrame, cell: int = settings.CELL_PX) -> DataFrame:
    """Per device, day of the corrected time and grid cell: number of stored points."""
    clean = cleaned_positions(stored).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return clean.groupBy(
        "device_key",
        timeconv.utc_date_from_ntz("timestamp").alias("day"),
        geometry.cell_index("x", cell).alias("cell_x"),
        geometry.cell_index("y", cell).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n_points"))


def resume_points(stored: DataFrame) -> DataFrame:
    """Per topic partition: the largest stored source offset (rows without a source ignored)."""
    return stored.where(has_source()).groupBy(F.col("src_partition").alias("partition")).agg(
        F.max("src_offset").alias("resume_offset")
    )


def sequential_ids(rows: DataFrame, start: Column, order: Sequence[str] = ("partition", "offset"),
                   out: str = "id", bucket_size: int = ID_BUCKET_OFFSETS) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a single-task sort.

    Rows are grouped into buckets of ``bucket_size`` consecutive offsets of
    a partition.  Bucket sizes are counted (a small table, one row per
    bucket) and turned into running totals; each bucket then numbers its
    own rows.  ``start`` is a scalar column, such as a scalar subquery.
    """
    part, off = order
    bucket = F.floor(F.col(off) / F.lit(bucket_size)).cast("bigint")
    data = rows.withColumn("_bucket", bucket)
    counts = data.groupBy(part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(part, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(part, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    w = Window.partitionBy(part, "_bucket").orderBy(off)
    numbered = data.withColumn("_rank", F.row_number().over(w))
    return (
        numbered.join(bases, [part, "_bucket"])
        .withColumn(out, (start + F.col("_base") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_base", "_rank")
    )


def max_id(stored: DataFrame) -> Column:
    """The largest stored id (0 for an empty table), as a scalar subquery."""
    return stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def message_rows(valid: DataFrame) -> DataFrame:
    """Valid decoded messages shaped as stored rows (with ``id`` when present)."""
    ident = [F.col("id")] if "id" in valid.columns else []
    return valid.select(
        *ident,
        F.col("key").cast("string").alias("device_key"),
        timeconv.utc_ntz_from_millis("timestamp").alias("timestamp"),
        "x",
        "y",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def rows_to_resume(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Valid messages beyond each partition's resume point, numbered after the largest stored id.

    A partition with no stored row is taken whole.  The resume table has
    one row per topic partition.
    """
    resume = resume_points(stored)
    pending = valid.join(resume, "partition", "left").where(
        F.col("resume_offset").isNull() | (F.col("offset") > F.col("resume_offset"))
    )
    numbered = sequential_ids(pending, max_id(stored))
    return message_rows(numbered).select(
        "id", "device_key", "src_partition", "src_offset", "timestamp", "x", "y")


def upsert(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Merge valid messages into the stored table: exactly one row per source message.

    Rows without a source stay as they are.  Copies of a source message
    collapse to the smallest id; a message that is also stored keeps that
    id and takes its values from the message; a new message gets the next
    id after the largest stored id, in (partition, offset) order.  Running
    the merge again on its own output changes nothing.
    """
    cols = ["id", "device_key", "timestamp", "x", "y", "src_partition", "src_offset"]
    kept = dedupe_stored(stored.select(*cols))
    legacy = kept.where(~has_source())
    keyed = kept.where(has_source()).alias("s")
    msgs = message_rows(valid).alias("m")
    cond = (F.col("s.src_partition") == F.col("m.src_partition")) & (
        F.col("s.src_offset") == F.col("m.src_offset"))
    merged = keyed.join(msgs, cond, "full_outer")
    in_msg = F.col("m.src_offset").isNotNull()
    take = lambda c: F.when(in_msg, F.col("m." + c)).otherwise(F.col("s." + c))
    both = merged.select(
        F.col("s.id").alias("id"),
        *[take(c).alias(c) for c in ("device_key", "timestamp", "x", "y")],
        F.coalesce("s.src_partition", "m.src_partition").alias("src_partition"),
        F.coalesce("s.src_offset", "m.src_offset").alias("src_offset"),
    )
    existing = both.where(F.col("id").isNotNull())
    new = both.where(F.col("id").isNull()).drop("id")
    numbered = sequential_ids(new, max_id(stored), order=SOURCE_KEY)
    return existing.unionByName(numbered.select(*cols)).unionByName(legacy)


def position_history(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct sample of topic and stored table, with the messages and stored rows that hold it.

    A sample is a device in lower case (null for messages without a key), a
    UTC time in milliseconds and a position.
    """
    sample = ["device", "ts_ms", "x", "y"]
    sent = valid.select(F.lower(F.col("key").cast("string")).alias("device"), F.col("timestamp").alias("ts_ms"),
                        "x", "y", F.lit(1).alias("_sent"))
    kept = fix_legacy_times(stored).where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.lower("device_key").alias("device"), timeconv.millis_from_utc_ntz("timestamp").alias("ts_ms"),
        "x", "y", F.lit(0).alias("_sent"))
    return sent.unionByName(kept).groupBy(*sample).agg(
        F.sum("_sent").alias("n_messages"), F.sum(1 - F.col("_sent")).alias("n_stored"))


def reconciliation(valid: DataFrame, partitions: DataFrame, stored: DataFrame) -> DataFrame:
    """Per topic partition: does the stored table hold exactly the valid messages up to its resume point?

    ``partitions`` lists the topic partitions (one row each).  ``expected``
    counts valid messages up to the resume offset, ``stored`` the distinct
    stored offsets, ``missing`` expected offsets not stored and
    ``unexpected`` stored offsets that are not valid messages.
    """
    resume = resume_points(stored)
    got = stored.where(has_source()).select(
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset")
    ).distinct().withColumn("_stored", F.lit(True))
    want = (
        valid.select("partition", "offset").join(resume, "partition")
        .where(F.col("offset") <= F.col("resume_offset"))
        .select("partition", "offset", F.lit(True).alias("_valid"))
    )
    both = want.join(got, ["partition", "offset"], "full_outer")
    counts = both.groupBy("partition").agg(
        F.count(F.col("_valid")).alias("expected"),
        F.count(F.col("_stored")).alias("stored"),
        F.count(F.when(F.col("_valid") & F.col("_stored").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_stored") & F.col("_valid").isNull(), 1)).alias("unexpected"),
    )
    return (
        partitions.join(resume, "partition", "left")
        .join(counts, "partition", "left")
        .select(
            "partition",
            "resume_offset",
            *[F.when(F.col("resume_offset").isNull(), F.lit(0)).otherwise(F.coalesce(c, F.lit(0)))
              .cast("bigint").alias(c) for c in ("expected", "stored", "missing", "unexpected")],
        )
    )
