"""Aggregate statistics over decoded positions.

All of these are hash aggregates with map-side partial aggregation, so a
busy stream is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointerflow import settings
from pointerflow.functions import geometry, timeconv
from pointerflow.operators import ordering, positions


def window_stats(
    decoded: DataFrame,
    keys: Sequence[str] = ("stream",),
    width_ms: int = settings.WINDOW_WIDTH_MS,
    time_ms: str = "timestamp",
) -> DataFrame:
    """Per key and epoch-aligned tumbling window of event time: mean, min, max and row count.

    Rows without a timestamp are dropped; rows with a null coordinate stay
    and count in ``n_points`` while the coordinate aggregates skip them.
    """
    keys = list(keys)
    # Times that no timestamp can hold share one window without bounds.
    start_ms = timeconv.held(timeconv.floor_millis(time_ms, width_ms))
    return (
        decoded.where(F.col(time_ms).isNotNull())
        .groupBy(*keys, start_ms.alias("_start"))
        .agg(
            F.avg("x").alias("avg_x"),
            F.avg("y").alias("avg_y"),
            F.min("x").alias("min_x"),
            F.min("y").alias("min_y"),
            F.max("x").alias("max_x"),
            F.max("y").alias("max_y"),
            F.count(F.lit(1)).alias("n_points"),
        )
        .select(
            *keys,
            timeconv.instant_from_millis("_start").alias("window_start"),
            timeconv.instant_from_millis(F.col("_start") + F.lit(width_ms)).alias("window_end"),
            "avg_x", "avg_y", "min_x", "min_y", "max_x", "max_y", "n_points",
        )
    )


def position_summary(valid: DataFrame, keys: Sequence[str] = ("stream",)) -> DataFrame:
    """Per key: number of points and mean position."""
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("x").alias("avg_x"),
        F.avg("y").alias("avg_y"),
    )


def with_cells(df: DataFrame, cell: int = settings.CELL_PX) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``: the grid cell of each point."""
    return df.withColumn("cell_x", geometry.cell_index("x", cell)).withColumn(
        "cell_y", geometry.cell_index("y", cell)
    )


def heatmap(valid: DataFrame, keys: Sequence[str] = ("stream",), cell: int = settings.CELL_PX) -> DataFrame:
    """Points per key and grid cell."""
    return (
        with_cells(valid, cell)
        .groupBy(*keys, "cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )


def top_zones(valid: DataFrame, n: int = 3, cell: int = settings.CELL_PX) -> DataFrame:
    """The ``n`` busiest cells of each stream; ties to the smaller cell_y, then cell_x.

    Ranking runs on the per-cell counts, which are small; the row_number
    filter is applied before the shuffle (window group limit).
    """
    counts = heatmap(valid, ("stream",), cell)
    w = Window.partitionBy("stream").orderBy(F.col("n_points").desc(), "cell_y", "cell_x")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("stream", "rank", "cell_x", "cell_y", "n_points")
    )


def with_steps(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Add ``prev_x``, ``prev_y``, ``prev_timestamp`` and ``step`` from the previous point of the stream."""
    prev = ordering.with_neighbour(
        valid, ["stream"], ["x", "y", "timestamp"], chunk_seconds=chunk_seconds
    )
    return prev.withColumn("step", geometry.euclidean("prev_x", "prev_y", "x", "y"))


def hourly_activity(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per UTC hour of event time: active streams, points and distance moved."""
    steps = with_steps(valid, chunk_seconds)
    hour = timeconv.floor_millis("timestamp", timeconv.MS_PER_HOUR)
    return (
        steps.groupBy(hour.alias("_hour"))
        .agg(
            F.count_distinct("stream").alias("active_streams"),
            F.count(F.lit(1)).alias("n_points"),
            F.sum(F.coalesce("step", F.lit(0.0))).alias("distance"),
        )
        .select(timeconv.instant_from_millis("_hour").alias("hour_start"),
                "active_streams", "n_points", "distance")
    )


def daily_distance(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per stream and UTC day: points sent and distance travelled (steps may cross days)."""
    steps = with_steps(valid, chunk_seconds)
    return steps.groupBy("stream", timeconv.utc_date_from_millis("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.coalesce("step", F.lit(0.0))).alias("distance"),
    )


def tick_summaries(valid: DataFrame, tick_ms: int = timeconv.MS_PER_SECOND) -> DataFrame:
    """Per stream and arrival tick: points, mean position and distance within the tick.

    The step from the previous tick is not counted.  A tick is a short
    slice of record time, so ``(stream, tick)`` is a naturally small
    window partition.
    """
    tick = timeconv.floor_millis(timeconv.millis_from_instant("arrival"), tick_ms)
    data = valid.withColumn("_tick", tick)
    w = Window.partitionBy("stream", "_tick").orderBy(*positions.ORDER_KEY)
    steps = data.withColumn(
        "step", geometry.euclidean(F.lag("x").over(w), F.lag("y").over(w), F.col("x"), F.col("y"))
    )
    return (
        steps.groupBy("stream", "_tick")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.avg("x").alias("avg_x"),
            F.avg("y").alias("avg_y"),
            F.sum(F.coalesce("step", F.lit(0.0))).alias("distance"),
        )
        .select("stream", timeconv.instant_from_millis("_tick").alias("tick_start"),
                "n_points", "avg_x", "avg_y", "distance")
    )


def dwell_time_heatmap(
    valid: DataFrame,
    cell: int = settings.CELL_PX,
    max_gap_ms: int = 1000,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Per stream and cell: time spent there (gaps up to ``max_gap_ms``) and points."""
    nxt = ordering.with_neighbour(valid, ["stream"], ["timestamp"], following=True,
                                  chunk_seconds=chunk_seconds)
    dt = F.col("next_timestamp") - F.col("timestamp")
    counted = F.when((dt > 0) & (dt <= max_gap_ms), dt).otherwise(F.lit(0))
    return (
        with_cells(nxt, cell)
        .groupBy("stream", "cell_x", "cell_y")
        .agg(F.sum(counted).cast("bigint").alias("dwell_ms"), F.count(F.lit(1)).alias("n_points"))
    )


def lower_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``n``, ``low``, ``median`` and ``high`` of a column without nulls.

    The lower median is the value at position ceil(n / 2) in sorted order.
    Equal values are counted before they are shuffled, and the median is
    found by running totals over these counts, so no values are buffered.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.withColumns({"_upto": F.sum("_n").over(ordered), "_all": F.sum("_n").over(Window.partitionBy(*keys))})
    return totals.groupBy(*keys).agg(
        F.max("_all").alias("n"), F.min(value).alias("low"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(value))).alias("median"), F.max(value).alias("high"))


def device_clock_offset(valid: DataFrame) -> DataFrame:
    """Per stream: min, lower median and max of event time minus record time, in ms."""
    offset = (F.col("timestamp") - timeconv.millis_from_instant("arrival")).alias("offset_ms")
    return lower_medians(valid.select("stream", offset), ["stream"], "offset_ms").select(
        "stream", F.col("n").alias("n_points"), F.col("low").alias("min_offset_ms"),
        F.col("median").alias("median_offset_ms"), F.col("high").alias("max_offset_ms"))


def sampling_rate_drift(points: DataFrame) -> DataFrame:
    """Per device and hour: the median interval between samples, and its change from the device's hour before.

    ``points`` are free of retries.  Samples follow event time; an interval
    counts in the hour of its later sample.  Messages without a key name no
    device, and times that no timestamp can hold are left out.
    """
    timed = points.where(F.col("key").isNotNull() & F.col("timestamp").between(timeconv.MIN_MS, timeconv.MAX_MS))
    samples = ordering.with_event_chunks(timed.select("stream", "timestamp", "partition", "offset"))
    following = ordering.with_neighbour(samples, ["stream"], ["timestamp"], order=("timestamp", "partition", "offset"))
    intervals = following.where(F.col("prev_timestamp").isNotNull()).select(
        "stream", timeconv.floor_millis("timestamp", timeconv.MS_PER_HOUR).alias("_hour"),
        (F.col("timestamp") - F.col("prev_timestamp")).alias("_interval"))
    medians = lower_medians(intervals, ["stream", "_hour"], "_interval")
    before = F.lag("median").over(Window.partitionBy("stream").orderBy("_hour"))
    return medians.select(
        F.col("stream").alias("device"), timeconv.instant_from_millis("_hour").alias("hour_start"),
        F.col("n").alias("n_intervals"), F.col("median").alias("median_ms"), (F.col("median") - before).alias("change_ms"))
