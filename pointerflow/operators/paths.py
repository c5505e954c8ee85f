"""Per-point and per-stream path measures in arrival order.

Neighbours are found with :mod:`pointerflow.operators.ordering`, so no
stream is ever processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointerflow import settings
from pointerflow.functions import geometry, timeconv
from pointerflow.operators import ordering, positions
from pointerflow.operators.stats import with_steps


def step_distance(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Every valid point with ``step``: distance from the stream's previous point (null first)."""
    return with_steps(valid, chunk_seconds)


def path_length(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per stream: points and distance travelled (sum of steps; 0 for a single point)."""
    return with_steps(valid, chunk_seconds).groupBy("stream").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.coalesce("step", F.lit(0.0))).alias("distance"),
    )


def speed_profile(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Every valid point with ``dt_ms``, ``step`` and ``speed`` (px/s) from the previous point.

    Speed is null when the event-time step is zero or negative.
    """
    steps = with_steps(valid, chunk_seconds)
    dt = F.col("timestamp") - F.col("prev_timestamp")
    return steps.withColumn("dt_ms", dt).withColumn(
        "speed", F.when(F.col("dt_ms") > 0, F.col("step") * F.lit(1000.0) / F.col("dt_ms"))
    )


def sampling_gaps(valid: DataFrame, min_gap_ms: int = 1000,
                  chunk_seconds: int | None = None) -> DataFrame:
    """Points that follow the stream's previous point by more than ``min_gap_ms`` of event time."""
    prev = ordering.with_neighbour(valid, ["stream"], ["timestamp"], chunk_seconds=chunk_seconds)
    return (
        prev.withColumn("prev_ts", F.col("prev_timestamp"))
        .withColumn("gap_ms", F.col("timestamp") - F.col("prev_timestamp"))
        .where(F.col("gap_ms") > min_gap_ms)
    )


def idle_periods(valid: DataFrame, min_points: int = 50,
                 chunk_seconds: int | None = None) -> DataFrame:
    """Runs of at least ``min_points`` consecutive points of a stream at the same position."""
    prev = ordering.with_neighbour(valid, ["stream"], ["x", "y"], chunk_seconds=chunk_seconds)
    starts = prev.withColumn(
        "_is_start",
        F.col("prev_x").isNull() | (F.col("prev_x") != F.col("x")) | (F.col("prev_y") != F.col("y")),
    )
    runs = ordering.runs(starts, ["stream"], "_is_start", {"n_points": (F.sum, F.lit(1))}, last=["timestamp"],
                         first=["partition", "offset", "x", "y", "timestamp"], chunk_seconds=chunk_seconds)
    return runs.where(F.col("n_points") >= min_points).select(
        "first_partition", "first_offset", "stream", F.col("first_x").alias("x"), F.col("first_y").alias("y"), "n_points",
        F.col("first_timestamp").alias("start_ts"), F.col("last_timestamp").alias("end_ts"))


def trajectory(valid: DataFrame, bucket_ms: int = timeconv.MS_PER_MINUTE) -> DataFrame:
    """Per stream and event-time bucket: the points as ``xs`` and ``ys`` arrays in arrival order."""
    bucket = timeconv.floor_millis("timestamp", bucket_ms)
    pts = F.array_sort(F.collect_list(F.struct(*positions.ORDER_KEY, "x", "y")))
    return (
        valid.groupBy("stream", bucket.alias("_bucket"))
        .agg(pts.alias("_pts"))
        .select(
            "stream",
            timeconv.instant_from_millis("_bucket").alias("bucket_start"),
            F.col("_pts.x").alias("xs"),
            F.col("_pts.y").alias("ys"),
            F.size("_pts").cast("bigint").alias("n_points"),
        )
    )


def latest_points(valid: DataFrame, n: int = settings.LATEST_POINTS) -> DataFrame:
    """The newest ``n`` points of every stream, ``rank`` 1 being the newest.

    The row_number filter is pushed below the shuffle (window group limit),
    so each task sends at most ``n`` rows per stream.
    """
    w = Window.partitionBy("stream").orderBy(*[F.col(c).desc() for c in positions.ORDER_KEY])
    return valid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def sessions(valid: DataFrame, max_gap_ms: int = 30_000,
             chunk_seconds: int | None = None) -> DataFrame:
    """Activity sessions per stream: runs of points in arrival order without a long pause.

    A new session starts at a stream's first point and wherever the event
    time jumps forward by more than ``max_gap_ms`` from the previous point.
    Per session: its first point, start and end event time, points and
    distance travelled inside it.
    """
    steps = with_steps(valid, chunk_seconds)
    starts = steps.withColumn(
        "_is_start",
        F.col("prev_timestamp").isNull() | (F.col("timestamp") - F.col("prev_timestamp") > max_gap_ms),
    ).withColumn("_inner_step", F.when(~F.col("_is_start"), F.col("step")))
    totals = {"n_points": (F.sum, F.lit(1)), "distance": (F.sum, F.coalesce("_inner_step", F.lit(0.0)))}
    runs = ordering.runs(starts, ["stream"], "_is_start", totals, first=["partition", "offset", "timestamp"],
                         last=["timestamp"], chunk_seconds=chunk_seconds)
    return runs.select("first_partition", "first_offset", "stream", F.col("first_timestamp").alias("start_ts"),
                       F.col("last_timestamp").alias("end_ts"), "n_points", "distance")


# Width of the slices of event time that zone crossings are found in: 2**16 ms, about a minute.
SLICE_BITS = 16


def zone_flows(points: DataFrame, cell: int = settings.CELL_PX, longest_ms: int = 1000) -> DataFrame:
    """How often pointers cross from one grid cell to another, and how many streams do.

    A crossing is a point in another cell than the point before it in event
    time, at most ``longest_ms`` older.  Each stream is cut into slices of
    about a minute.  The points at the end of a slice also open the next
    one, so every point meets the one before it without a window over the
    whole stream.
    """
    number = F.shiftright("timestamp", SLICE_BITS)
    late = F.col("timestamp").bitwiseAND((1 << SLICE_BITS) - 1) >= (1 << SLICE_BITS) - longest_ms
    sliced = points.select(
        "stream", "timestamp", "partition", "offset",
        F.struct(geometry.cell_index("x", cell).alias("x"), geometry.cell_index("y", cell).alias("y")).alias("_to"),
        F.explode(F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("_ahead"),
    ).withColumn("_slice", number + F.col("_ahead"))
    order = Window.partitionBy("stream", "_slice").orderBy("timestamp", "partition", "offset")
    crossings = (
        sliced.withColumn("_from", F.lag("_to").over(order)).withColumn("_before", F.lag("timestamp").over(order))
        .where((F.col("_ahead") == 0) & (F.col("_from") != F.col("_to")))
        .where(F.col("timestamp") - F.col("_before") <= longest_ms)
    )
    return (
        crossings.groupBy("_from", "_to", "stream").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_from", "_to").agg(F.sum("_n").alias("n_crossings"), F.count(F.lit(1)).alias("n_streams"))
        .select(F.col("_from.x").alias("from_x"), F.col("_from.y").alias("from_y"),
                F.col("_to.x").alias("to_x"), F.col("_to.y").alias("to_y"), "n_crossings", "n_streams")
    )
