"""Structured Streaming jobs over the position and gesture topics.

Each job takes a raw topic stream (see
:func:`pointerflow.sources.topic.read_topic_stream`), a checkpoint folder and
an output folder.  It runs until the data available now is processed and
returns the job's current result as a batch DataFrame read from its sink,
so it can be scheduled as a periodic job or, with another trigger, kept
running.  Restarting a job with the same checkpoint resumes where it
stopped and never writes a micro-batch twice.
"""

from __future__ import annotations

import os
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointerflow import settings
from pointerflow.functions import codec, timeconv
from pointerflow.functions.dtw import TemplateSet
from pointerflow.operators import gestures, paths, positions, stats
from pointerflow.sources import topic
from pointerflow.streaming import runtime, state

DECODED_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])


def _with_arrival_us(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_us", F.unix_micros("arrival"))


def decoded(raw: DataFrame) -> DataFrame:
    """Decode a raw position stream; undecodable messages become nulls, never errors."""
    return positions.decode_positions(raw)


# --- append jobs ------------------------------------------------------------------


def stream_source(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Deliver every decoded position message to a reader's own table, exactly once.

    Each reader uses its own checkpoint, so readers progress independently.
    """
    rows = decoded(raw).select(*DECODED_SCHEMA.fieldNames())
    runtime.run_available(
        rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .option("path", output).outputMode("append")
    )
    return runtime.read_file_sink(spark, output, DECODED_SCHEMA)


STORED_POSITION_SCHEMA = T.StructType([
    T.StructField("device_key", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("event_date", T.DateType()),
])


def store_positions(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Append every valid position to a table partitioned by event date, exactly once.

    Invalid messages are skipped.  The file sink's commit log makes a
    restart or a replay add no row twice.
    """
    rows = positions.valid_positions(decoded(raw)).select(
        F.col("key").cast("string").alias("device_key"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        timeconv.utc_ntz_from_millis("timestamp").alias("timestamp"),
        "x",
        "y",
        timeconv.utc_date_from_millis("timestamp").alias("event_date"),
    )
    runtime.run_available(
        rows.writeStream.format("parquet").partitionBy("event_date")
        .option("checkpointLocation", checkpoint).option("path", output).outputMode("append")
    )
    return runtime.read_file_sink(spark, output, STORED_POSITION_SCHEMA)


STORED_GESTURE_SCHEMA = T.StructType([
    T.StructField("device_key", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("gesture_type", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
])


def gesture_rows(raw_gestures: DataFrame) -> DataFrame:
    """Gesture events of a gesture-topic stream shaped as gesture table rows (null confidence)."""
    g = raw_gestures.withColumn("_g", codec.decode_gesture_value("value"))
    return g.where(
        (F.col("_g.type") == "gesture") & F.col("_g.gesture").isNotNull() & F.col("_g.timestamp").isNotNull()
    ).select(
        F.col("key").cast("string").alias("device_key"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        timeconv.utc_ntz_from_millis("_g.timestamp").alias("timestamp"),
        F.col("_g.gesture").alias("gesture_type"),
        F.lit(None).cast("double").alias("confidence"),
    )


def store_gestures(spark: SparkSession, raw_gestures: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Append every gesture event of the gesture topic to the gesture table, exactly once."""
    runtime.run_available(
        gesture_rows(raw_gestures).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", output).outputMode("append")
    )
    return runtime.read_file_sink(spark, output, STORED_GESTURE_SCHEMA)


# --- update-mode aggregations -------------------------------------------------------

WINDOW_STATS_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_x", T.DoubleType()),
    T.StructField("avg_y", T.DoubleType()),
    T.StructField("min_x", T.IntegerType()),
    T.StructField("min_y", T.IntegerType()),
    T.StructField("max_x", T.IntegerType()),
    T.StructField("max_y", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
])


def _run_update_log(spark: SparkSession, changes: DataFrame, checkpoint: str, output: str,
                    keys: list[str], schema: T.StructType) -> DataFrame:
    runtime.run_available(
        changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(runtime.update_log_sink(output, keys))
    )
    return runtime.read_latest(spark, output, keys, schema)


def window_stats_changes(raw: DataFrame, width: str = settings.WINDOW_WIDTH,
                         delay: str = settings.WATERMARK_DELAY) -> DataFrame:
    """Streaming window statistics per stream, to be written in update mode to any sink.

    Late rows behind the event-time watermark (``delay``) are dropped, and
    the watermark also bounds the state.
    """
    timed = positions.with_event_time(decoded(raw)).where(F.col("timestamp").isNotNull())
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("stream", F.window("event_time", width))
        .agg(
            F.avg("x").alias("avg_x"), F.avg("y").alias("avg_y"),
            F.min("x").alias("min_x"), F.min("y").alias("min_y"),
            F.max("x").alias("max_x"), F.max("y").alias("max_y"),
            F.count(F.lit(1)).alias("n_points"),
        )
        .select("stream", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "avg_x", "avg_y", "min_x", "min_y", "max_x", "max_y", "n_points")
    )


def window_stats(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
                 width: str = settings.WINDOW_WIDTH, delay: str = settings.WATERMARK_DELAY) -> DataFrame:
    """Per stream and event-time window: mean, min, max and count, updated every trigger.

    Rows more than ``delay`` behind the largest event time of earlier
    micro-batches are dropped by the watermark, which also bounds the state.
    """
    agg = window_stats_changes(raw, width, delay)
    return _run_update_log(spark, agg, checkpoint, output, ["stream", "window_start"], WINDOW_STATS_SCHEMA)


def to_console(changes: DataFrame, rows: int = 5, checkpoint: str | None = None):
    """Print the changed rows of an update-mode result every trigger, untruncated (for watching a job)."""
    writer = (changes.writeStream.outputMode("update").format("console")
              .option("truncate", "false").option("numRows", str(rows)))
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


HEATMAP_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("cell_x", T.IntegerType()),
    T.StructField("cell_y", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
])


def heatmap(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
            cell: int = settings.CELL_PX) -> DataFrame:
    """Live heatmap: valid points per stream and cell, over the whole topic."""
    counts = stats.heatmap(positions.valid_positions(decoded(raw)), ("stream",), cell)
    return _run_update_log(spark, counts, checkpoint, output, ["stream", "cell_x", "cell_y"], HEATMAP_SCHEMA)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("avg_x", T.DoubleType()),
    T.StructField("avg_y", T.DoubleType()),
])


def position_summary(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Live per-stream count and mean position over the whole topic."""
    summary = stats.position_summary(positions.valid_positions(decoded(raw)))
    return _run_update_log(spark, summary, checkpoint, output, ["stream"], SUMMARY_SCHEMA)


GESTURE_COUNT_SCHEMA = T.StructType([
    T.StructField("gesture", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("stream", T.StringType()),
    T.StructField("n_events", T.LongType()),
])


def gesture_counts(spark: SparkSession, raw_gestures: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Live count of gesture events and distinct streams per cleaned gesture name and hour.

    Events are counted per stream, and streams when the result is read, so a
    popular gesture's streams never gather in one row of the state.
    """
    g = raw_gestures.withColumn("_g", codec.decode_gesture_value("value")).where(
        (F.col("_g.type") == "gesture") & F.col("_g.gesture").isNotNull() & F.col("_g.timestamp").isNotNull()
    )
    name = F.lower(F.regexp_replace(F.col("_g.gesture"), r"^\s+|\s+$", ""))
    keys = ["gesture", "hour_start", "stream"]
    counts = g.select(
        name.alias("gesture"), timeconv.truncate_to_instant("_g.timestamp", timeconv.MS_PER_HOUR).alias("hour_start"),
        codec.stream_name("key", "partition").alias("stream"),
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"))
    return _run_update_log(spark, counts, checkpoint, output, keys, GESTURE_COUNT_SCHEMA) \
        .groupBy("gesture", "hour_start").agg(F.sum("n_events").alias("n_events"), F.count(F.lit(1)).alias("n_streams"))


# --- jobs that depend on the order of a stream's points ---------------------------------
#
# Each micro-batch is processed by the batch operators, which spread a busy
# stream over many tasks.  Only a few points of each stream are carried from
# one micro-batch to the next, in a table beside the checkpoint.

POINT_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])
CARRIED = -1  # partition of points carried from earlier micro-batches


def _valid_points(raw: DataFrame) -> DataFrame:
    return positions.valid_positions(decoded(raw)).select(*POINT_SCHEMA.fieldNames())


def _carry_folder(checkpoint: str) -> str:
    return os.path.join(checkpoint, "carry")


def _appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return runtime.read_appended(spark, path, schema).select(*schema.fieldNames())


def _continued(points: DataFrame, carry: DataFrame) -> DataFrame:
    """``points`` with the carried ones (stream, rank, x, y) of their streams placed right before them."""
    first = points.groupBy("stream").agg(F.min("arrival").alias("_first"))
    before = carry.join(first, "stream").select(
        "stream", (F.col("_first") - F.expr("INTERVAL '0.000001' SECOND")).alias("arrival"),
        F.lit(CARRIED).alias("partition"), (-F.col("rank")).cast("bigint").alias("offset"),
        F.lit(None).cast("bigint").alias("timestamp"), "x", "y")
    return points.unionByName(before)


PATH_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])
PATH_CARRY = T.StructType([
    *PATH_SCHEMA.fields,
    T.StructField("rank", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])


def path_length(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Running points and distance per stream; the step between micro-batches counts."""
    folder = _carry_folder(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        points = batch.persist()
        earlier = runtime.read_latest(batch.sparkSession, folder, ["stream"], PATH_CARRY, batch_id)
        before = earlier.select("stream", F.col("n_points").alias("_n"), F.col("distance").alias("_distance"))
        # The carried point has been counted before.
        totals = paths.path_length(_continued(points, earlier)).join(before, "stream", "left").select(
            "stream", (F.col("n_points") + F.coalesce(F.col("_n") - 1, F.lit(0))).alias("n_points"),
            (F.col("distance") + F.coalesce("_distance", F.lit(0.0))).alias("distance"))
        last = paths.latest_points(points, 1).select("stream", "rank", "x", "y")
        changed = totals.join(last, "stream").select(*PATH_CARRY.fieldNames()).persist()
        runtime.write_latest(changed, earlier, folder, ["stream"], batch_id)
        changed.unpersist()
        points.unpersist()

    runtime.run_available(_valid_points(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return runtime.read_latest(spark, folder, ["stream"], PATH_CARRY).select(*PATH_SCHEMA.fieldNames())


LATEST_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])

NEWEST_SCHEMA = T.StructType([*POINT_SCHEMA.fields, LATEST_SCHEMA["rank"]])


def latest_points(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
                  n: int = settings.LATEST_POINTS) -> DataFrame:
    """Each stream's newest ``n`` valid points, of which at most ``n`` are carried between micro-batches."""
    folder = _carry_folder(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        points = batch.persist()
        earlier = runtime.read_latest(batch.sparkSession, folder, ["stream"], NEWEST_SCHEMA, batch_id)
        # A late file may bring points older than those carried.
        known = earlier.join(points.select("stream").distinct(), "stream", "left_semi")
        newest = paths.latest_points(points.unionByName(known.drop("rank")), n)
        runtime.write_latest(newest.select(*NEWEST_SCHEMA.fieldNames()), earlier, folder, ["stream"], batch_id)
        points.unpersist()

    runtime.run_available(_valid_points(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return runtime.read_latest(spark, folder, ["stream"], NEWEST_SCHEMA).select(*LATEST_SCHEMA.fieldNames())


EVENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("gesture", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])


BUFFER_CARRY = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("seen_ms", T.LongType()),
])


def gesture_event_sink(output: str, publish: str | Mapping[str, str] | None):
    """foreachBatch function: store a micro-batch's gesture events and publish them as topic records.

    ``publish`` is a folder of topic records, or the options of a Kafka
    broker, ``topic`` among them.  A batch replayed after a restart is
    neither stored nor published to a folder again.  Kafka gets the events of
    the batch that was cut short again: its sink delivers at least once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        records = events.select(
            F.col("stream").cast("binary").alias("key"),
            codec.encode_gesture_value(F.col("gesture"), F.col("timestamp")).alias("value"),
            F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"),
        )
        if isinstance(publish, str):
            runtime.append_batch(records, publish, batch_id)
        elif publish is not None and not runtime.finished(batch.sparkSession, output, batch_id):
            topic.write_topic(records, kafka=publish)
        runtime.append_batch(events, output, batch_id)
        events.unpersist()

    return write


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def live_gestures(spark: SparkSession, position_topic: str | Mapping[str, str], checkpoint: str, output: str,
                  publish: str | Mapping[str, str], templates: TemplateSet,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Join a running position topic at its latest record, and publish each gesture drawn from then on.

    Both topics are folders of topic records or Kafka options.  A restart
    goes on where the job stopped.  Returns the records published to a
    folder, or the stored events if they went to Kafka.
    """
    if isinstance(position_topic, str):
        start = topic.joined_at(spark, position_topic, os.path.join(checkpoint, "joined"))
        raw = topic.read_topic_stream(spark, position_topic, starting_offsets=start, max_per_trigger=max_per_trigger)
    else:
        raw = topic.read_topic_stream(spark, kafka=position_topic, starting_offsets="latest", max_per_trigger=max_per_trigger)
    events = detect_gestures(spark, raw, checkpoint, output, templates, publish=publish)
    return _appended(spark, publish, PUBLISHED_SCHEMA) if isinstance(publish, str) else events


def detect_gestures(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
                    templates: TemplateSet, *, publish: str | Mapping[str, str] | None = None,
                    size: int = settings.BUFFER_SIZE,
                    threshold: float = settings.DETECTION_THRESHOLD,
                    idle_timeout_ms: int | None = None) -> DataFrame:
    """Recognise gestures as positions arrive and publish one event per detection.

    Each stream's last ``size - 1`` points are carried across micro-batches
    and restarts.  Every new point's buffer is scored against the templates
    by the operators of the batch jobs; the events of each micro-batch are
    written to ``output`` and, as gesture-topic records, to ``publish`` (see
    :func:`gesture_event_sink`).
    By default a buffer lives as long as its stream; ``idle_timeout_ms``
    clears the buffers of streams idle for that long (processing time),
    which bounds the state but changes results after a pause.
    """
    folder = _carry_folder(checkpoint)
    store = gesture_event_sink(output, publish)

    def write(batch: DataFrame, batch_id: int) -> None:
        now_ms = time.time_ns() // 1_000_000
        new = batch.persist()
        earlier = runtime.read_latest(batch.sparkSession, folder, ["stream"], BUFFER_CARRY, batch_id)
        if idle_timeout_ms is not None:
            earlier = earlier.where(F.col("seen_ms") > now_ms - idle_timeout_ms)
        points = _continued(new, earlier)
        found = gestures.detect(points, templates, size=size, threshold=threshold).where(F.col("partition") != CARRIED)
        store(gestures.gesture_events(found).select(*EVENT_SCHEMA.fieldNames()), batch_id)
        last = paths.latest_points(points, size - 1).withColumn("seen_ms", F.lit(now_ms).cast("bigint"))
        runtime.write_latest(last.select(*BUFFER_CARRY.fieldNames()), earlier, folder, ["stream"], batch_id)
        new.unpersist()

    runtime.run_available(_valid_points(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return _appended(spark, output, EVENT_SCHEMA)


def dedupe_positions(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
                     delay: str = "10 minutes", buckets: int = 1024) -> DataFrame:
    """Drop producer retries before storage, keeping the first copy of each message.

    Copies share key and value bytes.  Messages are spread over ``buckets``
    state groups by a SHA-256 digest of key and value; each group remembers
    the digests it has passed until the record-time watermark (``delay``)
    moves past them.
    """
    valid = positions.valid_positions(decoded(raw))
    key_text = F.coalesce(F.base64("key"), F.lit("~"))
    digest = F.sha2(F.concat(key_text, F.lit(":"), F.base64("value")), 256)
    keyed = (
        _with_arrival_us(valid)
        .withColumn("digest", digest)
        .withColumn("_bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
        .withWatermark("arrival", delay)
        .select("_bucket", "arrival", "digest", "stream", "partition", "offset", "arrival_us",
                "timestamp", "x", "y")
    )
    cols = DECODED_SCHEMA.fieldNames()
    out = keyed.groupBy("_bucket").applyInPandasWithState(
        state.first_copies(cols), DECODED_SCHEMA, state.SEEN_STATE, "append", "NoTimeout"
    )
    runtime.run_available(
        out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .option("path", output).outputMode("append")
    )
    return runtime.read_file_sink(spark, output, DECODED_SCHEMA)


LATE_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("lag_ms", T.LongType()),
])


def late_positions(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
                   delay_ms: int = settings.WINDOW_WIDTH_MS) -> DataFrame:
    """Side output of the windowed statistics: rows the global watermark drops as late.

    Each micro-batch is ordered by arrival; the largest event time of
    earlier micro-batches is kept in a small per-batch table next to the
    output, so a replayed batch reads the same carried maximum.
    """
    late_dir = os.path.join(output, "late")
    max_dir = os.path.join(output, "max_event_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        schema = T.StructType([T.StructField("max_ts", T.LongType())])
        carried = runtime.read_appended(sess, max_dir, schema, before=batch_id).agg(F.max("max_ts")).scalar()
        batch = batch.select("stream", "arrival", "partition", "offset", "timestamp").persist()
        late = positions.late_rows(batch, delay_ms, carried_max=carried)
        runtime.append_batch(late.select(*LATE_SCHEMA.fieldNames()), late_dir, batch_id)
        runtime.append_batch(batch.agg(F.max("timestamp").alias("max_ts")), max_dir, batch_id)
        batch.unpersist()

    runtime.run_available(
        decoded(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    )
    return _appended(spark, late_dir, LATE_SCHEMA)


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("tick", T.LongType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("avg_x", T.DoubleType()),
    T.StructField("avg_y", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
])


def snapshots(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
              cell: int = settings.CELL_PX,
              interval: str | None = None) -> DataFrame:
    """Live dashboard figures: for each tick (micro-batch), per stream, the points that arrived since.

    Every tick writes the point count, mean position and distance travelled
    within the tick (``summary``), the heatmap (``heatmap``) and the
    trajectory (``trajectory``) of all its valid points.  ``interval`` sets a processing-time trigger for a
    long-running dashboard; without it, the data available now is
    processed and the job stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        recent = positions.valid_positions(batch).select(*POINT_SCHEMA.fieldNames()).persist()
        summary = stats.position_summary(recent).join(
            paths.path_length(recent).select("stream", "distance"), "stream"
        ).withColumn("tick", F.lit(batch_id).cast("bigint"))
        runtime.append_batch(summary.select(*SNAPSHOT_SCHEMA.fieldNames()),
                             os.path.join(output, "summary"), batch_id)
        runtime.append_batch(stats.heatmap(recent, ("stream",), cell), os.path.join(output, "heatmap"), batch_id)
        pts = F.array_sort(F.collect_list(F.struct(*positions.ORDER_KEY, "x", "y")))
        trajectories = recent.groupBy("stream").agg(pts.alias("_p")).select(
            "stream", F.col("_p.x").alias("xs"), F.col("_p.y").alias("ys"))
        runtime.append_batch(trajectories, os.path.join(output, "trajectory"), batch_id)
        recent.unpersist()

    writer = decoded(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    runtime.run_available(writer)
    return _appended(spark, os.path.join(output, "summary"), SNAPSHOT_SCHEMA)


TICK_CELL_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("tick_start", T.TimestampType()),
    T.StructField("cell_x", T.IntegerType()),
    T.StructField("cell_y", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
])


def _ticked(raw: DataFrame) -> DataFrame:
    """Valid positions with the second of record time that they belong to."""
    return positions.valid_positions(decoded(raw)).withColumn("tick_start", F.date_trunc("second", "arrival"))


def tick_heatmaps(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str,
                  cell: int = settings.CELL_PX) -> DataFrame:
    """Valid points per stream, second of record time and grid cell, for every second so far.

    Each micro-batch appends its own counts, and readers add them up, so the
    job keeps no state and a second may be split over micro-batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        runtime.append_batch(stats.heatmap(batch, ("stream", "tick_start"), cell), output, batch_id)

    runtime.run_available(_ticked(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    counts = _appended(spark, output, TICK_CELL_SCHEMA)
    return counts.groupBy("stream", "tick_start", "cell_x", "cell_y").agg(F.sum("n_points").alias("n_points"))


TICK_POINT_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("tick_start", T.TimestampType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])


def tick_trajectories(spark: SparkSession, raw: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """The path of every stream in every second of record time so far, as arrays in arrival order.

    Points are appended as they arrive and put in order on reading, so late
    files and restarts change nothing.
    """
    runtime.run_available(
        _ticked(raw).select(*TICK_POINT_SCHEMA.fieldNames()).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", output).outputMode("append")
    )
    path = F.array_sort(F.collect_list(F.struct(*positions.ORDER_KEY, "x", "y")))
    return runtime.read_file_sink(spark, output, TICK_POINT_SCHEMA).groupBy("stream", "tick_start") \
        .agg(path.alias("_path")).select("stream", "tick_start", F.col("_path.x").alias("xs"), F.col("_path.y").alias("ys"))
