"""Streaming jobs over a data folder's topic dumps, replayed as streams.

Each job reads the dump as a file stream, keeps its checkpoint and output
under the session's state root (see :mod:`pointerflow.streaming.runtime`),
processes everything available and returns its current result.  Calling a
job again resumes from its checkpoint: with no new input it adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pointerflow.plans import activity, tables
from pointerflow.plans.sql_common import DECODED_POSITIONS_CTE
from pointerflow.sources import templates as tpl
from pointerflow.sources import topic
from pointerflow.streaming import jobs, runtime


def _positions(spark: SparkSession, data_dir: str, job: str, starting_offsets: str = "earliest"):
    source = tables.table_path(data_dir, "pointer_messages")
    checkpoint, output = runtime.job_paths(spark, job, source)
    return topic.read_topic_stream(spark, source, starting_offsets=starting_offsets), checkpoint, output


def _gestures(spark: SparkSession, data_dir: str, job: str):
    source = tables.table_path(data_dir, "gesture_messages")
    checkpoint, output = runtime.job_paths(spark, job, source)
    return topic.read_topic_stream(spark, source), checkpoint, output


def stream_source_job(spark: SparkSession, data_dir: str, reader: str = "default",
                      starting_offsets: str = "earliest") -> DataFrame:
    """Decoded position messages delivered to one reader, with the reader's own checkpoint.

    ``starting_offsets`` says where a new reader begins (see :func:`pointerflow.sources.topic.read_topic_stream`).
    """
    raw, checkpoint, output = _positions(spark, data_dir, f"stream_source/{reader}", starting_offsets)
    return jobs.stream_source(spark, raw, checkpoint, output)


def store_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid positions appended exactly once to a table partitioned by event date."""
    raw, checkpoint, output = _positions(spark, data_dir, "store_positions")
    return jobs.store_positions(spark, raw, checkpoint, output)


def store_gestures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gesture-topic events appended exactly once to the gesture table."""
    raw, checkpoint, output = _gestures(spark, data_dir, "store_gestures")
    return jobs.store_gestures(spark, raw, checkpoint, output)


def stream_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed position statistics maintained under a 5 s watermark."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_window_stats")
    return jobs.window_stats(spark, raw, checkpoint, output)


def stream_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-stream heatmap over the whole topic."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_heatmap")
    return jobs.heatmap(spark, raw, checkpoint, output)


def stream_position_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-stream count and mean position."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_position_summary")
    return jobs.position_summary(spark, raw, checkpoint, output)


def stream_gesture_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live count of gesture-topic events per gesture name and hour."""
    raw, checkpoint, output = _gestures(spark, data_dir, "stream_gesture_counts")
    return jobs.gesture_counts(spark, raw, checkpoint, output)


def stream_path_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distance travelled per stream."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_path_length")
    return jobs.path_length(spark, raw, checkpoint, output)


def stream_latest_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream's newest 1,000 valid points, maintained as the topic is consumed."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_latest_points")
    return jobs.latest_points(spark, raw, checkpoint, output)


def stream_gestures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gesture events recognised as positions stream in, published as gesture-topic records."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_gestures")
    publish = os.path.join(os.path.dirname(output), "gesture_topic")
    return jobs.detect_gestures(spark, raw, checkpoint, output, tpl.default_template_set(),
                                publish=publish)


def stream_dedupe_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid positions with producer retries dropped before storage."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_dedupe_positions")
    return jobs.dedupe_positions(spark, raw, checkpoint, output)


def late_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows that the 5 s event-time watermark drops as late."""
    raw, checkpoint, output = _positions(spark, data_dir, "late_positions")
    return jobs.late_positions(spark, raw, checkpoint, output)


def stream_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick dashboard figures: count, mean position and distance per stream."""
    raw, checkpoint, output = _positions(spark, data_dir, "stream_snapshots")
    return jobs.snapshots(spark, raw, checkpoint, output)


# DuckDB references.  A stream's final result over the whole dump equals the
# batch result, so most references are the batch ones.
STREAM_SOURCE_SQL = activity.DECODE_POSITIONS_SQL
STREAM_WINDOW_STATS_SQL = activity.WINDOW_STATS_SQL
STREAM_HEATMAP_SQL = activity.HEATMAP_SQL
STREAM_POSITION_SUMMARY_SQL = activity.POSITION_SUMMARY_SQL
STREAM_PATH_LENGTH_SQL = activity.PATH_LENGTH_SQL
STREAM_LATEST_POINTS_SQL = activity.LATEST_POINTS_SQL
STREAM_DEDUPE_POSITIONS_SQL = activity.DEDUPE_POSITIONS_SQL

STORE_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
SELECT decode(key) AS device_key, "partition" AS src_partition, "offset" AS src_offset,
       make_timestamp("timestamp" * 1000) AS "timestamp", x, y,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date
FROM valid
"""

LATE_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", "timestamp", prev_max - "timestamp" AS lag_ms FROM (
  SELECT *, max("timestamp") OVER (ORDER BY arrival, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM decoded WHERE "timestamp" IS NOT NULL)
WHERE prev_max - "timestamp" > 5000
"""

_GESTURES_DECODED = """
WITH g AS (
  SELECT key, coalesce(decode(key), 'p' || CAST("partition" AS VARCHAR)) AS stream, "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM gesture_messages),
ev AS (
  SELECT key, stream, "partition", "offset",
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
    CASE WHEN json_type(j, '$.gesture') = 'VARCHAR' THEN json_extract_string(j, '$.gesture') END AS gesture,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp"
  FROM g),
kept AS (SELECT * FROM ev WHERE type = 'gesture' AND gesture IS NOT NULL AND "timestamp" IS NOT NULL)
"""

STORE_GESTURES_SQL = _GESTURES_DECODED + """
SELECT decode(key) AS device_key, "partition" AS src_partition, "offset" AS src_offset,
       make_timestamp("timestamp" * 1000) AS "timestamp", gesture AS gesture_type,
       CAST(NULL AS DOUBLE) AS confidence
FROM kept
"""

STREAM_GESTURE_COUNTS_SQL = _GESTURES_DECODED + """
SELECT lower(regexp_replace(gesture, '^\\s+|\\s+$', '', 'g')) AS gesture,
       make_timestamp(CAST(floor("timestamp" / 3600000) * 3600000 AS BIGINT) * 1000) AS hour_start,
       count(*) AS n_events, count(DISTINCT stream) AS n_streams
FROM kept GROUP BY ALL
"""


def tick_heatmaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap of every stream for every second of record time, readable while the stream runs."""
    raw, checkpoint, output = _positions(spark, data_dir, "tick_heatmaps")
    return jobs.tick_heatmaps(spark, raw, checkpoint, output)


TICK_HEATMAPS_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, date_trunc('second', arrival) AS tick_start, CAST(floor(x / 120) AS INTEGER) AS cell_x,
       CAST(floor(y / 120) AS INTEGER) AS cell_y, count(*) AS n_points
FROM valid GROUP BY ALL
"""


def tick_trajectories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of every stream in every second of record time, to replay the movement."""
    raw, checkpoint, output = _positions(spark, data_dir, "tick_trajectories")
    return jobs.tick_trajectories(spark, raw, checkpoint, output)


TICK_TRAJECTORIES_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, date_trunc('second', arrival) AS tick_start,
       list(x ORDER BY arrival, "partition", "offset") AS xs, list(y ORDER BY arrival, "partition", "offset") AS ys
FROM valid GROUP BY ALL
"""
