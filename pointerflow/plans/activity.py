"""Jobs over the position topic: decoding, validation and activity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointerflow.functions import codec, timeconv
from pointerflow.operators import paths, positions, stats
from pointerflow.plans import tables
from pointerflow.plans.sql_common import DECODED_POSITIONS_CTE, epoch_ms_to_timestamp

_DECODED_COLUMNS = ["stream", "partition", "offset", "timestamp", "x", "y"]


def decode_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position message decoded to stream, timestamp and coordinates."""
    return tables.decoded_positions(spark, data_dir).select(*_DECODED_COLUMNS)


DECODE_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", "timestamp", x, y FROM decoded
"""


def valid_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded position messages whose timestamp, x and y are all usable."""
    return tables.valid_points(spark, data_dir).select(*_DECODED_COLUMNS)


VALID_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", "timestamp", x, y FROM valid
"""


def event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded position with its event time as a UTC instant."""
    return positions.with_event_time(tables.decoded_positions(spark, data_dir)).select(
        "stream", "partition", "offset", F.col("timestamp").alias("ts_ms"), "event_time", "x", "y"
    )


EVENT_TIME_SQL = DECODED_POSITIONS_CTE + f"""
SELECT stream, "partition", "offset", "timestamp" AS ts_ms,
       {epoch_ms_to_timestamp('"timestamp"')} AS event_time, x, y FROM decoded
"""


def quarantine_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position message with the reason it is rejected (null when valid).

    The reasons are found once and written; the quarantine table takes the
    rejected messages from there.
    """
    messages = positions.quarantine(tables.position_messages(spark, data_dir)).select(
        "partition", "offset", "key", "value", "reason"
    )
    source = tables.table_path(data_dir, "pointer_messages")
    checked = tables.publish(spark, messages, "quarantine_messages", source, "checked")
    tables.publish(spark, checked.where(F.col("reason").isNotNull()), "quarantine_messages", source, "quarantine")
    return checked


QUARANTINE_MESSAGES_SQL = DECODED_POSITIONS_CTE + """
SELECT d."partition", d."offset", d.key, d.value,
  CASE WHEN d.value IS NULL THEN 'null_value'
       WHEN d."timestamp" IS NOT NULL AND d.x IS NOT NULL AND d.y IS NOT NULL THEN NULL
       WHEN r.j IS NULL THEN 'not_json'
       WHEN d."timestamp" IS NULL THEN 'bad_timestamp'
       WHEN d.x IS NULL THEN 'bad_x' ELSE 'bad_y' END AS reason
FROM decoded d JOIN raw_msg r ON d."partition" = r."partition" AND d."offset" = r."offset"
"""


def dedupe_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid positions with producer retries removed, keeping the first copy to arrive."""
    return positions.dedupe_positions(tables.valid_points(spark, data_dir)).select(*_DECODED_COLUMNS)


DEDUPE_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", "timestamp", x, y FROM valid
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY arrival, "partition", "offset") = 1
"""


def publish_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid positions re-encoded as producer-format messages and published as topic records.

    The records are written as a new version of a folder of topic-shaped
    records under the session's state root (``write_topic`` sends them to
    Kafka instead); the published records are returned.
    """
    valid = tables.valid_points(spark, data_dir)
    records = positions.encode_positions(valid.drop("value")).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "value"
    )
    return tables.publish(spark, records, "publish_positions", tables.table_path(data_dir, "pointer_messages"))


PUBLISH_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
SELECT "partition" AS src_partition, "offset" AS src_offset, key,
  encode('{"timestamp": ' || "timestamp" || ', "x": ' || x || ', "y": ' || y || '}') AS value
FROM valid
"""


def position_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded positions shaped as stored table rows with a unique surrogate id."""
    return positions.position_records(tables.decoded_positions(spark, data_dir))


def window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and 5 s event-time window: mean, min, max of x and y and row count."""
    return stats.window_stats(tables.decoded_positions(spark, data_dir))


WINDOW_STATS_SQL = DECODED_POSITIONS_CTE + f"""
SELECT stream, {epoch_ms_to_timestamp('ws')} AS window_start,
       {epoch_ms_to_timestamp('ws + 5000')} AS window_end,
       avg(x) AS avg_x, avg(y) AS avg_y, min(x) AS min_x, min(y) AS min_y,
       max(x) AS max_x, max(y) AS max_y, count(*) AS n_points
FROM (SELECT *, CAST(floor("timestamp" / 5000) * 5000 AS BIGINT) AS ws FROM decoded
      WHERE "timestamp" IS NOT NULL)
GROUP BY stream, ws
"""


def position_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream: number of valid points and mean position."""
    return stats.position_summary(tables.valid_points(spark, data_dir))


POSITION_SUMMARY_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, count(*) AS n_points, avg(x) AS avg_x, avg(y) AS avg_y FROM valid GROUP BY stream
"""


def path_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream: points and distance travelled in arrival order."""
    return paths.path_length(tables.ordered_points(spark, data_dir))


PATH_LENGTH_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, count(*) AS n_points, coalesce(sum(step), 0.0) AS distance FROM stepped GROUP BY stream
"""


def heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points per stream and 120 px grid cell."""
    return stats.heatmap(tables.valid_points(spark, data_dir))


HEATMAP_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, CAST(floor(x / 120) AS INTEGER) AS cell_x, CAST(floor(y / 120) AS INTEGER) AS cell_y,
       count(*) AS n_points
FROM valid GROUP BY ALL
"""


def trajectory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and event-time minute: the points as arrays in arrival order."""
    return paths.trajectory(tables.valid_points(spark, data_dir))


TRAJECTORY_SQL = DECODED_POSITIONS_CTE + f"""
SELECT stream, {epoch_ms_to_timestamp('b')} AS bucket_start,
       list(x ORDER BY arrival, "partition", "offset") AS xs,
       list(y ORDER BY arrival, "partition", "offset") AS ys, count(*) AS n_points
FROM (SELECT *, CAST(floor("timestamp" / 60000) * 60000 AS BIGINT) AS b FROM valid)
GROUP BY stream, b
"""


def step_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with its distance from the stream's previous valid point."""
    return paths.step_distance(tables.ordered_points(spark, data_dir)).select(
        "stream", "partition", "offset", "step"
    )


STEP_DISTANCE_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", step FROM stepped
"""


def latest_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 1,000 valid points of each stream, rank 1 the newest."""
    return paths.latest_points(tables.valid_points(spark, data_dir)).select(
        "stream", "rank", "partition", "offset", "timestamp", "x", "y"
    )


LATEST_POINTS_SQL = DECODED_POSITIONS_CTE + """
SELECT * FROM (
  SELECT stream, CAST(row_number() OVER (PARTITION BY stream
           ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS rank,
         "partition", "offset", "timestamp", x, y FROM valid) WHERE rank <= 1000
"""


def hourly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: active streams, valid points and distance moved."""
    return stats.hourly_activity(tables.ordered_points(spark, data_dir))


HOURLY_ACTIVITY_SQL = DECODED_POSITIONS_CTE + f"""
SELECT {epoch_ms_to_timestamp('h')} AS hour_start, count(DISTINCT stream) AS active_streams,
       count(*) AS n_points, coalesce(sum(step), 0.0) AS distance
FROM (SELECT *, CAST(floor("timestamp" / 3600000) * 3600000 AS BIGINT) AS h FROM stepped)
GROUP BY h
"""


def daily_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and UTC day: points sent and distance travelled."""
    return stats.daily_distance(tables.ordered_points(spark, data_dir))


DAILY_DISTANCE_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS n_points,
       coalesce(sum(step), 0.0) AS distance
FROM stepped GROUP BY ALL
"""


def top_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest 120 px cells of each stream."""
    return stats.top_zones(tables.valid_points(spark, data_dir))


TOP_ZONES_SQL = DECODED_POSITIONS_CTE + """
SELECT * FROM (
  SELECT stream, CAST(row_number() OVER (PARTITION BY stream
           ORDER BY n_points DESC, cell_y, cell_x) AS INTEGER) AS rank, cell_x, cell_y, n_points
  FROM (SELECT stream, CAST(floor(x / 120) AS INTEGER) AS cell_x,
               CAST(floor(y / 120) AS INTEGER) AS cell_y, count(*) AS n_points
        FROM valid GROUP BY ALL)) WHERE rank <= 3
"""


def tick_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and one-second arrival tick: points, mean position and in-tick distance."""
    return stats.tick_summaries(tables.valid_points(spark, data_dir))


TICK_SUMMARIES_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, date_trunc('second', arrival) AS tick_start, count(*) AS n_points,
       avg(x) AS avg_x, avg(y) AS avg_y, coalesce(sum(step), 0.0) AS distance
FROM (SELECT *, sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step FROM valid
      WINDOW w AS (PARTITION BY stream, date_trunc('second', arrival)
                   ORDER BY arrival, "partition", "offset"))
GROUP BY ALL
"""


def speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with time step, distance step and speed from the previous point."""
    return paths.speed_profile(tables.ordered_points(spark, data_dir)).select(
        "stream", "partition", "offset", "dt_ms", "step", "speed"
    )


SPEED_PROFILE_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", "timestamp" - prev_ts AS dt_ms, step,
       CASE WHEN "timestamp" - prev_ts > 0 THEN step * 1000.0 / ("timestamp" - prev_ts) END AS speed
FROM stepped
"""


def sampling_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points that follow their stream's previous point by more than one second."""
    return paths.sampling_gaps(tables.ordered_points(spark, data_dir)).select(
        "stream", "partition", "offset", "prev_ts", "timestamp", "gap_ms"
    )


SAMPLING_GAPS_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", prev_ts, "timestamp", "timestamp" - prev_ts AS gap_ms
FROM stepped WHERE "timestamp" - prev_ts > 1000
"""


def idle_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least 50 consecutive valid samples of a stream at one position."""
    return paths.idle_periods(tables.ordered_points(spark, data_dir))


IDLE_PERIODS_SQL = DECODED_POSITIONS_CTE + """
, runs AS (
  SELECT *, sum(CASE WHEN prev_x IS NULL OR prev_x <> x OR prev_y <> y THEN 1 ELSE 0 END)
            OVER (PARTITION BY stream ORDER BY arrival, "partition", "offset"
                  ROWS UNBOUNDED PRECEDING) AS run_no
  FROM stepped)
SELECT arg_min("partition", (arrival, "partition", "offset")) AS first_partition,
       arg_min("offset", (arrival, "partition", "offset")) AS first_offset, stream,
       arg_min(x, (arrival, "partition", "offset")) AS x,
       arg_min(y, (arrival, "partition", "offset")) AS y, count(*) AS n_points,
       arg_min("timestamp", (arrival, "partition", "offset")) AS start_ts,
       arg_max("timestamp", (arrival, "partition", "offset")) AS end_ts
FROM runs GROUP BY stream, run_no HAVING count(*) >= 50
"""


def device_clock_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream: spread of event time minus broker time (min, lower median, max)."""
    return stats.device_clock_offset(tables.valid_points(spark, data_dir))


DEVICE_CLOCK_OFFSET_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, count(*) AS n_points, min(o) AS min_offset_ms,
       quantile_disc(o, 0.5) AS median_offset_ms, max(o) AS max_offset_ms
FROM (SELECT stream, "timestamp" - CAST(floor(epoch_us(arrival) / 1000) AS BIGINT) AS o FROM valid)
GROUP BY stream
"""


def dwell_time_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and 120 px cell: time the pointer stayed there and points."""
    return stats.dwell_time_heatmap(tables.ordered_points(spark, data_dir))


DWELL_TIME_HEATMAP_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, CAST(floor(x / 120) AS INTEGER) AS cell_x, CAST(floor(y / 120) AS INTEGER) AS cell_y,
       CAST(coalesce(sum(CASE WHEN next_ts - "timestamp" > 0 AND next_ts - "timestamp" <= 1000
                         THEN next_ts - "timestamp" ELSE 0 END), 0) AS BIGINT) AS dwell_ms,
       count(*) AS n_points
FROM stepped GROUP BY ALL
"""


def ingest_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, valid, null and rejected values, retries, offset range."""
    decoded = tables.decoded_positions(spark, data_dir)
    valid_flag = positions.is_valid()
    per_partition = decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(valid_flag, 1)).alias("n_valid"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    firsts = (
        positions.dedupe_positions(positions.valid_positions(decoded))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    return per_partition.join(firsts, "partition", "left").select(
        "partition",
        "n_messages",
        "n_valid",
        "n_null_value",
        (F.col("n_messages") - F.col("n_valid") - F.col("n_null_value")).alias("n_rejected"),
        (F.col("n_valid") - F.coalesce("n_first", F.lit(0))).alias("n_retries"),
        "min_offset",
        "max_offset",
    )


INGEST_QUALITY_REPORT_SQL = DECODED_POSITIONS_CTE + """
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY arrival, "partition", "offset") AS k
  FROM valid)
SELECT d."partition", count(*) AS n_messages,
  count(*) FILTER (WHERE d."timestamp" IS NOT NULL AND d.x IS NOT NULL AND d.y IS NOT NULL) AS n_valid,
  count(*) FILTER (WHERE d.value IS NULL) AS n_null_value,
  count(*) FILTER (WHERE d.value IS NOT NULL AND NOT (d."timestamp" IS NOT NULL AND d.x IS NOT NULL
                                                    AND d.y IS NOT NULL)) AS n_rejected,
  (SELECT count(*) FROM firsts f WHERE f."partition" = d."partition" AND f.k > 1) AS n_retries,
  min(d."offset") AS min_offset, max(d."offset") AS max_offset
FROM decoded d GROUP BY d."partition"
"""


def decode_gestures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gesture-topic message decoded to type, gesture name and timestamp."""
    msgs = tables.gesture_messages(spark, data_dir)
    return msgs.withColumn("_g", codec.decode_gesture_value("value")).select(
        codec.stream_name("key", "partition").alias("stream"),
        "partition",
        "offset",
        F.col("_g.type").alias("type"),
        F.col("_g.gesture").alias("gesture"),
        F.col("_g.timestamp").alias("timestamp"),
    )


DECODE_GESTURES_SQL = """
WITH g AS (
  SELECT coalesce(decode(key), 'p' || CAST("partition" AS VARCHAR)) AS stream, "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM gesture_messages)
SELECT stream, "partition", "offset",
  CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
  CASE WHEN json_type(j, '$.gesture') = 'VARCHAR' THEN json_extract_string(j, '$.gesture') END AS gesture,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp"
FROM g
"""


def encode_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored position rows re-encoded as position messages for replay."""
    stored = tables.read_table(spark, data_dir, "cursor_positions")
    ms = timeconv.millis_from_utc_ntz("timestamp")
    return stored.select(
        "id",
        F.col("device_key").cast("binary").alias("key"),
        codec.encode_position_value(ms, F.col("x"), F.col("y")).alias("value"),
    )


ENCODE_POSITIONS_SQL = """
SELECT id, encode(device_key) AS key,
  encode('{"timestamp": ' || CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT)
         || ', "x": ' || coalesce(CAST(x AS VARCHAR), 'null')
         || ', "y": ' || coalesce(CAST(y AS VARCHAR), 'null') || '}') AS value
FROM cursor_positions
"""


def pointer_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per stream, split where event time pauses for more than 30 s."""
    return paths.sessions(tables.ordered_points(spark, data_dir))


POINTER_SESSIONS_SQL = DECODED_POSITIONS_CTE + """
, marked AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR "timestamp" - prev_ts > 30000 THEN 1 ELSE 0 END AS is_start
  FROM stepped),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY stream ORDER BY arrival, "partition", "offset"
                                ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked)
SELECT arg_min("partition", (arrival, "partition", "offset")) AS first_partition,
       arg_min("offset", (arrival, "partition", "offset")) AS first_offset, stream,
       arg_min("timestamp", (arrival, "partition", "offset")) AS start_ts,
       arg_max("timestamp", (arrival, "partition", "offset")) AS end_ts,
       count(*) AS n_points,
       coalesce(sum(CASE WHEN is_start = 0 THEN step END), 0.0) AS distance
FROM numbered GROUP BY stream, session_no
"""


def zone_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossings between 120 px screen cells over all keyed streams, producer retries removed."""
    keyed = tables.valid_points(spark, data_dir).where(F.col("key").isNotNull())
    return paths.zone_flows(positions.dedupe_positions(keyed))


ZONE_FLOWS_SQL = DECODED_POSITIONS_CTE + """
, first_copies AS (
  SELECT * FROM valid WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY arrival, "partition", "offset") = 1),
cells AS (
  SELECT stream, "partition", "offset", "timestamp", CAST(floor(x / 120) AS INTEGER) AS to_x,
         CAST(floor(y / 120) AS INTEGER) AS to_y FROM first_copies),
moves AS (
  SELECT *, lag(to_x) OVER w AS from_x, lag(to_y) OVER w AS from_y, lag("timestamp") OVER w AS before
  FROM cells WINDOW w AS (PARTITION BY stream ORDER BY "timestamp", "partition", "offset"))
SELECT from_x, from_y, to_x, to_y, count(*) AS n_crossings, count(DISTINCT stream) AS n_streams
FROM moves WHERE "timestamp" - before <= 1000 AND (from_x <> to_x OR from_y <> to_y)
GROUP BY ALL
"""


def sampling_rate_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sampling interval per device and hour, and its change, to spot throttled producers."""
    return stats.sampling_rate_drift(positions.dedupe_positions(tables.valid_points(spark, data_dir)))


SAMPLING_RATE_DRIFT_SQL = DECODED_POSITIONS_CTE + """
, once AS (SELECT DISTINCT ON (key, value) * FROM valid ORDER BY key, value, arrival, "partition", "offset"),
gaps AS (SELECT stream, "timestamp" AS t,
                "timestamp" - lag("timestamp") OVER (PARTITION BY stream ORDER BY "timestamp") AS gap
         FROM once WHERE key IS NOT NULL AND "timestamp" BETWEEN -62135596800000 AND 253402300799999),
hours AS (SELECT stream AS device, CAST(floor(t / 3600000) AS BIGINT) AS hour, count(*) AS n_intervals,
                 quantile_disc(gap, 0.5) AS median_ms
          FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)
SELECT device, make_timestamp(hour * 3600000000) AS hour_start, n_intervals, median_ms,
       median_ms - lag(median_ms) OVER (PARTITION BY device ORDER BY hour) AS change_ms
FROM hours
"""
