"""Jobs that recognise drawn shapes in the position topic and report gesture events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointerflow import settings
from pointerflow.functions import codec, timeconv
from pointerflow.operators import gestures, ordering
from pointerflow.plans import tables
from pointerflow.plans.sql_common import DECODED_POSITIONS_CTE
from pointerflow.sources import templates as tpl
from pointerflow.sources.shared import keep

_DETECTION_COLUMNS = ["stream", "partition", "offset", "timestamp", "gesture", "distance"]


def _detections(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    valid = tables.ordered_points(spark, data_dir)
    return gestures.detect(valid, tpl.default_template_set(), **kwargs)


def sliding_trajectories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each valid point, the stream's last 50 valid points (once 50 exist)."""
    valid = tables.ordered_points(spark, data_dir)
    return gestures.sliding_trajectories(valid).select(
        "stream", "partition", "offset", "timestamp", "xs", "ys"
    )


SLIDING_TRAJECTORIES_SQL = DECODED_POSITIONS_CTE + """
SELECT stream, "partition", "offset", "timestamp", xs, ys FROM (
  SELECT *, list(x) OVER w AS xs, list(y) OVER w AS ys FROM valid
  WINDOW w AS (PARTITION BY stream ORDER BY arrival, "partition", "offset"
               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
WHERE len(xs) = 50
"""

_NORMALISED_CTE = SLIDING_TRAJECTORIES_SQL.replace(DECODED_POSITIONS_CTE, "")
NORMALIZE_TRAJECTORIES_SQL = DECODED_POSITIONS_CTE + f"""
, buf AS ({_NORMALISED_CTE}),
mid AS (SELECT *, list_sum(xs) / 50 AS mx, list_sum(ys) / 50 AS my FROM buf),
sc AS (SELECT *, greatest(list_max(xs) - mx, mx - list_min(xs),
                          list_max(ys) - my, my - list_min(ys)) AS s FROM mid)
SELECT "partition", "offset",
  list_transform(xs, lambda v: CASE WHEN s > 0 THEN (v - mx) / s * 100 ELSE 0.0 END) AS px,
  list_transform(ys, lambda v: CASE WHEN s > 0 THEN (v - my) / s * 100 ELSE 0.0 END) AS py
FROM sc
"""


def normalize_trajectories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 50-point trajectory centred on its mean and scaled to a largest |coordinate| of 100."""
    valid = tables.ordered_points(spark, data_dir)
    traj = gestures.sliding_trajectories(valid)
    return gestures.normalize_trajectories(traj).select("partition", "offset", "px", "py")


def template_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """DTW distance of every normalised trajectory to every default template."""
    tset = tpl.default_template_set()
    scored = gestures.with_scores(tables.ordered_points(spark, data_dir), tset)
    return gestures.template_distances(scored, tset).select("partition", "offset", "gesture", "distance")


def nearest_template_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trajectory, the nearest default template and its distance."""
    tset = tpl.default_template_set()
    points = tables.ordered_points(spark, data_dir)
    scored = gestures.with_nearest(gestures.with_scores(points, tset, nearest_only=True), tset).where("distance is not null")
    return scored.select("stream", "partition", "offset", "gesture", "distance")


def detect_gestures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose last 50 points match a default template below distance 1000."""
    return _detections(spark, data_dir).select(*_DETECTION_COLUMNS)


def detect_gestures_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection with the templates normalised like the trajectories."""
    return _detections(spark, data_dir, normalize_templates=True).select(*_DETECTION_COLUMNS)


def detect_gestures_min_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection that ignores buffers spanning less than 10 px around their mean."""
    return _detections(spark, data_dir, min_extent=10.0).select(*_DETECTION_COLUMNS)


def detect_custom_gestures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection against the user template table instead of the defaults."""
    tset = tpl.template_set_from_table(tables.read_table(spark, data_dir, "shape_templates"))
    valid = tables.ordered_points(spark, data_dir)
    return gestures.detect(valid, tset).select(*_DETECTION_COLUMNS)


def validate_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user template: size, repeated and null points, conflicting indices, usability."""
    return tpl.template_report(tables.read_table(spark, data_dir, "shape_templates"))


VALIDATE_TEMPLATES_SQL = """
WITH d AS (SELECT DISTINCT gesture, priority, i, x, y FROM shape_templates),
per_i AS (SELECT gesture, i, count(*) AS v FROM d GROUP BY gesture, i),
c AS (SELECT gesture, count(*) FILTER (WHERE v > 1) AS conflicting_i, sum(v) AS nd
      FROM per_i GROUP BY gesture),
r AS (SELECT gesture, count(*) AS n_rows, count(DISTINCT i) AS n_points,
             count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_points,
             count(DISTINCT priority) AS priorities FROM shape_templates GROUP BY gesture)
SELECT r.gesture, n_rows, n_points, n_rows - nd AS repeated_rows, null_points, conflicting_i,
       priorities, null_points = 0 AND conflicting_i = 0 AS usable
FROM r JOIN c USING (gesture)
"""


def gesture_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gesture events (type, name, newest point's time) for every detection."""
    return gestures.gesture_events(_detections(spark, data_dir))


def gesture_message_records(events: DataFrame) -> DataFrame:
    """Gesture events as gesture-topic records keyed by stream."""
    return events.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("stream").cast("binary").alias("key"),
        codec.encode_gesture_value(F.col("gesture"), F.col("timestamp")).alias("value"),
    )


def publish_gestures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected gestures encoded as gesture-topic messages, one per event, and published.

    The records are written as a new version of a folder of topic-shaped
    records under the session's state root; the published records are
    returned.
    """
    records = gesture_message_records(_detections(spark, data_dir))
    return tables.publish(spark, records, "publish_gestures", tables.table_path(data_dir, "pointer_messages"))


def gesture_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive points detecting the same gesture, collapsed to one episode each."""
    labelled = keep(
        gestures.label_points(tables.ordered_points(spark, data_dir), tpl.default_template_set())
    )
    prev = ordering.with_neighbour(labelled, ["stream"], ["detected"])
    starts = prev.withColumn(
        "_is_start", ~F.col("detected").eqNullSafe(F.col("prev_detected"))
    )
    runs = ordering.with_run_start(starts, ["stream"], "_is_start").where(F.col("detected").isNotNull())
    order = F.struct("arrival", "partition", "offset")
    return (
        runs.groupBy("stream", "run_start")
        .agg(
            F.min_by(F.struct("partition", "offset", "detected", "timestamp"), order).alias("_first"),
            F.max_by("timestamp", order).alias("end_ts"),
            F.count(F.lit(1)).alias("n_events"),
            F.min("distance").alias("best_distance"),
        )
        .select(
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "stream",
            F.col("_first.detected").alias("gesture"),
            F.col("_first.timestamp").alias("start_ts"),
            "end_ts",
            "n_events",
            "best_distance",
        )
    )


def gesture_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of recognised gestures per stream and gesture."""
    det = _detections(spark, data_dir)
    return det.groupBy("stream", timeconv.utc_date_from_millis("timestamp").alias("day"), "gesture").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def gestures_per_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and 5 s window: valid points and gestures recognised, by default template."""
    labelled = gestures.label_points(tables.ordered_points(spark, data_dir), tpl.default_template_set())
    start = timeconv.floor_millis("timestamp", settings.WINDOW_WIDTH_MS)
    counts = [
        F.count(F.when(F.col("detected") == name, 1)).alias(f"n_{name}")
        for name in tpl.DEFAULT_TEMPLATE_NAMES
    ]
    return (
        labelled.groupBy("stream", start.alias("_ws"))
        .agg(F.count(F.lit(1)).alias("n_points"), *counts)
        .select("stream", timeconv.instant_from_millis("_ws").alias("window_start"), "n_points",
                *[f"n_{name}" for name in tpl.DEFAULT_TEMPLATE_NAMES])
    )


_WHITESPACE = r"^\s+|\s+$"


def clean_gesture_name(c) -> F.Column:
    """A gesture name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, _WHITESPACE, ""))


def upstream_gesture_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and gesture: events on the gesture topic versus detections recomputed here."""
    msgs = tables.gesture_messages(spark, data_dir)
    upstream = (
        msgs.withColumn("_g", codec.decode_gesture_value("value"))
        .where((F.col("_g.type") == "gesture") & F.col("_g.timestamp").isNotNull()
               & F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("device"),
                 clean_gesture_name(F.col("_g.gesture")).alias("gesture"))
        .agg(F.count(F.lit(1)).alias("upstream_events"))
    )
    detected = (
        _detections(spark, data_dir)
        .groupBy(F.col("stream").alias("device"), "gesture")
        .agg(F.count(F.lit(1)).alias("detected_events"))
    )
    u, d = upstream.alias("u"), detected.alias("d")
    cond = F.col("u.device").eqNullSafe(F.col("d.device")) & F.col("u.gesture").eqNullSafe(F.col("d.gesture"))
    return u.join(d, cond, "full_outer").select(
        F.coalesce("u.device", "d.device").alias("device"),
        F.when(F.col("u.device").isNotNull(), F.col("u.gesture")).otherwise(F.col("d.gesture"))
        .alias("gesture"),
        F.coalesce("u.upstream_events", F.lit(0)).alias("upstream_events"),
        F.coalesce("d.detected_events", F.lit(0)).alias("detected_events"),
    )


def gesture_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gesture table rows for every detection, with a confidence score.

    Confidence is ``1 - best / min(runner_up, threshold)``: 0 when the best
    template ties with the runner-up or sits at the threshold, approaching 1
    for a close match that no other template comes near.
    """
    tset = tpl.default_template_set()
    det = gestures.detect(tables.ordered_points(spark, data_dir), tset, nearest_only=False)
    runner_up = F.element_at(F.array_sort("distances"), 2) if len(tset.names) > 1 else F.lit(None)
    bound = F.least(F.coalesce(runner_up, F.lit(settings.DETECTION_THRESHOLD)),
                    F.lit(settings.DETECTION_THRESHOLD))
    conf = F.when(bound > 0, F.lit(1.0) - F.col("distance") / bound).otherwise(F.lit(0.0))
    return det.select(
        F.col("key").cast("string").alias("device_key"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        timeconv.utc_ntz_from_millis("timestamp").alias("timestamp"),
        F.col("gesture").alias("gesture_type"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), conf)).alias("confidence"),
        "distance",
    )


def approx_template_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse-to-fine warping distance of every trajectory to every default template."""
    traj = gestures.sliding_trajectories(tables.ordered_points(spark, data_dir))
    return gestures.approx_template_distances(traj, tpl.default_template_set()).select(
        "stream", "partition", "offset", "gesture", "distance")
