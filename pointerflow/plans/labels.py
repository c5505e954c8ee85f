"""Jobs that use hand-labelled strokes to evaluate and tune the gesture detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointerflow.operators import gestures, labels, positions, strokes
from pointerflow.plans import tables
from pointerflow.plans.sql_common import DECODED_POSITIONS_CTE
from pointerflow.sources import templates as tpl
from pointerflow.sources.shared import keep


def _clean_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.clean_labels(tables.read_table(spark, data_dir, "stroke_labels"))


def clean_stroke_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved label per hand-labelled stroke, with the number of labels and agreement."""
    return _clean_strokes(spark, data_dir)


CLEAN_STROKE_LABELS_SQL = """
WITH once AS (SELECT DISTINCT ON (label_id) * FROM stroke_labels),
l AS (SELECT device_key, start_ms, end_ms, label_id, labelled_at,
             lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS label
      FROM once WHERE label IS NOT NULL),
per AS (SELECT device_key, start_ms, end_ms, label, count(DISTINCT label_id) AS n,
               max(labelled_at) AS latest FROM l GROUP BY ALL)
SELECT device_key, start_ms, end_ms,
       arg_min(label, (-n, -epoch_us(latest), label)) AS label,
       CAST(sum(n) AS BIGINT) AS n_labels, count(*) = 1 AS agreed
FROM per GROUP BY device_key, start_ms, end_ms
"""


def _points_in_strokes(spark: SparkSession, data_dir: str, strokes: DataFrame) -> DataFrame:
    """All ordered points; ``in_stroke`` marks those whose trajectories the strokes are judged by."""
    return labels.with_in_stroke(tables.ordered_points(spark, data_dir), strokes)


def _best_per_stroke(spark: SparkSession, data_dir: str) -> DataFrame:
    tset = tpl.default_template_set()
    strokes = _clean_strokes(spark, data_dir)
    points = _points_in_strokes(spark, data_dir, strokes)
    scored = gestures.with_nearest(gestures.with_scores(points, tset, nearest_only=True, where="in_stroke"), tset)
    names = F.array(*[F.lit(n) for n in tset.names])
    nearest = scored.where("distance is not null").withColumn("priority", F.array_position(names, F.col("gesture")))
    return keep(labels.best_per_stroke(strokes, nearest))


def evaluate_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table: hand label against the detector's most frequent gesture in the stroke."""
    tset = tpl.default_template_set()
    strokes = _clean_strokes(spark, data_dir)
    det = gestures.detect(_points_in_strokes(spark, data_dir, strokes), tset, where="in_stroke")
    return labels.confusion(strokes, det, tset.names)


def tune_detection_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every candidate threshold, with the best one marked."""
    return labels.threshold_scores(_best_per_stroke(spark, data_dir))


def per_gesture_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each template, the detection threshold that maximises its F1 on labelled strokes."""
    return labels.per_gesture_thresholds(_best_per_stroke(spark, data_dir))


def learn_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gesture templates learned from the hand-labelled strokes by DTW barycentre averaging."""
    from pointerflow.operators import learning

    return learning.learn_templates(_clean_strokes(spark, data_dir), tables.ordered_points(spark, data_dir))


def stroke_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strokes of every stream: runs of motion between pauses of at least 300 ms."""
    return strokes.segment(positions.dedupe_positions(tables.valid_points(spark, data_dir)))


STROKE_SEGMENTATION_SQL = DECODED_POSITIONS_CTE + """
, once AS (SELECT DISTINCT ON (key, value) * FROM valid ORDER BY key, value, arrival, "partition", "offset"),
moved AS (SELECT * FROM once WINDOW w AS (PARTITION BY stream ORDER BY "timestamp", "partition", "offset")
          QUALIFY (lag((x, y)) OVER w) IS DISTINCT FROM (x, y)),
steps AS (SELECT stream, "timestamp" AS t, "partition" AS p, "offset" AS o,
                 coalesce("timestamp"::HUGEINT - lag("timestamp") OVER w >= 300, true) AS starts,
                 sqrt((x::DOUBLE - lag(x) OVER w) ** 2 + (y::DOUBLE - lag(y) OVER w) ** 2) AS step
          FROM moved WINDOW w AS (PARTITION BY stream ORDER BY "timestamp", "partition", "offset")),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY stream ORDER BY t, p, o) AS run FROM steps)
SELECT stream, min(t) AS start_ms, max(t) AS end_ms, count(*) AS n_points,
       sum(step) FILTER (WHERE NOT starts) AS distance
FROM runs GROUP BY stream, run HAVING count(*) > 1
"""


def label_strokes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gesture of every stroke in the data, by templates and limits learned from the hand-labelled ones."""
    points = tables.ordered_points(spark, data_dir)
    found = keep(strokes.segment(positions.dedupe_positions(tables.valid_points(spark, data_dir))))
    return strokes.label(found, _clean_strokes(spark, data_dir), points)


def cross_validate_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a tuned detection threshold does on devices it wasn't tuned on, in five folds."""
    return labels.cross_validated(_best_per_stroke(spark, data_dir))
