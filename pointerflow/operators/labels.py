"""Hand-labelled strokes: cleaning, matching to detections, and detector evaluation.

A stroke is ``(device_key, start_ms, end_ms)``: the event times of its
first and last samples.  Several annotators may label one stroke.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointerflow.operators import ordering
from pointerflow.sources.shared import keep

STROKE = ("device_key", "start_ms", "end_ms")

# Width of the time buckets used to match stroke intervals to points, in ms.
MATCH_BUCKET_MS = 60_000

_WHITESPACE = r"^\s+|\s+$"


def clean_name(c: Column | str) -> Column:
    """A label or gesture name without surrounding white space, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, _WHITESPACE, ""))


def clean_labels(labels: DataFrame) -> DataFrame:
    """One label per stroke: the label given by most annotations.

    Labels are trimmed and lower-cased; null labels are ignored; repeated
    imports of a label id count once.  Ties go to the label given most
    recently, then to the smallest label.  ``agreed`` says whether all
    annotations gave the same label.
    """
    once = labels.dropDuplicates(["label_id"]).withColumn("label", clean_name("label"))
    per_label = (
        once.where(F.col("label").isNotNull())
        .groupBy(*STROKE, "label")
        .agg(F.count_distinct("label_id").alias("_n"), F.max("labelled_at").alias("_latest"))
    )
    rank = F.struct(-F.col("_n"), -F.unix_micros("_latest"), F.col("label"))
    return per_label.groupBy(*STROKE).agg(
        F.min_by("label", rank).alias("label"),
        F.sum("_n").cast("bigint").alias("n_labels"),
        (F.count(F.lit(1)) == 1).alias("agreed"),
    )


def time_bucket(time_ms: str, bucket_ms: int = MATCH_BUCKET_MS) -> Column:
    """Number of the time bucket of an event time."""
    return F.floor(F.col(time_ms) / bucket_ms)


def match_points_to_strokes(strokes: DataFrame, points: DataFrame, *, time_col: str = "timestamp",
                            stream_col: str = "stream",
                            bucket_ms: int = MATCH_BUCKET_MS, bucket: str | None = None) -> DataFrame:
    """Pairs of stroke and point where the point's stream is the stroke's device and its time is inside.

    An interval join: each stroke is listed under every time bucket it
    overlaps and each point under its own bucket, so the equi-join on
    (device, bucket) only pairs a point with the strokes near it.  ``bucket``
    names a column for the bucket in which they met.
    """
    sb = strokes.withColumn(
        "_b", F.explode(F.sequence(time_bucket("start_ms", bucket_ms), time_bucket("end_ms", bucket_ms)))
    ).alias("s")
    pb = points.withColumn("_b", time_bucket(time_col, bucket_ms)).alias("p")
    cond = (
        (F.col("s.device_key") == F.col("p." + stream_col))
        & (F.col("s._b") == F.col("p._b"))
        & F.col("p." + time_col).between(F.col("s.start_ms"), F.col("s.end_ms"))
    )
    pairs = sb.join(pb, cond)
    return (pairs if bucket is None else pairs.withColumn(bucket, F.col("s._b"))).drop("_b")


def with_in_stroke(points: DataFrame, strokes: DataFrame, bucket_ms: int = MATCH_BUCKET_MS) -> DataFrame:
    """Add ``in_stroke``: whether :func:`match_points_to_strokes` finds a stroke for the point."""
    times = strokes.select("*", F.explode(F.sequence(F.floor(F.col("start_ms") / bucket_ms), F.floor(F.col("end_ms") / bucket_ms)))
                           .alias("_b")).groupBy(F.col("device_key").alias("stream"), "_b") \
        .agg(F.collect_set(F.struct("start_ms", "end_ms")).alias("_strokes"))
    inside = F.exists("_strokes", lambda s: F.col("timestamp").between(s.start_ms, s.end_ms))
    return points.withColumn("_b", F.floor(F.col("timestamp") / bucket_ms)).join(times, ["stream", "_b"], "left") \
        .withColumn("in_stroke", F.coalesce(inside, F.lit(False))).drop("_b", "_strokes")


def predicted_per_stroke(strokes: DataFrame, detections: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each stroke with ``predicted``: its most frequent detected gesture, or ``'none'``.

    Ties go to the earlier name in ``names`` (template priority order).
    """
    prio = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("gesture"))
    pairs = match_points_to_strokes(strokes, detections.select("stream", "timestamp", "gesture"))
    counts = pairs.groupBy(*STROKE, "gesture").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*STROKE).agg(
        F.min_by("gesture", F.struct(-F.col("_n"), prio)).alias("predicted")
    )
    return strokes.join(best, list(STROKE), "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit("none"))
    )


def confusion(strokes: DataFrame, detections: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count of strokes per (label, predicted) pair."""
    pred = predicted_per_stroke(strokes, detections, names)
    return pred.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n_strokes"))


def best_per_stroke(strokes: DataFrame, nearest: DataFrame) -> DataFrame:
    """Each stroke with the smallest-distance trajectory inside it (strokes without one dropped).

    ``nearest`` has ``stream``, ``timestamp`` (newest point), ``gesture``,
    ``distance`` and ``priority``; ties in distance go to the lower priority.
    """
    pairs = match_points_to_strokes(
        strokes, nearest.select("stream", "timestamp", "gesture", "distance", "priority")
    )
    return pairs.groupBy(*STROKE, "label").agg(
        F.min_by(F.struct("gesture", "distance"), F.struct("distance", "priority")).alias("_best")
    ).select(*STROKE, "label", F.col("_best.gesture").alias("best_gesture"),
             F.col("_best.distance").alias("best_distance"))


def threshold_scores(best: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the detector at every distinct best distance.

    A stroke is predicted as its best gesture when the distance is at most
    the threshold.  ``chosen`` marks the highest F1, smallest threshold on
    ties.
    """
    labelled = F.col("label") != F.lit("none")
    per_t = best.groupBy(F.col("best_distance").alias("threshold")).agg(
        F.count(F.when(labelled & (F.col("best_gesture") == F.col("label")), 1)).alias("_tp"),
        F.count(F.lit(1)).alias("_pred"),
    )
    actual = best.agg(F.count(F.when(labelled, 1))).scalar()
    cum = ordering.running_totals(per_t, "threshold", ["_tp", "_pred"])
    scored = cum.select(
        "threshold",
        F.col("cum__tp").cast("bigint").alias("tp"),
        F.col("cum__pred").cast("bigint").alias("predicted"),
        actual.cast("bigint").alias("actual"),
    )
    ratio = lambda num, den: F.when(den != 0, num / den)
    scored = scored.select(
        "*",
        ratio(F.col("tp").cast("double"), F.col("predicted")).alias("precision"),
        ratio(F.col("tp").cast("double"), F.col("actual")).alias("recall"),
        ratio(2.0 * F.col("tp"), F.col("predicted") + F.col("actual")).alias("f1"),
    )
    top = scored.agg(F.min_by("threshold", F.struct(-F.coalesce("f1", F.lit(-1.0)), "threshold"))).scalar()
    return scored.withColumn("chosen", F.coalesce(F.col("threshold") == top, F.lit(False)))


def per_gesture_thresholds(best: DataFrame) -> DataFrame:
    """For each gesture, the threshold on its best distances that maximises its F1."""
    per_t = best.groupBy(F.col("best_gesture").alias("gesture"), F.col("best_distance").alias("threshold")).agg(
        F.count(F.when(F.col("label") == F.col("best_gesture"), 1)).alias("_tp"),
        F.count(F.lit(1)).alias("_pred"),
    )
    actual = best.groupBy(F.col("label").alias("gesture")).agg(F.count(F.lit(1)).alias("actual"))
    cum = ordering.running_totals(per_t, "threshold", ["_tp", "_pred"], keys=["gesture"])
    scored = cum.join(actual, "gesture", "left").select(
        "gesture",
        "threshold",
        F.col("cum__tp").cast("bigint").alias("tp"),
        F.col("cum__pred").cast("bigint").alias("predicted"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    )
    scored = scored.withColumn("f1", 2.0 * F.col("tp") / (F.col("predicted") + F.col("actual")))
    return scored.groupBy("gesture").agg(
        F.min_by(F.struct("threshold", "tp", "predicted", "actual", "f1"),
                 F.struct(-F.col("f1"), F.col("threshold"))).alias("_b")
    ).select("gesture", "_b.*")


def cross_validated(best: DataFrame, folds: int = 5) -> DataFrame:
    """How well a threshold tuned on other devices does on each fold of devices.

    ``best`` has a row per stroke (see :func:`best_per_stroke`).  Devices
    are dealt to the folds in order of their keys.  Every fold's threshold is
    the one that :func:`threshold_scores` would choose from all other folds.
    One table of running totals per distance and fold serves them all: what
    the others have is the total less the fold's own.
    """
    devices = ordering.numbered(best.select("device_key").distinct(), "device_key", "_device")
    dealt = best.join(devices, "device_key").withColumn("fold", (F.col("_device") % folds).cast("int"))
    named = F.col("label") != F.lit("none")
    right = named & (F.col("best_gesture") == F.col("label"))
    each = range(folds)
    per_t = keep(dealt.groupBy(F.col("best_distance").alias("threshold")).agg(
        *[F.count(F.when((F.col("fold") == f) & right, 1)).alias(f"tp{f}") for f in each],
        *[F.count(F.when(F.col("fold") == f, 1)).alias(f"predicted{f}") for f in each]))
    sizes = keep(dealt.groupBy("fold").agg(F.count(F.lit(1)).alias("n_strokes"), F.count(F.when(named, 1)).alias("actual")))
    everywhere = sizes.agg(F.sum("actual")).scalar()

    totals = ordering.running_totals(per_t, "threshold", [f"{c}{f}" for c in ("tp", "predicted") for f in each])
    total = lambda name, but: sum((F.col(f"{name}{f}") for f in each if f != but), F.lit(0))
    by_fold = totals.select("threshold", F.explode(F.array(*[F.struct(
        F.lit(f).alias("fold"), F.col(f"cum_tp{f}").alias("tp"), F.col(f"cum_predicted{f}").alias("predicted"),
        total("cum_tp", f).alias("others_tp"), total("cum_predicted", f).alias("others_predicted"),
        (total("predicted", f) > 0).alias("candidate")) for f in each])).alias("_f")).select("threshold", "_f.*").where("candidate")
    f1 = 2.0 * F.col("others_tp") / (F.col("others_predicted") + everywhere - F.col("actual"))
    chosen = by_fold.join(sizes, "fold").groupBy("fold").agg(
        F.min_by(F.struct("threshold", "tp", "predicted"), F.struct(-f1, F.col("threshold"))).alias("_c"))
    ratio = lambda top, bottom: F.when(bottom != 0, top / bottom)
    return sizes.join(chosen, "fold", "left").select("fold", "n_strokes", "_c.threshold", "_c.tp", "_c.predicted", "actual").select(
        "*", ratio(F.col("tp"), F.col("predicted")).alias("precision"), ratio(F.col("tp"), F.col("actual")).alias("recall"),
        ratio(2.0 * F.col("tp"), F.col("predicted") + F.col("actual")).alias("f1"))
