"""Strokes: runs of motion between pauses, and the gestures they show."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointerflow.functions import geometry
from pointerflow.functions.dtw import TemplateSet
from pointerflow.functions.shipping import ship_by_value
from pointerflow.operators import labels, learning, ordering
from pointerflow.sources.shared import keep

ship_by_value(__name__)

PAUSE_MS = 300
EVENT_ORDER = ("timestamp", "partition", "offset")
# Templates that are compared with the strokes in one pass.
TEMPLATES_AT_ONCE = 256
# How far beyond a threshold a distance may lie and still count as reaching it.
ROUNDING = 1e-6


def segment(points: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Cut each stream into strokes, ``stream, start_ms, end_ms, n_points, distance``.

    ``points`` (free of retries) are put in order of event time.  A point
    where the one before it was is set aside: the pointer stands still.  A
    stroke is a run of at least two other points, each less than ``pause_ms``
    after the one before, so standing still and sending nothing both end it.
    """
    parts = _parts(ordering.with_event_chunks(points.select("stream", *EVENT_ORDER, "x", "y")), pause_ms)
    whole = (F.col("_place") > 2) & ~F.col("_closes")
    columns = ["stream", "start_ms", "end_ms", "n_points", "distance"]

    # What lies at a chunk's edges, at most three parts, is put together with that of other chunks.
    by_time = Window.partitionBy("stream").orderBy(ordering.CHUNK, "_run")
    opens = F.col("_place") == 1
    edges = parts.where(~whole).withColumns({"_prev_x": F.lag("_last_x").over(by_time), "_prev_y": F.lag("_last_y").over(by_time)})
    moved = edges.where(~(opens & _same_place("_prev_x", "_prev_y", "_first_x", "_first_y"))).withColumns({
        "_step": F.when(opens, geometry.euclidean("_prev_x", "_prev_y", "_first_x", "_first_y")).otherwise(F.col("_step")),
        "_goes_on": (F.col("_place") <= 2) & _soon_after("start_ms", F.lag("end_ms").over(by_time), pause_ms)})
    joined = moved.withColumn("_run", F.last(F.when(~F.col("_goes_on"), F.col("_run")), ignorenulls=True).over(
        by_time.rowsBetween(Window.unboundedPreceding, 0))).groupBy("stream", "_run").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("n_points").alias("n_points"),
        F.sum(F.coalesce("distance", F.lit(0.0)) + F.when(F.col("_goes_on"), F.col("_step")).otherwise(0.0)).alias("distance"))
    return parts.where(whole).select(columns).unionByName(joined.select(columns)).where("n_points > 1")


def _same_place(x0: str, y0: str, x1: str, y1: str) -> Column:
    return F.coalesce((F.col(x0) == F.col(x1)) & (F.col(y0) == F.col(y1)), F.lit(False))


def _soon_after(time_ms: str, before_ms: Column, pause_ms: int) -> Column:
    # Times may lie so far apart that their difference exceeds 64 bits.
    return F.coalesce(F.try_subtract(F.col(time_ms), before_ms) < pause_ms, F.lit(False))


def _parts(points: DataFrame, pause_ms: int) -> DataFrame:
    """Strokes as far as each chunk alone shows them, so that its points are shuffled once.

    Only earlier chunks tell whether a chunk's first point moves, and so
    whether the next that does goes on from it: each of the two opens a part.
    ``_place`` numbers the point that opens a part, ``_step`` leads to it, and
    ``_closes`` marks the chunk's last part.
    """
    part = ["stream", ordering.CHUNK]
    ordered = Window.partitionBy(*part).orderBy(*EVENT_ORDER)
    placed = points.withColumns({"_opens": F.row_number().over(ordered) == 1, "_prev_x": F.lag("x").over(ordered),
                                 "_prev_y": F.lag("y").over(ordered)})
    moving = placed.where(F.col("_opens") | ~_same_place("_prev_x", "_prev_y", "x", "y")).withColumns({
        "_place": F.row_number().over(ordered), "_last": F.lead(F.lit(1)).over(ordered).isNull(),
        "_starts": ~_soon_after("timestamp", F.lag("timestamp").over(ordered), pause_ms)})
    starts = F.col("_starts") | (F.col("_place") <= 2)
    step = geometry.euclidean("_prev_x", "_prev_y", "x", "y")
    run = F.last(F.when(starts, F.struct(*EVENT_ORDER)), ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return moving.withColumn("_run", run).groupBy(*part, "_run").agg(
        F.min("timestamp").alias("start_ms"), F.max("timestamp").alias("end_ms"), F.count(F.lit(1)).alias("n_points"),
        F.sum(F.when(~starts, step)).alias("distance"), F.max(F.when(starts, step)).alias("_step"),
        F.min("_place").alias("_place"), F.max("_last").alias("_closes"),
        *[F.max(F.when(F.col("_opens"), F.col(c))).alias("_first_" + c) for c in "xy"],
        *[F.max(F.when(F.col("_last"), F.col(c))).alias("_last_" + c) for c in "xy"])


def moving(shaped: DataFrame) -> DataFrame:
    """Shapes (px, py) of strokes whose points aren't all in one place."""
    return shaped.where(F.exists("px", lambda v: v != 0) | F.exists("py", lambda v: v != 0))


def template_distances(names: list[str], priorities: list[int], points: list[np.ndarray]):
    """A pandas UDF ``(px, py) -> struct<distance, priority, gesture>``: the nearest of some templates."""
    templates = TemplateSet(names, points)

    @F.pandas_udf("distance double, priority int, gesture string")
    def nearest(px: pd.Series, py: pd.Series) -> pd.DataFrame:
        if not len(px):
            return pd.DataFrame({"distance": [], "priority": [], "gesture": []})
        distances = templates.score(np.stack(px), np.stack(py), nearest_only=True)
        best = distances.argmin(axis=1)
        return pd.DataFrame({"distance": distances.min(axis=1), "priority": np.array(priorities)[best],
                             "gesture": np.array(names, object)[best]})

    return nearest.asNondeterministic()


def with_nearest(shaped: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``best_gesture`` and ``best_distance`` to shapes (px, py) of any strokes; null without templates.

    ``templates`` is a template table of any size: it is read block by
    block, and each stroke keeps the nearest template so far.  The lower
    priority wins a tie, then the smaller name.
    """
    order = Window.orderBy("priority", "gesture")
    blocks = keep(templates.groupBy("gesture", "priority").agg(F.array_sort(F.collect_list(F.struct("i", "x", "y"))).alias("points"))
                  .withColumn("_block", F.floor((F.row_number().over(order) - 1) / TEMPLATES_AT_ONCE)))
    nothing = F.lit(None).cast("struct<distance: double, priority: int, gesture: string>")
    found = shaped.withColumn("_best", nothing)
    for block in range((blocks.agg(F.max("_block")).first()[0] or 0) + 1):
        rows = blocks.where(F.col("_block") == block).orderBy("priority", "gesture").collect()
        if rows:
            score = template_distances([r.gesture for r in rows], [r.priority for r in rows],
                                       [np.array([(p.x, p.y) for p in r.points]) for r in rows])
            found = keep(found.withColumn("_best", F.least("_best", score("px", "py"))))
    return found.withColumns({"best_gesture": F.col("_best.gesture"), "best_distance": F.col("_best.distance")}).drop("_best")


def label(strokes: DataFrame, labelled: DataFrame, valid: DataFrame) -> DataFrame:
    """Name the gesture of every one of ``strokes`` (stream, start_ms, end_ms), learned from ``labelled`` ones.

    Templates are learned from the labelled strokes, and so is the greatest
    distance at which each still counts; other strokes are ``'none'``.
    ``distance`` is that to the nearest template, null if there is none.
    """
    # One search finds the points of both kinds; strokes to be named have no label yet.
    unknown = strokes.select(F.col("stream").alias("device_key"), "start_ms", "end_ms", F.lit(None).cast("string").alias("label"))
    shaped = keep(learning.shapes(labelled.select(*labels.STROKE, "label").where("label is not null").unionByName(unknown), valid))
    examples = shaped.where("label is not null")
    templates = keep(learning.templates_of(examples))
    known = with_nearest(moving(examples), templates)
    limits = labels.per_gesture_thresholds(keep(known.where("best_distance is not null"))).select(
        F.col("gesture").alias("best_gesture"), "threshold")
    found = with_nearest(moving(shaped.where("label is null")), templates).join(limits, "best_gesture", "left")
    near = F.col("best_distance") <= F.col("threshold") + ROUNDING
    return unknown.drop("label").join(found, list(labels.STROKE), "left").select(
        F.col("device_key").alias("stream"), "start_ms", "end_ms",
        F.when(near, F.col("best_gesture")).otherwise("none").alias("gesture"), F.col("best_distance").alias("distance"))
