"""Gesture templates: the three default shapes and user-supplied template tables.

A template table has the columns ``gesture`` (name, case-sensitive),
``priority`` (lower wins a tie in distance), ``i`` (point index) and
``x``, ``y``.  Templates are configuration, not data: they are checked,
cleaned, size-checked against ``max_points`` and shipped to every task
with the scoring function.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointerflow import settings
from pointerflow.functions.dtw import TemplateSet

TEMPLATE_COLUMNS = "gesture string, priority int, i bigint, x double, y double"

log = logging.getLogger(__name__)


def circle_points() -> np.ndarray:
    """50 points on a circle of radius 100, angles evenly spaced from 0 to 2*pi inclusive."""
    t = np.linspace(0, 2 * np.pi, 50)
    return np.column_stack((100 * np.cos(t), 100 * np.sin(t)))


def trace(corners: list[tuple[float, float]], per_side: int) -> np.ndarray:
    """Points evenly spaced along a line through ``corners``, ``per_side`` from each corner to the next.

    The last corner only ends the last side and isn't a point itself.
    """
    ends = np.array(corners, float)
    shares = np.arange(per_side)[:, None]
    return np.concatenate([a + (b - a) * shares / per_side for a, b in zip(ends, ends[1:])])


def square_points() -> np.ndarray:
    """A 100 px square traced clockwise in screen coordinates, 25 points per side, from (0, 0)."""
    return trace([(0, 0), (100, 0), (100, 100), (0, 100), (0, 0)], 25)


def zigzag_points() -> np.ndarray:
    """Four teeth, 25 px wide and 100 px high, each drawn from valley over peak to valley (12 points)."""
    tooth = np.array([(0, 0), (12.5, 100), (25, 0)])
    return np.concatenate([tooth + (left, 0) for left in (0, 25, 50, 75)])


# Default templates in priority order: circle 0, square 1, zigzag 2.
DEFAULT_TEMPLATE_NAMES = ("circle", "square", "zigzag")


def default_template_set() -> TemplateSet:
    """The default templates, as given (not normalised), in priority order."""
    return TemplateSet(list(DEFAULT_TEMPLATE_NAMES), [circle_points(), square_points(), zigzag_points()])


def default_templates(spark: SparkSession) -> DataFrame:
    """The default templates as a template table (162 rows)."""
    rows = []
    for priority, (name, pts) in enumerate(zip(DEFAULT_TEMPLATE_NAMES,
                                               default_template_set().points)):
        rows += [(name, priority, i, float(p[0]), float(p[1])) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, TEMPLATE_COLUMNS)


def template_report(templates: DataFrame) -> DataFrame:
    """Per template name: size and the defects that make it unusable.

    ``repeated_rows`` counts identical rows beyond the first; ``null_points``
    rows with a null x or y; ``conflicting_i`` indices that carry two or more
    different rows.  A template is ``usable`` when it has no null point and
    no conflicting index.
    """
    cols = ["gesture", "priority", "i", "x", "y"]
    per_i = (
        templates.select(*cols).distinct()
        .groupBy("gesture", "i")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .groupBy("gesture")
        .agg(F.count(F.when(F.col("_variants") > 1, 1)).alias("conflicting_i"),
             F.sum("_variants").alias("_distinct_rows"))
    )
    raw = templates.groupBy("gesture").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("i").alias("n_points"),
        F.count(F.when(F.col("x").isNull() | F.col("y").isNull(), 1)).alias("null_points"),
        F.count_distinct("priority").alias("priorities"),
    )
    return raw.join(per_i, "gesture").select(
        "gesture",
        "n_rows",
        "n_points",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "null_points",
        "conflicting_i",
        "priorities",
        ((F.col("null_points") == 0) & (F.col("conflicting_i") == 0)).alias("usable"),
    )


def usable_templates(templates: DataFrame) -> DataFrame:
    """Distinct points of the usable templates, each with its smallest priority."""
    report = template_report(templates).where("usable").select("gesture")
    points = templates.select("gesture", "i", "x", "y").distinct().join(report, "gesture")
    priority = templates.groupBy("gesture").agg(F.min("priority").alias("priority"))
    return points.join(priority, "gesture").select("gesture", "priority", "i", "x", "y")


def template_set_from_table(
    templates: DataFrame, max_points: int = settings.MAX_TEMPLATE_POINTS
) -> TemplateSet:
    """Load the usable templates of a table, ordered by priority then name (code point order).

    At most ``max_points`` rows are read; a larger table is refused
    rather than shipped to every task.  Unusable templates are reported
    (logged with their defects) before they are left out.
    """
    for bad in template_report(templates).where(~F.col("usable")).limit(1000).collect():
        log.warning("template %r is unusable and ignored: %d null points, %d conflicting indices",
                    bad["gesture"], bad["null_points"], bad["conflicting_i"])
    clean = usable_templates(templates)
    rows = (
        clean.orderBy("priority", "gesture", "i")
        .limit(max_points + 1)
        .collect()
    )
    if len(rows) > max_points:
        raise ValueError(f"template table has more than {max_points} usable points")
    names: list[str] = []
    points: list[list[tuple[float, float]]] = []
    for r in rows:
        if not names or names[-1] != r["gesture"]:
            names.append(r["gesture"])
            points.append([])
        points[-1].append((r["x"], r["y"]))
    if not names:
        raise ValueError("template table has no usable template")
    return TemplateSet(names, [np.array(p) for p in points])
