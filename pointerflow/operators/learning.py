"""Learning gesture templates from hand-labelled strokes.

Each labelled stroke is the run of its device's valid points between the
stroke's first and last sample.  Strokes are centred and scaled like
trajectories and resampled to a fixed length; the template of a gesture
is then the DTW barycentre of its strokes (DBA, Petitjean et al., 2011):
start from the point-wise mean, and repeatedly align every stroke to the
current average along its optimal warping path and replace each average
point by the mean of the stroke points warped onto it.

Every refinement round is one distributed pass: the averages, one short
point list per gesture, are joined to the strokes by label, strokes are
aligned in a pandas UDF, and the aligned sums are combined by a Spark
aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointerflow.functions.dtw import align_to, normalise, resample
from pointerflow.functions.shipping import ship_by_value
from pointerflow.operators import labels
from pointerflow.sources.shared import keep

ship_by_value(__name__)

_SHAPE = T.StructType([
    T.StructField("px", T.ArrayType(T.DoubleType())),
    T.StructField("py", T.ArrayType(T.DoubleType())),
])


def stroke_points(strokes: DataFrame, valid: DataFrame) -> DataFrame:
    """Each stroke with ``xs`` and ``ys``: its device's valid points inside it, in arrival order.

    Points are gathered where they met their stroke, within a time bucket.
    Only strokes that reach into another bucket are put together afterwards.
    """
    pairs = labels.match_points_to_strokes(
        strokes, valid.select("stream", "timestamp", "arrival", "partition", "offset", "x", "y"), bucket="_bucket"
    )
    stroke, order = [*labels.STROKE, "label"], ["arrival", "partition", "offset", "x", "y"]
    parts = pairs.groupBy("device_key", "_bucket", "start_ms", "end_ms", "label").agg(
        F.collect_list(F.struct(*order)).alias("_p"))
    whole = labels.time_bucket("start_ms") == labels.time_bucket("end_ms")
    # An array for each field takes less room on the way than one of structs.
    fields = F.struct(*[F.col(f"_p.{c}").alias(c) for c in order])
    joined = parts.where(~whole).withColumn("_p", fields).groupBy(*stroke).agg(F.flatten(F.transform(
        F.collect_list("_p"), lambda p: F.arrays_zip(*[p[c].alias(c) for c in order]))).alias("_p"))
    return parts.where(whole).select(*stroke, "_p").unionByName(joined).withColumn("_p", F.array_sort("_p")).select(
        *stroke, F.col("_p.x").alias("xs"), F.col("_p.y").alias("ys")
    )


def shape_udf(length: int):
    """A pandas UDF ``(xs, ys) -> struct<px, py>``: normalised stroke resampled to ``length`` points."""

    @F.pandas_udf(_SHAPE)
    def shape(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        px_out, py_out = [], []
        for x, y in zip(xs, ys):
            rx = resample(np.asarray(x), length)[None, :]
            ry = resample(np.asarray(y), length)[None, :]
            px, py, _ = normalise(rx, ry)
            px_out.append(px[0])
            py_out.append(py[0])
        return pd.DataFrame({"px": px_out, "py": py_out})

    return shape


def shapes(strokes: DataFrame, valid: DataFrame, length: int = 50) -> DataFrame:
    """``strokes`` (device_key, start_ms, end_ms, label) with their points ``px, py`` scaled to one size."""
    return stroke_points(strokes, valid).withColumn("_s", shape_udf(length)("xs", "ys")).select(
        *labels.STROKE, "label", "_s.px", "_s.py")


@F.pandas_udf(T.StructType([T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("sx", "sy", "n")]))
def aligned(label: pd.Series, px: pd.Series, py: pd.Series, average_x: pd.Series, average_y: pd.Series) -> pd.DataFrame:
    """Sums of a stroke's points warped onto each point of its gesture's average, and their number."""
    found = pd.DataFrame({"sx": [None] * len(label), "sy": None, "n": None}, dtype=object)
    for rows in label.groupby(label).indices.values():
        sums = align_to(np.stack(px.iloc[rows]).T.copy(), np.stack(py.iloc[rows]).T.copy(),
                        average_x.iloc[rows[0]], average_y.iloc[rows[0]])
        for at, *values in zip(rows, *sums):
            found.iloc[at] = pd.Series(values, index=found.columns)
    return found


def averages(points: DataFrame) -> DataFrame:
    """Average shapes as one row per gesture, ``label, average_x, average_y``, from ``label, i, x, y``."""
    ordered = points.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("i", "x", "y"))).alias("_p"))
    return keep(ordered.select("label", F.col("_p.x").alias("average_x"), F.col("_p.y").alias("average_y")))


def learn_templates(strokes: DataFrame, valid: DataFrame, *, length: int = 50,
                    rounds: int = 5) -> DataFrame:
    """Template table learned from labelled strokes: one template per label other than ``'none'``.

    Columns: ``gesture``, ``priority`` (rank of the name), ``i``, ``x``,
    ``y`` and ``n_strokes``, the number of strokes averaged.
    """
    named = strokes.where(F.col("label") != F.lit("none"))
    return templates_of(keep(shapes(named, valid, length)), rounds=rounds)


def templates_of(shaped: DataFrame, *, rounds: int = 5) -> DataFrame:
    """The template table of :func:`learn_templates`, from the :func:`shapes` of labelled strokes."""
    shaped = shaped.where(F.col("label") != F.lit("none")).select("label", "px", "py")
    found = averages(
        shaped.select("label", F.posexplode(F.arrays_zip("px", "py")).alias("i", "p"))
        .groupBy("label", "i")
        .agg(F.avg("p.px").alias("x"), F.avg("p.py").alias("y"))
    )
    for _ in range(rounds):
        sums = shaped.join(found, "label").withColumn("_a", aligned("label", "px", "py", "average_x", "average_y"))
        found = averages(
            sums.select("label", F.posexplode(F.arrays_zip("_a.sx", "_a.sy", "_a.n")).alias("i", "s"))
            .groupBy("label", "i")
            .agg(F.sum("s.sx").alias("sx"), F.sum("s.sy").alias("sy"), F.sum("s.n").alias("n"))
            .select("label", "i", (F.col("sx") / F.col("n")).alias("x"), (F.col("sy") / F.col("n")).alias("y"))
        )
    counts = shaped.groupBy("label").agg(F.count(F.lit(1)).alias("n_strokes"))
    named = found.join(counts, "label").withColumn("priority", F.row_number().over(Window.orderBy("label")) - 1)
    return named.select(
        F.col("label").alias("gesture"), "priority", F.posexplode(F.arrays_zip("average_x", "average_y")).alias("i", "p"),
        "n_strokes",
    ).select("gesture", "priority", F.col("i").cast("bigint").alias("i"), F.col("p.average_x").alias("x"),
             F.col("p.average_y").alias("y"), "n_strokes")
