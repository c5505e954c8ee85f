"""Gesture recognition: sliding buffers, normalisation, DTW scoring and detection.

After every valid point, the last ``size`` points of its stream form a
trajectory.  It is centred and scaled (largest absolute coordinate 100),
scored against every template by exact dynamic time warping, and the
nearest template is reported when its distance is below the threshold.

For scoring, streams are cut into overlapping blocks (see
:func:`pointerflow.operators.ordering.in_blocks`), so a busy stream is spread
over many tasks.  Each point is handed to Python once; the trajectories are
formed there, and compared with all templates.  The distances come back as an
array, and choosing the nearest template happens in JVM expressions inside
the same row, with no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointerflow import settings
from pointerflow.functions.dtw import TemplateSet, coarse_to_fine_dtw, normalise
from pointerflow.functions.shipping import ship_by_value
from pointerflow.operators import ordering

ship_by_value("pointerflow.functions.dtw", __name__)

def sliding_trajectories(valid: DataFrame, size: int = settings.BUFFER_SIZE,
                         chunk_seconds: int | None = None) -> DataFrame:
    """One row per point that is at least the ``size``-th of its stream, with its full buffer."""
    recent = ordering.with_recent(valid, ["stream"], ["x", "y"], size, chunk_seconds=chunk_seconds)
    return recent.withColumnsRenamed({"recent_x": "xs", "recent_y": "ys"}).where(F.size("xs") == size)


def normalised_udf():
    """An Arrow UDF ``(xs, ys) -> struct<px, py>`` that centres and scales each trajectory, of any length."""

    @F.arrow_udf("struct<px: array<double>, py: array<double>>")
    def centred(xs: pa.Array, ys: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(xs), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int32)
        x, y = (a.flatten().to_numpy(zero_copy_only=False) for a in (xs, ys))
        px, py = np.empty((2, len(x)))
        for n in np.unique(lengths[lengths > 0]):
            at = (ends[lengths == n] - n)[:, None] + np.arange(n)
            px[at], py[at], _ = normalise(x[at], y[at])
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(p), mask=xs.is_null()) for p in (px, py)], ["px", "py"])

    return centred.asNondeterministic()  # else it would run once for each of its fields


def normalize_trajectories(traj: DataFrame) -> DataFrame:
    """Add ``px`` and ``py``: the buffer centred on its mean and scaled to a largest |value| of 100.

    The scale is shared by both axes, so the aspect ratio is kept; a
    motionless buffer becomes all zeros.
    """
    return traj.withColumn("_p", normalised_udf()("xs", "ys")).select("*", "_p.px", "_p.py").drop("_p")


def trajectories_ending_at(points: pa.Table, size: int, first: int) -> np.ndarray:
    """Rows from ``first`` on that end a full trajectory within their block, if sorted by stream, block and place."""
    starts = np.zeros(len(points), bool)
    for name in ("stream", "_block"):
        column = points.column(name).combine_chunks()
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    rows = np.arange(len(points))
    earlier = rows - np.maximum.accumulate(np.where(starts, rows, 0))
    return rows[first:][earlier[first:] >= size - 1]


def with_scores(valid: DataFrame, templates: TemplateSet, *, size: int = settings.BUFFER_SIZE,
                normalize_templates: bool = False, min_extent: float = 0.0, limit: float = math.inf,
                nearest_only: bool = False, where: str | None = None, chunk_seconds: int | None = None) -> DataFrame:
    """Every valid point with the ``extent`` and ``distances`` of its stream's last ``size`` points.

    ``distances`` follows the order of ``templates``.  A distance that
    exceeds ``limit`` may be null, as may any but the smallest if only the
    nearest template is wanted: most of these are ruled out unseen.  Both
    columns are null for the first ``size - 1`` points of a stream, and
    ``distances`` is null where the extent (largest absolute centred
    coordinate, in pixels) is below ``min_extent``.  Both are also null where
    the boolean column ``where`` isn't true: such points only count as
    earlier ones of others.
    """
    tset = templates.normalised() if normalize_templates else templates
    columns = [c for c in valid.columns if c not in ("extent", "distances")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            points = pa.Table.from_batches([batch] if before is None else [*before.to_batches(), batch])
            first = len(points) - len(batch)
            before = points.slice(max(0, len(points) - size + 1))
            own = ~points.column("_ahead").to_numpy()
            ends = trajectories_ending_at(points, size, first)
            ends = ends[own[ends]]
            if where is not None:
                ends = ends[pc.fill_null(points.column(where), False).to_numpy()[ends]]
            extent, distances = np.full(len(points), np.nan), np.full((len(points), len(tset.names)), np.nan)
            if len(ends):
                px, py, extent[ends] = normalise(*(
                    sliding_window_view(points.column(c).to_numpy(), size)[ends - size + 1] for c in ("x", "y")))
                wide = extent[ends] >= min_extent
                distances[ends[wide]] = tset.score(px[wide], py[wide], limit, nearest_only)
            kept = first + np.flatnonzero(own[first:])
            found = distances[kept]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(kept) + 1) * len(tset.names), pa.int32()),
                pa.array(found.ravel(), mask=~np.isfinite(found.ravel())), mask=pa.array(np.isnan(found).all(axis=1)))
            rows = points.select(columns).take(pa.array(kept)).combine_chunks()
            yield from rows.append_column("extent", pa.array(extent[kept], mask=np.isnan(extent[kept]))) \
                .append_column("distances", lists).to_batches()

    blocks = ordering.in_blocks(valid, ["stream"], size, chunk_seconds=chunk_seconds)
    dealt = blocks.repartition("stream", "_block").sortWithinPartitions("stream", "_block", "_place")
    schema = T.StructType([valid.schema[c] for c in columns]).add("extent", T.DoubleType()).add("distances", T.ArrayType(T.DoubleType()))
    return dealt.mapInArrow(score, schema)


def with_nearest(scored: DataFrame, templates: TemplateSet) -> DataFrame:
    """Add ``gesture`` and ``distance``: the nearest template (earliest in order on ties)."""
    names = F.array(*[F.lit(n) for n in templates.names])
    best = F.array_min("distances")
    return (
        scored.withColumn("distance", best)
        .withColumn("gesture", F.element_at(names, F.array_position("distances", best).cast("int")))
    )


def template_distances(scored: DataFrame, templates: TemplateSet) -> DataFrame:
    """One row per trajectory and template with its DTW ``distance``."""
    names = F.array(*[F.lit(n) for n in templates.names])
    return (
        scored.select("*", F.posexplode("distances").alias("_pos", "distance"))
        .withColumn("gesture", F.element_at(names, F.col("_pos") + 1))
        .drop("_pos")
    )


def detect(valid: DataFrame, templates: TemplateSet, *, size: int = settings.BUFFER_SIZE,
           threshold: float = settings.DETECTION_THRESHOLD, normalize_templates: bool = False,
           min_extent: float = 0.0, nearest_only: bool = True, where: str | None = None,
           chunk_seconds: int | None = None) -> DataFrame:
    """Detections: points whose last ``size`` points match a template below ``threshold``.

    Without ``nearest_only``, ``distances`` has all distances below the threshold.
    With ``where``, only points at which this boolean column is true are reported.
    """
    scored = with_scores(valid, templates, size=size, normalize_templates=normalize_templates, min_extent=min_extent,
                         limit=threshold, nearest_only=nearest_only, where=where, chunk_seconds=chunk_seconds)
    return with_nearest(scored, templates).where(F.col("distance") < threshold)


def label_points(valid: DataFrame, templates: TemplateSet, *, size: int = settings.BUFFER_SIZE,
                 threshold: float = settings.DETECTION_THRESHOLD,
                 chunk_seconds: int | None = None) -> DataFrame:
    """Every valid point with ``detected``: the gesture recognised there, or null."""
    scored = with_nearest(with_scores(valid, templates, size=size, limit=threshold, nearest_only=True,
                                      chunk_seconds=chunk_seconds), templates)
    return scored.withColumn(
        "detected", F.when(F.col("distance") < threshold, F.col("gesture"))
    ).drop("distances", "extent")


def gesture_events(detections: DataFrame) -> DataFrame:
    """Gesture events: constant type ``'gesture'``, the name and the newest point's time."""
    return detections.select(
        "stream", "partition", "offset", F.lit("gesture").alias("type"), "gesture", "timestamp"
    )


def approx_score_udf(templates: TemplateSet, size: int = settings.BUFFER_SIZE, radius: int = 1,
                     block: int = 2048):
    """An Arrow UDF ``(xs, ys) -> array<double>`` of coarse-to-fine warping distances.

    The distances follow the order of ``templates``; each is
    an upper bound of the exact one, found by refining a coarse path.
    They are null for trajectories that don't have ``size`` points.
    """

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def approx(xs: pa.Array, ys: pa.Array) -> pa.Array:
        full = pc.fill_null(pc.equal(pc.list_value_length(xs), size), False)
        px, py, _ = normalise(*(a.filter(full).flatten().to_numpy(zero_copy_only=False).reshape(-1, size) for a in (xs, ys)))
        found = np.empty((len(px), len(templates.names)))
        for s in range(0, len(px), block):
            pxt, pyt = np.ascontiguousarray(px[s:s + block].T), np.ascontiguousarray(py[s:s + block].T)
            for t, p in enumerate(templates.points):
                found[s:s + block, t] = coarse_to_fine_dtw(pxt, pyt, p[:, 0], p[:, 1], radius)
        full = full.to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(full)]) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel()), mask=pa.array(~full))

    return approx.asNondeterministic()


def approx_template_distances(traj: DataFrame, templates: TemplateSet, radius: int = 1) -> DataFrame:
    """One row per trajectory and template with the coarse-to-fine warping ``distance``."""
    names = F.array(*[F.lit(n) for n in templates.names])
    fn = approx_score_udf(templates, radius=radius)
    return (
        traj.withColumn("_d", fn(F.col("xs"), F.col("ys")))
        .select("*", F.posexplode("_d").alias("_pos", "distance"))
        .withColumn("gesture", F.element_at(names, F.col("_pos") + 1))
        .drop("_pos", "_d")
    )
