"""Strokes, their gestures, cross-validation and sampling rates, on small streams made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointerflow.functions.dtw import TemplateSet
from pointerflow.operators import labels, learning, positions, stats, strokes
from tests.helpers import BASE_MS, position, topic

BEST = "device_key string, start_ms bigint, end_ms bigint, label string, best_gesture string, best_distance double"


def decoded(spark, samples):
    """Points of streams from ``(key, ms, x, y)``, arriving in the order given."""
    return positions.valid_positions(positions.decode_positions(topic(
        spark, [(k, position(t, x, y), 0, i, BASE_MS + i) for i, (k, t, x, y) in enumerate(samples)])))


def test_pauses_and_standing_still_end_a_stroke(spark):
    edge = ((BASE_MS >> 16) + 1) << 16  # where slices of event time meet
    moves = [(0, 0, 0), (100, 3, 4), (150, 3, 4), (399, 3, 8), (699, 0, 0), (700, 0, 1), (999, 0, 2), (1500, 9, 9),
             (5000, 5, 5), (5100, 5, 5), (5299, 6, 5), (5399, 6, 5), (5599, 7, 5)]
    samples = [("d", edge - 400 + t, x, y) for t, x, y in moves] + [("still", BASE_MS + i, 1, 1) for i in range(9)] + [
        ("far", -2 ** 63, 0, 0), ("far", 2 ** 63 - 1, 1, 1)]
    random.Random(1).shuffle(samples)
    found = {(r.stream, r.start_ms - edge + 400, r.end_ms - edge + 400, r.n_points, r.distance)
             for r in strokes.segment(decoded(spark, samples)).collect()}
    assert found == {("d", 0, 399, 3, 9.0), ("d", 699, 999, 3, 2.0), ("d", 5000, 5299, 2, 1.0)}


def test_strokes_across_slices_of_event_time_equal_those_of_one_pass(spark):
    rng, slice_ms = random.Random(3), 1 << 16
    samples = []
    for device in range(12):
        t, x = BASE_MS, 0
        for _ in range(150):
            t += rng.choice([50, 299, 300, slice_ms - 200, slice_ms, 2 * slice_ms] if device % 2 else [0, 200, 290, 20_000])
            x += rng.choice([0, 0, 1, 2])
            samples.append((f"d{device}", t, x, 0))
    expected = set()
    for device in {s[0] for s in samples}:
        own = [s for s in samples if s[0] == device]
        moves = [b for a, b in zip([None, *own], own) if a is None or a[2] != b[2]]
        runs = []
        for a, b in zip([None, *moves], moves):
            if a is None or b[1] - a[1] >= 300:
                runs.append([])
            runs[-1].append(b)
        expected |= {(device, r[0][1], r[-1][1], len(r), float(r[-1][2] - r[0][2])) for r in runs if len(r) > 1}
    found = [tuple(r) for r in strokes.segment(decoded(spark, samples)).select(
        "stream", "start_ms", "end_ms", "n_points", "distance").collect()]
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_points_of_a_stroke_that_lasts_minutes(spark):
    times = [BASE_MS + 7_000 * i for i in range(40)]
    points = decoded(spark, [("d", t, i, -i) for i, t in enumerate(times)][::-1])
    table = spark.createDataFrame([("d", times[0], times[-1], "a"), ("d", times[1], times[2], "b"), ("d", times[9], times[30], None)],
                                  "device_key string, start_ms bigint, end_ms bigint, label string")
    found = learning.stroke_points(table, points)
    assert {(r.label, tuple(r.xs), tuple(r.ys)) for r in found.collect()} == {
        (label, tuple(xs), tuple(-x for x in xs)) for label, xs in (
            ("a", range(39, -1, -1)), ("b", (2, 1)), (None, range(30, 8, -1)))}


def test_the_nearest_of_many_templates(spark, monkeypatch):
    monkeypatch.setattr(strokes, "TEMPLATES_AT_ONCE", 3)
    rng = np.random.default_rng(5)
    templates = {f"t{i}": rng.uniform(-100, 100, (4 + i, 2)) for i in range(8)}
    templates["tie"] = templates["t2"]
    rows = [(name, 1 if name == "tie" else 2, i, *map(float, p)) for name, points in templates.items() for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "gesture string, priority int, i bigint, x double, y double")
    walks = rng.uniform(-100, 100, (12, 6, 2))
    shaped = spark.createDataFrame([(n, w[:, 0].tolist(), w[:, 1].tolist()) for n, w in enumerate(walks)],
                                   "n int, px array<double>, py array<double>")
    order = sorted(templates, key=lambda name: (name != "tie", name))
    exact = TemplateSet(order, [templates[n] for n in order]).score(walks[..., 0], walks[..., 1])
    for r in strokes.with_nearest(shaped, table).collect():
        assert (r.best_gesture, r.best_distance) == (order[exact[r.n].argmin()], exact[r.n].min())
    assert {r.best_distance for r in strokes.with_nearest(shaped, table.limit(0)).collect()} == {None}


def drawn(kind, device, start, size):
    """A circle or a line of 40 samples."""
    for i in range(40):
        a = 2 * math.pi * i / 40
        x, y = (math.cos(a), math.sin(a)) if kind == "circle" else (i / 20, 0.3 * (i % 2))
        yield device, start + 20 * i, round(500 + size * x), round(500 + size * y)


def test_unlabelled_strokes_get_the_gesture_of_labelled_ones(spark):
    kinds = ["circle", "line"] * 6
    samples = [s for n, kind in enumerate(kinds) for s in drawn(kind, f"d{n % 3}", BASE_MS + 5000 * n, 80 + 9 * n)]
    points = decoded(spark, samples)
    found = strokes.segment(points)
    labelled = found.where(F.col("start_ms") < BASE_MS + 40_000).select(
        F.col("stream").alias("device_key"), "start_ms", "end_ms",
        F.when((F.col("start_ms") - BASE_MS) % 10_000 < 5000, "circle").otherwise("line").alias("label"))
    named = strokes.label(found, labelled, points).collect()
    assert len(named) == 12 and labelled.count() == 8
    late = [r for r in named if r.start_ms >= BASE_MS + 40_000]
    nearest = {r.start_ms: r.gesture for r in named}
    assert all(nearest[BASE_MS + 5000 * n] == kind for n, kind in enumerate(kinds[:8]))
    assert all(r.gesture in (kinds[(r.start_ms - BASE_MS) // 5000], "none") and r.distance < 1500 for r in late)
    nameless = strokes.label(found, labelled.limit(0), points).collect()
    assert {(r.gesture, r.distance) for r in nameless} == {("none", None)} and len(nameless) == 12


@pytest.mark.parametrize("devices", [23, 2, 1, 0])
def test_cross_validation_equals_separate_runs(spark, devices):
    rng = random.Random(devices)
    rows = [(f"d{rng.randrange(devices)}é", i, i, rng.choice(["a", "b", "none"]), rng.choice("ab"), float(rng.randrange(60)))
            for i in range(150)] if devices else []
    found = {r.fold: r for r in labels.cross_validated(spark.createDataFrame(rows, BEST)).collect()}
    folds = {d: n % 5 for n, d in enumerate(sorted({r[0] for r in rows}))}
    assert set(found) == set(folds.values()) and sum(r.n_strokes for r in found.values()) == len(rows)
    for fold, r in found.items():
        own, others = ([row for row in rows if (folds[row[0]] == fold) == mine] for mine in (True, False))
        chosen = labels.threshold_scores(spark.createDataFrame(others, BEST)).where("chosen").collect()
        assert r.threshold == (chosen[0].threshold if chosen else None)
        assert (r.n_strokes, r.actual) == (len(own), sum(row[3] != "none" for row in own))
        if chosen:
            near = [row for row in own if row[5] <= r.threshold]
            assert (r.tp, r.predicted) == (sum(row[3] == row[4] for row in near), len(near))
            assert r.f1 == pytest.approx(2 * r.tp / (r.predicted + r.actual))


def test_sampling_rates_by_hour(spark):
    hour = 3_600_000
    start = BASE_MS // hour * hour
    times = {"a": [0, 100, 200, 310, hour - 1, hour + 5, hour + 55, 4 * hour, 4 * hour], "b": [7], "c": [2 ** 62, 0, 40]}
    samples = [(k, start + t if t < 2 ** 60 else t, 1, i) for k, found in times.items() for i, t in enumerate(found)]
    samples += [(None, start, 1, 1), (None, start + 9, 1, 1)]
    got = {(r.device, (int(r.hour_start.timestamp() * 1000) - start) // hour): (r.n_intervals, r.median_ms, r.change_ms)
           for r in stats.sampling_rate_drift(decoded(spark, samples[::-1])).collect()}
    assert got == {("a", 0): (4, 100, None), ("a", 1): (2, 6, -94), ("a", 4): (2, 0, -6), ("c", 0): (1, 40, None)}
