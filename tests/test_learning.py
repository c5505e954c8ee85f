"""Approximate warping distance and learned templates."""

import math

import numpy as np
from pyspark.sql import functions as F

from pointerflow.functions.dtw import TemplateSet, coarse_to_fine_dtw, dtw_table, normalise, resample
from pointerflow.operators import gestures, learning, positions
from tests.helpers import BASE_MS, position, topic


def test_coarse_to_fine_is_an_upper_bound_and_exact_with_a_wide_band():
    rng = np.random.default_rng(5)
    xs = np.cumsum(rng.integers(-20, 21, (64, 50)), 1)
    ys = np.cumsum(rng.integers(-20, 21, (64, 50)), 1)
    px, py, _ = normalise(xs, ys)
    pxt, pyt = px.T.copy(), py.T.copy()
    for m in (1, 3, 12, 50, 100):
        t = rng.normal(size=(m, 2)) * 60
        exact = dtw_table(pxt, pyt, t[:, 0], t[:, 1])[50 + m, 50]
        approx = coarse_to_fine_dtw(pxt, pyt, t[:, 0], t[:, 1], radius=1)
        wide = coarse_to_fine_dtw(pxt, pyt, t[:, 0], t[:, 1], radius=100)
        assert (approx >= exact - 1e-9).all()
        assert np.array_equal(wide, exact)


def test_approx_distances_on_a_stream(spark):
    rows = [("m", position(BASE_MS + 10 * i, 500 + (i % 7), 500), 0, i, BASE_MS + 10 * i) for i in range(55)]
    valid = positions.valid_positions(positions.decode_positions(topic(spark, rows)))
    tset = TemplateSet(["a", "b"], [np.array([[0.0, 0.0], [50.0, 0.0]]), np.array([[20.0, 0.0]])])
    traj = gestures.sliding_trajectories(valid)
    approx = gestures.approx_template_distances(traj, tset).select("offset", "gesture", "distance")
    exact = gestures.template_distances(gestures.with_scores(valid, tset), tset).select(
        "offset", "gesture", F.col("distance").alias("exact"))
    both = approx.join(exact, ["offset", "gesture"]).collect()
    assert len(both) == 12
    assert all(r["distance"] >= r["exact"] - 1e-9 for r in both)


def _stroke(kind, rng, n, x0, y0, size):
    # Drawn strokes made up for the test: noisy circles and squares at random places and sizes.
    t = np.arange(n) / (n - 1)
    if kind == "circle":
        x, y = np.cos(2 * math.pi * t), np.sin(2 * math.pi * t)
    else:
        s = (t * 4) % 4
        x = np.select([s < 1, s < 2, s < 3], [s, np.ones_like(s), 3 - s], np.zeros_like(s))
        y = np.select([s < 1, s < 2, s < 3], [np.zeros_like(s), s - 1, np.ones_like(s)], 4 - s)
    return (x0 + size * x + rng.normal(0, 2, n)).round().astype(int), \
           (y0 + size * y + rng.normal(0, 2, n)).round().astype(int)


def test_learned_templates_classify_held_out_strokes(spark):
    rng = np.random.default_rng(9)
    rows, strokes, held_out = [], [], []
    offset = 0
    for k in range(40):
        kind = "circle" if k % 2 else "square"
        n = int(rng.integers(35, 70))
        xs, ys = _stroke(kind, rng, n, int(rng.integers(200, 1500)), int(rng.integers(200, 800)),
                         int(rng.integers(60, 300)))
        dev = f"dev{k % 4}"
        start = BASE_MS + k * 60_000
        for i in range(n):
            rows.append((dev, position(start + 20 * i, xs[i], ys[i]), 0, offset, start + 20 * i))
            offset += 1
        if k < 30:
            strokes.append((dev, start, start + 20 * (n - 1), kind))
        else:
            held_out.append((kind, xs, ys))
    valid = positions.valid_positions(positions.decode_positions(topic(spark, rows)))
    labelled = spark.createDataFrame(strokes, "device_key string, start_ms bigint, end_ms bigint, label string")
    learned = learning.learn_templates(labelled, valid, length=40, rounds=3).collect()
    names = sorted({r["gesture"] for r in learned})
    assert names == ["circle", "square"]
    pts = [np.array([(r["x"], r["y"]) for r in sorted(learned, key=lambda r: r["i"]) if r["gesture"] == g])
           for g in names]
    tset = TemplateSet(names, pts)
    right = 0
    for kind, xs, ys in held_out:
        px, py, _ = normalise(resample(xs, 40)[None], resample(ys, 40)[None])
        right += names[int(np.argmin(tset.score(px, py)[0]))] == kind
    assert right >= 9
