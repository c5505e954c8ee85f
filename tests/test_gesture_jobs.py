"""Gesture jobs against an independent pandas computation of the same pipeline.

The check orders each stream's valid points in pandas, takes every window
of 50 with NumPy, normalises and scores it (the kernel is itself checked
against nested loops), and derives detections, episodes and counts with
plain pandas.
"""

import json

import numpy as np
import pandas as pd
import pytest

from pointerflow.functions.dtw import normalise
from pointerflow.operators import labels as label_ops
from pointerflow.plans import activity, gestures, tables
from pointerflow.plans import labels as label_jobs
from pointerflow.sources.templates import default_template_set
from tests.compare import data_dir

NAMES = ["circle", "square", "zigzag"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def expected(spark, folder):
    valid = activity.valid_positions_job(spark, folder).toPandas()
    order = spark.read.parquet(f"{folder}/pointer_messages.parquet").select(
        "partition", "offset", "timestamp").toPandas().rename(columns={"timestamp": "arrival"})
    pts = valid.merge(order, on=["partition", "offset"]).sort_values(
        ["stream", "arrival", "partition", "offset"], kind="mergesort")
    tset = default_template_set()
    rows = []
    for stream, grp in pts.groupby("stream", sort=False):
        if len(grp) < 50:
            continue
        wx = np.lib.stride_tricks.sliding_window_view(grp["x"].to_numpy(), 50)
        wy = np.lib.stride_tricks.sliding_window_view(grp["y"].to_numpy(), 50)
        px, py, _ = normalise(wx, wy)
        dist = tset.score(px, py)
        best = dist.argmin(axis=1)
        tail = grp.iloc[49:]
        for k, (_, r) in enumerate(tail.iterrows()):
            rows.append((stream, r["partition"], r["offset"], r["timestamp"], NAMES[best[k]], dist[k, best[k]]))
    near = pd.DataFrame(rows, columns=["stream", "partition", "offset", "timestamp", "gesture", "distance"])
    labelled = pts.merge(near[near["distance"] < 1000][["partition", "offset", "gesture"]],
                         on=["partition", "offset"], how="left")
    return near, labelled


def _rows(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df[cols].itertuples(index=False))


def test_nearest_and_detections(spark, folder, expected):
    near, _ = expected
    got = gestures.nearest_template_job(spark, folder).toPandas()
    cols = ["stream", "partition", "offset", "gesture", "distance"]
    assert _rows(got, cols) == _rows(near, cols)
    det = gestures.detect_gestures_job(spark, folder).toPandas()
    cols = ["stream", "partition", "offset", "timestamp", "gesture", "distance"]
    assert _rows(det, cols) == _rows(near[near["distance"] < 1000], cols)


def test_episodes_counts_and_windows(spark, folder, expected):
    near, labelled = expected
    eps = []
    for stream, grp in labelled.groupby("stream", sort=False):
        run = None
        for r in grp.itertuples(index=False):
            if isinstance(r.gesture, str) and run is not None and run["gesture"] == r.gesture:
                run["end_ts"] = r.timestamp
                run["n"] += 1
            else:
                if run is not None:
                    eps.append(run)
                run = ({"stream": stream, "p": r.partition, "o": r.offset, "gesture": r.gesture,
                        "start_ts": r.timestamp, "end_ts": r.timestamp, "n": 1}
                       if isinstance(r.gesture, str) else None)
        if run is not None:
            eps.append(run)
    got = gestures.gesture_episodes_job(spark, folder).toPandas()
    assert sorted((g.first_partition, g.first_offset, g.gesture, g.start_ts, g.end_ts, g.n_events)
                  for g in got.itertuples()) == \
        sorted((e["p"], e["o"], e["gesture"], e["start_ts"], e["end_ts"], e["n"]) for e in eps)

    det = near[near["distance"] < 1000]
    counts = gestures.gesture_counts_job(spark, folder).toPandas()
    assert int(counts["n_events"].sum()) == len(det)

    per_window = gestures.gestures_per_window_job(spark, folder).toPandas()
    assert int(per_window["n_points"].sum()) == len(labelled)
    for name in NAMES:
        assert int(per_window[f"n_{name}"].sum()) == int((det["gesture"] == name).sum())


def test_confidence_is_a_score_between_zero_and_one(spark, folder):
    conf = gestures.gesture_confidence_job(spark, folder).toPandas()
    assert conf["confidence"].between(0.0, 1.0).all()
    assert (conf["distance"] < 1000).all()


def test_confusion_table(spark, folder, expected):
    near, _ = expected
    det = near[near["distance"] < 1000]
    strokes = tables.read_table(spark, folder, "stroke_labels")
    clean = label_ops.clean_labels(strokes).toPandas()
    want = {}
    for s in clean.itertuples(index=False):
        inside = det[(det["stream"] == s.device_key) & det["timestamp"].between(s.start_ms, s.end_ms)]
        if inside.empty:
            pred = "none"
        else:
            counts = inside["gesture"].value_counts()
            top = counts[counts == counts.max()].index
            pred = min(top, key=NAMES.index)
        want[(s.label, pred)] = want.get((s.label, pred), 0) + 1
    got = {(r["label"], r["predicted"]): r["n_strokes"]
           for r in label_jobs.evaluate_detector_job(spark, folder).collect()}
    assert got == want


def test_upstream_agreement(spark, folder, expected):
    near, _ = expected
    det = near[near["distance"] < 1000]
    msgs = spark.read.parquet(f"{folder}/gesture_messages.parquet").select("key", "value").toPandas()
    upstream = {}
    for key, value in msgs.itertuples(index=False):
        if key is None or value is None:
            continue
        try:
            doc = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(doc, dict) or doc.get("type") != "gesture":
            continue
        ts, name = doc.get("timestamp"), doc.get("gesture")
        if not isinstance(ts, int) or isinstance(ts, bool):
            continue
        name = name.strip().lower() if isinstance(name, str) else None
        k = (bytes(key).decode("utf-8"), name)
        upstream[k] = upstream.get(k, 0) + 1
    detected = det.groupby(["stream", "gesture"]).size().to_dict()
    want = {k: (upstream.get(k, 0), detected.get(k, 0)) for k in set(upstream) | set(detected)}
    got = {(r["device"], r["gesture"]): (r["upstream_events"], r["detected_events"])
           for r in gestures.upstream_gesture_agreement_job(spark, folder).collect()}
    assert got == want
