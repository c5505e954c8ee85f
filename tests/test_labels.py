import datetime as dt

from pointerflow.operators import labels

LABELS = "label_id bigint, device_key string, start_ms bigint, end_ms bigint, label string, " \
         "labeller string, labelled_at timestamp"


def _t(h):
    return dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc)


def test_clean_labels_majority_recency_and_spelling(spark):
    # Annotator handles and labels made up for the test.
    rows = [(1, "d", 0, 10, " Circle", "ann", _t(1)), (1, "d", 0, 10, " Circle", "ann", _t(1)),
            (2, "d", 0, 10, "square", "bob", _t(2)), (3, "d", 0, 10, "circle\t", "cy", _t(3)),
            (4, "e", 0, 10, "zigzag", "ann", _t(1)), (5, "e", 0, 10, "ZIGZAG", "bob", _t(2)),
            (6, "f", 0, 10, "none", "ann", _t(5)), (7, "f", 0, 10, "circle", "bob", _t(4)),
            (8, "g", 0, 10, None, "ann", _t(1))]
    got = {r["device_key"]: (r["label"], r["n_labels"], r["agreed"])
           for r in labels.clean_labels(spark.createDataFrame(rows, LABELS)).collect()}
    assert got == {"d": ("circle", 3, False), "e": ("zigzag", 2, True), "f": ("none", 2, False)}


def test_threshold_scores(spark):
    best = spark.createDataFrame(
        [("d", 0, 1, "circle", "circle", 100.0), ("d", 2, 3, "square", "circle", 200.0),
         ("d", 4, 5, "none", "zigzag", 300.0), ("d", 6, 7, "zigzag", "zigzag", 400.0)],
        "device_key string, start_ms bigint, end_ms bigint, label string, best_gesture string, best_distance double")
    got = {r["threshold"]: (r["tp"], r["predicted"], r["actual"], round(r["f1"], 4), r["chosen"])
           for r in labels.threshold_scores(best).collect()}
    assert got == {100.0: (1, 1, 3, 0.5, False), 200.0: (1, 2, 3, 0.4, False),
                   300.0: (1, 3, 3, 0.3333, False), 400.0: (2, 4, 3, 0.5714, True)}
    per = {r["gesture"]: (r["threshold"], r["tp"], r["predicted"], r["actual"])
           for r in labels.per_gesture_thresholds(best).collect()}
    assert per == {"circle": (100.0, 1, 1, 1), "zigzag": (400.0, 1, 2, 1)}


def test_points_are_marked_where_a_stroke_matches(spark):
    strokes = spark.createDataFrame([("a", 50_000, 130_000, "circle"), ("a", 60_000, 61_000, "zigzag"), ("b", 5, 5, "circle")],
                                    "device_key string, start_ms long, end_ms long, label string")
    points = spark.createDataFrame([(s, t) for s in "abc" for t in (-1, 4, 5, 6, 49_999, 50_000, 60_500, 130_000, 130_001)],
                                   "stream string, timestamp long")
    marked = labels.with_in_stroke(points, strokes).collect()
    matched = {(r["stream"], r["timestamp"]) for r in labels.match_points_to_strokes(strokes, points).collect()}
    assert len(marked) == 27
    assert {(r["stream"], r["timestamp"]) for r in marked if r["in_stroke"]} == matched == {
        ("a", 50_000), ("a", 60_500), ("a", 130_000), ("b", 5)}
