import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointerflow.functions.dtw import TemplateSet
from pointerflow.operators import gestures, positions
from pointerflow.sources import templates as tpl
from tests.helpers import points, topic, position, BASE_MS


def _valid(df):
    return positions.valid_positions(positions.decode_positions(df))


@pytest.mark.parametrize("n,expected", [(49, 0), (50, 1), (51, 2)])
def test_buffers_start_at_the_fiftieth_point(spark, n, expected):
    valid = _valid(points(spark, "d", [(i, i) for i in range(n)]))
    rows = gestures.sliding_trajectories(valid, chunk_seconds=1).collect()
    assert len(rows) == expected
    if rows:
        last = max(rows, key=lambda r: r["offset"])
        assert list(last["xs"]) == list(range(n - 50, n))


def test_circle_is_detected_and_motionless_is_zigzag(spark):
    circle = [(960 + round(200 * math.cos(2 * math.pi * i / 49)), 540 + round(200 * math.sin(2 * math.pi * i / 49)))
              for i in range(50)]
    valid = _valid(points(spark, "c", circle).unionByName(points(spark, "m", [(500, 500)] * 50, first_offset=100)))
    det = {r["stream"]: (r["gesture"], r["distance"]) for r in gestures.detect(valid, tpl.default_template_set()).collect()}
    assert det["c"][0] == "circle" and det["c"][1] < 200
    assert det["m"][0] == "zigzag" and round(det["m"][1], 4) == 858.3799
    quiet = gestures.detect(valid, tpl.default_template_set(), min_extent=10.0).collect()
    assert [r["stream"] for r in quiet] == ["c"]


def test_threshold_is_strict(spark):
    valid = _valid(points(spark, "m", [(3, 3)] * 50))
    dot = TemplateSet(["dot"], [np.array([[20.0, 0.0]])])
    assert gestures.detect(valid, dot).count() == 0
    assert gestures.detect(valid, dot, threshold=1000.0001).count() == 1


def test_ties_go_to_the_earlier_template(spark):
    valid = _valid(points(spark, "m", [(3, 3)] * 50))
    same = TemplateSet(["first", "second"], [np.array([[0.0, 0.0]]), np.array([[0.0, 0.0]])])
    (r,) = gestures.detect(valid, same).collect()
    assert (r["gesture"], r["distance"]) == ("first", 0.0)


def test_template_table_cleaning(spark):
    rows = [("ok", 2, 0, 0.0, 0.0), ("ok", 1, 1, 1.0, 1.0), ("dup", 0, 0, 5.0, 5.0), ("dup", 0, 0, 5.0, 5.0),
            ("hole", 0, 0, 1.0, None), ("clash", 0, 0, 1.0, 1.0), ("clash", 0, 0, 2.0, 1.0),
            ("Ok", 0, 0, 9.0, 9.0)]
    table = spark.createDataFrame(rows, tpl.TEMPLATE_COLUMNS)
    rep = {r["gesture"]: r for r in tpl.template_report(table).collect()}
    assert rep["dup"]["repeated_rows"] == 1 and rep["dup"]["usable"]
    assert rep["hole"]["null_points"] == 1 and not rep["hole"]["usable"]
    assert rep["clash"]["conflicting_i"] == 1 and not rep["clash"]["usable"]
    assert rep["ok"]["priorities"] == 2
    tset = tpl.template_set_from_table(table)
    assert tset.names == ["Ok", "dup", "ok"]
    assert [len(p) for p in tset.points] == [1, 1, 2]


def test_gesture_events_carry_newest_point_time(spark):
    rows = [("m", position(BASE_MS + 10 * i, 500, 500), 0, i, BASE_MS + 10 * i) for i in range(51)]
    det = gestures.detect(_valid(topic(spark, rows)), tpl.default_template_set())
    ev = sorted((r["offset"], r["type"], r["timestamp"]) for r in gestures.gesture_events(det).collect())
    assert ev == [(49, "gesture", BASE_MS + 490), (50, "gesture", BASE_MS + 500)]


def test_trajectories_of_any_length_are_centred_and_scaled(spark):
    rows = [(0, [0, 4, 2], [0, 0, 3]), (1, [5, 5], [7, 7]), (2, None, None), (3, [], []), (4, [1, 3, 2], [4, 4, 4])]
    df = spark.createDataFrame(rows, "id int, xs array<int>, ys array<int>").coalesce(1)
    normal = gestures.normalize_trajectories(df)
    assert {r["id"]: (r["px"], r["py"]) for r in normal.collect()} == {
        0: ([-100, 100, 0], [-50, -50, 100]), 1: ([0, 0], [0, 0]), 2: (None, None), 3: ([], []), 4: ([-100, 100, 0], [0, 0, 0])}
    plan = normal._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and plan.count("centred(") == 1


def test_approximate_distances_of_full_trajectories_only(spark):
    rows = [(0, [3] * 50, [3] * 50), (1, [3] * 49, [3] * 49), (2, None, None)]
    df = spark.createDataFrame(rows, "id int, xs array<int>, ys array<int>").coalesce(1)
    found = gestures.approx_template_distances(df, tpl.default_template_set()).collect()
    assert [(r["id"], r["gesture"]) for r in found] == [(0, "circle"), (0, "square"), (0, "zigzag")]
    assert abs(found[0]["distance"] - 5000) < 1e-6


def test_only_marked_points_are_scored(spark):
    valid = _valid(points(spark, "a", [(i * i % 37, i * 5 % 23) for i in range(60)])).withColumn("marked", F.col("offset") > 56)
    tset = tpl.default_template_set()
    everywhere = {r["offset"]: r["distances"] for r in gestures.with_scores(valid, tset).collect()}
    marked = {r["offset"]: r["distances"] for r in gestures.with_scores(valid, tset, where="marked").collect()}
    assert everywhere[49] and everywhere[56]
    assert marked == {offset: found if offset > 56 else None for offset, found in everywhere.items()}
