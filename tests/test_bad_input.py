"""Values that aren't one JSON object, times that no timestamp holds, clock changes, and growing input."""

import datetime as dt
import os
import tempfile

import pytest

from pointerflow.functions import timeconv
from pointerflow.operators import positions, stats
from pointerflow.plans import activity
from pointerflow.sources.topic import read_topic_stream
from pointerflow.streaming import jobs, runtime
from tests.helpers import BASE_MS, points, position, topic

GOOD = position(BASE_MS, 2, 3)


@pytest.mark.parametrize("value", [
    GOOD + " junk", GOOD + GOOD, GOOD + "{}", "[" + GOOD + "]", GOOD[:-1], "nope", "",
    GOOD.encode()[:-1] + b', "meta": "\xff"}',
])
def test_what_is_not_one_json_object_is_rejected(spark, value):
    raw = topic(spark, [("a", value, 0, 0, BASE_MS)])
    row = positions.decode_positions(raw).first()
    assert (row.timestamp, row.x, row.y) == (None, None, None)
    assert positions.quarantine(raw).first().reason == "not_json"


@pytest.mark.parametrize("value", [GOOD, f" {GOOD}\n", GOOD[:-1] + ', "meta": "a } b {", "more": {"deep": [1]}}'])
def test_one_json_object_is_accepted(spark, value):
    row = positions.decode_positions(topic(spark, [("a", value, 0, 0, BASE_MS)])).first()
    assert (row.timestamp, row.x, row.y) == (BASE_MS, 2, 3)


def test_times_in_nanoseconds_become_null_and_keep_their_row(spark):
    raw = topic(spark, [("a", position(t, 1, 1), 0, i, BASE_MS)
                        for i, t in enumerate([BASE_MS * 1_000_000, -(2 ** 63), 2 ** 63 - 1, BASE_MS])])
    valid = positions.valid_positions(positions.decode_positions(raw))
    times = [r.event_time for r in positions.with_event_time(valid).orderBy("offset").collect()]
    assert times[:3] == [None] * 3 and times[3] is not None
    assert stats.window_stats(valid).agg({"n_points": "sum"}).first()[0] == 4
    assert positions.position_records(valid).count() == 4


def test_times_do_not_depend_on_the_session_zone(spark):
    ms = int(dt.datetime(2026, 10, 25, 1, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        wall = spark.range(1).select(timeconv.utc_ntz_from_millis(timeconv.F.lit(ms)).alias("t"))
        row = wall.select("t", timeconv.millis_from_utc_ntz("t").alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == dt.datetime(2026, 10, 25, 1, 30) and row.back == ms


def test_ordered_jobs_see_new_files(spark):
    folder = tempfile.mkdtemp(prefix="growing-")
    for first in (0, 10):
        points(spark, "a", [(i, 0) for i in range(10)], first_offset=first, start_ms=BASE_MS + 1000 * first) \
            .write.mode("append").parquet(f"{folder}/pointer_messages.parquet")
        assert activity.path_length_job(spark, folder).first().n_points == first + 10


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_a_tick_counts_all_its_points_whatever_form_the_path_has(spark, prefix):
    folder = tempfile.mkdtemp(prefix="ticks-")
    points(spark, "a", [(i % 7, 0) for i in range(1500)]).write.parquet(os.path.join(folder, "topic"))
    raw = read_topic_stream(spark, os.path.join(folder, "topic"))
    found = jobs.snapshots(spark, raw, f"{prefix}{folder}/checkpoint", f"{prefix}{folder}/out").collect()
    assert [r.n_points for r in found] == [1500]


def test_a_replayed_batch_adds_nothing(spark):
    folder = tempfile.mkdtemp(prefix="replayed-")
    for _ in range(2):
        runtime.append_batch(spark.range(3), folder, 7)
    assert spark.read.parquet(folder).count() == 3
