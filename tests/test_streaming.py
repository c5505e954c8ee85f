"""Streams over split dumps and restarts give the batch results."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pointerflow.operators import gestures, paths, positions, stats
from pointerflow.sources import templates as tpl
from pointerflow.sources import topic as topic_io
from pointerflow.streaming import jobs, runtime
from tests.compare import assert_same, data_dir, spark_rows
from tests.helpers import BASE_MS, position, topic


def _write_parts(table, folder, parts):
    """Write the dump as ``parts`` files in arrival order, with increasing modification times."""
    table = table.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    n = table.num_rows
    bounds = [round(n * k / parts) for k in range(parts + 1)]
    files = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def split_dump():
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "pointer_messages.parquet"))
    src = tempfile.mkdtemp(prefix="dump-")
    files = _write_parts(table, src, 6)
    return src, files


def _run_in_two_sessions(spark, split_dump, job, name):
    """Run ``job`` on the first half of the files, stop, then resume with all files."""
    src, files = split_dump
    base = tempfile.mkdtemp(prefix=f"{name}-")
    live = os.path.join(base, "topic")
    os.makedirs(live)
    for f in files[:3]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    ckpt, out = os.path.join(base, "ckpt"), os.path.join(base, "out")
    job(spark, topic_io.read_topic_stream(spark, live, max_per_trigger=1), ckpt, out)
    for f in files[3:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    return job(spark, topic_io.read_topic_stream(spark, live, max_per_trigger=1), ckpt, out)


def _batch_valid(spark):
    return positions.valid_positions(positions.decode_positions(
        topic_io.read_topic(spark, os.path.join(data_dir("sf0.001"), "pointer_messages.parquet"))))


def test_stream_gestures_equal_batch_across_batches_and_restart(spark, split_dump):
    tset = tpl.default_template_set()
    got = _run_in_two_sessions(spark, split_dump,
                               lambda s, r, c, o: jobs.detect_gestures(s, r, c, o, tset), "gestures")
    want = gestures.gesture_events(gestures.detect(_batch_valid(spark), tset))
    cols = ["partition", "offset", "stream", "type", "gesture", "timestamp"]
    assert_same(spark_rows(got, cols), spark_rows(want, cols))


def test_stream_path_and_latest_equal_batch(spark, split_dump):
    got = _run_in_two_sessions(spark, split_dump, jobs.path_length, "path")
    cols = ["stream", "n_points", "distance"]
    assert_same(spark_rows(got, cols), spark_rows(paths.path_length(_batch_valid(spark)), cols))
    got = _run_in_two_sessions(spark, split_dump, jobs.latest_points, "latest")
    cols = ["stream", "rank", "partition", "offset", "timestamp", "x", "y"]
    assert_same(spark_rows(got, cols), spark_rows(paths.latest_points(_batch_valid(spark)), cols))


def test_a_busy_stream_is_cut_into_chunks_within_each_micro_batch(spark, split_dump, monkeypatch):
    """No stream is one group of the state store, and what is carried on is complete after any number of batches."""
    monkeypatch.setattr(runtime, "ALL_KEYS_EVERY", 2)
    tset, valid = tpl.default_template_set(), _batch_valid(spark)
    cases = [
        (lambda s, r, c, o: jobs.detect_gestures(s, r, c, o, tset), gestures.gesture_events(gestures.detect(valid, tset))),
        (jobs.path_length, paths.path_length(valid)), (jobs.latest_points, paths.latest_points(valid)),
    ]
    for job, want in cases:
        checkpoints = []

        def run(s, raw, checkpoint, output):
            checkpoints.append(checkpoint)
            return job(s, raw, checkpoint, output)

        got = _run_in_two_sessions(spark, split_dump, run, "busy")
        assert not os.path.exists(os.path.join(checkpoints[0], "state"))
        assert_same(spark_rows(got, got.columns), spark_rows(want, got.columns))


def test_stream_heatmap_and_dedupe_equal_batch(spark, split_dump):
    got = _run_in_two_sessions(spark, split_dump, jobs.heatmap, "heat")
    cols = ["stream", "cell_x", "cell_y", "n_points"]
    assert_same(spark_rows(got, cols), spark_rows(stats.heatmap(_batch_valid(spark)), cols))
    got = _run_in_two_sessions(spark, split_dump, jobs.dedupe_positions, "dedupe")
    cols = ["stream", "partition", "offset", "timestamp", "x", "y"]
    assert_same(spark_rows(got, cols), spark_rows(positions.dedupe_positions(_batch_valid(spark)), cols))


def test_restart_without_new_input_adds_nothing(spark, split_dump):
    src, files = split_dump
    base = tempfile.mkdtemp(prefix="store-")
    ckpt, out = os.path.join(base, "ckpt"), os.path.join(base, "out")
    first = jobs.store_positions(spark, topic_io.read_topic_stream(spark, src), ckpt, out).count()
    again = jobs.store_positions(spark, topic_io.read_topic_stream(spark, src), ckpt, out).count()
    assert first == again == _batch_valid(spark).count()


def test_window_watermark_drops_late_rows(spark):
    base = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(base, "topic")
    os.makedirs(src)
    batches = [[0, 100, 4999, 5000], [20000], [21000], [200, 16000]]
    offset = 0
    for k, offsets in enumerate(batches):
        rows = []
        for t in offsets:
            rows.append(("d", position(BASE_MS + t, 1, 1), 0, offset, BASE_MS + 30000 + offset))
            offset += 1
        path = os.path.join(src, f"b{k}.parquet")
        table = pa.Table.from_pandas(topic(spark, rows).toPandas(), preserve_index=False)
        pq.write_table(table, path, coerce_timestamps="us")
        os.utime(path, (2_000_000 + k, 2_000_000 + k))
    ckpt, out = os.path.join(base, "ckpt"), os.path.join(base, "out")
    res = jobs.window_stats(spark, topic_io.read_topic_stream(spark, src, max_per_trigger=1), ckpt, out)
    got = sorted((int(r["window_start"].timestamp() * 1000) - BASE_MS, r["n_points"]) for r in res.collect())
    assert got == [(0, 3), (5000, 1), (15000, 1), (20000, 2)]
    late = jobs.late_positions(spark, topic_io.read_topic_stream(spark, src, max_per_trigger=1),
                               os.path.join(base, "ckpt2"), os.path.join(base, "out2"))
    assert sorted((r["timestamp"] - BASE_MS, r["lag_ms"]) for r in late.collect()) == [(200, 20800)]


def test_console_sink_processes_the_whole_topic(spark, split_dump):
    src, _ = split_dump
    query = jobs.to_console(jobs.window_stats_changes(topic_io.read_topic_stream(spark, src)),
                            checkpoint=tempfile.mkdtemp(prefix="console-"))
    try:
        query.processAllAvailable()
        seen = sum(p["numInputRows"] for p in query.recentProgress)
    finally:
        query.stop()
    assert seen == pq.read_metadata(os.path.join(data_dir("sf0.001"), "pointer_messages.parquet")).num_rows


def test_snapshot_ticks_cover_every_valid_point(spark, split_dump):
    src, files = split_dump
    base = tempfile.mkdtemp(prefix="ticks-")
    ticks = jobs.snapshots(spark, topic_io.read_topic_stream(spark, src, max_per_trigger=1),
                           os.path.join(base, "ckpt"), os.path.join(base, "out"))
    got = ticks.toPandas()
    assert got["tick"].nunique() == len(files)
    assert int(got["n_points"].sum()) == _batch_valid(spark).count()


def cut_short(rows, path, batch_id):
    """Write a micro-batch as an attempt that ended before its last file: rows are there, but no mark of success."""
    folder = f"{path}/{runtime.BATCH_COL}={batch_id}/{runtime.ATTEMPT_COL}=cut"
    rows.write.parquet(folder)
    os.remove(os.path.join(folder, "_SUCCESS"))


def test_a_batch_that_was_cut_short_counts_once(spark, split_dump, monkeypatch):
    """The first attempt at each write of each micro-batch fails after its files were written."""
    append, tried = runtime.append_batch, set()

    def interrupted(rows, path, batch_id):
        if (path, batch_id) not in tried:
            tried.add((path, batch_id))
            cut_short(rows, path, batch_id)
            raise OSError("cut short")
        append(rows, path, batch_id)

    monkeypatch.setattr(runtime, "append_batch", interrupted)
    tset, valid = tpl.default_template_set(), _batch_valid(spark)
    cells = stats.heatmap(valid.withColumn("tick_start", F.date_trunc("second", "arrival")), ("stream", "tick_start"))
    cases = [
        (lambda r, c, o: jobs.detect_gestures(spark, r, c, o, tset), gestures.gesture_events(gestures.detect(valid, tset))),
        (lambda r, c, o: jobs.path_length(spark, r, c, o), paths.path_length(valid)),
        (lambda r, c, o: jobs.latest_points(spark, r, c, o), paths.latest_points(valid)),
        (lambda r, c, o: jobs.tick_heatmaps(spark, r, c, o), cells),
        (lambda r, c, o: jobs.snapshots(spark, r, c, o), stats.position_summary(valid)),
    ]
    for job, want in cases:
        base = tempfile.mkdtemp(prefix="cut-")
        for _ in range(8):
            try:
                got = job(topic_io.read_topic_stream(spark, split_dump[0]), f"{base}/checkpoint", f"{base}/out")
                break
            except StreamingQueryException:
                continue
        columns = [c for c in want.columns if c in got.columns]
        assert_same(spark_rows(got, columns), spark_rows(want, columns))


def test_live_gestures_start_at_the_latest_record(spark, split_dump):
    _, files = split_dump
    base = tempfile.mkdtemp(prefix="live-")
    live = os.path.join(base, "topic")
    os.makedirs(live)
    tset, found = tpl.default_template_set(), []
    for part in (files[:2], files[2:4], [], files[4:]):
        for f in part:
            os.link(f, os.path.join(live, os.path.basename(f)))
        found.append(jobs.live_gestures(spark, live, f"{base}/checkpoint", f"{base}/out", f"{base}/gestures", tset).collect())
    later = positions.valid_positions(positions.decode_positions(spark.read.schema(topic_io.TOPIC_SCHEMA).parquet(*files[2:])))
    want = gestures.detect(later, tset).select("partition", "offset", "gesture", "timestamp").collect()
    assert found[0] == [] and 0 < len(found[1]) == len(found[2]) < len(found[3])
    message = '{"type": "gesture", "gesture": "%s", "timestamp": %d}'
    assert sorted((r.src_partition, r.src_offset, bytes(r.value).decode()) for r in found[3]) == sorted(
        (r.partition, r.offset, message % (r.gesture, r.timestamp)) for r in want)


@pytest.mark.parametrize("job", [jobs.late_positions, jobs.snapshots])
def test_micro_batches_are_cached_without_their_messages(spark, monkeypatch, job):
    folder = tempfile.mkdtemp(prefix="cached-")
    topic(spark, [("a", position(BASE_MS + 10_000, 1, 2), 0, 0, BASE_MS), ("a", position(BASE_MS, 4, 6), 0, 1, BASE_MS + 1)]) \
        .write.parquet(f"{folder}/topic")
    frame, cached = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: (cached.append(df.columns), persist(df, *level))[1])
    found = job(spark, topic_io.read_topic_stream(spark, f"{folder}/topic"), f"{folder}/checkpoint", f"{folder}/out").collect()
    assert found[0]["stream"] == "a" and cached
    assert not any({"key", "value"} & set(columns) for columns in cached)
