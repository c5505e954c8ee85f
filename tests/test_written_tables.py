"""Jobs that rewrite or extend a table leave it in the state folder, and can start anywhere in a topic."""

import json

from pointerflow.plans import activity, storage, tables
from pointerflow.sources import stored
from pointerflow.sources.topic import read_topic_stream
from pointerflow.streaming import jobs, runtime
from tests.compare import data_dir
from tests.helpers import BASE_MS, points


def written(spark, job, source, table):
    _, output = runtime.job_paths(spark, job, tables.table_path(data_dir("odd"), source))
    return stored.read_latest(spark, f"{output}/{table}")


def test_rejected_messages_are_quarantined(spark):
    rejected = activity.quarantine_messages_job(spark, data_dir("odd")).where("reason is not null")
    table = written(spark, "quarantine_messages", "pointer_messages", "quarantine")
    assert rejected.count() > 0
    assert table.exceptAll(rejected).isEmpty() and rejected.exceptAll(table).isEmpty()


def test_rewritten_tables_can_be_read_back_and_repeat(spark):
    for name, table in [("dedupe_stored_positions", "cursor_positions"), ("fix_legacy_times", "cursor_positions"),
                        ("upsert_positions", "cursor_positions"), ("resume_store_positions", "appended")]:
        job = getattr(storage, name + "_job")
        first, again = job(spark, data_dir("odd")), job(spark, data_dir("odd"))
        table = written(spark, name, "cursor_positions", table).select(*first.columns)
        assert first.count() == again.count() == table.count() > 0
        assert table.exceptAll(first).isEmpty()


def test_a_reader_starts_at_its_offsets(spark, tmp_path):
    points(spark, "d", [(i, i) for i in range(10)]).write.parquet(str(tmp_path / "topic"))
    starts = json.dumps({"pointer.positions": {"0": 7}})
    raw = read_topic_stream(spark, str(tmp_path / "topic"), starting_offsets=starts)
    rows = jobs.stream_source(spark, raw, str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    assert sorted(r.offset for r in rows.collect()) == [7, 8, 9]


def test_a_crossing_at_the_edge_of_a_slice_counts_once(spark):
    from pointerflow.operators import paths, positions

    edge = ((BASE_MS >> 16) + 1) << 16
    topic = points(spark, "d", [(0, 0), (130, 0), (130, 0), (-1, 0)], start_ms=edge - 150)
    found = paths.zone_flows(positions.valid_positions(positions.decode_positions(topic)))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1, 0, 1, 1), (1, 0, -1, 0, 1, 1)]
    slow = points(spark, "d", [(0, 0), (130, 0)], start_ms=edge - 1, step_ms=1001)
    assert paths.zone_flows(positions.valid_positions(positions.decode_positions(slow))).isEmpty()
