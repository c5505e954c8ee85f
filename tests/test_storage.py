import datetime as dt

from pyspark.sql import functions as F

from pointerflow.operators import positions, storage
from tests.helpers import position, topic

STORED = "id bigint, device_key string, timestamp timestamp_ntz, x int, y int, src_partition int, " \
         "src_offset bigint, stored_at timestamp"


def _stored(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    s = dt.datetime(2026, 3, 2, 11, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(1, None, t, 1, 1, None, None, s),          # legacy row, local time
            (2, "d", t, 2, 2, 0, 10, s),
            (3, "d", t, 2, 2, 0, 10, s),                # stored twice
            (4, "d", t, 3, 3, 0, 11, s),
            (5, None, t, None, 4, 1, 5, s)]
    return spark.createDataFrame(rows, STORED)


def test_fix_legacy_times(spark):
    got = {r["id"]: (r["timestamp"], r["legacy"]) for r in storage.fix_legacy_times(_stored(spark)).collect()}
    assert got[1] == (dt.datetime(2026, 3, 2, 9, 0, 0), True)
    assert got[2] == (dt.datetime(2026, 3, 2, 10, 0, 0), False)


def test_dedupe_keeps_smallest_id_and_is_idempotent(spark):
    once = storage.dedupe_stored(_stored(spark))
    assert sorted(r["id"] for r in once.collect()) == [1, 2, 4, 5]
    assert sorted(r["id"] for r in storage.dedupe_stored(once).collect()) == [1, 2, 4, 5]


def _valid(spark):
    raw = topic(spark, [("d", position(1772445600000, 9, 9), 0, 10, 0),     # already stored: values refreshed
                        ("d", position(1772445600001, 8, 8), 0, 12, 0),     # new
                        (None, position(1772445600002, 7, 7), 1, 3, 0),     # new, keyless
                        ("d", '{"timestamp": 1, "x": 1}', 0, 13, 0)])       # invalid
    return positions.valid_positions(positions.decode_positions(raw))


def test_upsert_merges_and_is_idempotent(spark):
    stored = _stored(spark)
    merged = storage.upsert(stored, _valid(spark))
    got = {r["id"]: r for r in merged.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7]
    assert (got[2]["x"], got[2]["timestamp"]) == (9, dt.datetime(2026, 3, 2, 10, 0, 0))
    assert (got[6]["src_partition"], got[6]["src_offset"]) == (0, 12)
    assert (got[7]["src_partition"], got[7]["src_offset"], got[7]["device_key"]) == (1, 3, None)
    again = storage.upsert(merged.withColumn("stored_at", F.current_timestamp()), _valid(spark))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_resume_numbers_new_rows_after_the_largest_id(spark):
    rows = sorted((r["id"], r["src_partition"], r["src_offset"])
                  for r in storage.rows_to_resume(_stored(spark), _valid(spark)).collect())
    assert rows == [(6, 0, 12)]


def test_sequential_ids_follow_partition_and_offset_across_buckets(spark):
    df = spark.createDataFrame([(p, o) for p in (2, 0) for o in (5, 70000, 3, 200000)], "partition int, offset bigint")
    got = sorted((r["partition"], r["offset"], r["id"])
                 for r in storage.sequential_ids(df, F.lit(100), bucket_size=1000).collect())
    assert [g[2] for g in got] == list(range(101, 109))


def test_versioned_rewrites_keep_earlier_versions(spark, tmp_path):
    from pointerflow.sources import stored as store

    folder = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a")], "id bigint, v string")
    store.write_version(first, folder, version=1)
    store.write_version(storage.dedupe_stored(_stored(spark)), str(tmp_path / "other"), version=1)
    store.write_version(spark.createDataFrame([(2, "b")], "id bigint, v string"), folder, version=2)
    assert [tuple(r) for r in store.read_latest(spark, folder).collect()] == [(2, "b")]
    assert spark.read.parquet(folder + "/version=1").count() == 1
    store.append_rows(first, str(tmp_path / "appended"))
    store.append_rows(first, str(tmp_path / "appended"))
    assert spark.read.parquet(str(tmp_path / "appended")).count() == 2


def test_position_records_ids_and_time_fallback(spark):
    raw = topic(spark, [("d", '{"x": 1, "y": 2}', 3, 7, 1772445600123),               # no time: arrival
                        ("d", position(1772445600000, 5, 6), 3, 8, 1772445600200),
                        (None, position(1772445600000, 5, 6), 4, 8, 1772445600200),
                        ("d", '{"timestamp": 1, "x": 1}', 3, 9, 0)])                  # no y: left out
    recs = positions.position_records(positions.decode_positions(raw)).collect()
    assert len(recs) == 3 and len({r["id"] for r in recs}) == 3
    by_src = {(r["src_partition"], r["src_offset"]): r for r in recs}
    assert by_src[(3, 7)]["timestamp"] == dt.datetime(2026, 3, 2, 10, 0, 0, 123000)
    assert by_src[(4, 8)]["device_key"] is None
