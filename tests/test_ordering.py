"""The chunked ordering helpers against a direct pandas computation.

One-second chunks cut every stream into many chunks, and the rows include
repeated keys, equal arrival times and streams that skip chunks.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pointerflow.operators import ordering
from tests.helpers import BASE_MS, arrival

ORDER = ["arrival", "partition", "offset"]


@pytest.fixture(params=[None, "7"], ids=["default-chunks", "fine-chunks-for-bursts"], autouse=True)
def chunk_target(request, spark):
    """Run each test with the default chunk target and with one that gives busy streams fine chunks."""
    if request.param is None:
        yield None
        return
    spark.conf.set(ordering.TARGET_CONF, request.param)
    try:
        yield request.param
    finally:
        spark.conf.unset(ordering.TARGET_CONF)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    recs = []
    offset = 0
    for stream, n in (("a", 300), ("b", 40), ("hot", 900), ("c", 1)):
        t = BASE_MS
        for _ in range(n):
            t += int(rng.choice([0, 30, 250, 4000]))
            recs.append((stream, int(rng.integers(0, 4)), offset, arrival(t), int(rng.integers(0, 3)),
                         int(rng.integers(0, 3)), int(rng.integers(0, 10_000))))
            offset += 1
    pdf = pd.DataFrame(recs, columns=["stream", "partition", "offset", "arrival", "x", "y", "ts"])
    df = spark.createDataFrame(pdf, "stream string, partition int, offset bigint, arrival timestamp, "
                                    "x int, y int, ts bigint")
    return df, pdf.sort_values(["stream"] + ORDER, kind="mergesort").reset_index(drop=True)


def test_previous_and_next_rows(rows):
    df, pdf = rows
    prev = ordering.with_neighbour(df, ["stream"], ["x", "ts"], chunk_seconds=1).toPandas()
    nxt = ordering.with_neighbour(df, ["stream"], ["ts"], following=True, chunk_seconds=1).toPandas()
    g = pdf.groupby("stream")
    expect_prev = dict(zip(pdf["offset"], g["x"].shift(1)))
    expect_next = dict(zip(pdf["offset"], g["ts"].shift(-1)))
    for _, r in prev.iterrows():
        e = expect_prev[r["offset"]]
        assert (pd.isna(e) and pd.isna(r["prev_x"])) or e == r["prev_x"]
    for _, r in nxt.iterrows():
        e = expect_next[r["offset"]]
        assert (pd.isna(e) and pd.isna(r["next_ts"])) or e == r["next_ts"]


def test_recent_values_cross_chunks(rows):
    df, pdf = rows
    got = ordering.with_recent(df, ["stream"], ["x"], 50, chunk_seconds=1).toPandas()
    got = dict(zip(got["offset"], got["recent_x"]))
    for _, grp in pdf.groupby("stream"):
        xs = grp["x"].tolist()
        for i, off in enumerate(grp["offset"]):
            assert list(got[off]) == xs[max(0, i - 49): i + 1]


def test_run_start_labels(rows):
    df, pdf = rows
    prev = ordering.with_neighbour(df, ["stream"], ["x"], chunk_seconds=1)
    starts = prev.withColumn("_s", F.col("prev_x").isNull() | (F.col("prev_x") != F.col("x")))
    got = ordering.with_run_start(starts, ["stream"], "_s", chunk_seconds=1).toPandas()
    got = dict(zip(got["offset"], got["run_start"].map(lambda s: s["offset"])))
    for _, grp in pdf.groupby("stream"):
        start = None
        last = None
        for x, off in zip(grp["x"], grp["offset"]):
            if last is None or x != last:
                start = off
            last = x
            assert got[off] == start


def test_running_max_before_over_the_whole_table(rows):
    df, pdf = rows
    got = ordering.with_running_max_before(df, "ts", chunk_seconds=1).toPandas()
    got = dict(zip(got["offset"], got["prev_max"]))
    allrows = pdf.sort_values(ORDER, kind="mergesort")
    best = None
    for ts, off in zip(allrows["ts"], allrows["offset"]):
        assert (best is None and pd.isna(got[off])) or got[off] == best
        best = ts if best is None else max(best, ts)


def test_running_totals_match_cumulative_sums(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b"], 500), "t": rng.permutation(500).astype(float),
                        "v": rng.integers(0, 5, 500)})
    df = spark.createDataFrame(pdf)
    got = ordering.running_totals(df, "t", ["v"], keys=["g"], buckets=8).toPandas()
    pdf = pdf.sort_values(["g", "t"])
    pdf["cum"] = pdf.groupby("g")["v"].cumsum()
    assert dict(zip(got["t"], got["cum_v"])) == dict(zip(pdf["t"], pdf["cum"]))


def test_session_setting_changes_chunk_width_not_results(spark, rows):
    df, _ = rows
    base = ordering.with_neighbour(df, ["stream"], ["x"]).select("offset", "prev_x").collect()
    spark.conf.set(ordering.CHUNK_CONF, "2")
    try:
        assert ordering.chunk_width() == 2
        tuned = ordering.with_neighbour(df, ["stream"], ["x"]).select("offset", "prev_x").collect()
    finally:
        spark.conf.unset(ordering.CHUNK_CONF)
    assert sorted(map(tuple, base)) == sorted(map(tuple, tuned))


def test_bursting_streams_get_finer_chunks(rows, chunk_target):
    df, pdf = rows
    chunks = ordering.with_chunks(df, ["stream"], chunk_seconds=60).toPandas().sort_values(["stream", *ORDER])
    sizes = chunks.groupby(["stream", "_chunk"]).size()
    assert chunks.groupby("stream")["_chunk"].apply(lambda c: c.is_monotonic_increasing).all() and len(chunks) == len(pdf)
    assert chunk_target is None or sizes.max() <= 3 * int(chunk_target)


def test_runs_are_put_together_across_chunks(spark):
    """Runs within a chunk, over an edge and over several chunks; rows before the first start belong to none."""
    rows = [("a", 0, False), ("a", 1, True), ("a", 2, False), ("a", 11, False), ("a", 12, True), ("a", 13, True),
            ("a", 25, False), ("a", 47, False), ("b", 30, True), ("c", 5, True), ("c", 6, True), ("c", 7, True), ("c", 18, False)]
    points = spark.createDataFrame(rows, "stream string, t int, s boolean").withColumn("_chunk", F.floor(F.col("t") / 10))
    got = ordering.runs(points, ["stream"], "s", {"n": (F.sum, F.lit(1)), "low": (F.min, "t"), "high": (F.max, "t")},
                        first=["t"], last=["t"], order=["t"])
    found = sorted(tuple(r) for r in got.select("stream", "first_t", "last_t", "n", "low", "high").collect())
    assert found == [("a", 1, 11, 3, 1, 11), ("a", 12, 12, 1, 12, 12), ("a", 13, 47, 3, 13, 47), ("b", 30, 30, 1, 30, 30),
                     ("c", 5, 5, 1, 5, 5), ("c", 6, 6, 1, 6, 6), ("c", 7, 18, 2, 7, 18)]
