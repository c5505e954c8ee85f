from pointerflow.operators import paths, positions, stats
from tests.helpers import BASE_MS, position, topic

# Four samples of one pointer: offsets 0, 100, 4999 and 5000 ms.
FOUR_SAMPLES = [(0, 0, 0), (100, 3, 4), (4999, 6, 8), (5000, 6, 20)]


def _valid(spark, extra=()):
    rows = [("dev", position(BASE_MS + t, x, y), 0, i, BASE_MS + t) for i, (t, x, y) in enumerate(FOUR_SAMPLES)]
    rows += list(extra)
    return positions.valid_positions(positions.decode_positions(topic(spark, rows)))


def test_window_stats_are_half_open_and_epoch_aligned(spark):
    res = {r["window_start"].timestamp(): r for r in stats.window_stats(_valid(spark)).collect()}
    first = res[BASE_MS / 1000]
    assert (first["avg_x"], first["avg_y"], first["min_x"], first["max_y"], first["n_points"]) == (3.0, 4.0, 0, 8, 3)
    assert res[(BASE_MS + 5000) / 1000]["n_points"] == 1


def test_window_stats_count_rows_with_null_coordinates(spark):
    raw = topic(spark, [("d", '{"timestamp": %d, "x": null, "y": 1}' % BASE_MS, 0, 0, BASE_MS),
                        ("d", '{"timestamp": %d, "x": 4, "y": 3}' % BASE_MS, 0, 1, BASE_MS),
                        ("d", '{"x": 4, "y": 3}', 0, 2, BASE_MS)])
    (r,) = stats.window_stats(positions.decode_positions(raw)).collect()
    assert (r["n_points"], r["avg_x"], r["min_x"], r["avg_y"]) == (2, 4.0, 4, 2.0)


def test_steps_path_and_summary(spark):
    valid = _valid(spark)
    steps = sorted((r["offset"], r["step"]) for r in paths.step_distance(valid).collect())
    assert steps == [(0, None), (1, 5.0), (2, 5.0), (3, 12.0)]
    (p,) = paths.path_length(valid).collect()
    assert (p["n_points"], p["distance"]) == (4, 22.0)
    (s,) = stats.position_summary(valid).collect()
    assert (s["n_points"], s["avg_x"], s["avg_y"]) == (4, 3.75, 8.0)


def test_path_length_of_a_single_point_is_zero(spark):
    raw = topic(spark, [("solo", position(BASE_MS, 1, 1), 0, 0, BASE_MS)])
    (p,) = paths.path_length(positions.valid_positions(positions.decode_positions(raw))).collect()
    assert (p["n_points"], p["distance"]) == (1, 0.0)


def test_heatmap_cells_floor_negative_coordinates(spark):
    extra = [("dev", position(BASE_MS + 6000, -1, 0), 0, 10, BASE_MS + 6000)]
    cells = {(r["cell_x"], r["cell_y"]): r["n_points"] for r in stats.heatmap(_valid(spark, extra), cell=10).collect()}
    assert cells == {(0, 0): 3, (0, 2): 1, (-1, 0): 1}


def test_latest_points_keeps_newest(spark):
    res = sorted((r["rank"], r["offset"]) for r in paths.latest_points(_valid(spark), 2).collect())
    assert res == [(1, 3), (2, 2)]


def test_top_zones_ties_go_to_smaller_cells(spark):
    coords = [(5, 5), (130, 5), (5, 130), (130, 130), (130, 130)]
    rows = [("d", position(BASE_MS + i, x, y), 0, i, BASE_MS + i) for i, (x, y) in enumerate(coords)]
    valid = positions.valid_positions(positions.decode_positions(topic(spark, rows)))
    got = sorted((r["rank"], r["cell_x"], r["cell_y"], r["n_points"]) for r in stats.top_zones(valid).collect())
    assert got == [(1, 1, 1, 2), (2, 0, 0, 1), (3, 1, 0, 1)]


def test_dwell_time_counts_short_steps_only(spark):
    times = [0, 100, 2100, 2200, 2150]
    rows = [("d", position(BASE_MS + t, 5, 5), 0, i, BASE_MS + i * 10) for i, t in enumerate(times)]
    valid = positions.valid_positions(positions.decode_positions(topic(spark, rows)))
    (r,) = stats.dwell_time_heatmap(valid).collect()
    assert (r["dwell_ms"], r["n_points"]) == (200, 5)


def test_device_clock_offset_lower_median(spark):
    offs = [5, -3, 10, 7]
    rows = [("d", position(BASE_MS + i * 1000 + o, 1, 1), 0, i, BASE_MS + i * 1000) for i, o in enumerate(offs)]
    valid = positions.valid_positions(positions.decode_positions(topic(spark, rows)))
    (r,) = stats.device_clock_offset(valid).collect()
    assert (r["min_offset_ms"], r["median_offset_ms"], r["max_offset_ms"]) == (-3, 5, 10)


def test_tick_distance_ignores_steps_between_ticks(spark):
    rows = [("d", position(BASE_MS, 0, 0), 0, 0, BASE_MS),
            ("d", position(BASE_MS + 10, 3, 4), 0, 1, BASE_MS + 500),
            ("d", position(BASE_MS + 20, 6, 8), 0, 2, BASE_MS + 1200)]
    valid = positions.valid_positions(positions.decode_positions(topic(spark, rows)))
    got = sorted((r["n_points"], r["distance"]) for r in stats.tick_summaries(valid).collect())
    assert got == [(1, 0.0), (2, 5.0)]


def test_times_beyond_any_timestamp_share_a_window_without_bounds(spark):
    from pointerflow.operators import positions, stats

    far = [BASE_MS * 10 ** 6, BASE_MS * 10 ** 6 + 60_000, -2 ** 62, BASE_MS]
    rows = topic(spark, [("d", position(t, i, i), 0, i, BASE_MS) for i, t in enumerate(far)])
    found = stats.window_stats(positions.decode_positions(rows)).collect()
    assert sorted((r.window_start is None, r.n_points) for r in found) == [(False, 1), (True, 3)]


def test_whole_milliseconds_in_far_years(spark):
    from pointerflow.functions import timeconv

    ms = [253_402_300_799_999 - 7 * i for i in range(50)] + [-62_135_596_800_000 + 3 * i for i in range(50)]
    df = spark.createDataFrame([(m,) for m in ms], "ms bigint")
    found = df.select(timeconv.millis_from_instant(timeconv.instant_from_millis("ms")),
                      timeconv.millis_from_utc_ntz(timeconv.utc_ntz_from_millis("ms"))).collect()
    assert [tuple(r) for r in found] == [(m, m) for m in ms]
