"""Physical plans keep the properties that matter at scale."""

import re

import pytest

from pointerflow.plans import activity, gestures, labels
from tests.compare import data_dir


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_decoding_reads_only_needed_columns_with_pushed_filters(spark, capsys):
    plan = _plan(activity.position_summary_job(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "ReadSchema: struct<key:binary,value:binary,partition:int>" in plan


def test_latest_points_limits_each_stream_before_the_shuffle(spark, capsys):
    plan = _plan(activity.latest_points_job(spark, data_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [activity.path_length_job, activity.idle_periods_job,
                                 gestures.detect_gestures_job, gestures.gesture_episodes_job])
def test_ordered_jobs_never_use_one_partition_or_pairs(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "hashpartitioning(stream" in plan and "_chunk" in plan


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_points_are_read_once_and_shuffled_once_to_find_neighbours(spark):
    plan = final_plan(activity.step_distance_job(spark, data_dir("sf0.001")))
    assert "FileScan" not in plan  # the topic was decoded into a table before
    by_chunk = [line for line in plan.splitlines() if re.search(r" Exchange hashpartitioning\(stream#\d+, _chunk", line)
                and "ReusedExchange" not in line]
    assert len(by_chunk) == 1 and "ReusedExchange" in plan
    assert "Join" not in plan


@pytest.mark.parametrize("job, steps", [(labels.stroke_segmentation_job, 1), (activity.pointer_sessions_job, 2)])
def test_runs_are_found_without_shuffling_points_twice_for_one_step(spark, job, steps):
    plan = final_plan(job(spark, data_dir("sf0.001")))
    # A plan shows what is read twice twice, under the same number.
    by_chunk = {number for line in plan.splitlines() if "ReusedExchange" not in line
                for number in re.findall(r" Exchange hashpartitioning\(stream#\d+, _chunk.*plan_id=(\d+)", line)}
    assert len(by_chunk) == steps and "Join" not in plan


def test_points_are_handed_to_python_once(spark):
    plan = final_plan(gestures.detect_gestures_job(spark, data_dir("sf0.001")))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert not re.search(r"SortMergeJoin \[stream#\d+\]", plan)


@pytest.mark.parametrize("job", [activity.dedupe_positions_job, activity.sampling_rate_drift_job, activity.zone_flows_job,
                                 activity.ingest_quality_report_job, labels.stroke_segmentation_job])
def test_retries_are_found_without_shuffling_whole_messages(spark, job):
    shuffled = re.findall(r" Exchange hashpartitioning\((.*)", final_plan(job(spark, data_dir("sf0.001"))))
    assert shuffled and not any(re.search(r"\bvalue#", keys) for keys in shuffled)
