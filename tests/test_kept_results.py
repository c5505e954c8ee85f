"""Jobs write what they read several times to the shared folder, where it outlives any executor."""

import pytest

from pointerflow.plans import gestures, labels
from tests.helpers import BASE_MS, arrival, points


@pytest.mark.parametrize("job", [labels.per_gesture_thresholds_job, labels.tune_detection_threshold_job,
                                 gestures.gesture_episodes_job])
def test_nothing_stays_cached(spark, tmp_path, job):
    points(spark, "m", [(500, 500)] * 60).write.parquet(f"{tmp_path}/pointer_messages.parquet")
    spark.createDataFrame(
        [("m", BASE_MS, BASE_MS + 6000, 1, "zigzag", arrival(BASE_MS), "a")],
        "device_key string, start_ms long, end_ms long, label_id long, label string, labelled_at timestamp, labeller string",
    ).write.parquet(f"{tmp_path}/stroke_labels.parquet")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert job(spark, str(tmp_path)).count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
