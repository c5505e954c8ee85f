"""Builders for small topic tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pointerflow.sources.topic import TOPIC_SCHEMA

BASE_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z


def arrival(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def topic(spark: SparkSession, rows, name: str = "pointer.positions") -> DataFrame:
    """Topic records from ``(key, value, partition, offset, arrival_ms)`` tuples (text or None)."""
    data = [
        (
            None if k is None else k.encode("utf-8"),
            None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")),
            name, p, o, arrival(a), 1,
        )
        for k, v, p, o, a in rows
    ]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def position(ts: int, x, y) -> str:
    return '{"timestamp": %d, "x": %s, "y": %s}' % (ts, x, y)


def points(spark: SparkSession, key: str, coords, start_ms: int = BASE_MS, step_ms: int = 100,
           partition: int = 0, first_offset: int = 0) -> DataFrame:
    """A topic with one keyed stream sampling ``coords`` every ``step_ms``."""
    rows = [
        (key, position(start_ms + i * step_ms, x, y), partition, first_offset + i, start_ms + i * step_ms)
        for i, (x, y) in enumerate(coords)
    ]
    return topic(spark, rows)
