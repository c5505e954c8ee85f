"""Table access for jobs: one Parquet table per name inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pointerflow.operators import ordering, positions
from pointerflow.sources import stored, topic
from pointerflow.sources.shared import keep


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the position topic."""
    return topic.read_topic(spark, table_path(data_dir, "pointer_messages"))


def gesture_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the gesture topic."""
    return topic.read_topic(spark, table_path(data_dir, "gesture_messages"))


def decoded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position record, decoded."""
    return positions.decode_positions(position_messages(spark, data_dir))


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded position records with timestamp, x and y all present."""
    return positions.valid_positions(decoded_positions(spark, data_dir))


def ordered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid positions for order-dependent jobs, with their chunk numbers.

    The topic is read and decoded once, into a table of the job's own: these
    jobs read the points several times.  A later job on the same folder sees
    the records that have arrived since.
    """
    cols = ["stream", "key", "partition", "offset", "arrival", "timestamp", "x", "y"]
    points = keep(valid_points(spark, data_dir).select(*cols))
    return ordering.with_chunks(points, ["stream"])


def publish(spark: SparkSession, rows: DataFrame, job: str, source: str, table: str = "topic") -> DataFrame:
    """Write ``rows`` as a new version of ``job``'s ``table`` and return what was written.

    The table lies under the session's state root; the data folder that
    ``rows`` come from is never changed.
    """
    from pointerflow.streaming import runtime

    _, output = runtime.job_paths(spark, job, source)
    folder = os.path.join(output, table)
    version = stored.write_version(rows, folder)
    return spark.read.parquet(os.path.join(folder, f"{stored.VERSION_COL}={version}"))
