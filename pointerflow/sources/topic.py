"""Topic sources and sinks.

A topic is read either from a Kafka broker (``kafka`` options, the
production path) or from a folder or file of topic-shaped records with
Kafka's columns: ``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``.  Both give the same DataFrame, so
every operator runs unchanged on a live topic and on a replayed dump.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointerflow.sources.shared import is_file, path_exists

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic as a batch DataFrame, from a record dump or from Kafka.

    With ``kafka``, the options are passed to Spark's Kafka source, for
    example ``{"kafka.bootstrap.servers": ..., "subscribe": "pointer.positions"}``.
    """
    if kafka is not None:
        return spark.read.format("kafka").options(**dict(kafka)).load().select(*TOPIC_COLUMNS)
    if path is None:
        raise ValueError("read_topic needs a path or kafka options")
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: Mapping[str, str] | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as a streaming DataFrame.

    From Kafka, ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a
    JSON offset map, and ``max_per_trigger`` bounds offsets per micro-batch.
    From a record folder (or a single record file), every file is read
    once, and ``max_per_trigger`` bounds files per micro-batch; an offset map
    leaves out the records before it.  A folder doesn't remember where a
    reader joined it: :func:`joined_at` gives the map for ``"latest"``.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**dict(kafka))
        reader = reader.option("startingOffsets", starting_offsets)
        if max_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    if path is None:
        raise ValueError("read_topic_stream needs a path or kafka options")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if is_file(spark, path):
        # A file stream watches a folder: watch the file's folder, for this file only.
        folder, name = os.path.split(path)
        records = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        records = reader.parquet(path)
    return records if starting_offsets == "earliest" else records.where(~before_offsets(starting_offsets))


def joined_at(spark: SparkSession, path: str, kept_in: str) -> str:
    """Offset map that leaves out the records which a folder held when a reader first joined it.

    The map, with one offset per topic partition, is kept in the folder
    ``kept_in``, so that a restarted reader misses nothing.
    """
    if not path_exists(spark, f"{kept_in}/_SUCCESS"):
        ends = spark.read.schema(TOPIC_SCHEMA).parquet(path).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
        starts: dict[str, dict[str, int]] = {}
        for row in ends.collect():
            starts.setdefault(row["topic"], {})[str(row["partition"])] = row["end"]
        spark.createDataFrame([(json.dumps(starts),)], "value string").write.mode("append").text(kept_in)
    return spark.read.text(kept_in).first()[0]


def before_offsets(starting_offsets: str) -> Column:
    """True for records before a JSON offset map ``{"topic": {"partition": offset}}``.

    A partition that the map doesn't name, or names with -2, is read from its beginning.
    """
    try:
        starts = json.loads(starting_offsets)
    except ValueError:
        raise ValueError(f"a record folder can't be read from {starting_offsets!r}") from None
    before = F.lit(False)
    for name, partitions in starts.items():
        for partition, offset in partitions.items():
            if offset == -1:
                raise ValueError("a record folder can't be read from its latest offset")
            before |= (F.col("topic") == name) & (F.col("partition") == int(partition)) & (F.col("offset") < offset)
    return before


def write_topic(
    messages: DataFrame,
    path: str | None = None,
    *,
    kafka: Mapping[str, str] | None = None,
    topic: str | None = None,
) -> None:
    """Publish a batch of messages (``key``, ``value`` and any extra columns).

    To Kafka, only ``key`` and ``value`` are sent, to ``topic``.  To a
    folder, the records are appended as Parquet with all their columns.
    """
    if kafka is not None:
        writer = messages.select("key", "value").write.format("kafka").options(**dict(kafka))
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if path is None:
        raise ValueError("write_topic needs a path or kafka options")
    messages.write.mode("append").parquet(path)
