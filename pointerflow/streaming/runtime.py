"""Running streaming jobs: state locations, triggers and idempotent sinks.

Every streaming job keeps its checkpoint and its output under one state
root, the folder that the driver and all executors share (see
:mod:`pointerflow.sources.shared`).  Below the root, paths name the package version (state written
by an incompatible release is never resumed), a namespace (the session
setting ``pointerflow.state.namespace``, ``default`` unless set, to keep
separate deployments apart), the job, and a digest of the source location,
so one job can follow several topics without mixing their progress.

Two sink styles are used:

* append outputs go to Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
* changing results (update mode) go to an *update log*: each micro-batch
  appends its changed rows, and readers take each key's rows from the latest
  batch that changed it.  Every so many batches, the rows of all keys are
  written, so a reader opens only the latest such batch and those after it.

Nothing is overwritten or deleted.  Each attempt at a micro-batch has a
folder of its own.  Readers see finished attempts only, and a micro-batch
replayed after a restart adds nothing if an earlier attempt was finished.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pointerflow import __version__
from pointerflow.sources.shared import path_exists, shared_folder

BATCH_COL = "batch"


def state_root(spark: SparkSession) -> str:
    """Folder that holds checkpoints and outputs of streaming jobs."""
    return shared_folder(spark)


NAMESPACE_CONF = "pointerflow.state.namespace"


def job_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(checkpoint, output) folders of ``job`` reading ``source``."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    base = os.path.join(state_root(spark), "pointerflow", __version__, namespace, job, digest)
    return os.path.join(base, "checkpoint"), os.path.join(base, "output")


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source sets, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


ATTEMPT_COL = "attempt"


def finished(spark: SparkSession, path: str, batch: int | str = "*") -> dict[int, str]:
    """Folder of the finished attempt at each micro-batch (or at one of them) written to ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_COL}={batch}/{ATTEMPT_COL}=*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(mark.getPath().getParent().toString() for mark in marks or [])
    return {int(folder.split("/")[-2].removeprefix(f"{BATCH_COL}=")): folder for folder in folders}


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows to ``path``, unless an earlier attempt has finished doing so."""
    if not finished(rows.sparkSession, path, batch_id):
        rows.write.parquet(f"{path}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={uuid.uuid4().hex}")


def read_appended(spark: SparkSession, path: str, schema: T.StructType, first: int = 0,
                  before: int | None = None) -> DataFrame:
    """Rows of the micro-batches from ``first`` on (and ``before`` another), with the number of their ``batch``."""
    numbered = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    folders = [folder for n, folder in finished(spark, path).items() if n >= first and (before is None or n < before)]
    if not folders:
        return spark.createDataFrame([], numbered)
    return spark.read.schema(numbered).option("basePath", path).parquet(*folders).select(*numbered.fieldNames())


# Changed keys are written by every micro-batch, and all keys by one in so many.
ALL_KEYS_EVERY = 10


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """Each key's rows from the latest micro-batch (``before`` another) that wrote any."""
    known = [n for n in finished(spark, path) if before is None or n < before]
    first = max(known, default=0) // ALL_KEYS_EVERY * ALL_KEYS_EVERY
    latest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return read_appended(spark, path, schema, first, before).withColumn("_latest", latest) \
        .where(F.col(BATCH_COL) == F.col("_latest")).select(*schema.fieldNames())


def write_latest(rows: DataFrame, earlier: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Write the rows of a micro-batch's keys; ``earlier`` has the latest rows of all keys before it."""
    if batch_id % ALL_KEYS_EVERY == 0:
        changed = rows.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        rows = rows.unionByName(earlier.join(changed, same, "left_anti"))
    append_batch(rows, path, batch_id)


def update_log_sink(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch's changed rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_latest(batch, read_latest(batch.sparkSession, path, keys, batch.schema, batch_id), path, keys, batch_id)

    return write


def read_file_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Committed output of a file sink (files of unfinished batches are ignored)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
