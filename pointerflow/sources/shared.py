"""The folder that the driver and all executors share, for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, else the checkpoint folder set on its context.

    Without either, a cluster has no folder that its machines are known to
    share, so this raises.  A local session runs on one machine and gets a
    temporary folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pointerflow-checkpoints-"))
    return context.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder is there, in whatever file system ``path`` names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a single file, in whatever file system it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isFile()


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there.

    What several later steps read is then computed once, and survives the
    loss of any executor.
    """
    spark = df.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
