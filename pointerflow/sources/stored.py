"""Writing tables: appends, and rewrites as new versions.

A rewrite (de-duplication, time correction, merge) never deletes or
overwrites the folder it was given.  Instead a table folder holds
``version=<n>`` sub-folders; a rewrite adds the next version and readers
take the newest one, so earlier versions stay until their owner removes
them, and a failed rewrite leaves the current version untouched.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "version"


def append_rows(rows: DataFrame, table_path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table folder (existing files are left unchanged)."""
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path)


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table in ``table_dir`` and return its number.

    The version number defaults to the current time in milliseconds, so
    later rewrites sort after earlier ones.
    """
    version = int(time.time() * 1000) if version is None else int(version)
    df.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/{VERSION_COL}={version}")
    return version


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a versioned table folder."""
    table = spark.read.parquet(table_dir)
    newest = table.select(F.max(VERSION_COL)).first()[0]
    return table.where(F.col(VERSION_COL) == F.lit(newest)).drop(VERSION_COL)
