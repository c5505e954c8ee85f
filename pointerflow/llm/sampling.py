"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str, parts: int, part: int) -> F.Column:
    """True for the documents of one of ``parts`` folds, dealt by the CRC-32 of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def _share(key: str) -> F.Column:
    """Where the hash of ``key`` lies among all hashes, from 0 to 1."""
    return (F.xxhash64(key).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)


def _enough(limit: int) -> int:
    """Rows to expect from a range of hashes so that it surely holds ``limit``."""
    return 2 * limit + 100


def spread(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of their unique ``key``: the same ones each time.

    Only rows with a hash low enough to be chosen are sorted, so the sort
    doesn't grow with the table.
    """
    size = df.agg(F.count(F.lit(1))).scalar()
    return df.where(_share(key) * size < _enough(limit)).orderBy(F.xxhash64(key), key).limit(limit)


def spread_per(df: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of every ``group``, chosen by a hash of their unique ``key``.

    Rows without a group are left out.  There must be few groups, as their
    sizes are sent to every task.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    low = df.join(F.broadcast(sizes), group).where(_share(key) * F.col("_size") < _enough(limit))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64(key), key))
    return low.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place", "_size")
