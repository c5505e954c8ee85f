"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointerflow.sources.shared import keep


LINKS_PER_TASK = 1_000_000


def _smallest(links: DataFrame) -> DataFrame:
    """Links ``(v, u)`` with ``least``, the smallest of ``u`` and what it is linked to."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least.withColumn("least", F.least("least", "u")), "u")


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every end of ``links`` (a, b): the smallest id it can reach.

    Each round links the larger neighbours of an id, and then the smaller
    ones, to the smallest it knows. The links turn into stars around the
    smallest ids after a number of rounds that grows with the logarithm of
    the longest path. Ids that no link names aren't returned.
    """
    stars = keep(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                stars.select("v", "v")).distinct()
        before = state
        # Few links need few tasks, and each task of a shuffle writes files of its own.
        stars = stars.coalesce(1 + state[0] // LINKS_PER_TASK)
        both = stars.union(stars.select("v", "u"))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _smallest(large)
        stars = keep(small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            small.select("u", "least")).distinct())
