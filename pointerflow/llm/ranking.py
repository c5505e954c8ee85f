"""Running totals within groups of any size, without a task that sees a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointerflow.sources.shared import keep


def with_totals_before(rows: DataFrame, group: str, order: Sequence[str], totals: Mapping[str, Column],
                       per_group: DataFrame | None = None) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over the earlier rows of the same ``group``.

    A total of ones numbers the rows from 0.  ``group`` must not be null, and
    rows that tie in ``order`` should be equal.  Rows are dealt by ranges of
    group and order, so a large group is spread over many tasks; only one
    row per group and range is added up across ranges.  The columns of
    ``per_group``, which has one row per group, are added on the way, so no
    join brings a whole group together.  ``rows`` is read twice.
    """
    ranged = keep(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    part = [group, "_range"]
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy(*part).agg(*[F.sum(value).alias(name) for name, value in totals.items()]) \
        .select(*part, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias("_" + name) for name in totals])
    if per_group is not None:
        bases = bases.join(per_group, group)
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumns({name: F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in totals.items()}) \
        .join(bases, part).withColumns({name: F.col(name) + F.col("_" + name) for name in totals}) \
        .drop("_range", *["_" + name for name in totals])
