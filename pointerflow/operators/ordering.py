"""Order-dependent building blocks that never put a whole stream in one task.

Keys (such as the stream name) must not be null: a keyless record's stream
is named after its partition.

Several operators need a row's neighbours in arrival order: the previous
point (distance, speed, gaps), the next point (dwell time), the last 50
points (gesture buffers) or the start of the current run (idle periods,
gesture episodes).  A window partitioned by stream alone would send every
row of a stream to one task, and a single busy device can hold a large
share of all rows.

Instead each stream is cut into chunks of record time.  ``(stream, chunk)``
is the window partition, so a busy stream is spread over many tasks.  The
only information that crosses a chunk boundary is a small carry, such as the
edge row of the previous chunk, found per stream over one or two rows per
chunk.  Where a row needs many earlier ones, rows are first numbered with the
help of the chunks, and then cut into blocks of equal length that overlap.

The chunk width comes from the argument, the session setting
``pointerflow.chunk.seconds``, or ``settings.CHUNK_SECONDS``.  A chunk with
more than ``settings.CHUNK_TARGET_ROWS`` rows is cut into finer ones (see
:func:`bursts`), so no chunk grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointerflow import settings
from pointerflow.sources.shared import keep

CHUNK = "_chunk"
_DEFAULT = "_default_chunk"
_RN = "_rn"
CHUNK_CONF = "pointerflow.chunk.seconds"
TARGET_CONF = "pointerflow.chunk.target_rows"


def chunk_width(chunk_seconds: int | None = None) -> int:
    """Chunk width in seconds: the argument, else the session setting ``pointerflow.chunk.seconds``.

    Without either, ``settings.CHUNK_SECONDS``.  Size it so that the busiest
    stream's chunk fits in one task.
    """
    if chunk_seconds is not None:
        return int(chunk_seconds)
    session = SparkSession.getActiveSession()
    if session is None:
        return settings.CHUNK_SECONDS
    return int(session.conf.get(CHUNK_CONF, str(settings.CHUNK_SECONDS)))


def chunk_column(arrival: str = "arrival", chunk_seconds: int | None = None) -> Column:
    """Chunk number of a row: its record time divided into ``chunk_seconds`` slices."""
    width_us = chunk_width(chunk_seconds) * 1_000_000
    return F.floor(F.unix_micros(F.col(arrival)) / F.lit(width_us)).cast("bigint")


def target_rows() -> int:
    """Most rows a chunk should hold: session setting ``pointerflow.chunk.target_rows`` or the default."""
    session = SparkSession.getActiveSession()
    default = str(settings.CHUNK_TARGET_ROWS)
    return int(session.conf.get(TARGET_CONF, default)) if session is not None else int(default)


def bursts(df: DataFrame, keys: Sequence[str], arrival: str = "arrival",
           chunk_seconds: int | None = None) -> DataFrame:
    """Chunks of default width that hold more rows than the target, with a finer width (``_width_us``).

    The width is ``width * target / rows``, at least a millisecond, so that
    the parts hold about the target number of rows.
    """
    target = target_rows()
    finer = F.floor(F.lit(float(chunk_width(chunk_seconds) * 1_000_000 * target)) / F.col("_rows"))
    return df.groupBy(*keys, chunk_column(arrival, chunk_seconds).alias(_DEFAULT)).agg(F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("_rows") > target).select(*keys, _DEFAULT, F.greatest(F.lit(1000), finer).cast("bigint").alias("_width_us"))


def with_chunks(df: DataFrame, keys: Sequence[str], arrival: str = "arrival",
                chunk_seconds: int | None = None) -> DataFrame:
    """Add ``_chunk``, the chunk number of every row; chunks that burst are cut into finer ones.

    The helpers below compute it themselves, but reuse a ``_chunk`` column
    that their input already has: adding it once to an input that several
    helpers read saves repeating the burst check, which reads the rows once.
    """
    base_us = chunk_width(chunk_seconds) * 1_000_000
    # Room for the numbers of finer chunks, which are a millisecond wide at least.
    chunk = F.col(_DEFAULT) * F.lit(base_us // 1000 + 1)
    data = df.withColumn(_DEFAULT, chunk_column(arrival, chunk_seconds))
    finer = keep(bursts(df, keys, arrival, chunk_seconds))
    if not finer.isEmpty():
        within = F.unix_micros(F.col(arrival)) - F.col(_DEFAULT) * base_us
        data = data.join(finer, [*keys, _DEFAULT], "left")
        chunk = chunk + F.coalesce(F.floor(within / F.col("_width_us")), F.lit(0))
    return data.withColumn(CHUNK, chunk.cast("bigint")).drop(_DEFAULT, "_width_us")


def with_event_chunks(df: DataFrame, time_ms: str = "timestamp") -> DataFrame:
    """Add ``_chunk`` for operators that follow event time (epoch milliseconds): slices of about a minute."""
    return df.withColumn(CHUNK, F.shiftright(time_ms, 16))


def _order(order: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]


def _join_carry(data: DataFrame, carry: DataFrame, part: Sequence[str]) -> DataFrame:
    """Left join of ``carry`` on the ``part`` columns (which must not be null).

    A plain equi-join on the same columns the windows partition by, so the
    big side keeps its partitioning and only the carry is shuffled.
    """
    return data.join(carry, list(part), "left")


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    *,
    order: Sequence[str] = settings.ARRIVAL_ORDER,
    following: bool = False,
    prefix: str | None = None,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` (or ``next_<c>``) columns from the neighbouring row of the same key.

    The neighbour is the previous row in ``order`` (or the next one when
    ``following``); it is null for a key's first (last) row.  ``order[0]``
    must be the record-time column the chunks are cut from.
    """
    keys, cols, order = list(keys), list(cols), list(order)
    prefix = prefix if prefix is not None else ("next_" if following else "prev_")
    given = CHUNK in df.columns
    data = df if given else with_chunks(df, keys, order[0], chunk_seconds)
    part = keys + [CHUNK]

    w = Window.partitionBy(*part).orderBy(*_order(order, following))
    inner = data.withColumn(_RN, F.row_number().over(w)).withColumn(
        "_edge_row", F.lead(F.lit(1)).over(w).isNull())
    for c in cols:
        inner = inner.withColumn(prefix + c, F.lag(c).over(w))

    # Only a chunk's first row has its neighbour in another chunk.  Such rows are
    # taken apart with the edge rows, at most two per chunk; both parts read the
    # same columns, so that Spark shuffles the rows once.
    first = F.col(_RN) == 1
    by_chunk = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc() if following else F.col(CHUNK), _RN)
    ends = inner.where(first | F.col("_edge_row")).withColumns({prefix + c: F.lag(c).over(by_chunk) for c in cols})
    return inner.where(~first).unionByName(ends.where(first)).drop(_RN, "_edge_row", *([] if given else [CHUNK]))


def with_place(df: DataFrame, keys: Sequence[str], *, order: Sequence[str] = settings.ARRIVAL_ORDER,
               chunk_seconds: int | None = None) -> DataFrame:
    """Add ``_place``, the number of earlier rows of the same key."""
    given = CHUNK in df.columns
    data = df if given else with_chunks(df, keys, order[0], chunk_seconds)
    part = [*keys, CHUNK]
    sizes = data.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy(*_order(order))) - 1
    return _join_carry(data.withColumn(_RN, within), starts, part).withColumn("_place", F.col("_start") + F.col(_RN)) \
        .drop(_RN, "_start", *([] if given else [CHUNK]))


def in_blocks(df: DataFrame, keys: Sequence[str], n: int, *, order: Sequence[str] = settings.ARRIVAL_ORDER,
              chunk_seconds: int | None = None) -> DataFrame:
    """Cut each key's rows into blocks of equal length in which every row meets the ``n - 1`` before it.

    The last ``n - 1`` rows of a block also open the next one, where
    ``_ahead`` marks them as copies.  ``_block`` and ``_place`` number the
    blocks and rows of a key.
    """
    length = max(n, min(target_rows(), settings.BLOCK_ROWS))
    placed = with_place(df, keys, order=order, chunk_seconds=chunk_seconds)
    shared = F.col("_place") % length > length - n
    return placed.withColumn("_ahead", F.explode(F.when(shared, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))))).withColumn("_block", F.floor(F.col("_place") / length) + F.col("_ahead").cast("int"))


def with_recent(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    n: int,
    *,
    order: Sequence[str] = settings.ARRIVAL_ORDER,
    prefix: str = "recent_",
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Add ``recent_<c>`` arrays: the values of the last ``n`` rows of the key up to this one.

    Arrays are oldest first and shorter than ``n`` only for a key's first
    ``n - 1`` rows.
    """
    recent = Window.partitionBy(*keys, "_block").orderBy("_place").rowsBetween(1 - n, 0)
    blocks = in_blocks(df, keys, n, order=order, chunk_seconds=chunk_seconds)
    return blocks.withColumns({prefix + c: F.collect_list(c).over(recent) for c in cols}) \
        .where(~F.col("_ahead")).drop("_ahead", "_block", "_place")


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    is_start: str,
    *,
    order: Sequence[str] = settings.ARRIVAL_ORDER,
    out: str = "run_start",
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Label runs: ``out`` is the order key (a struct of ``order``) of the run's first row.

    ``is_start`` is a boolean column that is true on the first row of each
    run.  Rows before a key's first start get a null label.
    """
    keys, order = list(keys), list(order)
    given = CHUNK in df.columns
    data = df if given else with_chunks(df, keys, order[0], chunk_seconds)
    part = keys + [CHUNK]
    start_key = F.when(F.col(is_start), F.struct(*order))

    ordered = Window.partitionBy(*part).orderBy(*_order(order))
    w = ordered.rowsBetween(Window.unboundedPreceding, 0)
    inner = data.withColumn("_local", F.last(start_key, ignorenulls=True).over(w)).withColumn(
        "_edge_row", F.lead(F.lit(1)).over(ordered).isNull())

    # The last start of each chunk is the running value on its last row.
    last_starts = inner.where("_edge_row").select(*part, F.col("_local").alias("_last_start"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_starts.select(*part, F.last("_last_start", ignorenulls=True).over(ws).alias("_carry"))

    res = _join_carry(inner, carry, part)
    return res.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_local", "_carry", "_edge_row", *([] if given else [CHUNK]))


def runs(
    df: DataFrame,
    keys: Sequence[str],
    is_start: str,
    totals: Mapping[str, tuple[Callable[..., Column], Column | str]],
    *,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    order: Sequence[str] = settings.ARRIVAL_ORDER,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """One row per run, with ``totals``, ``first_<c>`` and ``last_<c>``: values of its first and last row.

    ``is_start`` is a boolean column that is true on the first row of each
    run; rows before a key's first start are left out.  ``totals`` names
    pairs of a function (``F.sum``, ``F.min`` or ``F.max``) and a column.
    A run is summed up within each chunk.  Only those that reach a chunk's
    edge, at most two per chunk, are put together afterwards.
    """
    keys, order = list(keys), list(order)
    data = df if CHUNK in df.columns else with_chunks(df, keys, order[0], chunk_seconds)
    ordered = Window.partitionBy(*keys, CHUNK).orderBy(*_order(order))
    start = F.when(F.col(is_start), F.struct(*order, *[c for c in first if c not in order]))
    marked = data.withColumns({
        "_run": F.last(start, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        "_ends": F.coalesce(F.lead(is_start).over(ordered), F.lit(True)),
        "_edge_row": F.lead(F.lit(1)).over(ordered).isNull(),
    })
    parts = marked.groupBy(*keys, CHUNK, "_run").agg(
        F.max("_edge_row").alias("_last_run"),
        *[f(c).alias(name) for name, (f, c) in totals.items()],
        *[F.max(F.when(F.col("_ends"), F.col(c))).alias("last_" + c) for c in last])

    whole = F.col("_run").isNotNull() & ~F.col("_last_run")
    earlier = Window.partitionBy(*keys).orderBy(F.col(CHUNK), F.col("_run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    joined = parts.where(~whole).withColumn("_run", F.last("_run", ignorenulls=True).over(earlier)).where("_run is not null") \
        .groupBy(*keys, "_run").agg(*[f(name).alias(name) for name, (f, _) in totals.items()],
                                    *[F.max_by("last_" + c, CHUNK).alias("last_" + c) for c in last])
    found = parts.where(whole).select(joined.columns).unionByName(joined)
    return found.withColumns({"first_" + c: F.col("_run")[c] for c in first}).drop("_run")


def numbered(names: DataFrame, by: str, out: str) -> DataFrame:
    """Add ``out``, the number of rows with a smaller ``by`` (unique, of any type), without one task sorting all rows."""
    ranged = keep(names.repartitionByRange(by).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(by)) - 1
    return _join_carry(ranged.withColumn(_RN, within), starts, ["_range"]).withColumn(out, F.col("_start") + F.col(_RN)) \
        .drop("_range", "_start", _RN)


def running_totals(
    df: DataFrame,
    order: str,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    *,
    buckets: int = 64,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same key with ``order`` at most this row's.

    ``order`` must be unique within a key.  Rows are cut into ``buckets``
    ranges of ``order`` taken from approximate quantiles (only the bucket
    bounds reach the driver); bucket sums form a small table whose running
    totals are added to the running sums inside each bucket, so no task
    ever sees more than one bucket of one key.
    """
    keys, cols = list(keys), list(cols)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order, probs, 0.001))) if buckets > 1 else []
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col(order) > F.lit(b), 1).otherwise(0)
    data = df.withColumn("_bk", bucket.cast("int"))
    totals = data.groupBy(*keys, "_bk").agg(*[F.sum(c).alias("_t_" + c) for c in cols])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        *keys, "_bk", *[F.coalesce(F.sum("_t_" + c).over(before), F.lit(0)).alias("_b_" + c) for c in cols]
    )
    inside = Window.partitionBy(*keys, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        data = data.withColumn("_r_" + c, F.sum(c).over(inside))
    out = _join_carry(data, bases, keys + ["_bk"])
    for c in cols:
        out = out.withColumn(prefix + c, F.col("_b_" + c) + F.col("_r_" + c))
    return out.drop("_bk", *["_r_" + c for c in cols], *["_b_" + c for c in cols])


def with_running_max_before(
    df: DataFrame,
    col: str,
    *,
    keys: Sequence[str] = (),
    order: Sequence[str] = settings.ARRIVAL_ORDER,
    out: str = "prev_max",
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``col`` among all earlier rows of the key (null for the first).

    With no keys the maximum runs over the whole table.  Each chunk takes
    its local running maximum, and the maxima of earlier chunks come from a
    one-row-per-chunk summary.
    """
    keys, order = list(keys), list(order)
    given = CHUNK in df.columns
    data = df if given else with_chunks(df, keys, order[0], chunk_seconds)
    part = keys + [CHUNK]
    ordered = Window.partitionBy(*part).orderBy(*_order(order))
    w = ordered.rowsBetween(Window.unboundedPreceding, -1)
    inner = data.withColumn("_local", F.max(col).over(w)).withColumn(
        "_edge_row", F.lead(F.lit(1)).over(ordered).isNull())
    # The chunk maximum is the running maximum on its last row.
    maxima = inner.where("_edge_row").select(*part, F.greatest("_local", F.col(col)).alias("_cmax"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*part, F.max("_cmax").over(ws).alias("_carry"))
    res = _join_carry(inner, carry, part)
    return res.withColumn(out, F.greatest("_local", "_carry")).drop(
        "_local", "_carry", "_edge_row", *([] if given else [CHUNK]))
