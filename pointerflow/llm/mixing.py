"""Mixing the documents of several sources to target weights.

A mix is a sequence of slots of equal size.  Which source fills a slot
follows from a van der Corput sequence, whose points cover the line from 0 to
1 as evenly as possible from the start: every source owns a share of the
line, and gets the slots whose points fall on it.  Any stretch of the mix
therefore holds the sources in about their target shares.

The documents of a source are shuffled and laid end to end, from the start
again if the source has to repeat itself, and cut into blocks that fill its
slots in turn.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointerflow.llm.ranking import with_totals_before

WORD = r"[^\x20\x09-\x0D]+"
# Words in a slot.
SLOT = 1 << 16
# Most times that a source may be used.
MOST_REPEATS = 3
# Weights of the sources in order of their names, from the first again after the last.
WEIGHTS = (1, 2, 3)
# Slots of a source that are listed by one task.
LISTED = 1 << 16


def words(text: Column) -> Column:
    """Number of words of a whole text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row each: the words to take from it.

    Targets share the size of all sources by weight, but none exceeds
    ``MOST_REPEATS`` times its source; what these leave goes to the others by
    weight.  In order of size per weight, sources reach their limit first
    to last.  What the rest gets per unit of weight rises with each source
    that is set to its limit below that level, and falls with every other,
    so the level is the highest value met.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(name) - 1) % len(WEIGHTS)
    weighed = sources.withColumn("_weight", F.get(F.lit(list(WEIGHTS)), turn)) \
        .withColumn("_limit", MOST_REPEATS * F.col("source_size"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "source")
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    met = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = weighed.withColumn("_level", (F.sum("source_size").over(everything) - met) / F.sum("_weight").over(rest))
    share = F.max("_level").over(everything) * F.col("_weight")
    return levels.withColumn("target", F.least(F.col("_limit").cast("double"), share)).drop("_weight", "_limit", "_level")


def schedule(sources: DataFrame) -> DataFrame:
    """Slots of the mix, ``_name, slot, _turn``, for ``sources`` (_name, _slots: how many each fills).

    All slots together are numbered along the line, source after source.
    Reversing the bits of such a number gives the place of its point in the
    van der Corput sequence, so ``slot`` tells the order; some numbers are
    left out.  ``_turn`` numbers the slots of each source in this order.
    """
    before = Window.orderBy("_name").rowsBetween(Window.unboundedPreceding, -1)
    bits = F.length(F.bin(F.sum("_slots").over(Window.partitionBy()) - 1))
    along = sources.where("_slots > 0").select(
        "_name", "_slots", bits.alias("_bits"), F.coalesce(F.sum("_slots").over(before), F.lit(0)).alias("_first"))
    parts = along.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / LISTED)))) \
        .repartition("_name", "_part")
    numbers = F.sequence(F.col("_part") * LISTED, F.least((F.col("_part") + 1) * LISTED, "_slots") - 1)
    point = F.bin(F.col("_first") + F.col("_number"))
    slot = F.conv(F.reverse(F.lpad(point, F.col("_bits"), F.lit("0"))), 2, 10).cast("bigint")
    slots = parts.withColumn("_number", F.explode(numbers)).select("_name", slot.alias("slot"))
    return with_totals_before(slots, "_name", ["slot"], {"_turn": F.lit(1)})


def mix(documents: DataFrame) -> DataFrame:
    """Mix ``documents`` (doc_id, source, size); size is in words, or any other unit of text.

    Returns the pieces of every document: ``number`` (of the document in its
    source's shuffled order), ``start`` (words of the document before the
    piece), ``length``, ``slot`` and ``offset`` (its place there).  A piece
    that the mix leaves out has a null slot.  Every document has a piece,
    even one without words or source.  Columns ``source_size`` and ``target``
    describe its source.
    """
    # No name is null, and null comes last.
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))
    named = documents.select("doc_id", "source", "size", name.alias("_name"), F.xxhash64("doc_id").alias("_shuffled"))
    sizes = targets(named.groupBy("_name", "source").agg(F.sum("size").alias("source_size"))) \
        .withColumn("_words", F.floor("target")).withColumn("_slots", F.ceil(F.floor("target") / SLOT))
    placed = with_totals_before(named, "_name", ["_shuffled", "doc_id", "size"], {"number": F.lit(1), "_start": F.col("size")},
                                sizes.drop("source"))

    # Positions in the source's text, which is repeated up to its target.
    repeats = F.when(F.col("_words") > F.col("_start"),
                     F.floor((F.col("_words") - 1 - F.col("_start")) / F.col("source_size"))).otherwise(F.lit(0))
    used = placed.withColumn("_repeat", F.explode(F.sequence(F.lit(0).cast("bigint"), repeats))) \
        .withColumn("_from", F.col("_start") + F.col("_repeat") * F.col("source_size")) \
        .withColumn("_to", F.col("_from") + F.col("size"))
    last = F.greatest(F.col("_to") - 1, "_from")
    cut = used.withColumn("_turn", F.explode(F.sequence(F.floor(F.col("_from") / SLOT), F.floor(last / SLOT))))
    begin = F.greatest("_from", F.col("_turn") * SLOT)
    end = F.least("_to", (F.col("_turn") + 1) * SLOT, F.greatest(begin, "_words"))
    return cut.join(schedule(sizes.select("_name", "_slots")), ["_name", "_turn"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "number", (begin - F.col("_from")).alias("start"),
        (end - begin).alias("length"), "slot", (begin % SLOT).alias("offset"))
