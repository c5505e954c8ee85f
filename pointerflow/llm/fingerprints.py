"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

A shingle is a run of five words.  Because the threshold doesn't depend on
the document, the fingerprint of joined documents is the union of theirs,
and the share of one document contained in another can be estimated however
unequal their lengths are.  Short texts have few hashes below the threshold
and keep their smallest ones beyond it, so a fingerprint knows all hashes of
its text up to a limit of its own.  Two fingerprints are compared below the
smaller limit.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hashes are written with so many bits.
HASH_BITS = 40
# One in four shingles is kept.
THRESHOLD = (1 << HASH_BITS) // 4
# A text with fewer hashes below the threshold keeps so many of its smallest.
LEAST_KEPT = 64


def with_words(documents: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the words of a text: what stands between white space."""
    trimmed = F.btrim(F.col(text), F.lit(" \t\n\r\f\x0b"))
    return documents.withColumn(out, F.when(trimmed != "", F.split(trimmed, r"\s+")))


def with_sketch(documents: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the sorted shingle hashes (``array<bigint>``) kept of each whole text.

    A text with fewer than five words is one shingle.  One with fewer than
    ``LEAST_KEPT`` different shingles keeps them all.  A text that is null
    or has no words has an empty sketch.
    """
    words = F.col("_words")
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
    hashes = F.transform(starts, lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2), F.get(words, i + 3), F.get(words, i + 4),
    ).bitwiseAND(F.lit((1 << HASH_BITS) - 1)))
    low = F.array_distinct(F.filter(F.col("_hashes"), lambda h: h < F.lit(THRESHOLD)))
    smallest = F.slice(F.array_sort(F.array_distinct("_hashes")), 1, LEAST_KEPT)
    return with_words(documents, text, "_words").withColumn("_hashes", hashes).withColumn("_low", low) \
        .withColumn(out, F.when(F.col("_hashes").isNull(), F.array().cast("array<bigint>"))
                    .when(F.size("_low") >= LEAST_KEPT, F.array_sort("_low"))
                    .otherwise(smallest)).drop("_words", "_hashes", "_low")


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in ascending order."""
    digits = HASH_BITS // 4
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), digits, "0")), "")


def known_below(sketch: Column) -> Column:
    """The limit below which a sketch has every hash of its text."""
    return F.when(F.size(sketch) < LEAST_KEPT, F.lit(1 << HASH_BITS)) \
        .otherwise(F.greatest(F.lit(THRESHOLD), F.element_at(sketch, -1) + 1))


def _below(sketch: Column, limit: Column) -> Column:
    return F.filter(sketch, lambda h: h < limit)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two documents have in common, of all they have; 1 if both have none."""
    limit = F.least(known_below(a), known_below(b))
    union = F.size(_below(F.array_union(a, b), limit))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(_below(F.array_intersect(a, b), limit)) / union)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too.

    It is 1 if ``part`` has none, and null if ``part`` is so short that none
    of its hashes lies where those of ``whole`` are known.
    """
    limit = F.least(known_below(part), known_below(whole))
    compared = F.size(_below(part, limit))
    return F.when(F.size(part) == 0, F.lit(1.0)) \
        .when(compared > 0, F.size(_below(F.array_intersect(part, whole), limit)) / compared)


def with_next(documents: DataFrame, key: str, columns: list[str], groups: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; the smallest is followed by the largest.

    ``key`` must be unique and not null.  Rows are cut into about
    ``groups`` ranges of equal size by percentiles of the key, which alone
    reach the driver.  Each range's largest row, whose key is one of these,
    is what follows the range above it.
    """
    shares = F.lit([i / groups for i in range(1, groups)] + [1.0]).cast("array<double>")
    found = documents.agg(F.percentile_approx(key, shares, F.lit(100 * groups)).alias("p"), F.max(key).alias("m")).first()
    if found["m"] is None:
        return documents.select("*", *[F.col(c).alias("next_" + c) for c in columns])
    largest = sorted({*found["p"], found["m"]})
    # The ranges are searched in two steps, so that a row is compared with few of them.
    step = max(1, int(len(largest) ** 0.5))
    blocks = F.lit([largest[i:i + step] for i in range(0, len(largest), step)])
    block = F.size(F.filter(F.lit([b for b in largest[step - 1::step]]), lambda bound: bound < F.col(key)))
    within = F.size(F.filter(F.get(blocks, F.col("_block")), lambda bound: bound < F.col(key)))
    ranged = documents.withColumn("_block", block).withColumn("_range", F.col("_block") * step + within).drop("_block")

    edges = ranged.where(F.col(key).isin(largest)).select(
        ((F.col("_range") + 1) % len(largest)).alias("_range"), F.struct(*columns).alias("_edge"))
    order = Window.partitionBy("_range").orderBy(F.col(key).desc())
    following = ranged.withColumn("_next", F.lead(F.struct(*columns)).over(order)).join(edges, "_range", "left")
    nearest = F.coalesce("_next", "_edge")
    return following.select(*documents.columns, *[nearest[c].alias("next_" + c) for c in columns])
