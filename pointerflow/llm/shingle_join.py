"""Similarity join of texts on word shingles by parity sketches.

A text's set holds its distinct runs of five words, as 64-bit hashes.
XORing the hashes into the parts of a table gives a parity sketch: a hash in
only one of two sets changes one part, so the number of parts that differ is
at most the number of hashes that differ.  Sets of similar size are joined on
equal parts.  Small sets have more parts than hashes that may differ, larger
ones so many that ten agree on average even if the sets are only just
similar.  About one such pair in 20,000 may still be missed, as its equal
parts can all be empty or none be equal, and hardly any closer copies.  A second sketch of
single bits, whose Hamming distance bounds the difference in the same way,
rejects nearly all pairs that only share a passage; the rest are verified on
their whole texts.

Groups of equal sets are joined once.  Of the many sets that may share one
part, each is first compared with the smallest and with its neighbour.  Where
that leaves several groups unconnected, the bit sketches tell which sets may
be similar to one of another group, and only these are compared on their
texts, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pointerflow.functions.shipping import per_process, ship_by_value
from pointerflow.llm.components import components
from pointerflow.llm.memo import Memo
from pointerflow.sources.shared import keep

SHINGLE_WORDS = 5
# Similar: shingles in common are at least 75 of 100 shingles of both.
COMMON, OF_ALL = 75, 100
# Parts in which two sets that are just similar agree on average, unless fewer make sure that one does.
AGREEING = 10
# Parts of the smallest sets.
LEAST_PARTS = 16
# Sets that share a part are all compared with each other up to this number.
SMALL_GROUP = 16
# Shingles of all texts in a block, so that two blocks fit in a task however long the texts are.
BLOCK = 2_000_000
# Documents described at a time, so that long texts don't add up in memory.
SLICE = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def word_hash(word: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a whole text; none if it is null or has no words."""
    hashes = per_process("word hashes", lambda: Memo(word_hash, limit=100_000))
    words = (text or "").encode("utf-8", "replace").lower().split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return found
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mix(joined + found[i:len(words) - width + 1 + i])
    return np.unique(joined)


def digest(hashes: np.ndarray) -> int:
    """One hash of a whole set."""
    mixed = mix(hashes)
    return int(mix(mix(np.array([mixed.sum(dtype=np.uint64)])) + np.bitwise_xor.reduce(mixed)).view(np.int64)[0])


def bit_sketch(hashes: np.ndarray) -> bytes:
    """Between 1.5 and 3 parity bits for each hash; the number of bits is a power of two, 64 at least."""
    bits = 1 << max(6, (3 * len(hashes) // 2).bit_length())
    at = (mix(hashes) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    """False if the Hamming distance of two bit sketches rules out that their sets are similar."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) != len(y):
        # Half as many bits: those that fall together are XORed.
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum()) <= most_different(size_a + size_b)


def most_different(total: int) -> int:
    """Most hashes in only one of two similar sets whose sizes add up to ``total``."""
    return (OF_ALL - COMMON) * total // (OF_ALL + COMMON)


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """True if two sets have enough of their hashes in common."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return OF_ALL * common >= COMMON * (len(a) + len(b) - common)


@cache
def parts_of(band: int) -> int:
    """Parts of the sets that are joined with smaller ones of ``band``, those whose size has so many bits."""
    smaller = (1 << band) - 1
    differ = most_different(smaller + smaller * OF_ALL // COMMON)
    return next(parts for parts in count(LEAST_PARTS) if parts > differ or parts * (1 - 1 / parts) ** differ >= AGREEING)


def part_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys that two similar but different sets have in common: band of sizes, part and its parity.

    A pair belongs to the band of its smaller set, so a set has keys for its
    own band and for that of the smallest set that may be similar to it.
    """
    size, keys = len(hashes), []
    if size < OF_ALL // COMMON + 2:
        return np.array([], np.int64)  # so small a set is similar to equal ones only
    mixed = mix(hashes)
    for band in {size.bit_length(), ((size * COMMON + OF_ALL - 1) // OF_ALL).bit_length()}:
        part = (mixed >> np.uint64(40)) % np.uint64(parts_of(band))
        order = np.argsort(part)
        part = part[order]
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        parity = np.bitwise_xor.reduceat(mixed[order], starts)
        keys.append(mix(parity + part[starts] * np.uint64(64) + np.uint64(band)))
    return np.concatenate(keys).view(np.int64)


def describe_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, size, digest, sketch, keys`` of the shingle set of each whole text."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, SLICE) for batch in batches for at in range(0, len(batch), SLICE))
        for batch in slices:
            sets = [shingles(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([digest(s) for s in sets], pa.int64()),
                pa.array([bit_sketch(s) for s in sets], pa.binary()),
                pa.array([part_keys(s) for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "size", "digest", "sketch", "keys"])

    return documents.select("doc_id", "text").mapInArrow(
        described, "doc_id bigint, size bigint, digest bigint, sketch binary, keys array<bigint>")


def pairs_by_key(members: DataFrame) -> DataFrame:
    """Pairs to compare, ``a, b``, from ``members`` (key, id); and, with ``b`` null, members of large groups.

    Rows come sorted by key, so a task holds one group at a time.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            first, second, large = [], [], [np.array([], np.int64)]
            for size in np.unique(sizes[(sizes > 1) & (sizes <= SMALL_GROUP)]):
                group = ids[starts[sizes == size][:, None] + np.arange(size)]
                i, j = np.triu_indices(size, 1)
                first.append(group[:, i].ravel())
                second.append(group[:, j].ravel())
            for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
                group = ids[start:start + size]
                first += [np.full(size - 1, group[0]), group[:-1]]
                second += [group[1:], group[1:]]
                large.append(np.arange(start, start + size))
            kept = np.concatenate(large)
            pairs = np.stack([np.concatenate(x) if x else np.array([], np.int64) for x in (first, second)])
            pairs = np.unique(pairs, axis=1)
            return pa.RecordBatch.from_arrays([
                pa.array(np.r_[pairs[0], ids[kept]]),
                pa.array([*pairs[1].tolist(), *[None] * len(kept)], pa.int64()),
                pa.array([*[None] * pairs.shape[1], *keys[kept].tolist()], pa.int64()),
            ], ["a", "b", "key"])

        open_keys, open_ids = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.r_[open_keys, np.asarray(batch.column("key"))]
            ids = np.r_[open_ids, np.asarray(batch.column("id"))]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                yield rows(keys[:whole], ids[:whole])
            open_keys, open_ids = keys[whole:], ids[whole:]
        if len(open_keys):
            yield rows(open_keys, open_ids)

    dealt = members.repartition("key").sortWithinPartitions("key", "id")
    return dealt.mapInArrow(paired, "a bigint, b bigint, key bigint")


def similar_sketches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose bit sketches don't rule out that they are similar."""
    sides = [sets.select(F.col("id").alias(side), F.col("size").alias("size_" + side),
                         F.col("sketch").alias("sketch_" + side)) for side in ("a", "b")]

    def possible(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (a, b, size_a, size_b)))
        return pa.array([may_be_similar(*row) for row in rows], pa.bool_())

    check = F.arrow_udf(possible, "boolean")
    return pairs.join(sides[0], "a").join(sides[1], "b") \
        .where(F.col("size_a") * OF_ALL >= F.col("size_b") * COMMON) \
        .where(F.col("size_b") * OF_ALL >= F.col("size_a") * COMMON) \
        .where(check("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are similar."""

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found, last, left = [], None, None
        for text_a, text_b in zip(a, b):
            text_a = text_a.as_py()
            if text_a != last or left is None:
                last, left = text_a, shingles(text_a)
            found.append(are_similar(left, shingles(text_b.as_py())))
        return pa.array(found, pa.bool_())

    texts = [documents.select(F.col("doc_id").alias(side), F.col("text").alias("text_" + side)) for side in ("a", "b")]
    return pairs.join(texts[1], "b").join(texts[0], "a") \
        .where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b")


def folded(sketches: list[np.ndarray]) -> np.ndarray:
    """Bit sketches (64-bit words) as rows of equal length: those that are longer are folded."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])


def later_candidates(sizes: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, in ascending order of size, the later ones that it may be similar to."""
    for at in range(len(sizes) - 1):
        end = np.searchsorted(sizes, sizes[at] * OF_ALL // COMMON, "right")
        distance = np.bitwise_count(sketches[at + 1:end] ^ sketches[at]).sum(axis=1)
        yield at, at + 1 + np.flatnonzero(distance <= most_different(sizes[at + 1:end] + sizes[at]))


def possible_links(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs ``a, b`` from different components that may be similar by their bit sketches.

    Of the sets that such pairs connect in some way, only as many pairs are
    returned as it takes to connect them.
    """
    group = group.sort_values("size", ignore_index=True)
    sketches = folded([np.frombuffer(s, np.uint64) for s in group["sketch"]])
    ids, parts, links = group["id"].to_numpy(), group["component_id"].to_numpy(), []
    joined = np.arange(len(group))
    for at, others in later_candidates(group["size"].to_numpy(), sketches):
        for other in others[(parts[others] != parts[at]) & (joined[others] != joined[at])]:
            if joined[at] != joined[other]:
                links.append((ids[at], ids[other]))
                joined[joined == joined[other]] = joined[at]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_across(group: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` that join different components of two blocks of texts, one for each two that meet."""
    sets = [shingles(text) for text in group["text"]]
    group = group.assign(place=range(len(sets))).sort_values("size", ignore_index=True)
    sets = [sets[i] for i in group["place"]]
    sketches = folded([np.frombuffer(bit_sketch(s), np.uint64) for s in sets])
    ids, parts, links = group["id"].to_numpy(), group["component_id"].to_numpy().copy(), []
    for at, others in later_candidates(group["size"].to_numpy(), sketches):
        for other in others:
            if parts[at] != parts[other] and are_similar(sets[at], sets[other]):
                links.append((ids[at], ids[other]))
                parts[parts == parts[other]] = parts[at]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def in_pairs_of_blocks(members: DataFrame, described: DataFrame) -> GroupedData:
    """``members`` (key, id, size, component_id) of groups with several components, with columns of ``described``.

    A group is cut into blocks, and each block meets itself and every other
    one once, so a group of any size is spread over many tasks.
    """
    mixed = members.groupBy("key").agg(
        F.sum("size").alias("n"), F.min("component_id").alias("low"), F.max("component_id").alias("high"),
    ).where("low <> high").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    cut = members.join(mixed, "key").join(described, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    spread = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return spread.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}) \
        .drop("block", "other", "blocks").groupBy("key", "i", "j")


def across_groups(members: DataFrame, known: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between different components among the ``members`` (id, keys) of large groups.

    ``known`` has the ``size`` and ``component_id`` of every set.  Sets often
    share many parts.  Those that may be linked are therefore grouped anew,
    each in one group only, before their texts are compared.
    """
    located = members.join(known, "id").withColumn("key", F.explode("keys")).drop("keys")
    possible = keep(in_pairs_of_blocks(located, sets.select("id", "sketch")).applyInPandas(
        possible_links, "a bigint, b bigint").distinct())
    near = components(possible).withColumnRenamed("component_id", "key").join(known, "id")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    return in_pairs_of_blocks(near, texts).applyInPandas(link_across, "a bigint, b bigint").distinct()


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over pairs
    of similar texts. A text that is null or has no words is similar to none.
    """
    described = keep(describe_sets(documents))
    filled = described.where("size > 0")
    # Equal sets are similar; the first of them stands for all.
    copies = keep(filled.groupBy("size", "digest").agg(F.min("doc_id").alias("id")))
    sets = filled.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi") \
        .withColumnRenamed("doc_id", "id")

    candidates = keep(pairs_by_key(sets.select(F.explode("keys").alias("key"), "id")))
    pairs = keep(similar_sketches(candidates.where("b is not null").select("a", "b").distinct(), sets))
    links = keep(verified(pairs, documents))
    found = components(links)

    known = keep(sets.select("id", "size").join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")))
    # A set has no more keys than parts, so they fit in a row.
    large = candidates.where("b is null").groupBy(F.col("a").alias("id")).agg(F.collect_list("key").alias("keys"))
    further = keep(across_groups(large, known, sets, documents))
    if not further.isEmpty():
        found = components(found.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(further))

    whole = copies.join(found, "id", "left").select("size", "digest", F.coalesce("component_id", "id").alias("found"))
    return described.select("doc_id", "size", "digest").join(whole, ["size", "digest"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("found", "doc_id").alias("component_id"))


ship_by_value(__name__)
