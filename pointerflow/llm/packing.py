"""Harmonic packing of tokenised documents into training sequences.

A sequence holds ``capacity`` tokens.  Documents are cut into pieces whose
lengths are ``capacity // k`` for whole numbers k, and k pieces of that
length fill a sequence.  Which pieces share a sequence depends on nothing
but their length, so workers fill sequences independently of each other:

1. pieces are dealt by length and a hash of their document, and each group
   fills as many sequences as it can;
2. what is left of the groups, fewer than k pieces each, meets in ever fewer
   groups, so no task gets more than ``MERGED_GROUPS * k`` pieces of a length;
3. what is left of the lengths, fewer than k pieces each whatever the size
   of the corpus, is packed together, largest pieces first.
"""

from __future__ import annotations

import zlib
from array import array
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointerflow.functions.shipping import per_process, ship_by_value
from pointerflow.llm.byte_bpe import byte_of_symbol
from pointerflow.llm.memo import Memo

CAPACITY = 4096
# Groups whose leftover pieces meet in one group of the next step, about.
MERGED_GROUPS = 32
PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>"
# The symbol that stands for each byte in a byte-level vocabulary.
SYMBOLS = {byte: symbol for symbol, byte in byte_of_symbol().items()}


class WordEncoder:
    """Ids (32-bit, little-endian) of the words of a text, by the tokenizers library.

    For vocabularies that lower the case and drop white space, so that a
    text's ids are those of its blank-separated parts, one after the other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merge = self._tokenizer.model.tokenize
        self._words = Memo(self._word)
        self._parts = Memo(self._part)

    def _word(self, word: str) -> bytes:
        """Ids of a word in lower-case letters, which needs neither normalising nor splitting."""
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(SYMBOLS)
        return array("i", [token.id for token in self._merge(symbols)]).tobytes()

    def _part(self, part: str) -> bytes:
        # Most new parts are known words in another case or before a full stop or comma.
        word = part.rstrip(".,")
        if word.isalpha() and max(word) <= "\u00ff":
            ids, end = self._words[word.lower()], part[len(word):]
            return ids + self._parts[end] if end else ids
        return array("i", self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        parts = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self._parts.__getitem__, parts))


def document_ids(text: Column, vocabulary_path: str, end_id: int) -> Column:
    """Token ids (``array<int>``) of each whole text, with ``end_id`` after it; null counts as empty."""

    def ids(texts: pa.Array) -> pa.Array:
        encoder = per_process(("word ids", vocabulary_path), lambda: WordEncoder(vocabulary_path))
        end = np.array([end_id], "<i4").tobytes()
        rows = [encoder.encode(t.as_py() or "") + end for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return F.arrow_udf(ids, "array<int>")(text)


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document: each time the largest ``capacity // k`` that is left."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        length = capacity // -(-capacity // rest)
        lengths.append(length)
        rest -= length
    return lengths


def cut(ids: Column, capacity: int = CAPACITY) -> Column:
    """Pieces of each document with their start, length and the CRC-32 of their ids."""

    def pieces(documents: pa.Array) -> pa.Array:
        values, at = memoryview(documents.flatten().to_numpy(zero_copy_only=False).astype("<i4")), 0
        rows, ends = [], [0]
        for tokens in documents.value_lengths().fill_null(0).to_pylist():
            start = 0
            for length in cut_lengths(tokens, capacity):
                rows.append((start, length, zlib.crc32(values[at:at + length]), tokens))
                start, at = start + length, at + length
            ends.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        found = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return F.arrow_udf(pieces, PIECES)(ids)


def _filled(pieces: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Add ``_bin``, the sequence within the group of ``keys``; null for those that fill none."""
    group = Window.partitionBy(*keys)
    per_bin = F.floor(F.lit(capacity) / F.col("length"))
    number = F.row_number().over(group.orderBy("doc_id", "start")) - 1
    return (
        pieces.withColumn("_number", number)
        .withColumn("_full", F.count(F.lit(1)).over(group))
        .withColumn("_slot", F.col("_number") % per_bin)
        .withColumn("_bin", F.when(F.col("_number") < F.col("_full") - F.col("_full") % per_bin,
                                   F.floor(F.col("_number") / per_bin)))
        .drop("_number", "_full")
    )


def pack_largest_first(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Put each piece, largest first, into the first sequence with room for it."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    used = np.zeros(len(pieces), np.int64)
    bins, offsets = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    for i, length in enumerate(pieces["length"]):
        bins[i] = np.argmax(used <= capacity - length)
        offsets[i] = used[bins[i]]
        used[bins[i]] += length
    return pieces.assign(_bin=bins, offset=offsets)


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, start, length and any other columns).

    ``groups`` is the number of groups that the pieces of one length are
    dealt to; it should grow with the corpus.  Every piece gets exactly one
    place, and the offsets of a sequence have no gaps.
    """
    columns = pieces.columns
    rest, full, groups_before = pieces, [], 0
    while True:
        dealt = rest.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
        filled = _filled(dealt, ["length", "_group"], capacity)
        full.append(filled.where(F.col("_bin").isNotNull()).withColumn("_group", F.col("_group") + groups_before))
        rest = filled.where(F.col("_bin").isNull()).select(*columns)
        groups_before += groups
        if groups == 1:
            break
        groups = -(-groups // MERGED_GROUPS)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + ", _bin bigint, offset bigint"
    last = rest.groupBy(F.lit("rest").alias("_all")).applyInPandas(lambda p: pack_largest_first(p, capacity), schema)

    # One number for each (sequence of the group, group, length); the last step has length 0 to itself.
    number = (F.col("_bin") * groups_before + F.col("_group")) * (capacity + 1) + F.col("length")
    return reduce(DataFrame.unionByName, full).select(
        *columns, number.alias("sequence_id"), (F.col("_slot") * F.col("length")).alias("offset"),
    ).unionByName(last.select(*columns, (F.col("_bin") * (capacity + 1)).alias("sequence_id"), "offset"))


ship_by_value(__name__)
