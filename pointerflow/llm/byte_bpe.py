"""Exact byte-level BPE encoding by backtracking, and decoding by an offset table.

An Aho-Corasick automaton finds the longest token that starts at every byte
of a word.  The encoder takes the longest token that is compatible with the
one before it (see :mod:`pointerflow.llm.merges`), shortens it where the
pair isn't, and steps back where no token fits.  Each byte offset is given
up at most once, so the time is linear in the length of the word.

The decoder keeps the bytes of all tokens in one buffer with their offsets,
and gathers a whole text by index arithmetic.
"""

from __future__ import annotations

import json
import re
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pointerflow.functions.shipping import per_process, ship_by_value
from pointerflow.llm.memo import Memo
from pointerflow.llm.merges import MergeRules

# How the vocabulary splits text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word always starts at a blank before visible text, so texts can be cut there.
WORD_START = re.compile(r" (?=\S)")


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteCodec:
    """Encoder and decoder of one vocabulary. Byte strings are held as Latin-1 text."""

    def __init__(self, ids: dict[str, int], ranks: dict[tuple[str, str], float], special: dict[str, int]):
        import ahocorasick
        import regex

        self._id_bytes = {token: np.array([i], np.int32).tobytes() for token, i in (ids | special).items()}
        self._compatible = MergeRules(ranks).compatible
        # The longest other token that each token begins with.
        self._shorter = {
            token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), "") for token in ids
        }
        self._automaton = ahocorasick.Automaton()
        for token in ids:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._word = regex.compile(WORDS)
        self._specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._words = Memo(self._encode_word)
        self._parts = Memo(self._encode_part)

        texts = {i: token.encode("latin-1") for token, i in ids.items()}
        texts |= {i: name.encode("utf-8") for name, i in special.items()}
        tokens = [texts.get(i, b"") for i in range(max(texts, default=-1) + 1)]
        self._buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one word, given as Latin-1 text of its bytes."""
        longest, compatible = self._automaton.iter_long, self._compatible
        tokens = [token for _, token in longest(word)]
        pairs = zip(["", *tokens], tokens)
        fitting = len(list(takewhile(compatible.__getitem__, pairs)))
        if fitting == len(tokens):
            return tokens
        # Go on from the first token that doesn't fit the one before it.
        token = tokens[fitting]
        del tokens[fitting:]
        at, given_up = sum(map(len, tokens)), set()
        last = tokens[-1] if tokens else ""
        while at < len(word):
            while token and (at + len(token) in given_up or not compatible[last, token]):
                token = self._shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                last, token = token, next(longest(word, at))[1] if at < len(word) else ""
            elif tokens:
                given_up.add(at)
                token = tokens.pop()
                at -= len(token)
                last, token = tokens[-1] if tokens else "", self._shorter[token]
            else:
                raise ValueError(f"the vocabulary can't spell {word!r}")
        return tokens

    def _encode_word(self, word: str) -> bytes:
        tokens = self.encode_word(word if word.isascii() else word.encode("utf-8", "replace").decode("latin-1"))
        return b"".join(map(self._id_bytes.__getitem__, tokens))

    def _encode_part(self, part: str) -> bytes:
        """Ids, as 32-bit integers, of a piece of text that starts and ends with a word."""
        # Most new parts are one word, alone or before a full stop or comma.
        word = part.rstrip(".,")
        if word.lstrip(" ").isalpha() and max(word) <= "\u00ff":
            end = part[len(word):]
            return self._words[word] + self._words[end] if end else self._words[word]
        return b"".join(map(self._words.__getitem__, self._word.findall(part)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text. The names of special tokens in it become these tokens."""
        found = []
        for i, segment in enumerate(self._specials.split(text) if self._specials else [text]):
            if i % 2:
                found.append(self._id_bytes[segment])
            elif segment:
                first, *rest = WORD_START.split(segment)
                found.append(self._parts[first])
                found.extend(map(self._parts.__getitem__, [" " + part for part in rest]))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self._buffer[at].tobytes().decode("utf-8", "replace")


def load_codec(path: str) -> ByteCodec:
    """The codec of a byte-level BPE file in the tokenizers library's JSON format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = byte_of_symbol()

    def raw(token: str) -> str:
        return "".join(chr(byte_of[symbol]) for symbol in token)

    pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return ByteCodec(
        {raw(token): i for token, i in spec["model"]["vocab"].items() if token not in special},
        {(raw(left), raw(right)): rank for rank, (left, right) in enumerate(pairs)},
        special,
    )


def encode(text: Column, vocabulary_path: str) -> Column:
    """Token ids (``array<int>``) of each whole text; a null text counts as empty.

    ``vocabulary_path`` must be readable on the executors.
    """

    def ids(texts: pa.Array) -> pa.Array:
        codec = per_process(("byte bpe", vocabulary_path), lambda: load_codec(vocabulary_path))
        rows = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        values = np.concatenate(rows) if rows else np.array([], np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Text of each array of token ids; null ids give an empty text."""

    def texts(rows: pa.Array) -> pa.Array:
        codec = per_process(("byte bpe", vocabulary_path), lambda: load_codec(vocabulary_path))
        values = (np.asarray(r.values, np.int64) if r.is_valid else np.array([], np.int64) for r in rows)
        return pa.array([codec.decode(v) for v in values], pa.string())

    return F.arrow_udf(texts, "string")(ids)


ship_by_value(__name__)
