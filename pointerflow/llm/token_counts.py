"""Token counts by a finite-state transducer compiled from a SentencePiece BPE model.

No token of such a model spans the start of a word, so a word start resets
the machine.  Its states are the prefixes of words; each transition reads
one character and is annotated with the change in the number of tokens.
States are compiled when a text first needs them, in a table of bounded
size.  A chunk of text, cut anywhere, is summarised by its state map: the
text up to its first word start (whose effect depends on the state before
it), the tokens of its complete words, and its last, open word.  State maps
compose associatively, so the chunks of a text are counted independently
and combined by a prefix scan.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pointerflow.functions.shipping import per_process, ship_by_value
from pointerflow.llm.memo import Memo
from pointerflow.llm.merges import MergeRules

SPACE = "▁"
# A word with the spaces before it; a line break never merges with anything.
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
CHUNK_CHARS = 1 << 16
MAX_STATES = 200_000


class StateMap(NamedTuple):
    """Effect of a chunk: text before its first word start, tokens of complete words, open last word.

    ``last`` is None if no word starts in the chunk; it is all ``head`` then.
    """

    head: str
    count: int
    last: str | None


class CountingTransducer:
    """Counts the tokens of words, reading one character per transition."""

    def __init__(self, ranks: dict[tuple[str, str], float], pieces: set[str]):
        self._rules = MergeRules(ranks)
        self._pieces = pieces
        self._longest = max(map(len, pieces), default=1)
        self._reset()
        self.words = Memo(self.count_word)

    def _reset(self) -> None:
        # State 0 is a word start. Per state: tokens so far, and the last of them.
        self._next: dict[tuple[int, str], int] = {}
        self._counts, self._lasts = [0], [""]

    def _transition(self, word: str, end: int, path: list[int]) -> tuple[int, str]:
        """Tokens of ``word[:end]`` and the last one, from the states of its prefixes.

        Exactly one token can end here and follow the encoding of what lies before it.
        """
        for start in range(max(0, end - self._longest), end):
            token = word[start:end]
            if token in self._pieces and self._rules.compatible[self._lasts[path[start]], token]:
                return self._counts[path[start]] + 1, token
        # Characters without a token are spelled in UTF-8, a token for each byte.
        return self._counts[path[end - 1]] + len(word[end - 1].encode("utf-8", "replace")), word[end - 1]

    def count_word(self, word: str) -> int:
        """Number of tokens of one word, with the spaces before it."""
        if len(self._counts) > MAX_STATES:
            self._reset()
        path, state = [0], 0
        for end, char in enumerate(word, 1):
            following = self._next.get((state, char))
            if following is None:
                count, last = self._transition(word, end, path)
                following = self._next[state, char] = len(self._counts)
                self._counts.append(count)
                self._lasts.append(last)
            state = following
            path.append(state)
        return self._counts[state]

    def state_map(self, chunk: str) -> StateMap:
        """Summary of a chunk that may begin and end inside a word."""
        words = WORD.findall(chunk)
        # The first word may continue the one before; after it, every word is new.
        if len(words) < 2:
            return StateMap(chunk, 0, None)
        return StateMap(words[0], sum(map(self.words.__getitem__, words[1:-1])), words[-1])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The state map of two neighbouring chunks."""
        if a.last is None:
            joined = self.state_map(a.head + b.head)
            if b.last is None:
                return joined
            if joined.last is None:
                return StateMap(joined.head, b.count, b.last)
            return StateMap(joined.head, joined.count + self.words[joined.last] + b.count, b.last)
        seam = WORD.findall(a.last + b.head)
        if b.last is None:
            return StateMap(a.head, a.count + sum(map(self.words.__getitem__, seam[:-1])), seam[-1])
        return StateMap(a.head, a.count + sum(map(self.words.__getitem__, seam)) + b.count, b.last)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Number of tokens of a whole text, as the model's library encodes it (no added tokens)."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= chunk_chars:
            return sum(map(self.words.__getitem__, WORD.findall(text)))
        maps = [self.state_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return whole.count + sum(self.words[word] for word in (whole.head, whole.last) if word)


def compile_transducer(model_path: str) -> CountingTransducer:
    """The transducer of a SentencePiece BPE model file with byte fallback."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
    ranks = {
        (piece[:i], piece[i:]): -score
        for piece, score in scores.items() for i in range(1, len(piece))
        if piece[:i] in scores and piece[i:] in scores
    }
    return CountingTransducer(ranks, set(scores))


def count_tokens(text: Column, model_path: str) -> Column:
    """Number of tokens of each whole text; a null text counts as empty and has none.

    ``model_path`` must be readable on the executors.
    """

    def counts(texts: pa.Array) -> pa.Array:
        transducer = per_process(("token counts", model_path), lambda: compile_transducer(model_path))
        return pa.array([transducer.count(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(counts, "bigint")(text)


ship_by_value(__name__)
