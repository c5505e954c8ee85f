"""Byte-pair merge rules, and which tokens they leave standing side by side."""

from __future__ import annotations

import math

from pointerflow.functions.shipping import ship_by_value
from pointerflow.llm.memo import Memo

# Pairs remembered at once; the memo is emptied when it is full.
MAX_PAIRS = 800_000


class MergeRules:
    """Merge rules ``{(left, right): rank}``: the lowest rank merges first, from the left.

    A row of tokens is the exact encoding of its text if each pair of
    neighbours is *compatible*: encoding the two tokens' text gives the two
    tokens again.  Encoders can therefore check pairs instead of replaying
    merges.  The table ``compatible[left, right]`` is filled as pairs are met;
    an empty ``left`` asks whether ``right`` can begin a text.
    """

    def __init__(self, ranks: dict[tuple[str, str], float]):
        self._ranks = ranks
        self._edges = Memo(self._replay, MAX_PAIRS)
        self.compatible = Memo(self._stays, MAX_PAIRS)

    def _replay(self, token: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What a token begins and ends with while its merges are replayed.

        Each part comes with the highest rank merged before it grows.  Both
        lists are empty if the merges don't give the token.
        """
        parts, rank_of = list(token), self._ranks.get
        ranks = [rank_of(pair, math.inf) for pair in zip(parts, parts[1:])]
        firsts, lasts = {}, {}
        while ranks and (lowest := min(ranks)) < math.inf:
            for edge, part in ((firsts, parts[0]), (lasts, parts[-1])):
                edge[part] = max(edge.get(part, lowest), lowest)
            at = ranks.index(lowest)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            # Only the pairs with the new token have changed.
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = rank_of((parts[i], parts[i + 1]), math.inf)
        if ranks:
            return [], []
        return [*firsts.items(), (token, math.inf)], [*lasts.items(), (token, math.inf)]

    def _stays(self, pair: tuple[str, str]) -> bool:
        """True if no merge ever joins the end of the left token to the beginning of the right one."""
        left, right = pair
        begins = iter(self._edges[right][0])
        ends = iter(self._edges[left][1] if left else [("", math.inf)])
        (end, end_grows), (begin, begin_grows) = next(ends, ("", None)), next(begins, ("", None))
        if end_grows is None or begin_grows is None:
            return False
        while True:
            across = self._ranks.get((end, begin), math.inf)
            # Of equal ranks, the leftmost merges first.
            if across < end_grows and across <= begin_grows:
                return False
            if end_grows <= begin_grows:
                if end_grows == math.inf:
                    return True
                end, end_grows = next(ends)
            else:
                begin, begin_grows = next(begins)


ship_by_value(__name__)
