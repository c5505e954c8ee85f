"""A bounded memo of values computed per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pointerflow.functions.shipping import ship_by_value


class Memo(dict):
    """Values of ``make`` by key, emptied whenever it holds ``limit`` keys.

    Most words of a corpus come from a small vocabulary, so their values
    are looked up.  Emptying bounds the memory and never changes a value.
    Keys over ``longest`` characters are rarely met again and aren't kept.
    """

    def __init__(self, make: Callable[[Any], Any], limit: int = 600_000, longest: int = 64):
        super().__init__()
        self._make, self._limit, self._longest = make, limit, longest

    def __missing__(self, key: Any) -> Any:
        value = self._make(key)
        if len(key) <= self._longest:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


ship_by_value("pointerflow.functions.shipping", __name__)
