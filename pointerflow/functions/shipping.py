"""Run the library's Python code on executors that have no copy of it."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    """Pickle the named (already imported) modules by value in UDF closures."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _kept() -> dict[str, Any]:
    return sys.modules.setdefault("_pointerflow_kept", types.ModuleType("_pointerflow_kept")).__dict__


def release() -> None:
    """Drop what :func:`per_process` keeps from an earlier step, in a step that keeps nothing itself."""
    for name in ("key", "value"):
        _kept().pop(name, None)


def per_process(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, called once per Python process and ``key`` as long as no other key is asked for.

    Shipped code arrives anew with every task, so its own globals don't
    outlive the task.  Costly values (a loaded vocabulary, a memo of known
    words) are kept in a module of their own, which the reused worker
    process keeps between tasks.  Only the last value is kept, so that the
    steps of a long job don't add up in memory.
    """
    kept = _kept()
    if kept.get("key") != key:
        kept.pop("value", None)
        kept["value"] = make()
        kept["key"] = key
    return kept["value"]
