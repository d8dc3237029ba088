"""Models that Python processes hold from task to task."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

from pyspark import TaskContext

_held: dict[Hashable, tuple[int | None, Any]] = {}


def let_go() -> None:
    """Free the models that only earlier tasks used. Tasks that need much memory and no model begin with this."""
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    old = [k for k, (user, _) in _held.items() if user != task]
    for k in old:
        del _held[k]
    if old:
        gc.collect()


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """The model for `key`, built once in each Python process.

    Spark uses a process for tasks of many steps. Before another model is built, those that only
    earlier tasks used are let go, so a process never holds the models of all steps.
    """
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    if key not in _held:
        let_go()
        _held[key] = task, build()
    model = _held[key][1]
    _held[key] = task, model
    return model
