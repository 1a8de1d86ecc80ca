"""Reduce per-task overhead in Python workers, for jobs with many short tasks."""

from __future__ import annotations

import gc

from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_GC_FREEZE_THRESHOLD = 20_000


def freeze_gc_once() -> None:
    """Exclude existing objects from garbage collection once their count exceeds the threshold.

    A worker runs the collector after every task and spends 50 ms scanning objects created by
    imports. That is longer than a small task takes, so they are frozen when first detected.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
