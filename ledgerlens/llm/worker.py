"""Objects that stay in a Python worker between tasks."""

from __future__ import annotations

import sys
import types

_STATE = "ledgerlens_worker_state"


def keep(name: str, build):
    """``build()`` once per Python worker, then the same object for later tasks.

    Task functions are shipped by value, so their module globals last one task
    only. Spark reuses its Python workers, and this module-like registry lives
    as long as the worker does. Use it for caches that can be rebuilt at any
    time: a lost executor loses nothing but time.
    """
    state = sys.modules.setdefault(_STATE, types.ModuleType(_STATE)).__dict__
    if name not in state:
        state[name] = build()
    return state[name]
