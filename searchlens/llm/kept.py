"""Keeping what is slow to load between the tasks of a Python worker."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

from searchlens.session import ship_by_value

ship_by_value(__name__)

T = TypeVar("T")


def kept(load: Callable[[str], T], path: str) -> T:
    """``load(path)``, once in each worker process.

    Code that is sent to workers by value arrives anew with every task, so its
    own variables cannot remember anything; a module of the process can."""
    store = sys.modules.setdefault("kept by searchlens", ModuleType("kept")).__dict__
    name = f"{load.__name__} {path}"
    if name not in store:
        store[name] = load(path)
    return store[name]
