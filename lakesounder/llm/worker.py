"""Caching and memory management for Python workers, which are reused across tasks for the executor's lifetime."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext

T = TypeVar("T")

_stage_cache: dict[int | None, dict[Hashable, Any]] = {}


def get_or_create_for_stage(key: Hashable, factory: Callable[[], T]) -> T:
    """Return the value cached under ``key`` for the current stage, calling ``factory`` on a cache miss."""
    cache = _enter_stage()
    if key not in cache:
        cache[key] = factory()
    return cache[key]


@contextmanager
def tidy_memory() -> Iterator[None]:
    """Evict earlier stages' cache entries before a task, and release unused memory to the OS after it.

    NumPy and Arrow each retain freed memory, so the worker's footprint would otherwise stay at the sum of their peaks.
    """
    _enter_stage()
    try:
        yield
    finally:
        _release_free_memory()


def _enter_stage() -> dict[Hashable, Any]:
    task_context = TaskContext.get()
    stage_id = task_context and task_context.stageId()
    if stage_id not in _stage_cache:
        _stage_cache.clear()
        _release_free_memory()
    return _stage_cache.setdefault(stage_id, {})


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
