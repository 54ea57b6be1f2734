"""Fault injection for save operations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from lakesounder.sources.storage import StoragePath


class SimulatedCrash(RuntimeError):
    pass


@contextmanager
def crash_at_save(number: int, after_commit: bool = False) -> Iterator[None]:
    """Raise SimulatedCrash during save `number` (1-based), immediately before or after it commits."""
    original_create = StoragePath.create_with_text
    call_counter = count(1)

    def create_with_crash(path: StoragePath, text: str) -> None:
        should_crash = next(call_counter) == number
        if after_commit or not should_crash:
            original_create(path, text)
        if should_crash:
            raise SimulatedCrash

    with patch.object(StoragePath, "create_with_text", create_with_crash):
        yield
