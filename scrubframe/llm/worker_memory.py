"""Giving memory back at the end of a task.

Python workers outlive their tasks and serve later ones. What a task has freed still counts as theirs until
the allocators return it, so a job of many different steps would fill an executor with memory nobody uses.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def _return_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def frugal(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The same function over Arrow batches, which returns all free memory when it has ended."""

    def wrapped(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            _return_free_memory()

    return wrapped
