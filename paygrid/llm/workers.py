"""Memory of the Python workers that Spark reuses from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Hand memory that is no longer used back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def in_slices(batches: Batches, rows: int) -> Batches:
    """The same rows in batches of at most ``rows``, so that what is made of a
    batch stays small however large Spark's own batches are."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def returns_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Let a ``mapInArrow`` function give its memory back when a task ends.

    A worker lives on after its task, and its allocators keep what they once
    held.  In a chain of operators the leftovers of each would add up beside
    the memory that the next one needs.
    """
    @wraps(run)
    def tidy(batches: Batches) -> Batches:
        yield from run(batches)
        release_memory()

    return tidy
