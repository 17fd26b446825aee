"""Give memory back to the system when a worker has finished its part.

Spark keeps Python workers for later stages.  Freed memory stays with the process, so after a
few stages idle workers can hold more of an executor's memory than the running ones.
"""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa


def release() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def releasing(function: Callable) -> Callable:
    """The same function of batches, of a group or of two groups, giving memory back each time it has ended."""

    def of_batches(batches: Iterator) -> Iterator:
        yield from function(batches)
        release()

    def of_group(group):
        out = function(group)
        release()
        return out

    def of_groups(left, right):
        out = function(left, right)
        release()
        return out

    if inspect.isgeneratorfunction(function):
        return of_batches
    return of_group if function.__code__.co_argcount == 1 else of_groups
