"""Limit a Python worker's memory footprint to what its current task needs.

Spark reuses Python workers across jobs. The Arrow and libc allocators each retain freed memory for reuse, so a worker
would otherwise grow to the sum of their peak usage and stay there, even while only the JVM is busy.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator], Iterator]

# Values of libc's `mallopt` constants M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


def releasing_memory(task: Task) -> Task:
    """Wrap a batch iterator function to release unused memory to the OS before it starts and after it finishes."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _release_memory()
        yield from task(batches)
        _release_memory()

    return wrapper


def reuse_freed_arrays() -> None:
    """Configure this worker to retain up to 128 MB of freed array memory for reuse, to avoid zeroing new pages."""
    _call_if_present("mallopt", _MMAP_THRESHOLD, 32 << 20)
    _call_if_present("mallopt", _TRIM_THRESHOLD, 128 << 20)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    _call_if_present("malloc_trim", ctypes.c_size_t(0))


def _call_if_present(func_name: str, *args: object) -> None:
    if sys.platform == "linux" and (
        c_func := getattr(ctypes.pythonapi, func_name, None)
    ):
        c_func(*args)
