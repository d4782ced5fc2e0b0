"""Helpers for limiting the memory footprint of Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_unused_memory() -> None:
    """Return the pages freed by Arrow and NumPy to the operating system.

    They use separate allocators, and neither reuses memory freed by the other. Spark reuses a worker across tasks, so
    its footprint would otherwise stay at the sum of both allocators' peak usage.
    """
    pa.default_memory_pool().release_unused()
    # NumPy uses the C library's allocator, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
