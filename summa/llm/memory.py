"""Giving memory back between batches."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system.

    Python workers stay alive between tasks and share an executor's memory
    with Spark itself, so what a batch no longer needs should not stay theirs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
