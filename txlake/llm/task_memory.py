"""Limit the off-heap memory that executors need for Python workers and Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from txlake.workspace import session_setting

BATCH_BYTES = 4 << 20

Task = Callable[[Iterator], Iterator]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at a few MB for actions in the ``with`` block. The JVM and Python each buffer several."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def release_freed_memory() -> None:
    """Return free pages to the OS from Arrow's memory pool and from the C heap used by NumPy and the tokenizers."""
    pa.default_memory_pool().release_unused()
    # Without malloc_trim, glibc only releases the pages above the last block that is still in use.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing_memory(task: Task) -> Task:
    """Wrap ``task`` to release freed memory when it finishes. Reused workers would otherwise hold it in later stages."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_freed_memory()

    return wrapper
