"""Identify the inputs that cause a job to fail, using two-stage group testing (Dorfman 1943)."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import partial
from itertools import batched
from math import isqrt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from txlake.workspace import run_in_parallel

SPARK_ERRORS = (PySparkException, Py4JJavaError)
CONCURRENT_ATTEMPTS = 8


def summarize_error(error: Exception) -> str:
    """Return the Spark error class and message without the stack trace, falling back to the first line."""
    message = str(error).strip()
    error_class_match = re.search(r"\[[A-Z_.]+\] .*", message)
    return error_class_match[0] if error_class_match else message.partition("\n")[0]


def isolate_failures[Unit: Hashable, Result](
    spark: SparkSession,
    units: Sequence[Unit],
    process_batch: Callable[[Sequence[Unit]], Result],
) -> tuple[list[Result], dict[Unit, str]]:
    """Run ``process_batch`` over all units and return the successful results and an error summary per failed unit.

    Units are processed in batches of about ``sqrt(len(units))``, and those in a failed batch are retried individually.
    Regardless of how many fail, each unit is attempted at most twice and is only reported if it fails on its own.
    """
    results, errors_by_unit = [], {}

    def try_batch(batch: Sequence[Unit]) -> Sequence[Unit]:
        try:
            results.append(process_batch(batch))
        except SPARK_ERRORS as error:
            if len(batch) > 1:
                return batch
            errors_by_unit[batch[0]] = summarize_error(error)
        return ()

    def run_batches(batches: Iterable[Sequence[Unit]]) -> list[Sequence[Unit]]:
        return run_in_parallel(
            spark,
            *(partial(try_batch, batch) for batch in batches),
            at_most=CONCURRENT_ATTEMPTS,
        )

    run_batches(
        [unit]
        for retry_units in run_batches(batched(units, isqrt(len(units)) or 1))
        for unit in retry_units
    )
    return results, errors_by_unit
