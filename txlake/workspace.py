"""Storage locations and execution helpers for jobs' intermediate and final results.

Intermediate results are written to the shared folder configured in ``spark.checkpoint.dir``, so that
they survive executor loss. Most are never deleted, so set a retention policy on that folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/txlake/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str = "step") -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives the optimiser
    accurate size statistics, so downstream joins broadcast the result exactly when it is small enough.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every column of every row by writing to the noop sink, which discards the output."""
    df.write.format("noop").mode("append").save()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse by the actions inside the block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session setting inside the block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks in one don't leave the cluster idle.

    ``at_most`` limits the number of concurrent steps. Results are returned in submission order.
    If a step fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=at_most or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class Destination:
    """A job's output folder and the SQL schema in which it registers tables."""

    folder: str
    schema: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Destination:
        """Return a new, empty destination for a run whose output is temporary."""
        return cls(new_scratch_path(spark, "run"), f"run_{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"
