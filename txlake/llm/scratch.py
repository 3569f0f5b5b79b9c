"""Intermediate tables in shared storage, for jobs whose working data is as large as their input."""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from txlake.operators.skew import HotKeys, lookup_join, task_count
from txlake.workspace import new_scratch_path, session_setting


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each write in the ``with`` block as soon as that write completes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared storage, where it survives executor loss, and read it back."""
    return _write(df, new_scratch_path(df.sparkSession, label))


class ScratchSpace:
    """A temporary directory in shared storage for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def new_path(self) -> str:
        self._tables += 1
        return f"{self._folder}/{self._tables}"

    def store(self, df: DataFrame) -> DataFrame:
        return _write(df, self.new_path())

    def remove(self) -> None:
        """Recursively delete the directory owned by this scratch space."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def compute_bucket_count(
    spark: SparkSession, num_items: int, least: int, most: int
) -> int:
    """Return enough buckets for at most ``most`` items each, raised to one per task while each still has ``least``."""
    return max(ceil(num_items / most), min(task_count(spark), num_items // least), 1)


def join_on_doc_id(df: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, which has no hot keys. ``other`` is broadcast only if it is small."""
    return lookup_join(df, other, ["doc_id"], how, hot=HotKeys(("doc_id",)))
