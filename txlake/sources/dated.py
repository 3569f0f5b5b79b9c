"""A date-partitioned table in which each batch replaces a subset of the partitions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, to_date, when
from pyspark.sql.types import DateType, StructType

from txlake.operators.skew import is_small, join_null_safe
from txlake.sources.batches import BatchTable
from txlake.sources.catalog import register_date_partitioned_view
from txlake.sources.files import get_folder_sizes, glob_paths
from txlake.sources.parquet import rebalance_for_write

PARTITION_COLUMN = "business_date"
TASK_COLUMN = "_task"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The maximum amount of data, by stored size, that one task should sort and write.
_TARGET_TASK_BYTES = 32 << 20

Dates = Collection[date | None]


def is_in_dates(date_col: Column, dates: Dates) -> Column:
    """Return whether ``date_col`` is in ``dates``, where None matches null."""
    return when(date_col.isNull(), None in dates).otherwise(
        date_col.isin([day for day in dates if day])
    )


def _assign_dates_to_tasks(
    sizes: Mapping[date | None, float], target_bytes: float
) -> Iterator[dict]:
    """Yield each date's first task ID and task count, packing tasks up to ``target_bytes``. Only larger dates are split."""
    task_id, task_bytes = 0, 0.0
    for day in sorted(sizes, key=str):
        if task_bytes and task_bytes + sizes[day] > target_bytes:
            task_id, task_bytes = task_id + 1, 0.0
        num_tasks = max(math.ceil(sizes[day] / target_bytes), 1)
        yield {PARTITION_COLUMN: day, "_first": task_id, "_tasks": num_tasks}
        task_id = task_id + num_tasks - 1
        task_bytes = task_bytes + sizes[day] / num_tasks


def repartition_by_date_and_key(
    df: DataFrame, keys: Sequence[str], sizes: Mapping[date | None, float]
) -> DataFrame:
    """Repartition so one shuffle serves both a window over date, ``keys`` and ``TASK_COLUMN``, and the write by date.

    Each date produces few files, and large dates are split by key hash. The per-date ``sizes`` in bytes determine the
    splits, which avoids the extra pass over the data that range partitioning would need.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if is_small(df) or not any(sizes.values()):
        return df.repartition(cores, PARTITION_COLUMN).withColumn(TASK_COLUMN, lit(0))
    assignments = list(
        _assign_dates_to_tasks(
            sizes, min(sum(sizes.values()) / cores, _TARGET_TASK_BYTES)
        )
    )
    schema = pa.schema(
        {PARTITION_COLUMN: pa.date32(), "_first": pa.int32(), "_tasks": pa.int32()}
    )
    lookup_df = spark.createDataFrame(pa.Table.from_pylist(assignments, schema))
    task_id = col("_first") + pmod(F.hash(*keys), "_tasks")
    assigned_df = join_null_safe(
        df, broadcast(lookup_df), [PARTITION_COLUMN], "left"
    ).select(*df.columns, task_id.alias(TASK_COLUMN))
    return assigned_df.repartitionById(
        assignments[-1]["_first"] + assignments[-1]["_tasks"], TASK_COLUMN
    )


class DatePartitionedTable:
    """A table partitioned by the date of ``time_column``.

    Replaced partitions are written to new folders, so readers never see a partial batch. A small manifest table maps
    each date to its current folder, and a batch is committed once its manifest is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_column: str, schema: StructType
    ):
        self._spark = spark
        self._path = path
        self._time = time_column
        self._schema = schema
        self._lists = BatchTable(spark, f"{path}/folders")
        self._folders: dict[date | None, str] = (
            dict(self._lists.read().collect()) if self.batches else {}
        )

    @property
    def batches(self) -> list[str]:
        return self._lists.batches

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given dates, or all dates by default. Only files in the selected partitions are listed and read."""
        folders = [
            folder
            for day, folder in self._folders.items()
            if dates is None or day in dates
        ]
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def sizes(self, dates: Dates) -> dict[date | None, int]:
        """Return the stored size in bytes of each existing partition in ``dates``."""
        partitions = {
            day: folder for day, folder in self._folders.items() if day in dates
        }
        return dict(
            zip(
                partitions,
                get_folder_sizes(self._spark, self._path, partitions.values()),
            )
        )

    def dates_of(self, df: DataFrame) -> dict[date | None, int]:
        """Return the row count for each date in ``df``."""
        return dict(df.groupBy(to_date(self._time)).count().collect())

    def restate(self, df: DataFrame, dates: Dates, batch: str) -> None:
        """Replace the partitions for ``dates`` with ``df``, unless the batch is already committed."""
        dated_df = df.select(
            *self._schema.names, to_date(self._time).alias(PARTITION_COLUMN)
        )
        self.restate_arranged(
            rebalance_for_write(dated_df, PARTITION_COLUMN), dates, batch
        )

    def restate_arranged(self, df: DataFrame, dates: Dates, batch: str) -> None:
        """Like ``restate``, for a DataFrame that already has ``business_date`` and is repartitioned by it."""
        if batch in self.batches:
            return
        batch_path = f"{self._path}/rows/{batch}-{uuid.uuid4().hex[:8]}"
        df.select(*self._schema.names, PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(batch_path)
        folders = {
            day: folder for day, folder in self._folders.items() if day not in dates
        }
        for folder in glob_paths(self._spark, f"{batch_path}/{PARTITION_COLUMN}=*"):
            day = folder.rpartition("=")[2]
            folders[
                None if day == _NULL_DATE_PARTITION else date.fromisoformat(day)
            ] = folder
        manifest = {
            PARTITION_COLUMN: pa.array(folders, pa.date32()),
            "folder": pa.array(folders.values(), pa.string()),
        }
        self._lists.replace(
            self._spark.createDataFrame(pa.table(manifest)).coalesce(1), batch
        )
        self._folders = folders

    def register(self, name: str, select_exprs: Sequence[str] = ("*",)) -> DataFrame:
        """Register the table in the SQL catalog as a view partitioned by ``business_date``."""
        schema = StructType(list(self._schema)).add(PARTITION_COLUMN, DateType())
        return register_date_partitioned_view(
            self._spark, name, f"{self._path}/rows", schema, self._folders, select_exprs
        )
