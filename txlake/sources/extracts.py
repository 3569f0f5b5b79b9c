"""Exactly-once incremental loading that handles late-arriving rows and rows expired from the source.

New data is detected by comparing per-period source digests with stored ones, never by a watermark or a row count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
)

from txlake.functions.dates import hour_start, timestamp_ntz_literal
from txlake.operators.digests import DIGEST_COLUMNS, compute_digests
from txlake.operators.skew import join_null_safe, lookup_join
from txlake.sources.batches import BatchTable, compute_key_ranges, filter_by_keys
from txlake.workspace import cached, materialize

PERIOD_COLUMN = "_period"

BatchLoader = Callable[[DataFrame, str], None]


def batch_id(source_system: str, time_column: Column | str = "extracted_at") -> Column:
    """Build the batch ID of a source extract, such as ``F3-20220102080000``. The ID is stable across reruns."""
    time_column = col(time_column) if isinstance(time_column, str) else time_column
    return concat(
        lit(f"{source_system}-"),
        regexp_replace(time_column.cast("string"), "[^0-9]", ""),
    )


def compute_run_upper_bounds(timestamps_df: DataFrame, num_runs: int) -> list[datetime]:
    """Return upper bounds that split the time range of a single-column DataFrame into ``num_runs`` equal periods."""
    min_ts, max_ts = timestamps_df.agg(
        F.min(timestamps_df.columns[0]), F.max(timestamps_df.columns[0])
    ).first()
    if min_ts is None:
        return [datetime.min]
    return sorted(
        {
            max_ts - (max_ts - min_ts) * remaining_runs / num_runs
            for remaining_runs in range(num_runs)
        }
    )


def filter_by_hours(
    df: DataFrame, time_column: str, periods_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to the hours listed in ``PERIOD_COLUMN`` of a stored table. The scan skips unrelated files."""
    timestamp = col(time_column)
    one_hour = expr("INTERVAL 1 HOUR")
    range_filters = (
        timestamp.between(start, end + one_hour)
        for start, end in compute_key_ranges(periods_df, PERIOD_COLUMN)
    )
    pruned_df = df.where(reduce(or_, range_filters, timestamp.isNull())).withColumn(
        PERIOD_COLUMN, hour_start(time_column)
    )
    return lookup_join(
        pruned_df,
        periods_df.select(PERIOD_COLUMN),
        [PERIOD_COLUMN],
        "left_semi",
        null_safe=True,
    ).select(df.columns)


class PeriodDigestStore:
    """Stores the digests of a raw table, per batch and per hour of ``time_column``.

    An hour is complete when its source digest equals the sum of its stored digests. Only incomplete hours are compared
    row by row, and only the batches containing them are read. If no rows are missing, because the source has expired
    part of the hour, the source digest is recorded as settled so that the comparison isn't repeated.
    """

    def __init__(self, raw_table: BatchTable, path: str, time_column: str):
        self._landed, self._time = raw_table, time_column
        self._digests, self._settled = (
            BatchTable(raw_table.spark, f"{path}/{name}")
            for name in ("landed", "settled")
        )

    def record(self) -> None:
        """Compute and store digests for the landed batches that don't have any yet."""
        recorded_batches = set(self._digests.batches)
        for batch_name in [
            name for name in self._landed.batches if name not in recorded_batches
        ]:
            self._digests.append(
                self._by_hour(self._landed.read_batch(batch_name)).withColumn(
                    "batch", lit(batch_name)
                ),
                batch_name,
            )
            self._digests.compact([PERIOD_COLUMN])

    def undelivered(self, source_df: DataFrame) -> DataFrame | None:
        """Return the source rows missing from the raw table, counting duplicates, or None if none are missing."""
        if not self._landed.batches:
            return source_df
        self.record()
        changed_hours_df = materialize(
            self._changed_hours(source_df), "changed-periods"
        )
        new_hours_df = changed_hours_df.where(isnull("batches"))
        existing_hours_df = changed_hours_df.where(isnotnull("batches"))
        batch_names = [
            name
            for name, in changed_hours_df.select(explode_outer("batches"))
            .distinct()
            .collect()
        ]
        missing_dfs = (
            [filter_by_hours(source_df, self._time, new_hours_df)]
            if None in batch_names
            else []
        )
        if any(batch_names):
            stored = (
                self._landed.read_batch(name) for name in filter(None, batch_names)
            )
            stored = reduce(DataFrame.union, stored).unionByName(
                source_df.limit(0), allowMissingColumns=True
            )
            incoming_df, landed_df = (
                filter_by_hours(df, self._time, existing_hours_df)
                for df in (source_df, stored)
            )
            late_df = materialize(
                incoming_df.exceptAll(landed_df.select(source_df.columns)), "late-rows"
            )
            self._settle(
                join_null_safe(
                    existing_hours_df,
                    self._by_hour(late_df).select(PERIOD_COLUMN),
                    [PERIOD_COLUMN],
                    "left_anti",
                )
            )
            missing_dfs += [] if late_df.isEmpty() else [late_df]
        return reduce(DataFrame.union, missing_dfs) if missing_dfs else None

    def _by_hour(self, df: DataFrame) -> DataFrame:
        return compute_digests(df, hour_start(self._time).alias(PERIOD_COLUMN))

    def _changed_hours(self, source_df: DataFrame) -> DataFrame:
        """Return the source digests that match no landed or settled digest, with the ``batches`` containing each hour."""
        source_digests_df = self._by_hour(source_df)
        if self._settled.batches:
            source_digests_df = source_digests_df.subtract(self._settled.read())
        digest_sum = struct(
            *(F.sum(name).alias(name) for name in DIGEST_COLUMNS)
        ).alias("landed")
        landed_digests_df = (
            self._digests.read()
            .groupBy(PERIOD_COLUMN)
            .agg(digest_sum, collect_set("batch").alias("batches"))
        )
        joined_df = join_null_safe(
            source_digests_df, landed_digests_df, [PERIOD_COLUMN], "left"
        )
        return joined_df.where(~struct(*DIGEST_COLUMNS).eqNullSafe(col("landed"))).drop(
            "landed"
        )

    def _settle(self, hours_df: DataFrame) -> None:
        if not hours_df.isEmpty():
            self._settled.append(
                hours_df.select(PERIOD_COLUMN, *DIGEST_COLUMNS), uuid.uuid4().hex
            )
            self._settled.compact([PERIOD_COLUMN])


def parse_run_number(batch_name: str) -> int:
    """Parse the run number from a batch name generated by ``ExtractLedger``. Retries share the same run number."""
    return int(batch_name.partition("-")[0])


class ExtractLedger:
    """Tracks the extracts loaded into a table. An extract is all rows sharing a ``time_column`` value, or its hour.

    An extract and its digest are recorded only after the load succeeds. An interrupted run therefore delivers it
    again, so the loader must be idempotent, as an upsert is. Late-arriving extracts are picked up like any other,
    and an extract whose rows have changed in any way since it was recorded is reloaded in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str = "extracted_at",
        hourly: bool = False,
    ):
        self._loaded = BatchTable(spark, path)
        self._time = time_column
        self._hourly = hourly

    def read(self) -> DataFrame:
        """Return the timestamp of every loaded extract, with its ``rows`` count and ``digest`` for each load."""
        return self._loaded.read().withColumnRenamed(PERIOD_COLUMN, self._time)

    def load_pending(
        self,
        df: DataFrame,
        loader: BatchLoader,
        through: datetime | None = None,
        min_run_number: int = 1,
    ) -> bool:
        """Call ``loader`` with the rows of unrecorded extracts up to ``through`` and a new batch name.

        Returns whether the loader was called. The first run calls it even with no rows, to create the table.
        """
        if through is not None:
            df = df.where(col(self._time) <= timestamp_ntz_literal(through))
        extracts_df = compute_digests(
            df,
            (hour_start(self._time) if self._hourly else col(self._time)).alias(
                PERIOD_COLUMN
            ),
        )
        if self._loaded.batches:
            extracts_df = extracts_df.subtract(self._loaded.read())
        with cached(extracts_df) as pending_df:
            if pending_df.count() == 0 and self._loaded.batches:
                return False
            run_number = max(
                [
                    min_run_number,
                    *(
                        parse_run_number(last_batch) + 1
                        for last_batch in self._loaded.batches[-1:]
                    ),
                ]
            )
            batch_name = f"{run_number}-{uuid.uuid4().hex}"
            if self._hourly:
                loader(filter_by_hours(df, self._time, pending_df), batch_name)
            else:
                loader(
                    filter_by_keys(
                        df,
                        pending_df.withColumnRenamed(PERIOD_COLUMN, self._time),
                        [self._time],
                    ),
                    batch_name,
                )
            self._loaded.append(pending_df, batch_name)
        self._loaded.compact([PERIOD_COLUMN])
        return True

    def load_in_runs(
        self, df: DataFrame, loader: BatchLoader, split_points: Sequence[datetime]
    ) -> None:
        """Load the extracts pending before each split point, then the rest. An empty run still uses up a run number."""
        upper_bounds = [
            *(
                split_point - timedelta(microseconds=1)
                for split_point in sorted(split_points)
            ),
            None,
        ]
        for run_number, through in enumerate(upper_bounds, 1):
            self.load_pending(df, loader, through, run_number)

    def backfill(self, df: DataFrame, loader: BatchLoader, num_runs: int) -> None:
        """Backfill history in ``num_runs`` periods, oldest first, so that a failure loses at most one period of work."""
        for upper_bound in compute_run_upper_bounds(
            df.select("extracted_at"), num_runs
        ):
            self.load_pending(df, loader, upper_bound)
