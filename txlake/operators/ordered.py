"""Skew-tolerant window functions over ordered groups that may be too large for a single task."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from txlake.operators.skew import HotKeys, find_hot_keys, join_null_safe
from txlake.workspace import materialize

_SLICE = "_slice"
_PART = "_part"
_CARRY = "_carry"
_WindowFunction = Callable[[Column, WindowSpec], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending. Each method adds one column.

    Non-skewed groups use a regular window, and all methods share a single shuffle. Hot groups are range-partitioned
    into slices, and the window is evaluated within each slice. Values that cross slice boundaries come from a
    summary with one row per slice and hot key, which is small enough to broadcast regardless of input size.

    ``order`` should be unique within a group, since tied rows can't be split across slices.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._cold, self._hot = rows, None
        hot = find_hot_keys(rows, keys) if hot is None else hot
        if hot:
            partitioned = rows.where(hot.matches()).repartitionByRange(
                hot.salts, *keys, *order
            )
            self._cold = rows.where(~hot.matches())
            # Range boundaries are sampled, so materialize the slices before two query plans depend on them.
            self._hot = materialize(
                partitioned.withColumn(_SLICE, spark_partition_id()), "hot-groups"
            )

    @property
    def rows(self) -> DataFrame:
        return (
            self._cold
            if self._hot is None
            else self._cold.unionByName(self._hot.drop(_SLICE))
        )

    def previous(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the previous row's ``columns``; null on the group's first row."""

        def lag(value: Column, window: WindowSpec) -> Column:
            return F.lag(value).over(window)

        row = struct(*columns)
        return self._add(
            name, row, lag, max_by(row, struct(*self._order)), lag, coalesce
        )

    def following(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the next row's ``columns``; null on the group's last row."""

        def lead(value: Column, window: WindowSpec) -> Column:
            return F.lead(value).over(window)

        row = struct(*columns)
        return self._add(
            name, row, lead, min_by(row, struct(*self._order)), lead, coalesce
        )

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value``, which must be non-null, up to and including the current row."""
        return self._add(
            name,
            value,
            lambda v, window: F.sum(v).over(_cumulative_frame(window)),
            F.sum(value),
            lambda v, window: F.sum(v).over(_preceding_frame(window)),
            lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        )

    def total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the whole group."""

        def sum_all(v: Column, window: WindowSpec) -> Column:
            return F.sum(v).over(_unbounded_frame(window))

        return self._add(
            name,
            value,
            sum_all,
            F.sum(value),
            sum_all,
            lambda _, group_total: group_total,
        )

    def least_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the minimum ``value`` over the preceding rows; null on the group's first row."""

        def min_preceding(v: Column, window: WindowSpec) -> Column:
            return F.min(v).over(_preceding_frame(window))

        return self._add(name, value, min_preceding, F.min(value), min_preceding, least)

    def last_known(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` up to and including the current row (forward fill)."""
        return self._add(
            name,
            value,
            lambda v, window: last(v, ignorenulls=True).over(_cumulative_frame(window)),
            max_by(value, when(value.isNotNull(), struct(*self._order))),
            lambda v, window: last(v, ignorenulls=True).over(_preceding_frame(window)),
            coalesce,
        )

    def _add(
        self,
        name: str,
        value: Column,
        within_slice: _WindowFunction,
        slice_summary: Column,
        across_slices: _WindowFunction,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        result = copy.copy(self)
        group_window = Window.partitionBy(*self._keys)
        result._cold = self._cold.withColumn(
            name, within_slice(value, group_window.orderBy(*self._order))
        )
        if self._hot is not None:
            slice_keys = [*self._keys, _SLICE]
            carries = (
                self._hot.groupBy(*slice_keys)
                .agg(slice_summary.alias(_PART))
                .select(
                    *slice_keys,
                    across_slices(col(_PART), group_window.orderBy(_SLICE)).alias(
                        _CARRY
                    ),
                )
            )
            local_value = within_slice(
                value, Window.partitionBy(*slice_keys).orderBy(*self._order)
            )
            joined = join_null_safe(
                self._hot.withColumn(name, local_value),
                broadcast(carries),
                slice_keys,
                "left",
            )
            result._hot = joined.withColumn(name, combine(col(name), col(_CARRY))).drop(
                _CARRY
            )
        return result


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_column: str, event_id: str
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event's time.

    ``states`` has one row per key and time. Both sides are unioned and sorted, and each state is forward-filled,
    which avoids a many-to-many join per key. The state columns are null if the event has a null key, a null time
    or no matching state.
    """
    value_columns = [
        column for column in states.columns if column not in (key, time_column)
    ]
    valid_states = states.dropna(subset=[key, time_column])
    timeline = events.withColumn("_is_event", lit(True)).unionByName(
        valid_states.select(
            key,
            time_column,
            struct(*value_columns).alias("_state"),
            lit(False).alias("_is_event"),
        ),
        allowMissingColumns=True,
    )
    filled = OrderedGroups(
        timeline, [key], [time_column, "_is_event", event_id]
    ).last_known("_then", col("_state"))
    return filled.rows.where("_is_event").select(*events.columns, "_then.*")
