"""Stateful streaming operators backed by Spark's state store. Either can be followed by an aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txlake.workspace import session_setting

# Each state store entry holds the latest versions of up to 2^6 consecutive keys, to reduce Python UDF calls.
KEY_BITS_PER_ENTRY = 6

_MIN_LONG = -(1 << 63)
_DEFAULT_SETTINGS = {
    # Keep state on local disk rather than the heap, and upload only each micro-batch's changelog to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards against a watermark dropping late rows between stateful operators. No watermark is used here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@contextmanager
def state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply default state store settings to queries started in the block. Existing session values take precedence."""
    with ExitStack() as stack:
        for name, default in _DEFAULT_SETTINGS.items():
            stack.enter_context(
                session_setting(spark, name, spark.conf.get(name, None) or default)
            )
        yield


def _deduplicate_within_arrow_batches(
    df: DataFrame, keys: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Keep the last row per key in each Arrow batch, sorting by ``order_col`` first if given.

    This reduces skew from hot keys, since stateful operators do no map-side combine before their shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered_batch = batch.sort_by(order_col) if order_col else batch
            indexed_keys = pa.table(ordered_batch.select(keys)).append_column(
                "_place", [np.arange(len(ordered_batch))]
            )
            last_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "max")]
            )
            yield ordered_batch.take(last_indices["_place_max"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, no matter how late duplicates arrive. Rows with equal keys must be identical."""
    return _deduplicate_within_arrow_batches(df, list(keys)).dropDuplicates(list(keys))


def to_retract_stream(
    versions_df: DataFrame, key_col: str, order_col: str
) -> DataFrame:
    """Convert out-of-order row versions into a retract stream whose signed rows net to each key's latest version.

    ``key_col`` must hold integers. The latest version has the highest ``order_col``, with nulls ranked lowest.
    A version newer than the one in state is emitted with ``sign`` 1, and the previous one is retracted with -1.
    Stale and duplicate versions emit nothing. The output excludes ``key_col`` and ``order_col``.
    """

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = (
            {key: (rank, row) for key, rank, row in zip(*state.get)}
            if state.exists
            else {}
        )
        updates = {}
        for batch in batches:
            for key, rank, row in zip(
                *(batch[name].tolist() for name in ("key", "rank", "row"))
            ):
                if (
                    not (current := updates.get(key) or old_state.get(key))
                    or rank > current[0]
                ):
                    updates[key] = rank, row
        if updates:
            new_state = old_state | updates
            state.update((list(new_state), *map(list, zip(*new_state.values()))))
            retractions = [
                (old_state[key][1], -1) for key in updates if key in old_state
            ]
            yield pd.DataFrame(
                [*retractions, *((row, 1) for _, row in updates.values())],
                columns=["row", "sign"],
            )

    # Pass the value columns through Python as opaque JSON to preserve decimal and timestamp precision.
    value_schema = versions_df.drop(key_col, order_col).schema
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    key_and_rank = (
        coalesce(col(name).cast("long"), lit(_MIN_LONG))
        for name in (key_col, order_col)
    )
    serialized_df = versions_df.select(
        *key_and_rank, to_json(struct(*value_schema.names), json_options)
    ).toDF("key", "rank", "row")
    bucketed_df = _deduplicate_within_arrow_batches(
        serialized_df, ["key"], "rank"
    ).withColumn("entry", shiftright("key", KEY_BITS_PER_ENTRY))
    state_schema = "keys array<long>, ranks array<long>, rows array<string>"
    signed_df = bucketed_df.groupBy("entry").applyInPandasWithState(
        update_state,
        "row string, sign long",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return signed_df.select(
        inline(array(from_json("row", value_schema, json_options))), "sign"
    )
