"""Base classes for streaming jobs, which run the streaming query and write its updates to a sink table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from txlake.sources.batches import UpsertTable
from txlake.streaming.state import state_store_defaults
from txlake.workspace import cached, force_evaluation


class StreamJob(ABC):
    """A streaming job that applies micro-batches to tables under ``folder``.

    On restart Spark restores the state and replays the unfinished batch with the same batch ID. Every table skips
    batches it already contains, which gives exactly-once semantics. The checkpoint, including the state, is stored
    in the same folder because batch IDs are only meaningful for that checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformation, which runs in update output mode."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of ``updates``. ``batch_df`` may be read more than once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or by default with ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .trigger(**trigger)
        )
        with state_store_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # The source has no files yet, so apply an empty batch to create the tables.
            self.apply(
                self.spark.createDataFrame([], self.updates(stream_df).schema), "start"
            )
            return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must happen once, even if the batch is already written.
        with cached(batch_df):
            force_evaluation(batch_df)
            self.apply(batch_df, f"batch-{batch_id}")


class UpsertJob(StreamJob):
    """A streaming job that upserts its ``updates`` by ``keys``. Writes don't need to look up existing rows."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        super().__init__(spark, folder)
        self._results = UpsertTable(spark, f"{folder}/results", keys, ["revision"])

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._results.merge(
            batch_df.withColumn("revision", lit(len(self._results.batches))),
            batch_name,
            one_per_key=True,
        )

    def read(self) -> DataFrame:
        return self._results.read().drop("revision")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if (batch_name := f"batch-{batch_id}") in self._results.batches:
            force_evaluation(batch_df)
        self.apply(batch_df, batch_name)
