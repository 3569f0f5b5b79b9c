"""Entry points for the streaming jobs.

Each processes the files added to its source table since the last call with the same ``destination``, and
returns the stored result. To run one continuously, build its job and call ``start`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.integration.codes import Mappings
from txlake.sources.tables import Sources
from txlake.streaming.change_events import (
    CanonicalChangeLog,
    HourlyActivity,
    PendingResolution,
    QualityAlerts,
)
from txlake.streaming.current_state import StatusTotals, TransactionReplica
from txlake.streaming.landing_summary import StreamingSummary
from txlake.workspace import Destination


def _folder(spark: SparkSession, destination: Destination | None, name: str) -> str:
    return (destination or Destination.scratch(spark)).path(name)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Incrementally update the daily summary from a stream of landing rows."""
    job = StreamingSummary(spark, _folder(spark, destination, "streamed_summary"))
    return job.catch_up(Sources(spark, data_dir).stream("landing_transactions"))


def stream_changes(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Apply F2's change feed to a replica of its transactions table."""
    sources = Sources(spark, data_dir)
    job = TransactionReplica(
        spark, _folder(spark, destination, "f2_mirror"), sources.read("f2_transactions")
    )
    return job.catch_up(sources.stream("f2_changes"))


def stream_status_totals(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Maintain daily totals per status and currency as transactions are inserted, updated and deleted."""
    sources = Sources(spark, data_dir)
    job = StatusTotals(
        spark,
        _folder(spark, destination, "status_totals"),
        sources.stream("f2_transactions"),
    )
    return job.catch_up(sources.stream("f2_changes"))


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Maintain hourly counts and totals of new transactions per channel and currency."""
    job = HourlyActivity(spark, _folder(spark, destination, "hourly_activity"))
    return job.catch_up(Sources(spark, data_dir).stream("f2_changes"))


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Maintain a table of the hours in which more than 10% of change events were invalid."""
    job = QualityAlerts(spark, _folder(spark, destination, "feed_alerts"))
    return job.catch_up(Sources(spark, data_dir).stream("f2_changes"))


def stream_code_mapping(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Append deduplicated change events, mapped to canonical codes, to the silver change log."""
    sources = Sources(spark, data_dir)
    job = CanonicalChangeLog(
        spark,
        _folder(spark, destination, "silver_changes"),
        lambda: Mappings.read(sources),
    )
    return job.catch_up(sources.stream("f2_changes"))


def stream_pending_resolution(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Track how and when pending transactions are resolved."""
    job = PendingResolution(spark, _folder(spark, destination, "pending_resolution"))
    return job.catch_up(Sources(spark, data_dir).stream("f2_changes"))
