"""Alert records. Jobs only append them to a table; a separate notifier reads it and sends notifications."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from txlake.sources.files import exists


def write_alerts(
    findings: DataFrame,
    path: str,
    job: str,
    kind: Column | str,
    message: Column,
    once: bool = False,
) -> None:
    """Append one alert for each row of ``findings``. If ``once`` is set, skip alerts already in the table."""
    alerts = findings.select(
        lit(job).alias("job"), lit(kind).alias("kind"), message.alias("message")
    )
    if once and exists(findings.sparkSession, path):
        alerts = alerts.subtract(
            findings.sparkSession.read.schema(alerts.schema).parquet(path)
        )
    alerts.select(current_timestamp().alias("raised_at"), "*").write.mode(
        "append"
    ).parquet(path)


def write_alert(
    spark: SparkSession, path: str, job: str, kind: str, message: str
) -> None:
    """Append a single alert."""
    write_alerts(spark.range(1, numPartitions=1), path, job, kind, lit(message))


@contextmanager
def alert_on_failure(spark: SparkSession, path: str, job: str) -> Iterator[None]:
    """Write an alert if the block raises, then re-raise the exception."""
    try:
        yield
    except Exception as error:
        write_alert(spark, path, job, "run_failed", f"{type(error).__name__}: {error}")
        raise
