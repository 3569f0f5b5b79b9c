"""Convert amounts to the home currency at the exchange rate effective on a given date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    when,
)

from txlake.functions.dates import month_index
from txlake.functions.text import normalize_code
from txlake.operators.skew import is_small, task_count

HOME_CURRENCY = "MXN"


def rate_periods(rates: DataFrame) -> DataFrame:
    """Return ``rate`` and ``rate_id`` per foreign ``_currency`` and validity period [``rate_date``, ``_until``)."""
    daily = rates.groupBy(
        normalize_code("currency").alias("_currency"),
        col("valid_from").alias("rate_date"),
    ).agg(max_by("rate", "rate_id").alias("rate"), F.max("rate_id").alias("rate_id"))
    valid_until = lead("rate_date").over(
        Window.partitionBy("_currency").orderBy("rate_date")
    )
    return daily.where(col("_currency") != HOME_CURRENCY).withColumn(
        "_until", valid_until
    )


def with_rates(df: DataFrame, rates: DataFrame, as_of_date: Column) -> DataFrame:
    """Add ``rate``, ``rate_date`` and ``rate_id`` of the latest rate for each row's ``currency`` as of ``as_of_date``.

    The range join is binned by month: each rate period is exploded into the months it overlaps, so a row is compared
    with one month's rates rather than the currency's whole history. Dates after the last rate use that rate's month.
    """
    last_month = rates.agg(F.max(month_index("valid_from"))).scalar()
    periods = (
        rate_periods(rates)
        .withColumn("_end", coalesce(month_index("_until"), last_month))
        .withColumn("_month", explode(sequence(month_index("rate_date"), col("_end"))))
        .drop("_end")
    )
    binned = df.withColumns(
        {"_day": as_of_date, "_look_in": least(month_index(as_of_date), last_month)}
    )
    join_condition = (
        (col("currency") == col("_currency"))
        & (col("_look_in") == col("_month"))
        & (col("_day") >= col("rate_date"))
        & (isnull("_until") | (col("_day") < col("_until")))
    )
    rate = when(
        col("currency") == HOME_CURRENCY, lit(1).cast("decimal(12,6)")
    ).otherwise(col("rate"))
    if is_small(rates):
        # Safe to broadcast: periods has at most one row per rate, plus one per currency and month spanned.
        joined = binned.join(broadcast(periods), join_condition, "left")
    else:
        # Most rows are in the home currency and skip the shuffle. Salt the rest, which are skewed to a few join keys.
        is_foreign = coalesce(col("currency") != HOME_CURRENCY, lit(False))
        num_salts = task_count(df.sparkSession)
        salted = binned.where(is_foreign).withColumn(
            "_salt", spark_partition_id() % num_salts
        )
        replicated_periods = periods.withColumn(
            "_copy", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        foreign_joined = salted.join(
            replicated_periods, join_condition & (col("_salt") == col("_copy")), "left"
        )
        joined = foreign_joined.unionByName(
            binned.where(~is_foreign), allowMissingColumns=True
        )
    return joined.select(*df.columns, rate.alias("rate"), "rate_date", "rate_id")


def to_home_currency(amount_col: str, precision: int) -> Column:
    """Multiply ``amount_col`` by ``rate``, rounding half away from zero to two decimals. Null on overflow."""
    return (col(amount_col) * col("rate")).try_cast(f"decimal({precision},2)")
