"""Entry points for the gold layer.

Queries over the canonical model accept the name of a published ``silver_table``, such as the daily load's output.
If it is omitted, they build the silver layer from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.customers.identity import resolve_identities
from txlake.plans.customers.records import current, get_current_labels
from txlake.plans.integration.canonical import filter_completed, silver
from txlake.plans.marts import activity, indicators, sketches
from txlake.plans.marts.persons import publish_unified_customer_mart
from txlake.plans.marts.star import publish_star_schema
from txlake.sources.catalog import publish
from txlake.sources.tables import Sources
from txlake.workspace import Destination


def _read_completed_transactions(
    spark: SparkSession, data_dir: str, silver_table: str | None
) -> DataFrame:
    return filter_completed(silver(Sources(spark, data_dir), silver_table))


def _read_f2_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("f2_transactions")


def star_schema(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    silver_table: str | None = None,
) -> DataFrame:
    """Publish the transaction fact table and its three dimensions, and return the joined result."""
    sources = Sources(spark, data_dir)
    customers = get_current_labels(sources.read("crm_customers"), "customer_segment")
    products = sources.read("dim_product_cross_reference")
    star = publish_star_schema(
        silver(sources, silver_table),
        customers,
        products,
        destination or Destination.scratch(spark),
    )
    return star.joined().select(
        "source_system",
        "source_transaction_id",
        "customer_key",
        "product_key",
        "date_key",
        "customer_id",
        "customer_segment",
        "product_id",
        "month_start",
        "amount",
    )


def kpi_mart(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    silver_table: str | None = None,
) -> DataFrame:
    """Publish KPIs for completed transactions by month, source and channel, with subtotals."""
    kpis = indicators.monthly_kpis(
        _read_completed_transactions(spark, data_dir, silver_table)
    )
    return publish(kpis, destination or Destination.scratch(spark), "kpi_mart")


def monthly_active_people(
    spark: SparkSession, data_dir: str, silver_table: str | None = None
) -> DataFrame:
    """Return monthly completed volume per person, using identity resolution to merge duplicate CRM registrations."""
    identities = resolve_identities(
        current(Sources(spark, data_dir).read("crm_customers"), "email", "phone")
    )
    return indicators.monthly_people(
        _read_completed_transactions(spark, data_dir, silver_table), identities
    )


def unified_customer_mart(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    silver_table: str | None = None,
) -> DataFrame:
    """Publish monthly KPIs per segment for deduplicated customers, including new and cross-source customer counts."""
    exports = Sources(spark, data_dir).read("crm_customers")
    destination = destination or Destination.scratch(spark)
    return publish_unified_customer_mart(
        _read_completed_transactions(spark, data_dir, silver_table),
        exports,
        destination,
    )


def customer_overview(
    spark: SparkSession, data_dir: str, silver_table: str | None = None
) -> DataFrame:
    """Return each CRM customer's segment, status and completed transaction activity across both sources."""
    customers = get_current_labels(
        Sources(spark, data_dir).read("crm_customers"),
        "customer_segment",
        "customer_status",
    )
    return indicators.compute_customer_activity(
        _read_completed_transactions(spark, data_dir, silver_table), customers
    )


def daily_kpi_trend(
    spark: SparkSession, data_dir: str, silver_table: str | None = None
) -> DataFrame:
    """Return daily completed volume, with the rolling 7-day amount and rolling 30-day active customers."""
    return indicators.daily_trend(
        _read_completed_transactions(spark, data_dir, silver_table)
    )


def top_products(
    spark: SparkSession, data_dir: str, silver_table: str | None = None
) -> DataFrame:
    """Return the five best-selling canonical products per month and channel."""
    return indicators.best_sellers(
        _read_completed_transactions(spark, data_dir, silver_table)
    )


def branch_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each F2 branch's monthly volume, rejection rate, growth and rank."""
    return activity.branch_months(_read_f2_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for F2 customers, cohorted by month of first purchase."""
    return activity.compute_cohort_retention(_read_f2_transactions(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Publish HyperLogLog sketches of F2 customers per day and channel, and estimate monthly active customers."""
    daily_sketches = sketches.build_daily_customer_sketches(
        _read_f2_transactions(spark, data_dir)
    )
    return sketches.estimate_monthly_active_customers(
        publish(
            daily_sketches,
            destination or Destination.scratch(spark),
            "customer_sketches",
        )
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate F2 amount percentiles per product type and currency, as a basis for range validation rules."""
    return sketches.estimate_amount_percentiles(_read_f2_transactions(spark, data_dir))
