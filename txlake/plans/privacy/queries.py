"""Entry points for PII protection."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txlake.plans.customers.records import current
from txlake.plans.privacy import masking, views
from txlake.plans.privacy.tokens import TokenizedCustomers
from txlake.sources.catalog import publish
from txlake.sources.extracts import ExtractLedger
from txlake.sources.tables import Sources
from txlake.workspace import Destination


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("crm_customers")


def generalize_customers(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 1, 1)
) -> DataFrame:
    """Return customers for data science, with age band, zone and email domain but no direct identifiers."""
    customers = current(
        _exports(spark, data_dir),
        "birth_date",
        "address",
        "email",
        "gender",
        "customer_segment",
    )
    return masking.generalize_quasi_identifiers(customers, as_of)


def protect_pii(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """Return the CRM exports with name and phone masked, and contact fields hashed using ``secret`` as the key."""
    return masking.mask_and_hash_pii(_exports(spark, data_dir), secret)


def tokenize_pii(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    runs: int = 2,
) -> DataFrame:
    """Backfill the CRM exports one period at a time, replacing emails and phone numbers with vault tokens."""
    destination = destination or Destination.scratch(spark)
    table = TokenizedCustomers(
        spark,
        destination.path("tokenized_customers/rows"),
        destination.path("token_vault"),
    )
    ledger = ExtractLedger(
        spark, destination.path("tokenized_customers/loaded_extracts")
    )
    ledger.backfill(_exports(spark, data_dir), table.load, runs)
    return table.read()


def secure_views(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Register a view of the current customers for each role, and return their union labeled by role."""
    destination, policy = (
        destination or Destination.scratch(spark),
        views.CUSTOMER_POLICY,
    )
    publish(
        current(_exports(spark, data_dir)).select(*policy.sensitivity),
        destination,
        "customers",
    )
    role_views = (
        views.register_role_view(
            spark, destination.table("customers"), role, policy
        ).select(lit(role).alias("role_name"), "*")
        for role in policy.roles
    )
    all_roles_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), role_views
    )
    return all_roles_df.select("role_name", *policy.sensitivity)
