"""The source tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txlake.errors import SchemaError
from txlake.workspace import run_in_parallel

# The columns of the landing CSV, and the subset required by the daily summary.
LANDING_COLUMNS = (
    "id",
    "name",
    "company_id",
    "amount",
    "status",
    "created_at",
    "paid_at",
)
REQUIRED_LANDING_COLUMNS = ("id", "name", "company_id", "created_at")

_F2_COLUMNS = (
    "transaction_id bigint, customer_id bigint, product_id string, product_type string, amount decimal(19,4), "
    "currency string, transaction_date timestamp_ntz, transaction_status string, channel string, "
    "branch_id bigint, updated_at timestamp_ntz"
)

SCHEMAS = {
    # The parsed historical CSV feed, and its newer file drops with one unparsed file per row.
    "landing_transactions": ", ".join(f"{column} string" for column in LANDING_COLUMNS),
    "landing_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    # Source F1, the CRM: nightly exports and the raw responses of its paginated API.
    "crm_customers": (
        "customer_id bigint, name string, birth_date date, gender string, customer_segment string, email string, "
        "phone string, address string, customer_status string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, extracted_at timestamp_ntz"
    ),
    "crm_api_pages": "page_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    # Source F2, a transaction database: an initial snapshot and the subsequent CDC feed.
    "f2_transactions": _F2_COLUMNS,
    "f2_changes": f"change_seq bigint, op string, committed_at timestamp_ntz, captured_at timestamp_ntz, {_F2_COLUMNS}",
    # Source F3, another transaction database: nightly extracts with one row per version.
    "f3_transactions": (
        "transaction_id bigint, customer_id bigint, product_id string, product_type string, amount decimal(18,2), "
        "currency string, transaction_date string, transaction_status string, channel string, branch_id bigint, "
        "updated_at timestamp_ntz, extracted_at timestamp_ntz"
    ),
    # Manually maintained, append-only mappings and rates: the row with the highest ID takes precedence.
    "dim_customer_cross_reference": (
        "mapping_id bigint, source_system string, source_customer_id bigint, customer_id bigint"
    ),
    "dim_product_cross_reference": (
        "mapping_id bigint, source_system string, source_product_id string, product_id string"
    ),
    "dim_status_catalog": "mapping_id bigint, source_system string, source_status string, status string",
    "dim_channel_catalog": "mapping_id bigint, source_system string, source_channel string, channel string",
    "fx_rates": "rate_id bigint, currency string, valid_from date, rate decimal(12,6)",
}


def check_schema(table_name: str, df: DataFrame) -> None:
    """Raise ``SchemaError`` unless ``df`` has every declared column of the table with the expected type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Sources:
    """Reads source tables from a folder in which each is stored as ``<table_name>.parquet``, a file or a subfolder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read the table with its declared schema, which avoids schema inference."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def read_as_stored(self, table_name: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table_name))

    def check(self, *table_names: str) -> None:
        """Validate the files against the declared schemas. ``read`` alone would fill a missing column with nulls."""
        stored_dfs = run_in_parallel(
            self.spark,
            *(partial(self.read_as_stored, table_name) for table_name in table_names),
        )
        for table_name, df in zip(table_names, stored_dfs):
            check_schema(table_name, df)

    def stream(self, table_name: str, batch_bytes: int = 8 << 30) -> DataFrame:
        """Read the table as a file stream, in micro-batches of about ``batch_bytes``."""
        # A glob can match a single file, whereas a plain path would have to be a folder.
        pattern = f"{self.folder.rstrip('/')}/{{{table_name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[table_name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )
