"""Publish stored folders to the SQL catalog. Readers see the previous table until an atomic switch to the new one."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txlake.sources.files import qualify_path
from txlake.sources.parquet import VERSION_FOLDER_PATTERN, Version
from txlake.workspace import Destination


def quote_identifier(name: str) -> str:
    """Quote each part of a dotted table or schema name for safe use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_column_definitions(schema: StructType) -> list[str]:
    return [
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    ]


def _is_registered(spark: SparkSession, table: str) -> bool:
    """Return whether the external table exists. Raise for a managed table, since dropping it would delete its files."""
    if not spark.catalog.tableExists(quote_identifier(table)):
        return False
    if spark.catalog.getTable(quote_identifier(table)).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    return True


def _recreate_table(
    spark: SparkSession,
    table: str,
    uri: str,
    schema: StructType,
    partitioned_by: str | None,
) -> None:
    database = table.rpartition(".")[0]
    name = quote_identifier(table)
    if database:
        parent_uri = VERSION_FOLDER_PATTERN.sub("", uri).rpartition("/")[0] + "/"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(database)} LOCATION {_quote_string_literal(parent_uri)}"
        )
    if _is_registered(spark, table):
        spark.sql(f"DROP TABLE {name}")
    column_ddl = ", ".join(_format_column_definitions(schema))
    partitioning = (
        f"PARTITIONED BY ({quote_identifier(partitioned_by)})" if partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({column_ddl}) USING PARQUET {partitioning} LOCATION {_quote_string_literal(uri)}"
    )


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partitioned_by: str | None = None,
) -> DataFrame:
    """Point the external ``table`` at a Parquet folder, creating it and its database if needed. No files are modified.

    ``schema`` may be a subset of the columns in the files. An existing table gets any new trailing columns and is then
    repointed with a single ``SET LOCATION``, so it stays queryable. It is dropped and recreated only if columns were
    dropped, retyped or reordered, or if a partitioned table changes location.
    """
    # The catalog would resolve a relative path against the warehouse directory, not where the files were written.
    uri = qualify_path(spark, path)
    name = quote_identifier(table)
    target_cols = _format_column_definitions(
        StructType(sorted(schema, key=lambda field: field.name == partitioned_by))
    )
    current_cols = (
        _format_column_definitions(spark.table(name).schema)
        if _is_registered(spark, table)
        else []
    )
    details = (
        {
            key: value
            for key, value, _ in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if current_cols
        else {}
    )
    was_partitioned, is_parquet = (
        "# Partition Information" in details,
        details.get("Provider", "").lower() == "parquet",
    )
    if (
        is_parquet
        and was_partitioned
        and partitioned_by
        and current_cols == target_cols
        and details["Location"] == uri
    ):
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    elif (
        is_parquet
        and not (was_partitioned or partitioned_by)
        and current_cols == target_cols[: len(current_cols)]
    ):
        if added_cols := target_cols[len(current_cols) :]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added_cols)})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_string_literal(uri)}")
    else:
        _recreate_table(spark, table, uri, schema, partitioned_by)
        if partitioned_by:
            spark.catalog.recoverPartitions(name)
    return spark.table(name).select(schema.names)


def register_date_partitioned_view(
    spark: SparkSession,
    view: str,
    path: str,
    schema: StructType,
    folders: Mapping[date | None, str],
    select_exprs: Sequence[str] = ("*",),
) -> DataFrame:
    """Publish one folder per date as a view of ``select_exprs``. The last field of ``schema`` is the partition column.

    Partitions can only be repointed one at a time, so the view alternates between two backing tables (blue-green): the
    standby table is rebuilt, and one ``ALTER VIEW`` switches all dates atomically. Partition pruning still applies.
    """
    name = quote_identifier(view)
    partition_col = schema.names[-1]
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    is_new = not spark.catalog.tableExists(name)
    view_ddl = "" if is_new else spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    standby_table = (
        f"{view}__b" if quote_identifier(f"{view}__a") in view_ddl else f"{view}__a"
    )
    _recreate_table(
        spark, standby_table, qualify_path(spark, path), schema, partition_col
    )
    values = ("NULL" if day is None else f"'{day}'" for day in folders)
    locations = map(_quote_string_literal, folders.values())
    partitions = [
        f"PARTITION ({quote_identifier(partition_col)} = {value}) LOCATION {location}"
        for value, location in zip(values, locations)
    ]
    if partitions:
        spark.sql(
            f"ALTER TABLE {quote_identifier(standby_table)} ADD {' '.join(partitions)}"
        )
    spark.sql(
        f"{'CREATE' if is_new else 'ALTER'} VIEW {name} AS SELECT {', '.join(select_exprs)} FROM {quote_identifier(standby_table)}"
    )
    return spark.table(name)


def switch_to(
    version: Version, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Commit a written version and point ``table`` at it, exposing only the given ``columns``."""
    version.accept()
    return register_table(
        version.rows.sparkSession,
        table,
        version.folder,
        version.rows.select(*columns).schema,
    )


def publish(
    df: DataFrame,
    destination: Destination,
    name: str,
    check: Callable[[DataFrame], None] = lambda written_df: None,
) -> DataFrame:
    """Write ``df`` as the next version of the destination's table ``name``, and return that table.

    ``check`` validates the written rows before the switch. After a failure at any step, SQL readers see either the old
    or the new version.
    """
    version = Version.write(df, destination.path(name))
    check(version.rows)
    return switch_to(version, destination.table(name))


def count_with_sql(spark: SparkSession, table: str) -> int:
    """Count a table's rows through SQL, which also verifies that it is registered correctly."""
    return spark.sql(f"SELECT count(*) FROM {quote_identifier(table)}").first()[0]
