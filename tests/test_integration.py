from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from txlake.errors import ReconciliationError
from txlake.plans.integration import canonical, queries
from txlake.sources.tables import Sources


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.silver_transactions, "silver_transactions"),
        (queries.source_reconciliation, "source_reconciliation"),
        (queries.map_codes, "mapped_codes"),
        (queries.unexpected_statuses, "unexpected_statuses"),
        (queries.broken_references, "broken_references"),
        (queries.mapping_conflicts, "mapping_conflicts"),
        (queries.normalize_timezones, "utc_times"),
        (queries.convert_currency, "converted_amounts"),
        (queries.deduplicate_latest, "latest_versions"),
        (queries.double_entries, "double_entries"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


def test_silver_without_broadcast_joins(spark, odd_tables, as_if_large):
    assert_matches_sql(
        canonical.silver(Sources(spark, odd_tables)), odd_tables, "silver_transactions"
    )


def test_double_entries_chain_across_slice_boundaries(spark, odd_tables, as_if_large):
    assert_matches_sql(
        queries.double_entries(spark, odd_tables), odd_tables, "double_entries"
    )


def test_unused_lookup_joins_are_pruned_from_plan(spark, tables):
    plan = get_physical_plan(canonical.silver(Sources(spark, tables)).select("status"))
    assert (
        "source_status" in plan
        and "source_customer_id:bigint" not in plan
        and "NestedLoop" not in plan
    )


def test_missing_or_duplicated_transactions_fail_reconciliation(spark, odd_tables):
    transactions = canonical.Transactions.read(Sources(spark, odd_tables))
    current_df = transactions.current()
    missing_and_duplicate_df = current_df.where("source_transaction_id != 77").union(
        current_df.where("source_transaction_id = 78")
    )
    with pytest.raises(ReconciliationError, match="lost, multiplied"):
        transactions.check_each_once(missing_and_duplicate_df)
    missing_row_df = current_df.where("source_transaction_id != 77").selectExpr(
        "*", "source_amount AS amount", "1 AS global_customer_id"
    )
    with pytest.raises(ReconciliationError, match="Silver rows per source"):
        transactions.reconcile(missing_row_df)


def test_lineage_matches_reference_sql_and_is_published(
    spark, odd_tables, into, as_if_large
):
    queries.transaction_lineage(spark, odd_tables, into)
    assert_matches_sql(
        spark.table(into.table("transaction_lineage")),
        odd_tables,
        "transaction_lineage",
    )
