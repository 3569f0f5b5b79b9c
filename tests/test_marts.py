from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, connect_duckdb, records, collect_tuples
from txlake.errors import ReconciliationError
from txlake.plans.marts import queries, sketches
from txlake.plans.marts.star import StarSchema
from txlake.workspace import get_shared_folder


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.kpi_mart, "monthly_kpis"),
        (queries.monthly_active_people, "monthly_people"),
        (queries.customer_overview, "customer_overview"),
        (queries.daily_kpi_trend, "daily_trend"),
        (queries.top_products, "best_sellers"),
        (queries.branch_indicators, "branch_months"),
        (queries.cohort_retention, "cohort_retention"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


def test_star_schema(spark, odd_tables, into):
    joined_df = queries.star_schema(spark, odd_tables, into)
    assert_matches_sql(
        joined_df.drop("customer_key", "product_key"), odd_tables, "star_attributes"
    )
    for dimension in ("customer", "product"):
        key_pairs = set(
            collect_tuples(joined_df.select(f"{dimension}_key", f"{dimension}_id"))
        )
        assert (
            len(key_pairs)
            == len({surrogate_key for surrogate_key, _ in key_pairs} - {None})
            == len({natural_key for _, natural_key in key_pairs})
        )

    fact_df = spark.table(into.table("fact_transaction"))
    dimensions = {
        name: spark.table(into.table(name))
        for name in ("dim_customer", "dim_product", "dim_date")
    }
    with pytest.raises(ReconciliationError, match="no dimension member"):
        StarSchema(
            fact_df,
            {**dimensions, "dim_date": dimensions["dim_date"].where("date_key > 0")},
        ).check(fact_df)
    with pytest.raises(ReconciliationError, match="Count and total"):
        StarSchema(fact_df.where("amount > 0"), dimensions).check(fact_df)


def test_approx_active_customers_are_within_tolerance(spark, tables):
    exact_rollup = connect_duckdb(tables).sql(
        """SELECT grouping(month) + grouping(code), month, code, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
                        upper(trim(channel, ' ')) AS code
                 FROM f2_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
           GROUP BY ROLLUP (month, code)"""
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(queries.approx_active_customers(spark, tables))
    }
    exact_counts = {row[:4]: row[4] for row in exact_rollup.fetchall()}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact_counts.items()
    )


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, odd_tables
):
    rows = (
        connect_duckdb(odd_tables)
        .sql(
            "SELECT upper(trim(product_type, ' ')), upper(trim(currency, ' ')), amount "
            "FROM f2_transactions WHERE amount IS NOT NULL"
        )
        .fetchall()
    )
    amounts_by_group = defaultdict(list)
    for product_type, currency, amount in sorted(rows, key=lambda row: row[2]):
        amounts_by_group[product_type, currency].append(amount)

    actual = records(queries.approx_amount_percentiles(spark, odd_tables))
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        amounts = amounts_by_group[row["product_type"], row["currency"]]
        assert (row["transactions"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.PERCENTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.002 * len(amounts) + 1
                for rank in ranks
            )


def test_unified_customer_mart_matches_reference_sql_and_writes_no_pii(
    spark, odd_tables, into
):
    files_before = set(Path(get_shared_folder(spark)).rglob("*.parquet"))
    queries.unified_customer_mart(spark, odd_tables, into)
    assert_matches_sql(
        spark.table(into.table("unified_customer_mart")),
        odd_tables,
        "person_indicators",
    )
    written_tables = [
        pq.read_table(file)
        for file in set(Path(get_shared_folder(spark)).rglob("*.parquet"))
        - files_before
    ]
    assert written_tables and not any(
        "name" in table.column_names or "@" in str(table.to_pylist())
        for table in written_tables
    )
