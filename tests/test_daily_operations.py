from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, create_df, count_shuffled_rows
from txlake.plans.marts.indicators import daily_operations
from txlake.workspace import materialize, force_evaluation

SCHEMA = "id long, global_customer_id long, transaction_date timestamp_ntz, source_system string, status string"


@pytest.mark.parametrize("busy", [[], [0] * 600 + [None] * 600])
def test_distinct_customer_count_reuses_segment_join_shuffle(spark, as_if_large, busy):
    customer_ids = [*range(2000), 1, 1, *busy]
    rows = [
        (i, customer_id, datetime(2022, 1, 1), "F2", None, 1)
        for i, customer_id in enumerate(customer_ids)
    ]
    segments_df = create_df(
        spark,
        [(0, "retail"), (1, "retail")],
        "customer_id long, customer_segment string",
    )
    mart_df = daily_operations(
        materialize(create_df(spark, rows, f"{SCHEMA}, amount int")), segments_df
    )
    assert count_shuffled_rows(spark, lambda: force_evaluation(mart_df)) < 1.1 * len(
        rows
    )
    retail_count = 4 + busy.count(0)
    unmatched_count = 1998 + busy.count(None)
    day = date(2022, 1, 1)
    expected = [
        (day, "F2", "retail", None, retail_count, 2, retail_count),
        (day, "F2", None, None, unmatched_count, 1998, unmatched_count),
    ]
    assert_same_rows(mart_df, expected)
