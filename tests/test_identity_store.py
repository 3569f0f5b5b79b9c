"""All contact details and secrets in these tests are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_source_file,
    create_df,
    collect_tuples,
)
from txlake.plans.customers import identity_store
from txlake.plans.customers.identity_store import IdentityStore
from txlake.plans.customers.queries import customer_identity_update
from txlake.sources.batches import BatchTable

SECRET = "made-up secret"


def make_customer_export(
    month: int, customer_id: int, email: int | str | None, phone: int | None = None
) -> dict:
    contacts = {
        "email": f"{email}@mail.test" if email else None,
        "phone": f"55{phone:08d}" if phone else None,
    }
    return {
        "customer_id": customer_id,
        "extracted_at": datetime(2022, month, 1),
        **contacts,
    }


def expected_identity_groups(exports: list[dict]) -> dict[int, frozenset]:
    latest = {
        row["customer_id"]: row
        for row in sorted(exports, key=lambda row: row["extracted_at"])
    }
    customers_by_contact = defaultdict(list)
    for customer, row in latest.items():
        for contact in filter(None, (row["email"], row["phone"])):
            customers_by_contact[contact].append(customer)
    edges = [
        (ids[0], other)
        for ids in customers_by_contact.values()
        if len(ids) <= 10
        for other in ids
    ]
    return {
        member: frozenset(group)
        for group in brute_force.components(latest, edges)
        for member in group
    }


def expected_change_log(run: int, before: dict, after: dict) -> list[tuple]:
    rows = []
    for customer, group in after.items():
        if (old_group := before.get(customer, frozenset())) != group:
            predecessors = {before[member] for member in group if member in before}
            successors = {after[member] for member in old_group}
            outcome = min(group), len(group), len(predecessors) > 1, len(successors) > 1
            rows.append((run, customer, min(old_group, default=None), *outcome))
    return rows


def test_change_log_matches_full_recompute_after_merges_splits_and_failure(
    spark, tmp_path, into, monkeypatch
):
    rng = random.Random(3)
    exports = [
        make_customer_export(
            month, customer, rng.choice([None, *range(90)]), rng.randrange(90)
        )
        for month, customers in (
            (1, range(100)),
            (2, range(0, 120, 5)),
            (12, range(0, 130, 7)),
        )
        for customer in customers
    ]
    # One contact exceeds the 10-customer limit and then drops back to it. Two customers swap groups, which changes
    # membership but not group sizes.
    exports += [
        *(make_customer_export(1, 200 + n, "branch") for n in range(10)),
        make_customer_export(2, 210, "branch"),
        make_customer_export(12, 200, "own"),
    ]
    exports += [make_customer_export(1, 300 + n, "xxyy"[n]) for n in range(4)] + [
        make_customer_export(2, 301, "y"),
        make_customer_export(2, 303, "x"),
    ]
    append_source_file(tmp_path, "crm_customers", [*exports, *exports[:9]])
    states = [
        expected_identity_groups(
            [row for row in exports if row["extracted_at"].month <= last_month]
        )
        for last_month in (0, 1, 2, 12)
    ]
    expected = [
        row
        for run in (1, 2, 3)
        for row in expected_change_log(run, states[run - 1], states[run])
    ]
    assert {row[-2:] for row in expected} == {
        (False, False),
        (False, True),
        (True, False),
        (True, True),
    }

    original_append = BatchTable.append

    def fail_on_log_append(table, rows, batch):
        return (
            1 / 0
            if table.path.endswith("/log") and batch.startswith("run-1")
            else original_append(table, rows, batch)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "append", fail_on_log_append)
        customer_identity_update(spark, str(tmp_path), into, SECRET)
    for _ in range(2):
        assert_same_rows(
            customer_identity_update(spark, str(tmp_path), into, SECRET), expected
        )
    stored_df = IdentityStore(spark, into.path("customer_identity"), SECRET).read()
    assert_same_rows(
        stored_df,
        [(customer, min(group), len(group)) for customer, group in states[3].items()],
    )
    assert not any(
        "mail.test" in str(pq.read_table(file).to_pylist())
        for file in Path(into.folder).rglob("*.parquet")
    )
    with pytest.raises(ValueError, match="another secret"):
        IdentityStore(spark, into.path("customer_identity"), "another")


def test_only_affected_groups_are_relabelled(spark, into, monkeypatch, as_if_large):
    store = IdentityStore(spark, into.folder, SECRET)
    initial_exports = [
        make_customer_export(2, customer, "placeholder", 1 + customer // 2)
        for customer in range(200)
    ]
    store.run(create_df(spark, initial_exports, "crm_customers"), 1)
    relabelled = []
    original_describe = identity_store.describe_components
    monkeypatch.setattr(
        identity_store,
        "describe_components",
        lambda *args: relabelled.append(args[0]) or original_describe(*args),
    )

    # A new customer, an update with unchanged contacts, an update that drops the placeholder email, and a stale export.
    updates = [
        make_customer_export(3, 500, "placeholder", 1),
        make_customer_export(3, 10, "placeholder", 6),
    ]
    updates += [
        make_customer_export(3, 20, None, 11),
        make_customer_export(1, 30, None, 1),
    ]
    store.run(create_df(spark, updates, "crm_customers"), 2)
    assert sorted(collect_tuples(relabelled[0].select("vertex"))) == [
        (0,),
        (1,),
        (500,),
    ]
    assert_same_rows(
        store.read(),
        [
            (customer, min(group), len(group))
            for customer, group in expected_identity_groups(
                [*initial_exports, *updates]
            ).items()
        ],
    )
