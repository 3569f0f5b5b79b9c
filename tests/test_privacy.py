from __future__ import annotations

import hashlib
import hmac

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    run_reference_sql,
)
from txlake.plans.privacy import queries, views
from txlake.plans.privacy.tokens import TokenizedCustomers
from txlake.sources.tables import Sources

# Dummy secret used only in tests.
SECRET = "not-a-real-secret"


def test_generalize_customers_matches_reference_sql(spark, odd_tables):
    assert_matches_sql(
        queries.generalize_customers(spark, odd_tables),
        odd_tables,
        "generalized_customers",
    )


def test_protect_pii_masks_and_hashes_values(spark, odd_tables):
    def hash_value(value):
        return (
            value
            and hmac.new(SECRET.encode(), value.encode(), hashlib.sha256).hexdigest()
        )

    def build_expected_row(row):
        name = row["name_text"]
        phone = row["phone_digits"]
        address = row["address_text"]
        masks = name and name.lower()[0] + "***", phone and "******" + (
            phone[-4:] if len(phone) == 10 else ""
        )
        hashes = map(
            hash_value, (row["email_text"], phone, address and address.lower())
        )
        return row["customer_id"], row["extracted_at"], *masks, *hashes

    assert_same_rows(
        queries.protect_pii(spark, odd_tables, SECRET),
        map(build_expected_row, run_reference_sql(odd_tables, "crm_values")),
    )


def test_tokens_are_one_to_one_and_stable_across_loads(spark, odd_tables, into):
    tokenized_rows = records(queries.tokenize_pii(spark, odd_tables, into))
    source_rows = {
        (row["customer_id"], row["extracted_at"]): row
        for row in run_reference_sql(odd_tables, "crm_values")
    }
    assert len(tokenized_rows) == len(source_rows)
    token_mappings = {
        (
            pii_type,
            source_rows[row["customer_id"], row["extracted_at"]][column],
            row[f"{pii_type}_token"],
        )
        for row in tokenized_rows
        for pii_type, column in (("email", "email_text"), ("phone", "phone_digits"))
    } - {("email", None, None), ("phone", None, None)}
    assert (
        len(token_mappings)
        == len({entry[:2] for entry in token_mappings})
        == len({entry[2] for entry in token_mappings})
    )

    table = TokenizedCustomers(
        spark, into.path("tokenized_customers/rows"), into.path("token_vault")
    )
    table.load(Sources(spark, odd_tables).read("crm_customers"), "again")
    assert_same_rows(table.vault.read(), token_mappings)
    assert_same_rows(table.read(), tokenized_rows)


def test_role_views_exclude_restricted_columns(spark, odd_tables, into):
    assert_matches_sql(
        queries.secure_views(spark, odd_tables, into), odd_tables, "role_views"
    )
    data_science_df = spark.table(into.table("customers_data_science"))
    assert data_science_df.columns == [
        "customer_id",
        "customer_segment",
        "customer_status",
    ]
    assert not {"birth_date", "address"} & {
        *spark.table(into.table("customers_operations")).columns
    }
    with pytest.raises(ValueError, match="Unknown role"):
        views.register_role_view(spark, into.table("customers"), "intern")
