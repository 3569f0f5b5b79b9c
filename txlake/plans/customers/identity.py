"""Identity resolution for CRM records that belong to the same person."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from txlake.functions.contacts import (
    PLACEHOLDER_BIRTH_DATE,
    normalize_email,
    normalize_phone,
)
from txlake.functions.hashing import make_hmac_hasher
from txlake.functions.text import clean_label, clean_name, is_blank
from txlake.operators.components import describe_components
from txlake.operators.edit_distance import find_fuzzy_matches
from txlake.operators.pairs import tiled_join
from txlake.operators.skew import lookup_join
from txlake.plans.customers.records import current
from txlake.workspace import materialize

# A contact shared by more customers than this is treated as a placeholder, such as a branch's own phone number.
MAX_CUSTOMERS_PER_CONTACT = 10
_MERGED_ATTRIBUTES = ("name", "birth_date", "email", "phone", "customer_segment")


def resolve_identities(
    customers: DataFrame, max_per_contact: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Map each ``customer_id`` to its ``unified_customer_id`` and ``group_size``. Expects one row per customer.

    Records connected by shared emails or phone numbers form one group. Each customer is linked only to the lowest
    id with the same contact, which yields the same components as linking all pairs. Only ids and contact hashes,
    computed with an ephemeral HMAC key, are written to the shared scratch directory.
    """
    hash_contact = make_hmac_hasher(customers.sparkSession, secrets.token_hex())
    # Only emails contain an @, so emails and phone numbers can't collide.
    contact_hashes = array(
        hash_contact(normalize_email("email")), hash_contact(normalize_phone("phone"))
    )
    hashed_customers = materialize(
        customers.select("customer_id", contact_hashes.alias("contacts")), "contacts"
    )
    contacts = hashed_customers.select(
        col("customer_id").alias("src"), explode("contacts").alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("src").alias("dst"))
        .where(col("holders").between(2, max_per_contact))
    )
    edges = lookup_join(contacts, shared_contacts, ["contact"], "inner").select(
        "src", "dst"
    )
    components = describe_components(
        hashed_customers.select(col("customer_id").alias("vertex")), edges
    )
    return components.toDF("customer_id", "unified_customer_id", "group_size")


def build_golden_records(exports: DataFrame) -> DataFrame:
    """Build one golden record per ``resolve_identities`` group, using each attribute's latest non-blank value."""
    records = current(exports, *_MERGED_ATTRIBUTES, "customer_status", "created_at")
    members = records.join(
        resolve_identities(current(exports, "email", "phone")), "customer_id"
    )

    def latest_non_blank(column: str) -> Column:
        has_value = ~is_blank(col(column).cast("string"))
        return max_by(
            column, when(has_value, struct("extracted_at", "customer_id"))
        ).alias(column)

    return members.groupBy("unified_customer_id").agg(
        sort_array(collect_list("customer_id")).alias("member_ids"),
        *map(latest_non_blank, _MERGED_ATTRIBUTES),
        F.min("created_at").alias("first_created_at"),
        bool_or(clean_label("customer_status").eqNullSafe("blocked")).alias(
            "any_blocked"
        ),
    )


def find_similar_records(exports: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return pairs of customers with the same birth date and names within an edit distance of ``max_edits``.

    Distinct names are fuzzy-matched first and then joined back to customers, so customers with the same name
    are paired only if they belong in the result.
    """
    customers = current(exports, "name", "birth_date")
    people = customers.select(
        "customer_id", "birth_date", clean_name("name").alias("text")
    )
    people = materialize(
        people.where(col("birth_date") > lit(PLACEHOLDER_BIRTH_DATE)).dropna(), "people"
    )
    name_counts = people.groupBy("birth_date", "text").count()
    fuzzy_matches = find_fuzzy_matches(
        name_counts.drop("count"), max_edits, within=["birth_date"]
    )
    exact_matches = name_counts.where(col("count") > 1).select(
        "birth_date",
        col("text").alias("text_a"),
        col("text").alias("text_b"),
        lit(0).alias("distance"),
    )

    def select_side(side: str) -> DataFrame:
        return people.toDF(side, "birth_date", f"text_{side}")

    matches = materialize(fuzzy_matches.unionByName(exact_matches), "spelling-matches")
    with_customer_a = materialize(
        tiled_join(matches, select_side("a"), ["birth_date", "text_a"], "text_b", "a"),
        "name-matches",
    )
    pairs = tiled_join(
        with_customer_a, select_side("b"), ["birth_date", "text_b"], "a", "b"
    )
    return pairs.where((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("customer_id_a"),
        greatest("a", "b").alias("customer_id_b"),
        "birth_date",
        "distance",
    )
