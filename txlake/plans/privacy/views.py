"""Role-based SQL views of the customer table. The platform grants each role access to its own view only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txlake.sources.catalog import quote_identifier

SHOW, MASK = "show", "mask"


@dataclass(frozen=True)
class ColumnAccessPolicy:
    """Column sensitivity classes, each role's permission per class, and column masking expressions.

    Access is denied by default, so a new column stays hidden until it is classified.
    """

    sensitivity: Mapping[str, str]
    roles: Mapping[str, Mapping[str, str]]
    masks: Mapping[str, str]

    def select_list(self, role: str) -> list[str]:
        """Return the SQL expressions for the columns visible to ``role``."""
        if role not in self.roles:
            raise ValueError(
                f"Unknown role {role!r}; the roles are {', '.join(self.roles)}"
            )
        permissions = {
            column: self.roles[role].get(level)
            for column, level in self.sensitivity.items()
        }
        return [
            (
                f"{self.masks[column]} AS {quote_identifier(column)}"
                if permission == MASK
                else quote_identifier(column)
            )
            for column, permission in permissions.items()
            if permission in (SHOW, MASK)
        ]


CUSTOMER_POLICY = ColumnAccessPolicy(
    sensitivity={
        "customer_id": "internal",
        "customer_segment": "internal",
        "customer_status": "internal",
        "name": "identity",
        "birth_date": "private",
        "email": "contact",
        "phone": "contact",
        "address": "private",
    },
    roles={
        "admin": {"internal": SHOW, "identity": SHOW, "contact": SHOW, "private": SHOW},
        "operations": {"internal": SHOW, "identity": SHOW, "contact": MASK},
        "data_science": {"internal": SHOW},
    },
    masks={
        "email": "concat('***', regexp_extract(email, '@[^@]*+\\\\z', 0))",
        "phone": "concat('***', right(phone, CASE WHEN length(phone) >= 8 THEN 4 ELSE 0 END))",
    },
)


def register_role_view(
    spark: SparkSession,
    table: str,
    role: str,
    policy: ColumnAccessPolicy = CUSTOMER_POLICY,
) -> DataFrame:
    """Create or replace the view ``<table>_<role>`` and return it as a DataFrame."""
    columns = ", ".join(policy.select_list(role))
    view = quote_identifier(f"{table}_{role}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {quote_identifier(table)}"
    )
    return spark.table(view)
