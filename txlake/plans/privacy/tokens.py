"""Reversible tokenization of contact fields, using random tokens whose values are stored only in a separate vault."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, replace, struct

from txlake.errors import require_equal
from txlake.functions.contacts import phone_digits
from txlake.functions.text import clean_label
from txlake.operators.skew import lookup_join
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.sources.files import require_non_overlapping_paths
from txlake.workspace import materialize

_NORMALIZERS = {"email": clean_label, "phone": phone_digits}
_EXPORT_KEY_COLUMNS = ["customer_id", "extracted_at"]


class TokenVault:
    """Append-only table holding the ``kind``, ``value`` and ``token`` of every contact seen."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path)

    def read(self) -> DataFrame:
        return self._table.read()

    def issue(self, contacts: DataFrame) -> None:
        """Issue a token for each ``email`` and ``phone`` value that isn't in the vault yet.

        Tokens are generated on write and only ever read from storage, so a task retry can't give a value two tokens.
        """
        new_values = (
            contacts.unpivot([], list(_NORMALIZERS), "kind", "value")
            .dropna()
            .distinct()
        )
        if self._table.batches:
            new_values = new_values.join(self.read(), ["kind", "value"], "left_anti")
        token = concat_ws("_", "kind", replace(F.uuid(), lit("-"), lit("")))
        self._table.append(new_values.withColumn("token", token), uuid.uuid4().hex)

    def tokenize(self, df: DataFrame) -> DataFrame:
        """Add ``email_token`` and ``phone_token`` for the normalized ``email`` and ``phone``."""
        for kind in _NORMALIZERS:
            df = lookup_join(df, self._entries(kind, kind), [kind])
        return df

    def restore(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Detokenize ``df``, adding ``email`` and ``phone`` columns with ``suffix`` appended to their names."""
        for kind in _NORMALIZERS:
            df = lookup_join(df, self._entries(kind, kind + suffix), [f"{kind}_token"])
        return df

    def _entries(self, kind: str, value_col: str) -> DataFrame:
        return (
            self.read()
            .where(col("kind") == kind)
            .select("value", "token")
            .toDF(value_col, f"{kind}_token")
        )


class TokenizedCustomers:
    """Customer exports with tokenized contact fields. Apply stricter access controls to the vault directory."""

    def __init__(self, spark: SparkSession, path: str, vault_path: str):
        require_non_overlapping_paths(spark, path, vault_path)
        self.vault = TokenVault(spark, vault_path)
        self._table = UpsertTable(spark, path, _EXPORT_KEY_COLUMNS, ["extracted_at"])

    def load(self, exports: DataFrame, batch_id: str) -> None:
        """Tokenize and upsert exports, after verifying that every contact round-trips through the vault."""
        normalized_cols = (
            normalize(kind).alias(kind) for kind, normalize in _NORMALIZERS.items()
        )
        contacts = exports.select(*_EXPORT_KEY_COLUMNS, *normalized_cols).distinct()
        self.vault.issue(contacts)
        # Keep raw contact values out of the shared scratch directory, which lacks the vault's access controls.
        tokens = materialize(
            self.vault.tokenize(contacts).select(
                *_EXPORT_KEY_COLUMNS, "email_token", "phone_token"
            ),
            "tokens",
        )
        round_trip_df = contacts.join(
            self.vault.restore(tokens, "_restored"), _EXPORT_KEY_COLUMNS, "left"
        )
        is_match = struct("email", "phone") == struct(
            "email_restored", "phone_restored"
        )
        require_equal(
            "Rows whose contacts the vault doesn't restore",
            0,
            round_trip_df.where(~is_match).count(),
        )
        self._table.merge(tokens, batch_id, one_per_key=True)

    def read(self) -> DataFrame:
        return self._table.read()
