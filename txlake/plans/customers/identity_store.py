"""Incremental identity resolution over CRM exports, with tracking of cluster merges and splits.

Customers are linked through shared contacts, so an edge can only be added or removed when a contact's set of customers
changes. Each run therefore recomputes connected components only for the clusters that use such contacts.
"""

from __future__ import annotations

import hmac

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    stack,
    struct,
)

from txlake.functions.contacts import normalize_email, normalize_phone
from txlake.functions.hashing import make_hmac_hasher
from txlake.operators.components import describe_components
from txlake.operators.skew import lookup_join
from txlake.plans.customers.identity import MAX_CUSTOMERS_PER_CONTACT
from txlake.plans.customers.records import current
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.workspace import materialize

_ID = "customer_id"
_GROUP = "unified_customer_id"
_PREVIOUS = "previous_unified_id"
_LOG_COLUMNS = (
    "run_number",
    _ID,
    _PREVIOUS,
    _GROUP,
    "group_size",
    "is_merge",
    "is_split",
)


def _explode_contacts(records: DataFrame) -> DataFrame:
    return records.withColumn("contact", explode("contacts"))


class IdentityStore:
    """Stores each customer's cluster and contacts (HMAC-hashed with ``secret``), plus a cluster change log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        secret: str,
        max_per_contact: int = MAX_CUSTOMERS_PER_CONTACT,
    ):
        self._hashed = make_hmac_hasher(spark, secret)
        self._most = max_per_contact
        self._records = UpsertTable(
            spark, f"{folder}/cross_reference", [_ID], ["revision"]
        )
        self._log = BatchTable(spark, f"{folder}/log")
        self._key_mark = hmac.digest(secret.encode(), b"key mark", "sha256").hex()[:8]
        if not all(
            batch_id.endswith(self._key_mark) for batch_id in self._records.batches
        ):
            raise ValueError(
                f"The contacts in {folder} were hashed under another secret"
            )

    def read(self) -> DataFrame:
        """Return the cross-reference table, equivalent to ``resolve_identities`` over all exports loaded so far."""
        return self._records.read().select(_ID, _GROUP, "group_size")

    def log(self) -> DataFrame:
        """Return each run's new customers and those whose cluster membership changed, with merge and split flags."""
        return self._log.read()

    def run(self, exports: DataFrame, run_number: int) -> None:
        """Ingest exports in any order. Already processed and outdated rows are ignored.

        Each run commits in a single write and then copies its log rows from that batch, so the next call can complete
        an interrupted run. Raises ``NotConvergedError`` instead of persisting clusters that have not converged.
        """
        self._log_runs()
        # Only emails contain an @, so emails and phone numbers cannot collide.
        contacts = array_compact(
            array(
                self._hashed(normalize_email("email")),
                self._hashed(normalize_phone("phone")),
            )
        )
        incoming = current(exports, "email", "phone").select(
            _ID, "extracted_at", contacts.alias("contacts")
        )
        incoming = materialize(incoming, "arrivals")
        if self._records.batches:
            stored = self._records.read()
            matched = self._records.rows_for(incoming)
        else:
            null_cluster_cols = dict.fromkeys(
                (_GROUP, "group_size"), lit(None).cast("long")
            )
            stored = matched = incoming.limit(0).withColumns(null_cluster_cols)
        matched = matched.select(
            _ID, _GROUP, "group_size", struct("extracted_at", "contacts").alias("old")
        )
        is_newer = isnull("old") | (col("extracted_at") > col("old.extracted_at"))
        updates = materialize(
            incoming.join(matched, _ID, "left").where(is_newer), "edits"
        )
        if self._records.batches and updates.isEmpty():
            return

        reclustered = self._regrouped(stored, updates)
        remaining_updates = updates.drop("old").join(reclustered, _ID, "left_anti")
        revision = len(self._records.batches)
        audit_cols = {"run_number": lit(run_number), "revision": lit(revision)}
        upserts = reclustered.unionByName(
            remaining_updates, allowMissingColumns=True
        ).withColumns(audit_cols)
        self._records.merge(
            upserts, f"run-{revision}-{self._key_mark}", one_per_key=True
        )
        self._log_runs()

    def _regrouped(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        """Recompute the clusters the updates may affect, returning their members with new IDs and merge/split flags."""
        contact_deltas = materialize(self._gains(updates), "contact-gains")
        members = materialize(
            self._affected(stored, updates, contact_deltas), "affected"
        )
        member_contacts = _explode_contacts(members).select(
            col(_ID).alias("src"), "contact"
        )
        shared_contacts = member_contacts.groupBy("contact").agg(
            F.min("src").alias("dst"), count("*").alias("inside")
        )
        shared_contacts = materialize(
            shared_contacts.where("inside > 1"), "shared-contacts"
        )
        # Use global counts: a placeholder contact must not create edges, even if few affected members use it.
        contact_counts = self._with_holders(
            shared_contacts.join(contact_deltas, "contact", "left").fillna(0, "gain"),
            stored,
        )
        edges = lookup_join(
            member_contacts,
            contact_counts.where(col("holders") + col("gain") <= self._most),
            ["contact"],
            "inner",
        )
        components = describe_components(
            members.withColumnRenamed(_ID, "vertex"), edges.select("src", "dst")
        )
        rename_map = {"vertex": _ID, _GROUP: _PREVIOUS, "group_size": "previous_size"}
        rename_map |= {"component": _GROUP, "component_size": "group_size"}
        return self._with_outcomes(
            materialize(
                components.toDF(*(rename_map.get(c, c) for c in components.columns)),
                "groups",
            )
        )

    @staticmethod
    def _gains(updates: DataFrame) -> DataFrame:
        """Return each added or removed contact with its net change in customer count (``gain``), which may be zero."""
        old_contacts = coalesce("old.contacts", array())
        contact_diffs = stack(
            lit(2),
            array_except("contacts", old_contacts),
            lit(1),
            array_except(old_contacts, "contacts"),
            lit(-1),
        )
        deltas = _explode_contacts(
            updates.select(contact_diffs.alias("contacts", "step"))
        )
        return deltas.groupBy("contact").agg(F.sum("step").alias("gain"))

    @staticmethod
    def _with_holders(contacts: DataFrame, stored: DataFrame) -> DataFrame:
        """Add ``holders``, the number of stored customers that have each contact."""
        stored_contacts = lookup_join(
            _explode_contacts(stored),
            contacts.select("contact"),
            ["contact"],
            "left_semi",
        )
        counts = stored_contacts.groupBy("contact").agg(count("*").alias("holders"))
        return contacts.join(counts, "contact", "left").fillna(0, "holders")

    def _affected(
        self, stored: DataFrame, updates: DataFrame, contact_deltas: DataFrame
    ) -> DataFrame:
        """Return new customers and all members of clusters with a changed contact that creates or created edges."""
        old_count = col("holders")
        new_count = col("holders") + col("gain")
        linking_contacts = self._with_holders(contact_deltas, stored).where(
            old_count.between(2, self._most) | new_count.between(2, self._most)
        )
        linking_contacts = materialize(
            linking_contacts.select("contact"), "linking-contacts"
        )
        columns = updates.drop("old").columns
        all_versions = stored.select(columns).union(updates.select(columns))
        linked_customers = lookup_join(
            _explode_contacts(all_versions), linking_contacts, ["contact"], "left_semi"
        )
        affected_clusters = materialize(
            linked_customers.select(_GROUP).dropna().distinct(), "affected-groups"
        )
        unchanged_members = lookup_join(
            stored, affected_clusters, [_GROUP], "left_semi"
        ).join(updates, _ID, "left_anti")
        updated_members = lookup_join(
            updates, affected_clusters, [_GROUP], "left_semi"
        ).unionByName(updates.where(isnull("old")))
        return unchanged_members.select(columns).union(updated_members.select(columns))

    @staticmethod
    def _with_outcomes(members: DataFrame) -> DataFrame:
        """Add the ``is_merge``, ``is_split`` and ``regrouped`` flags based on the overlap of old and new clusters."""
        overlaps = members.select(_PREVIOUS, _GROUP).dropna().distinct()
        merges = overlaps.groupBy(_GROUP).agg((count("*") > 1).alias("is_merge"))
        splits = overlaps.groupBy(_PREVIOUS).agg((count("*") > 1).alias("is_split"))
        flagged = lookup_join(
            lookup_join(members, merges, [_GROUP]), splits, [_PREVIOUS]
        ).fillna(False, ["is_merge", "is_split"])
        # A cluster that did not split and kept its size cannot have gained members.
        membership_changed = col("is_split") | ~col("group_size").eqNullSafe(
            col("previous_size")
        )
        return flagged.withColumn("regrouped", membership_changed).drop("previous_size")

    def _log_runs(self) -> None:
        for batch_id in self._records.batches[len(self._log.batches) :]:
            self._log.append(
                self._records.merged_in(batch_id)
                .where("regrouped")
                .select(*_LOG_COLUMNS),
                batch_id,
            )
            self._log.compact(_LOG_COLUMNS[:2])
