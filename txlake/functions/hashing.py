"""Deterministic row fingerprints and keyed hashing (HMAC)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, struct, to_json, unhex

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns with SHA-256, preserving column boundaries and distinguishing nulls from empty strings."""
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "false"}), 256)


def make_hmac_hasher(spark: SparkSession, secret: str) -> Callable[[Column], Column]:
    """Return a function that computes the hex-encoded HMAC-SHA256 of a string column, keyed by ``secret``.

    The key is passed to the executors through a scalar subquery. As a literal, it would appear in every
    query plan and leak into the event logs.
    """
    if not secret:
        raise ValueError("Hashing personal data needs a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    padded_keys = {
        "inner": [bytes(b ^ _INNER_PAD for b in key)],
        "outer": [bytes(b ^ _OUTER_PAD for b in key)],
    }
    key_struct = (
        spark.createDataFrame(pa.table(padded_keys))
        .select(struct("inner", "outer"))
        .scalar()
    )

    def hmac(text: Column) -> Column:
        inner_digest = unhex(
            sha2(concat(key_struct["inner"], text.cast("binary")), 256)
        )
        return sha2(concat(key_struct["outer"], inner_digest), 256)

    return hmac
