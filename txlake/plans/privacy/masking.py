"""Irreversible de-identification of PII using generalization, masking and keyed hashing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    isnotnull,
    length,
    lit,
    month,
    nullif,
    regexp_extract,
    right,
    substring,
    substring_index,
    upper,
    when,
    year,
)

from txlake.functions.contacts import (
    PHONE_DIGITS,
    phone_digits,
    clean_birth_date,
    normalize_email,
)
from txlake.functions.hashing import make_hmac_hasher
from txlake.functions.text import clean_label, clean_text, strip

# (label, minimum age) for each age band, oldest first.
AGE_BANDS = (
    ("60_plus", 60),
    ("45_59", 45),
    ("30_44", 30),
    ("18_29", 18),
    ("under_18", 0),
)


def generalize_quasi_identifiers(customers: DataFrame, as_of: date) -> DataFrame:
    """Generalize birth date, address and email to age band on ``as_of``, postal zone and email domain."""
    birth_date = clean_birth_date(col("birth_date"), lit(as_of))
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    age = as_of.year - year(birth_date) - is_before_birthday.cast("int")
    zone = regexp_extract(strip("address"), r"CP (\d\d)\d{3}\z", 1)
    return customers.select(
        "customer_id",
        coalesce(
            *(when(age >= min_age, band) for band, min_age in AGE_BANDS), lit("unknown")
        ).alias("age_band"),
        nullif(zone, lit("")).alias("zone"),
        substring_index(normalize_email("email"), "@", -1).alias("email_domain"),
        upper(clean_text("gender")).alias("gender"),
        clean_label("customer_segment").alias("customer_segment"),
    )


def mask_and_hash_pii(exports: DataFrame, secret: str) -> DataFrame:
    """Mask name and phone in the customer exports, and hash contact fields with HMAC for use as join keys.

    Values are normalized first, so formatting differences don't affect the hash. A dictionary attack on the hashes
    requires ``secret``.
    """
    hmac_hash = make_hmac_hasher(exports.sparkSession, secret)
    normalized_df = exports.select(
        "customer_id",
        "extracted_at",
        substring(clean_label("name"), 1, 1).alias("initial"),
        clean_label("email").alias("email"),
        phone_digits("phone").alias("phone"),
        clean_label("address").alias("address"),
    ).distinct()
    phone_suffix = when(length("phone") == PHONE_DIGITS, right("phone", lit(4))).when(
        isnotnull("phone"), ""
    )
    return normalized_df.select(
        "customer_id",
        "extracted_at",
        concat("initial", lit("***")).alias("name_masked"),
        concat(lit("******"), phone_suffix).alias("phone_masked"),
        *(
            hmac_hash(col(column)).alias(f"{column}_hash")
            for column in ("email", "phone", "address")
        ),
    )
