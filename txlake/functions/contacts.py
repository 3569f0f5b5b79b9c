"""Normalize and validate user-entered email addresses, phone numbers and birth dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, nullif, regexp_replace, right, when

from txlake.functions.text import clean_label

# Sentinel value the CRM stores when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
# The length of a national phone number. Any extra leading digits are a country or trunk prefix.
PHONE_DIGITS = 10


def normalize_email(text: Column | str) -> Column:
    """Return the lowercased address, or null unless it has one ``@``, text on both sides and no whitespace."""
    email = clean_label(text)
    return when(email.rlike(r"(?U)\A[^@\s]+@[^@\s]+\z"), email)


def phone_digits(text: Column | str) -> Column:
    """Strip non-digits and return up to the last ten digits, or null if there are none."""
    return nullif(
        right(regexp_replace(text, "[^0-9]+", ""), lit(PHONE_DIGITS)), lit("")
    )


def normalize_phone(text: Column | str) -> Column:
    """Return ``phone_digits`` if they form a complete national phone number, otherwise null."""
    digits = phone_digits(text)
    return when(length(digits) == PHONE_DIGITS, digits)


def clean_birth_date(birth_date: Column, as_of_date: Column) -> Column:
    """Return the birth date, or null if it is on or before the placeholder date or after ``as_of_date``."""
    return when(
        (birth_date > lit(PLACEHOLDER_BIRTH_DATE)) & (birth_date <= as_of_date),
        birth_date,
    )
