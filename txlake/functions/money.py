"""Functions for monetary amounts. Decimal types keep sums exact regardless of aggregation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, translate, when

from txlake.functions.text import strip

# Optional minus sign, up to 16 integer digits and up to 2 decimal places: exactly the range of decimal(18,2).
_AMOUNT_PATTERN = r"\A-?\d{1,16}(?:\.\d\d?)?\z"
# Other unambiguous formats. Values like "1,200" are excluded: the comma could be a thousands or decimal separator.
_DECIMAL_COMMA_PATTERN = r"\A-?\$?\d+,\d\d?\z"
_DECIMAL_POINT_PATTERN = r"\A-?\$?(?:\d+(?:\.\d\d?)?|\d{1,3}(?:,\d{3})+\.\d\d?)\z"


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal string. Return null for exponents, currency symbols, commas and overflows."""
    text = strip(text)
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def plain_amount_text(text: Column | str) -> Column:
    """Normalise formats like ``$12.50``, ``12,50`` or ``1,200.00`` for ``parse_amount``; null if unrecognised."""
    text = strip(text)
    comma_replaced = when(
        text.rlike(_DECIMAL_COMMA_PATTERN), replace(text, lit(","), lit("."))
    )
    return translate(
        comma_replaced.when(text.rlike(_DECIMAL_POINT_PATTERN), text), "$,", ""
    )


def total(amount: Column | str, scale: int = 2) -> Column:
    """Sum an amount column at maximum decimal precision. Return null if the group has no non-null amounts."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(f"decimal(38,{scale})"))


def apply_sign(amount: str, scale: int = 2) -> Column:
    """Negate the amount on retracted rows (negative ``sign``) and cast it to maximum decimal precision."""
    return (
        when(col("sign") < 0, -col(amount))
        .otherwise(col(amount))
        .cast(f"decimal(38,{scale})")
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount column like ``total``, but return zero if the group has no non-null amounts."""
    return coalesce(total(amount), lit(0)).cast("decimal(38,2)")
