"""Numeric parsing and exact decimal amounts for order-independent monetary sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillworks.functions.text import matches
from tillworks.schemas import EXACT_AMOUNT

# Numeric formats. Spark's casts alone would also accept "1d", "0x1p3" and control characters.
DECIMAL_NUMBER = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
NOT_FINITE = r"[+-]?(?:NaN|Inf|Infinity)"
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
SIGNED_DIGITS = r"[+-]?[0-9]+"
DIGITS = r"[0-9]+"
POSITIVE_DIGITS = r"0*[1-9][0-9]*"

# The smallest magnitude that overflows ``EXACT_AMOUNT``.
AMOUNT_LIMIT = 1e22


def to_double(text: Column, spelling: str = DECIMAL_NUMBER) -> Column:
    """Parse a double, or return null if ``text`` does not match the ``spelling`` regex."""
    return when(matches(text, spelling), text.try_cast("double"))


def to_int(text: Column, spelling: str = SIGNED_DIGITS) -> Column:
    """Parse a 32-bit integer, or return null if it overflows or does not match ``spelling``."""
    return when(matches(text, spelling), text.try_cast("int"))


def is_below_limit(text: Column, amount: Column) -> Column:
    """Check that ``abs(amount)`` is below the limit, using ``text`` if the double rounds to it."""
    fits_decimal = text.try_cast(EXACT_AMOUNT).isNotNull()
    return when(F.abs(amount) == AMOUNT_LIMIT, fits_decimal).otherwise(
        F.abs(amount) < AMOUNT_LIMIT
    )


def exact_amount(text: Column, amount: Column) -> Column:
    """Return a decimal with scale 6, given the raw ``text`` and its parsed double ``amount``.

    Sums of doubles depend on row order; sums of decimals do not. The decimal is parsed from the text
    because a double has only about 16 significant digits. Zero is detected from the double so that
    the decimal parser never sees input such as ``1e-999999999``.
    """
    return when(amount == 0, 0).when(amount.isNotNull(), text.try_cast(EXACT_AMOUNT))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount half up to cents and cast it to double for reporting."""
    return F.round(amount, 2).cast("double")
