"""Decimal arithmetic that rounds exactly once, half away from zero.

When a product or quotient would exceed precision 38, Spark silently rounds it to scale 6. A
discounted amount has scale 8, so the naive formula rounds twice and is sometimes off in its last
digit. In cents the same amount has scale 6 and loses no precision, so intermediate values are
kept in cents until `from_cents` rounds them for storage.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply

MONEY_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"

_INTERMEDIATE_SCALE = 6
_INTERMEDIATE_TYPE = f"decimal(38,{_INTERMEDIATE_SCALE})"


def discounted_cents(amount: Column, discount: Column) -> Column:
    """Return the unrounded discounted amount in cents: 100 * amount * (1 - discount)."""
    return try_multiply(amount, (100 - discount * 100).cast("decimal(20,2)"))


def from_cents(cents: Column) -> Column:
    """Convert cents to currency units, rounded to four decimal places."""
    return F.round(cents, 2) * lit(Decimal("0.01"))


def net_revenue(
    quantity: str = "quantity",
    price: str = "unit_price",
    discount: str = "line_discount",
) -> Column:
    """Return quantity * price * (1 - discount), rounded to four decimal places."""
    return from_cents(discounted_cents(col(quantity) * col(price), col(discount)))


def safe_divide(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return dividend / divisor, rounded once to `scale` decimal places, or null if the divisor is 0.

    The operands may have up to six decimal places. The quotient is scaled down so that Spark's
    rounding of a high-precision division falls on the requested digit, and is then scaled back up.
    """
    factor = lit(10 ** (_INTERMEDIATE_SCALE - scale))
    scaled = try_divide(
        dividend.cast(_INTERMEDIATE_TYPE),
        try_multiply(divisor.cast(_INTERMEDIATE_TYPE), factor),
    )
    return try_multiply(scaled, factor).cast(f"decimal(38,{scale})")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator to two decimal places, or null if the denominator is 0."""
    return safe_divide(numerator.cast(TOTAL_TYPE) * 100, denominator, 2)


def pro_rata(amount: Column, gross: Column, discount: Column, basis: Column) -> Column:
    """Return amount * gross * (1 - discount) / basis to four decimal places, or null if the basis is 0.

    The dividend has scale 12 and is exact up to 10^26. Larger values keep at least 34 significant
    digits, using whichever multiplication order avoids an intermediate overflow.
    """
    net_cents = discounted_cents(gross, discount)
    amount_cents = (amount * 100).cast("decimal(19,2)")
    exact_dividend = try_multiply((amount * 10_000).cast("decimal(19,0)"), net_cents)
    approx_dividend = coalesce(
        try_multiply(amount, net_cents),
        try_multiply(try_multiply(amount_cents, gross), 1 - discount),
    )
    return coalesce(
        safe_divide(exact_dividend, basis * 1_000_000, 4),
        safe_divide(approx_dividend, basis * 100, 4),
    )


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)
