"""Exact sums and means. Monetary values never use floating point, and ties round away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, try_divide

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"
MONEY_MEAN_TYPE = "decimal(19,6)"
SCORE_MEAN_TYPE = "decimal(5,2)"

# An amount in cents needs at most 50 bits.
_HALF_BITS = 25


def money_total(amount: Column | str) -> Column:
    """Return the aggregate sum of `amount`, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def money_mean(total: Column, count: Column) -> Column:
    """Return `total / count` to six decimal places, or null when `count` is 0.

    Dividing at maximum precision gives the quotient a scale of six, which avoids double rounding.
    """
    return try_divide(total.cast("decimal(38,2)"), count).cast(MONEY_MEAN_TYPE)


def integer_mean(
    total: Column, count: Column, result_type: str = SCORE_MEAN_TYPE
) -> Column:
    """Compute the mean of integers from their sum and count, rounded to the scale of `result_type`."""
    return try_divide(total.cast("decimal(20,0)"), count).cast(result_type)


def cents(amount_col: str) -> Column:
    """Convert an amount to cents as a long. Modulo and bitwise operations are much faster on longs than decimals."""
    return (col(amount_col) * 100).cast("long")


def split_money(amount_col: str) -> tuple[Column, Column]:
    """Split an amount in cents into high and low bits: two longs that can be summed over 1e11 rows without overflow."""
    return shiftright(cents(amount_col), _HALF_BITS), cents(amount_col).bitwiseAND(
        2**_HALF_BITS - 1
    )


def combine_money(high: Column, low: Column) -> Column:
    """Reconstruct a decimal amount from the summed high and low parts of `split_money`."""
    return (high.cast("decimal(20,0)") * 2**_HALF_BITS + low) * Decimal("0.01")
