"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    try_mod,
    when,
)

from tradeloom.schemas import DECREASE, INCREASE, MONEY, MONEY_TOTAL

# Buckets per factor of e, so that values within a bucket differ by less than 1.6%.
_BUCKET_DENSITY = 64


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimal places; null if the denominator is zero.

    Spark's decimal division already rounds its result, and double rounding can be off by one
    cent. Subtracting the remainder first makes the division exact.
    """
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * 200 + F.abs(denominator)
    magnitude = try_divide(dividend - try_mod(dividend, divisor), divisor) / 100
    return (
        when((numerator < 0) == (denominator < 0), magnitude)
        .otherwise(-magnitude)
        .cast(MONEY_TOTAL)
    )


def mean_to_cents(total: Column, count: Column) -> Column:
    """Compute the mean from a sum and a count, rounded to cents; null if the count is zero."""
    return rounded_quotient(total, count).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision; null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def signed_log(amount: Column) -> Column:
    """Compress long-tailed amounts with a signed log1p, preserving order even for zero and negative values."""
    value = amount.cast("double")
    return signum(value) * log1p(F.abs(value))


def value_bucket(amount: Column) -> Column:
    """Map amounts to monotonic log-scale bucket indices. The money type spans fewer than 5,000 buckets."""
    return floor(signed_log(amount) * _BUCKET_DENSITY)


def sum_or_zero(amount: Column, where: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by ``where``, returning zero instead of null if there are none."""
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def trend_label(difference: Column) -> Column:
    """Label a positive difference as an increase and anything else, including zero, as a decrease."""
    return when(difference > 0, INCREASE).otherwise(DECREASE)
