"""Column expressions for parsing reporting periods and indexing calendar quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_date, quarter, substring, when


def parse_period(period: Column, day: int = 30) -> Column:
    """Parse a period whose first six digits are ``yyyyMM`` into a date on ``day`` of that month.

    Trailing digits are ignored. Returns null instead of raising for invalid periods, and for
    February when ``day`` is greater than 28.
    """
    if not 1 <= day <= 30:
        raise ValueError(f"day must lie between 1 and 30, not {day}")
    period_int = period.try_cast("bigint")
    year_month = when(period_int < 1_000_000, period_int).otherwise(
        substring(period_int.cast("string"), 1, 6).cast("bigint")
    )
    month = year_month % 100
    is_valid_month = (
        month.between(1, 12) if day <= 28 else (month == 1) | month.between(3, 12)
    )
    return when(
        (period_int >= 100_000) & is_valid_month,
        make_date((year_month / 100).cast("int"), month.cast("int"), lit(day)),
    )


def period_starts_with_year(period: Column, year: int) -> Column:
    """Match raw periods of six to ten digits in ``year``, using ranges to allow Parquet predicate pushdown."""
    in_year = lit(False)
    for n_trailing_digits in range(2, 7):
        scale = 10**n_trailing_digits
        in_year = in_year | period.between(year * scale, (year + 1) * scale - 1)
    return in_year


def quarter_number(date: Column) -> Column:
    """Return a calendar quarter index that increments by one each quarter, including across years."""
    return F.year(date) * 4 + quarter(date) - 1


def year_of(quarter_index: Column) -> Column:
    """Return the calendar year of a :func:`quarter_number`."""
    return floor(quarter_index / 4).cast("int")


def quarter_of(quarter_index: Column) -> Column:
    """Return the quarter of the year, 1 to 4, of a :func:`quarter_number`."""
    return quarter_index % 4 + 1
